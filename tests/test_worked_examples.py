"""Tests for report queries on a small synthetic dataset with hand-computed expected results."""

import pytest

from instar.queries import bronze, crawl, explore, gold, graph, silver
from instar.runtime.parallel import started
from tests.helpers import (
    timestamp_at,
    to_multiset,
    document,
    make_listing_page,
    write_tables,
)

FIRST_DOCUMENT = document(1, successors=[2, 2])
SECOND_DOCUMENT = document(
    2, prior=[{"id": 1, "name": "E1"}, {"id": 1}, {"id": 7}, {"name": "who"}]
)
ALL_KEYS = ("attributes", "fields", "id", "levels", "name", "types")

TABLES = {
    "listing_pages": [
        (1, 0, 200, make_listing_page([1, 5]), timestamp_at(0)),
        (2, 0, 200, make_listing_page([5]), timestamp_at(0)),
        (3, 0, 200, make_listing_page([2, 6], total_pages=2), timestamp_at(0)),
    ],
    "detail_responses": [
        (1, 1, 1, 200, document(1, name=None), timestamp_at(0)),
        *[
            (
                1,
                5,
                1,
                200,
                '{"id": 5, "Name": "x", "levels": 1, "types": {"fields": []}}',
                timestamp_at(0),
            )
        ]
        * 2,
        (2, 5, 9, 302, "[]", timestamp_at(0)),
        (2, 5, 1, 500, "oops", timestamp_at(0)),
    ],
    "raw_entities": [
        (1, FIRST_DOCUMENT, timestamp_at(10)),
        (2, SECOND_DOCUMENT, timestamp_at(10)),
    ],
    "staged_entities": [
        (1, "beaten", timestamp_at(4), 12),
        (1, "a", timestamp_at(5), 12),
        (2, SECOND_DOCUMENT, timestamp_at(20), 12),
        (3, "c", timestamp_at(0), 13),
        (3, "c", timestamp_at(0), 13),
        (1, "b", timestamp_at(6), 13),
    ],
    "entities": [(1, "Ash"), (2, "Birch"), (3, None), (4, "Dew")],
    "edges": [
        (1, 0, 2, "Birch"),
        (1, 1, 2, "birch"),
        (1, 2, None, "x"),
        (2, 0, 1, "Ash"),
        (2, 1, 3, None),
        (3, 0, 3, None),
        (3, 1, 9, "y"),
        (8, 0, 3, "z"),
    ],
    "entity_facets": [
        *[
            (1, "level", 1),
            (1, "level", 1),
            (2, "level", 2),
            (3, "level", 2),
            (3, "level", 3),
            (4, "level", None),
        ],
        *[(1, "type", 1), (2, "type", 2)],
        *[
            (1, "skill", 1),
            (1, "skill", 2),
            (2, "skill", 2),
            (3, "skill", 3),
            (4, "skill", 77),
        ],
    ],
    "facet_labels": [
        *[
            ("level", 1, "Child"),
            ("level", 2, "Adult"),
            ("level", 3, "Perfect"),
            ("level", 4, "Unused"),
        ],
        *[("type", 1, "moss"), ("type", 1, "Moss"), ("type", 2, None)],
    ],
    "skills": [
        (1, "Bite"),
        (2, "Bite"),
        (2, "Nip"),
        (3, None),
        (4, "Idle", "a"),
        (4, "Idle", "b"),
    ],
    "level_ranks": [("Child", 3, 2), ("Adult", 4, 1), ("Perfect", 5, 3)],
}

EXPECTED = {
    crawl.required_keys_check: [
        (1, 5, 1, True, ("attributes", "fields", "name")),
        (2, 5, 9, False, ALL_KEYS),
    ],
    crawl.listing_bronze_reconciliation: [
        (2, "not_listed", None, timestamp_at(10)),
        (5, "not_loaded", 2, None),
    ],
    bronze.bronze_version_history: [(12, 3, 0, 1, 1, 1, 2), (13, 3, 1, 1, 0, 0, 3)],
    bronze.bronze_as_of: [
        (1, "a", timestamp_at(5), True),
        (2, SECOND_DOCUMENT, timestamp_at(20), False),
    ],
    silver.declared_prior_edges: [
        (1, 2, "E1", True),
        (1, 2, None, True),
        (7, 2, None, False),
        (None, 2, "who", False),
    ],
    gold.facet_label_conflicts: [
        ("type", 1, 2, ("Moss", "moss"), 1),
        ("skill", 2, 2, ("Bite", "Nip"), 2),
        ("skill", 4, 2, ("Idle",), 0),
    ],
    gold.edge_reference_audit: [
        (1, 1, 2, "birch", "name_mismatch", "Birch"),
        (1, 2, None, "x", "null_target", None),
        (3, 1, 9, "y", "unknown_target", None),
        (8, 0, 3, "z", "unknown_source", None),
    ],
    gold.top_level_combinations: [
        (1, (), 1),
        (2, ("Adult",), 1),
        (3, ("Adult", "Perfect"), 1),
        (4, ("Child",), 1),
    ],
    gold.missing_facet_count: [
        ("level", 4, 1, 0.25),
        ("type", 4, 3, 0.75),
        ("attribute", 4, 4, 1),
        ("field", 4, 4, 1),
    ],
    gold.stats_by_skill: [("Bite", 2), ("Nip", 2), (None, 1)],
    graph.degree_profile: [
        (1, 3, 1, 1, 1, 1),
        (2, 2, 2, 2, 1, 2),
        (3, 2, 2, 3, 3, 2),
        (8, 1, 1, 0, 0, 4),
        (9, 0, 0, 1, 1, 5),
    ],
    graph.mutual_edges: [(1, 2, 2, 1), (3, 3, 1, 1)],
    graph.stage_transition_matrix: [
        (3, 4, "forward", 2, 1, 1),
        (4, 3, "backward", 1, 1, 1),
        (4, 5, "forward", 1, 1, 1),
        (5, 5, "sideways", 1, 1, 1),
        (5, 0, "backward", 1, 1, 1),
        (0, 5, "forward", 1, 1, 1),
    ],
    graph.chain_rank_sensitivity: [
        (1, (1, 2, 3), None, False),
        (2, None, (2, 1), False),
        (8, (8, 3), (8, 3), True),
    ],
    explore.filter_combination_totals: [
        (None, None, None, 4),
        ("Adult", None, None, 2),
        ("Child", None, None, 1),
        ("Perfect", None, None, 1),
        *[
            (level, entity_type, None, 1)
            for level in (None, "Child")
            for entity_type in ("Moss", "moss")
        ],
    ],
    explore.facet_options: [
        *[
            ("level", 0, "Todos"),
            ("level", 1, "Adult"),
            ("level", 2, "Child"),
            ("level", 3, "Perfect"),
        ],
        *[
            ("type", 0, "Todos"),
            ("type", 1, "Moss"),
            ("type", 2, "moss"),
            ("attribute", 0, "Todos"),
        ],
    ],
    explore.display_labels: [
        (1, "Ash — Child", "Child", "Moss, moss", "—"),
        (2, "Birch — Adult", "Adult", "—", "—"),
        (3, None, "Adult, Perfect", "—", "—"),
        (4, "Dew — nível desconhecido", "—", "—", "—"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    with started(
        spark, lambda query: to_multiset(query(spark, input_dir)), EXPECTED
    ) as futures:
        yield dict(zip(EXPECTED, futures, strict=True))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == to_multiset(EXPECTED[query])
