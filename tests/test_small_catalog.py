"""End-to-end tests from raw documents to gold, using ten entities with hand-computed expected results."""

import re
import shlex

import pytest

from instar.cli import main
from instar.operators import browse, chains, trees
from instar.operators.facets import resolve_labels
from instar.operators.stages import (
    compute_chain_ranks,
    with_chain_rank,
    with_display_stage,
)
from instar.plans.refresh import run_setup, run_transform
from instar.sinks.layers import Layer
from instar.sources.catalog import read_catalog
from instar.sources.tables import default_level_ranks
from tests.helpers import (
    timestamp_at,
    to_multiset,
    document,
    create_df,
    to_tuples,
    write_file,
)

# id: name, flag, levels, types, successors, predecessors. Mythic has no rank and 999 is not an entity.
ENTITIES = {
    1: ("Ash", False, ["Baby I"], ["Slime"], [2], []),
    2: ("Birch", False, ["Baby II"], ["Slime"], [4, 3], [1]),
    3: ("Cedar", True, ["Child"], ["Reptile"], [5, 5, 4], [2, 4]),
    4: ("Dune", False, ["Child"], ["Reptile", "Beast"], [6, 3, 999], [2, 3]),
    5: ("Elm (X)", True, ["Adult"], ["Reptile"], [7, 10], [3, 8]),
    6: ("Fern", False, ["Armor"], ["Beast"], [7, 2], []),
    7: ("Gale", False, ["Ultimate", "Child"], ["Beast"], [], [5, 6, 9]),
    8: ("Haze", None, [], [], [5], []),
    9: ("Iris", False, ["Unknown"], ["Slime"], [7], [1]),
    10: ("Jade", False, ["Mythic"], ["Beast"], [], [5]),
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    def make_facet_entries(facet, labels):
        return [
            {"id": int.from_bytes(label.encode()), facet: label} for label in labels
        ]

    rows = []
    for entity_id, (
        name,
        flag,
        levels,
        types,
        successors,
        predecessors,
    ) in ENTITIES.items():
        facets = {
            "levels": make_facet_entries("level", levels),
            "types": make_facet_entries("type", types),
        }
        prior = [{"id": src_id} for src_id in predecessors]
        raw_json = document(
            entity_id, None, successors, name=name, flag=flag, prior=prior, **facets
        )
        rows.append((entity_id, raw_json, timestamp_at(0)))
    base_dir = tmp_path_factory.mktemp("small")
    write_file(base_dir / "raw.parquet", "raw_entities", rows)
    run_setup(spark, f"{base_dir}/lake", str(base_dir / "raw.parquet"))
    assert run_transform(
        spark, f"{base_dir}/lake", default_level_ranks(spark), "first"
    ).succeeded
    return f"{base_dir}/lake"


@pytest.fixture(scope="module")
def gold(spark, lake):
    return Layer(spark, f"{lake}/gold")


@pytest.fixture(scope="module")
def catalog(spark, lake):
    return read_catalog(spark, f"{lake}/silver")


def ids(df):
    return [row[0] for row in to_tuples(df)]


def test_edge_reciprocity_is_checked_in_one_direction(spark, lake):
    inconsistent_edges = (
        Layer(spark, f"{lake}/silver")
        .read("dq_edge_inconsistencies")
        .select("src_id", "dst_id")
    )
    assert to_multiset(inconsistent_edges) == to_multiset([(4, 6), (4, 999), (6, 2)])


def test_next_count_deduplicates_successors_and_includes_unknown_ids(gold):
    assert ids(gold.read("summary").orderBy("entity_id").select("next_count")) == [
        1,
        2,
        2,
        3,
        2,
        2,
        0,
        1,
        1,
        0,
    ]


def test_dangling_edge_produces_prior_row_but_no_next_row(gold):
    assert dict(to_tuples(gold.read("neighbors").groupBy("direction").count())) == {
        "next": 14,
        "prior": 15,
    }
    neighbors_df = browse.get_neighbors(gold.read("neighbors"), 4).select(
        "direction", "related_name"
    )
    assert to_tuples(neighbors_df) == [
        ("next", "Cedar"),
        ("next", "Fern"),
        ("prior", "Birch"),
        ("prior", "Cedar"),
    ]


def test_gold_can_be_queried_with_sql(spark, gold):
    gold.register_views("gold")
    assert dict(to_tuples(spark.sql("SELECT * FROM gold_stats_by_type"))) == {
        "Beast": 4,
        "Reptile": 3,
        "Slime": 3,
    }


def test_chain_length_ties_are_broken_by_earliest_edge_position(gold):
    top_chains_df = chains.top_chains(gold.read("named_chains")).select(
        "path", "caption"
    )
    assert to_tuples(top_chains_df) == [
        ((1, 2, 4, 6, 7), "Ash → Gale (5 estágios)"),
        ((8, 5, 7), "Haze → Gale (3 estágios)"),
        ((9, 7), "Iris → Gale (2 estágios)"),
    ]


def test_chains_use_highest_level_and_trees_use_lowest(spark, catalog):
    labels = resolve_labels(catalog.entity_facets, catalog.facet_labels)
    level_ranks = default_level_ranks(spark)
    ranked_df = with_chain_rank(
        catalog.entities, compute_chain_ranks(labels, level_ranks)
    )
    assert ids(ranked_df.orderBy("entity_id").select("stage_rank")) == [
        1,
        2,
        3,
        3,
        4,
        4,
        6,
        0,
        0,
        0,
    ]
    entity_stages = with_display_stage(catalog.entities, labels, level_ranks)
    assert ids(entity_stages.orderBy("entity_id").select("stage"))[6:] == [
        "Child",
        "?",
        "Unknown",
        "Mythic",
    ]
    successors = trees.get_later_stage_successors(catalog.edges, entity_stages).select(
        "entity_id", "related_id"
    )
    assert to_multiset(successors) == to_multiset(
        [(1, 2), (2, 3), (2, 4), (3, 5), (3, 5), (4, 6), (5, 10), (9, 7)]
    )


def test_tree_node_limit_applies_per_stage(spark):
    rows = [
        (1, stage, 4, related_id, "x")
        for stage, size in (("Adult", 11), ("Armor", 9))
        for related_id in range(size)
    ]
    schema = "entity_id bigint, stage string, stage_rank int, related_id bigint, related_name string"
    trees_df = trees.with_trees(
        spark.range(1, 3).toDF("entity_id"), create_df(spark, schema, rows)
    )
    assert to_multiset(trees_df) == to_multiset(
        [(1, ("Adult", "Armor"), (*range(8), *range(8)), 16, 4), (2, (), (), 0, 0)]
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, list(ENTITIES)),
        ({"level_name": "", "name_term": ""}, list(ENTITIES)),
        ({"level_name": "Child", "type_name": "Beast"}, [4, 7]),
        ({"level_name": "child"}, []),
        ({"name_term": "A_E"}, [7, 8, 10]),
        ({"name_term": "%"}, []),
        ({"flag": True}, [3, 5]),
        ({"flag": False, "name_term": "ze"}, []),
        # Simulated SQL injection attempt.
        ({"level_name": "x') OR true --"}, []),
    ],
)
def test_search_applies_filters(gold, filters, expected):
    assert ids(browse.page(browse.search(gold.read("summary"), **filters))) == expected


def test_pagination_covers_entire_catalog(gold):
    pages = [
        ids(browse.page(gold.read("summary"), 4, offset)) for offset in (0, 4, 8, 12)
    ]
    assert pages == [[1, 2, 3, 4], [5, 6, 7, 8], [9, 10], []]


def test_lookup_pushes_down_predicate_and_returns_empty_for_unknown_id(gold, capsys):
    result_df = browse.lookup(gold.read("summary"), 3)
    assert ids(result_df.select("name")) == ["Cedar"]
    assert ids(browse.lookup(gold.read("summary"), 999999)) == []
    result_df.explain("formatted")
    assert "EqualTo(entity_id,3)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "ask",
    [
        lambda df: browse.page(df, limit=0),
        lambda df: browse.page(df, limit=101),
        lambda df: browse.page(df, offset=-1),
        lambda df: browse.paginate_entities(df, 101),
        lambda df: chains.top_chains(df, 0),
        lambda df: chains.top_chains(df, 51),
    ],
)
def test_rejects_out_of_range_limits_and_offsets(gold, ask):
    with pytest.raises(ValueError):
        ask(gold.read("summary"))


@pytest.mark.parametrize(
    ("command", "status", "first_column"),
    [
        ("search --level Child --no-flag", 0, [4, 7]),
        ("search --term A_E --offset 1 --limit 1", 0, [8]),
        ("lookup 3", 0, [3]),
        ("lookup 999999", 1, []),
        ("neighbors 4", 0, [4] * 4),
        (
            "sql 'SELECT count(*) FROM bronze_raw_entities JOIN silver_dim_entity USING (entity_id)'",
            0,
            [10],
        ),
        ("sql 'SELECT max(depth) FROM gold_chains'", 0, [5]),
    ],
)
def test_cli_commands_read_lake(spark, lake, tmp_path, command, status, first_column):
    assert (
        main([*shlex.split(command), "--lake", lake, "--output", f"{tmp_path}/out"])
        == status
    )
    assert ids(spark.read.parquet(f"{tmp_path}/out")) == first_column


@pytest.mark.parametrize(
    "command",
    ["search --limit 500 --lake {}", "lookup 1 --lake {}/absent", "sql x --lake {}"],
)
def test_invalid_request_exit_code_differs_from_quality_gate_failure(lake, command):
    assert main(command.format(lake).split()) == 2


def test_cli_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert re.search("top_chains +The k deepest chains", capsys.readouterr().out)
