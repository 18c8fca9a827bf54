"""Test that approximate queries stay within their error bounds and that rank predictions beat the baseline."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from instar.operators import inference
from instar.operators.estimates import find_hub_targets
from instar.queries import estimates
from instar.queries.common_sql import LABELS
from instar.queries.graph_sql import ADVANCING_EDGES
from instar.queries.inputs import InputTables
from tests.graphs import distances_from, build_adjacency_list
from tests.helpers import to_multiset, run_sql, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fraction_within_tolerance(
    estimated: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimated.keys() == exact.keys()
    within_tolerance = [
        abs(estimated[key] - value) <= max(rel_tol * value, abs_tol)
        for key, value in exact.items()
    ]
    return sum(within_tolerance) / len(within_tolerance) if within_tolerance else 1.0


def test_approx_facet_counts_within_tolerance(spark, folder):
    sql = f"SELECT facet, label, count(DISTINCT entity_id), count(*) FROM ({LABELS}) WHERE label NOT NULL GROUP BY ALL"
    exact, estimated = (
        {
            (facet, label, match_count): entity_count
            for facet, label, entity_count, match_count in to_tuples(result)
        }
        for result in (
            run_sql(folder, sql),
            estimates.approx_facet_counts(spark, folder),
        )
    )
    assert fraction_within_tolerance(estimated, exact, 0.05, 2) == 1


def test_approx_degree_quantiles_within_tolerance(spark, folder):
    edges = to_tuples(run_sql(folder, "SELECT src_id, dst_id FROM edges"))
    degrees = {
        direction: sorted(
            Counter(
                edge[endpoint] for edge in edges if edge[endpoint] is not None
            ).values()
        )
        for endpoint, direction in enumerate(["out", "in"])
    }
    quantiles = to_tuples(estimates.approx_degree_quantiles(spark, folder))
    assert len(quantiles) == (10 if edges else 0)
    for direction, permille, degree, id_count in quantiles:
        ranks = [
            rank for rank, value in enumerate(degrees[direction], 1) if value == degree
        ]
        assert id_count == len(degrees[direction])
        assert (
            min(abs(rank - id_count * permille / 1000) for rank in ranks)
            <= id_count / 1000 + 1
        )
        assert permille < 1000 or degree == degrees[direction][-1]


def assert_hubs(estimated_counts: dict, exact_counts: Counter):
    edge_count = exact_counts.total()
    assert {
        target for target, count in exact_counts.items() if count >= edge_count / 1000
    } <= estimated_counts.keys()
    for target, estimate in estimated_counts.items():
        assert exact_counts[target] >= edge_count / 2000
        assert abs(estimate - exact_counts[target]) <= edge_count / 2000


def test_approx_hub_targets_within_tolerance(spark, folder):
    exact_counts = Counter(
        row[0]
        for row in to_tuples(
            run_sql(folder, "SELECT dst_id FROM edges WHERE dst_id NOT NULL")
        )
    )
    assert_hubs(
        dict(to_tuples(estimates.approx_hub_targets(spark, folder))), exact_counts
    )


def test_hub_targets_when_cardinality_exceeds_sketch_capacity(spark, large_data_plans):
    target_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id ELSE -2 - bigint(sqrt(pmod(hash(id), 250000))) END"
    edges_df = spark.range(600_000, numPartitions=5).selectExpr(
        f"{target_expr} AS dst_id"
    )
    assert_hubs(
        dict(to_tuples(find_hub_targets(edges_df))),
        Counter(dict(to_tuples(edges_df.groupBy("dst_id").count()))),
    )


def test_approx_descendant_counts_within_tolerance(spark, folder):
    successors = build_adjacency_list(to_tuples(run_sql(folder, ADVANCING_EDGES)))
    exact = {
        (node, len(set(successors[node]))): len(distances_from(node, successors)) - 1
        for node in successors
    }
    rows = to_tuples(estimates.approx_descendant_counts(spark, folder))
    estimated = {(node, direct_count): count for node, direct_count, count in rows}
    assert fraction_within_tolerance(estimated, exact, 0.1, 2) >= 0.99
    assert all(count >= direct_count for (_, direct_count), count in estimated.items())
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.05)


def test_predicts_a_rank_seen_in_training_for_every_entity(spark, folder):
    predictions = to_tuples(estimates.infer_missing_levels(spark, folder))
    assert to_multiset([row[:1] for row in predictions]) == to_multiset(
        run_sql(folder, "SELECT entity_id FROM entities")
    )
    training_ranks = {
        known_rank for _, split, known_rank, _ in predictions if split == "train"
    }
    for entity_id, split, known_rank, predicted_rank in predictions:
        assert split == (
            "unlabelled" if known_rank is None else "train" if entity_id % 5 else "test"
        )
        assert predicted_rank in training_ranks


def test_predictions_beat_majority_class_baseline_on_held_out_entities(
    spark, sample_dir
):
    [(test_row_count, accuracy, baseline)] = to_tuples(
        estimates.level_inference_accuracy(spark, sample_dir)
    )
    assert test_row_count >= 200
    assert accuracy >= baseline + 0.5


def test_predictions_are_independent_of_held_out_levels_and_partitioning(
    spark, sample_dir
):
    tables = InputTables(spark, sample_dir)
    is_train = col("entity_id") % 5 != 0
    masked_facets_df = tables.entity_facets.where(
        is_train | (col("facet") != "level")
    ).repartition(5)
    expected_df, actual_df = (
        inference.predict_ranks(
            inference.assign_splits(tables.entities, ranks_df), facets_df, tables.edges
        )
        for ranks_df, facets_df in (
            (tables.ranks, tables.entity_facets),
            (tables.ranks.where(is_train), masked_facets_df),
        )
    )
    assert to_multiset(
        expected_df.select("entity_id", "predicted_rank")
    ) == to_multiset(actual_df.select("entity_id", "predicted_rank"))
