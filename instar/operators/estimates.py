"""Approximate aggregations using mergeable sketches to avoid large shuffles and row explosion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    lit,
    percentile_approx,
    posexplode,
)

from instar.operators.chains import deduplicate_edges, fold_backwards

LABEL_STANDARD_ERROR = 0.015

# log2 of the number of HyperLogLog registers; the standard error is 2.3%.
DESCENDANT_SKETCH_BITS = 11

DEGREE_PERMILLES = (500, 900, 990, 999, 1000)
QUANTILE_ACCURACY = 10_000

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_label_counts(labels: DataFrame) -> DataFrame:
    """Return each label's approximate distinct entity count and exact match count. Only sketches are shuffled."""
    return (
        labels.where("label IS NOT NULL")
        .groupBy("facet", "label")
        .agg(
            approx_count_distinct("entity_id", LABEL_STANDARD_ERROR).alias(
                "entity_estimate"
            ),
            expr("count(1) AS match_count"),
        )
    )


def estimate_degree_quantiles(
    edges: DataFrame, permilles: tuple[int, ...] = DEGREE_PERMILLES
) -> DataFrame:
    """Estimate out-degree and in-degree quantiles with at most 0.01% rank error. The maximum is exact."""
    probabilities = [permille / 1000 for permille in permilles]
    return (
        edges.selectExpr(
            "stack(2, 'out', src_id, 'in', dst_id) AS (direction, entity_id)"
        )
        .where("entity_id IS NOT NULL")
        .groupBy("direction", "entity_id")
        .count()
        .groupBy("direction")
        .agg(
            percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            expr("max(count) AS greatest"),
            expr("count(1) AS id_count"),
        )
        .select("*", posexplode(lit(list(permilles))).alias("place", "permille"))
        .selectExpr(
            "direction",
            "permille",
            "IF(permille = 1000, greatest, quantiles[place]) AS degree",
            "id_count",
        )
    )


def find_hub_targets(edges: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find targets of at least a `min_support` fraction of all edges in one scan, using a frequent-items sketch.

    There are no false negatives, and no target below half of `min_support` is reported. A sketch with m
    counters has an error below 3.5 / m of all edges. m is chosen to make that a quarter of `min_support`,
    and the filter threshold is the midpoint, 0.75 * `min_support`.
    """
    num_counters = int(14 / min_support)
    return (
        edges.where("dst_id IS NOT NULL")
        .selectExpr("dst_id", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(dst_id, {num_counters}) AS sketch"),
            expr("count(1) AS edges"),
        )
        # Without a grouping key, Spark would also run the combine on empty partitions and fail.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(edges) AS edges"),
        )
        .selectExpr(
            "edges", f"inline(approx_top_k_estimate(sketch, {int(2 / min_support)}))"
        )
        .where(f"count >= edges * {0.75 * min_support}D")
        .selectExpr("item AS dst_id", "count AS edge_estimate")
    )


def estimate_descendant_counts(advancing_edges: DataFrame) -> DataFrame:
    """Return each source's exact successor count and approximate descendant count.

    Each node propagates a fixed-size sketch of its descendants to its predecessors. Sketches ignore
    duplicates, so a node reachable through multiple paths is counted once.
    """
    merged_sketch_sql = f"hll_union(hll_sketch_agg(offer.successor, {DESCENDANT_SKETCH_BITS}), hll_union_agg(offer.sketch), true)"
    node_results = fold_backwards(
        deduplicate_edges(advancing_edges),
        "struct<direct_count: bigint, successor: bigint, sketch: binary>",
        offer="struct(1L AS direct_count, dst_id AS successor, answer.sketch)",
        combine=f"struct(sum(offer.direct_count) AS direct_count, bigint(NULL) AS successor, {merged_sketch_sql} AS sketch)",
        keep_all=True,
    )
    return node_results.where("answer.direct_count > 0").selectExpr(
        "entity_id",
        "answer.direct_count",
        "greatest(hll_sketch_estimate(answer.sketch), answer.direct_count) AS descendant_estimate",
    )
