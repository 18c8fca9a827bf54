"""Successor graph profiling: node degrees, mutual edges and stage transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from instar.operators.marts import expand_edge_directions
from instar.operators.skew import join_lookup, materialize_lookup
from instar.runtime.scratch import materialize


def compute_degree_profile(edges: DataFrame) -> DataFrame:
    """Return each id's edge and distinct neighbor counts in both directions, and its rank by out-degree."""
    degrees = materialize(
        expand_edge_directions(edges.groupBy("src_id", "dst_id").count())
        .where("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(
            expr("sum(IF(direction = 'next', count, 0)) AS out_edges"),
            expr(
                "count_if(direction = 'next' AND related_id IS NOT NULL) AS out_targets"
            ),
            expr("sum(IF(direction = 'prior', count, 0)) AS in_edges"),
            expr("count_if(direction = 'prior') AS in_sources"),
        )
    )
    # Rank over the degree histogram to keep the unpartitioned window small. Having d distinct degrees requires
    # at least d * (d - 1) / 2 edges, so even 10^13 edges give fewer than five million rows to sort.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("out_edges")))
    histogram = degrees.groupBy("out_edges").count()
    ranks = histogram.select(
        "out_edges", (cumulative_count - col("count") + 1).alias("out_rank")
    )
    return join_lookup(degrees, materialize_lookup(ranks), ["out_edges"]).select(
        *degrees.columns, "out_rank"
    )


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return self-loops and reciprocal pairs, with the edge count in each direction."""
    return (
        edges.where("dst_id IS NOT NULL")
        .groupBy(
            expr("least(src_id, dst_id) AS low_id"),
            expr("greatest(src_id, dst_id) AS high_id"),
        )
        .agg(
            expr("count_if(src_id <= dst_id) AS up_edges"),
            expr("count_if(src_id >= dst_id) AS down_edges"),
        )
        .where("up_edges > 0 AND down_edges > 0")
    )


def count_stage_transitions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Count edges, distinct pairs and distinct targets for each pair of ranks from `stages.compute_chain_ranks`.

    Edges are pre-aggregated by target and source rank before the target's rank is joined, so a high-degree node
    contributes only a few rows to that join.
    """
    pair_counts = edges.where("dst_id IS NOT NULL").groupBy("src_id", "dst_id").count()
    ranks = materialize_lookup(ranks)
    source_ranks = ranks.selectExpr("entity_id AS src_id", "stage_rank")
    movement_sql = """
        CASE WHEN dst_rank > src_rank THEN 'forward'
             WHEN dst_rank = src_rank THEN 'sideways'
             ELSE 'backward' END"""
    return (
        join_lookup(pair_counts, source_ranks, ["src_id"], "left", keys_like=edges)
        .groupBy(
            expr("coalesce(stage_rank, 0) AS src_rank"), expr("dst_id AS entity_id")
        )
        .agg(expr("sum(count) AS edge_count"), expr("count(1) AS pair_count"))
        .join(ranks, "entity_id", "left")
        .groupBy("src_rank", expr("coalesce(stage_rank, 0) AS dst_rank"))
        .agg(
            expr("sum(edge_count) AS edge_count"),
            expr("sum(pair_count) AS pair_count"),
            expr("count(1) AS target_count"),
        )
        .selectExpr(
            "src_rank",
            "dst_rank",
            f"{movement_sql} AS movement",
            "edge_count",
            "pair_count",
            "target_count",
        )
    )
