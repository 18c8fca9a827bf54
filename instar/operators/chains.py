"""Operators for chains: paths in which every edge leads to a strictly later stage.

The number of paths grows combinatorially, so they are never enumerated. Stage ranks provide a topological order for
dynamic programming: each node's result is computed once from its successors' results, one rank at a time.
"""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from instar.functions.display import format_chain_caption
from instar.operators.frames import create_literal_df
from instar.operators.skew import (
    detect_hot_keys,
    join_lookup,
    join_many,
    salted_join,
    materialize_lookup,
)
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import materialize, save

MAX_TOP_CHAINS = 50

# Materialize results after this many ranks to bound both plan size and recomputation after executor loss.
RANKS_PER_PLAN = 8


def filter_advancing_edges(
    edges: DataFrame, ranks: DataFrame, broadcast: bool = True
) -> DataFrame:
    """Keep edges whose target ranks higher than their source per `stages.compute_chain_ranks`. The result is a DAG."""
    ranks = materialize_lookup(ranks)
    dst_ranks = ranks.selectExpr("entity_id AS dst_id", "stage_rank AS dst_rank")
    src_ranks = ranks.selectExpr("entity_id AS src_id", "stage_rank AS src_rank")
    ranked_edges = join_lookup(
        edges.select("src_id", "edge_pos", "dst_id"),
        dst_ranks,
        ["dst_id"],
        broadcast=broadcast,
    )
    return (
        join_lookup(
            ranked_edges,
            src_ranks,
            ["src_id"],
            "left",
            keys_like=edges,
            broadcast=broadcast,
        )
        .selectExpr(
            "src_id",
            "edge_pos",
            "dst_id",
            "coalesce(src_rank, 0) AS src_rank",
            "dst_rank",
        )
        .where("dst_rank > src_rank")
    )


def find_chain_roots(advancing_edges: DataFrame) -> DataFrame:
    """Return nodes with outgoing but no incoming advancing edges, with their rank and distinct successor count."""
    return (
        advancing_edges.select("src_id", "src_rank", "dst_id")
        .distinct()
        .selectExpr("stack(2, src_id, src_rank, dst_id, NULL) AS (root_id, own_rank)")
        .groupBy("root_id")
        .agg(
            expr("max(own_rank) AS stage_rank"),
            expr("count(own_rank) AS successor_count"),
            expr("count_if(own_rank IS NULL) AS predecessor_count"),
        )
        .where("predecessor_count = 0")
        .drop("predecessor_count")
    )


def deduplicate_edges(advancing_edges: DataFrame) -> DataFrame:
    """Deduplicate advancing edges, for aggregations that count each (source, target) pair once."""
    return advancing_edges.select("src_id", "dst_id", "dst_rank").distinct()


def fold_backwards(
    edges: DataFrame, result_type: str, offer: str, combine: str, keep_all: bool = False
) -> DataFrame:
    """Propagate results backward along advancing `edges`, returning (entity_id, answer) for the roots or all nodes.

    Target ranks are processed in descending order. Each edge into the rank sends its source a message defined by
    `offer`, a SQL expression over the edge's columns and the target's `answer` (null for sink nodes). `combine` is an
    associative SQL aggregate over `offer` that produces a node's result. Unconsumed results carry over to later
    iterations, so only the roots' results remain at the end. Each edge is joined once, the state is one row per node,
    and each rank's join and aggregation share a shuffle.
    """
    saved_edges = save(
        edges, partition_by=("dst_rank",), ranks="to_json(collect_set(dst_rank))"
    )
    ranks = sorted(json.loads(saved_edges.measures["ranks"]), reverse=True)
    edges_by_rank = [
        saved_edges.rows.where(f"dst_rank = {rank}").drop("dst_rank") for rank in ranks
    ]
    hot_keys_by_rank = map_concurrently(
        edges.sparkSession,
        lambda rank_edges: detect_hot_keys(rank_edges, ["dst_id"]),
        edges_by_rank,
    )

    results = create_literal_df(
        edges.sparkSession, [], f"dst_id bigint, answer {result_type}"
    )
    for iteration, (rank_edges, hot_keys) in enumerate(
        zip(edges_by_rank, hot_keys_by_rank, strict=True)
    ):
        if iteration and iteration % RANKS_PER_PLAN == 0:
            results = materialize(results)
        if keep_all:
            # Add an edge with a null source for each target so that the target's own result is retained.
            rank_edges = rank_edges.unionByName(
                rank_edges.select("dst_id").distinct(), allowMissingColumns=True
            )
        results = (
            salted_join(rank_edges, results, ["dst_id"], "full", hot_keys)
            .selectExpr(
                "coalesce(src_id, dst_id) AS dst_id",
                f"IF(src_id IS NULL, answer, {offer}) AS offer",
            )
            .groupBy("dst_id")
            .agg(expr(f"{combine} AS answer"))
        )
    return results.toDF("entity_id", "answer")


def find_longest_chains(advancing_edges: DataFrame) -> DataFrame:
    """Return the longest chain from each root. `depth` counts nodes, not hops.

    Ties are broken by earliest position in the successor list, then by lowest id.
    """
    longest = fold_backwards(
        advancing_edges.drop("src_rank"),
        "struct<minus_hops: int, edge_pos: int, rest: array<bigint>>",
        offer="""struct(
            coalesce(answer.minus_hops, 0) - 1 AS minus_hops,
            edge_pos,
            array_prepend(coalesce(answer.rest, array()), dst_id) AS rest)""",
        combine="min(offer)",
    )
    return longest.selectExpr(
        "entity_id AS root_id",
        "element_at(answer.rest, -1) AS leaf_id",
        "array_prepend(answer.rest, entity_id) AS path",
        "1L - answer.minus_hops AS depth",
    )


def find_longest_continuations(advancing_edges: DataFrame) -> DataFrame:
    """Return the hop count and next hop of the longest path from each node on an advancing edge."""
    longest = fold_backwards(
        advancing_edges.drop("src_rank"),
        "struct<minus_hops: bigint, edge_pos: int, next_id: bigint>",
        offer="struct(coalesce(answer.minus_hops, 0) - 1 AS minus_hops, edge_pos, dst_id AS next_id)",
        combine="min(offer)",
        keep_all=True,
    )
    return longest.selectExpr(
        "entity_id", "coalesce(-answer.minus_hops, 0) AS hops", "answer.next_id"
    )


def count_chains(advancing_edges: DataFrame) -> DataFrame:
    """Count the complete chains from each root, with their minimum and maximum depth in nodes."""
    totals = fold_backwards(
        deduplicate_edges(advancing_edges),
        "struct<chain_count: bigint, min_depth: bigint, max_depth: bigint>",
        offer="""struct(
            coalesce(answer.chain_count, 1) AS chain_count,
            coalesce(answer.min_depth, 1) + 1 AS min_depth,
            coalesce(answer.max_depth, 1) + 1 AS max_depth)""",
        combine="""struct(
            sum(offer.chain_count) AS chain_count,
            min(offer.min_depth) AS min_depth,
            max(offer.max_depth) AS max_depth)""",
    )
    return totals.selectExpr("entity_id AS root_id", "answer.*")


def named_chains(
    chains: DataFrame, entities: DataFrame, broadcast: bool = True
) -> DataFrame:
    """Add root and leaf names, keeping only chains whose root and leaf are both in `entities`.

    The joins can be many-to-many: chains can share a leaf, and multiple documents can have the same root or leaf id.
    """
    leaves = entities.selectExpr("entity_id AS leaf_id", "name AS leaf_name")
    roots = entities.selectExpr("entity_id AS root_id", "name AS root_name")
    joined = join_many(
        join_many(chains, leaves, ["leaf_id"], broadcast), roots, ["root_id"], broadcast
    )
    return joined.select("root_id", "root_name", "leaf_name", "depth", "path")


def validate_report_size(k: int) -> None:
    """Fail fast if the requested number of top chains is out of range."""
    if not 1 <= k <= MAX_TOP_CHAINS:
        raise ValueError(f"k must be from 1 to {MAX_TOP_CHAINS}, not {k}")


def top_chains(chains: DataFrame, k: int = 10) -> DataFrame:
    """Return the k deepest named chains with captions, breaking ties by lowest root id."""
    validate_report_size(k)
    sort_keys = [desc("depth"), "root_id"]
    return (
        chains.orderBy(*sort_keys)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("position"),
            *chains.columns,
            format_chain_caption("root_name", "leaf_name", "depth").alias("caption"),
        )
    )


def compare_chains(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of chains by root. `change` is 'added', 'removed', 'changed', or null if unchanged."""
    change_expr = """
        CASE WHEN old_path IS NULL THEN 'added'
             WHEN new_path IS NULL THEN 'removed'
             WHEN old_path != new_path THEN 'changed' END"""
    return (
        old.selectExpr("root_id", "path AS old_path")
        .join(new.selectExpr("root_id", "path AS new_path"), "root_id", "full")
        .selectExpr("root_id", f"{change_expr} AS change", "old_path", "new_path")
    )
