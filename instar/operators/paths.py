"""Find depth-limited acyclic paths over all edges, regardless of stage.

A root here is a source with no incoming edges, not even a self-loop. The number of paths grows as the
out-degree to the power of the depth, which is why the depth is a parameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from instar.operators.frames import union_all
from instar.operators.skew import join_lookup, join_many, materialize_lookup
from instar.runtime.scratch import materialize


def find_bounded_paths(edges: DataFrame, max_depth: int = 3) -> DataFrame:
    """Return every path of 2 to `max_depth` nodes that starts at a root."""
    non_loop_edges, root_edges = _prepare_edges(edges, max_depth)
    return _summarize_paths(_enumerate_paths(root_edges, non_loop_edges, max_depth))


def find_longest_paths(edges: DataFrame, max_depth: int = 4) -> DataFrame:
    """Return each root's longest path of at most `max_depth` nodes, breaking ties by lowest edge position.

    Two exact optimizations keep the work linear in the edge count up to a depth of 4. No path can return to
    a root, so the best suffix from each second node is computed once and shared by all its roots. The final
    hop considers only as many candidates as the suffix could have already visited, plus one.
    """
    non_loop_edges, root_edges = _prepare_edges(edges, max_depth)
    root_edges = materialize(root_edges)
    root_successors = materialize_lookup(
        root_edges.selectExpr("dst_id AS src_id").distinct()
    )
    suffixes = root_successors.selectExpr(
        "array(src_id) AS path", "CAST(array() AS array<int>) AS places"
    )
    if max_depth > 3:
        second_hop_edges = join_lookup(
            non_loop_edges, root_successors, ["src_id"], "left_semi"
        )
        suffixes = suffixes.union(
            _enumerate_paths(second_hop_edges, non_loop_edges, max_depth - 2)
        )
    if max_depth > 2:
        suffixes = _extend_final_hop(suffixes, non_loop_edges, max_depth - 2)
    best_suffixes = suffixes.groupBy(expr("path[0] AS dst_id")).agg(
        expr("min(struct(-size(path), places, path)).path AS rest")
    )
    return _summarize_paths(
        join_lookup(root_edges, best_suffixes, ["dst_id"])
        .groupBy("src_id")
        .agg(
            expr(
                "array_prepend(min(struct(-size(rest), edge_pos, rest)).rest, src_id) AS path"
            )
        )
    )


def _enumerate_paths(
    start_edges: DataFrame, edges: DataFrame, max_nodes: int
) -> DataFrame:
    """Return all acyclic paths of 2 to `max_nodes` nodes starting from `start_edges`, with edge positions."""
    paths_by_depth = [
        start_edges.selectExpr(
            "array(src_id, dst_id) AS path", "array(edge_pos) AS places"
        )
    ]
    for _ in range(max_nodes - 2):
        paths_by_depth[-1] = materialize(paths_by_depth[-1])
        paths_by_depth.append(
            join_many(_with_last_node(paths_by_depth[-1]), edges, ["src_id"])
            .where("NOT array_contains(path, dst_id)")
            .selectExpr(
                "array_append(path, dst_id) AS path",
                "array_append(places, edge_pos) AS places",
            )
        )
    return union_all(paths_by_depth)


def _extend_final_hop(paths: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Extend paths of `length` nodes by one hop where possible.

    At most `length` - 1 of the last node's targets can already be on the path, so `length` candidates suffice.
    """
    edge_rank = row_number().over(
        Window.partitionBy("src_id").orderBy("edge_pos", "dst_id")
    )
    candidates = edges.withColumn("choice", edge_rank).where(f"choice <= {length}")
    targets = edges.selectExpr("dst_id AS src_id")
    can_extend_sql = f"size(path) = {length} AND NOT array_contains(path, dst_id)"
    return join_lookup(
        _with_last_node(paths), candidates, ["src_id"], "left", keys_like=targets
    ).selectExpr(
        f"IF({can_extend_sql}, array_append(path, dst_id), path) AS path",
        f"IF({can_extend_sql}, array_append(places, edge_pos), places) AS places",
    )


def _with_last_node(paths: DataFrame) -> DataFrame:
    return paths.selectExpr("*", "element_at(path, -1) AS src_id")


def _prepare_edges(edges: DataFrame, max_depth: int) -> tuple[DataFrame, DataFrame]:
    """Deduplicate edges, keeping the lowest position, and return (edges without self-loops, edges from roots)."""
    if max_depth < 2:
        raise ValueError(f"max_depth must be at least 2, not {max_depth}")
    distinct_edges = materialize(
        edges.where("dst_id IS NOT NULL")
        .groupBy("src_id", "dst_id")
        .agg(expr("min(edge_pos) AS edge_pos"))
    )
    targets = materialize_lookup(
        distinct_edges.selectExpr("dst_id AS src_id").distinct()
    )
    return distinct_edges.where("src_id != dst_id"), join_lookup(
        distinct_edges, targets, ["src_id"], "left_anti"
    )


def _summarize_paths(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "path[0] AS root_id",
        "element_at(path, -1) AS leaf_id",
        "path",
        "bigint(size(path)) AS depth",
    )
