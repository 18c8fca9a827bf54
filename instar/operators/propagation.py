"""Shortest routes, computed by propagating backwards along edges until convergence.

A route is a row of (entity_id, hops, target_id); the best has the fewest hops, with ties broken by lowest target_id.
Each iteration propagates only the frontier to its predecessors and saves only new or improved routes. A sparse
frontier is therefore broadcast, avoiding a shuffle of the edges or known routes, and losing an executor requires
recomputing at most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from instar.operators.skew import (
    join_lookup,
    prefilter_by_ids,
    repeated_join,
    materialize_lookup,
)
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import Saved, read_saved, save

# A frontier is sparse once it holds at most this fraction of the ids visited so far.
SPARSE_FRONTIER_RATIO = 1 / 16

# Shortcuts in a cycle could double indefinitely. This many doublings cover any acyclic path.
MAX_DOUBLINGS = 48


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest route for every id that can reach an entity_id in `targets`."""
    *inner_layers, frontier = layers = compute_bfs_layers(edges, targets)
    if not frontier.row_count:
        return read_saved(layers)
    visited_ids = read_saved(layers).selectExpr("entity_id AS src_id")
    remaining_edges = join_lookup(
        edges, visited_ids, ["src_id"], "left_anti"
    ).selectExpr("src_id", "dst_id", "1L AS length")
    return read_saved(inner_layers).unionByName(
        find_shortest_routes(remaining_edges, frontier)
    )


def compute_bfs_layers(edges: DataFrame, targets: DataFrame) -> list[Saved]:
    """Return one layer of routes per hop count by breadth-first search, up to the first sparse or empty layer.

    The edges are shuffled once for all layers, and each edge is traversed at most once.
    """
    layers = [
        save(targets.selectExpr("entity_id", "0L AS hops", "entity_id AS target_id"))
    ]
    min_aggs = [expr(f"min({column}) AS {column}") for column in ("hops", "target_id")]
    with repeated_join(
        edges.select("src_id", "dst_id"), ["dst_id"]
    ) as join_incoming_edges:
        while layers[-1].row_count > SPARSE_FRONTIER_RATIO * sum(
            layer.row_count for layer in layers
        ):
            frontier_edges = join_incoming_edges(
                layers[-1].rows.withColumnRenamed("entity_id", "dst_id")
            )
            candidates = frontier_edges.selectExpr(
                "src_id AS entity_id", "hops + 1 AS hops", "target_id"
            )
            visited = (
                read_saved(layers)
                .unionByName(candidates)
                .groupBy("entity_id")
                .agg(*min_aggs)
            )
            layers.append(save(visited.where(col("hops") == len(layers))))
    return layers


def find_shortest_routes(edges: DataFrame, seed_routes: Saved) -> DataFrame:
    """Return each id's shortest route via `seed_routes`, over edges weighted by a `length` that may be 0.

    Uses pointer jumping: ids with a single successor get a shortcut edge whose span doubles in every iteration, so a
    path or cycle of n ids takes about log n iterations instead of n.
    """
    edge_sets = [save(edges)]
    successor_aggs = [
        expr(sql)
        for sql in (
            "min(dst_id) AS dst_id",
            "max(dst_id) AS other_id",
            "min(length) AS length",
        )
    ]
    shortcuts = (
        edge_sets[0]
        .rows.groupBy("src_id")
        .agg(*successor_aggs)
        .where("dst_id = other_id")
        .drop("other_id")
    )
    route_updates = [seed_routes]
    while route_updates[-1].row_count:
        pending_dfs = [
            _relax_edges(route_updates, read_saved(edge_sets), edge_sets[0].rows)
        ]
        if edge_sets[-1].row_count and len(edge_sets) <= MAX_DOUBLINGS:
            pending_dfs.append(_double_shortcuts(shortcuts))
        improved_routes, *doubled_shortcuts = map_concurrently(
            edges.sparkSession, save, pending_dfs
        )
        route_updates.append(improved_routes)
        edge_sets += doubled_shortcuts
        shortcuts = edge_sets[-1].rows
    return _min_route_per_entity(read_saved(route_updates))


def _relax_edges(
    route_updates: list[Saved], edges: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Extend the frontier backwards by one edge and return only new or improved routes.

    Candidates are first reduced to one per id, and only the existing routes of those ids are shuffled for comparison.
    """
    frontier = route_updates[-1].rows.withColumnRenamed("entity_id", "dst_id")
    frontier_edges = join_lookup(edges, frontier, ["dst_id"], keys_like=keys_like)
    candidates = materialize_lookup(
        _min_route_per_entity(
            frontier_edges.selectExpr(
                "src_id AS entity_id", "hops + length AS hops", "target_id"
            )
        )
    )
    existing = prefilter_by_ids(
        read_saved(route_updates), "entity_id", candidates.select("entity_id")
    )
    combined = existing.selectExpr("*", "false AS is_new").unionByName(
        candidates.selectExpr("*", "true AS is_new")
    )
    return _min_route_per_entity(combined).where("is_new").drop("is_new")


def _min_route_per_entity(routes: DataFrame) -> DataFrame:
    return (
        routes.groupBy("entity_id").agg(expr("min(struct(*)) AS best")).select("best.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_shortcuts = shortcuts.selectExpr(
        "src_id AS dst_id", "dst_id AS far_id", "length AS further"
    )
    return (
        join_lookup(shortcuts, next_shortcuts, ["dst_id"])
        .where("src_id != far_id")
        .selectExpr("src_id", "far_id AS dst_id", "length + further AS length")
    )
