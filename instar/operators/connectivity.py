"""Graph reachability: weakly and strongly connected components (SCCs), and shortest paths to the final stage.

Component membership is represented as (entity_id, leader) rows, where `leader` is the id of a representative member.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from instar.operators.components import connected_components, with_component
from instar.operators.frames import union_all
from instar.operators.marts import expand_edge_directions, filter_valid_edges
from instar.operators.propagation import (
    find_shortest_routes,
    compute_bfs_layers,
    find_nearest_targets,
)
from instar.operators.skew import join_lookup
from instar.operators.stages import with_chain_rank
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import materialize, read_saved, save, scratch_scope

# Fraction of nodes, highest degree first, used as pivots in the search for large SCCs.
PIVOT_FRACTION = 1 / 512

# Repeat while the remaining edge count is below the high fraction of the iteration's input edges
# and above the low fraction of the original edges.
HIGH_REMAINING_FRACTION = 7 / 8
LOW_REMAINING_FRACTION = 1 / 8


def find_weakly_connected_components(
    entities: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the catalog's connected components, ignoring edge direction, each identified by its lowest id."""
    with scratch_scope(edges.sparkSession) as outer_scope:
        components = connected_components(
            filter_valid_edges(_drop_self_loops(edges), entities)
        )
        members = with_component(entities.select("entity_id"), "entity_id", components)
        members = save(members.toDF("entity_id", "leader"), outer_scope).rows
    return _assign_group_ids(members).toDF("entity_id", "family_id", "family_size")


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components with at least two nodes, each identified by its lowest id.

    Most edges of a dense graph lie within its large SCCs. A forward and a backward BFS find the cores of all of them at
    once, and each core is contracted to a single node before the rest of the graph is decomposed.
    """
    with scratch_scope(edges.sparkSession) as outer_scope:
        graphs = [save(_drop_self_loops(edges))]
        contractions = []
        while True:
            links = graphs[-1].rows
            contractions.append(
                _find_component_cores(links, _select_pivots(links, contractions))
            )
            graphs.append(save(_contract_groups(links, contractions[-1]).distinct()))
            if (
                not LOW_REMAINING_FRACTION * graphs[0].row_count
                < graphs[-1].row_count
                < HIGH_REMAINING_FRACTION * graphs[-2].row_count
            ):
                break
        members = _split_into_groups(graphs[-1].rows)
        for cores in reversed(contractions):
            components = materialize(members)
            members = (
                _resolve_leaders(cores, components).unionByName(components).distinct()
            )
        members = save(members, outer_scope).rows
    return _assign_group_ids(members).where("group_size > 1")


def find_shortest_paths_to_rank(
    entities: DataFrame, edges: DataFrame, ranks: DataFrame, rank: int | None
) -> DataFrame:
    """Return each entity's nearest entity of the given rank and the hop count to it, breaking ties by lowest id."""
    ids = entities.select("entity_id")
    targets = with_chain_rank(ids, ranks).where(col("stage_rank") == lit(rank))
    # The search starts at entities and only expands to edge sources, so it never visits an unknown dst_id.
    links = join_lookup(
        _drop_self_loops(edges), ids.toDF("src_id"), ["src_id"], "left_semi"
    )
    with save(links) as saved_links:
        routes = find_nearest_targets(saved_links.rows, targets)
    return ids.join(routes, "entity_id", "left").selectExpr(
        "entity_id", "int(hops) AS hops", "target_id"
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where("src_id != dst_id").select("src_id", "dst_id")


def _reverse_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("dst_id AS src_id", "src_id AS dst_id")


def _join_endpoint_column(links: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Join `column` from `ids` onto both edge endpoints as src_<column> and dst_<column>, null if unmatched."""
    joined = links
    for side in ("src", "dst"):
        lookup = ids.selectExpr(
            f"entity_id AS {side}_id", f"{column} AS {side}_{column}"
        )
        joined = join_lookup(joined, lookup, [f"{side}_id"], "left", keys_like=links)
    return joined


def _contract_groups(links: DataFrame, components: DataFrame) -> DataFrame:
    """Contract each component into its leader and return the remaining edges."""
    endpoints = [
        f"coalesce({side}_leader, {side}_id) AS {side}_id" for side in ("src", "dst")
    ]
    return _drop_self_loops(
        _join_endpoint_column(links, components, "leader").selectExpr(*endpoints)
    )


def _resolve_leaders(members: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Replace each member's leader with that leader's own leader in `leader_mapping`, if it has one."""
    lookup = leader_mapping.selectExpr("entity_id AS leader", "leader AS next_leader")
    return join_lookup(members, lookup, ["leader"], "left").selectExpr(
        "entity_id", "coalesce(next_leader, leader) AS leader"
    )


def _assign_group_ids(members: DataFrame) -> DataFrame:
    """Return each member's group_id and group_size. The join may be skewed, as one component can hold most nodes."""
    groups = members.groupBy("leader").agg(
        expr("min(entity_id) AS group_id"), expr("count(1) AS group_size")
    )
    return join_lookup(members, groups, ["leader"]).select(
        "entity_id", "group_id", "group_size"
    )


def _find_cycle_candidates(links: DataFrame) -> DataFrame:
    """Return nodes with both in- and out-edges, as only they can be on a cycle. `traffic` is the lesser degree."""
    min_degree = expr("least(count_if(leaves), count_if(NOT leaves)) AS traffic")
    endpoints = links.selectExpr(
        "stack(2, src_id, true, dst_id, false) AS (entity_id, leaves)"
    )
    return endpoints.groupBy("entity_id").agg(min_degree).where("traffic > 0")


def _select_pivots(links: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Select the highest-degree nodes outside known cores, which are likeliest to be in large SCCs. Break ties by hash."""
    candidates = _find_cycle_candidates(links)
    for cores in contractions:
        candidates = candidates.join(
            cores.where("entity_id = leader"), "entity_id", "left_anti"
        )
    scores = candidates.selectExpr(
        "entity_id", "traffic + pmod(hash(entity_id), 65536) / 65536 AS score"
    )
    saved_scores = save(scores, bar=f"percentile_approx(score, {1 - PIVOT_FRACTION})")
    return saved_scores.rows.where(col("score") >= lit(saved_scores.measures["bar"]))


def _find_component_cores(links: DataFrame, pivots: DataFrame) -> DataFrame:
    """Find most nodes of each large SCC. Pivot choice only affects coverage here, never the final components.

    Each node is labeled with its nearest downstream and upstream pivots, which proves that a path connects the two. If
    these paths put both pivots on the same cycle, the node belongs to their SCC.
    """
    downstream, upstream = map_concurrently(
        links.sparkSession,
        lambda graph: read_saved(compute_bfs_layers(graph, pivots)).drop("hops"),
        [links, _reverse_links(links)],
    )
    pivot_pairs = upstream.toDF("entity_id", "src_id").join(
        downstream.toDF("entity_id", "dst_id").hint("merge"), "entity_id"
    )
    pivot_pairs = materialize(pivot_pairs)
    pivot_components = materialize(
        _split_into_groups(materialize(_drop_self_loops(pivot_pairs).distinct()))
    )
    with_leaders = _join_endpoint_column(pivot_pairs, pivot_components, "leader")
    core_members = with_leaders.where(
        "coalesce(src_leader, src_id) = coalesce(dst_leader, dst_id)"
    )
    return materialize(
        core_members.selectExpr("entity_id", "coalesce(src_leader, src_id) AS leader")
    )


def _split_into_groups(links: DataFrame) -> DataFrame:
    """Decompose a graph into subgraphs that share no cycle, until each is a single SCC or has no edges left.

    Each node is labeled with its minimum downstream and upstream priorities. If they are equal, it is in the same SCC
    as the node with that priority. An edge whose endpoints have different labels cannot be on a cycle and is dropped.
    All subgraphs are split at once, and random priorities split a chain of SCCs in a logarithmic number of iterations.
    """
    components = [links.toDF("entity_id", "leader").where("false")]
    while (
        trimmed := save(filter_valid_edges(links, _find_cycle_candidates(links)))
    ).row_count:
        labels = _propagate_min_priorities(trimmed.rows, seed=len(components))
        resolved = labels.where("ahead = behind").selectExpr(
            "entity_id", "ahead AS leader"
        )
        components.append(
            _assign_group_ids(resolved).selectExpr("entity_id", "group_id AS leader")
        )
        unresolved = labels.where("ahead != behind").selectExpr(
            "entity_id", "struct(ahead, behind) AS pair"
        )
        same_label_links = _join_endpoint_column(
            trimmed.rows, unresolved, "pair"
        ).where("src_pair = dst_pair")
        links = materialize(same_label_links.select("src_id", "dst_id"))
    return union_all(components)


def _propagate_min_priorities(links: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum downstream (`ahead`) and upstream (`behind`) priority.

    Hashing a 64-bit id is one-to-one, so priorities never tie.
    """
    ids = expand_edge_directions(links).select("entity_id").distinct()
    priorities = save(
        ids.selectExpr(
            "entity_id", "0L AS hops", f"xxhash64({seed}, entity_id) AS target_id"
        )
    )

    def find_min_priority(graph: DataFrame) -> DataFrame:
        return find_shortest_routes(
            graph.selectExpr("*", "0L AS length"), priorities
        ).drop("hops")

    downstream, upstream = map_concurrently(
        links.sparkSession, find_min_priority, [links, _reverse_links(links)]
    )
    return materialize(
        downstream.toDF("entity_id", "ahead").join(
            upstream.toDF("entity_id", "behind"), "entity_id"
        )
    )
