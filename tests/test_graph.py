"""Test the graph operators against brute-force search."""

import random

import pytest
from pyspark.sql.functions import col, udf

from instar.operators import chains, connectivity, paths, propagation
from instar.operators.components import connected_components
from instar.queries import graph, graph_sql
from tests.graphs import (
    generate_graph,
    distances_from,
    make_edge_rows,
    simple_paths,
    build_adjacency_list,
)
from tests.helpers import to_multiset, create_df, run_sql, to_tuples

RANKS_SCHEMA = "entity_id bigint, stage_rank int"


def expected_cycle_groups(edges):
    successors = build_adjacency_list(edges)
    reachable = {node: distances_from(node, successors) for node in successors}
    components = {
        node: [other for other in reachable[node] if node in reachable.get(other, ())]
        for node in reachable
    }
    return [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def expected_routes(entity_ids, edges, top_rank_ids):
    successors = build_adjacency_list(
        [edge for edge in edges if edge[0] in entity_ids and edge[2] in entity_ids]
    )
    routes = []
    for node in entity_ids:
        candidates = [
            (hops, target)
            for target, hops in distances_from(node, successors).items()
            if target in top_rank_ids
        ]
        routes.append((node, *min(candidates, default=(None, None))))
    return routes


def get_node_ids(edges):
    return sorted(
        {
            node
            for source, _, target in edges
            for node in (source, target)
            if node is not None
        }
    )


def make_ring_edges(n_rings, ring_size):
    return [
        (ring * ring_size + offset, ring * ring_size + (offset + 1) % ring_size)
        for ring in range(n_rings)
        for offset in range(ring_size)
    ]


GRAPH_CASES = {
    "a long line and ring": generate_graph(seed=1, line_length=200),
    "many small rings": make_edge_rows(make_ring_edges(500, 10)),
    "a chain of rings": make_edge_rows(
        make_ring_edges(12, 3) + [(3 * ring, 3 * ring + 4) for ring in range(11)]
    ),
    "no cycle": make_edge_rows(
        (a, b) for a in range(40) for b in range(a + 1, 40) if (a * b) % 7 < 2
    ),
}


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_strongly_connected_components_match_brute_force(spark, shape):
    actual_df = connectivity.find_strongly_connected_components(
        create_df(spark, "edges", GRAPH_CASES[shape])
    )
    assert to_multiset(actual_df) == to_multiset(
        expected_cycle_groups(GRAPH_CASES[shape])
    )


def test_connected_components_ignore_direction_duplicates_self_loops_and_nulls(spark):
    edges = [
        (9, 4),
        (4, 9),
        (9, 4),
        (7, 9),
        (2, 2),
        (None, 7),
        (5, None),
        (2**63 - 1, -(2**63)),
    ]
    actual_df = connected_components(
        create_df(spark, "one bigint, other bigint", edges)
    )
    assert to_multiset(actual_df) == to_multiset(
        [(9, 4), (7, 4), (2**63 - 1, -(2**63))]
    )


def test_scc_extending_beyond_dense_core_is_not_split(spark):
    clique = [(a, b) for a in range(40) for b in range(40)]
    peripheral_edges = [
        (39, 100),
        *[(node, node + 1) for node in range(100, 160)],
        (160, 1),
        (130, 999),
    ]
    edges = make_edge_rows(clique + peripheral_edges)
    assert to_multiset(
        connectivity.find_strongly_connected_components(
            create_df(spark, "edges", edges)
        )
    ) == to_multiset(expected_cycle_groups(edges))


def test_large_sccs_are_contracted_before_graph_is_split(spark, monkeypatch):
    rng = random.Random(5)
    size = 400
    split_edge_counts = []
    start_ids = range(0, 4 * size, size)
    members = [
        (start_id + offset, start_id, size)
        for start_id in start_ids
        for offset in range(size)
    ]
    internal_edges = [
        (node, start_id + rng.randrange(size))
        for node, start_id, _ in members
        for _ in range(20)
    ]
    edges = make_edge_rows(
        make_ring_edges(4, size)
        + internal_edges
        + [(start_id - 1, start_id) for start_id in start_ids[1:]]
    )
    original_split = connectivity._split_into_groups
    monkeypatch.setattr(
        connectivity,
        "_split_into_groups",
        lambda edges_df: split_edge_counts.append(edges_df.count())
        or original_split(edges_df),
    )
    assert to_multiset(
        connectivity.find_strongly_connected_components(
            create_df(spark, "edges", edges)
        )
    ) == to_multiset(members)
    assert sum(split_edge_counts) < len(edges) / 10


def test_bfs_with_wide_frontier_scans_edges_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    parent_udf = udf(lambda node: read_count.add(1) or node // 3, "bigint")
    tree_df = spark.range(1, 81).select(
        col("id").alias("src_id"), parent_udf("id").alias("dst_id")
    )
    layers = propagation.compute_bfs_layers(
        tree_df, create_df(spark, "entity_id bigint", [(0,)])
    )
    assert [layer.row_count for layer in layers] == [1, 2, 6, 18, 54, 0]
    assert read_count.value == 80


def test_weakly_connected_components_with_long_path_and_cycle(spark):
    edges = generate_graph(seed=2, line_length=300)
    entity_ids = {*get_node_ids(edges)[5:], 7}
    valid_edges = [
        (source, target)
        for source, _, target in edges
        if {source, target} <= entity_ids
    ]
    neighbors = build_adjacency_list(
        make_edge_rows(valid_edges + [pair[::-1] for pair in valid_edges])
    )
    components = {node: distances_from(node, neighbors) for node in entity_ids}
    actual_df = connectivity.find_weakly_connected_components(
        create_df(spark, "entities", zip(entity_ids)), create_df(spark, "edges", edges)
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ]
    )


def test_shortest_paths_to_rank_on_long_path(spark):
    edges = generate_graph(seed=3, line_length=40) + make_edge_rows(
        (node, node + 1) for node in range(500)
    )
    entity_ids = set(get_node_ids(edges)[5:])
    top_rank_ids = {
        500,
        *random.Random(3).sample(sorted(entity_ids - set(range(500))), 30),
    }
    actual_df = connectivity.find_shortest_paths_to_rank(
        create_df(spark, "entities", zip(entity_ids)),
        create_df(spark, "edges", edges),
        create_df(spark, RANKS_SCHEMA, [(entity_id, 6) for entity_id in top_rank_ids]),
        rank=6,
    )
    assert to_multiset(actual_df) == to_multiset(
        expected_routes(entity_ids, edges, top_rank_ids)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_reachability_queries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = to_tuples(run_sql(data_dir, "SELECT src_id, edge_pos, dst_id FROM edges"))
    ranks = dict(to_tuples(run_sql(data_dir, graph_sql.ENTITY_RANK)))
    top_rank_ids = {node for node, rank in ranks.items() if rank == 6}
    assert to_multiset(graph.cycle_groups(spark, data_dir)) == to_multiset(
        expected_cycle_groups(edges)
    )
    assert to_multiset(graph.hops_to_top_stage(spark, data_dir)) == to_multiset(
        expected_routes(ranks, edges, top_rank_ids)
    )


@pytest.mark.parametrize("max_depth", [2, 3, 4, 5, 6])
def test_bounded_and_longest_paths_match_brute_force(spark, max_depth):
    edges = [edge for seed in range(4, 10) for edge in generate_graph(seed)]
    successors = build_adjacency_list(edges)
    roots = successors.keys() - {target for _, _, target in edges}
    paths_per_root = [
        list(simple_paths((root,), successors, max_depth)) for root in roots
    ]
    edges_df = create_df(spark, "edges", edges)
    assert to_multiset(
        paths.find_bounded_paths(edges_df, max_depth).select("path")
    ) == to_multiset([(p,) for root_paths in paths_per_root for p in root_paths])
    assert to_multiset(
        paths.find_longest_paths(edges_df, max_depth).select("path")
    ) == to_multiset([(max(root_paths, key=len),) for root_paths in paths_per_root])


def test_dense_graph_chains_are_computed_without_enumeration(spark):
    width = 30
    layers = [range(rank * width, (rank + 1) * width) for rank in range(7)]
    edges = make_edge_rows(
        (a, b)
        for lower, upper in zip(layers, layers[1:], strict=False)
        for a in lower
        for b in upper
    )
    ranks = [
        (node, rank) for rank, layer in enumerate(layers) for node in layer if rank
    ]
    advancing_df = chains.filter_advancing_edges(
        create_df(spark, "edges", edges), create_df(spark, RANKS_SCHEMA, ranks)
    )
    assert to_multiset(chains.count_chains(advancing_df)) == to_multiset(
        [(root, width**6, 7, 7) for root in layers[0]]
    )
    first_nodes = tuple(layer[0] for layer in layers[1:])
    assert to_multiset(
        chains.find_longest_chains(advancing_df).select("path")
    ) == to_multiset([((r, *first_nodes),) for r in layers[0]])


def test_longest_chains_when_rank_count_exceeds_ranks_per_plan(spark):
    rng = random.Random(11)
    rank_by_node = {node: node % (chains.RANKS_PER_PLAN + 3) for node in range(90)}
    edges = make_edge_rows((rng.randrange(90), rng.randrange(90)) for _ in range(500))
    successors = build_adjacency_list(
        [edge for edge in edges if rank_by_node[edge[2]] > rank_by_node[edge[0]]]
    )
    roots = successors.keys() - {
        target for targets in successors.values() for target in targets
    }
    ranks_df = create_df(
        spark,
        RANKS_SCHEMA,
        [(node, rank) for node, rank in rank_by_node.items() if rank],
    )
    actual_df = chains.find_longest_chains(
        chains.filter_advancing_edges(create_df(spark, "edges", edges), ranks_df)
    ).select("path")
    assert to_multiset(actual_df) == to_multiset(
        [(max(simple_paths((root,), successors, 99), key=len),) for root in roots]
    )


def test_cycle_within_single_rank_produces_no_chains(spark):
    edges_df = create_df(
        spark, "edges", make_edge_rows((node, (node + 1) % 142) for node in range(142))
    )
    ranks_df = create_df(spark, RANKS_SCHEMA, [(node, 3) for node in range(142)])
    assert (
        to_tuples(
            chains.find_longest_chains(
                chains.filter_advancing_edges(edges_df, ranks_df)
            )
        )
        == []
    )
