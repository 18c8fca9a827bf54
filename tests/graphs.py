"""Brute-force reference implementations of graph algorithms in pure Python."""

import random
from collections import defaultdict


def build_adjacency_list(edges) -> dict:
    """Map each source to its targets in edge_pos order, given rows of (src_id, edge_pos, dst_id)."""
    successors = defaultdict(list)
    for source, _, target in sorted(edge[:3] for edge in edges if edge[2] is not None):
        successors[source].append(target)
    return dict(successors)


def distances_from(start, successors: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in successors.get(node, []):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def simple_paths(path: tuple, successors: dict, max_depth: int):
    """Yield all simple paths of at most `max_depth` nodes that extend `path`, depth-first in successor order."""
    for target in dict.fromkeys(successors.get(path[-1], [])):
        if len(path) < max_depth and target not in path:
            yield (*path, target)
            yield from simple_paths((*path, target), successors, max_depth)


def make_edge_rows(pairs) -> list[tuple]:
    return [
        (source, position, target) for position, (source, target) in enumerate(pairs)
    ]


def generate_graph(seed: int, line_length: int = 0) -> list[tuple]:
    """Generate small random graphs with loops, duplicate edges and null targets, plus an optional path and cycle."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-(10**12), 10**12), 5000))
    pairs = []
    for _ in range(25):
        nodes = [next(ids) for _ in range(rng.randint(1, 14))]
        pairs += [
            (rng.choice(nodes), rng.choice([*nodes, None]))
            for _ in range(rng.randint(1, 2 * len(nodes)))
        ]
    for is_cycle in (False, True):
        nodes = [next(ids) for _ in range(line_length)]
        pairs += zip(nodes, nodes[1:] + nodes[:is_cycle], strict=False)
    return make_edge_rows(rng.sample(pairs, len(pairs)))
