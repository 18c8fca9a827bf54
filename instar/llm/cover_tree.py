"""Cover tree construction and dual-tree traversal for blocks of unit vectors.

Each node is a ball centered on one of its points. Its children cover it with balls of half the radius, whose centers
are separated by more than that half radius. The first child shares its parent's center (Beygelzimer, Kakade and
Langford). For unit vectors, a cosine similarity of at least c equals a Euclidean distance of at most sqrt(2 - 2c).
"""

import io
import math
from typing import NamedTuple

import numpy as np

from instar.llm.arrays import get_parent_indices, concat_ranges

# Rounding error near 0 of distances derived from dot products. Bounds are padded so they never decide borderline pairs.
_ROUNDING_TOLERANCE = 1e-6


class CoverTree(NamedTuple):
    """Array-backed cover tree rooted at node 0. Each node covers `points[start:stop]`, centered on the first point.

    A node's children range from its `first_child` up to the next node's `first_child`; a leaf holds a single point.
    `rows` maps each point to its input row index.
    """

    points: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and each child's parent index into `nodes`. A leaf counts as its own child."""
        counts = self.first_child[nodes + 1] - self.first_child[nodes]
        output_counts = np.maximum(counts, 1)
        return concat_ranges(
            np.where(counts > 0, self.first_child[nodes], nodes), output_counts
        ), get_parent_indices(output_counts)

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input row indices covered by `nodes` and, for each row, the index of its node in `nodes`."""
        counts = self.stop[nodes] - self.start[nodes]
        return self.rows[concat_ranges(self.start[nodes], counts)], get_parent_indices(
            counts
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes] == 1

    def to_bytes(self, vectors: np.ndarray) -> bytes:
        """Serialize the tree, storing the original `vectors` instead of `points`, which are often twice the size."""
        np.savez(
            buffer := io.BytesIO(), **self._replace(points=vectors[self.rows])._asdict()
        )
        return buffer.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "CoverTree":
        tree = CoverTree(**np.load(io.BytesIO(data)))
        return tree._replace(points=_normalize_vectors(tree.points))


def cosine_to_max_distance(cosine: float) -> float:
    """Return the distance beyond which two unit vectors are guaranteed to have a similarity below `cosine`."""
    return math.sqrt(2 - 2 * cosine) + 3 * _ROUNDING_TOLERANCE


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    """Build a cover tree breadth-first over the normalized vectors. All vectors must be finite and nonzero."""
    points = _normalize_vectors(vectors)
    rows = np.arange(len(points))
    spans = [(0, len(points))]
    radii = []
    first_child = []
    for start, stop in spans:
        first_child.append(len(spans))
        if stop - start == 1:
            radii.append(0.0)
            continue
        node_points = points[rows[start:stop]]
        radii.append(_cosines_to_distances(node_points @ node_points[0]).max())
        groups = _split_into_balls(node_points, radii[-1])
        rows[start:stop] = rows[start:stop][np.concatenate(groups)]
        ends = start + np.cumsum([len(group) for group in groups])
        spans += zip([start, *ends[:-1]], ends, strict=True)
    starts, stops = np.array(spans).T
    return CoverTree(
        points[rows],
        rows,
        starts,
        stops,
        np.array(radii),
        np.array([*first_child, len(spans)]),
    )


def compute_link_matrix(
    tree_a: CoverTree, tree_b: CoverTree, cosine: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of input rows whose cosine similarity is at least `cosine`.

    Traverses both trees together, one level at a time. A node pair is pruned if the distance between its centers
    exceeds the distance threshold plus both radii, and fully linked if it is below the threshold minus both radii. Only
    nodes in undecided pairs are expanded to the next level. Leaf pairs are compared directly by cosine similarity.
    """
    links = np.zeros((len(tree_a.rows), len(tree_b.rows)), bool)
    nodes_a = np.array([0])
    nodes_b = np.array([0])
    active = np.ones((1, 1), bool)
    while active.any():
        cosines = (
            tree_a.points[tree_a.start[nodes_a]]
            @ tree_b.points[tree_b.start[nodes_b]].T
        )
        margin = _cosines_to_distances(cosines) - math.sqrt(2 - 2 * cosine)
        undecided = np.abs(margin, out=margin) <= tree_a.radius[nodes_a, None] + (
            tree_b.radius[nodes_b] + 3 * _ROUNDING_TOLERANCE
        )
        undecided &= ~(tree_a.is_leaf(nodes_a)[:, None] & tree_b.is_leaf(nodes_b))

        a, b, accepted = _prune_unpaired_nodes(
            nodes_a, nodes_b, active & ~undecided & (cosines >= cosine)
        )
        (rows_a, parents_a), (rows_b, parents_b) = tree_a.members(a), tree_b.members(b)
        links[np.ix_(rows_a, rows_b)] |= accepted[parents_a][:, parents_b]

        a, b, pending = _prune_unpaired_nodes(nodes_a, nodes_b, active & undecided)
        (nodes_a, parents_a), (nodes_b, parents_b) = tree_a.children(
            a
        ), tree_b.children(b)
        active = pending[parents_a][:, parents_b]
    return links


def _prune_unpaired_nodes(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop nodes that have no pair in `mask`, returning the remaining nodes and the corresponding submatrix."""
    left_mask = mask.any(axis=1)
    right_mask = mask.any(axis=0)
    return left[left_mask], right[right_mask], mask[left_mask][:, right_mask]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision. Rescaling first avoids overflow and underflow when squaring."""
    vectors_f64 = vectors.astype(float)
    scaled = vectors_f64 / np.abs(vectors_f64).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_into_balls(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition a node's points into balls of the next smaller power-of-two radius, listing each center first."""
    uncovered = np.arange(len(points))
    if radius <= _ROUNDING_TOLERANCE:
        return list(uncovered[:, None])
    level_radius = 2.0 ** (math.ceil(math.log2(radius - _ROUNDING_TOLERANCE / 2)) - 1)
    groups = []
    while len(uncovered):
        in_ball = (
            _cosines_to_distances((points @ points[uncovered[0]])[uncovered])
            <= level_radius
        )
        in_ball[0] = True
        groups.append(uncovered[in_ball])
        uncovered = uncovered[~in_ball]
    return groups
