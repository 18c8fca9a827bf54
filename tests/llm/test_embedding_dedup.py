"""Test cover tree invariants and check that traversal exactly matches a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from instar.llm import cover_tree, embedding_dedup, queries
from instar.llm.queries_sql import EMBEDDING_DUPLICATES
from tests.helpers import to_multiset, create_df, to_tuples
from tests.llm.brute_force import (
    run_corpus_sql,
    cluster_vectors,
    find_similar_vector_pairs,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def generate_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(8, dimensions))
    noise_scale = rng.choice([1e-9, 0.01, 0.1, 0.2, 1], (count, 1))
    points = centers[rng.integers(0, 8, count)] + noise_scale * rng.normal(
        size=(count, dimensions)
    )
    return points * rng.uniform(0.1, 9, (count, 1))


def get_block_join_sizes(embeddings, threshold, block_size):
    """Return the number of blocks shuffled and block pairs compared for each pair of block groups."""
    _, comparison_groups = embedding_dedup._plan_comparisons(
        embeddings, threshold, block_size
    )
    sizes = comparison_groups.agg(
        F.count("*").alias("blocks"), F.sum(size("partners")).alias("pairs")
    )
    return to_tuples(sizes.select("blocks", "pairs"))


def test_cover_tree_nesting_covering_and_separation_invariants():
    tree = cover_tree.build_cover_tree(generate_clustered_vectors(0, 400, 5))
    assert sorted(tree.rows) == list(range(400))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children, _ = tree.children(np.array([node]))
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        members = tree.points[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            tree.radius[node], abs=1e-6
        )
        cover_radius = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centers = tree.points[tree.start[children]]
        distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.radius[children].max() <= cover_radius < distances.min()


@pytest.mark.parametrize("dimensions", [1, 2, 6, 64])
@pytest.mark.parametrize("cosine", [-0.5, 0.9, 0.98, 0.99999])
def test_traversal_matches_brute_force(dimensions, cosine):
    points = generate_clustered_vectors(dimensions, 700, dimensions)
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    left = cover_tree.build_cover_tree(points[:300])
    right = cover_tree.CoverTree.from_bytes(
        cover_tree.build_cover_tree(points).to_bytes(points)
    )
    assert (
        cover_tree.compute_link_matrix(left, right, cosine)
        == (normalized[:300] @ normalized.T >= cosine)
    ).all()


def test_float32_tree_serialization_is_lossless():
    vectors = generate_clustered_vectors(2, 300, 64).astype(np.float32)
    tree = cover_tree.build_cover_tree(vectors)
    serialized = tree.to_bytes(vectors)
    assert len(serialized) < tree.points.nbytes
    assert all(map(np.array_equal, cover_tree.CoverTree.from_bytes(serialized), tree))


@pytest.mark.parametrize("block_size", [4, 16, 2048])
def test_degrees_and_components_match_brute_force(spark, block_size, large_data_plans):
    vectors = generate_clustered_vectors(1, 300, 4).astype(np.float32).tolist()
    vectors += (
        [vectors[0]] * 150
        + INVALID_EMBEDDINGS * 2
        + [[1.0, 0.0], [2.0, -0.0], [1.0, 0.0, 0.0]] * 3
    )
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, [1, 1, 1, 2, None][vec_id % 5])
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS space", "1 AS id", "1 AS n_links"
    )
    assert to_multiset(
        embedding_dedup.find_near_duplicate_vectors(embeddings, 0.98, block_size)
    ) == to_multiset(cluster_vectors(rows, 0.98))


def test_finds_chained_pairs_and_prunes_distant_blocks(spark):
    rows = [(n, [math.cos(n / 20), math.sin(n / 20)], 0) for n in range(100)]
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA.replace("float", "double"), rows)
    assert to_multiset(
        embedding_dedup.find_similar_pairs(embeddings, 0.98, block_size=5)
    ) == to_multiset(find_similar_vector_pairs(rows, 0.98))
    assert (
        sum(pairs for _, pairs in get_block_join_sizes(embeddings, 0.98, block_size=5))
        < 20 * 21 / 2 / 2
    )


def test_blocks_are_shuffled_once_per_block_group_and_join_groups_are_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SHELF_VALUES", 5 * 2 * 4)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.random.default_rng(3).normal(size=(400, 4)).tolist()
        )
    ]
    blocks, pairs = np.array(
        get_block_join_sizes(
            create_df(spark, EMBEDDINGS_SCHEMA, rows), -1, block_size=2
        )
    ).T
    assert pairs.sum() == 200 * 201 / 2
    assert (blocks.max(), blocks.sum()) == (2 * 5, 200 * 200 / 5)


def test_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [
        (3, [1.0, 0.0], 0),
        (3, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
        (1, [0.0, 2.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    result = embedding_dedup.find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, rows)
    )
    assert to_multiset(result) == {
        (3, 1, 1, False): 3,
        (1, 1, 1, True): 1,
        (None, 0, None, True): 1,
    }
    assert (
        to_tuples(
            embedding_dedup.find_near_duplicate_vectors(
                create_df(spark, EMBEDDINGS_SCHEMA, [])
            )
        )
        == []
    )


def test_query_on_sample_embeddings(spark, sample_dir):
    assert to_multiset(queries.embedding_duplicates(spark, sample_dir)) == to_multiset(
        run_corpus_sql(sample_dir, EMBEDDING_DUPLICATES)
    )
