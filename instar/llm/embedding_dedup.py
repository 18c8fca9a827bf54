"""Exact cosine similarity self-join of embeddings within each label, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Each label's distinct vectors are sorted for locality and split into blocks of
bounded size, with one cover tree per block. Spark performs the first traversal step: it prunes block pairs whose root
balls are too far apart and distributes the rest to tasks that traverse both trees. Consecutive blocks form a shard
(the `shelf` column). Each task handles the candidate pairs between two shards, so a block is shuffled once per shard
it is compared with.

Pruning is ineffective for uniformly distributed high-dimensional vectors. In that case the cost of an exact result is
quadratic in the number of vectors per label, although no task ever holds more than two shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from instar.llm.batches import make_batch_builder, stored_steps
from instar.llm.cover_tree import (
    CoverTree,
    build_cover_tree,
    cosine_to_max_distance,
    compute_link_matrix,
)
from instar.operators.components import connected_components, with_component
from instar.operators.ordering import with_row_number
from instar.operators.skew import join_lookup
from instar.runtime.scratch import materialize, save

BLOCK_SIZE = 2048
# Maximum number of vector elements in a multi-block shard.
SHELF_VALUES = 2**22
# Shards are made smaller if there would otherwise be fewer than this many shard pairs per core.
COMPARISON_GROUPS_PER_CORE = 2

_COMPARISON_GROUP_KEY = ["space", "shelf", "other_shelf"]


def find_near_duplicate_vectors(
    embeddings: DataFrame, cosine: float = 0.98, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding, label) rows, returning (vec_id, n_links, component_id, kept) for each.

    Two rows are linked if they share a label and their double-precision cosine similarity is at least `cosine`.
    `n_links` is the row's degree, `component_id` is the minimum id in its connected component, and `kept` is true if
    that is the row's own id. Tasks emit counts and a spanning forest, so n near-duplicates do not produce n^2 rows.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite element. Vectors with different dimensions are never linked. A row with a null id has no component and is
    kept. Rows with the same id count as separate vectors in the same component. Other columns are ignored.
    """
    schema = "space string, position bigint, n_links bigint, id bigint, other_id bigint"
    make_batch = make_batch_builder(schema)

    def summarize_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, left, right, links in _compare_block_pairs(batches, cosine):
            min_ids_by_side = _find_min_connected_ids(links, left["ids"], right["ids"])
            sides = [
                (left, right, links, min_ids_by_side[0]),
                (right, left, links.T, min_ids_by_side[1]),
            ]
            for src, dst, adjacency, min_ids in sides[: 1 if left is right else 2]:
                rows = np.flatnonzero(adjacency.any(axis=1))
                counts = adjacency[rows] @ dst["copies"]
                yield make_batch(
                    [space] * len(rows),
                    src["positions"][rows],
                    counts,
                    src["ids"][rows],
                    min_ids[rows],
                )

    with stored_steps(embeddings.sparkSession) as outer_scope:
        members, comparison_groups = _plan_comparisons(embeddings, cosine, block_size)
        link_summary = materialize(
            comparison_groups.applyInArrow(summarize_links, schema)
        )
        components = connected_components(
            link_summary.select("id", "other_id").union(members.select("vec_id", "id"))
        )
        link_counts = link_summary.groupBy("space", "position").agg(
            F.sum("n_links").alias("n_links")
        )
        members_with_counts = join_lookup(
            members, link_counts, ["space", "position"], "left"
        )
        result = with_component(members_with_counts, "vec_id", components).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "component AS component_id",
            "vec_id <=> component AS kept",
        )
        return save(result, outer_scope).rows


def find_similar_pairs(
    embeddings: DataFrame, cosine: float = 0.98, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the links used by `find_near_duplicate_vectors` as (vec_id, other_id) pairs, lower id first.

    Exact duplicates are paired only with the minimum id in their group, which represents them in all other pairs.
    """
    schema = "vec_id bigint, other_id bigint"
    make_batch = make_batch_builder(schema)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, left, right, links in _compare_block_pairs(batches, cosine):
            left_rows, right_rows = np.nonzero(
                np.triu(links) if left is right else links
            )
            endpoints = left["ids"][left_rows], right["ids"][right_rows]
            yield make_batch(np.minimum(*endpoints), np.maximum(*endpoints))

    with stored_steps(embeddings.sparkSession) as outer_scope:
        members, comparison_groups = _plan_comparisons(embeddings, cosine, block_size)
        exact_duplicates = members.where("id != vec_id").select("id", "vec_id")
        return save(
            comparison_groups.applyInArrow(emit_pairs, schema).union(exact_duplicates),
            outer_scope,
        ).rows


def _plan_comparisons(
    embeddings: DataFrame, cosine: float, block_size: int
) -> tuple[DataFrame, GroupedData]:
    """Return each row with its distinct vector's `space`, `position`, `id` and `copies`, and the blocks to compare."""
    if not -1 <= cosine <= 1 or block_size < 1:
        raise ValueError(
            "the cosine must be from -1 to 1, and a block must hold at least one vector"
        )
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
    space_expr = (
        f"IF({is_valid}, concat(size(embedding), ' ', string(label)), NULL) AS space"
    )
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", space_expr)
    grouped = rows.where("space IS NOT NULL").groupBy("space", "embedding")
    # Locality-sensitive sort key: vectors with similar directions mostly agree on which adjacent element is larger.
    sort_key = expr(
        "transform(slice(embedding, 2, 64), (x, i) -> x > embedding[i]) AS rises"
    )
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("id"), count("*").alias("copies")).select(
            "*", sort_key
        )
    )
    numbered = materialize(
        with_row_number(distinct, ["space"], ["rises", "id"]).drop("rises")
    )
    members = materialize(
        join_lookup(rows, numbered, ["space", "embedding"], "left").drop("embedding")
    )
    blocks = materialize(
        _build_cover_trees(
            numbered.withColumn("block", expr(f"(position - 1) DIV {block_size}"))
        )
    )
    return members, _group_block_pairs(blocks, cosine, block_size)


def _build_cover_trees(vectors: DataFrame) -> DataFrame:
    schema = """space string, block bigint, center array<double>, radius double,
        content struct<tree: binary, positions: array<bigint>, ids: array<bigint>, copies: array<bigint>>"""
    make_batch = make_batch_builder(schema)

    def build_block_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        values = pc.list_flatten(table["embedding"]).to_numpy()
        matrix = (
            values if values.dtype == np.float32 else values.astype(float)
        ).reshape(len(table), -1)
        tree = build_cover_tree(matrix)
        content = (
            tree.to_bytes(matrix),
            *(table[name].to_numpy() for name in ("position", "id", "copies")),
        )
        key = [[table[name][0].as_py()] for name in ("space", "block")]
        return pa.table(make_batch(*key, [tree.points[0]], tree.radius[:1], [content]))

    return vectors.groupBy("space", "block").applyInArrow(build_block_tree, schema)


def _find_candidate_block_pairs(roots: DataFrame, cosine: float) -> DataFrame:
    """Return the block pairs, including self-pairs, whose root balls are within the distance threshold."""
    other_roots = roots.toDF("space", "other_block", "other_center", "other_radius")
    distance = "sqrt(aggregate(zip_with(center, other_center, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    return (
        join_lookup(roots, other_roots, ["space"])
        .where(
            f"block <= other_block AND {distance} <= radius + other_radius + {cosine_to_max_distance(cosine)}"
        )
        .selectExpr("space", "block", "other_block", "size(center) AS dimensions")
    )


def _group_block_pairs(
    blocks: DataFrame, cosine: float, block_size: int
) -> GroupedData:
    """Group candidates by shard pair, with one row per required block holding its `content` and `partners`."""
    pairs = save(_find_candidate_block_pairs(blocks.drop("content"), cosine))
    min_groups = (
        COMPARISON_GROUPS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    )
    shard_size = f"greatest(1, least({SHELF_VALUES // block_size} DIV dimensions, {math.isqrt(pairs.row_count // min_groups)}))"
    assignments = materialize(
        pairs.rows.selectExpr(
            "*",
            f"block DIV {shard_size} AS shelf",
            f"other_block DIV {shard_size} AS other_shelf",
        )
        .selectExpr(
            *_COMPARISON_GROUP_KEY,
            "stack(2, block, other_block, other_block, NULL) AS (block, partner)",
        )
        .groupBy(*_COMPARISON_GROUP_KEY, "block")
        .agg(collect_list("partner").alias("partners"))
    )
    return join_lookup(
        assignments, blocks.select("space", "block", "content"), ["space", "block"]
    ).groupBy(*_COMPARISON_GROUP_KEY)


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch], cosine: float
) -> Iterator[tuple[str, dict, dict, np.ndarray]]:
    """Yield (space, left block, right block, link matrix) for each block pair in a group, excluding self-links."""

    def deserialize_block(content: pa.StructScalar) -> dict:
        arrays = {
            name: content[name].values.to_numpy()
            for name in ("positions", "ids", "copies")
        }
        return arrays | {"tree": CoverTree.from_bytes(content["tree"].as_py())}

    table = pa.Table.from_batches(batches)
    blocks_by_id = dict(
        zip(
            table["block"].to_pylist(),
            map(deserialize_block, table["content"]),
            strict=True,
        )
    )
    space = table["space"][0].as_py()
    for left, partners in zip(
        blocks_by_id.values(), table["partners"].to_pylist(), strict=True
    ):
        for right in map(blocks_by_id.get, partners):
            links = compute_link_matrix(left["tree"], right["tree"], cosine)
            if left is right:
                links = np.triu(links, 1)
                links |= links.T
            yield space, left, right, links


def _find_min_connected_ids(
    links: np.ndarray, ids: np.ndarray, other_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable id for each row and each column of a link matrix, using breadth-first search."""
    min_ids = ids.copy()
    other_min_ids = other_ids.copy()
    unvisited = links.any(axis=1)
    while unvisited.any():
        rows = np.zeros(len(ids), bool)
        columns = np.zeros(len(other_ids), bool)
        row_frontier = [unvisited.argmax()]
        while len(row_frontier):
            rows[row_frontier] = True
            column_frontier = np.flatnonzero(links[row_frontier].any(axis=0) & ~columns)
            columns[column_frontier] = True
            row_frontier = np.flatnonzero(links[:, column_frontier].any(axis=1) & ~rows)
        min_ids[rows] = other_min_ids[columns] = min(
            ids[rows].min(), other_ids[columns].min()
        )
        unvisited &= ~rows
    return min_ids, other_min_ids
