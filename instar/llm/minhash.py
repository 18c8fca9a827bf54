"""Near-duplicate document clustering with MinHash locality-sensitive hashing (LSH).

MinHash bands generate candidate pairs, odd sketches filter them, and full shingle sets verify them. To avoid O(n^2)
comparisons for a group of n duplicates, matches are found in three steps:

1. Deduplicate identical texts.
2. Pick a leader for each band and compare each text with the few leaders of its bands that are closest by sketch
   distance. This takes linear time and connects nearly every group.
3. Exhaustively compare the remaining texts that share a band but are in different components. Comparisons run on
   blocks of bounded size, so a text is shuffled once per block rather than once per candidate pair.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, first, row_number

from instar.llm.arrays import Lists
from instar.llm.batches import (
    make_batch_builder,
    split_batches,
    map_column,
    stored_steps,
    text_or_empty,
)
from instar.llm.similarity import Threshold
from instar.llm.sketches import (
    SKETCH_WORDS,
    compute_band_keys,
    choose_band_width,
    max_sketch_distance,
    compute_minhash_samples,
    encode_shingles,
    compute_odd_sketches,
    compute_intersection_sizes,
    hash_shingles,
    compute_hamming_distances,
)
from instar.operators.components import connected_components, with_component
from instar.operators.skew import join_lookup, join_many
from instar.runtime.scratch import materialize, save

CLOSEST_LEADERS = 3
# Target number of shingles per block. Each text counts as at least 1/512 of a block.
BLOCK_SHINGLES = 2**17

_LINK_SCHEMA = "one bigint, other bigint"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (lowest connected id) and kept (doc_id is that id) for each row.

    Each document is a set of shingles of `shingle_words` consecutive words, with A-Z lowercased; a shorter text is a
    single shingle. Two documents match if the Jaccard similarity of their full sets is at least `similarity`. There are
    no false positives, and a pair exactly at the threshold is missed with probability at most about
    `sketches.MAX_FALSE_NEGATIVE_RATE`.

    Null texts and texts without words match nothing. Rows that share an id count as one document, which can match
    through any of its texts, and each still gets an output row. A row with a null id matches nothing, has no component
    and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    rule = _MatchRule(
        shingle_words, Threshold.of(similarity), max_sketch_distance(similarity)
    )
    with stored_steps(docs.sparkSession) as outer_scope:
        signatures = materialize(
            _compute_signatures(docs, shingle_words, choose_band_width(similarity))
        )
        first_values = [
            first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        ]
        eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_docs = materialize(
            eligible.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *first_values
            )
        )
        components = _Candidates(docs, distinct_docs, rule).components()

        digest_components = with_component(
            distinct_docs.select("digest", "doc_id"), "doc_id", components
        ).drop("doc_id")
        doc_components = join_lookup(
            signatures.select("doc_id", "n_shingles", "digest"),
            digest_components,
            ["digest"],
            "left",
        )
        labelled = _merge_groups_by_id(materialize(doc_components.drop("digest")))
        return save(
            labelled.selectExpr("*", "doc_id <=> component_id AS kept"), outer_scope
        ).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the rows of `docs` with the lowest id in each near-duplicate group, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, shingle_words, similarity)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return Lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()

    def compute_batch_signatures(texts: pa.Array) -> list:
        shingle_sets = hash_shingles(texts, shingle_words)
        samples = compute_minhash_samples(shingle_sets)
        digests = [
            hashlib.sha256(text).digest()
            for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        ]
        return [
            digests,
            shingle_sets.counts,
            to_list_array(compute_band_keys(samples, band_width)),
            to_list_array(compute_odd_sketches(samples)),
        ]

    signature_schema = (
        "digest binary, n_shingles bigint, bands array<bigint>, sketch array<bigint>"
    )
    return map_column(
        docs, text_or_empty(), compute_batch_signatures, signature_schema, ["doc_id"]
    )


def _merge_groups_by_id(df: DataFrame) -> DataFrame:
    """Assign each row a `component_id`, merging components that share a doc_id through different texts."""
    component_bounds = df.groupBy("doc_id").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    with_bounds = join_lookup(df, component_bounds, ["doc_id"], "left")
    merged_components = connected_components(
        with_bounds.where("lowest < highest").select("lowest", "component")
    )
    initial_labels = with_bounds.selectExpr(
        "doc_id", "n_shingles", "coalesce(lowest, doc_id) AS lowest"
    )
    return with_component(initial_labels, "lowest", merged_components).selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    )


@dataclass(frozen=True)
class _MatchRule:
    """Criteria for matching two texts, evaluated on the executors."""

    shingle_words: int
    threshold: Threshold
    max_distance: int

    def holds(
        self, texts: pa.Array, rows: np.ndarray, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return whether the full shingle sets of each pair of texts meet the similarity threshold."""
        shingle_sets = encode_shingles(texts, self.shingle_words)
        overlap = compute_intersection_sizes(shingle_sets, rows, other_rows)
        return self.threshold.is_met(
            overlap, shingle_sets.counts[rows], shingle_sets.counts[other_rows]
        ) & (overlap > 0)

    def linked_groups(self, blocks: pa.Table) -> pa.Table:
        """Return the distinct component pairs connected by a match across two blocks or within a single block."""
        components = blocks["component"].to_numpy()
        block_ids = blocks["block"].to_numpy()
        sketches = (
            pc.list_flatten(blocks["sketch"]).to_numpy().reshape(-1, SKETCH_WORDS)
        )
        left = np.flatnonzero(block_ids == block_ids.min())
        right = np.flatnonzero(block_ids == block_ids.max())
        should_compare = np.less if block_ids.min() == block_ids.max() else np.not_equal
        are_close = (
            compute_hamming_distances(sketches[left], sketches[right])
            <= self.max_distance
        )
        rows, other_rows = np.nonzero(
            are_close & should_compare(components[left, None], components[right])
        )
        candidate_rows, pair_indices = np.unique(
            [left[rows], right[other_rows]], return_inverse=True
        )
        is_similar = self.holds(
            blocks["text"].combine_chunks().take(candidate_rows), *pair_indices
        )
        return pa.table(
            list(
                np.unique(
                    components[candidate_rows][pair_indices[:, is_similar]], axis=1
                )
            ),
            ["one", "other"],
        )


class _Candidates:
    """Distinct texts that share a band with another text. Only these are fetched from the corpus again, in one pass."""

    def __init__(self, docs: DataFrame, distinct_docs: DataFrame, rule: _MatchRule):
        self._rule = rule
        doc_bands = distinct_docs.select("doc_id", explode("bands").alias("band"))
        leader = expr("min_by(doc_id, xxhash64(band, doc_id)) AS leader")
        shared_bands = (
            doc_bands.groupBy("band")
            .agg(leader, count("*").alias("size"))
            .where("size > 1")
            .drop("size")
        )
        self._members = materialize(join_lookup(doc_bands, shared_bands, ["band"]))
        candidate_ids = materialize(self._members.select("doc_id").distinct())
        self._sketches = materialize(
            distinct_docs.select("doc_id", "n_shingles", "sketch").join(
                candidate_ids, "doc_id", "left_semi"
            )
        )
        self._texts = materialize(
            docs.select("doc_id", text_or_empty())
            .join(candidate_ids, "doc_id", "left_semi")
            .distinct()
        )

    def components(self) -> DataFrame:
        initial_components = connected_components(
            self._confirmed(materialize(self._closest_leaders()))
        )
        cross_edges = save(self._links_across(initial_components))
        return (
            connected_components(initial_components.union(cross_edges.rows))
            if cross_edges.row_count
            else initial_components
        )

    def _closest_leaders(self) -> DataFrame:
        pairs = self._members.where("doc_id != leader").selectExpr(
            "doc_id", "leader AS other_doc_id"
        )
        distance = " + ".join(
            f"bit_count(sketch[{word}] ^ other_sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
        distance_window = Window.partitionBy("doc_id").orderBy(
            "distance", "other_doc_id"
        )
        return (
            _join_pair_details(pairs.distinct(), self._sketches, keys_like=pairs)
            .selectExpr("doc_id", "other_doc_id", f"{distance} AS distance")
            .where(col("distance") <= self._rule.max_distance)
            .withColumn("place", row_number().over(distance_window))
            .where(col("place") <= CLOSEST_LEADERS)
            .select("doc_id", "other_doc_id")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        build_batch = make_batch_builder(_LINK_SCHEMA)
        rule = self._rule

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text", "other_text"):
                texts = pa.concat_arrays([chunk["text"], chunk["other_text"]])
                rows = np.arange(chunk.num_rows)
                yield build_batch(chunk["doc_id"], chunk["other_doc_id"]).filter(
                    rule.holds(texts, rows, rows + len(rows))
                )

        return _join_pair_details(pairs, self._texts, keys_like=pairs).mapInArrow(
            verify_pairs, _LINK_SCHEMA
        )

    def _links_across(self, components: DataFrame) -> DataFrame:
        """Find edges between components that share a band. A band's largest component is never compared with itself."""
        labelled_sketches = materialize(
            with_component(self._sketches, "doc_id", components)
        )
        members = materialize(
            self._members.drop("leader").join(
                labelled_sketches.select("doc_id", "component"), "doc_id"
            )
        )
        largest_component = expr("max(struct(count, component)) AS largest")
        band_stats = (
            members.groupBy("band", "component")
            .count()
            .groupBy("band")
            .agg(largest_component, count("*").alias("groups"))
        )
        mixed_band_members = materialize(
            join_lookup(members, band_stats.where("groups > 1"), ["band"])
        )
        doc_blocks = materialize(_assign_blocks(labelled_sketches, mixed_band_members))

        has_minority_component = expr(
            "bool_or(component != largest.component) AS has_outsider"
        )
        band_blocks = (
            mixed_band_members.join(doc_blocks.select("doc_id", "block"), "doc_id")
            .groupBy("band", "block")
            .agg(has_minority_component)
        )
        band_blocks = materialize(band_blocks)
        probe_blocks = band_blocks.where("has_outsider").selectExpr(
            "band", "block AS other"
        )
        block_pairs = join_lookup(band_blocks, probe_blocks, ["band"]).selectExpr(
            "sort_array(array(block, other)) AS meeting"
        )
        exploded_pairs = materialize(
            block_pairs.distinct().selectExpr(
                "meeting", "explode(array_distinct(meeting)) AS block"
            )
        )
        block_pair_docs = materialize(join_many(exploded_pairs, doc_blocks, ["block"]))
        with_texts = join_lookup(block_pair_docs, self._texts, ["doc_id"])
        rule = self._rule
        return with_texts.groupBy("meeting").applyInArrow(
            lambda blocks: rule.linked_groups(blocks), _LINK_SCHEMA
        )


def _assign_blocks(
    labelled_sketches: DataFrame, mixed_band_members: DataFrame
) -> DataFrame:
    """Assign a `block` to each text in a multi-component band, co-locating texts that have the same candidates.

    Texts are partitioned by the largest component in any of their bands (`home`) and by whether they belong to that
    component. Each partition is then split by hash into as many blocks as its size requires.
    """
    partition_keys = mixed_band_members.groupBy("doc_id").agg(
        expr("max(largest).component AS home")
    )
    keyed_sketches = materialize(
        labelled_sketches.join(partition_keys, "doc_id").withColumn(
            "home", expr("xxhash64(home, home = component)")
        )
    )
    num_blocks = expr(
        f"ceil(sum(greatest(n_shingles / {BLOCK_SHINGLES}, 1 / 512))) AS blocks"
    )
    return join_lookup(
        keyed_sketches, keyed_sketches.groupBy("home").agg(num_blocks), ["home"]
    ).selectExpr(
        "doc_id",
        "component",
        "sketch",
        "xxhash64(home, pmod(xxhash64(doc_id), blocks)) AS block",
    )


def _join_pair_details(
    pairs: DataFrame, details: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Join `details` to both ids of each pair, prefixing the second document's columns with `other_`."""
    other_details = details.toDF(*[f"other_{name}" for name in details.columns])
    with_details = join_lookup(pairs, details, ["doc_id"], keys_like=keys_like)
    return join_lookup(
        with_details, other_details, ["other_doc_id"], keys_like=keys_like
    )
