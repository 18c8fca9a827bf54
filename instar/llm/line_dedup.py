"""Corpus-wide near-duplicate line removal using an exact set-similarity join.

1. Count tokens across the corpus to order them by frequency, rarest first.
2. Deduplicate lines with identical token sets, keeping the first occurrence.
3. Shuffle the postings of each line's rarest tokens and apply the filters in `prefix_filter`. Most lines have no
   possible match and need no further work. Fetch the text of the remaining lines, the candidates.
4. Verify each candidate against its most likely match. One match is enough to remove a line, so this resolves a group
   of near-duplicates in linear time.
5. Join the unresolved candidates with all their possible matches and verify each pair.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    exists,
    expr,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from instar.functions.evaluation import evaluate_once
from instar.llm.arrays import Lists, mix64, get_parent_indices, concat_ranges
from instar.llm.batches import (
    make_batch_builder,
    get_passthrough_columns,
    split_batches,
    column,
    stored_steps,
    text_or_empty,
)
from instar.llm.prefix_filter import (
    POSTING_DTYPE,
    postings_of,
    screen_postings,
    compute_line_signatures,
    tokenize_texts,
)
from instar.llm.similarity import Threshold
from instar.llm.slot_counts import count_slots
from instar.operators.skew import join_lookup
from instar.runtime.scratch import materialize, save
from instar.runtime.sizes import get_shuffle_partitions

# Number of hash slots for token counts. Fewer slots make the frequency order less accurate, which costs time but never
# changes the result.
FREQUENCY_SLOTS = 2**22
# Target number of postings a task screens at a time, and the per-token limit above which a token is salted.
BUCKET_POSTINGS = 2**18
TOKEN_POSTINGS = 2**15

_SIGNATURE_SCHEMA = "size int, low_bits bigint, high_bits bigint, prefix array<int>"
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_LINE = ["doc_id", "line"]
_OTHER_LINE = ["other_doc_id", "other_line"]


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, slots: int = FREQUENCY_SLOTS
) -> DataFrame:
    """Remove near-duplicate lines from `text`, keeping all rows and columns and adding `n_lines` and `n_removed`.

    Text is split on line feeds. Each line is treated as a set of tokens, split on ASCII whitespace with A-Z lowercased.
    A line is removed if its Jaccard similarity to any earlier line (by doc_id, then position) is at least `similarity`,
    even if that earlier line is also removed. `n_lines` counts non-blank lines before removal; blank lines are kept.

    Null text stays null. Rows with a null id are excluded from matching and left unchanged. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered by checksum. Empty
    input gives an empty result, and existing `n_lines` and `n_removed` columns are overwritten.
    """
    threshold = Threshold.of(similarity)
    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", _compute_first_line_id(), text_or_empty()
    )
    with stored_steps(docs.sparkSession) as outer_scope:
        frequencies = _compute_token_frequencies(texts, slots)
        first_occurrence = expr(
            "min(struct(doc_id, line, size, low_bits, high_bits, prefix)) AS first"
        )
        signatures = _compute_signatures(texts, frequencies, threshold)
        distinct_lines = materialize(
            signatures.groupBy("low_digest", "high_digest")
            .agg(first_occurrence)
            .select("first.*")
        )
        candidates = materialize(
            _with_line_texts(
                materialize(_screen_candidates(distinct_lines, threshold, slots)), texts
            )
        )

        closest_pairs = candidates.where("other_line IS NOT NULL").select(
            *_LINE, *_OTHER_LINE
        )
        matched = materialize(_verify_pairs(closest_pairs, candidates, threshold))
        unresolved = save(
            candidates.where("may_match")
            .select(*_LINE)
            .join(matched, _LINE, "left_anti")
        )
        if unresolved.row_count:
            candidate_signatures = materialize(
                distinct_lines.join(candidates, _LINE, "left_semi")
            )
            candidate_pairs = materialize(
                _generate_candidate_pairs(
                    unresolved.rows, candidate_signatures, threshold
                )
            )
            matched = matched.union(
                _verify_pairs(candidate_pairs, candidates, threshold)
            )

        retained = distinct_lines.select(*_LINE).join(matched, _LINE, "left_anti")
        retained_indices = retained.groupBy(
            "doc_id", _extract_first_line_id("line")
        ).agg(collect_list(_extract_line_index("line")).alias("places"))
        return _rebuild_texts(docs, save(retained_indices, outer_scope).rows)


def _compute_first_line_id() -> Column:
    """Return the id of a text's first line. The upper bits hold a checksum to distinguish texts sharing a doc_id."""
    return shiftleft(crc32(text_or_empty()), 31).alias("first_line")


def _extract_first_line_id(line_col: str) -> Column:
    return expr(f"shiftleft(shiftright({line_col}, 31), 31) AS first_line")


def _extract_line_index(line_col: str) -> Column:
    return expr(f"int({line_col} & {2**31 - 1})")


def _compute_token_frequencies(texts: DataFrame, slots: int) -> np.ndarray:
    """Return log-scaled token counts, one byte per hash slot."""

    def hash_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            tokenize_texts(chunk["text"]).hashes()
            for chunk in split_batches(batches, "text")
        )

    return (
        7
        * np.log2(
            1 + count_slots(texts.select("text"), hash_tokens, slots), dtype=np.float32
        )
    ).astype(np.uint8)


def _compute_signatures(
    texts: DataFrame, frequencies: np.ndarray, threshold: Threshold
) -> DataFrame:
    schema = f"doc_id bigint, line bigint, low_digest bigint, high_digest bigint, {_SIGNATURE_SCHEMA}"
    build_batch = make_batch_builder(schema)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            lines = pc.split_pattern(chunk["text"], "\n")
            line_counts = lines.value_lengths().to_numpy()
            rows, digests, sizes, bitmaps, prefixes = compute_line_signatures(
                lines.flatten(), frequencies, threshold
            )
            doc_ids = chunk["doc_id"].take(get_parent_indices(line_counts)[rows])
            line_ids = concat_ranges(chunk["first_line"].to_numpy(), line_counts)[rows]
            yield build_batch(
                doc_ids, line_ids, *digests, sizes, *bitmaps, prefixes.to_arrow()
            )

    return texts.mapInArrow(compute_batch_signatures, schema)


def _screen_candidates(
    distinct_lines: DataFrame, threshold: Threshold, slots: int
) -> DataFrame:
    """Return candidate lines, each with its closest earlier candidate (if any) and a `may_match` flag.

    `may_match` is true if the line could match an earlier one. Postings are packed into one binary value per batch and
    bucket for the shuffle. Hot tokens are salted across several buckets, and all lines in their postings are candidates.
    """

    def extract_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            batch["prefix"].flatten().to_numpy().view(np.uint32) for batch in batches
        )

    counts = count_slots(distinct_lines.select("prefix"), extract_prefix_tokens, slots)
    num_buckets = max(
        get_shuffle_partitions(distinct_lines.sparkSession),
        math.ceil(counts.sum() / BUCKET_POSTINGS),
    )
    hot_slots = np.flatnonzero(counts > TOKEN_POSTINGS)
    hot_salt_counts = -(-counts[hot_slots] // TOKEN_POSTINGS)
    packed_schema = "bucket bigint, postings binary"
    schema = "doc_id bigint, line bigint, other_doc_id bigint, other_line bigint, distance int, unfinished boolean"
    build_packed_batch = make_batch_builder(packed_schema)
    build_batch = make_batch_builder(schema)

    def has_hot_token(postings: np.ndarray) -> np.ndarray:
        return np.isin(postings["token"] % slots, hot_slots)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(postings_of, split_batches(batches, "prefix")):
            keys = postings["token"].astype(np.int64)
            hot_rows = np.flatnonzero(has_hot_token(postings))
            salt_counts = hot_salt_counts[
                np.searchsorted(hot_slots, keys[hot_rows] % slots)
            ]
            keys[hot_rows] += (
                mix64(postings["doc_id"][hot_rows] ^ postings["line"][hot_rows]).view(
                    np.int64
                )
                % salt_counts
                << 32
            )
            bucket_ids = (mix64(keys) % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
            yield build_packed_batch(
                used_buckets,
                Lists(
                    postings.take(np.argsort(bucket_ids, kind="stable")), sizes
                ).to_binary(),
            )

    def screen_bucket(packed: pa.Table) -> pa.Table:
        postings = Lists.of_bytes(packed["postings"].combine_chunks()).values.view(
            POSTING_DTYPE
        )
        candidates, neighbors, distances, unfinished = screen_postings(
            postings, has_hot_token(postings), threshold
        )
        neighbor_cols = [
            pa.array(values, mask=distances < 0)
            for values in (neighbors["doc_id"], neighbors["line"], distances)
        ]
        return pa.table(
            build_batch(
                candidates["doc_id"], candidates["line"], *neighbor_cols, unfinished
            )
        )

    sort_key = "shiftleft(bigint(distance), 55) + shiftrightunsigned(xxhash64(other_doc_id, other_line), 9)"
    return (
        distinct_lines.mapInArrow(pack_postings, packed_schema)
        .groupBy("bucket")
        .applyInArrow(screen_bucket, schema)
        .groupBy(*_LINE)
        .agg(
            *[expr(f"min_by({name}, {sort_key}) AS {name}") for name in _OTHER_LINE],
            expr("bool_or(unfinished OR distance IS NOT NULL) AS may_match"),
        )
    )


def _with_line_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's `text`. Each document is joined and split once, regardless of how many lines are requested."""
    collect_lines = collect_list(struct(*lines.columns)).alias("wanted")
    requested_lines = lines.groupBy("doc_id", _extract_first_line_id("line")).agg(
        collect_lines
    )
    split_lines = evaluate_once(split("text", "\n")).alias("lines")
    return (
        texts.join(requested_lines, ["doc_id", "first_line"])
        .select("wanted", split_lines)
        .select("lines", inline("wanted"))
        .select(*lines.columns, get("lines", _extract_line_index("line")).alias("text"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the later line of each pair that meets the threshold, comparing tokens as strings rather than hashes."""
    texts = candidates.select(*_LINE, "text")
    with_text = join_lookup(pairs, texts, _LINE)
    with_both_texts = join_lookup(
        with_text, texts.toDF(*_OTHER_LINE, "other_text"), _OTHER_LINE, keys_like=pairs
    )

    def is_similar(sets: Column) -> Column:
        sizes = [
            size(tokens).cast("bigint")
            for tokens in (array_intersect(sets[0], sets[1]), sets[0], sets[1])
        ]
        return threshold.is_met(*sizes)

    token_sets = array(_extract_token_set("text"), _extract_token_set("other_text"))
    return with_both_texts.where(exists(array(token_sets), is_similar)).select(*_LINE)


def _extract_token_set(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return array_distinct(regexp_extract_all(lowercased, lit(_TOKEN_PATTERN), 0))


def _generate_candidate_pairs(
    unresolved: DataFrame, candidates: DataFrame, threshold: Threshold
) -> DataFrame:
    """Pair each unresolved line with every earlier candidate that passes the filters, joining on salted prefix tokens."""

    def explode_postings(lines: DataFrame) -> DataFrame:
        exploded = lines.selectExpr("*", "posexplode(prefix) AS (place, token)")
        size_exprs = ["bigint(size) AS size", "bigint(size - place) AS rest"]
        return exploded.selectExpr(
            "token", *_LINE, *size_exprs, "low_bits", "high_bits"
        )

    probes, other_postings = explode_postings(
        candidates.join(unresolved, _LINE, "left_semi")
    ), explode_postings(candidates)
    other_postings = other_postings.toDF(
        "token", *[f"other_{name}" for name in other_postings.columns[1:]]
    )
    hamming_distance = (
        "bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits)"
    )
    max_overlap = expr(
        f"least(rest, other_rest, (size + other_size - ({hamming_distance})) DIV 2)"
    )
    return (
        join_lookup(other_postings, materialize(probes), ["token"])
        .where("other_doc_id < doc_id OR (other_doc_id = doc_id AND other_line < line)")
        .where(threshold.is_met(max_overlap, col("size"), col("other_size")))
        .select(*_LINE, *_OTHER_LINE)
        .distinct()
    )


def _rebuild_texts(docs: DataFrame, retained_indices: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose indices are listed in `places`.

    The split is wrapped in `evaluate_once`; otherwise predicate pushdown of a caller's filter would re-split the whole
    text for every line.
    """
    row = struct(
        *map(column, get_passthrough_columns(docs.columns, ["n_lines", "n_removed"]))
    )
    all_indices = sequence(lit(0), array_size("lines") - 1)
    blank_indices = F.filter(
        all_indices, lambda index: ~get("lines", index).rlike(_TOKEN_PATTERN)
    )
    output_indices = sort_array(concat("blank", coalesce("places", array())))
    text = array_join(transform("kept", lambda index: get("lines", index)), "\n")
    return (
        docs.select("doc_id", _compute_first_line_id(), row.alias("row"))
        .join(retained_indices, ["doc_id", "first_line"], "left")
        .withColumn("lines", evaluate_once(split("row.text", "\n")))
        .withColumn("blank", blank_indices)
        .withColumn(
            "kept", when(col("doc_id").isNull(), all_indices).otherwise(output_indices)
        )
        .select(
            col("row").withField("text", text).alias("row"),
            expr(
                "bigint(coalesce(array_size(lines) - array_size(blank), 0)) AS n_lines"
            ),
            expr(
                "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed"
            ),
        )
        .select("row.*", "n_lines", "n_removed")
    )
