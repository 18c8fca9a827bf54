"""Pack tokenized documents into training sequences with little padding by solving a cutting-stock problem.

Documents are split only if they exceed the sequence length. Spark counts the pieces by length, `cutting_stock` turns
that histogram into patterns, and the n-th piece of each length is assigned to the n-th pattern slot of that length.
Token ids are stored as binary values of little-endian uint32, the layout that training data loaders memory-map.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    lit,
    rpad,
    struct,
    transform,
    when,
)

from instar.llm.arrays import (
    Lists,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from instar.llm.batches import (
    make_batch_builder,
    get_passthrough_columns,
    split_batches,
    column,
    text_or_empty,
)
from instar.llm.cutting_stock import Pattern, cutting_plan
from instar.llm.tokenizing import load_tokenizer
from instar.runtime.scratch import materialize

# Approximate number of equal-sized groups used to rank pieces, regardless of skew in the length distribution.
RANKING_GROUPS = 16_384

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, ranks bigint, each bigint, first_sequence bigint, first_offset bigint"


def split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result every `capacity` tokens.

    Returns rows of (doc_id, start, length, doc_tokens, ids). A null or empty text yields one piece containing only
    `end_id`. Duplicate rows yield duplicate pieces, null ids pass through, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    tokenizer = load_tokenizer(tokenizer_file)
    schema = f"doc_id bigint, {_PIECE_SCHEMA}"
    build_batch = make_batch_builder(schema)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            encoded = tokenizer.encode(chunk["text"])
            ids = np.insert(
                encoded.values, counts_to_offsets(encoded.counts)[1:], end_id
            ).astype("<u4")
            piece_counts = encoded.counts // capacity + 1
            rows = get_parent_indices(piece_counts)
            starts = capacity * concat_ranges(0, piece_counts)
            doc_lengths = encoded.counts[rows] + 1
            lengths = np.minimum(doc_lengths - starts, capacity)
            yield build_batch(
                chunk["doc_id"].take(rows),
                starts,
                lengths,
                doc_lengths,
                Lists(ids, lengths).to_binary(),
            )

    return docs.select("doc_id", text_or_empty()).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `start` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. The layout is independent of input
    order and partitioning; duplicate rows each get their own slot. Other columns pass through, but existing
    `sequence_id` and `offset` columns are overwritten. Empty input gives an empty result, and a null or out-of-range
    length raises ValueError.
    """
    spark = pieces.sparkSession
    piece = struct(
        *map(column, get_passthrough_columns(pieces.columns, ["sequence_id", "offset"]))
    )
    length = when(col("length").between(1, capacity), col("length")).cast("bigint")
    materialized_pieces = materialize(
        pieces.select(piece.alias("piece"), length.alias("length"))
    )
    histogram = dict(materialized_pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Safe to broadcast: each pattern completes a row of the linear program or nearly exhausts a length, so the capacity
    # bounds the size of the slot table.
    slots = broadcast(
        _create_lookup_df(
            spark,
            list(_generate_slots(cutting_plan(histogram, capacity))),
            _SLOT_SCHEMA,
        )
    )
    return (
        _rank_within_length(materialized_pieces, histogram)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < first_rank + ranks")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its `ids` padded to `capacity`, `n_tokens` before padding, and `pieces`."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * capacity, padding).alias("ids"),
            "n_tokens",
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` among pieces of the same length.

    Each length is salted into as many groups as its count requires, and only group sizes are collected to the driver.
    The collected sizes and both broadcast tables have at most one row per length plus RANKING_GROUPS rows.
    """
    target_group_size = math.ceil(sum(histogram.values()) / RANKING_GROUPS)
    group_counts = [
        (length, math.ceil(count / target_group_size))
        for length, count in histogram.items()
    ]
    group_counts_df = broadcast(
        _create_lookup_df(
            pieces.sparkSession, group_counts, "length bigint, groups bigint"
        )
    )
    salted = pieces.join(group_counts_df, "length").selectExpr(
        "*", "pmod(xxhash64(piece.doc_id, piece.start), groups) AS salt"
    )
    group_sizes = salted.groupBy("length", "salt").count().collect()
    rank_offsets = _create_lookup_df(
        pieces.sparkSession,
        list(_compute_rank_offsets(group_sizes)),
        "length bigint, salt bigint, earlier bigint",
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.start")
    )
    return salted.join(broadcast(rank_offsets), ["length", "salt"]).select(
        "piece", "length", (col("earlier") + row_number - 1).alias("rank")
    )


def _compute_rank_offsets(
    group_sizes: list[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, salt, offset), where offset is the number of pieces of that length with a lower salt."""
    running_counts = Counter()
    for length, salt, count in sorted(group_sizes):
        yield length, salt, running_counts[length]
        running_counts[length] += count


def _generate_slots(plan: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per sequence, and first sequence id and offset for each pattern and length."""
    next_rank, sequence_id = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.pieces.items(), reverse=True):
            yield length, next_rank[
                length
            ], pieces_per_sequence * pattern.sequences, pieces_per_sequence, sequence_id, offset
            next_rank[length] += pieces_per_sequence * pattern.sequences
            offset += pieces_per_sequence * length
        sequence_id += pattern.sequences


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple[int, ...]], schema: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(schema.split(","))).T
    return spark.createDataFrame(pa.table(make_batch_builder(schema)(*columns)), schema)
