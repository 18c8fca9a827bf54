"""Quality filters for repetition within a document, measured with a word-level suffix array.

Occurrences of a repeated word sequence are adjacent in the suffix array, and the longest common prefix (LCP) of two
adjacent suffixes is a right-maximal repeat. The union of those repeats covers all repeated content in the document,
at any length and without a fixed n-gram size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from instar.llm.arrays import (
    Lists,
    counts_to_offsets,
    get_parent_indices,
    reduce_lists,
    mark_run_starts,
)
from instar.llm.batches import (
    ID_COLUMNS,
    get_passthrough_columns,
    map_column,
    text_or_empty,
)
from instar.llm.words import Words, is_whitespace

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_covered_words bigint, longest_repeat bigint, repeats array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the base rules (first two fields) and the long-repeat rules (last three)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    long_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's `keep` columns, repetition metrics for its full `text`, and two quality flags.

    n_words, word_chars  number of words (split on ASCII whitespace, compared exactly) and their total code points
    n_symbols            number of characters found in SYMBOLS
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words in repeated sequences of at least three words, counting every occurrence
    n_covered_words      the same for sequences of at least `long_repeat_words` words
    longest_repeat       length in words of the longest repeated sequence; occurrences may overlap
    repeats              spans covered by long repeats, as word offsets with an exclusive end
    base_failed          the text has too few words, or too many of them are in short repeats
    kept                 the text passes the base rules and the limits on covered fraction and longest repeat

    Null or empty text gets zero metrics and fails. Duplicate rows and null ids are preserved, and empty input gives
    empty output. Output columns replace passthrough columns of the same name. No shuffle is required.
    """
    passthrough = get_passthrough_columns(keep, ["base_failed", "kept"])
    metrics = map_column(
        docs,
        text_or_empty(),
        lambda texts: _compute_metrics(texts, limits.long_repeat_words),
        _METRICS_SCHEMA,
        passthrough,
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    within_coverage_limit = (
        col("n_covered_words") <= limits.max_covered_fraction * n_words
    )
    within_limits = within_coverage_limit & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def build_suffix_array(
    symbols: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and rank arrays for prefix lengths 1, 2, 4, ..., where suffix i ends at `ends[i]`.

    Uses prefix doubling, sorting only the suffixes that are still tied on each pass. Each rank array ends with a
    sentinel that differs from every other rank.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.full(size + 1, -1)
    rank_levels = []
    tied, keys = np.arange(size), symbols
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        next_starts = suffixes + 2 ** len(rank_levels)
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.where(next_starts < ends[suffixes], next_starts, size)]
        )
        rank_levels.append(ranks.astype(np.int32))
    return suffix_array, rank_levels


def compute_lcp_array(
    suffix_array: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes. Different texts must use disjoint symbols."""
    left, right = suffix_array[:-1], suffix_array[1:]
    matching_pairs = [np.arange(len(left))]
    for ranks in rank_levels:
        pairs = matching_pairs[-1]
        matching_pairs.append(pairs[ranks[left[pairs]] == ranks[right[pairs]]])
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(rank_levels))):
        pairs = matching_pairs[level + 1]
        ranks = rank_levels[level]
        lcp[pairs] += 2**level * (
            ranks[left[pairs] + lcp[pairs]] == ranks[right[pairs] + lcp[pairs]]
        )
    return lcp


def _compute_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text."""
    codes, vocab = words.coded()
    text_indices = get_parent_indices(words.counts)
    suffix_array, rank_levels = build_suffix_array(
        text_indices * len(vocab) + codes,
        counts_to_offsets(words.counts)[text_indices + 1],
    )
    padded_lcp = np.zeros(len(suffix_array) + 1, np.int64)
    padded_lcp[1:-1] = compute_lcp_array(suffix_array, rank_levels)
    lengths = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(padded_lcp[:-1], padded_lcp[1:])
    return lengths


def _mark_repeated_words(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _mask_to_spans(mask: np.ndarray, counts: np.ndarray) -> pa.Array:
    runs = Words.runs(Lists(mask, counts), mask)
    starts = runs.starts - np.repeat(counts_to_offsets(counts)[:-1], runs.counts)
    spans = pa.StructArray.from_arrays(
        [starts, starts + runs.lengths], ["start", "end"]
    )
    return pa.ListArray.from_arrays(counts_to_offsets(runs.counts), spans)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    encoded_lines = pc.dictionary_encode(lines.flatten().filter(has_word))
    keys = np.sort(
        pc.list_parent_indices(lines).filter(has_word).to_numpy() << 32
        | encoded_lines.indices.to_numpy()
    )
    return np.bincount(keys[~mark_run_starts(keys)] >> 32, minlength=len(texts))


def _count(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), counts_to_offsets(counts)))


def _compute_metrics(texts: pa.Array, long_repeat_words: int) -> list:
    text_bytes = Lists.of_bytes(texts)
    words = Words.between_blanks(texts)
    is_symbol = np.logical_or.reduce(
        [text_bytes.values == symbol for symbol in SYMBOLS]
    )
    repeat_lengths = _compute_repeat_lengths(words)
    is_covered = _mark_repeated_words(repeat_lengths, long_repeat_words)
    return [
        words.counts,
        pc.utf8_length(texts).to_numpy()
        - _count(is_whitespace(text_bytes.values), text_bytes.counts),
        _count(is_symbol, text_bytes.counts),
        _count_duplicate_lines(texts),
        _count(_mark_repeated_words(repeat_lengths, SHORT_REPEAT_WORDS), words.counts),
        _count(is_covered, words.counts),
        reduce_lists(np.maximum, repeat_lengths, words.counts),
        _mask_to_spans(is_covered, words.counts),
    ]
