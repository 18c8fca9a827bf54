"""Vectorized candidate filters for an exact set-similarity join on lines.

With tokens in a global order, rarest first, two similar sets must share a token in their prefixes (Chaudhuri, Ganti
and Kaushik). A posting records one prefix token of a line. Two postings of a token can only belong to similar lines if

- the set sizes are close enough (length filter),
- enough tokens follow it in both sets (positional filter; Xiao, Wang, Lin and Yu), and
- the Hamming distance between the parity bitmaps is at most the allowed number of differing tokens (bitmap filter).

None of these filters rejects a similar pair at its first shared token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from instar.llm.arrays import (
    Lists,
    mix64,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    slice_by_size,
    sorted_distinct,
)
from instar.llm.similarity import Threshold
from instar.llm.words import Words

# `rest` is the number of tokens remaining in the line's sorted token set, including this one.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<u4"),
        ("size", "<i4"),
        ("rest", "<i4"),
        ("doc_id", "<i8"),
        ("line", "<i8"),
        ("bitmap", "<u8", 2),
    ]
)

# A posting with more than CROWD candidates is compared with only NEIGHBORS of them.
CROWD = 512
NEIGHBORS = 32

_PAIR_BATCH_SIZE = 2**19


def tokenize_texts(texts: pa.Array) -> Words:
    return Words.between_blanks(pc.ascii_lower(texts))


class Signatures(NamedTuple):
    """Filter inputs for the non-blank lines, whose indices are given by `rows`."""

    rows: np.ndarray
    digests: list[np.ndarray]
    sizes: np.ndarray
    bitmaps: list[np.ndarray]
    prefixes: Lists


def compute_line_signatures(
    lines: pa.Array, frequencies: np.ndarray, threshold: Threshold
) -> Signatures:
    """Compute each line's signature from its distinct tokens, sorted by hash slot frequency and then by hash.

    Digests and bitmaps are 128 bits, stored in two halves. Prefixes keep 32 bits of each hash; a collision only adds a
    candidate.
    """
    words = tokenize_texts(lines)
    codes, distinct_hashes = pd.factorize(words.hashes())
    hash_order = np.argsort(distinct_hashes)
    frequency_order = hash_order[
        np.argsort(
            frequencies[distinct_hashes[hash_order] % len(frequencies)], kind="stable"
        )
    ]
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    keys = sorted_distinct(get_parent_indices(words.counts) << 32 | ranks[codes])
    tokens = distinct_hashes[frequency_order][keys & 0xFFFFFFFF]
    starts = np.flatnonzero(mark_run_starts(keys >> 32))
    sizes = np.diff(starts, append=len(keys))

    digests = [
        np.add.reduceat(half, starts).view(np.int64) for half in (tokens, mix64(tokens))
    ]
    bits = np.uint64(1) << (tokens >> np.uint64(58))
    low_bits = bits * (tokens >> np.uint64(57) & np.uint64(1))
    bitmaps = [
        np.bitwise_xor.reduceat(half, starts).view(np.int64)
        for half in (low_bits, bits ^ low_bits)
    ]
    prefix_lengths = sizes * (threshold.among - threshold.shared) // threshold.among + 1
    prefixes = Lists(
        tokens[concat_ranges(starts, prefix_lengths)].astype(np.uint32).view(np.int32),
        prefix_lengths,
    )
    return Signatures(keys[starts] >> 32, digests, sizes, bitmaps, prefixes)


def postings_of(lines: pa.RecordBatch) -> np.ndarray:
    """Explode rows of (doc_id, line, size, low_bits, high_bits, prefix) into one posting per prefix token."""
    prefix_lengths = lines["prefix"].value_lengths().to_numpy()
    line_records = np.zeros(lines.num_rows, POSTING_DTYPE)
    for name in ("doc_id", "line", "size"):
        line_records[name] = lines[name].to_numpy()
    line_records["bitmap"] = np.column_stack(
        [lines["low_bits"].to_numpy(), lines["high_bits"].to_numpy()]
    ).view(np.uint64)
    postings = np.repeat(line_records, prefix_lengths)
    postings["token"] = lines["prefix"].flatten().to_numpy().view(np.uint32)
    postings["rest"] = postings["size"] - concat_ranges(0, prefix_lengths)
    return postings


class ScreeningResult(NamedTuple):
    """Postings whose lines may be similar to another line.

    `partners` holds the closest earlier posting that passed all filters, and `distances` its Hamming distance, or -1 if
    there is none. `unfinished` flags postings that may have candidates they were not compared with.
    """

    postings: np.ndarray
    partners: np.ndarray
    distances: np.ndarray
    unfinished: np.ndarray


def screen_postings(
    postings: np.ndarray, is_partial: np.ndarray, threshold: Threshold
) -> ScreeningResult:
    """Apply the filters to the postings of a subset of tokens, using a linear number of comparisons.

    `is_partial` flags postings whose token also has postings in other buckets.
    """
    doc_order = np.argsort(postings["doc_id"])
    order = doc_order[np.argsort(_build_sort_keys(postings)[doc_order], kind="stable")]
    postings = postings.take(order)
    starts, ends = _find_candidate_ranges(postings, threshold)

    oversized = np.flatnonzero(ends - starts > CROWD)
    unfinished = is_partial[order]
    unfinished[oversized] = True
    start_counts, end_counts = (
        np.bincount(bounds[oversized], minlength=len(postings) + 1)
        for bounds in (starts, ends)
    )
    is_candidate = unfinished | (np.cumsum(start_counts - end_counts)[:-1] > 0)
    starts[oversized] = np.clip(
        oversized - NEIGHBORS, starts[oversized], ends[oversized] - NEIGHBORS
    )
    ends[oversized] = starts[oversized] + NEIGHBORS

    no_match = np.iinfo(np.int64).max
    closest = np.full(len(postings), no_match)
    for later, earlier, distances in _filter_candidate_pairs(
        postings, starts, ends, threshold
    ):
        is_candidate[later] = is_candidate[earlier] = True
        np.minimum.at(closest, later, distances << 32 | earlier)
    closest = closest[is_candidate]
    neighbors = postings.take(np.where(closest == no_match, 0, closest & 0xFFFFFFFF))
    return ScreeningResult(
        postings[is_candidate],
        neighbors,
        np.where(closest == no_match, -1, closest >> 32),
        unfinished[is_candidate],
    )


def _build_sort_keys(postings: np.ndarray) -> np.ndarray:
    return postings["token"].astype(np.int64) << 31 | postings["size"]


def _find_candidate_ranges(
    postings: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted posting's index range of same-token postings allowed by its size and token position."""
    keys = _build_sort_keys(postings)
    sizes = postings["size"].astype(np.int64)
    suffix_lengths = postings["rest"].astype(np.int64)
    min_sizes = -(-sizes * threshold.shared // threshold.among)
    max_sizes = np.minimum(
        suffix_lengths * (threshold.among + threshold.shared) // threshold.shared
        - sizes,
        2**31 - 1,
    )
    starts = np.searchsorted(keys, keys - sizes + min_sizes)
    return starts, np.maximum(
        np.searchsorted(keys, keys - sizes + max_sizes, "right"), starts
    )


def _filter_candidate_pairs(
    postings: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: Threshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (later index, earlier index, Hamming distance) arrays for in-range posting pairs that pass the filters."""
    low_bits, high_bits = np.ascontiguousarray(postings["bitmap"].T)
    sizes = postings["size"].astype(np.int64)
    suffix_lengths = postings["rest"].astype(np.int64)
    max_distances = sizes * (threshold.among - threshold.shared) // threshold.shared
    doc_ids = postings["doc_id"]
    line_ids = postings["line"]
    counts = ends - starts
    for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = get_parent_indices(counts[batch]) + batch.start
        right = concat_ranges(starts[batch], counts[batch])
        distances = np.bitwise_count(
            low_bits[left] ^ low_bits[right]
        ) + np.bitwise_count(high_bits[left] ^ high_bits[right])
        close_pairs = np.flatnonzero(
            (distances <= max_distances[left]) & (left != right)
        )
        left = left[close_pairs]
        right = right[close_pairs]
        distances = distances[close_pairs].astype(np.int64)
        max_overlap = np.minimum(
            suffix_lengths[right], (sizes[left] + sizes[right] - distances) // 2
        )
        is_earlier = (doc_ids[right] < doc_ids[left]) | (
            (doc_ids[right] == doc_ids[left]) & (line_ids[right] < line_ids[left])
        )
        passes_filters = is_earlier & threshold.is_met(
            max_overlap, sizes[left], sizes[right]
        )
        yield left[passes_filters], right[passes_filters], distances[passes_filters]
