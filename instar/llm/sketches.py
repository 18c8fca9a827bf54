"""Vectorized MinHash LSH bands, odd sketches and exact intersection sizes for word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham) flips one bit per MinHash sample. Samples shared by two sets cancel out in
the XOR of their sketches, so the result reflects only the samples that differ. This gives accurate estimates at the
high similarities typical of near duplicates, using 1/32 of the space of the samples.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from instar.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    mark_run_starts,
    sorted_distinct,
)
from instar.llm.words import Words

NUM_MINHASH_SAMPLES = 256
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Maximum probability that a pair exactly at the threshold shares no LSH band. It drops sharply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Standard deviations by which a sketch distance may exceed that expected at the threshold before the pair is pruned.
SKETCH_MARGIN = 5.0

_SAMPLING_ROUNDS = 24


def choose_band_width(similarity: float) -> int:
    """Return the largest number of samples per band that satisfies MAX_FALSE_NEGATIVE_RATE."""
    valid_widths = (
        n
        for n in range(1, NUM_MINHASH_SAMPLES + 1)
        if (1 - similarity**n) ** (NUM_MINHASH_SAMPLES // n) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    return 1 + SKETCH_BITS / (4 * NUM_MINHASH_SAMPLES) * np.log(
        np.maximum(1 - 2 * distance / SKETCH_BITS, 1e-9)
    )


def max_sketch_distance(similarity: float) -> int:
    """Return the sketch Hamming distance cutoff for `similarity`, allowing SKETCH_MARGIN standard deviations.

    The variance accounts for both the number of differing samples and the collisions that cancel their bit flips.
    """
    expected_flips = 2 * NUM_MINHASH_SAMPLES * (1 - similarity)
    flips_variance = 4 * NUM_MINHASH_SAMPLES * similarity * (1 - similarity)
    load = 4 * expected_flips / SKETCH_BITS
    collision_variance = SKETCH_BITS / 4 * (math.exp(load) - 1 - load)
    min_similarity = similarity - SKETCH_MARGIN * math.sqrt(
        flips_variance + collision_variance
    ) / (2 * NUM_MINHASH_SAMPLES)
    if min_similarity <= 0:
        return SKETCH_BITS
    return int(
        np.flatnonzero(
            estimate_similarity(np.arange(SKETCH_BITS + 1)) >= min_similarity
        )[-1]
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Lists:
    """Return the distinct shingles of each text as 64-bit hashes."""
    words = _tokenize(texts)
    counts = _count_shingles(words, shingle_words)
    hashes = np.zeros(counts.sum(), np.uint64)
    for word_hashes in _iter_shingle_columns(words.hashes(), words, shingle_words):
        hashes = mix64(hashes ^ word_hashes)
    codes, unique_hashes = pd.factorize(hashes)
    sets = _deduplicate_lists(codes, counts)
    return Lists(unique_hashes[sets.values], sets.counts)


def encode_shingles(texts: pa.Array, shingle_words: int) -> Lists:
    """Return each text's distinct shingles, dictionary-encoded across the batch to rule out hash collisions."""
    words = _tokenize(texts)
    counts = _count_shingles(words, shingle_words)
    codes = np.zeros(counts.sum(), np.int64)
    for word_codes in _iter_shingle_columns(words.coded()[0] + 1, words, shingle_words):
        codes = pd.factorize(codes << 32 | word_codes)[0]
    return _deduplicate_lists(codes, counts)


def compute_intersection_sizes(
    sets: Lists, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    """Return intersection sizes for pairs of `encode_shingles` sets, building one mask per run of equal `rows`."""
    is_member = np.zeros(sets.values.max(initial=0) + 1, bool)
    offsets = counts_to_offsets(sets.counts)
    sizes = np.zeros(len(rows), np.int64)
    run_starts = np.flatnonzero(mark_run_starts(rows))
    for row, pairs in zip(
        rows[run_starts], map(slice, run_starts, [*run_starts[1:], None]), strict=True
    ):
        shingles = sets.values[offsets[row] : offsets[row + 1]]
        candidates = other_rows[pairs]
        is_member[shingles] = True
        matches = is_member[
            sets.values[concat_ranges(offsets[candidates], sets.counts[candidates])]
        ]
        sizes[pairs] = reduce_lists(np.add, matches, sets.counts[candidates])
        is_member[shingles] = False
    return sizes


def compute_minhash_samples(sets: Lists) -> np.ndarray:
    """Return NUM_MINHASH_SAMPLES values per set. Two sets match on each with probability equal to their Jaccard index.

    Each round hashes every element into one bin and keeps the minimum per bin, repeating for sets that still have empty
    bins (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching"). Bins left empty, in very small sets, each use the
    minimum under their own hash function. The cost is linear in text length, with no NUM_MINHASH_SAMPLES factor.
    """
    empty = np.iinfo(np.uint64).max
    samples = np.full((len(sets.counts), NUM_MINHASH_SAMPLES), empty, np.uint64)
    unfilled = np.flatnonzero(sets.counts)
    for round_index in range(_SAMPLING_ROUNDS):
        elements = sets.take(unfilled)
        hashes = mix64(elements.values, round_index)
        bin_indices = np.repeat(unfilled * NUM_MINHASH_SAMPLES, elements.counts) + (
            hashes % np.uint64(NUM_MINHASH_SAMPLES)
        ).view(np.int64)
        np.minimum.at(
            samples.reshape(-1),
            bin_indices,
            hashes >> np.uint64(8) | np.uint64(round_index << 56),
        )
        unfilled = unfilled[(samples[unfilled] == empty).any(axis=1)]
    rows, columns = np.nonzero(samples[unfilled] == empty)
    elements = sets.take(unfilled[rows])
    hashes = mix64(elements.values ^ np.repeat(mix64(columns), elements.counts))
    samples[unfilled[rows], columns] = reduce_lists(np.minimum, hashes, elements.counts)
    return samples


def compute_band_keys(samples: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit key for each LSH band of `width` samples."""
    num_bands = NUM_MINHASH_SAMPLES // width
    return (
        _hash_with_position(samples)[:, : num_bands * width]
        .reshape(len(samples), num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return SKETCH_WORDS 64-bit words per set, where a bit is set if an odd number of samples hash to it."""
    bit_indices = (_hash_with_position(samples) % np.uint64(SKETCH_BITS)).view(
        np.int64
    ) + SKETCH_BITS * np.arange(len(samples))[:, None]
    flip_counts = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples))
    return (
        np.packbits(flip_counts & 1).view(np.int64).reshape(len(samples), SKETCH_WORDS)
    )


def compute_hamming_distances(
    sketches: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise Hamming distances between `sketches` and `other_sketches`."""
    word_pairs = zip(
        sketches.view(np.uint64).T, other_sketches.view(np.uint64).T, strict=True
    )
    return sum(
        np.bitwise_count(word[:, None] ^ other_word).astype(np.int16)
        for word, other_word in word_pairs
    )


def _deduplicate_lists(codes: np.ndarray, counts: np.ndarray) -> Lists:
    keys = sorted_distinct(get_parent_indices(counts) << 32 | codes)
    return Lists(keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(counts)))


def _hash_with_position(samples: np.ndarray) -> np.ndarray:
    """Hash each sample together with its position in the MinHash signature."""
    return mix64(
        samples + np.arange(NUM_MINHASH_SAMPLES, dtype=np.uint64) * GOLDEN_GAMMA
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.between_blanks(pc.ascii_lower(texts))


def _count_shingles(words: Words, shingle_words: int) -> np.ndarray:
    return np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )


def _iter_shingle_columns(
    values: np.ndarray, words: Words, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield one array of word values per shingle position, zero-padding texts shorter than a shingle."""
    counts = _count_shingles(words, shingle_words)
    offsets = counts_to_offsets(words.counts)
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    padded = np.concatenate([values, np.zeros(shingle_words, values.dtype)])
    for position in range(shingle_words):
        yield padded[starts + position] * (starts + position < ends)
