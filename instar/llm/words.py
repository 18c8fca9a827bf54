"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from instar.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_lists,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return ((data | np.uint8(0x20)) - np.uint8(ord("a")) < 26) | (data >= 0x80)


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = (
        mix64(pack_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, counts)
    blocks = pack_bytes(
        data,
        np.repeat(starts[long_spans], counts) + offsets,
        np.repeat(lengths[long_spans], counts) - offsets,
    )
    hashes[long_spans] += reduce_lists(np.add, mix64(blocks ^ mix64(offsets)), counts)
    return mix64(hashes)


class Words(NamedTuple):
    """Word spans in the texts' concatenated bytes, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @staticmethod
    def between_blanks(texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text produces no words."""
        content = Lists.of_bytes(texts)
        return Words.runs(content, ~is_whitespace(content.values))

    @staticmethod
    def runs(
        content: Lists, word_mask: np.ndarray, split_offsets: np.ndarray | None = None
    ) -> "Words":
        """Find contiguous byte runs in `word_mask`, splitting at text boundaries and before each of `split_offsets`."""
        text_offsets = counts_to_offsets(content.counts)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        if split_offsets is not None:
            continues_word[split_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        return Words(
            content.values,
            starts,
            lengths,
            np.diff(np.searchsorted(starts, text_offsets)),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words by exact match, returning the indices and the string dictionary."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        encoded = pc.dictionary_encode(
            words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))
        )
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
