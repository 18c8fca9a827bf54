"""Vectorized byte-pair encoding (BPE) merges for short fragments, and a per-task cache of encoded words."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from instar.llm.arrays import Lists, counts_to_offsets, concat_ranges
from instar.llm.words import Words

# Merging a matrix row takes time quadratic in its length, so longer fragments are merged individually.
MAX_MATRIX_WIDTH = 48
MAX_REMEMBERED_BYTES = 2**26
_ENTRY_BYTES = 150


def build_byte_alphabet() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if printable, else the next unused from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class MergeRules:
    """Ranked BPE merge rules from the `model` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def apply(self, fragments: Lists, merge_long: Callable[[int], list[int]]) -> Lists:
        """Repeatedly merge the leftmost lowest-ranked pair in each fragment until no rule applies.

        Fragments of equal length are processed as a matrix. After one merge per row, the rows move to the next narrower
        matrix. For fragments too long for a matrix, `merge_long` takes the fragment's index and returns its token ids.
        """
        starts = counts_to_offsets(fragments.counts)
        long_indices = np.flatnonzero(fragments.counts > MAX_MATRIX_WIDTH)
        results = [
            (long_indices, Lists.of([merge_long(index) for index in long_indices]))
        ]
        max_width = int(np.clip(fragments.counts.max(initial=1), 1, MAX_MATRIX_WIDTH))
        indices = long_indices[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(fragments.counts == width)
            new_tokens = fragments.values[starts[new_indices, None] + np.arange(width)]
            indices = np.concatenate([indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = (ranks >= len(self._merged)).all(axis=1)
            results.append(
                (indices[done], Lists(tokens[done].ravel(), np.full(done.sum(), width)))
            )
            if width > 1:
                indices, (tokens, ranks) = indices[~done], self._merge_once(
                    tokens[~done], ranks[~done]
                )
        return Lists.assemble(results)

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        merge_positions = ranks.argmin(axis=1)
        before_merge = np.arange(ranks.shape[1]) < merge_positions[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        tokens[rows, merge_positions] = self._merged[ranks[rows, merge_positions]]
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for positions in (merge_positions - 1, merge_positions):
            rows = np.flatnonzero((positions >= 0) & (positions < ranks.shape[1]))
            ranks[rows, positions[rows]] = self._ranks(
                tokens[rows, positions[rows]], tokens[rows, positions[rows] + 1]
            )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value for pairs without a rule."""
        rule_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return rule_indices.astype(np.uint32).reshape(left.shape)


class WordEncodingCache:
    """Cache that encodes each distinct word once. It is cleared whenever its size exceeds MAX_REMEMBERED_BYTES."""

    def __init__(self, encode: Callable[[pa.Array], Lists]):
        self._encode = encode
        self._forget()

    def ids_per_text(self, words: Words) -> Lists:
        if self._bytes > MAX_REMEMBERED_BYTES:
            self._forget()
        codes, distinct_words = words.coded()
        cache_keys = distinct_words.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, cache_keys, repeat(-1)), np.int64, len(cache_keys)
        )
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._entries) + np.arange(len(misses))
        self._entries.update(
            zip(cache_keys[misses], entries[misses].tolist(), strict=True)
        )
        self._remember(distinct_words.take(misses))
        counts = self._offsets[entries + 1] - self._offsets[entries]
        return (
            Lists(self._ids[concat_ranges(self._offsets[entries], counts)], counts)
            .take(codes)
            .joined(words.counts)
        )

    def _remember(self, words: pa.Array) -> None:
        ids = self._encode(words)
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(ids.counts)]
        )
        self._ids = np.concatenate([self._ids, ids.values])
        self._bytes += len(words) * _ENTRY_BYTES + words.nbytes + ids.values.nbytes

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids, self._offsets, self._bytes = (
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
            0,
        )
