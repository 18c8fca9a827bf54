"""Byte-level BPE encoding by forced boundaries, and decoding.

A merge can only make a token of the vocabulary. So where two neighboring bytes stand side by side in no token, no merge
will ever join them: the text is cut there, the fragments are encoded on their own, and their ids are concatenated.
Short fragments are what allows a task to merge thousands of them in one step.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from instar.llm.arrays import Lists, counts_to_offsets
from instar.llm.batches import ID_COLUMNS, map_column, text_or_empty
from instar.llm.merges import MergeRules, WordEncodingCache, build_byte_alphabet
from instar.llm.tokenizing import TextTokenizer, is_plain_bpe
from instar.llm.words import Words

# The byte alphabet ends below this code point; the ones from here on stand for added tokens.
_FIRST_ADDED_SYMBOL = 512


def encode(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Per row, the columns `keep` and the `ids` of its whole `text`, equal to those of the tokenizers library.

    A null or empty text has no ids. The spelling of an added token gives that token. Repeated rows stay repeated, null
    ids pass through, and a kept column named like a result is replaced. Nothing is shuffled.
    """
    codec = ByteCodec(Path(tokenizer_file).read_bytes())
    return map_column(
        docs,
        text_or_empty(),
        lambda texts: [codec.encode(texts).to_arrow()],
        "ids array<int>",
        keep,
    )


def decode(
    encoded: DataFrame, tokenizer_file: str, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Per row, the columns `keep` and the text `decoded` from its `ids`, added tokens included.

    A null list gives the empty text. Null and unknown ids are skipped, and bytes that are not UTF-8 become U+FFFD.
    """
    codec = ByteCodec(Path(tokenizer_file).read_bytes())

    def texts(ids: pa.Array) -> list[pa.Array]:
        counts = ids.value_lengths().fill_null(0).to_numpy()
        return [codec.decode(Lists(ids.flatten().fill_null(-1).to_numpy(), counts))]

    return map_column(
        encoded, col("ids").cast("array<bigint>"), texts, "decoded string", keep
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """`encode` and then `decode` in one pass, with the results of both: `ids` and `decoded`."""
    codec = ByteCodec(Path(tokenizer_file).read_bytes())

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids.to_arrow(), codec.decode(ids)]

    return map_column(
        docs, text_or_empty(), both, "ids array<int>, decoded string", keep
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Vocabulary:
    """The lookup tables of a byte-level tokenizer. A symbol is the code point that stands for a byte."""

    def __init__(self, spec: dict):
        ids = spec["model"]["vocab"]
        added = spec["added_tokens"]
        alphabet = build_byte_alphabet()
        self.rules = MergeRules(spec["model"])
        self.added_symbols = {
            token["content"]: chr(_FIRST_ADDED_SYMBOL + place)
            for place, token in enumerate(added)
        }
        longest_first = sorted(self.added_symbols, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        single = [ids.get(chr(symbol), -1) for symbol in range(_FIRST_ADDED_SYMBOL)]
        self.symbol_ids = np.array(single + [token["id"] for token in added], np.int32)

        spelled = _to_code_points(
            "\0".join(token for token in ids if token not in self.added_symbols)
        )
        self.joinable = np.zeros((len(self.symbol_ids),) * 2, bool)
        self.joinable[spelled[:-1], spelled[1:]] = True

        to_latin1 = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        contents = {token["id"]: token["content"].encode() for token in added}
        for token, number in ids.items():
            if number not in contents:
                contents[number] = token.translate(to_latin1).encode("latin-1")
        # The last entry is empty and stands for every unknown id.
        self.token_bytes = pa.array(
            [contents.get(n, b"") for n in range(max(contents) + 2)], pa.large_binary()
        )

    def forced_boundaries(self, symbols: np.ndarray) -> np.ndarray:
        """The places between two symbols that no token holds side by side."""
        return np.flatnonzero(~self.joinable[symbols[:-1], symbols[1:]]) + 1


class ByteCodec(TextTokenizer):
    """Encodes and decodes the texts of a task."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        split = spec["pre_tokenizer"] or {}
        is_byte_level = (
            split.get("type") == "ByteLevel"
            and split["use_regex"]
            and not split["add_prefix_space"]
        )
        if (
            not (is_byte_level and is_plain_bpe(spec))
            or spec["normalizer"]
            or spec["model"]["end_of_word_suffix"]
        ):
            raise ValueError(
                "this is not a byte-level BPE tokenizer that leaves its text unchanged"
            )
        super().__init__(content)

    def encode(self, texts: pa.Array) -> Lists:
        content = Lists.of_bytes(texts)
        words = Words.runs(
            content,
            np.ones(len(content.values), bool),
            _find_spaces_after_words(content.values),
        )
        return self._memory.ids_per_text(words)

    def decode(self, ids: Lists) -> pa.Array:
        table = self.vocabulary.token_bytes
        known = np.where(
            (ids.values >= 0) & (ids.values < len(table)), ids.values, len(table) - 1
        )
        contents = Lists.of_bytes(table.take(known)).joined(ids.counts).to_binary()
        return pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.string(),
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(json.loads(self._content))

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> Lists:
        """Cut where the tokenizer's pattern does and at the forced boundaries, then merge within each fragment."""
        parts = []
        parts_per_word = np.zeros(len(words), np.int64)
        for number, word in enumerate(words.to_numpy(zero_copy_only=False)):
            parts += (split := self._split(word))
            parts_per_word[number] = len(split)
        spelled = "".join(parts)
        symbols = Lists(
            _to_code_points(spelled), np.fromiter(map(len, parts), np.int64, len(parts))
        )
        cuts = np.concatenate(
            [
                counts_to_offsets(symbols.counts),
                self.vocabulary.forced_boundaries(symbols.values),
            ]
        )
        fragments = Words.runs(
            symbols.joined(parts_per_word), np.ones(len(spelled), bool), cuts
        )

        def merge_long(number: int) -> list[int]:
            start = fragments.starts[number]
            length = fragments.lengths[number]
            return [
                token.id
                for token in self._library.model.tokenize(
                    spelled[start : start + length]
                )
            ]

        unmerged = Lists(self.vocabulary.symbol_ids[symbols.values], fragments.lengths)
        return self.vocabulary.rules.apply(unmerged, merge_long).joined(
            fragments.counts
        )

    def _split(self, word: str) -> list[str]:
        """A word's added tokens, and the parts that the tokenizer's pattern finds between them, spelled in symbols."""
        parts = []
        for place, stretch in enumerate(self.vocabulary.added_pattern.split(word)):
            if place % 2:
                parts.append(self.vocabulary.added_symbols[stretch])
            else:
                parts += [part for part, _ in self._pattern_split(stretch)]
        return parts

    @cached_property
    def _pattern_split(self):
        return self._library.pre_tokenizer.pre_tokenize_str


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """The spaces after a visible ASCII character or one from U+00C0 to U+07FF. The pattern always cuts before them."""
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    return spaces[((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))]
