"""Tokenizer wrappers that match the underlying library's ids, with no special tokens added, truncation or padding.

The tokenizer file is read on the driver and serialized with the tasks, so executors do not need a local copy.
"""

import hashlib
import json
import os
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from instar.llm.arrays import Lists, counts_to_offsets
from instar.llm.merges import MergeRules, WordEncodingCache, build_byte_alphabet
from instar.llm.words import Words

# Configuration of a lowercasing BPE tokenizer that drops whitespace and uses an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible characters up to Latin Extended-A: already in NFC, with the same class and case in every Unicode version.
_LATIN_WORD_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{17F}]+$"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> "TextTokenizer":
    """Load a tokenizer from a Hugging Face `.json` file or a SentencePiece `.model` file."""
    content = Path(path).read_bytes()
    if str(path).endswith(".model"):
        return SentencePieceTokenizer(content)
    return (
        WordTokenizer(content)
        if _supports_per_word_encoding(json.loads(content))
        else TextTokenizer(content)
    )


def is_plain_bpe(spec: dict) -> bool:
    """Return whether the token ids depend only on BPE merges and added tokens are matched literally."""
    model = spec["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        options.append(regex.search(r"\s", token["content"]))
    return (
        model["type"] == "BPE"
        and not any(options)
        and all(symbol in model["vocab"] for symbol in build_byte_alphabet())
    )


def _supports_per_word_encoding(spec: dict) -> bool:
    return (
        is_plain_bpe(spec)
        and spec["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and spec["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRETOKENIZERS}
    )


class TextTokenizer:
    """A wrapper for any Hugging Face tokenizer, encoding one full text at a time."""

    package = "tokenizers"
    ignores_white_space = False

    def __init__(self, content: bytes):
        self._content = content

    def version(self) -> str:
        """Return a digest of the tokenizer file and library version, which together determine the token ids."""
        return hashlib.sha256(
            f"{self.package} {version(self.package)}\n".encode() + self._content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> Lists:
        return Lists.of(
            [
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    @cached_property
    def _library(self):
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieceTokenizer(TextTokenizer):
    """A wrapper for a SentencePiece model."""

    package = "sentencepiece"

    def encode(self, texts: pa.Array) -> Lists:
        return Lists.of(self._library.encode(texts.to_pylist(), num_threads=1))

    @cached_property
    def _library(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)


class WordTokenizer(TextTokenizer):
    """A tokenizer that never merges across whitespace, so a task can encode each distinct word once and cache it.

    Latin-script words use vectorized BPE merges, several times faster than the library. Other words use the library.
    """

    ignores_white_space = True

    def encode(self, texts: pa.Array) -> Lists:
        return self._memory.ids_per_text(Words.between_blanks(texts))

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words)

    @cached_property
    def _tables(self) -> tuple[MergeRules, np.ndarray, np.ndarray, list[str]]:
        """The merge rules, the regular and end-of-word token ids for each byte, and the added token strings."""
        spec = json.loads(self._content)
        model = spec["model"]
        byte_ids, end_of_word_ids = (
            np.array(
                [model["vocab"][symbol + suffix] for symbol in build_byte_alphabet()],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        return (
            MergeRules(model),
            byte_ids,
            end_of_word_ids,
            [token["content"] for token in spec["added_tokens"]],
        )

    def _encode_words(self, words: pa.Array) -> Lists:
        *_, added_tokens = self._tables
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for token in added_tokens:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, token))
        latin_indices = np.flatnonzero(is_latin)
        other_indices = np.flatnonzero(pc.invert(is_latin))
        parts = [
            (latin_indices, self._encode_latin(words.take(latin_indices))),
            (other_indices, super().encode(words.take(other_indices))),
        ]
        return Lists.assemble(parts)

    def _encode_latin(self, words: pa.Array) -> Lists:
        rules, byte_ids, end_of_word_ids, _ = self._tables
        lowercased = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            regex.findall(f" |{_WORD_PATTERN}", lowercased), pa.large_string()
        )
        is_separator = pc.equal(matches, " ")
        pretokens = matches.filter(pc.invert(is_separator))
        pretoken_bytes = Lists.of_bytes(pretokens)
        symbols = byte_ids[pretoken_bytes.values]
        last_indices = counts_to_offsets(pretoken_bytes.counts)[1:] - 1
        symbols[last_indices] = end_of_word_ids[pretoken_bytes.values[last_indices]]

        def encode_long_pretoken(index: int) -> list[int]:
            return self._library.encode(
                pretokens[index].as_py(), add_special_tokens=False
            ).ids

        pretokens_per_word = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return rules.apply(
            Lists(symbols, pretoken_bytes.counts), encode_long_pretoken
        ).joined(pretokens_per_word)
