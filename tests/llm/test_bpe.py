"""Test that forced-boundary and per-distinct-word encoding produce the same IDs as the tokenizers library."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from instar.llm import bpe, merges, queries
from instar.llm.tokenizing import WordTokenizer, load_tokenizer
from tests.helpers import to_multiset, create_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_fuzz_texts,
    add_conflicting_columns,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encode_with_reference_tokenizer(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


@pytest.fixture(params=["byte_file", "word_file"])
def encoder(request):
    path = request.getfixturevalue(request.param)
    return path, (
        bpe.ByteCodec(Path(path).read_bytes())
        if request.param == "byte_file"
        else load_tokenizer(path)
    )


def test_edge_case_encoding_matches_reference_regardless_of_cache_state(
    encoder, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_REMEMBERED_BYTES", 1_000_000)
    path, tokenizer = encoder
    rng = random.Random(0)
    for texts in (
        [],
        [""],
        EDGE_CASE_TEXTS[1:],
        *(generate_fuzz_texts(rng, 300) for _ in range(6)),
        EDGE_CASE_TEXTS[1:],
    ):
        assert tokenizer.encode(
            pa.array(texts, pa.string())
        ).to_arrow().to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_unicode_encoding_matches_reference_in_multiple_contexts(encoder):
    path, tokenizer = encoder
    characters = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0xE000, 0x110000, 997))
    ]
    texts = [f"{c} a{c} {c}b A{c}1 {c}{c}'s .{c}  {c}\n" for c in characters]
    assert tokenizer.encode(
        pa.array(texts)
    ).to_arrow().to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_load_tokenizer_selects_word_tokenizer_only_for_word_file(word_file, byte_file):
    assert isinstance(load_tokenizer(word_file), WordTokenizer)
    assert not isinstance(load_tokenizer(byte_file), WordTokenizer)


def test_reference_tokenizer_never_merges_across_forced_boundaries(byte_file):
    reference = Tokenizer.from_file(byte_file)
    vocabulary = bpe.ByteCodec(Path(byte_file).read_bytes()).vocabulary
    [(pretoken, _)] = reference.pre_tokenizer.pre_tokenize_str(
        "straßeQzjqxéWörterbuch日本語"
    )
    boundaries = vocabulary.forced_boundaries(
        np.array([ord(symbol) for symbol in pretoken])
    )
    token_ends = np.cumsum(
        [len(token.value) for token in reference.model.tokenize(pretoken)]
    )
    assert len(boundaries) >= 5 and set(boundaries) <= set(token_ends)


def test_round_trip_preserves_rows_and_text(spark, byte_file):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 400_000)]
    rows = [*enumerate(texts), (1, ""), (None, "no id")]
    encoded = bpe.encode(
        add_conflicting_columns(documents(spark, rows)),
        byte_file,
        keep=["doc_id", "ids", "odd.`name`"],
    )
    assert encoded.columns == ["doc_id", "odd.`name`", "ids"]
    expected = zip(
        rows,
        encode_with_reference_tokenizer(byte_file, [text for _, text in rows]),
        strict=True,
    )
    decoded = bpe.decode(encoded, byte_file, keep=["doc_id", "ids"])
    assert to_multiset(decoded) == to_multiset(
        [(doc_id, tuple(ids), text or "") for (doc_id, text), ids in expected]
    )
    assert to_tuples(bpe.encode_and_decode(documents(spark, []), byte_file)) == []


def test_decoding_arbitrary_ids_matches_reference(spark, byte_file):
    rng = random.Random(2)
    reference = Tokenizer.from_file(byte_file)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 50257, 99_999, 31373], k=rng.randint(0, 9))
        for _ in range(500)
    ]
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "hello"]
    encoded = create_df(
        spark,
        "doc_id bigint, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 31373]]),
    )
    assert to_multiset(bpe.decode(encoded, byte_file)) == to_multiset(
        list(enumerate(expected))
    )


def test_rejects_non_byte_level_tokenizer(spark, word_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), word_file)


def test_query_on_sample_documents(spark, sample_dir, byte_file):
    ids, texts = zip(
        *to_tuples(queries.read_corpus(spark, sample_dir).select("doc_id", "text")),
        strict=True,
    )
    expected = [
        (doc_id, len(tokens), sha256(",".join(map(str, tokens))), sha256(text))
        for doc_id, text, tokens in zip(
            ids, texts, encode_with_reference_tokenizer(byte_file, texts), strict=True
        )
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
