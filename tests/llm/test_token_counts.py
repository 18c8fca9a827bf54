"""Test that token counts match the reference tokenizers and that cached texts are not re-encoded."""

import random

import pytest
import sentencepiece

from instar.llm import queries
from instar.llm.token_counts import TokenCountCache, count_tokens
from instar.llm.tokenizing import load_tokenizer
from tests.helpers import to_multiset, get_file_mtimes, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_fuzz_texts,
    add_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference_tokenizer


def expected_counts(tokenizer_path, rows):
    texts = [text or "" for _, text in rows]
    if tokenizer_path.endswith(".model"):
        token_ids = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path
        ).encode(texts)
    else:
        token_ids = encode_with_reference_tokenizer(tokenizer_path, texts)
    return to_multiset(
        [
            (row[0], len(text.encode()), len(tokens))
            for row, text, tokens in zip(rows, texts, token_ids, strict=True)
        ]
    )


@pytest.fixture(scope="module")
def shared_cache(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cache"))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_shared_cache_isolates_counts_per_tokenizer(
    spark, tokenizer_dir, shared_cache, name
):
    rng = random.Random(0)
    tokenizer_path = f"{tokenizer_dir}/{name}"
    texts = [
        *EDGE_CASE_TEXTS,
        "one  two",
        "one\ntwo ",
        "ẘ",
        "W̊",
        generate_text(rng, 50_000),
        *generate_fuzz_texts(rng, 100),
    ]
    rows = [*enumerate(texts), *[(5, "one two")] * 50, (None, "no id")]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows)),
        tokenizer_path,
        shared_cache,
        keep=["doc_id", "n_tokens"],
    )
    assert to_multiset(counts_df) == expected_counts(tokenizer_path, rows)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, word_file, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path), load_tokenizer(word_file))

    def run_and_get_cache_size(*texts):
        rows = list(enumerate(texts))
        assert to_multiset(
            count_tokens(documents(spark, rows), word_file, str(tmp_path))
        ) == expected_counts(word_file, rows)
        return cache.read().count()

    assert run_and_get_cache_size() == 0
    assert run_and_get_cache_size("a b", "a b", " a\n\tb ", None, "") == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        run_and_get_cache_size("a   b") == 2
        and get_file_mtimes(tmp_path) == mtimes_before
    )
    assert run_and_get_cache_size("a b", "c d e", "c d e") == 3
    cache.append(cache.read())
    assert run_and_get_cache_size("a b", "c d e") == 6


def test_cache_hit_returns_cached_count(spark, word_file, tmp_path):
    docs_df = documents(spark, {1: "a b"})
    tokenizer = load_tokenizer(word_file)
    count_tokens(docs_df, word_file, f"{tmp_path}/true")
    original_cache, altered_cache = (
        TokenCountCache(spark, f"{tmp_path}/{name}", tokenizer)
        for name in ("true", "altered")
    )
    altered_cache.append(original_cache.read().selectExpr("digest", "99L AS n_tokens"))
    assert to_tuples(count_tokens(docs_df, word_file, f"{tmp_path}/altered")) == [
        (1, 3, 99)
    ]


def test_token_counts_query_on_sample_documents(
    spark, sample_dir, word_file, large_data_plans
):
    rows = to_tuples(queries.read_corpus(spark, sample_dir).select("doc_id", "text"))
    expected = [(*row, row[2] > 2048) for row in expected_counts(word_file, rows)]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)
