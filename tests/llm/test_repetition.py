"""Test suffix arrays against naive sorting and repetition metrics against brute-force window counts."""

import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from instar.llm import queries
from instar.llm.repetition import (
    RepetitionLimits,
    compute_lcp_array,
    evaluate_repetition,
    build_suffix_array,
)
from tests.helpers import to_multiset, to_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    suffix_array, rank_levels = build_suffix_array(
        np.array(symbols, int), np.full(len(symbols), len(symbols))
    )
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected = [
        len(os.path.commonprefix(suffixes[i : i + 2])) for i in range(len(symbols) - 1)
    ]
    assert compute_lcp_array(suffix_array, rank_levels).tolist() == expected


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "A ", "b\n", "é#\t", "<&> ", "\n", "\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    limits = RepetitionLimits(long_repeat_words=5)
    result_df = evaluate_repetition(
        add_conflicting_columns(documents(spark, rows)),
        limits,
        ["doc_id", "text", "kept"],
    )
    assert to_multiset(result_df.select(*BASE_COLUMNS)) == to_multiset(
        [(doc_id, *brute_force.compute_base_quality(text)) for doc_id, text in rows]
    )
    long_repeats_df = result_df.select(
        "text", "n_covered_words", "longest_repeat", "repeats"
    )
    for text, n_covered, longest, spans in to_tuples(long_repeats_df):
        covered = brute_force.find_repeated_positions(
            words := brute_force.words(text), 5
        )
        assert [
            position for start, end in spans for position in range(start, end)
        ] == sorted(covered)
        assert (n_covered, longest) == (len(covered), brute_force.longest_repeat(words))


def test_each_threshold_rejects_independently_and_clean_texts_pass(spark):
    rng = random.Random(1)

    def make_text_with_repeat(n_filler_words, n_repeated_words):
        passage = generate_text(rng, n_repeated_words)
        return f"{passage} {generate_text(rng, n_filler_words)} {passage}"

    texts = [
        generate_text(rng, 50),
        generate_text(rng, 49),
        make_text_with_repeat(70, 15),
        make_text_with_repeat(69, 15),
    ]
    texts += [
        make_text_with_repeat(5000, 200),
        make_text_with_repeat(5000, 201),
        "again " * 300_000,
    ]
    result_df = evaluate_repetition(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    flags = to_tuples(result_df.select("base_failed", "kept"))
    assert [failed for failed, _ in flags] == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert [kept for _, kept in flags] == [True, False, True, False, True, False, False]
    assert to_tuples(result_df.select("longest_repeat"))[-1] == (299_999,)


def test_handles_empty_input_and_null_text(spark):
    assert to_tuples(evaluate_repetition(documents(spark, []))) == []
    assert to_tuples(evaluate_repetition(documents(spark, {1: None}))) == [
        (1, 0, 0, 0, 0, 0, 0, 0, (), True, False)
    ]


def test_repetition_quality_query_on_sample_documents(spark, sample_dir):
    rows = to_tuples(queries.read_corpus(spark, sample_dir).select("doc_id", "text"))
    result_df = queries.repetition_quality(spark, sample_dir)
    assert to_multiset(result_df.select(*BASE_COLUMNS)) == to_multiset(
        [(doc_id, *brute_force.compute_base_quality(text)) for doc_id, text in rows]
    )
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    high_quality_df = result_df.join(labels_df, "doc_id").where(
        "quality = 1 AND NOT base_failed"
    )
    assert high_quality_df.where("NOT kept").count() <= 0.01 * high_quality_df.count()
