"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from instar.llm import line_dedup, prefix_filter, queries
from instar.llm.line_dedup import remove_similar_lines
from instar.llm.queries_sql import DEDUPLICATED_LINES
from tests.helpers import to_multiset, to_tuples
from tests.llm.brute_force import run_corpus_sql, without_similar_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def generate_corpus(seed):
    """Generate documents mixing near-duplicate lines with lines from a small vocabulary with no rare tokens."""
    rng = random.Random(seed)
    lines = [
        generate_text(rng, rng.choice([1, 4, 5, 9, 20, 60, 400])) for _ in range(40)
    ] + ["", " ", "\r"]
    for _ in range(400):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randint(0, 4)))
        lines.append(" ".join(rng.choices("abcdefghijklABÉé", k=rng.randint(1, 12))))
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(200)),
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


def run_line_dedup(spark, rows, *args, **kwargs):
    result = remove_similar_lines(
        add_conflicting_columns(documents(spark, rows)), *args, **kwargs
    )
    return to_multiset(result.select("doc_id", "text", "n_lines", "n_removed"))


@pytest.mark.parametrize("similarity", ["0.8", "0.5", "1"])
def test_line_dedup_matches_brute_force(spark, similarity):
    docs = generate_corpus(similarity)
    assert run_line_dedup(spark, docs, float(similarity)) == to_multiset(
        without_similar_lines(docs, similarity)
    )


def test_hot_tokens_large_groups_and_approximate_token_order_do_not_affect_result(
    spark, monkeypatch, large_data_plans
):
    for name, value in {"TOKEN_POSTINGS": 90, "BUCKET_POSTINGS": 200}.items():
        monkeypatch.setattr(line_dedup, name, value)
    for name, value in {"CROWD": 4, "NEIGHBORS": 1}.items():
        monkeypatch.setattr(prefix_filter, name, value)
    docs = generate_corpus("hot")
    assert run_line_dedup(spark, docs, slots=64) == to_multiset(
        without_similar_lines(docs)
    )


def test_removes_line_even_if_its_only_match_is_also_removed(spark):
    docs = {1: "a b c d", 2: "A b c d e\n\nb c d e", 3: "a b c x"}
    assert run_line_dedup(spark, docs) == to_multiset(
        [(1, "a b c d", 1, 0), (2, "", 2, 2), (3, "a b c x", 1, 0)]
    )


def test_large_near_duplicate_group_and_long_document(spark):
    rng = random.Random(2)
    base = generate_text(rng, 60)
    long_line = " ".join(map(str, range(100_000)))
    docs = {n: f"{base} {n}\nsame everywhere\nown{n}" for n in range(1, 6000)}
    short_lines = [f"line{n}" for n in range(50_000)]
    docs[0] = "\n".join(
        [base, long_line, *short_lines, *short_lines, f"{long_line} again"]
    )
    expected = [(n, f"own{n}", 3, 2) for n in range(2, 6000)] + [
        (1, "same everywhere\nown1", 3, 1)
    ]
    assert run_line_dedup(spark, docs) == to_multiset(
        [*expected, (0, "\n".join([base, long_line, *short_lines]), 100_003, 50_001)]
    )


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, "a\na"),
        (1, "a\na"),
        (None, "a\na"),
        (None, None),
        (2, "b\nc"),
        (2, "b\nd"),
    ]
    result = run_line_dedup(spark, rows)
    assert (
        result[1, "a", 2, 1],
        result[None, "a\na", 2, 0],
        result[None, None, 0, 0],
    ) == (2, 1, 1)
    assert sorted(
        line
        for doc_id, text, _, _ in result
        if doc_id == 2
        for line in text.split("\n")
    ) == ["b", "c", "d"]


def test_empty_input_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, []))
    result = remove_similar_lines(docs)
    assert (
        result.columns == [*docs.drop("n_lines").columns, "n_lines", "n_removed"]
        and to_tuples(result) == []
    )


def test_query_on_sample_documents(spark, sample_dir):
    assert to_multiset(queries.deduplicated_lines(spark, sample_dir)) == to_multiset(
        run_corpus_sql(sample_dir, DEDUPLICATED_LINES)
    )


def test_downstream_filter_does_not_recompute_split(spark):
    cleaned = remove_similar_lines(documents(spark, [(1, "a b\na b")])).where(
        "n_removed < n_lines"
    )
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
