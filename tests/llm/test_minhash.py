"""Test near-duplicate groups against brute force, and sketches against their theoretical accuracy."""

import random

import numpy as np
import pytest

from instar.llm import minhash, queries, sketches
from instar.llm.arrays import Lists
from tests.helpers import to_multiset, to_tuples
from tests.llm.brute_force import cluster_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def generate_near_duplicate_corpus(seed):
    """Generate clusters by randomly editing earlier texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "ONE\n two ", "two one", "É é"]
    for _ in range(12):
        cluster = [generate_text(rng, rng.choice([6, 30, 60, 200]))]
        for _ in range(25):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 5))
            )
        texts += cluster
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_minhash_samples_and_odd_sketches_estimate_jaccard_similarity(union):
    n_pairs, n_left_only = 400, union // 5
    elements = np.random.default_rng(union).integers(
        0, 2**64, (n_pairs, union), np.uint64
    )
    left, right = (
        sketches.compute_minhash_samples(
            Lists(hashes.ravel(), np.full(n_pairs, hashes.shape[1]))
        )
        for hashes in (elements, elements[:, n_left_only:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    distances = sketches.compute_hamming_distances(
        sketches.compute_odd_sketches(left), sketches.compute_odd_sketches(right)
    ).diagonal()
    estimates = sketches.estimate_similarity(distances)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01) and estimates.std() < 0.035
    assert (
        distances.max()
        <= sketches.max_sketch_distance(0.8)
        < sketches.max_sketch_distance(0.7)
    )
    width = sketches.choose_band_width(0.8)
    assert (
        (
            sketches.compute_band_keys(left, width)
            == sketches.compute_band_keys(right, width)
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(
    ("shingle_words", "similarity"), [(2, "0.8"), (5, "0.8"), (1, "0.5")]
)
def test_groups_match_brute_force(spark, shingle_words, similarity):
    docs = generate_near_duplicate_corpus(shingle_words)
    result = minhash.find_near_duplicate_groups(
        add_conflicting_columns(documents(spark, docs)),
        shingle_words,
        float(similarity),
    )
    assert to_multiset(result) == to_multiset(
        cluster_documents(docs, shingle_words, similarity)
    )


def test_exact_comparison_alone_matches_brute_force(
    spark, monkeypatch, large_data_plans
):
    monkeypatch.setattr(minhash, "CLOSEST_LEADERS", 0)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    docs = generate_near_duplicate_corpus(7)
    assert to_multiset(
        minhash.find_near_duplicate_groups(documents(spark, docs), 2)
    ) == to_multiset(cluster_documents(docs, 2))


def test_pairs_match_at_threshold_but_not_below(spark):
    def make_range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    docs = {
        1: make_range_text(0, 100_001),
        2: make_range_text(0, 80_001),
        3: make_range_text(200_000, 201_001),
        4: make_range_text(200_000, 200_800),
    }
    result = minhash.find_near_duplicate_groups(documents(spark, docs), 2)
    assert to_multiset(result) == to_multiset(
        [
            (1, 100_000, 1, True),
            (2, 80_000, 1, False),
            (3, 1000, 3, True),
            (4, 799, 4, True),
        ]
    )


def test_comparison_count_is_bounded_for_large_groups(spark, monkeypatch):
    rng, pair_counts = random.Random(3), []
    base = generate_text(rng, 150)
    original_confirmed = minhash._Candidates._confirmed
    docs = {
        n: (
            apply_random_edits(rng, base, 2 * (n % 3))
            if n % 3 < 2
            else generate_text(rng, 20)
        )
        for n in range(4500)
    }

    def count_and_confirm(candidates, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(candidates, pairs)

    monkeypatch.setattr(minhash._Candidates, "_confirmed", count_and_confirm)
    deduplicated = minhash.drop_near_duplicates(documents(spark, docs), 2)
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        [(0,), *[(n,) for n in range(2, 4500, 3)]]
    )
    assert sum(pair_counts) <= 4 * 1500


def test_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (9, "c d"),
        (2, "a b"),
        (None, "a b"),
        (None, "a b"),
        (5, None),
    ]
    result = minhash.find_near_duplicate_groups(documents(spark, rows)).drop(
        "n_shingles"
    )
    assert to_multiset(result) == {
        (2, 2, True): 1,
        (5, 2, False): 4,
        (9, 2, False): 1,
        (None, None, True): 2,
    }


def test_empty_input_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, []))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and to_tuples(deduplicated) == []


def test_query_on_sample_documents(spark, sample_dir):
    docs = dict(
        to_tuples(queries.read_corpus(spark, sample_dir).select("doc_id", "text"))
    )
    assert to_multiset(queries.minhash_duplicates(spark, sample_dir)) == to_multiset(
        cluster_documents(docs, 2)
    )
