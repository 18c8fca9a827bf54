"""Test sequence packing: each token is in exactly one chunk, sequences have no gaps, and the LP solution is optimal."""

import itertools
import math
import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from instar.llm import cutting_stock, packing, queries
from tests.helpers import to_multiset, create_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference_tokenizer

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def get_validated_sequence_sizes(packed, capacity) -> list[int]:
    """Return each sequence's token count, asserting contiguous IDs and offsets and sizes within capacity."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


def enumerate_patterns(widths, capacity):
    counts = itertools.product(*[range(capacity // width + 1) for width in widths])
    return np.array(
        [pattern for pattern in counts if np.dot(pattern, widths) <= capacity]
    )


def test_knapsack_finds_best_pattern_for_each_width():
    rng = np.random.default_rng(0)
    widths = np.array([3, 7, 11, 19, 26, 40])
    patterns = enumerate_patterns(widths, 40)
    for _ in range(50):
        prices = rng.uniform(-0.2, 1, len(widths)) * widths
        best_patterns = cutting_stock.find_best_patterns(widths, prices, 40)
        assert (best_patterns @ widths <= 40).all() and best_patterns.diagonal().all()
        assert best_patterns @ prices == pytest.approx(
            [(patterns[counts > 0] @ prices).max() for counts in patterns.T]
        )


def test_lp_relaxation_matches_textbook_optimum():
    """Solve Chvátal's cutting stock example with roll width 100, whose LP optimum is 452.25."""
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395, 610, 97])
    columns, amounts = cutting_stock.solve_relaxation(widths, demand, 100)
    assert amounts.sum() == pytest.approx(
        452.25
    ) and amounts @ columns == pytest.approx(demand)


def test_column_generation_improves_on_greedy_solution(monkeypatch):
    widths = np.arange(20, 52)
    demand = np.random.default_rng(0).integers(100, 999, 32).astype(float)
    objective = cutting_stock.solve_relaxation(widths, demand, 100)[1].sum()
    monkeypatch.setattr(cutting_stock, "MAX_PRICINGS", 0)
    assert objective < cutting_stock.solve_relaxation(widths, demand, 100)[1].sum() - 1


@pytest.mark.parametrize("seed", range(10))
def test_no_pattern_improves_lp_solution(seed):
    rng = np.random.default_rng(seed)
    widths = np.sort(rng.choice(np.arange(9, 61), 6, replace=False))
    columns, amounts = cutting_stock.solve_relaxation(
        widths, demand := rng.integers(1, 999, 6).astype(float), 60
    )
    dual_prices = np.linalg.solve(columns, np.ones(6))
    at_lower_bound = amounts.sum() == pytest.approx(widths @ demand / 60, rel=1e-4)
    assert (
        at_lower_bound
        or (enumerate_patterns(widths, 60) @ dual_prices).max() <= 1 + 1e-4
    )


def test_planning_does_not_hang_after_fork_with_multithreaded_blas():
    script = """if True:
        import subprocess, sys
        from instar.llm.cutting_stock import cutting_plan
        subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
        assert cutting_plan(dict.fromkeys(range(1, 400), 5), 512)"""
    env = os.environ | {"OMP_NUM_THREADS": "4", "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", script], env=env, timeout=60, check=True)


@pytest.mark.parametrize("most", [1, 30, 10**10])
def test_plan_uses_each_chunk_once_with_low_padding(most):
    rng = random.Random(most)
    histogram = {
        length: rng.randint(1, max(most // length, 1))
        for length in rng.sample(range(1, 2500), 1500)
    }
    plan = cutting_stock.cutting_plan(histogram, 4096)
    planned_counts = Counter()
    for n_sequences, chunk_counts in plan:
        assert n_sequences > 0 and 0 < sum(chunk_counts.elements()) <= 4096
        planned_counts.update(
            {length: count * n_sequences for length, count in chunk_counts.items()}
        )
    assert planned_counts == histogram
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 4096
    )
    assert sum(pattern.sequences for pattern in plan) <= 1.005 * lower_bound


def test_documents_are_recoverable_from_packed_sequences(spark, word_file):
    rng, capacity = random.Random(1), 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(200)),
    ]
    chunks = packing.split_documents(
        add_conflicting_columns(documents(spark, enumerate(texts))),
        word_file,
        capacity,
        end_id=2,
    )
    packed = packing.pack_pieces(chunks, capacity)
    sizes = get_validated_sequence_sizes(packed, capacity)
    assert len(sizes) <= 1.02 * math.ceil(sum(sizes) / capacity)

    actual = {}
    for _, content, n_tokens, spans in to_tuples(
        packing.assemble_sequences(packed, capacity, pad_id=70_000)
    ):
        ids = np.frombuffer(content, "<u4").tolist()
        assert ids[n_tokens:] == [70_000] * (capacity - n_tokens)
        actual |= {
            (doc_id, start): ids[offset : offset + length]
            for offset, doc_id, start, length in spans
        }
    expected = {
        (doc_id, start): [*ids, 2][start : start + capacity]
        for doc_id, ids in enumerate(encode_with_reference_tokenizer(word_file, texts))
        for start in range(0, len(ids) + 1, capacity)
    }
    assert actual == expected


def test_duplicate_rows_null_ids_and_skewed_lengths(spark, large_data_plans):
    rows = (
        [(n, 0, 1 if n % 3 else n % 50 + 1) for n in range(40_000)]
        + [(7, 0, 9)] * 40
        + [(None, 0, 50)] * 3
    )
    chunks = create_df(spark, PIECES_SCHEMA, rows).selectExpr(
        "*", "'mine' AS offset", "'mine' AS rank"
    )
    packed = packing.pack_pieces(chunks, 50)
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert to_multiset(packed.select("doc_id", "start", "length")) == to_multiset(rows)
    assert (
        len(get_validated_sequence_sizes(packed, 50))
        <= math.ceil(sum(row[2] for row in rows) / 50) + 1
    )
    assert to_multiset(packing.pack_pieces(chunks.repartition(5), 50)) == to_multiset(
        packed
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, word_file):
    assert (
        to_tuples(
            packing.pack_pieces(
                packing.split_documents(documents(spark, []), word_file, 8, 2), 8
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_df(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )


def test_query_on_sample_documents(spark, sample_dir, word_file):
    texts = dict(
        to_tuples(queries.read_corpus(spark, sample_dir).select("doc_id", "text"))
    )
    expected = []
    for doc_id, ids in zip(
        texts, encode_with_reference_tokenizer(word_file, texts.values()), strict=True
    ):
        tokens = np.array([*ids, 2], "<u4")
        chunks = {
            start: tokens[start : start + 4096] for start in range(0, len(tokens), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(tokens))
            for start, chunk in chunks.items()
        ]
    packed = queries.packed_documents(spark, sample_dir)
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(expected)
    assert np.mean(get_validated_sequence_sizes(packed, 4096)) > 0.99 * 4096
