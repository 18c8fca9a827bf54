"""Test that each pipeline stage applies its filters and rewrites. The documents and credential are synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from instar.runtime.scratch import materialize
from tests.helpers import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference_tokenizer
from tests.llm.test_language import generate_labelled_rows
from tests.llm.test_packing import get_validated_sequence_sizes


def test_each_stage_produces_expected_output(spark, word_file):
    rng = random.Random(0)
    rows = generate_labelled_rows(1, 120, 80)
    clean_docs = {doc_id: text for doc_id, text, _ in rows}
    unique_line = generate_text(rng, 30)
    prefix = generate_text(rng, 30)
    words = clean_docs[2].split()
    dirty_docs = {
        201: None,
        202: "это совсем другой язык",
        203: clean_docs[0],
        204: f"{unique_line}\n{clean_docs[1]} more",
        205: " ".join(words[:40]) + "\n" + " ".join(words[40:]),
        206: f"{prefix} token=M4deUpT0ken",
    }
    docs = add_conflicting_columns(documents(spark, [*rows, *dirty_docs.items()]))
    expected = clean_docs | dirty_docs
    changes = [
        ({201, 202}, {}),
        ({203}, {204: unique_line}),
        ({205}, {}),
        (set(), {206: f"{prefix} token=[REDACTED]"}),
    ]
    for (name, stage), (dropped, rewritten) in zip(
        corpus_pipeline.STAGES[:-1], changes, strict=True
    ):
        result = materialize(stage(spark, docs, ""))
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        } | rewritten
        assert (
            result.dtypes == docs.dtypes
            and dict(to_tuples(result.select("doc_id", "text"))) == expected
        ), name
        docs = result
    assert docs.where("n_chars != length(text) OR score != 'other'").isEmpty()

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert get_validated_sequence_sizes(packed, 4096)
    actual = {
        doc_id: np.frombuffer(ids, "<u4").tolist()[:-1]
        for doc_id, ids in to_tuples(packed.select("doc_id", "ids"))
    }
    assert actual == dict(
        zip(
            expected,
            encode_with_reference_tokenizer(word_file, expected.values()),
            strict=True,
        )
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_end_to_end_on_empty_and_edge_case_input(spark, tmp_path, tokenizer_dir, texts):
    rows = [(doc_id or None, text, "en") for doc_id, text in enumerate(texts)]
    documents(spark, rows + rows[-3:]).write.parquet(f"{tmp_path}/documents.parquet")
    packed_ids = {
        doc_id
        for (doc_id,) in to_tuples(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
        )
    }
    assert set(range(4, len(texts) - 1)) <= packed_ids <= set(range(4, len(texts)))
