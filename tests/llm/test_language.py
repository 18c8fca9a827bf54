"""Test language identification on synthetic languages: held-out accuracy, calibration and rejection."""

import random

import numpy as np
import pytest

from instar.llm import queries
from instar.llm.language import fit_language_model, identify_languages
from instar.llm.sampling import balanced_sample
from tests.helpers import to_multiset, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


def generate_labelled_rows(seed, count, n_words):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, n_words, lang), lang)
        for n, lang in enumerate(rng.choices(list(SYLLABLES), k=count))
    ]


TRAINING_ROWS = generate_labelled_rows(0, 240, 60) + [
    (900 + n, text, "en") for n, text in enumerate(EDGE_CASE_TEXTS[:6])
]
TRAINING_ROWS += [(None, "the", "de"), (950, "thehe", None), *TRAINING_ROWS[:5]]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(add_conflicting_columns(documents(spark, TRAINING_ROWS)))


def test_identifies_and_accepts_unseen_texts(spark, model):
    rows = generate_labelled_rows(1, 300, 8) + generate_labelled_rows(2, 1, 400_000)
    predictions = identify_languages(documents(spark, rows), model, keep=["lang"])
    checks = predictions.selectExpr(
        "lang = lang_pred", "rejected", "score BETWEEN 0.5 AND 1"
    )
    assert to_multiset(checks) == {(True, False, True): 301}


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(3)
    rows = generate_labelled_rows(4, 4000, 30)
    noisy_rows = [
        (n, text, lang if rng.random() < 0.7 else rng.choice([*SYLLABLES]))
        for n, text, lang in rows
    ]
    noisy_model = fit_language_model(documents(spark, noisy_rows[:3000]))
    predictions = identify_languages(
        documents(spark, noisy_rows[3000:]), noisy_model, keep=["lang"]
    )
    accuracy, confidence = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.75 and confidence == pytest.approx(accuracy, abs=0.07)


def test_rejects_unseen_scripts_and_texts_without_letters(spark, model):
    without_letters = [None, "", " \n", "123 ½ !?", "🌱"]
    unseen_scripts = ["это совсем другой язык " * 50, "日本語のテキスト"]
    rows = [*enumerate(without_letters + unseen_scripts), (None, None), (0, None)]
    predictions = identify_languages(
        add_conflicting_columns(documents(spark, rows)), model, keep=["text", "score"]
    )
    assert predictions.columns == [
        "text",
        "lang_pred",
        "score",
        "rejected",
    ] and predictions.count() == len(rows)
    for text, language, score, rejected in to_tuples(predictions):
        assert rejected and (
            (language, score) == ("und", 0)
            if text in without_letters
            else language in SYLLABLES
        )


def test_model_is_independent_of_row_order(spark, model):
    retrained = fit_language_model(documents(spark, TRAINING_ROWS[::-1]).repartition(7))
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.scale == model.scale
    )


def test_empty_input_and_single_language_training_set(spark, model):
    docs = documents(spark, [(1, "some words", "en")])
    empty_docs = documents(spark, [])
    assert to_tuples(identify_languages(docs, fit_language_model(empty_docs))) == [
        (1, "und", 0, True)
    ]
    assert to_tuples(identify_languages(docs, fit_language_model(docs))) == [
        (1, "en", 1, False)
    ]
    assert to_tuples(identify_languages(empty_docs, model)) == []


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'x' AS text", "IF(id < 20, 'rare', string(id > 999)) lang"
    )
    label_counts = to_multiset(
        balanced_sample(docs, docs.select("doc_id", "lang"), 420).select("label")
    )
    assert (
        label_counts.total() == 420
        and label_counts.pop(("rare",)) == 20
        and min(label_counts.values()) > 150
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    )
    metrics = ["count(1)", "avg(int(lang = lang_pred))", "avg(int(rejected))"]
    count, accuracy, rejection_rate = (
        predictions.where("held_out").selectExpr(*metrics).first()
    )
    assert count > 200 and accuracy >= 0.98 and rejection_rate <= 0.01
