"""Test the toxicity clause grammar and the model trained on labels. All abusive sentences and words are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from instar.llm import queries
from instar.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from instar.llm.toxicity_grammar import Symbol, build_cascade, clause_grammar
from tests.helpers import to_multiset, create_df, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
GRAMMAR = clause_grammar()
SENTENCES = {
    "You are such an IDIOT!": (["aimed_insult"], True),
    "You’re a “moron”": (["aimed_insult"], True),
    "You are not an idiot.": (["negated"], False),
    "He said you are an idiot.": (["reported"], False),
    "He said so. You idiot.": (["aimed_insult"], True),
    "I said you are an idiot.": (["aimed_insult"], True),
    "I never said you are an idiot.": (["reported"], False),
    "She claimed I said you are an idiot.": (["reported"], False),
    "Not now; you idiot": (["aimed_insult"], True),
    "I will kill you.": (["threat"], True),
    "I will never hurt you.": (["negated"], False),
    "Ich werde dich töten.": (["threat"], True),
    "Dann werde ich dich töten.": (["threat"], True),
    "Nie werde ich dich töten.": (["negated"], False),
    "Je vais te tuer.": (["threat"], True),
    "Je ne vais pas te tuer.": (["negated"], False),
    "I will not hurt you, idiot": (["insult"], True),
    "I will not, you idiot": (["aimed_insult"], True),
    "¡Te voy a matar!": (["threat"], True),
    "This will kill the process, as you know.": ([], False),
    "Is it you? Idiot. No. Moron.": (["insult", "insult"], True),
}


@given(st.lists(st.integers(0, Symbol.FILLER), max_size=12))
def test_composed_grammar_matches_sequential_transducers(clause):
    outputs = [(symbol, 1.0) for symbol in clause]
    for transducer in build_cascade():
        state = 0
        for position, (symbol, weight) in enumerate(outputs):
            state, output_symbol, arc_weight = transducer.arcs[state][symbol]
            outputs[position] = output_symbol, weight * arc_weight
    assert list(GRAMMAR.matches(clause)) == [
        (i, *pair) for i, pair in enumerate(outputs) if pair[0] >= Symbol.INSULT
    ]


def test_toxicity_score_depends_on_clause_context(spark):
    scored_df = score_toxicity(
        documents(spark, enumerate(SENTENCES)), ToxicityModel(), keep=["text"]
    )
    actual = to_tuples(scored_df.selectExpr("text", "clauses.kind", "score >= 0.5"))
    assert {
        text: (list(kinds), is_toxic) for text, kinds, is_toxic in actual
    } == SENTENCES


def test_handles_edge_case_rows_and_clause_at_end_of_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (1, ""),
        (-1, "fine words. " * 300_000 + "you idiot"),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(documents(spark, rows)),
        ToxicityModel(),
        keep=["doc_id", "score"],
    )
    assert to_multiset(scored_df.selectExpr("score BETWEEN 0 AND 0.05", "clauses")) == {
        (True, ()): len(rows) - 1,
        (False, ((600_000, 600_002, "aimed_insult", 2.5),)): 1,
    }
    assert to_tuples(score_toxicity(documents(spark, []), ToxicityModel())) == []


def test_learns_words_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def generate_toxic_text():
        insults = [
            rng.choice(["snorkwit", f"grobl{generate_text(rng, 1)}"]) for _ in range(3)
        ]
        return " ".join(f"{generate_text(rng, 12)} {insult}" for insult in insults)

    duplicated_text = (
        f"{generate_toxic_text()} a harmless rarity {generate_text(rng, 80)}"
    )
    texts = [generate_toxic_text() for _ in range(60)] + [
        apply_random_edits(rng, duplicated_text, 1) for _ in range(40)
    ]
    texts += [generate_text(rng, 60) for _ in range(400)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, int(n < 100)) for n in range(500)),
            (7, 1),
            (None, 1),
            (8, None),
            (9999, 1),
        ],
    )
    model = fit_toxicity_model(
        add_conflicting_columns(documents(spark, enumerate(texts))), labels_df
    )
    assert (
        "snorkwit" in model.learned
        and "grobl*" in model.learned
        and "rarity" not in model.learned
    )

    unseen_rows = [
        (n, generate_toxic_text() if n < 50 else generate_text(rng, 60))
        for n in range(200)
    ]
    scored_df = score_toxicity(documents(spark, unseen_rows), model)
    assert to_multiset(scored_df.selectExpr("doc_id < 50", "score >= 0.5")) == {
        (True, True): 50,
        (False, False): 150,
    }


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_falls_back_to_default_model_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, {1: "some words", 2: None})
    assert (
        fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        == ToxicityModel()
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    confusion_matrix = to_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
