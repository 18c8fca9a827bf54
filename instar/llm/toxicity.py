"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps each word to a class and a weight, and `toxicity_grammar` weights those words by their clause context.
Labeled data is used to learn additional abusive words and stems, and to calibrate evidence into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from instar.llm.arrays import (
    Lists,
    mix64,
    counts_to_offsets,
    get_parent_indices,
    sorted_distinct,
)
from instar.llm.batches import (
    ID_COLUMNS,
    make_batch_builder,
    split_batches,
    map_column,
    stored_steps,
    text_or_empty,
)
from instar.llm.sampling import balanced_sample
from instar.llm.toxicity_grammar import WORDS, Symbol, Transducer, clause_grammar
from instar.llm.words import Words, is_letter
from instar.runtime.scratch import save

# A lexicon entry is a whole word, or a stem of one of these lengths followed by "*". The longest match wins.
STEM_LENGTHS = (7, 6, 5, 4, 3)
MIN_STEM_WORDS = 3
# To be learned, an entry must occur at least this many times as often in toxic texts as in clean ones, ...
MIN_RATE_RATIO = 25.0
# ... and its counts must reach this log-likelihood ratio (natural log) for that rate ratio versus chance.
MIN_LOG_LIKELIHOOD = 11.0

# Prior logistic regression coefficients: intercept, total evidence and evidence density.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 0.5)

_CLAUSE_DELIMITERS = b".!?;\n"
_NON_ASCII_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FE00}-\x{FEFF}\x{1F000}-\x{1FAFF}]"
_CLAUSE_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("kind", pa.string()),
        ("weight", pa.float64()),
    ]
)
_SCORE_SCHEMA = "score double, evidence double, clauses array<struct<start bigint, end bigint, kind string, weight double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted `learned` abusive entries and calibration coefficients. The default model needs no training."""

    learned: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    grammar: Transducer = field(default_factory=clause_grammar, repr=False)

    def lexicon(self) -> dict[str, tuple[Symbol, float]]:
        built_in = {
            word: (symbol, 1.0)
            for symbol, words in WORDS.items()
            for word in words.split()
        }
        return {
            entry: (Symbol.ABUSE, weight) for entry, weight in self.learned.items()
        } | built_in


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_entries: int = 20_000
) -> ToxicityModel:
    """Fit a model on a roughly class-balanced sample of at most `max_rows` rows of `labels` (doc_id, toxic).

    Word counts are computed in Spark, and the top `max_entries` entries by log-likelihood are added to the lexicon.
    Null labels and labels without a document are ignored. Returns the default model unless both classes remain.
    """
    with stored_steps(docs.sparkSession):
        sample = balanced_sample(
            docs, labels.selectExpr("doc_id", "boolean(toxic)"), max_rows
        )
        model = ToxicityModel(_learn_abusive_entries(sample, max_entries))

        def compute_text_stats(texts: pa.Array) -> list[np.ndarray]:
            tokens = _Tokens.of(texts)
            return [_match_clauses(tokens, model)[0], tokens.words.counts]

        stats = map_column(
            sample,
            col("text"),
            compute_text_stats,
            "evidence double, n_words bigint",
            ["doc_id", "label"],
        )
        _, is_toxic, evidence, n_words = (
            values.to_numpy() for values in stats.toArrow().sort_by("doc_id").columns
        )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    return replace(
        model, coefficients=_fit_logistic(_build_features(evidence, n_words), is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Score each row's full `text` independently, returning the `keep` columns plus `score`, `evidence` and `clauses`.

    `clauses` lists each matched clause with its word positions, the kind of its strongest match and its weight, and
    `evidence` is the sum of those weights. `score` is the probability that the text is toxic; null or empty texts score
    the same as texts with no match. Duplicate rows and null ids are preserved, empty input gives an empty result, and
    output columns overwrite `keep` columns of the same name. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list:
        tokens = _Tokens.of(texts)
        evidence, clauses = _match_clauses(tokens, model)
        return [
            _sigmoid(
                _build_features(evidence, tokens.words.counts) @ model.coefficients
            ),
            evidence,
            clauses,
        ]

    return map_column(docs, text_or_empty(), score_batch, _SCORE_SCHEMA, keep)


class _Tokens(NamedTuple):
    """Dictionary-encoded words for a batch of texts. `codes` indexes into the lowercased `spellings`."""

    words: Words
    codes: np.ndarray
    spellings: pa.Array

    @staticmethod
    def of(texts: pa.Array) -> "_Tokens":
        normalized = pc.replace_substring_regex(
            pc.replace_substring(texts, "’", "'"), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        content = Lists.of_bytes(normalized)
        word_mask = is_letter(content.values)
        word_mask[1:-1] |= (
            (content.values[1:-1] == ord("'")) & word_mask[:-2] & word_mask[2:]
        )
        words = Words.runs(content, word_mask)
        codes, vocabulary = words.coded()
        return _Tokens(words, codes, pc.utf8_lower(vocabulary).cast(pa.string()))

    def entries(self) -> Iterator[pa.Array]:
        """Yield candidate lexicon entries per spelling, most specific first; null if it is shorter than the stem."""
        yield self.spellings
        lengths = pc.utf8_length(self.spellings)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.spellings, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def clause_bounds(self) -> np.ndarray:
        """Return the index of each clause's first word, followed by the total word count."""
        delimiter_offsets = np.flatnonzero(
            np.logical_or.reduce(
                [self.words.data == byte for byte in _CLAUSE_DELIMITERS]
            )
        )
        clause_starts = np.searchsorted(self.words.starts, delimiter_offsets)
        return sorted_distinct(
            np.concatenate([clause_starts, counts_to_offsets(self.words.counts)])
        )


def _look_up_tokens(
    tokens: _Tokens, lexicon: dict[str, tuple[Symbol, float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon class and weight of each word."""
    lexicon_keys = pa.array(list(lexicon))
    match_indices = pc.coalesce(
        *[pc.index_in(entries, lexicon_keys) for entries in tokens.entries()]
    ).fill_null(len(lexicon_keys))
    classes, weights = map(
        np.array, zip(*lexicon.values(), (Symbol.OTHER, 1.0), strict=True)
    )
    entries = match_indices.to_numpy()[tokens.codes]
    return classes[entries], weights[entries]


def _match_clauses(
    tokens: _Tokens, model: ToxicityModel
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's evidence and matched clauses. The grammar only runs on clauses containing a trigger word."""
    classes, weights = _look_up_tokens(tokens, model.lexicon())
    bounds = tokens.clause_bounds()
    text_starts = counts_to_offsets(tokens.words.counts)
    trigger_positions = np.flatnonzero(
        (classes == Symbol.ABUSE) | (classes == Symbol.VIOLENCE)
    )
    clause_indices = sorted_distinct(
        np.searchsorted(bounds, trigger_positions, "right") - 1
    )
    starts = bounds[clause_indices]
    ends = bounds[clause_indices + 1]
    evidence = np.zeros(len(tokens.words.counts))
    clauses = [[] for _ in tokens.words.counts]
    for start, end, text_index in zip(
        starts, ends, np.searchsorted(text_starts, starts, "right") - 1, strict=True
    ):
        grammar_matches = model.grammar.matches(classes[start:end].tolist())
        if matches := [
            (weight * weights[start + position], kind)
            for position, kind, weight in grammar_matches
        ]:
            total = sum(weight for weight, _ in matches)
            evidence[text_index] += total
            text_start = text_starts[text_index]
            clauses[text_index].append(
                (
                    start - text_start,
                    end - text_start,
                    max(matches)[1].name.lower(),
                    total,
                )
            )
    return evidence, pa.array(clauses, pa.list_(_CLAUSE_TYPE))


def _learn_abusive_entries(sample: DataFrame, max_entries: int) -> dict[str, float]:
    """Return words and stems that are strongly overrepresented in toxic texts, weighted by how specific they are."""
    totals = {f"{label}_total": f"sum({label})" for label in ("toxic", "clean")}
    counts = save(_count_entry_usage(sample), **totals)
    if not all(counts.measures.values()):
        return {}
    odds = counts.measures["toxic_total"] / counts.measures["clean_total"]
    toxic, clean = col("toxic"), col("clean")
    log_normalizer = float(np.log((1 + odds * MIN_RATE_RATIO) / (1 + odds)))
    log_likelihood = (
        toxic * float(np.log(MIN_RATE_RATIO)) - (toxic + clean) * log_normalizer
    )
    rate_ratio = toxic / ((clean + 0.5) * odds)
    learned = (
        counts.rows.where(
            col("widespread")
            & (rate_ratio >= MIN_RATE_RATIO)
            & (log_likelihood >= MIN_LOG_LIKELIHOOD)
        )
        .orderBy(log_likelihood.desc(), "entry")
        .select("entry", rate_ratio / (rate_ratio + MIN_RATE_RATIO))
    )
    return dict(learned.take(max_entries))


def _count_entry_usage(sample: DataFrame) -> DataFrame:
    """Count each candidate entry's occurrences in `toxic` and `clean` texts, and flag whether it is `widespread`.

    Occurrences are deduplicated by word and adjacent words, so duplicate texts do not inflate the counts. An entry is
    widespread if it appears in multiple toxic texts and, for a stem, in at least MIN_STEM_WORDS distinct words there.
    """
    schema = "word string, context bigint, label boolean, doc_id bigint"
    build_batch = make_batch_builder(schema)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            tokens = _Tokens.of(chunk["text"])
            row_indices = get_parent_indices(tokens.words.counts)
            hashes = tokens.words.hashes()
            same_text = row_indices[1:] == row_indices[:-1]
            contexts = np.zeros_like(hashes)
            contexts[1:] += hashes[:-1] * same_text
            contexts[:-1] += mix64(hashes[1:]) * same_text
            words = tokens.spellings.take(tokens.codes)
            yield build_batch(
                words,
                contexts.view(np.int64),
                chunk["label"].take(row_indices),
                chunk["doc_id"].take(row_indices),
            )

    stems = [
        f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in STEM_LENGTHS
    ]
    word_aggs = ["count_if(label) AS toxic", "count_if(NOT label) AS clean"]
    word_aggs += ["min(toxic_id) AS lowest", "max(toxic_id) AS highest"]
    is_widespread = f"min(lowest) < max(highest) AND (bool_or(entry = word) OR count_if(toxic > 0) >= {MIN_STEM_WORDS})"
    entry_aggs = [
        "sum(toxic) AS toxic",
        "sum(clean) AS clean",
        f"{is_widespread} AS widespread",
    ]
    return (
        sample.mapInArrow(extract_occurrences, schema)
        .groupBy("word", "context", "label")
        .agg(expr("min(IF(label, doc_id, NULL)) AS toxic_id"))
        .groupBy("word")
        .agg(*map(expr, word_aggs))
        .selectExpr(
            "*", f"explode(array_compact(array(word, {', '.join(stems)}))) AS entry"
        )
        .groupBy("entry")
        .agg(*map(expr, entry_aggs))
    )


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * evidence / np.maximum(n_words, 1)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(per_hundred_words)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, max_iter: int = 200
) -> tuple[float, ...]:
    """Fit logistic regression with a unit Gaussian prior centered on PRIOR_COEFFICIENTS, using damped Newton steps."""
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(max_iter):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + coefficients - prior
        )
        coefficients = coefficients - step / max(1, 2 * np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.tolist())
