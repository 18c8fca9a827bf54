"""Language identification from averaged embeddings of hashed subwords, with a calibrated reject option.

Each text is represented by the mean embedding of its words' byte n-grams and classified with a linear softmax layer
(Joulin et al., "Bag of Tricks for Efficient Text Classification"). Spark draws and featurizes a bounded sample, the
model is trained with stochastic gradient descent (SGD), and the small fitted model scores every text without a shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from instar.llm.arrays import (
    Lists,
    mix64,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
)
from instar.llm.batches import (
    ID_COLUMNS,
    make_batch_builder,
    split_batches,
    map_column,
    text_or_empty,
)
from instar.llm.sampling import balanced_sample
from instar.llm.words import Words, is_letter, pack_bytes
from instar.runtime.scratch import scratch_scope

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 20
# Each sampled document is augmented with excerpts of these word counts so the model also learns from short texts.
EXCERPT_WORDS = (1, 3, 10)
# Every Nth sampled document is held out from training and used for calibration.
CALIBRATION_DIVISOR = 8

_LETTER_PATTERN = r"\p{L}"
_EXAMPLE_SCHEMA = (
    "doc_id bigint, part int, label string, buckets array<int>, counts array<float>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `embeddings` has one row for each of the sorted `buckets` seen in training. Unseen subwords have a zero embedding.
    """

    languages: list[str]
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    doubt: float = 0.0
    min_familiarity: float = 0.25

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Convert logits to calibrated probabilities.

        The softmax temperature decreases with text length, since a mean over more subwords is less noisy. The result is
        mixed with a uniform distribution, weighted by `doubt`, to account for label noise.
        """
        probs = _softmax(
            logits
            * self.scale
            * np.clip(subword_counts, 1, 1000)[:, None] ** self.length_power
        )
        return probs + self.doubt * (1 / len(self.languages) - probs)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 3000,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 1.0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_rows` documents, roughly balanced across languages.

    Rows with no id, no language or no letters are ignored. If no rows remain, the model has no languages. Training is
    deterministic for the same rows, regardless of partitioning.
    """
    make_batch = make_batch_builder(_EXAMPLE_SCHEMA)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            for part, texts in enumerate(_with_excerpts(chunk["text"])):
                yield make_batch(
                    chunk["doc_id"],
                    np.full(len(texts), part),
                    chunk["label"],
                    *_count_subwords(texts)
                )

    with scratch_scope(docs.sparkSession):
        sample = balanced_sample(
            docs, docs.selectExpr("doc_id", "string(lang)"), max_rows
        )
        examples = _Examples(
            sample.where(sample["text"].rlike(_LETTER_PATTERN))
            .mapInArrow(featurize, _EXAMPLE_SCHEMA)
            .toArrow()
        )
    is_holdout = examples.held_back()
    weights = _train_sgd(
        examples, np.flatnonzero(~is_holdout), dimensions, epochs, learning_rate
    )
    return _calibrate_model(
        LanguageModel(examples.languages, examples.buckets, *weights),
        examples,
        is_holdout,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return the `keep` columns plus `lang_pred`, `score` and `rejected`, predicted from each row's full `text` alone.

    `score` is the calibrated probability of the prediction; ties are broken by language name. A text is rejected if its
    score is below `min_score` or too few of its subwords were seen in training, as with an unseen script.

    Texts that are null or contain no letters are labeled `und` with score 0 and rejected, as are all texts if the model
    has no languages. Duplicate rows and null ids are preserved, and an output column replaces a `keep` column of the
    same name.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return map_column(
        docs,
        text_or_empty(),
        lambda texts: _predict(texts, model, min_score),
        output_schema,
        keep,
    )


def _tokenize_letter_runs(texts: pa.Array) -> Words:
    utf8 = Lists.of_bytes(texts)
    return Words.runs(utf8, is_letter(utf8.values))


def _hash_subwords(words: pa.Array) -> Iterator[Lists]:
    """Yield each word's hash buckets for each n-gram size. Words are lowercased and space-padded on both sides."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    padded = Lists.of_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(words), space, separator)
    )
    starts = counts_to_offsets(padded.counts)[:-1]
    for size in SUBWORD_BYTES:
        counts = np.maximum(padded.counts - size + 1, 0)
        hashes = mix64(pack_bytes(padded.values, concat_ranges(starts, counts), size))
        yield Lists((hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64), counts)


def _with_excerpts(texts: pa.Array) -> Iterator[pa.Array]:
    yield texts
    words = _tokenize_letter_runs(texts)
    seeds = np.array([zlib.crc32(text.encode()) for text in texts.to_pylist()])
    for size in EXCERPT_WORDS:
        sizes = np.minimum(words.counts, size)
        first = counts_to_offsets(words.counts)[:-1] + mix64(seeds, size).view(
            np.int64
        ) % (words.counts - sizes + 1)
        lengths = (words.starts + words.lengths)[first + sizes - 1] - words.starts[
            first
        ]
        yield Lists(
            words.data[concat_ranges(words.starts[first], lengths)], lengths
        ).to_binary()


def _count_subwords(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct hash buckets and their counts."""
    words = _tokenize_letter_runs(texts)
    codes, distinct_words = words.coded()
    per_size = [
        buckets.take(codes).joined(words.counts)
        for buckets in _hash_subwords(distinct_words)
    ]
    keys = np.concatenate(
        [
            get_parent_indices(buckets.counts) << BUCKET_BITS | buckets.values
            for buckets in per_size
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    sizes = np.bincount(keys >> BUCKET_BITS, minlength=len(texts))
    return (
        Lists(keys % 2**BUCKET_BITS, sizes).to_arrow(),
        Lists(counts.astype(np.float32), sizes).to_arrow(),
    )


class _Examples:
    """The featurized sample, sorted by id. Each example holds its subwords' embedding rows and relative frequencies.

    Subword arrays are zero-copy views of the Arrow buffers, so the sample is stored in memory only once.
    """

    def __init__(self, table: pa.Table):
        order = pc.sort_indices(
            table, [("doc_id", "ascending"), ("part", "ascending")]
        ).to_numpy()
        languages, self.labels = np.unique(
            table["label"].to_numpy()[order], return_inverse=True
        )
        self.languages = languages.tolist()
        self.doc_ids = table["doc_id"].to_numpy()[order]
        self.is_whole = table["part"].to_numpy()[order] == 0
        self._buckets, self._counts = (
            [column[row].values.to_numpy() for row in order]
            for column in (table["buckets"], table["counts"])
        )
        self.totals = np.array([counts.sum() for counts in self._counts])
        seen = np.zeros(2**BUCKET_BITS, bool)
        for buckets in self._buckets:
            seen[buckets] = True
        self.buckets = np.flatnonzero(seen)
        self._rows = np.cumsum(seen, dtype=np.int32) - 1

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._rows[self._buckets[number]],
            self._counts[number] / self.totals[number],
        )

    def held_back(self) -> np.ndarray:
        """Return the holdout mask for calibration. Languages with very few documents use them all for training."""
        is_holdout = np.zeros(len(self.labels), bool)
        for label in range(len(self.languages)):
            ids = np.unique(self.doc_ids[self.labels == label])
            is_holdout |= np.isin(
                self.doc_ids, ids[CALIBRATION_DIVISOR - 1 :: CALIBRATION_DIVISOR]
            )
        return is_holdout


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: _Examples,
    train_indices: np.ndarray,
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer with per-example SGD and a learning rate that decays linearly to zero.

    Embedding updates are scaled so that the step size of the mean embedding is independent of text length.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(examples.buckets), dimensions), np.float32)
    output = rng.normal(
        0, dimensions**-0.5, (dimensions, len(examples.languages))
    ).astype(np.float32)
    train_order = np.concatenate(
        [rng.permutation(train_indices) for _ in range(epochs)]
    )
    for step, i in enumerate(train_order):
        rows, freqs = examples[i]
        vectors = embeddings.take(rows, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ output)
        error[examples.labels[i]] -= 1
        error *= learning_rate * (1 - step / len(train_order))
        embeddings[rows] = vectors - np.outer(freqs / (freqs @ freqs), output @ error)
        output -= np.outer(mean / (dimensions + mean @ mean), error)
    return embeddings, output


def _calibrate_model(
    model: LanguageModel, examples: _Examples, is_holdout: np.ndarray
) -> LanguageModel:
    """Grid-search the calibration parameters to minimize holdout log loss, and set the minimum subword coverage.

    The coverage threshold, `min_familiarity`, is half the 5th percentile of coverage across holdout documents.
    """
    if not is_holdout.any():
        return model
    seen = np.zeros(len(model.buckets), bool)
    for i in np.flatnonzero(~is_holdout):
        seen[examples[i][0]] = True
    holdout = [examples[i] for i in np.flatnonzero(is_holdout)]
    logits = np.array(
        [freqs @ model.embeddings[rows] @ model.output for rows, freqs in holdout],
        float,
    )
    coverage = np.array([freqs @ seen[rows] for rows, freqs in holdout])

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, examples.totals[is_holdout])
        return -np.log(
            probs[np.arange(len(holdout)), examples.labels[is_holdout]] + 1e-6
        ).sum()

    grid = product(
        np.geomspace(1 / 32, 4, 15),
        np.linspace(0, 0.75, 6),
        (0, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4),
    )
    best = min(
        (
            replace(model, scale=s, length_power=power, doubt=noise)
            for s, power, noise in grid
        ),
        key=log_loss,
    )
    min_coverage = np.quantile(coverage[examples.is_whole[is_holdout]], 0.05) / 2
    return replace(
        best,
        buckets=model.buckets[seen],
        embeddings=model.embeddings[seen],
        min_familiarity=min_coverage,
    )


def _predict(texts: pa.Array, model: LanguageModel, min_score: float) -> list:
    if not model.languages:
        return [
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            np.ones(len(texts), bool),
        ]
    logits, coverage, subword_counts = _compute_logits_and_coverage(texts, model)
    probs = model.probabilities(logits, subword_counts)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    scores = np.where(has_letter, probs.max(axis=1), 0.0)
    labels = pa.array([UNDETERMINED, *model.languages]).take(
        np.where(has_letter, probs.argmax(axis=1) + 1, 0)
    )
    return [
        labels,
        scores,
        ~has_letter | (scores < min_score) | (coverage < model.min_familiarity),
    ]


def _compute_logits_and_coverage(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, coverage (the fraction of its subwords seen in training) and total subword count.

    The output layer is linear, so it is applied to the embeddings first, and each distinct word is summed only once.
    """
    table = np.zeros((len(model.buckets) + 1, len(model.languages) + 2), np.float32)
    table[1:, :-2], table[1:, -2], table[:, -1] = model.embeddings @ model.output, 1, 1
    rows = np.zeros(2**BUCKET_BITS, np.int32)
    rows[model.buckets] = np.arange(1, len(table))
    words = _tokenize_letter_runs(texts)
    codes, distinct_words = words.coded()
    subwords = [
        Lists(rows[buckets.values].astype(np.intp), buckets.counts)
        for buckets in _hash_subwords(distinct_words)
    ]
    sums = np.empty((len(texts), table.shape[1]))
    for i, values in enumerate(np.ascontiguousarray(table.T, float)):
        word_sums = sum(
            reduce_lists(np.add, values[ngrams.values], ngrams.counts)
            for ngrams in subwords
        )
        sums[:, i] = reduce_lists(np.add, word_sums[codes], words.counts)
    means = sums / np.maximum(sums[:, -1:], 1)
    return means[:, :-2], means[:, -2], sums[:, -1]
