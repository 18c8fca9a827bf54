"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, toxic) and
`embeddings.parquet` (vec_id, embedding, label). Tokenizer files are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from instar.llm import bpe, packing
from instar.llm.embedding_dedup import find_near_duplicate_vectors
from instar.llm.language import fit_language_model, identify_languages
from instar.llm.line_dedup import remove_similar_lines
from instar.llm.minhash import find_near_duplicate_groups
from instar.llm.repetition import evaluate_repetition
from instar.llm.token_counts import count_tokens
from instar.llm.tokenizing import get_tokenizer_path
from instar.llm.toxicity import fit_toxicity_model, score_toxicity
from instar.runtime.scratch import scratch_location
from instar.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 2048
# Config key for the location of a persistent token count cache. If unset, every run starts with an empty cache.
COUNT_CACHE_SETTING = "spark.instar.tokenCountCache"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _in_fold(num_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences. Return one row per piece, with a checksum of its token ids."""
    docs = read_corpus(spark, data_dir)
    pieces = packing.split_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than 2,048 tokens."""
    cache_location = spark.conf.get(COUNT_CACHE_SETTING, None) or scratch_location(
        spark, "token-counts"
    )
    counts = count_tokens(
        read_corpus(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), cache_location
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity >= 0.98, and keep the lowest id in each group."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), cosine=0.98
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (25% of documents) is excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the `held_out` fold (20% of documents) are excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(5, 0)
    scores = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_corpus(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out, "score", predicted, size("clauses").alias("n_clauses")
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the quality filters."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics = evaluate_repetition(read_corpus(spark, data_dir))
    return metrics.select(
        "doc_id", *base_columns, "kept", "n_covered_words", "longest_repeat"
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8, and keep the lowest id in each group."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=2, similarity=0.8
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that have word-level Jaccard similarity >= 0.8 with an earlier corpus line."""
    return remove_similar_lines(
        read_corpus(spark, data_dir).select("doc_id", "text"), similarity=0.8
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return bpe.encode_and_decode(
        read_corpus(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
