"""Five-stage pipeline that turns raw documents into packed training sequences using `instar.llm`.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from instar.llm import packing, secret_scan
from instar.llm.language import fit_language_model, identify_languages
from instar.llm.line_dedup import remove_similar_lines
from instar.llm.minhash import drop_near_duplicates
from instar.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    read_corpus,
)
from instar.llm.tokenizing import get_tokenizer_path
from instar.runtime.scratch import save, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the corpus and drop the documents it rejects."""
    aliased_df = _alias_passthrough_columns(docs)
    classified_df = identify_languages(
        aliased_df, fit_language_model(docs), keep=aliased_df.columns
    )
    return _restore_column_names(classified_df.where("NOT rejected"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words as a result."""
    deduped_df = remove_similar_lines(_alias_passthrough_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return _update_char_count(_restore_column_names(deduped_df, docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except example values shared by many owners."""
    return _update_char_count(
        secret_scan.redact(
            docs, secret_scan.find_secrets(docs).where("verdict != 'example'")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    chunks_df = packing.split_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result before discarding the previous one."""
    docs, previous = read_corpus(spark, sf_dir), None
    for _, stage in STAGES:
        with scratch_scope(spark) as parent_scope:
            result = save(stage(spark, docs, sf_dir), parent_scope)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except doc_id and text by position, so operator outputs cannot overwrite them."""
    return docs.toDF(*_get_column_aliases(docs))


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_get_column_aliases(docs)).toDF(*docs.columns)


def _get_column_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after the text has changed."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
