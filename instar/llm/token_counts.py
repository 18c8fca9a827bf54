"""Token counts cached by text digest, so that each distinct text is encoded only once, within and across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from instar.llm.batches import (
    ID_COLUMNS,
    get_passthrough_columns,
    column,
    map_column,
    stored_steps,
    text_or_empty,
)
from instar.llm.tokenizing import TextTokenizer, load_tokenizer
from instar.operators.skew import join_lookup, prefilter_by_ids
from instar.runtime import files
from instar.runtime.scratch import save


class TokenCountCache:
    """A Parquet cache of (digest, n_tokens) rows on shared storage, with one directory per tokenizer version.

    The cache is append-only. A given digest always has the same count, so duplicate writes and partially completed
    writes are both safe.
    """

    def __init__(self, spark: SparkSession, location: str, tokenizer: TextTokenizer):
        self._spark = spark
        self._path = f"{str(location).rstrip('/')}/tokenizer={tokenizer.version()}"
        files.make_directory(spark, self._path)

    def read(self) -> DataFrame:
        return self._spark.read.schema("digest binary, n_tokens bigint").parquet(
            self._path
        )

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._path)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_location: str,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's `keep` columns plus `n_bytes` and `n_tokens` for its full `text`, adding no special tokens.

    Only digests are joined against the cache. Each distinct uncached text is encoded once and its count is appended.
    With no cache misses, the texts are not read again; with few misses, only the uncached texts are shuffled.

    Null text is treated as empty. Duplicate rows and null ids are preserved, and empty input gives empty output.
    Output columns replace passthrough columns of the same name.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    cache = TokenCountCache(docs.sparkSession, cache_location, tokenizer)
    passthrough = get_passthrough_columns(keep, ["n_bytes", "n_tokens"])
    row = struct(
        *map(column, passthrough),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )
    with stored_steps(docs.sparkSession) as outer_scope:
        keyed = save(
            docs.select(row.alias("row"), _compute_text_digest(tokenizer)), outer_scope
        ).rows
        misses = save(
            keyed.select("digest").distinct().join(cache.read(), "digest", "left_anti")
        )
        if misses.row_count:
            texts = prefilter_by_ids(
                docs.select(_compute_text_digest(tokenizer), text_or_empty()),
                "digest",
                misses.rows,
            )
            cache.append(
                _compute_token_counts(
                    texts.dropDuplicates(["digest"]).join(
                        misses.rows, "digest", "left_semi"
                    ),
                    tokenizer,
                )
            )
    counts = cache.read().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_lookup(keyed, counts, ["digest"], "left").select("row.*", "n_tokens")


def _compute_text_digest(tokenizer: TextTokenizer) -> Column:
    """Return the SHA-256 digest of the text, normalizing whitespace only if the tokenizer ignores it."""
    text = text_or_empty()
    if tokenizer.ignores_white_space:
        text = trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return unhex(sha2(text, 256)).alias("digest")


def _compute_token_counts(texts: DataFrame, tokenizer: TextTokenizer) -> DataFrame:
    def count_batch_tokens(batch):
        return [tokenizer.encode(batch).counts]

    return map_column(
        texts, col("text"), count_batch_tokens, "n_tokens bigint", ["digest"]
    )
