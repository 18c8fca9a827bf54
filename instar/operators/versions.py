"""Resolve each key's latest version, now or as of an earlier batch. Raw JSON is compared, never parsed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

BRONZE_COLUMNS = ("entity_id", "raw_json", "ingested_at")

# Compared in order; the highest value wins. Rows that were in bronze before any batch have a null batch_no.
PRECEDENCE = ("batch_no", "ingested_at", "raw_json")

# Used instead of raw_json in equality checks to avoid shuffling full documents.
_CONTENT_HASH = "unhex(sha2(raw_json, 256))"


def get_latest_versions(
    df: DataFrame, *extra_aggs: Column, precedence: tuple[str, ...] = PRECEDENCE
) -> DataFrame:
    """Return the latest row per entity_id by `precedence`, with any `extra_aggs` computed over all of that id's rows.

    Uses an aggregate rather than a window, so a heavily duplicated id is partially aggregated before the shuffle.
    """
    latest = df.groupBy("entity_id").agg(
        F.max(struct(*precedence)).alias("winner"), *extra_aggs
    )
    return latest.select("entity_id", "winner.*", *latest.columns[2:])


def as_baseline_batch(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows to the staged schema with a null batch_no, so that any real batch takes precedence."""
    return bronze.selectExpr(*BRONZE_COLUMNS, "int(NULL) AS batch_no")


def upserted(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Return bronze with the latest staged row for each id upserted. Nothing is deleted."""
    unmatched = bronze.join(
        staged.select("entity_id").distinct(), "entity_id", "left_anti"
    )
    return unmatched.select(*BRONZE_COLUMNS).unionByName(
        get_latest_versions(staged).select(*BRONZE_COLUMNS)
    )


def get_snapshot_as_of_batch(
    bronze: DataFrame, staged: DataFrame, batch_no: int
) -> DataFrame:
    """Return bronze as of the given batch, flagging rows whose raw JSON differs from the latest version."""
    is_applied = col("batch_no") <= batch_no
    final_digests = get_latest_versions(staged.where(~is_applied)).selectExpr(
        "entity_id", f"{_CONTENT_HASH} AS final_digest"
    )
    return (
        upserted(bronze, staged.where(is_applied))
        .join(final_digests, "entity_id", "left")
        .selectExpr(
            *BRONZE_COLUMNS,
            f"final_digest IS NOT NULL AND final_digest != {_CONTENT_HASH} AS changed_since",
        )
    )


def compute_merge_history(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each batch's bronze merge metrics in one pass over all batches instead of one merge per batch."""
    latest_per_batch = (
        staged.groupBy("entity_id", "batch_no")
        .agg(
            expr("max(struct(ingested_at, raw_json)) AS winner"),
            expr("count(1) AS staged_rows"),
        )
        .select("entity_id", "batch_no", "staged_rows", "winner.*")
    )
    versions = latest_per_batch.unionByName(
        as_baseline_batch(bronze), allowMissingColumns=True
    ).selectExpr(
        "entity_id",
        "batch_no",
        "staged_rows",
        f"struct(ingested_at, {_CONTENT_HASH} AS digest) AS version",
    )
    # In both windows, a partition holds at most one row per batch.
    previous_version = lag("version").over(
        Window.partitionBy("entity_id").orderBy("batch_no")
    )
    return (
        versions.withColumn("replaced", previous_version)
        .groupBy("batch_no")
        .agg(
            expr("sum(staged_rows) AS staged_rows"),
            expr("count_if(replaced IS NULL) AS inserted"),
            expr("count_if(version.digest != replaced.digest) AS changed"),
            expr("count_if(version.digest = replaced.digest) AS unchanged"),
            expr("count_if(version.ingested_at < replaced.ingested_at) AS went_back"),
        )
        .withColumn("bronze_rows", F.sum("inserted").over(Window.orderBy("batch_no")))
        .where("batch_no IS NOT NULL")
    )
