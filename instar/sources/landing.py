"""Landing zone I/O: UTF-8 JSON Lines files, partitioned into one `batch_no=N` directory per batch."""

from pyspark.sql import DataFrame, SparkSession


def write_to_landing(staged_df: DataFrame, landing_dir: str) -> None:
    """Append batches to the landing zone, replacing line breaks in `raw_json` with spaces."""
    lines_df = staged_df.selectExpr(
        "replace(replace(raw_json, chr(13), ' '), chr(10), ' ') AS value", "batch_no"
    )
    lines_df.write.mode("append").partitionBy("batch_no").text(landing_dir)


def stream_landing_lines(
    spark: SparkSession, landing_dir: str, files_per_increment: int = 10_000
) -> DataFrame:
    """Read the landing zone as a stream of (raw_json, batch_no), one row per line."""
    reader = spark.readStream.schema("value string, batch_no int")
    lines_df = reader.option("maxFilesPerTrigger", files_per_increment).text(
        landing_dir
    )
    return lines_df.withColumnRenamed("value", "raw_json")
