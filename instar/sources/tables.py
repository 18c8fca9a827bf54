"""Read input tables with their declared schemas from `<base_dir>/<name>.parquet`, a file or a directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from instar.operators.frames import create_literal_df
from instar.runtime.scratch import scratch_location
from instar.schemas import STAGE_RANKS, TABLE_SCHEMAS

MIN_ROWS_PER_FILE = 2000


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table declared in `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_increment: int = 1000
) -> DataFrame:
    """Read a table's directory as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_increment
    )
    return reader.parquet(table_path(base_dir, name))


def backfill_table(
    spark: SparkSession, base_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Stream a static table in about `num_batches` micro-batches to backfill a streaming job.

    A file stream cannot split a file across micro-batches, so a table with too few files is first copied into
    smaller ones: one per micro-batch and core, or fewer if the files would be too small.
    """
    df = read_table(spark, base_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        base_dir = scratch_location(spark, "backfill")
        rows_per_batch = math.ceil(df.count() / num_batches)
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            rows_per_batch // MIN_ROWS_PER_FILE + 1,
        )
        rows_per_file = math.ceil(rows_per_batch / num_tasks)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(base_dir, name)
        )
        df = read_table(spark, base_dir, name)
    return stream_table(
        spark, base_dir, name, max(1, math.ceil(len(df.inputFiles()) / num_batches))
    )


def default_level_ranks(spark: SparkSession) -> DataFrame:
    """Return the default stage order as a rank lookup table."""
    ranks = [
        {"level_name": name, "stage_rank": rank} for name, rank in STAGE_RANKS.items()
    ]
    return create_literal_df(spark, ranks, "level_name string, stage_rank int")
