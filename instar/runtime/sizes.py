"""Size-based broadcast and partitioning heuristics. They use file statistics and do not trigger Spark jobs."""

import math

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
MIN_TASK_BYTES = 4 * 2**20

_UNKNOWN_BYTES = 2**63 - 1


def has_small_inputs(df: DataFrame) -> bool:
    """Whether everything these rows are read from is, taken together, within spark.sql.autoBroadcastJoinThreshold."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, assuming it is no larger than its inputs.

    Spark estimates a join's size as the product of its input sizes, so the total input size is often a tighter bound.
    """
    return has_small_inputs(df) or _bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small inputs, with at least one partition per core."""
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark),
        math.ceil(estimate_input_bytes(df) / MIN_TASK_BYTES),
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is so small that most would be idle.

    Use this before work that costs much more than the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < MIN_TASK_BYTES * num_cores / 4
        else df
    )


def estimate_input_bytes(df: DataFrame, unknown: int = _UNKNOWN_BYTES) -> int:
    """Estimate the DataFrame's total input size in bytes. Each input without statistics counts as `unknown` bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (_bytes(leaves.apply(index)) for index in range(leaves.size()))
    return sum(size if size < _UNKNOWN_BYTES else unknown for size in sizes)


def _bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
