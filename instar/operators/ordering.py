"""Row numbering and sorted arrays, without sorting a whole table or a large group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from instar.runtime.scratch import materialize
from instar.runtime.sizes import estimate_partition_count


def range_partition_and_sort(df: DataFrame, sort_cols: list[Column | str]) -> DataFrame:
    """Range-partition and sort rows. `slice_no` increases across partitions, and `slice_row` within each.

    The result is materialized because partition boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(
        estimate_partition_count(df), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice_no",
            "monotonically_increasing_id() AS slice_row",
        )
    )


def partition_row_offset(group_cols: list[str], size_col: str) -> Column:
    """Count a group's rows in preceding partitions. Expects one row per group and partition."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(size_col).over(window), lit(0))


def with_row_number(
    df: DataFrame, group_cols: list[str], sort_cols: list[Column | str]
) -> DataFrame:
    """Add `position`, a 1-based row number within each group, or across all rows if `group_cols` is empty.

    Unlike a `row_number` window, this lets a large group span many tasks: only its per-partition counts are
    shuffled to a single task.
    """
    partitioned = range_partition_and_sort(df, [*group_cols, *sort_cols])
    offsets = (
        partitioned.groupBy(*group_cols, "slice_no")
        .agg(expr("count(1) AS size"), expr("min(slice_row) AS first_row"))
        .select(
            *group_cols,
            "slice_no",
            (partition_row_offset(group_cols, "size") - col("first_row") + 1).alias(
                "shift"
            ),
        )
    )
    join_condition = " AND ".join(
        f"sliced.`{column}` <=> shifts.`{column}`"
        for column in [*group_cols, "slice_no"]
    )
    return (
        partitioned.alias("sliced")
        .join(offsets.alias("shifts"), expr(join_condition))
        .selectExpr(
            *[f"sliced.`{column}`" for column in df.columns],
            "slice_row + shift AS position",
        )
    )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by key range before writing, so point lookups can skip most files using file statistics.

    Salting still splits a hot key across several partitions, and adaptive query execution sizes the files.
    """
    salted = df.selectExpr("*", "hash(spark_partition_id(), *) AS _spread")
    return (
        salted.repartitionByRange(key, "_spread")
        .drop("_spread")
        .sortWithinPartitions(key)
    )


def collect_sorted_lists(
    df: DataFrame, group_cols: list[str], sort_exprs: list[str]
) -> DataFrame:
    """Collect the last SQL expression in `sort_exprs` into `items` per group, sorted by all the expressions."""
    entries = df.selectExpr(
        *group_cols, f"struct({', '.join(sort_exprs)} AS item) AS entry"
    )
    return entries.groupBy(*group_cols).agg(
        expr("sort_array(collect_list(entry)).item AS items")
    )
