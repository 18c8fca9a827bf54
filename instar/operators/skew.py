"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the
case for a lookup that was just aggregated by the join key. This module therefore detects hot keys by sampling and
salts them. The sample affects only the partitioning, never the join result.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from instar.runtime.scratch import materialize
from instar.runtime.sizes import (
    fits_broadcast,
    has_small_inputs,
    estimate_partition_count,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 1000
SALT_BUCKETS_PER_PARTITION = 8

HotKeys = dict[int, int]

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys]] = (
    WeakKeyDictionary()
)


def detect_hot_keys(rows: DataFrame, on: list[str]) -> HotKeys:
    """Map the hash of each key that would overload a shuffle partition to its number of salt buckets.

    Results are cached, so a DataFrame is sampled at most once per join key.
    """
    cache = _hot_key_cache.setdefault(rows, {})
    if tuple(on) not in cache:
        cache[tuple(on)] = {} if has_small_inputs(rows) else _sample_hot_keys(rows, on)
    return cache[tuple(on)]


def _sample_hot_keys(rows: DataFrame, on: list[str]) -> HotKeys:
    sample_metrics = Observation()
    top_keys = (
        rows.select(xxhash64(*on).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
        .observe(sample_metrics, F.sum("count").alias("rows"))
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    counts = {key: count for key, count in top_keys if count >= MIN_SAMPLED_ROWS}
    if not counts:
        return {}
    bucket_size = sample_metrics.get["rows"] / (
        get_shuffle_partitions(rows.sparkSession) * SALT_BUCKETS_PER_PARTITION
    )
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > 2 * bucket_size
    }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join possibly skewed rows to a lookup that has few rows per key and is no larger than its inputs.

    `how` is "inner", "left", "left_semi" or "left_anti". A lookup within the broadcast threshold is broadcast to avoid
    a shuffle; otherwise hot keys are salted. Pass `keys_like` to sample a cheaper table with the same hot keys as
    `rows`. With `broadcast=False`, neither side is collected to the driver, regardless of its file size.
    """
    if not broadcast:
        lookup = lookup.hint("merge")
    elif fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(
        rows,
        lookup,
        on,
        how,
        detect_hot_keys(rows if keys_like is None else keys_like, on),
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Join with each hot key's rows spread over salt buckets, replicating only that key's lookup rows to each bucket.

    The salt depends on a row's values and partition id but not on row order, so duplicate rows are also spread and a
    retried task produces the same salts. For a "full" join, every hot key must occur in `rows`.
    """
    if not hot_keys:
        return rows.join(lookup, on, how)
    salted = _add_salt(rows, on, hot_keys, "_salt").withColumn("_has_row", lit(True))
    joined = salted.join(
        _replicate_for_salts(lookup, on, hot_keys, "_salt"), [*on, "_salt"], how
    )
    if how == "full":
        joined = joined.where(col("_has_row") | ~is_hot_key(on, hot_keys))
    return joined.drop("_salt", "_has_row")


def join_many(
    rows: DataFrame, others: DataFrame, on: list[str], broadcast: bool = True
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each side is salted on its own hot keys and replicated for the other's, so every pair of buckets is joined once.
    See `join_lookup` for `broadcast`.
    """
    if not broadcast:
        others = others.hint("merge")
    elif fits_broadcast(others):
        return rows.join(F.broadcast(others), on)
    left_hot_keys = detect_hot_keys(rows, on)
    right_hot_keys = detect_hot_keys(others, on)
    if not right_hot_keys:
        return salted_join(rows, others, on, "inner", left_hot_keys)
    left = _replicate_for_salts(
        _add_salt(rows, on, left_hot_keys, "_salt"), on, right_hot_keys, "_other_salt"
    )
    right = _replicate_for_salts(
        _add_salt(others, on, right_hot_keys, "_other_salt"), on, left_hot_keys, "_salt"
    )
    return left.join(right, [*on, "_salt", "_other_salt"]).drop("_salt", "_other_salt")


@contextmanager
def repeated_join(
    rows: DataFrame, on: list[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins `rows` to a lookup, shuffling `rows` only once across all calls.

    The rows are salted, sorted by join key and cached until the context exits, so each call shuffles only the lookup.
    """
    hot_keys = detect_hot_keys(rows, on)
    join_keys = [*on, "_salt"]
    cached = (
        _add_salt(rows, on, hot_keys, "_salt")
        .repartition(estimate_partition_count(rows), *join_keys)
        .sortWithinPartitions(*join_keys)
        .cache()
    )
    try:
        # Materialize the cache first; until then, the planner cannot use its partitioning in a join.
        cached.count()
        yield lambda lookup: cached.join(
            _replicate_for_salts(lookup, on, hot_keys, "_salt").hint("merge"), join_keys
        ).drop("_salt")
    finally:
        cached.unpersist()


def _add_salt(
    rows: DataFrame, on: list[str], hot_keys: HotKeys, salt_column: str
) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"pmod(hash(spark_partition_id(), *), {_salt_count_sql(on, hot_keys)}) AS {salt_column}",
    )


def _replicate_for_salts(
    rows: DataFrame, on: list[str], hot_keys: HotKeys, salt_column: str
) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"explode(sequence(0, {_salt_count_sql(on, hot_keys)} - 1)) AS {salt_column}",
    )


def is_hot_key(on: list[str], hot_keys: HotKeys) -> Column:
    """Return a boolean column that is true where the row's key is among those found by `detect_hot_keys`."""
    return xxhash64(*on).isin(*hot_keys)


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup with large inputs, so it is computed once and its actual size decides the join strategy."""
    return lookup if has_small_inputs(lookup) else materialize(lookup)


def prefilter_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose `column` is in the single-column `ids`, or all rows if `ids` is too large to broadcast.

    This avoids aggregating rows that a downstream join would drop anyway, without adding a shuffle.
    """
    return (
        rows.join(F.broadcast(ids.toDF(column)), column, "left_semi")
        if fits_broadcast(ids)
        else rows
    )


def _salt_count_sql(on: list[str], hot_keys: HotKeys) -> str:
    """Return a SQL expression for the number of salt buckets assigned to a row's key."""
    if not hot_keys:
        return "1"
    key_hash = f"xxhash64({', '.join(f'`{column}`' for column in on)})"
    hashes = ", ".join(f"{value}L" for value in hot_keys)
    bucket_counts = ", ".join(str(count) for count in hot_keys.values())
    return f"IF({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({bucket_counts}))[{key_hash}], 1)"
