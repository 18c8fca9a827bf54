"""Helpers for creating and combining DataFrames."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame in the JVM, without starting a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = from_json(lit(json.dumps(rows)), ArrayType(row_type))
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    return df if rows else df.where("false")
