"""Helpers for running NumPy code over a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from instar.llm.arrays import slice_by_size
from instar.runtime.scratch import scratch_scope
from instar.runtime.session import overridden

# Bytes of text a task processes at a time. Intermediate arrays use roughly 50 times as much memory.
CHUNK_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 256

ID_COLUMNS = ("doc_id",)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def get_passthrough_columns(
    keep: Sequence[str], added_cols: Sequence[str]
) -> list[str]:
    """Return the columns in `keep` that are not replaced by an added column."""
    return [name for name in keep if name.lower() not in added_cols]


def split_batches(
    batches: Iterable[pa.RecordBatch], *payload_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so the string or list columns in `payload_cols` fit in CHUNK_BYTES. Rows are never split."""
    for batch in batches:
        row_sizes = sum(
            _get_lengths(batch[name]).fill_null(0).to_numpy().astype(int)
            for name in payload_cols
        )
        for row_slice in slice_by_size(row_sizes + _ROW_OVERHEAD_BYTES, CHUNK_BYTES):
            yield batch[row_slice]


def _get_lengths(values: pa.Array) -> pa.Array:
    return (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that tasks can use to build a record batch with this schema from one array per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(*columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Map each row to the `keep` columns followed by the columns declared in `added_ddl`, without a shuffle.

    `func` receives a chunk of `input_col` values and returns one array per added column. An added column replaces any
    passthrough column with the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = get_passthrough_columns(keep, added_schema.names)
    input_df = df.select(
        *[
            column(name).alias(f"_{index}")
            for index, name in enumerate(passthrough_cols)
        ],
        input_col.alias("value"),
    )
    output_schema = StructType(
        [StructField(field.name, field.dataType) for field in input_df.schema[:-1]]
        + added_schema.fields
    )
    build_batch = make_batch_builder(added_ddl)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "value"):
            yield pa.RecordBatch.from_arrays(
                chunk.columns[:-1] + build_batch(*func(chunk["value"])).columns,
                output_names,
            )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[str]:
    """Open a scratch scope that cleans up each step's shuffle files as soon as its result is materialized.

    Several steps shuffle the entire corpus; without cleanup, their shuffle files would accumulate on executor disks.
    """
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with scratch_scope(spark) as parent_scope:
            yield parent_scope
