"""Materialize intermediate results as Parquet on shared storage.

Writing a result truncates its lineage in a way that survives executor loss. It also gives the optimizer
accurate size statistics, so downstream joins broadcast the result only if it is actually small.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from instar.runtime.files import OwnFolder

_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_directory(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's scratch root on shared storage. It is deleted when the application exits."""
    shared_dir = _get_shared_directory(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _roots_lock:
        if key not in _roots:
            folder = OwnFolder(spark, shared_dir, "instar")
            folder.delete_on_exit()
            _roots[key] = folder.path
        return _roots[key]


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return OwnFolder(spark, _get_scratch_root(spark), prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Delete the scope's intermediate results on exit. Yield the parent directory for results that must outlive it."""
    parent_dir = _scope.get() or _get_scratch_root(spark)
    folder = OwnFolder(spark, parent_dir, "scope")
    token = _scope.set(folder.path)
    try:
        yield parent_dir
    finally:
        _scope.reset(token)
        folder.delete()


@dataclass
class Saved:
    """A materialized DataFrame and its observed metrics. As a context manager, it deletes its files on exit."""

    spark: SparkSession
    folder: OwnFolder
    schema: StructType
    row_count: int
    measures: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def discard(self) -> None:
        self.folder.delete()

    def __enter__(self) -> "Saved":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()


def save(
    frame: DataFrame,
    parent: str | None = None,
    partition_by: tuple[str, ...] = (),
    **measures: str,
) -> Saved:
    """Write a DataFrame as Parquet to a new directory under `parent`, which defaults to scratch space.

    `measures` are SQL aggregate expressions with small results. They are observed during the write, avoiding an extra
    pass over the data.
    """
    spark = frame.sparkSession
    folder = OwnFolder(
        spark, parent or _scope.get() or _get_scratch_root(spark), "rows"
    )
    observation = Observation()
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {"row_count": "count(1)", **measures}.items()
    ]
    writer = frame.observe(observation, *aggregates).write.option(
        _SUCCESS_MARKER, False
    )
    try:
        writer.parquet(folder.path, partitionBy=partition_by or None)
    except Exception:
        folder.delete()
        raise
    metrics = observation.get
    return Saved(spark, folder, frame.schema, metrics.pop("row_count"), metrics)


def read_saved(results: list[Saved]) -> DataFrame:
    """Read multiple saved results in a single scan. They must share the same schema."""
    return (
        results[0]
        .spark.read.schema(results[0].schema)
        .parquet(*[result.folder.path for result in results])
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, avoiding recomputation when a plan reuses it."""
    return save(frame).rows
