"""Serving stores: data is loaded into a staging table, which then atomically replaces the live table."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from instar.operators.constraints import ServingTable, with_serving_types
from instar.operators.frames import create_literal_df
from instar.runtime.scratch import Saved, scratch_location
from instar.sinks.jdbc import JdbcStore, embedded_database
from instar.sinks.layers import Layer

TRIAL_URL_SETTING = "spark.instar.trial.url"


class ServingStore(Protocol):
    """Storage backend for serving tables: a database or a directory."""

    kind: str

    def load(self, table: ServingTable, df: DataFrame) -> Any:
        """Write a new staging table with the serving types. Data from an interrupted load is never reused."""

    def swap_in(self, table: ServingTable, staging: Any) -> None:
        """Promote the result of `load` to the live table."""

    def abandon(self, table: ServingTable, staging: Any) -> None:
        """Discard the result of `load` without publishing it."""

    def is_live(self, table: ServingTable) -> bool: ...

    def read(self, table: ServingTable) -> DataFrame: ...

    def count(self, table: ServingTable) -> int: ...

    def discard_backups(self, table: ServingTable) -> None:
        """Delete old table versions replaced by this process."""


class FileStore:
    """Serving store backed by Parquet on shared storage, for readers that query with Spark."""

    kind = "files"

    def __init__(self, spark: SparkSession, location: str):
        self._layer = Layer(spark, location)

    def load(self, table: ServingTable, df: DataFrame) -> Saved:
        """Discard this process's uncommitted data, then stage `df`. `unused_folders` finds data left by other runs."""
        target_table = self._layer.table(table.name)
        target_table.discard_staging()
        return target_table.stage(with_serving_types(df, table))

    def swap_in(self, table: ServingTable, staging: Saved) -> None:
        self._layer.table(table.name).swap_in(staging)

    def abandon(self, table: ServingTable, staging: Saved) -> None:
        staging.discard()

    def is_live(self, table: ServingTable) -> bool:
        return self._layer.table(table.name).exists()

    def read(self, table: ServingTable) -> DataFrame:
        return self._layer.read(table.name)

    def count(self, table: ServingTable) -> int:
        return self.read(table).count()

    def discard_backups(self, table: ServingTable) -> None:
        self._layer.table(table.name).discard_replaced()


def open_store(
    spark: SparkSession, location: str, properties: dict[str, str] | None = None
) -> ServingStore:
    """Open the serving store at a JDBC URL or directory path."""
    return (
        JdbcStore(spark, location, properties)
        if location.startswith("jdbc:")
        else FileStore(spark, location)
    )


@contextmanager
def trial_store(spark: SparkSession) -> Iterator[ServingStore]:
    """Yield a serving store for an export dry run.

    Uses the JDBC URL in spark.instar.trial.url if set. Otherwise, local mode uses an embedded database, and
    a cluster uses a scratch directory because its executors cannot reach an embedded database.
    """
    if url := spark.conf.get(TRIAL_URL_SETTING, None):
        yield JdbcStore(spark, url)
    elif spark.sparkContext.master.split("[")[0] == "local":
        with embedded_database(spark) as url:
            yield JdbcStore(spark, url)
    else:
        yield FileStore(spark, scratch_location(spark, "serving"))


def publish(store: ServingStore, table: ServingTable, df: DataFrame) -> None:
    """Load `df` and promote it to the live table. Validate it first with `constraints.count_bad_rows`."""
    store.swap_in(table, store.load(table, df))


def live_rows(
    spark: SparkSession, store: ServingStore, table: ServingTable
) -> DataFrame:
    """Read the live table, or return an empty DataFrame if it has not been published yet."""
    return (
        store.read(table)
        if store.is_live(table)
        else create_literal_df(spark, [], table.schema)
    )
