"""Data lake layout: one directory per layer, with one subdirectory per table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from instar.runtime import files
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import Saved
from instar.sinks.names import Namespace
from instar.sinks.tables import Table

LAYERS = ("bronze", "silver", "gold")


def create_layers(spark: SparkSession, lake_path: str) -> None:
    """Create any missing layer directories without modifying existing tables."""
    for layer in LAYERS:
        files.make_directory(spark, f"{lake_path}/{layer}")


def register_lake(spark: SparkSession, lake_path: str, prefix: str) -> None:
    """Register all current and future tables in the Spark catalog, e.g. as `<prefix>_gold.summary`."""
    for layer in LAYERS:
        Namespace.give(spark, f"{lake_path}/{layer}", f"{prefix}_{layer}")
        for table in Layer(spark, f"{lake_path}/{layer}").tables().values():
            table.refresh_name()


class Layer:
    """A group of tables that a job rebuilds together."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        names = (
            files.list_subdirectories(self.spark, self.location)
            if files.exists(self.spark, self.location)
            else []
        )
        return {name: table for name in names if (table := self.table(name)).exists()}

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    @contextmanager
    def rebuilding(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield a function that stages a table's new rows and returns a DataFrame of the staged data.

        The tables are committed when the block exits. If it raises, no table changes and staged data is discarded.
        """
        staged_tables: dict[str, Saved] = {}

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            staged_tables[name] = self.table(name).stage(df)
            return staged_tables[name].rows

        try:
            yield stage_table
        except BaseException:
            for uncommitted in staged_tables.values():
                uncommitted.discard()
            raise
        for name, staged in staged_tables.items():
            self.table(name).swap_in(staged)

    def refresh(self, dfs_by_table: dict[str, DataFrame]) -> None:
        """Overwrite independent tables, writing them concurrently."""
        with self.rebuilding() as stage_table:
            map_concurrently(
                self.spark,
                lambda name: stage_table(name, dfs_by_table[name]),
                dfs_by_table,
            )

    def register_views(self, prefix: str) -> None:
        """Register each table's current snapshot as a temporary view named `<prefix>_<name>`."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(f"{prefix}_{name}")
