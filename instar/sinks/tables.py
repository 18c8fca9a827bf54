"""Parquet tables with atomic commits.

Data is always written to a new directory, then a small manifest lists the directories that make up the table. Readers
see the snapshot either before or after a commit, and a job that fails midway leaves only an orphaned directory.
All changes are resolved at write time (copy-on-write), so a read is a plain Parquet scan regardless of the writer.
"""

import math
import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from instar.operators.frames import create_literal_df
from instar.operators.skew import join_lookup
from instar.runtime import files
from instar.runtime.scratch import Saved, save
from instar.runtime.sizes import estimate_input_bytes
from instar.sinks.names import Namespace

# Target partition size for a keyed table, applied whenever all partitions are rewritten.
PARTITION_BYTES = 2**28

# How long a long-running writer retains a replaced directory so that in-flight reads can finish.
READER_GRACE_SECONDS = 6 * 3600

_PARTITION = "key_hash"


@dataclass(frozen=True)
class TableSnapshot:
    """Table state recorded in a manifest. `increment` is the ID of the last streaming micro-batch applied."""

    schema: StructType
    folders: list[str] = field(default_factory=list)
    partitions: int = 1
    increment: int | None = None


@dataclass
class _OwnedFolders:
    """Directories this process wrote for one table. These are the only ones it may delete."""

    staged: list[files.OwnFolder] = field(default_factory=list)
    live: list[files.OwnFolder] = field(default_factory=list)
    replaced: list[tuple[float, files.OwnFolder]] = field(default_factory=list)


_owned_folders: dict[str, _OwnedFolders] = defaultdict(_OwnedFolders)


class Table:
    """A table that supports full overwrites and appends. Assumes a single writer at a time.

    Writes have two phases so that a job can stage several tables before publishing any: methods that return a
    `TableSnapshot` stage the data, and `commit` makes it visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pointers = files.VersionedJsonStore(spark, f"{self.path}/pointers")
        self._own = _owned_folders[self.path]

    def exists(self) -> bool:
        return bool(self._pointers.latest())

    def read(self) -> DataFrame:
        snapshot = self._contents()
        return self._scan(snapshot.schema, snapshot.folders)

    def folders(self) -> list[str]:
        """Return the data directories in the current snapshot."""
        return self._contents().folders if self.exists() else []

    def has_applied(self, increment: int) -> bool:
        """Return whether a streaming micro-batch is already committed and must be skipped on replay."""
        last_batch_id = self._contents().increment
        return last_batch_id is not None and increment <= last_batch_id

    def create_if_absent(self, schema: str, existing_files: str | None = None) -> None:
        """Create the table if missing, either empty or over existing Parquet files that are never moved or modified."""
        if not self.exists():
            folders = (
                [files.qualify_path(self.spark, existing_files)]
                if existing_files
                else []
            )
            self.commit(TableSnapshot(StructType.fromDDL(schema), folders))

    def create_as(self, df: DataFrame) -> bool:
        """Create the table from `df` if it does not exist. Return whether it was created."""
        if self.exists():
            return False
        self.replace(df)
        return True

    def stage(
        self, df: DataFrame, partition_by: tuple[str, ...] = (), **metrics: str
    ) -> Saved:
        """Write `df` to a staging directory without making it visible to readers."""
        staged = save(df, self.path, partition_by, **metrics)
        self._own.staged.append(staged.folder)
        return staged

    def swap_in(self, staged: Saved, increment: int | None = None) -> None:
        """Commit staged data as a full overwrite of the table, including its schema."""
        self.commit(TableSnapshot(staged.schema, [staged.folder.path]), increment)

    def replace(self, df: DataFrame, increment: int | None = None) -> None:
        self.swap_in(self.stage(df), increment)

    def appended(self, df: DataFrame) -> TableSnapshot:
        """Stage an append and return the snapshot to commit."""
        snapshot = self._contents()
        staged = self.stage(df)
        if not staged.row_count:
            self.discard_staging()
            return snapshot
        return replace(snapshot, folders=[*snapshot.folders, staged.folder.path])

    def commit(self, snapshot: TableSnapshot, increment: int | None = None) -> None:
        """Commit a snapshot, and refresh the table's catalog view if its layer has a namespace."""
        snapshot = (
            snapshot if increment is None else replace(snapshot, increment=increment)
        )
        relative_paths = [
            folder.removeprefix(f"{self.path}/") for folder in snapshot.folders
        ]
        self._pointers.add(
            vars(snapshot)
            | {"schema": snapshot.schema.jsonValue(), "folders": relative_paths}
        )
        self.refresh_name()
        self._retire_all_but(snapshot.folders)

    def clear(self) -> None:
        self.commit(TableSnapshot(self._contents().schema))

    def drop(self) -> None:
        """Drop the table. Only directories written by this process are deleted."""
        self._pointers.add({})
        self.refresh_name()
        self._retire_all_but([])
        self.discard_replaced()

    def refresh_name(self) -> None:
        layer_path, _, name = self.path.rpartition("/")
        if namespace := Namespace.of(self.spark, layer_path):
            if self.exists():
                namespace.point(name, self._contents().schema, self.folders())
            else:
                namespace.forget(name)

    def discard_staging(self) -> None:
        """Delete data that this process staged but never committed."""
        while self._own.staged:
            self._own.staged.pop().delete()

    def discard_replaced(self, min_age_seconds: float = 0) -> None:
        """Delete directories that this process committed and has since replaced."""
        while (
            self._own.replaced
            and time.monotonic() - self._own.replaced[0][0] >= min_age_seconds
        ):
            self._own.replaced.pop(0)[1].delete()

    def _contents(self) -> TableSnapshot:
        manifest = self._pointers.latest()
        if not manifest:
            raise FileNotFoundError(f"there is no table at {self.path}")
        folders = [
            f"{self.path}/{name}" if name.startswith("rows-") else name
            for name in manifest["folders"]
        ]
        return TableSnapshot(
            StructType.fromJson(manifest["schema"]),
            folders,
            manifest["partitions"],
            manifest["increment"],
        )

    def _retire_all_but(self, folders: list[str]) -> None:
        owned = self._own
        active_paths = _with_parents(folders)
        owned.replaced += [
            (time.monotonic(), folder)
            for folder in owned.live
            if folder.path not in active_paths
        ]
        owned.live = [
            folder
            for folder in owned.live + owned.staged
            if folder.path in active_paths
        ]
        owned.staged = [
            folder for folder in owned.staged if folder.path not in active_paths
        ]
        self.discard_replaced(READER_GRACE_SECONDS)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class KeyedTable(Table):
    """A table hash-partitioned on `key`, so that an update reads and rewrites only the affected partitions.

    A `keys` argument can be any DataFrame that contains the key column. It is evaluated more than once.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self._key = key

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, scanning only the partitions that can contain them."""
        snapshot = self._contents()
        pruned_df = self._scan(snapshot.schema, self._touched(snapshot, keys))
        return join_lookup(
            pruned_df, keys.select(self._key).distinct(), [self._key], "left_semi"
        ).select(*pruned_df.columns)

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        self.commit(self.upserted(df, keys))

    def upserted(self, df: DataFrame, keys: DataFrame | None = None) -> TableSnapshot:
        """Return an uncommitted snapshot in which `df` replaces all rows matching `keys` (default: the keys in `df`)."""
        keys = df if keys is None else keys

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unchanged_df = join_lookup(
                existing_df, keys.select(self._key).distinct(), [self._key], "left_anti"
            )
            return unchanged_df.select(*existing_df.columns).unionByName(
                df, allowMissingColumns=True
            )

        self.create_if_absent(df.schema.toDDL())
        return self.merged(keys, apply_upsert)

    def merged(
        self, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> TableSnapshot:
        """Return an uncommitted snapshot with the partitions for `keys` rewritten by `merge_fn`.

        `merge_fn` may only add rows for these keys. Any columns it adds are null in the other partitions.
        """
        snapshot = self._contents()
        affected_paths = self._touched(snapshot, keys)
        existing_df = self._scan(snapshot.schema, affected_paths)
        merged_df = merge_fn(existing_df)
        unaffected_paths = sorted(set(snapshot.folders) - set(affected_paths))
        existing_bytes = estimate_input_bytes(existing_df) if affected_paths else 0
        target_partitions = math.ceil(
            (existing_bytes + estimate_input_bytes(keys, unknown=0)) / PARTITION_BYTES
        )
        num_partitions = (
            snapshot.partitions if unaffected_paths else max(target_partitions, 1)
        )
        return TableSnapshot(
            merged_df.schema,
            unaffected_paths + self._write(merged_df, num_partitions),
            num_partitions,
            snapshot.increment,
        )

    def _touched(self, snapshot: TableSnapshot, keys: DataFrame) -> list[str]:
        """Return the directories that can contain `keys`. Collects at most one ID per partition to the driver."""
        if snapshot.partitions == 1:
            return snapshot.folders
        partition_ids = (
            keys.select(self._partition(snapshot.partitions)).distinct().collect()
        )
        partition_names = {
            f"{_PARTITION}={partition_id}" for (partition_id,) in partition_ids
        }
        return [
            folder
            for folder in snapshot.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def _write(self, df: DataFrame, num_partitions: int) -> list[str]:
        if num_partitions == 1:
            return [self.stage(df).folder.path]
        # Rebalancing co-locates each partition's rows while splitting partitions skewed by a hot key.
        rebalanced_df = df.withColumn(_PARTITION, self._partition(num_partitions)).hint(
            "rebalance", _PARTITION
        )
        partition_folders = self.stage(
            rebalanced_df.sortWithinPartitions(_PARTITION, self._key), (_PARTITION,)
        ).folder.children()
        self._own.staged += partition_folders
        return [folder.path for folder in partition_folders]

    def _partition(self, num_partitions: int) -> Column:
        key_type = self._contents().schema[self._key].dataType
        return pmod(xxhash64(col(self._key).cast(key_type)), lit(num_partitions))


def unused_folders(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield orphaned directories of the tables at or below `location`: old versions and abandoned staging data.

    A job only deletes its own output, so cleaning up after earlier runs is left to the storage owner. The result
    also includes the staging directories of jobs that are still running.
    """
    table = Table(spark, location)
    active_paths = _with_parents(table.folders())
    for name in files.list_subdirectories(spark, location):
        path = f"{table.path}/{name}"
        if not re.fullmatch("rows-[0-9a-f]{32}", name):
            yield from unused_folders(spark, path)
        elif path not in active_paths:
            yield path
        else:
            yield from (
                f"{path}/{partition}"
                for partition in files.list_subdirectories(spark, path)
                if f"{path}/{partition}" not in active_paths
            )


def _with_parents(folders: list[str]) -> set[str]:
    return {*folders, *(folder.rpartition("/")[0] for folder in folders)}
