"""Tests that table updates are atomic and never delete externally written files."""

import random
import shutil

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from instar.runtime.files import VersionedJsonStore, exists
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import materialize, save, scratch_location, scratch_scope
from instar.sinks import tables
from instar.sinks.bronze import BronzeTables
from instar.sinks.layers import Layer, register_lake
from instar.sinks.tables import KeyedTable, Table, unused_folders
from tests.helpers import (
    timestamp_at,
    to_multiset,
    get_file_mtimes,
    create_df,
    to_tuples,
    write_file,
)


def failing(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_json_store_returns_latest_version(spark, tmp_path):
    writer = VersionedJsonStore(spark, str(tmp_path))
    reader = VersionedJsonStore(spark, str(tmp_path))
    assert reader.latest() is None
    for version in range(20):
        writer.add({"number": version})
        assert (
            reader.latest()
            == VersionedJsonStore(spark, str(tmp_path)).latest()
            == {"number": version}
        )


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_worker_thread_files_and_keeps_result(spark):
    existing_df = materialize(spark.range(1))
    with scratch_scope(spark) as outer_scope:
        [intermediate] = map_concurrently(spark, save, [spark.range(2)])
        result_df = save(intermediate.rows, outer_scope).rows
    assert not exists(spark, intermediate.folder.path)
    assert (existing_df.count(), result_df.count()) == (1, 2)


def test_scratch_location_requires_shared_storage_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(session, "anything")


def test_reader_keeps_snapshot_after_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(1).withColumn("wider", lit("x")))
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,)])
    assert to_tuples(Table(spark, str(tmp_path)).read()) == [(0, "x")]


def test_failed_refresh_leaves_all_tables_unchanged(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.refresh({"first": spark.range(1), "second": spark.range(1)})
    with pytest.raises(Exception, match="stop"):
        layer.refresh({"first": spark.range(5), "second": failing(spark)})
    assert to_tuples(layer.read("first")) == to_tuples(layer.read("second")) == [(0,)]
    assert not list(unused_folders(spark, str(tmp_path)))


def test_unused_folders_lists_old_snapshots_and_uncommitted_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path / "gold" / "summary"))
    table.replace(spark.range(1))
    [old_snapshot_path] = table.folders()
    uncommitted_path = table.stage(spark.range(2)).folder.path
    table.replace(spark.range(3))
    assert set(unused_folders(spark, str(tmp_path))) == {
        old_snapshot_path,
        uncommitted_path,
    }


def test_writer_deletes_own_old_snapshots_after_grace_period(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    table = Table(spark, str(tmp_path))
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    assert table.read().count() == 2 and not list(unused_folders(spark, str(tmp_path)))


def test_copied_table_reads_from_new_location(spark, tmp_path):
    Table(spark, str(tmp_path / "here")).replace(spark.range(1))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert all(
        "/there/" in path
        for path in Table(spark, str(tmp_path / "there")).read().inputFiles()
    )


def test_create_only_if_absent_and_drop(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.create_as(spark.range(1))
    assert not table.create_as(spark.range(5))
    assert to_tuples(table.read()) == [(0,)]
    table.drop()
    assert not table.exists() and not list(tmp_path.glob("rows-*"))
    assert table.create_as(spark.range(5))


def test_upsert_and_drop_preserve_external_and_previous_run_files(spark, tmp_path):
    write_file(
        tmp_path / "given" / "raw.parquet", "raw_entities", [(1, "a", timestamp_at(0))]
    )
    source_mtimes = get_file_mtimes(tmp_path / "given")
    earlier_run = BronzeTables(spark, str(tmp_path / "earlier"))
    earlier_run.create_if_absent(str(tmp_path / "given"))
    earlier_run.upsert(
        create_df(spark, "staged_entities", [(2, "b", timestamp_at(0), 1)])
    )
    shutil.copytree(tmp_path / "earlier", tmp_path / "bronze")

    bronze = BronzeTables(spark, str(tmp_path / "bronze"))
    existing_folders = bronze.entities.folders()
    bronze.upsert(create_df(spark, "staged_entities", [(3, "c", timestamp_at(0), 1)]))
    assert to_multiset(bronze.entities.read().select("raw_json")) == to_multiset(
        [("a",), ("b",), ("c",)]
    )
    bronze.entities.drop()
    assert get_file_mtimes(tmp_path / "given") == source_mtimes
    assert all(exists(spark, folder) for folder in existing_folders)


@pytest.mark.parametrize("base_size", [3, 40_000])
def test_upserts_match_reference_dict(spark, tmp_path, monkeypatch, base_size):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 20_000)
    rng = random.Random(base_size)
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(
        spark.range(base_size, numPartitions=1).selectExpr("id AS key", "-1 AS value")
    )
    expected = {key: [-1] for key in range(base_size)}
    for step in range(11):
        updates = {
            key: [step] * rng.randint(0, 2) for key in rng.sample(range(-3, 9), 3)
        }
        updates_df = create_df(
            spark,
            "key bigint, value int",
            [(key, value) for key in updates for value in updates[key]],
        )
        table.upsert(updates_df, keys=create_df(spark, "key int", zip(updates)))
        expected |= updates
    assert to_multiset(Table(spark, table.path).read()) == to_multiset(
        [(key, value) for key in expected for value in expected[key]]
    )


def test_upsert_rewrites_only_affected_partitions_and_read_avoids_shuffle(
    spark, tmp_path, monkeypatch, large_data_plans
):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 500)
    table = KeyedTable(spark, str(tmp_path / "it's here"), "key")
    table.upsert(spark.range(1000).selectExpr("id AS key", "'old' AS payload"))
    initial_folders = set(table.folders())
    updates_df = spark.range(999, 1001).selectExpr("id AS key", "'new' AS payload")
    assert (
        len(initial_folders) == 16 and len(table.rows_of(updates_df).inputFiles()) <= 2
    )
    table.upsert(updates_df)
    replaced_folders = initial_folders - set(table.folders())
    assert (
        1 <= len(replaced_folders) <= 2
        and set(unused_folders(spark, table.path)) == replaced_folders
    )

    stored_df = Table(spark, table.path).read()
    assert to_multiset(stored_df) == to_multiset(
        [(key, "old" if key < 999 else "new") for key in range(1001)]
    )
    assert "Exchange" not in stored_df._jdf.queryExecution().executedPlan().toString()


def test_catalog_reflects_upsert_schema_evolution_and_drop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 200)
    lake_path = str(tmp_path / "it's a lake")
    other_session = spark.newSession()
    table = KeyedTable(spark, f"{lake_path}/bronze/things", "key")
    table.create_if_absent("key bigint")
    register_lake(spark, lake_path, "changing")
    assert other_session.table("changing_bronze.things").dtypes == [("key", "bigint")]
    for updates_df in (
        spark.range(100).toDF("key"),
        spark.range(1).selectExpr("id AS key", "'x' AS added"),
    ):
        table.upsert(updates_df)
        assert to_multiset(
            other_session.table("changing_bronze.things")
        ) == to_multiset(table.read())
    table.drop()
    assert not other_session.catalog.tableExists("changing_bronze.things")


class TestBronze:
    BATCH = [
        (2, "c", timestamp_at(-5), 1),
        (3, "d", timestamp_at(0), 1),
        (3, "older batch", timestamp_at(9), 0),
    ]
    MERGED = to_multiset(
        [
            (1, "a", timestamp_at(0)),
            (2, "c", timestamp_at(-5)),
            (3, "d", timestamp_at(0)),
        ]
    )

    @pytest.fixture
    def bronze(self, spark, tmp_path):
        bronze = BronzeTables(spark, str(tmp_path))
        bronze.upsert(
            create_df(
                spark,
                "staged_entities",
                [(1, "a", timestamp_at(0), 7), (2, "b", timestamp_at(0), 7)],
            )
        )
        return bronze

    def test_upsert_is_idempotent_and_empty_batch_is_noop(self, spark, bronze):
        for batch in (self.BATCH, self.BATCH, []):
            assert bronze.upsert(create_df(spark, "staged_entities", batch)) == len(
                batch
            )
            assert to_multiset(bronze.entities.read()) == self.MERGED
            assert bronze.staging.read().isEmpty()

    @pytest.mark.parametrize(
        "row",
        [
            (None, "x", timestamp_at(0), 1),
            (4, None, timestamp_at(0), 1),
            (4, "x", None, 1),
        ],
    )
    def test_rejects_batch_with_null_in_required_column(self, spark, bronze, row):
        initial_rows = to_multiset(bronze.entities.read())
        with pytest.raises(ValueError, match="1 rows lack"):
            bronze.upsert(create_df(spark, "staged_entities", [*self.BATCH, row]))
        assert to_multiset(bronze.entities.read()) == initial_rows

    def test_interrupted_merge_resumes_on_next_run(self, spark, bronze, tmp_path):
        initial_rows = to_multiset(bronze.entities.read())
        bronze.stage(create_df(spark, "staged_entities", self.BATCH))
        restarted = BronzeTables(spark, str(tmp_path))
        assert to_multiset(restarted.entities.read()) == initial_rows
        restarted.upsert(create_df(spark, "staged_entities", []))
        assert to_multiset(restarted.entities.read()) == self.MERGED
