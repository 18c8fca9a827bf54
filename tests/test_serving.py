"""Tests for the file and JDBC serving stores: exact round trips, and isolation from failed or interrupted loads."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from instar.operators.constraints import ServingTable
from instar.plans.availability import export_with_concurrent_readers
from instar.plans.export import SERVING_TABLES, SUMMARY, publish_extracts, run_export
from instar.plans.gold import run_gold
from instar.queries import serving, serving_sql
from instar.sinks.jdbc import DIALECTS, JdbcStore, embedded_database
from instar.sinks.layers import Layer
from instar.sinks.serving import FileStore, publish
from instar.sinks.tables import unused_folders
from instar.sources.tables import default_level_ranks
from tests.helpers import to_multiset, create_df, run_sql, to_tuples, write_tables

SERVING_TABLE = ServingTable(
    "things",
    {"id": "bigint", "name": "string", "path": "array<bigint>", "size": "int"},
    "id",
    ("name",),
)
INPUT_SCHEMA = "id bigint, name string, path array<bigint>, size bigint"
ROWS = [
    (-(2**63), 'it\'s "é"; 🌱' * 5000, (2**40, None, 1), 2**31 - 1),
    (1, "", (), None),
    (2, "x ", None, 0),
]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield JdbcStore(spark, url)


@pytest.fixture(params=["files", "database"])
def store(request, spark, tmp_path):
    if request.param == "files":
        return FileStore(spark, str(tmp_path / "store"))
    return request.getfixturevalue("database")


def test_publish_round_trips_rows_and_matches_columns_by_name(spark, store):
    publish(
        store,
        SERVING_TABLE,
        create_df(spark, INPUT_SCHEMA, ROWS).select(
            "size", "path", "name", "id", lit("unused")
        ),
    )
    assert dict(store.read(SERVING_TABLE).dtypes) == SERVING_TABLE.columns
    assert to_multiset(store.read(SERVING_TABLE)) == to_multiset(ROWS)


def test_failed_and_interrupted_loads_leave_live_table_unchanged(spark, store):
    publish(store, SERVING_TABLE, create_df(spark, INPUT_SCHEMA, ROWS))
    with pytest.raises(Exception, match="stop"):
        publish(
            store,
            SERVING_TABLE,
            create_df(spark, INPUT_SCHEMA, ROWS).withColumn(
                "name", raise_error("stop")
            ),
        )
    store.load(SERVING_TABLE, create_df(spark, INPUT_SCHEMA, [(8, "never swapped in")]))
    assert to_multiset(store.read(SERVING_TABLE)) == to_multiset(ROWS)
    publish(store, SERVING_TABLE, create_df(spark, INPUT_SCHEMA, ROWS[1:]))
    assert to_multiset(store.read(SERVING_TABLE)) == to_multiset(ROWS[1:])


def test_new_store_instance_cleans_up_stale_staging_data_and_backups(spark, tmp_path):
    FileStore(spark, str(tmp_path)).load(
        SERVING_TABLE, create_df(spark, INPUT_SCHEMA, ROWS)
    )
    for _ in range(3):
        publish(
            FileStore(spark, str(tmp_path)),
            SERVING_TABLE,
            create_df(spark, INPUT_SCHEMA, ROWS),
        )
    FileStore(spark, str(tmp_path)).discard_backups(SERVING_TABLE)
    assert len(list(tmp_path.glob("things/rows-*"))) == 1 and not list(
        unused_folders(spark, str(tmp_path))
    )


def test_failed_load_keeps_earlier_tables_live_and_cleans_up_staging(spark, tmp_path):
    silver_dir = write_tables(
        tmp_path / "silver", entities=[(1, "a"), (2, "b")], edges=[(1, 0, 2)]
    )
    run_gold(spark, silver_dir, f"{tmp_path}/gold", default_level_ranks(spark))

    class FailingStore(FileStore):
        failing = None

        def load(self, table, df):
            if table is self.failing:
                raise OSError("stopped on purpose")
            return super().load(table, df)

    for failing_index in (2, 5):
        store = FailingStore(spark, f"{tmp_path}/store{failing_index}")
        store.failing = SERVING_TABLES[failing_index]
        with pytest.raises(OSError, match="on purpose"):
            run_export(spark, f"{tmp_path}/gold", store)
        assert [store.is_live(table) for table in SERVING_TABLES] == [
            True
        ] * failing_index + [False] * (6 - failing_index)
        assert not list(unused_folders(spark, f"{tmp_path}/store{failing_index}"))


def test_invalid_extract_is_reported_and_not_published(spark, store, tmp_path):
    rows = [
        (1, "a", "[1]", 0, 1),
        (2, "b", "[2]", 0, 2),
        (3, "c", "[3]", 0, 3),
        (3, "c", "[3]", 0, 3),
    ]
    extracts = create_df(
        spark, "id bigint, name string, path string, size bigint, number int", rows
    )
    report = publish_extracts(extracts, "number", SERVING_TABLE, store)
    assert [(result["outcome"], result["bad_rows"]) for result in report] == [
        ("published", 0)
    ] * 2 + [("rejected", 2)]
    assert to_tuples(store.read(SERVING_TABLE)) == [(2, "b", (2,), 0)]
    assert len(list(tmp_path.glob("store/things/rows-*"))) <= 1


def test_load_retries_after_duplicate_inserts(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc
    duplicate_writes = []

    def duplicate_first_write(writer, *args):
        original_write(writer, *args)
        if not duplicate_writes:
            duplicate_writes.append(original_write(writer, *args))

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    publish(database, SERVING_TABLE, create_df(spark, INPUT_SCHEMA, ROWS))
    assert duplicate_writes and to_multiset(
        database.read(SERVING_TABLE)
    ) == to_multiset(ROWS)


def test_failed_swap_is_rolled_back(spark, database):
    publish(database, SERVING_TABLE, create_df(spark, INPUT_SCHEMA, ROWS))
    with pytest.raises(Exception, match="missing_staging"):
        database.swap_in(SERVING_TABLE, "missing_staging")
    assert database.count(SERVING_TABLE) == len(ROWS)


def test_postgresql_ddl_uses_native_array_type():
    assert DIALECTS["postgresql"].create_table("t", SERVING_TABLE) == (
        'CREATE TABLE "t" ("id" BIGINT NOT NULL, "name" TEXT NOT NULL, "path" BIGINT[], "size" INT)'
    )


def test_export_stops_at_rejected_table_without_torn_reads(spark, store, tmp_path):
    def build_gold(num_entities, type_label):
        silver_dir = write_tables(
            tmp_path / f"silver{num_entities}",
            entities=[(n, f"E{n}") for n in range(num_entities)],
            edges=[(n, 0, n + 1) for n in range(num_entities - 1)],
            entity_facets=[(0, "type", 1), (1, "level", 1)],
            facet_labels=[("type", 1, type_label), ("level", 1, "Child")],
        )
        run_gold(spark, silver_dir, f"{tmp_path}/gold", default_level_ranks(spark))
        return f"{tmp_path}/gold"

    first_report = run_export(spark, build_gold(10, "Moss"), store)
    assert [result.live_rows for result in first_report] == [10, 1, 1, 0, 1, 18]
    second_report = export_with_concurrent_readers(spark, build_gold(3000, None), store)
    assert [result["outcome"] for result in second_report] == ["published"] * 2 + [
        "rejected"
    ] + ["skipped"] * 3
    assert not any(result["torn_reads"] for result in second_report)
    assert [store.count(table) for table in SERVING_TABLES] == [3000, 1, 1, 0, 1, 18]
    assert to_multiset(store.read(SUMMARY)) == to_multiset(
        Layer(spark, f"{tmp_path}/gold").read("summary")
    )


def test_database_export_report_matches_file_export_report(spark, sample_dir):
    report_rows = to_tuples(run_sql(sample_dir, serving_sql.SERVING_EXPORT))
    expected = [
        (name, outcome, total, invalid, live, "derby", total - invalid, 0)
        for name, outcome, total, invalid, live in report_rows
    ]
    assert to_multiset(
        serving.serving_swap_under_readers(spark, sample_dir)
    ) == to_multiset(expected)
