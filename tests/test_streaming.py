"""Test that streaming jobs converge to the batch result regardless of row order or where they are interrupted."""

import random
import re
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from instar.operators.versions import as_baseline_batch
from instar.plans.chain_updates import ChainStore
from instar.plans.gold import GOLD_TABLES, run_gold
from instar.plans.refresh import run_setup
from instar.plans.silver import run_silver
from instar.queries import bronze, bronze_sql, silver_sql, streams_sql
from instar.queries.common_sql import (
    BRONZE_UNION_STAGED,
    latest_documents,
    document_chains,
)
from instar.sinks.layers import Layer
from instar.sinks.tables import Table
from instar.sources.landing import write_to_landing
from instar.sources.tables import (
    backfill_table,
    default_level_ranks,
    read_table,
    stream_table,
    table_path,
)
from instar.streaming.bronze import BronzeStream, FileLoader
from instar.streaming.distributions import DistributionStream
from instar.streaming.gold import GoldStream
from instar.streaming.health import HealthStream
from instar.streaming.silver import SilverStream
from tests import awkward
from tests.helpers import (
    timestamp_at,
    to_multiset,
    document,
    create_df,
    run_sql,
    to_tuples,
    write_file,
    write_tables,
)

CURRENT_DOCUMENTS = f"({latest_documents(BRONZE_UNION_STAGED)})"


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr("instar.sinks.tables.PARTITION_BYTES", 8000)


def create_shuffled_stream(spark, data_dir, table_name, increments=3):
    rows = awkward.tables()[table_name]
    random.Random(0).shuffle(rows)
    for i in range(increments):
        write_file(
            data_dir / f"{table_name}.parquet" / f"{i}.parquet",
            table_name,
            rows[i::increments],
        )
    return stream_table(spark, str(data_dir), table_name, files_per_increment=1)


@contextmanager
def stopped_after(commits: int):
    """Inject a failure right after the given number of table commits and expect the enclosed stream to fail."""
    original_commit = Table.commit
    committed_tables = []

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        committed_tables.append(table)
        if len(committed_tables) == commits:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Table, "commit", commit_then_fail)
        yield


def count_invalid_rows(data_dir) -> int:
    return sum(row[2] for row in to_tuples(run_sql(data_dir, bronze_sql.PARSE_GATE)))


def test_bronze_counts_each_delivery_exactly_once(
    spark, awkward_dir, tmp_path, small_partitions
):
    def create_job():
        return BronzeStream(
            spark, str(tmp_path / "job"), table_path(awkward_dir, "raw_entities")
        )

    stream = create_shuffled_stream(spark, tmp_path, "staged_entities", increments=11)
    with stopped_after(2):
        create_job().consume(stream)
    for _ in range(2):
        create_job().consume(stream)
    assert to_multiset(create_job().current()) == to_multiset(
        run_sql(awkward_dir, streams_sql.STREAM_BRONZE_UPSERT)
    )


def test_silver_matches_full_rebuild_after_failure_at_every_commit(
    spark, awkward_dir, tmp_path
):
    def create_job():
        job = SilverStream(spark, str(tmp_path / "job"))
        job.seed(read_table(spark, awkward_dir, "raw_entities"))
        return job

    stream = create_shuffled_stream(spark, tmp_path, "staged_entities")
    for _ in range(8):
        restarted_job = create_job()
        with stopped_after(1):
            restarted_job.consume(stream)
    create_job().consume(stream)

    assert to_multiset(create_job().all_rows()) == to_multiset(
        run_sql(awkward_dir, streams_sql.INCREMENTAL_SILVER_REFRESH)
    )
    latest_rows = to_tuples(
        run_sql(
            awkward_dir, f"SELECT id, raw_json, ingested_at FROM {CURRENT_DOCUMENTS}"
        )
    )
    rebuild_dir = write_tables(tmp_path / "rebuilt", raw_entities=latest_rows)
    assert to_multiset(create_job().dimensions()) == to_multiset(
        run_sql(rebuild_dir, silver_sql.FACET_DIMENSIONS)
    )
    assert to_multiset(create_job().catalog().edges) == to_multiset(
        run_sql(rebuild_dir, silver_sql.FACT_EDGES)
    )
    assert sum(
        row[-1] for row in to_tuples(create_job().quarantine.read())
    ) == count_invalid_rows(awkward_dir)


def test_gold_matches_full_rebuild_after_failures_within_and_between_layers(
    spark, awkward_dir, tmp_path, small_partitions
):
    level_ranks = read_table(spark, awkward_dir, "level_ranks")

    def create_job():
        return GoldStream(spark, f"{tmp_path}/silver", f"{tmp_path}/gold", level_ranks)

    create_job().seed(read_table(spark, awkward_dir, "raw_entities"))
    stream = create_shuffled_stream(spark, tmp_path, "staged_entities")
    for commits in (2, 4, 1, 4):
        with stopped_after(commits):
            create_job().consume(stream)
    create_job().consume(stream)
    run_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/rebuilt", level_ranks)
    for name in GOLD_TABLES:
        assert to_multiset(create_job().gold.read(name)) == to_multiset(
            Layer(spark, f"{tmp_path}/rebuilt").read(name)
        ), name


def test_document_update_propagates_to_gold_rows_of_other_entities(spark, tmp_path):
    job = GoldStream(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold", default_level_ranks(spark)
    )

    def apply_and_read_neighbors(batch_id, *documents):
        job.apply(
            create_df(
                spark,
                "staged_entities",
                [(0, raw_json, timestamp_at(0), batch_id) for raw_json in documents],
            ),
            batch_id,
        )
        return to_multiset(
            job.gold.read("neighbors").select(
                "entity_id", "direction", "related_name", "related_levels"
            )
        )

    assert apply_and_read_neighbors(0, document(1, "Child", [2, 9])) == to_multiset(
        [(n, "prior", "E1", ("Child",)) for n in (2, 9)]
    )
    alternate_label_doc = document(3, levels=[{"id": 3, "level": "Kid"}])
    assert apply_and_read_neighbors(
        1, document(2, "Adult", name="Late"), alternate_label_doc
    ) == to_multiset(
        [
            (1, "next", "Late", ("Adult",)),
            *[(n, "prior", "E1", ("Child", "Kid")) for n in (2, 9)],
        ]
    )
    assert not apply_and_read_neighbors(2, document(1, "Child"))


def test_gold_stream_does_not_broadcast_documents_names_or_ranks(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    write_tables(
        tmp_path,
        raw_entities=[(n, document(n, "Child", [2]), timestamp_at(0)) for n in (1, 2)],
    )
    write_file(
        tmp_path / "staged_entities.parquet",
        "staged_entities",
        [(2, document(2, "Adult"), timestamp_at(1), 1)],
    )
    job = GoldStream(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold", default_level_ranks(spark)
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job.seed(read_table(spark, tmp_path, "raw_entities"))
    job.apply(read_table(spark, tmp_path, "staged_entities"), 0)
    broadcast_columns = set(
        re.findall(
            r"(\w+)#",
            "".join(
                re.findall(r"\) BroadcastExchange\nInput (.*)", capsys.readouterr().out)
            ),
        )
    )
    assert "label" in broadcast_columns
    assert not broadcast_columns & {
        "stored",
        "offered",
        "related_name",
        "root_name",
        "leaf_name",
        "src_rank",
        "dst_rank",
    }
    assert to_tuples(job.gold.read("named_chains")) == [(1, "E1", "E2", 2, (1, 2))]


@pytest.mark.parametrize("set_up_first", [False, True])
def test_silver_uses_highest_batch_number_when_batches_arrive_out_of_order(
    spark, tmp_path, set_up_first
):
    if set_up_first:
        run_setup(spark, str(tmp_path))
    for batch_no, name in ((9, "new"), (2, "old")):
        write_to_landing(
            create_df(
                spark,
                "staged_entities",
                [(1, document(1, name=name), timestamp_at(0), batch_no)],
            ),
            f"{tmp_path}/landing",
        )
        FileLoader(spark, f"{tmp_path}/bronze").load(f"{tmp_path}/landing")
    run_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    assert to_tuples(
        Layer(spark, f"{tmp_path}/silver").read("dim_entity").select("name")
    ) == [("new",)]


def test_distributions_retract_labels_across_restarts(spark, awkward_dir, tmp_path):
    def create_job():
        return DistributionStream(spark, str(tmp_path / "job"))

    create_job().seed(read_table(spark, awkward_dir, "raw_entities"))
    stream = create_shuffled_stream(spark, tmp_path, "staged_entities")
    for commits in (1, 5):
        with stopped_after(commits):
            create_job().consume(stream)
    create_job().consume(stream)
    assert to_multiset(create_job().distributions.read()) == to_multiset(
        run_sql(awkward_dir, streams_sql.STREAM_FACET_DISTRIBUTIONS)
    )


def test_health_stream_drops_arbitrarily_late_duplicates(spark, awkward_dir, tmp_path):
    stream = create_shuffled_stream(spark, tmp_path, "detail_responses")
    with stopped_after(2):
        HealthStream(spark, str(tmp_path / "job")).watch(stream)
    restarted_job = HealthStream(spark, str(tmp_path / "job"))
    restarted_job.watch(stream)
    assert to_multiset(restarted_job.hours.read()) == to_multiset(
        run_sql(awkward_dir, streams_sql.STREAM_FETCH_HEALTH)
    )


def test_health_stream_sets_state_partitions_without_changing_session_config(
    spark, tmp_path
):
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stream = create_shuffled_stream(spark, tmp_path, "detail_responses", increments=1)
    HealthStream(spark, str(tmp_path / "job")).watch(stream, state_partitions=2)
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


@pytest.mark.parametrize("size", [3, 10, 13_000])
def test_backfill_delivers_each_row_exactly_once_across_micro_batches(
    spark, tmp_path, size
):
    data_dir = write_tables(
        tmp_path / "tables",
        staged_entities=[(n, "{}", timestamp_at(0), 1) for n in range(size)],
    )
    job = BronzeStream(spark, str(tmp_path / "job"))
    job.consume(backfill_table(spark, data_dir, "staged_entities"))
    assert job.entities.has_applied(2) and not job.entities.has_applied(3)
    assert to_multiset(
        job.entities.read().select("entity_id", "deliveries")
    ) == to_multiset([(n, 1) for n in range(size)])


def test_landing_files_load_exactly_once_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    staged_df = read_table(spark, awkward_dir, "staged_entities")
    landing_dir = str(tmp_path / "landing")
    loader = FileLoader(spark, str(tmp_path / "job"))
    write_to_landing(staged_df.where("batch_no > 12"), landing_dir)
    with stopped_after(1):
        loader.load(landing_dir)
    write_to_landing(staged_df.where("batch_no <= 12"), landing_dir)
    loader.load(landing_dir)
    loaded_rows = to_multiset(loader.entities.read())
    loader.load(landing_dir)
    assert to_multiset(loader.entities.read()) == loaded_rows
    assert to_multiset([row[:-1] for row in loaded_rows]) == to_multiset(
        run_sql(awkward_dir, bronze_sql.LOADED_LINES)
    )
    assert loader.quarantine.read().count() == count_invalid_rows(awkward_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_bulk_file_load_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded_rows = to_tuples(bronze.bulk_file_load(spark, data_dir))
    assert all(row[-1] is not None for row in loaded_rows)
    assert to_multiset([row[:-1] for row in loaded_rows]) == to_multiset(
        run_sql(data_dir, bronze_sql.LOADED_LINES)
    )


def test_incremental_chain_updates_match_full_rebuild(spark, awkward_dir, tmp_path):
    raw_df, staged_df, level_ranks = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_entities", "staged_entities", "level_ranks")
    )
    store = ChainStore(spark, str(tmp_path))
    for batches in (
        as_baseline_batch(raw_df),
        staged_df.where("batch_no <= 12"),
        staged_df.where("batch_no > 12"),
    ):
        store.update(batches, level_ranks)
    assert to_multiset(store.chains.read()) == to_multiset(
        run_sql(awkward_dir, document_chains(CURRENT_DOCUMENTS))
    )
