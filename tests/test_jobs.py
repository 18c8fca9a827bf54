"""Test the batch jobs' quality gates, reruns and restarts."""

import pytest

from instar.cli import main
from instar.plans import refresh
from instar.plans.export import NEIGHBORS, SUMMARY
from instar.plans.gold import build_gold_report
from instar.plans.ingest import run_ingest
from instar.plans.silver import ParseGateFailure, run_silver, build_silver_report
from instar.queries import runs, runs_sql, silver
from instar.runtime.files import VersionedJsonStore
from instar.sinks.bronze import BronzeTables
from instar.sinks.layers import Layer
from instar.sinks.serving import FileStore
from instar.sources.tables import default_level_ranks
from tests.helpers import (
    LEVEL_RANKS,
    timestamp_at,
    to_multiset,
    document,
    get_file_mtimes,
    create_df,
    make_listing_page,
    run_sql,
    to_tuples,
    write_tables,
)

DOCUMENTS = {
    1: document(1, "Child", [2]),
    2: document(2, "Adult", [3]),
    3: document(3, "Perfect"),
}


def make_crawl_tables(runs_by_id: dict[int, dict]) -> dict:
    """Build crawl tables with one listing page per run and a detail response for each ID that has a body."""
    return {
        "listing_pages": [
            (run_id, 0, 200, make_listing_page(bodies), timestamp_at(run_id))
            for run_id, bodies in runs_by_id.items()
        ],
        "detail_responses": [
            (run_id, entity_id, 1, 200, body, timestamp_at(run_id))
            for run_id, bodies in runs_by_id.items()
            for entity_id, body in bodies.items()
            if body
        ],
    }


def load(spark, lake_dir, json_by_id: dict) -> None:
    rows = [
        (entity_id, raw_json, timestamp_at(0), 1)
        for entity_id, raw_json in json_by_id.items()
    ]
    BronzeTables(spark, f"{lake_dir}/bronze").upsert(
        create_df(spark, "staged_entities", rows)
    )


def test_ingest_tolerates_five_percent_failures_and_keeps_failed_run_writes(
    spark, tmp_path
):
    def make_run(first_id, n_failures):
        return {
            n: None if n < first_id + n_failures else document(n)
            for n in range(first_id, first_id + 100)
        }

    source_dir = write_tables(
        tmp_path / "source",
        **make_crawl_tables({1: make_run(0, 5), 2: make_run(100, 6), 3: {}}),
    )
    bronze = BronzeTables(spark, str(tmp_path / "bronze"))
    for _ in range(2):
        report = run_ingest(spark, source_dir, str(tmp_path / "bronze"))
        assert (report.runs, report.failed_runs, report.last_passed_run) == (3, 2, 1)
        verdicts_df = bronze.run_verdicts.read().select("run_id", "verdict")
        assert to_multiset(verdicts_df) == to_multiset(
            [(1, "passed"), (2, "too_many_failures"), (3, "empty")]
        )
        assert (
            bronze.entities.read().count(),
            bronze.fetch_failures.read().count(),
        ) == (189, 11)


def test_incremental_ingest_skips_processed_runs(spark, tmp_path):
    first_run_dir = write_tables(
        tmp_path / "first", **make_crawl_tables({1: {1: document(1)}})
    )
    both_runs_dir = write_tables(
        tmp_path / "both",
        **make_crawl_tables({1: {1: document(1, "Child")}, 2: {2: document(2)}}),
    )
    for source_dir, exit_code in (
        (first_run_dir, 0),
        (both_runs_dir, 0),
        (both_runs_dir, 1),
    ):
        assert (
            main(f"ingest --new-runs --source {source_dir} --lake {tmp_path}".split())
            == exit_code
        )
    entities_df = BronzeTables(spark, f"{tmp_path}/bronze").entities.read()
    assert to_multiset(entities_df.select("raw_json")) == to_multiset(
        [(document(1),), (document(2),)]
    )


def test_parse_gate_failure_leaves_existing_silver_unchanged(spark, tmp_path):
    bronze_dir = f"{tmp_path}/bronze"
    silver_dir = f"{tmp_path}/silver"
    # The flag with the wrong type and the truncated JSON are synthetic test data.
    load(spark, tmp_path, {1: document(1, flag="yes")})
    run_silver(spark, bronze_dir, silver_dir)
    mtimes_before = get_file_mtimes(silver_dir)
    with pytest.raises(ParseGateFailure):
        run_silver(spark, bronze_dir, silver_dir, strict=True)
    load(spark, tmp_path, {2: '{"id": 2'})
    run = refresh.run_transform(
        spark, str(tmp_path), default_level_ranks(spark), "first"
    )
    assert run.states == {"setup": "succeeded", "silver": "failed", "gold": "blocked"}
    assert get_file_mtimes(silver_dir) == mtimes_before


def test_restart_reruns_only_failed_task_and_new_run_drops_stale_rows(spark, tmp_path):
    lake_dir = str(tmp_path)
    level_ranks_df = default_level_ranks(spark)
    load(spark, lake_dir, DOCUMENTS)
    with pytest.raises(Exception, match="stage_rank"):
        refresh.run_transform(
            spark, lake_dir, level_ranks_df.drop("stage_rank"), "first"
        )
    assert (
        VersionedJsonStore(spark, f"{lake_dir}/runs/transform/first").latest()[
            "states"
        ]["gold"]
        == "failed"
    )
    mtimes_before = get_file_mtimes(f"{lake_dir}/silver")
    assert refresh.run_transform(spark, lake_dir, level_ranks_df, "first").succeeded
    assert get_file_mtimes(f"{lake_dir}/silver") == mtimes_before
    assert to_tuples(Layer(spark, f"{lake_dir}/gold").read("chains")) == [
        (1, 3, (1, 2, 3), 3)
    ]

    load(spark, lake_dir, {entity_id: document(entity_id) for entity_id in DOCUMENTS})
    assert refresh.run_transform(spark, lake_dir, level_ranks_df, "second").succeeded
    report = to_tuples(build_silver_report(spark, f"{lake_dir}/silver")) + to_tuples(
        build_gold_report(spark, f"{lake_dir}/gold")
    )
    assert {name: row_count for name, row_count, _ in report if row_count} == {
        "dim_entity": 3,
        "summary": 3,
    }


def test_daily_run_resumes_from_any_task(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        **make_crawl_tables({1: DOCUMENTS, 2: {4: document(4), 5: None}}),
    )
    lake_dir = str(tmp_path / "lake")
    store = FileStore(spark, str(tmp_path / "store"))
    for task in ("ingest", "silver", "gold", "export"):
        run = refresh.run_daily(
            spark,
            source_dir,
            lake_dir,
            store,
            default_level_ranks(spark),
            "first",
            stop_before=task,
        )
        assert run.states[task] == "stopped" and not store.is_live(SUMMARY)
    assert (
        main(
            f"daily --source {source_dir} --lake {lake_dir} --store {tmp_path}/store --run-name first".split()
        )
        == 0
    )
    assert to_multiset(
        store.read(SUMMARY).select("entity_id", "next_count")
    ) == to_multiset([(1, 1), (2, 1), (3, 0)])
    assert store.count(NEIGHBORS) == 4


def test_daily_run_skips_rebuild_without_successful_crawl(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", **make_crawl_tables({1: {1: DOCUMENTS[1], 2: None}})
    )
    assert (
        main(
            f"daily --source {source_dir} --lake {tmp_path}/lake --store {tmp_path}/store".split()
        )
        == 1
    )
    assert not get_file_mtimes(tmp_path / "lake" / "silver") and not get_file_mtimes(
        tmp_path / "store"
    )


# The extra bronze rows are synthetic test data: truncated JSON, a null name and a duplicate ID.
@pytest.mark.parametrize(
    "extra",
    ['{"id": 9', document(9, "Baby I", [1], name=None), document(1, "Child", [4, 2])],
)
def test_invalid_bronze_rows_block_summary_publication(spark, tmp_path, extra):
    json_by_id = DOCUMENTS | {4: document(4, "Adult", [3]), 9: extra}
    raw_rows = [
        (entity_id, raw_json, timestamp_at(0))
        for entity_id, raw_json in json_by_id.items()
    ]
    data_dir = write_tables(
        tmp_path,
        raw_entities=raw_rows,
        level_ranks=LEVEL_RANKS,
        **make_crawl_tables({1: {5: document(5)}}),
    )
    assert to_tuples(runs.daily_refresh(spark, data_dir)) == []
    assert to_multiset(runs.transform_with_repair(spark, data_dir)) == to_multiset(
        run_sql(data_dir, runs_sql.TRANSFORM_WITH_REPAIR)
    )


def test_silver_query_reports_unparsed_document_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_entities=[
            (1, "", timestamp_at(0)),
            (2, "[]", timestamp_at(0)),
            (3, document(3), timestamp_at(0)),
        ],
    )
    assert to_tuples(silver.silver_transform(spark, data_dir)) == [("unparsed", 2, 0)]


def test_cli_runs_jobs_individually(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        **make_crawl_tables({1: DOCUMENTS | {3: document(3, "Perfect", [None])}}),
    )
    for command in (
        "setup",
        f"ingest --source {source_dir}",
        "silver --strict",
        "gold",
    ):
        assert main(f"{command} --lake {tmp_path}/lake".split()) == 0
    assert main(f"export --lake {tmp_path}/lake --store {tmp_path}/store".split()) == 1
    store = FileStore(spark, f"{tmp_path}/store")
    assert store.count(SUMMARY) == 3 and not store.is_live(NEIGHBORS)
    assert (
        main(
            f"query ingest_failure_gate --source {source_dir} --output {tmp_path}/out".split()
        )
        == 0
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, 3, 0, 0.0, "passed")
    ]
