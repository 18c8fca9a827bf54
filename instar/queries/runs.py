"""Queries that run a scheduled pipeline end to end in a new data lake."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from instar.operators.chains import validate_report_size
from instar.operators.frames import create_literal_df
from instar.plans.audit import COUNT_COLUMNS, audit_named_lake
from instar.plans.dashboard import REPORTS, read_report
from instar.plans.export import SUMMARY
from instar.plans.refresh import run_daily, run_setup, run_transform
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import scratch_location
from instar.sinks.layers import Layer
from instar.sinks.serving import FileStore, live_rows
from instar.sources.tables import read_table, table_path

_NAMED_CHAINS_SCHEMA = "root_id bigint, root_name string, leaf_name string, depth bigint, path array<bigint>"
_REPORT_SCHEMA = """report string, position bigint, label string, entity_count bigint,
    root_name string, leaf_name string, depth bigint, path array<bigint>"""
_AUDIT_SCHEMA = f"entity_id bigint, {', '.join(f'{count} bigint' for count in COUNT_COLUMNS)}, missing_level boolean"


def transform_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the transform before gold, resume it, and return the stored chains.

    The transform runs setup, silver and gold, starting from `raw_entities`. The resumed run skips completed tasks and
    runs only gold. Returns one row per chain with its root and leaf names, or no rows if the parse gate fails.
    """
    lake_path = _create_lake(spark, data_dir)
    level_ranks = read_table(spark, data_dir, "level_ranks")
    run = run_transform(spark, lake_path, level_ranks, "first", stop_before="gold")
    if run.states["gold"] == "stopped":
        run = run_transform(spark, lake_path, level_ranks, "first")
    if not run.succeeded:
        return create_literal_df(spark, [], _NAMED_CHAINS_SCHEMA)
    return Layer(spark, f"{lake_path}/gold").read("named_chains")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, transform and export, and return the published summary table.

    Crawl runs are ingested up to the last one that passes the failure gate. The result is empty if no run passes, the
    parse gate fails or the summary violates a constraint.
    """
    lake_path = _create_lake(spark, data_dir)
    store = FileStore(spark, scratch_location(spark, "serving"))
    run_daily(
        spark,
        data_dir,
        lake_path,
        store,
        read_table(spark, data_dir, "level_ranks"),
        "first",
    )
    return live_rows(spark, store, SUMMARY)


def dashboard_statistics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run ingest and transform, then build the statistics and chain reports using only the gold tables.

    Returns one row per `report` and `position`: the full 'level', 'type' and 'attribute' distributions, and the `k`
    deepest 'chains'. Columns that a report does not use are null. The result is empty unless the gold task succeeds.
    """
    validate_report_size(k)
    lake_path = _create_lake(spark, data_dir)
    level_ranks = read_table(spark, data_dir, "level_ranks")
    store = FileStore(spark, scratch_location(spark, "serving"))
    run = run_daily(
        spark, data_dir, lake_path, store, level_ranks, "first", stop_before="export"
    )
    result_df = create_literal_df(spark, [], _REPORT_SCHEMA)
    if run.states["gold"] == "succeeded":
        reports = map_concurrently(
            spark,
            lambda name: read_report(spark, f"{lake_path}/gold", name, k),
            REPORTS,
        )
        for name, report_df in zip(REPORTS, reports, strict=True):
            result_df = result_df.unionByName(
                report_df.withColumn("report", lit(name)), allowMissingColumns=True
            )
    return result_df


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold in a named lake, then audit row counts per id, reading each table by name.

    Returns one row per document id or edge target, with its row count in each table and a missing-level flag. In a
    consistent lake, `prior_rows` equals `in_edges`, and `out_edges` exceeds `next_rows` by the number of edges to null
    or unknown targets. The result is empty if the parse gate fails.
    """
    name = f"lake_{uuid.uuid4().hex}"
    run = run_transform(
        spark,
        _create_lake(spark, data_dir, name),
        read_table(spark, data_dir, "level_ranks"),
        "first",
    )
    return (
        audit_named_lake(spark, name)
        if run.succeeded
        else create_literal_df(spark, [], _AUDIT_SCHEMA)
    )


def _create_lake(spark: SparkSession, data_dir: str, name: str | None = None) -> str:
    lake_path = scratch_location(spark, "lake")
    run_setup(spark, lake_path, table_path(data_dir, "raw_entities"), name)
    return lake_path
