"""Scheduled pipelines. Tasks share data only through stored tables, so a run can resume from any task."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instar.plans.export import run_export
from instar.plans.gold import run_gold
from instar.plans.ingest import run_ingest
from instar.plans.silver import run_silver
from instar.plans.tasks import QualityGateFailure, RunReport, run_tasks
from instar.schemas import DOCUMENT_SCHEMA
from instar.sinks.bronze import BronzeTables
from instar.sinks.layers import create_layers, register_lake
from instar.sinks.serving import ServingStore


def run_setup(
    spark: SparkSession,
    lake: str,
    existing_bronze: str | None = None,
    name: str | None = None,
) -> None:
    """Create any missing layers and bronze tables. If `name` is given, register them in the Spark catalog."""
    create_layers(spark, lake)
    BronzeTables(spark, f"{lake}/bronze").create_if_absent(existing_bronze)
    if name:
        register_lake(spark, lake, name)


def run_transform(
    spark: SparkSession,
    lake: str,
    level_ranks: DataFrame,
    run_name: str,
    stop_before: str | None = None,
    schema: StructType = DOCUMENT_SCHEMA,
) -> RunReport:
    """Run setup, silver and gold. Rerunning with the same `run_name` resumes at the first unfinished task."""
    tasks = {
        "setup": lambda: run_setup(spark, lake),
        **_build_transform_tasks(spark, lake, level_ranks, schema),
    }
    return run_tasks(spark, f"{lake}/runs/transform/{run_name}", tasks, stop_before)


def run_daily(
    spark: SparkSession,
    source: str,
    lake: str,
    store: ServingStore,
    level_ranks: DataFrame,
    run_name: str,
    first_run: int | None = None,
    stop_before: str | None = None,
    schema: StructType = DOCUMENT_SCHEMA,
) -> RunReport:
    """Run ingest, transform and export, starting each task only after the previous one succeeds.

    Crawl runs are ingested from `first_run` through the last one that passes the failure gate. If none passes,
    nothing is rebuilt. Rerunning with the same `run_name` resumes at the first unfinished task.
    """

    def ingest() -> None:
        report = run_ingest(
            spark, source, f"{lake}/bronze", first_run, through_last_passed=True
        )
        if report.last_passed_run is None:
            raise QualityGateFailure(
                f"none of {report.runs} crawl runs passed the failure gate"
            )

    def export() -> None:
        for result in run_export(spark, f"{lake}/gold", store):
            if result.outcome == "rejected":
                raise QualityGateFailure(
                    f"{result.table_name} was rejected for {result.bad_rows} bad rows"
                )

    tasks = {
        "setup": lambda: run_setup(spark, lake),
        "ingest": ingest,
        **_build_transform_tasks(spark, lake, level_ranks, schema),
        "export": export,
    }
    return run_tasks(spark, f"{lake}/runs/daily/{run_name}", tasks, stop_before)


def _build_transform_tasks(
    spark: SparkSession, lake: str, level_ranks: DataFrame, schema: StructType
) -> dict[str, Callable]:
    return {
        "silver": lambda: run_silver(
            spark, f"{lake}/bronze", f"{lake}/silver", schema=schema
        ),
        "gold": lambda: run_gold(spark, f"{lake}/silver", f"{lake}/gold", level_ranks),
    }
