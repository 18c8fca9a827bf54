"""Ingest job: load recorded crawl responses into bronze and record a verdict for each run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from instar.operators import crawl
from instar.runtime.parallel import run_concurrently
from instar.runtime.scratch import materialize, save, scratch_scope
from instar.sinks.bronze import BronzeTables
from instar.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Summary metrics for all evaluated runs. See the bronze verdict and failure tables for details."""

    runs: int
    failed_runs: int
    last_passed_run: int | None
    loaded_documents: int


def run_ingest(
    spark: SparkSession,
    source: str,
    bronze_location: str,
    first_run: int | None = None,
    through_last_passed: bool = False,
) -> IngestReport:
    """Load the accepted documents of all runs from `first_run` onward in a single upsert.

    Runs that exceed the failure threshold still load their documents; aborted runs have none.
    `through_last_passed` excludes runs after the last passing one. Verdicts are committed last, and every
    step is idempotent.
    """
    pages, responses = read_table(spark, source, "listing_pages"), read_table(
        spark, source, "detail_responses"
    )
    if first_run is not None:
        pages, responses = (
            df.where(col("run_id") >= first_run) for df in (pages, responses)
        )
    with scratch_scope(spark):
        report = _ingest(
            pages, responses, BronzeTables(spark, bronze_location), through_last_passed
        )
    log.log(logging.WARNING if report.failed_runs else logging.INFO, "%s", report)
    return report


def _ingest(
    pages: DataFrame,
    responses: DataFrame,
    bronze: BronzeTables,
    through_last_passed: bool,
) -> IngestReport:
    run_ends = materialize(crawl.find_listing_ends(crawl.classify_pages(pages)))
    listed_entities = crawl.extract_listed_entities(pages, run_ends)
    fetches = materialize(
        crawl.join_listed_outcomes(
            listed_entities, crawl.resolve_fetch_outcomes(responses)
        )
    )
    saved_verdicts = save(
        crawl.run_verdicts(run_ends, fetches),
        failed_runs="count_if(verdict != 'passed')",
        last_passed_run="max(IF(verdict = 'passed', run_id, NULL))",
    )
    verdicts = saved_verdicts.rows
    if through_last_passed:
        run_filter = col("run_id") <= lit(saved_verdicts.measures["last_passed_run"])
        fetches, verdicts = fetches.where(run_filter), verdicts.where(run_filter)

    failures = fetches.where("outcome != 'ok'").select(
        "run_id", "entity_id", "outcome", "attempt", "status"
    )
    loaded_count, _, staged_verdicts = run_concurrently(
        pages.sparkSession,
        lambda: bronze.upsert(crawl.extract_accepted_documents(responses, fetches)),
        lambda: bronze.fetch_failures.upsert(failures, keys=verdicts),
        lambda: bronze.run_verdicts.upserted(verdicts),
    )
    bronze.run_verdicts.commit(staged_verdicts)
    return IngestReport(
        runs=saved_verdicts.row_count,
        loaded_documents=loaded_count,
        **saved_verdicts.measures
    )
