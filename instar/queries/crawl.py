"""Queries on the recorded responses of crawl runs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from instar.operators import crawl, quality
from instar.plans.ingest import run_ingest
from instar.queries.inputs import InputTables
from instar.runtime.scratch import save, scratch_location
from instar.sinks.bronze import BronzeTables
from instar.sources.tables import table_path

log = logging.getLogger(__name__)


def listing_run_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped in each run, and whether the run was aborted as a result.

    One row per run. `ending` is 'last' or 'empty' if the listing was read in full, and 'absent', 'failed' or
    'not_json' if pagination failed at `end_page`.
    """
    return crawl.find_listing_ends(
        crawl.classify_pages(InputTables(spark, data_dir).listing_pages)
    )


def paged_listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing entries of every run, applying the source's pagination stop conditions.

    One row per entry, with its run, page and position; ids are not deduplicated. Pagination stops at an empty page
    or one marked as the last. A run that fails before that point yields no rows and is logged.
    """
    return crawl.extract_listed_entities(
        InputTables(spark, data_dir).listing_pages,
        _materialize_run_ends(spark, data_dir),
    )


def detail_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each fetch after retries and document validation.

    One row per run and requested id. The first of up to six attempts that is not a transient error determines the
    outcome: 'ok', 'http_error', 'not_json', 'missing_keys' or 'bad_id'. If there is no such attempt, the outcome is
    'exhausted'. `document_id` is the id in an accepted response body and may differ from the requested id.
    """
    return crawl.resolve_fetch_outcomes(InputTables(spark, data_dir).detail_responses)


def required_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful responses that are missing required keys, a sign of schema drift in the source.

    One row per distinct invalid response across all attempts, with its `missing_keys` sorted alphabetically. A key
    with a null value counts as present. A body that is not a JSON object is missing all required keys.
    """
    return crawl.find_incomplete_responses(
        InputTables(spark, data_dir).detail_responses
    )


def ingest_failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each run: aborted, empty, too many failures, or passed.

    `failed` counts the `listed` entries for which no valid document was fetched. Up to 5% may fail, so a few invalid
    documents do not block the daily pipeline but a broken source does.
    """
    run_ends = _materialize_run_ends(spark, data_dir)
    return crawl.run_verdicts(
        run_ends, _get_fetch_outcomes(InputTables(spark, data_dir), run_ends)
    )


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted response to a staging row with its document id, raw payload, timestamp and run id.

    The run id becomes `batch_no`. Duplicate responses remain separate rows; the upsert deduplicates them.
    """
    tables = InputTables(spark, data_dir)
    return crawl.extract_accepted_documents(
        tables.detail_responses,
        _get_fetch_outcomes(tables, _materialize_run_ends(spark, data_dir)),
    )


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on a bronze table seeded from `raw_entities` and return the stored table.

    One row per id. Valid documents for listed ids overwrite the stored payload, and the latest run takes precedence.
    Runs that exceed the failure threshold still load their documents, aborted runs load none, and nothing is deleted.
    """
    location = scratch_location(spark, "bronze")
    bronze = BronzeTables(spark, location)
    bronze.create_if_absent(table_path(data_dir, "raw_entities"))
    run_ingest(spark, data_dir, location)
    return bronze.entities.read()


def listing_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows that appear in no run's listing, and listed ids that are missing from bronze.

    Upserts never delete, so this is how entities removed from the source are detected. One row per mismatched id:
    'not_listed' with its load timestamp, or 'not_loaded' with the last run that listed it.
    """
    return quality.find_listing_mismatches(
        paged_listing_scan(spark, data_dir), InputTables(spark, data_dir).raw_entities
    )


def _materialize_run_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    run_ends = save(listing_run_ends(spark, data_dir), aborted="count_if(aborted)")
    if run_ends.measures["aborted"]:
        log.warning(
            "%d of %d runs were aborted; see listing_run_ends",
            run_ends.measures["aborted"],
            run_ends.row_count,
        )
    return run_ends.rows


def _get_fetch_outcomes(tables: InputTables, run_ends: DataFrame) -> DataFrame:
    listed_entities = crawl.extract_listed_entities(tables.listing_pages, run_ends)
    return crawl.join_listed_outcomes(
        listed_entities, crawl.resolve_fetch_outcomes(tables.detail_responses)
    )
