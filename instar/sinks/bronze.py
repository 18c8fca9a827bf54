"""Bronze layer: the latest raw JSON for each entity, loaded through a staging table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from instar.operators.versions import BRONZE_COLUMNS, get_latest_versions
from instar.schemas import TABLE_SCHEMAS
from instar.sinks.tables import KeyedTable, Table

log = logging.getLogger(__name__)


class BronzeTables:
    """Tables for raw documents, staged documents, fetch failures and crawl run outcomes."""

    def __init__(self, spark: SparkSession, location: str):
        self.entities = KeyedTable(spark, f"{location}/raw_entities", "entity_id")
        self.staging = Table(spark, f"{location}/staged_entities")
        self.fetch_failures = KeyedTable(spark, f"{location}/fetch_failures", "run_id")
        self.run_verdicts = KeyedTable(spark, f"{location}/run_verdicts", "run_id")

    def create_if_absent(self, existing_files: str | None = None) -> None:
        """Create the bronze and staging tables. Bronze can be seeded from Parquet files with one row per ID."""
        self.entities.create_if_absent(TABLE_SCHEMAS["raw_entities"], existing_files)
        self.staging.create_if_absent(TABLE_SCHEMAS["staged_entities"])

    def first_new_run(self) -> int | None:
        """Return the highest ingested run_id plus one, or None if no runs have been ingested."""
        if not self.run_verdicts.exists():
            return None
        return self.run_verdicts.read().selectExpr("max(run_id) + 1").first()[0]

    def upsert(self, df: DataFrame) -> int:
        """Upsert batches by key and return the input row count. Entities are never deleted.

        An incoming row replaces the existing row regardless of timestamps. Incoming rows are deduplicated
        by ID, ordered by batch number, then timestamp, then raw JSON, all descending.
        """
        self.create_if_absent()
        self.merge_staged()
        staged_count = self.stage(df)
        self.merge_staged()
        return staged_count

    def stage(self, df: DataFrame) -> int:
        """Overwrite staging and return the row count. A null in any bronze column rejects the entire input."""
        has_null = " OR ".join(f"{column} IS NULL" for column in BRONZE_COLUMNS)
        staged = self.staging.stage(
            df.select(*BRONZE_COLUMNS, "batch_no"), nulls=f"count_if({has_null})"
        )
        if staged.measures["nulls"]:
            staged.discard()
            raise ValueError(
                f"{staged.measures['nulls']} rows lack one of {', '.join(BRONZE_COLUMNS)}"
            )
        if staged.row_count:
            self.staging.swap_in(staged)
        else:
            staged.discard()
        log.info("staged %d rows", staged.row_count)
        return staged.row_count

    def merge_staged(self) -> None:
        """Merge any staged rows, then clear staging. Idempotent, so an interrupted merge is safe to retry."""
        if self.staging.folders():
            staged_df = self.staging.read()
            self.entities.upsert(
                get_latest_versions(staged_df).select(*BRONZE_COLUMNS), keys=staged_df
            )
            self.staging.clear()
            self.staging.discard_replaced()
