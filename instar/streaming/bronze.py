"""Streaming ingestion into bronze from staged rows or landing zone files.

Each micro-batch is merged into the bronze partitions it affects. The table stores each current row's batch number, so
late-arriving rows are detected without streaming state, and all other jobs read the same rows as these jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit

from instar.operators.normalize import with_document_id
from instar.operators.versions import PRECEDENCE, get_latest_versions
from instar.runtime.parallel import run_concurrently
from instar.runtime.scratch import save
from instar.schemas import TABLE_SCHEMAS
from instar.sinks.tables import KeyedTable, Table
from instar.sources.landing import stream_landing_lines
from instar.streaming.job import StreamJob


class BronzeStream(StreamJob):
    """Upserts staged rows into bronze. Rows may arrive out of order, and none are dropped for being late."""

    def __init__(
        self, spark: SparkSession, location: str, existing_files: str | None = None
    ):
        super().__init__(spark, location)
        self.entities = KeyedTable(spark, f"{location}/raw_entities", "entity_id")
        self.entities.create_if_absent(
            f"{TABLE_SCHEMAS['staged_entities']}, deliveries bigint", existing_files
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_latest(self.entities, batch_df, batch_id, PRECEDENCE, "deliveries")

    def current(self) -> DataFrame:
        """Return the bronze table, with `deliveries` set to 0 for rows never received from the stream."""
        return self.entities.read().fillna({"deliveries": 0})


class FileLoader(StreamJob):
    """Loads JSON Lines files from the landing zone into bronze. The checkpoint tracks files, so each loads once."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.entities = KeyedTable(spark, f"{location}/raw_entities", "entity_id")
        self.entities.create_if_absent(
            "entity_id bigint, raw_json string, batch_no int, line_count bigint, ingested_at timestamp"
        )
        self.quarantine = Table(spark, f"{location}/quarantine")
        self.quarantine.create_if_absent(
            "raw_json string, batch_no int, ingested_at timestamp"
        )

    def load(self, landing_dir: str) -> None:
        self.consume(stream_landing_lines(self.spark, landing_dir))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Compare ingestion time last so that deduplication does not depend on file arrival order.
        precedence = ("batch_no", "raw_json", "ingested_at")
        with save(
            with_document_id(batch_df).withColumn("ingested_at", current_timestamp())
        ) as lines:
            valid_df = lines.rows.where("entity_id IS NOT NULL")
            invalid_df = lines.rows.where("entity_id IS NULL")
            run_concurrently(
                self.spark,
                lambda: _upsert_latest(
                    self.entities, valid_df, batch_id, precedence, "line_count"
                ),
                lambda: self._set_aside(invalid_df.drop("entity_id"), batch_id),
            )

    def _set_aside(self, invalid_df: DataFrame, batch_id: int) -> None:
        if not self.quarantine.has_applied(batch_id):
            self.quarantine.commit(self.quarantine.appended(invalid_df), batch_id)


def _upsert_latest(
    table: KeyedTable,
    df: DataFrame,
    batch_id: int,
    precedence: tuple[str, ...],
    count_col: str,
) -> None:
    """Upsert the latest row per entity_id by `precedence`, with a running count of rows received in `count_col`."""

    def merge(existing_df: DataFrame) -> DataFrame:
        versions_df = existing_df.unionByName(
            df.withColumn(count_col, lit(1)), allowMissingColumns=True
        )
        other_cols = [
            column
            for column in versions_df.columns
            if column not in ("entity_id", count_col, *precedence)
        ]
        total = coalesce(F.sum(count_col), lit(0)).alias(count_col)
        return get_latest_versions(
            versions_df, total, precedence=(*precedence, *other_cols)
        ).select(*versions_df.columns)

    if not table.has_applied(batch_id):
        table.commit(table.merged(df, merge), batch_id)
