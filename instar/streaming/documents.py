"""Incremental maintenance of tables derived from each entity's latest document."""

from abc import abstractmethod
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct, when
from pyspark.sql.types import StructType

from instar.operators.normalize import parse_bronze_rows
from instar.operators.versions import PRECEDENCE, as_baseline_batch
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import Saved, save
from instar.schemas import DOCUMENT_SCHEMA, TABLE_SCHEMAS
from instar.sinks.tables import TableSnapshot, KeyedTable, Table
from instar.streaming.job import StreamJob

_SEED_INCREMENT = -1


def apply_count_deltas(
    counts_table: KeyedTable, added_df: DataFrame, removed_df: DataFrame
) -> TableSnapshot:
    """Return a snapshot with each distinct row's `count` adjusted for additions and removals, dropping zero counts."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*added_df.columns)
            .agg(expr("sum(count) AS count"))
            .where("count != 0")
        )

    signed_df = added_df.withColumn("count", lit(1)).unionByName(
        removed_df.withColumn("count", lit(-1))
    )
    with save(sum_counts(signed_df)) as deltas:
        return counts_table.merged(
            deltas.rows,
            lambda existing_df: sum_counts(existing_df.unionByName(deltas.rows)),
        )


class DocumentStream(StreamJob):
    """Determines which documents in a micro-batch supersede the stored versions; subclasses derive the tables.

    Versions of a document id are ordered by batch number, then ingestion time, then raw JSON, regardless of
    arrival order, and the highest is kept. Invalid documents go to `quarantine` and never replace a stored version.
    """

    parts: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType = DOCUMENT_SCHEMA
    ):
        super().__init__(spark, location)
        self.schema = schema
        self.winners = KeyedTable(spark, f"{location}/winners", "entity_id")
        self.winners.create_if_absent(TABLE_SCHEMAS["staged_entities"])
        self.quarantine = Table(spark, f"{location}/quarantine")
        self.quarantine.create_if_absent(
            "batch_no int, ingested_at timestamp, raw_json string, copies bigint"
        )

    @abstractmethod
    def changes(self, docs_df: DataFrame) -> dict[Table, Callable[[], TableSnapshot]]:
        """Map each table to a function that writes its snapshot with the new documents applied.

        A table that depends on another table's previous snapshot must be listed before that table, so the
        snapshot is still available if the micro-batch is replayed after an interruption.
        """

    def after_changes(self) -> None:
        """Rebuild any outputs that are cheap to fully recompute from the updated tables."""

    def seed(self, bronze_df: DataFrame) -> None:
        """Bootstrap from a bronze table, treating it as the earliest batch. Subsequent calls are no-ops."""
        self.apply(as_baseline_batch(bronze_df), _SEED_INCREMENT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.winners.has_applied(batch_id):
            return
        with ExitStack() as stack:
            latest = stack.enter_context(self._best_of(batch_df))
            docs_df = latest.rows.where("entity_id IS NOT NULL")
            if self.winners.folders():
                stale_ids = stack.enter_context(save(self._beaten(latest)))
                docs_df = (
                    docs_df.join(stale_ids.rows, "entity_id", "left_anti")
                    if stale_ids.row_count
                    else docs_df
                )
            writers = self.changes(docs_df)
            if latest.measures["unusable"]:
                invalid_df = latest.rows.where("entity_id IS NULL").select(
                    *PRECEDENCE, "copies"
                )
                writers[self.quarantine] = lambda: self.quarantine.appended(invalid_df)
            streamed_df = docs_df.where("batch_no IS NOT NULL").select(
                "entity_id", *PRECEDENCE
            )
            writers[self.winners] = lambda: self.winners.upserted(streamed_df)
            pending_tables = [
                table for table in writers if not table.has_applied(batch_id)
            ]
            *snapshots, winners_snapshot = map_concurrently(
                self.spark, lambda table: writers[table](), pending_tables
            )
        for table, snapshot in zip(pending_tables[:-1], snapshots, strict=True):
            table.commit(snapshot, batch_id)
        self.after_changes()
        self.winners.commit(winners_snapshot, batch_id)

    def _best_of(self, batch_df: DataFrame) -> Saved:
        """Parse a micro-batch, keeping the latest document per id and each distinct invalid record (with a null id)."""
        parsed_df = parse_bronze_rows(
            batch_df, self.parts, PRECEDENCE, self.schema
        ).drop("mistyped")
        payload_cols = [
            column
            for column in parsed_df.columns
            if column not in ("entity_id", *PRECEDENCE)
        ]
        invalid_record_key = when(isnull("entity_id"), struct(*PRECEDENCE))
        latest_df = (
            parsed_df.groupBy("entity_id", invalid_record_key)
            .agg(
                F.max(struct(*PRECEDENCE, *payload_cols)).alias("best"),
                expr("count(1) AS copies"),
            )
            .select("entity_id", "best.*", "copies")
        )
        # Any streamed row supersedes a seeded one, so the raw JSON of seeded documents is never needed again.
        retained_json = expr(
            "IF(entity_id IS NULL OR batch_no IS NOT NULL, raw_json, NULL)"
        )
        return save(
            latest_df.withColumn("raw_json", retained_json),
            unusable="count_if(entity_id IS NULL)",
        )

    def _beaten(self, incoming: Saved) -> DataFrame:
        """Return the ids whose stored version is at least as recent as the incoming version."""
        version_expr = f"struct({', '.join(PRECEDENCE)})"
        # Force a sort-merge join: both sides hold raw JSON, far larger than Spark estimates from the compressed files.
        existing_df = self.winners.rows_of(incoming.rows).hint("merge")
        return (
            incoming.rows.selectExpr("entity_id", f"{version_expr} AS offered")
            .join(
                existing_df.selectExpr("entity_id", f"{version_expr} AS stored"),
                "entity_id",
            )
            .where("stored >= offered")
            .select("entity_id")
        )
