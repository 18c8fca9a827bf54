"""Hourly health metrics for a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from instar.operators.crawl import RESPONSE_KEY, count_hourly_responses, with_alert
from instar.runtime.scratch import save
from instar.sinks.tables import Table
from instar.streaming.job import StreamJob

_COUNT_COLUMNS = ("responses", "retries", "transient_errors", "final_errors")


class HealthStream(StreamJob):
    """Deduplicates responses using Spark's state store and adds each micro-batch's new ones to the hourly counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.hours = Table(spark, f"{location}/fetch_health")
        counts_ddl = ", ".join(f"{column} bigint" for column in _COUNT_COLUMNS)
        self.hours.create_if_absent(
            f"hour_start timestamp, {counts_ddl}, alert boolean"
        )

    def watch(
        self,
        responses_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Consume a stream of detail responses. No watermark is set, so late rows are never dropped.

        `state_partitions` only takes effect on the first start and defaults to the session's shuffle partitions.
        """
        conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else None
        )
        self.consume(_deduplicate_responses(responses_df), interval, conf)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch must still be evaluated, or Spark's state store would not advance.
        with save(count_hourly_responses(batch_df)) as counts:
            if not self.hours.has_applied(batch_id):
                self.hours.replace(
                    _sum_hourly_counts(
                        self.hours.read().drop("alert").unionByName(counts.rows)
                    ),
                    batch_id,
                )


def _deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Emit each response once, in the micro-batch where it first arrives.

    `dropDuplicates` would send all duplicates of a response to one task; partial aggregation reduces them before the
    shuffle. `current_timestamp` is the micro-batch timestamp, which stays the same on replay.
    """
    return (
        responses_df.withColumn("seen_at", current_timestamp())
        .groupBy(*RESPONSE_KEY, "status", "fetched_at")
        .agg(expr("min(seen_at) = max(seen_at) AS is_new"))
        .where("is_new")
    )


def _sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
    return with_alert(
        counts_df.groupBy("hour_start").agg(
            *[F.sum(column).alias(column) for column in _COUNT_COLUMNS]
        )
    )
