"""Queries that backfill a streaming job from a table's full history and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from instar.runtime.scratch import scratch_location
from instar.runtime.sizes import estimate_partition_count
from instar.sources.tables import backfill_table, read_table, table_path
from instar.streaming.bronze import BronzeStream
from instar.streaming.distributions import DistributionStream
from instar.streaming.gold import GoldStream
from instar.streaming.health import HealthStream
from instar.streaming.silver import SilverStream


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows into bronze and return the table with a delivery count per id.

    Returns one row per id, with the payload that `bronze_upsert` would select and its batch number. The result is
    independent of arrival order and restarts, and late-arriving rows are always processed.
    """
    job = BronzeStream(
        spark, scratch_location(spark, "bronze"), table_path(data_dir, "raw_entities")
    )
    job.consume(backfill_table(spark, data_dir, "staged_entities"))
    return job.current()


def incremental_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged documents into silver and return the entity, bridge and edge rows.

    `kind` is 'entity', a facet or 'next'. A document that supersedes the stored version replaces all rows for its id,
    leaving no stale rows. Invalid payloads are quarantined.
    """
    job = SilverStream(spark, scratch_location(spark, "silver"))
    job.seed(read_table(spark, data_dir, "raw_entities"))
    job.consume(backfill_table(spark, data_dir, "staged_entities"))
    return job.all_rows()


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged documents through silver into all gold tables and return the neighbors table.

    Returns up to two rows per edge, as in `neighbors_with_levels`. Name, image and level changes propagate to the rows
    of related entities, and an edge's 'next' row is added once its target arrives.
    """
    lake_path = scratch_location(spark, "lake")
    job = GoldStream(
        spark,
        f"{lake_path}/silver",
        f"{lake_path}/gold",
        read_table(spark, data_dir, "level_ranks"),
    )
    job.seed(read_table(spark, data_dir, "raw_entities"))
    job.consume(backfill_table(spark, data_dir, "staged_entities"))
    return job.gold.read("neighbors")


def stream_facet_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged documents and return the updated level, type and attribute distributions.

    Returns one row per label used by a current document. Removing a label from a document decrements its count.
    """
    job = DistributionStream(spark, scratch_location(spark, "distributions"))
    job.seed(read_table(spark, data_dir, "raw_entities"))
    job.consume(backfill_table(spark, data_dir, "staged_entities"))
    return job.distributions.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl responses, retries and errors per hour, flagging hours above the error rate threshold.

    Returns one row per UTC hour. Responses are deduplicated regardless of how far apart the duplicates arrive, and
    late-arriving rows are counted in their event-time hour.
    """
    num_partitions = estimate_partition_count(
        read_table(spark, data_dir, "detail_responses")
    )
    job = HealthStream(spark, scratch_location(spark, "health"))
    job.watch(
        backfill_table(spark, data_dir, "detail_responses"),
        state_partitions=num_partitions,
    )
    return job.hours.read()
