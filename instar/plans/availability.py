"""Availability probe that polls the serving store during an export to verify that readers never see a partial table."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from instar.operators.constraints import ServingTable
from instar.plans.export import SERVING_TABLES, run_export
from instar.runtime.parallel import map_concurrently
from instar.sinks.layers import Layer
from instar.sinks.serving import ServingStore

POLL_INTERVAL_SECONDS = 0.1


def export_with_concurrent_readers(
    spark: SparkSession, gold_location: str, store: ServingStore
) -> list[dict]:
    """Run the export while one reader per table polls its row count.

    Each entry in the export report is extended with `store` (the store kind), `earlier_rows` (the row count before the
    export) and `torn_reads` (reads that matched neither the old nor the new row count). Any failed read fails the probe.
    A table that is not yet live is first seeded with all its valid rows, so that a truncation would be detected.
    """
    gold = Layer(spark, gold_location)
    missing_tables = [table for table in SERVING_TABLES if not store.is_live(table)]
    staging_tables = map_concurrently(
        spark,
        lambda table: store.load(table, _get_valid_rows(gold.read(table.name), table)),
        missing_tables,
    )
    for table, staging in zip(missing_tables, staging_tables, strict=True):
        store.swap_in(table, staging)
    initial_counts = [store.count(table) for table in SERVING_TABLES]
    export_finished = threading.Event()

    def poll_row_count(table: ServingTable) -> Counter:
        observed_counts = Counter([store.count(table)])
        while not export_finished.wait(POLL_INTERVAL_SECONDS):
            observed_counts[store.count(table)] += 1
        return observed_counts

    with ThreadPoolExecutor(len(SERVING_TABLES)) as pool:
        futures = [pool.submit(poll_row_count, table) for table in SERVING_TABLES]
        try:
            export_results = run_export(spark, gold_location, store)
        finally:
            export_finished.set()

    report = []
    for result, initial_count, future in zip(
        export_results, initial_counts, futures, strict=True
    ):
        expected_counts = (
            {initial_count, result.live_rows}
            if result.outcome == "published"
            else {initial_count}
        )
        torn_reads = sum(
            reads
            for row_count, reads in future.result().items()
            if row_count not in expected_counts
        )
        report.append(
            asdict(result)
            | {
                "store": store.kind,
                "earlier_rows": initial_count,
                "torn_reads": torn_reads,
            }
        )
    return report


def _get_valid_rows(df: DataFrame, table: ServingTable) -> DataFrame:
    key_columns = [table.key] if table.key else []
    for column in (*key_columns, *table.required):
        df = df.where(isnotnull(column))
    for column in (
        name for name, data_type in table.columns.items() if data_type == "int"
    ):
        df = df.where(col(column).try_cast("int").eqNullSafe(col(column)))
    return df.dropDuplicates(key_columns) if key_columns else df
