"""Queries that validate tables and publish them to a serving store."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from instar.operators import constraints, marts
from instar.operators.frames import create_literal_df
from instar.plans.availability import export_with_concurrent_readers
from instar.plans.export import SUMMARY, publish_extracts, run_export
from instar.plans.gold import run_gold
from instar.queries.inputs import InputTables
from instar.runtime.scratch import scratch_location
from instar.sinks.layers import Layer
from instar.sinks.serving import FileStore, live_rows, publish, trial_store

_PUBLISH_RESULT_SCHEMA = "table_name string, outcome string, gold_rows bigint, bad_rows bigint, live_rows bigint"


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, export it to an empty store and report each table's publish outcome.

    Returns one row for each of the six serving tables. Tables are published in order until one violates a constraint:
    that table is 'rejected', later tables are 'skipped' and earlier tables remain 'published'.
    """
    results = run_export(
        spark, _build_gold(spark, data_dir), _create_empty_store(spark)
    )
    return create_literal_df(
        spark, [asdict(result) for result in results], _PUBLISH_RESULT_SCHEMA
    )


def serving_swap_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, export it to a database during concurrent reads and report any torn reads.

    Returns the rows of `serving_export` plus the `store` used, the live row count before the export (`earlier_rows`)
    and `torn_reads`, which should be 0. The store is 'postgresql' or 'derby', or 'files' on a cluster with no database
    configured; see `sinks.serving.trial_store`.
    """
    gold_path = _build_gold(spark, data_dir)
    schema = f"{_PUBLISH_RESULT_SCHEMA}, store string, earlier_rows bigint, torn_reads bigint"
    with trial_store(spark) as store:
        return create_literal_df(
            spark, export_with_concurrent_readers(spark, gold_path, store), schema
        )


def coerce_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extracts' JSON-encoded list columns into typed arrays.

    Returns one row per extract row. A string that is not a single complete JSON array becomes null and is counted in
    `bad_lists`.
    """
    extracts_df = InputTables(spark, data_dir).export_rows.select(
        "export_no", "entity_id", *SUMMARY.list_columns
    )
    return constraints.coerce_lists(extracts_df, SUMMARY.list_columns)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract against the summary table's key, not-null and type constraints.

    Returns one row per extract and rule, including rules that pass, with the violation count and lowest violating id.
    The rules are 'null_key', 'repeated_key', 'null_name', 'bad_list' and 'count_overflow'.
    """
    return constraints.summarize_violations(
        InputTables(spark, data_dir).export_rows, SUMMARY, by=("export_no",)
    )


def staged_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracts in order to an empty store and return the final live table.

    An extract that passes `constraint_check` replaces the entire table; invalid extracts are logged and skipped.
    `export_no` identifies the live extract.
    """
    store = _create_empty_store(spark)
    serving_table = replace(SUMMARY, columns={"export_no": "int", **SUMMARY.columns})
    publish_extracts(
        InputTables(spark, data_dir).export_rows, "export_no", serving_table, store
    )
    return live_rows(spark, store, serving_table)


def variant_column_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, add a derived column in gold, then republish and return it.

    `variant` is 'Flagged' or 'Normal'. The schema change is atomic: readers see either the old schema or the new one.
    """
    tables = InputTables(spark, data_dir)
    summary_table = Layer(spark, scratch_location(spark, "gold")).table("summary")
    store = _create_empty_store(spark)

    def write_and_publish(df: DataFrame) -> DataFrame:
        summary_table.replace(df)
        serving_table = constraints.ServingTable.unconstrained("summary", df)
        publish(store, serving_table, summary_table.read())
        return store.read(serving_table)

    write_and_publish(
        marts.build_entity_summary(tables.entities, tables.labels, tables.edges)
    )
    return write_and_publish(marts.with_variant(summary_table.read()))


def _build_gold(spark: SparkSession, data_dir: str) -> str:
    gold_path = scratch_location(spark, "gold")
    run_gold(spark, data_dir, gold_path, InputTables(spark, data_dir).level_ranks)
    return gold_path


def _create_empty_store(spark: SparkSession) -> FileStore:
    return FileStore(spark, scratch_location(spark, "serving"))
