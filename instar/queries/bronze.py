"""Queries that load staged batches into bronze or audit those loads."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import quality, versions
from instar.queries.inputs import InputTables
from instar.runtime.scratch import scratch_location
from instar.sinks.bronze import BronzeTables
from instar.sources.landing import write_to_landing
from instar.sources.tables import table_path
from instar.streaming.bronze import FileLoader


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into `raw_entities` and return the stored bronze table.

    One row per id. A staged payload overwrites the stored one even if it is older. Staged rows are deduplicated by
    highest batch number, then latest timestamp, then greatest payload string. Payloads are not parsed, so malformed
    ones are loaded too.
    """
    bronze = BronzeTables(spark, scratch_location(spark, "bronze"))
    bronze.create_if_absent(table_path(data_dir, "raw_entities"))
    bronze.upsert(InputTables(spark, data_dir).staged_entities)
    return bronze.entities.read()


def bulk_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged batches as JSON Lines files, load them into an empty bronze table and return the table.

    One row per id parsed from the lines, with its latest line, that line's batch, the id's `line_count` and the
    load timestamp. Lines without a valid id are quarantined, and no file is loaded twice.
    """
    landing_location = scratch_location(spark, "landing")
    write_to_landing(InputTables(spark, data_dir).staged_entities, landing_location)
    loader = FileLoader(spark, scratch_location(spark, "bronze"))
    loader.load(landing_location)
    return loader.entities.read()


def bronze_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates, unchanged records and out-of-order overwrites in each batch.

    Each id counts once per batch, as `inserted`, `changed` or `unchanged` relative to bronze just before that batch.
    `went_back` counts ids whose timestamp decreased, and `bronze_rows` is the table's row count after the batch.
    """
    tables = InputTables(spark, data_dir)
    return versions.compute_merge_history(tables.raw_entities, tables.staged_entities)


def bronze_as_of(spark: SparkSession, data_dir: str, batch_no: int = 12) -> DataFrame:
    """Return a snapshot of bronze after batch `batch_no`, to reproduce a past run or roll back a bad one.

    One row per id that existed at that point. `changed_since` flags ids whose payload differs after the last batch.
    """
    tables = InputTables(spark, data_dir)
    return versions.get_snapshot_as_of_batch(
        tables.raw_entities, tables.staged_entities, batch_no
    )


def parse_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged batch would pass the silver job's parse gate in default and strict mode.

    One row per batch. An `unparsed` payload is not a JSON object with an integer id and fails in both modes. A
    `mistyped` payload has a type mismatch, such as a string instead of an array or vice versa, and fails only in
    strict mode.
    """
    return quality.count_parse_errors(InputTables(spark, data_dir).staged_entities)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each staged batch to show when and how the source schema changed.

    One row per batch, top-level key and JSON type. A declared key that is missing has the type 'absent'. The
    `finding` is 'unknown_key', 'missing_required', 'wrong_type' or 'ok'.
    """
    return quality.detect_schema_drift(InputTables(spark, data_dir).staged_entities)
