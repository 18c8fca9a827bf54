"""Data quality checks. Each returns its findings as rows; the calling job decides which findings fail a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from instar.functions.evaluation import evaluate_once
from instar.functions.json import is_object, get_json_field_types
from instar.operators.normalize import (
    ALL_FIELDS,
    extract_edges,
    prior_rows,
    parse_json_document,
)
from instar.operators.skew import join_lookup
from instar.schemas import (
    DOCUMENT_SCHEMA,
    REQUIRED_KEYS,
    SUMMARY_FACETS,
    facet_list_name,
)

_EDGE_KEY = ["src_id", "dst_id"]
_JSON_TYPES = {
    "long": "number",
    "boolean": "boolean",
    "string": "string",
    "array": "array",
}


def count_parse_errors(staged: DataFrame) -> DataFrame:
    """Count unparseable records and parsed documents with type mismatches, per batch."""
    return (
        staged.withColumn("document", parse_json_document("raw_json", ALL_FIELDS))
        .groupBy("batch_no")
        .agg(
            expr("count(1) AS row_count"),
            expr("count_if(document.id IS NULL) AS unparsed"),
            expr("count_if(document.id IS NOT NULL AND document.mistyped) AS mistyped"),
        )
        .selectExpr(
            "*", "unparsed = 0 AS passed", "unparsed + mistyped = 0 AS passed_strict"
        )
    )


def detect_schema_drift(staged: DataFrame) -> DataFrame:
    """Count documents by batch, top-level key and JSON type, and check each group against the expected schema.

    There are few distinct document schemas, so documents are counted by schema before exploding to one row per key.
    """
    expected_types = ", ".join(
        f"'{field.name}', '{_JSON_TYPES[field.dataType.typeName()]}'"
        for field in DOCUMENT_SCHEMA
    )
    missing_keys_sql = f"""transform(
        array_except(map_keys(map({expected_types})), shape.json_key),
        missing -> struct(missing AS json_key, 'absent' AS kind))"""
    finding_sql = f"""
        CASE WHEN NOT map_contains_key(map({expected_types}), json_key) THEN 'unknown_key'
             WHEN kind = 'absent' AND json_key IN {REQUIRED_KEYS} THEN 'missing_required'
             WHEN kind NOT IN ('null', 'absent', map({expected_types})[json_key]) THEN 'wrong_type'
             ELSE 'ok' END"""
    return (
        staged.where(is_object("raw_json"))
        .select(
            "batch_no", evaluate_once(get_json_field_types("raw_json")).alias("shape")
        )
        .groupBy("batch_no", "shape")
        .count()
        .selectExpr("batch_no", "count", f"inline(concat(shape, {missing_keys_sql}))")
        .groupBy("batch_no", "json_key", "kind")
        .agg(expr("sum(count) AS document_count"))
        .withColumn("finding", expr(finding_sql))
    )


def find_unreciprocated_edges(documents: DataFrame) -> DataFrame:
    """Return edges whose target does not list their source as a predecessor."""
    prior_edges = documents.selectExpr(
        "explode(prior.id) AS src_id", "entity_id AS dst_id"
    )
    return join_lookup(
        extract_edges(documents).select(*_EDGE_KEY, "dst_name"),
        prior_edges.distinct(),
        _EDGE_KEY,
        "left_anti",
    )


def check_prior_edges(documents: DataFrame) -> DataFrame:
    """Return every predecessor edge, flagged by whether the predecessor's own successor list confirms it."""
    next_edges = documents.selectExpr(
        "entity_id AS src_id", "explode(next.id) AS dst_id", "true AS confirmed"
    )
    return join_lookup(
        prior_rows(documents), next_edges.distinct(), _EDGE_KEY, "left"
    ).fillna({"confirmed": False})


def find_invalid_edges(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Return edges with a null or unknown endpoint, or with a stale target name."""
    targets = entities.selectExpr(
        "entity_id AS dst_id", "name AS current_name", "true AS has_target"
    )
    sources = entities.selectExpr("entity_id AS src_id", "true AS has_source")
    columns = ["src_id", "edge_pos", "dst_id", "dst_name"]
    joined = join_lookup(edges.select(*columns), sources, ["src_id"], "left")
    joined = join_lookup(joined, targets, ["dst_id"], "left", keys_like=edges)
    problem_sql = """
        CASE WHEN dst_id IS NULL THEN 'null_target'
             WHEN has_target IS NULL THEN 'unknown_target'
             WHEN has_source IS NULL THEN 'unknown_source'
             WHEN dst_name IS DISTINCT FROM current_name THEN 'name_mismatch' END"""
    return joined.selectExpr(
        *columns, f"{problem_sql} AS problem", "current_name"
    ).where("problem IS NOT NULL")


def find_listing_mismatches(listings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return bronze ids missing from every listing (upserts never delete them), and listed ids missing from bronze."""
    latest_listings = (
        listings.where("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(expr("max(run_id) AS last_run_id"))
    )
    return (
        latest_listings.join(
            bronze.select("entity_id", "ingested_at"), "entity_id", "full"
        )
        .where("last_run_id IS NULL OR ingested_at IS NULL")
        .selectExpr(
            "entity_id",
            "IF(last_run_id IS NULL, 'not_listed', 'not_loaded') AS problem",
            "last_run_id",
            "ingested_at",
        )
    )


def count_missing_facets(summary: DataFrame) -> DataFrame:
    """Count the entities with no labels for each facet."""
    missing_counts = [
        expr(f"count_if(size({facet_list_name(facet)}) = 0) AS `{facet}`")
        for facet in SUMMARY_FACETS
    ]
    return (
        summary.agg(expr("count(1) AS entity_count"), *missing_counts)
        .unpivot("entity_count", list(SUMMARY_FACETS), "facet", "missing_count")
        .selectExpr(
            "facet",
            "entity_count",
            "missing_count",
            "coalesce(try_divide(missing_count, entity_count), 0D) AS missing_share",
        )
    )
