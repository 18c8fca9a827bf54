"""Normalize raw JSON documents into flat entity, dimension, bridge and edge rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from instar.functions.evaluation import evaluate_once
from instar.functions.json import parse_json_object
from instar.schemas import DOCUMENT_SCHEMA, FACETS, facet_list_name, prune_schema

# Document fields needed for each row type, to pass to `parse_documents`.
ALL_FIELDS = tuple(DOCUMENT_SCHEMA.names)
ENTITY_FIELDS = ("name", "flag", "releaseDate", "images.href")
FACET_FIELDS = tuple(facet_list_name(facet) for facet in FACETS)
BRIDGE_FIELDS = tuple(f"{field}.id" for field in FACET_FIELDS)
EDGE_FIELDS = ("next.id", "next.name", "next.condition")
PRIOR_FIELDS = ("prior.id", "prior.name")

DIMENSION_COLUMNS = (
    "facet",
    "facet_id",
    "label",
    "image_url",
    "translation",
    "description",
)

_COLUMN_ALIASES = {"id": "entity_id", "releaseDate": "release_date"}
_EXTRA_FACET_FIELDS = {
    "field": {"image_url": "image"},
    "skill": {"translation": "translation", "description": "description"},
}


def parse_json_document(
    column: str, fields: tuple[str, ...] = (), schema: StructType = DOCUMENT_SCHEMA
) -> Column:
    """Parse the id and `fields` into a struct, or null if the string is not a single complete JSON object."""
    return evaluate_once(
        parse_json_object(column, prune_schema(schema, ("id", *fields)))
    )


def with_document_id(df: DataFrame) -> DataFrame:
    """Set `entity_id` to the id in `raw_json`, or to null if the document is invalid."""
    other_cols = [column for column in df.columns if column != "entity_id"]
    return df.withColumn("document", parse_json_document("raw_json")).selectExpr(
        "document.id AS entity_id", *other_cols
    )


def parse_bronze_rows(
    bronze: DataFrame,
    fields: tuple[str, ...] = ALL_FIELDS,
    keep: tuple[str, ...] = (),
    schema: StructType = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Parse each bronze row into typed columns, passing through the columns in `keep`.

    A document is valid if it is a single complete JSON object with a 64-bit integer id; otherwise `entity_id`
    is null. `mistyped` flags documents that lost a value to a type mismatch. Spark cannot prune fields from a
    strict parse automatically, so pass only the `fields` you need. Use `schemas.build_source_schema` to get
    the `schema` for a source with its own key names.
    """
    keys = prune_schema(schema, ("id", *fields)).names
    return bronze.withColumn(
        "document", parse_json_document("raw_json", fields, schema)
    ).selectExpr(
        *[f"document.`{key}` AS `{_COLUMN_ALIASES.get(key, key)}`" for key in keys],
        "document.mistyped",
        *keep,
    )


def parse_documents(
    bronze: DataFrame, fields: tuple[str, ...] = ALL_FIELDS
) -> DataFrame:
    """Parse `raw_json` into typed, nested columns and drop invalid documents."""
    return (
        parse_bronze_rows(bronze, fields)
        .where("entity_id IS NOT NULL")
        .drop("mistyped")
    )


def extract_entities(documents: DataFrame) -> DataFrame:
    """Select each document's scalar fields and its first image URL."""
    return documents.selectExpr(
        "entity_id", "name", "flag", "release_date", "get(images, 0).href AS image_url"
    )


def explode_facet_entries(
    documents: DataFrame, facets: tuple[str, ...] = FACETS
) -> DataFrame:
    """Explode the given facet arrays into rows with a common schema, in a single pass over the documents."""
    array_exprs = []
    for facet in facets:
        source_fields = {"facet_id": "id", "label": facet} | _EXTRA_FACET_FIELDS.get(
            facet, {}
        )
        fields_sql = ", ".join(
            (
                f"entry.`{source_fields[column]}` AS {column}"
                if column in source_fields
                else f"string(NULL) AS {column}"
            )
            for column in DIMENSION_COLUMNS[1:]
        )
        entries_sql = f"transform({facet_list_name(facet)}, entry -> struct('{facet}' AS facet, {fields_sql}))"
        array_exprs.append(f"coalesce({entries_sql}, array())")
    return documents.selectExpr(
        "entity_id", f"inline(concat({', '.join(array_exprs)}))"
    )


def facet_dimensions(documents: DataFrame) -> DataFrame:
    """Build all five dimensions as one table. An id with conflicting labels keeps a row for each."""
    return explode_facet_entries(documents).select(*DIMENSION_COLUMNS).distinct()


def build_facet_bridges(
    documents: DataFrame, facets: tuple[str, ...] = FACETS
) -> DataFrame:
    """Build the entity-to-facet bridges as one table, preserving duplicates."""
    stack_args = ", ".join(
        f"'{facet}', {facet_list_name(facet)}.id" for facet in facets
    )
    return documents.selectExpr(
        "entity_id", f"stack({len(facets)}, {stack_args}) AS (facet, ids)"
    ).selectExpr("entity_id", "facet", "explode(ids) AS facet_id")


def build_dimension(documents: DataFrame, facet: str) -> DataFrame:
    """Return one facet's distinct entries as `<facet>_id`, `<facet>_name` and any extra attributes."""
    source_fields = {
        f"{facet}_id": "id",
        f"{facet}_name": facet,
    } | _EXTRA_FACET_FIELDS.get(facet, {})
    return (
        documents.selectExpr(f"explode({facet_list_name(facet)}) AS entry")
        .selectExpr(
            *[f"entry.`{field}` AS {column}" for column, field in source_fields.items()]
        )
        .distinct()
    )


def bridge(documents: DataFrame, facet: str) -> DataFrame:
    """Return one facet's (entity_id, <facet>_id) pairs, preserving duplicates."""
    return documents.selectExpr(
        "entity_id", f"explode({facet_list_name(facet)}.id) AS {facet}_id"
    )


def extract_edges(documents: DataFrame) -> DataFrame:
    """Return one edge per entry of each successor array, with its position in the array."""
    return documents.selectExpr(
        "entity_id AS src_id", "posexplode(next) AS (edge_pos, entry)"
    ).selectExpr(
        "src_id",
        "edge_pos",
        "entry.id AS dst_id",
        "entry.name AS dst_name",
        "entry.condition",
    )


def prior_rows(documents: DataFrame) -> DataFrame:
    """Return one incoming edge per entry of each document's predecessor array."""
    return documents.selectExpr("entity_id", "explode(prior) AS entry").selectExpr(
        "entry.id AS src_id", "entity_id AS dst_id", "entry.name AS src_name"
    )
