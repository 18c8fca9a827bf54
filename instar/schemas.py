"""Explicit schemas for the source JSON and the input tables. Schemas are never inferred from data."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from instar.functions.json import JSON_KEY

FACETS = ("level", "type", "attribute", "field", "skill")
SUMMARY_FACETS = ("level", "type", "attribute", "field")
MENU_FACETS = ("level", "type", "attribute")

# A fetched document is rejected if any of these top-level keys is missing.
REQUIRED_KEYS = ("id", "name", "levels", "types", "attributes", "fields")

# Default stage ranks, used when a job has no rank table.
STAGE_RANKS = {
    "Unknown": 0,
    "Baby I": 1,
    "Baby II": 2,
    "Child": 3,
    "Adult": 4,
    "Armor": 4,
    "Perfect": 5,
    "Ultimate": 6,
    "Hybrid": 6,
}

_INTEGER = LongType()
_TEXT = StringType()
_BOOLEAN = BooleanType()


def _struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _struct_array_type(**field_types: DataType) -> ArrayType:
    return ArrayType(_struct_type(**field_types))


_LINK_ARRAY_TYPE = _struct_array_type(
    id=_INTEGER, name=_TEXT, condition=_TEXT, image=_TEXT, url=_TEXT
)

# Schema of an entity document returned by the source.
DOCUMENT_SCHEMA = _struct_type(
    id=_INTEGER,
    name=_TEXT,
    flag=_BOOLEAN,
    releaseDate=_TEXT,
    images=_struct_array_type(href=_TEXT, transparent=_BOOLEAN),
    levels=_struct_array_type(id=_INTEGER, level=_TEXT),
    types=_struct_array_type(id=_INTEGER, type=_TEXT),
    attributes=_struct_array_type(id=_INTEGER, attribute=_TEXT),
    fields=_struct_array_type(id=_INTEGER, field=_TEXT, image=_TEXT),
    descriptions=_struct_array_type(origin=_TEXT, language=_TEXT, description=_TEXT),
    skills=_struct_array_type(
        id=_INTEGER, skill=_TEXT, translation=_TEXT, description=_TEXT
    ),
    prior=_LINK_ARRAY_TYPE,
    next=_LINK_ARRAY_TYPE,
)

# Minimal schema for checking that a document's required keys are populated.
REQUIRED_KEYS_SCHEMA = _struct_type(
    id=_INTEGER,
    name=_TEXT,
    levels=_struct_array_type(),
    types=_struct_array_type(),
    attributes=_struct_array_type(),
    fields=_struct_array_type(),
)

# Schema of a listing page returned by the source.
LISTING_PAGE_SCHEMA = _struct_type(
    content=_struct_array_type(id=_INTEGER, name=_TEXT, href=_TEXT),
    pageable=_struct_type(totalPages=_INTEGER),
)

TABLE_SCHEMAS = {
    "listing_pages": "run_id bigint, page_no int, status int, body string, fetched_at timestamp",
    "detail_responses": (
        "run_id bigint, entity_id bigint, attempt int, status int, body string, fetched_at timestamp"
    ),
    "raw_entities": "entity_id bigint, raw_json string, ingested_at timestamp",
    "staged_entities": "entity_id bigint, raw_json string, ingested_at timestamp, batch_no int",
    "entities": "entity_id bigint, name string, flag boolean, release_date string, image_url string",
    "edges": "src_id bigint, edge_pos int, dst_id bigint, dst_name string, condition string",
    "entity_facets": "entity_id bigint, facet string, facet_id bigint",
    "facet_labels": "facet string, facet_id bigint, label string, image_url string",
    "skills": "skill_id bigint, skill_name string, translation string, description string",
    "level_ranks": "level_name string, stage_rank int, alt_rank int",
    "api_requests": (
        "request_id bigint, requested_at timestamp, route string, entity_id bigint, level_name string, "
        "type_name string, attribute_name string, name_term string, flag boolean, page_limit int, "
        "page_offset int"
    ),
    "export_rows": (
        "export_no int, entity_id bigint, name string, flag boolean, release_date string, image_url string, "
        "levels string, types string, attributes string, fields string, next_count bigint"
    ),
}


def facet_list_name(facet: str) -> str:
    """Return the name of the document key and summary column that list a facet's values."""
    return f"{facet}s"


def build_source_schema(key_mapping: Mapping[str, str]) -> StructType:
    """Adapt DOCUMENT_SCHEMA to a source with custom JSON keys. Parsed columns keep their canonical names.

    `key_mapping` maps top-level keys ("next") and array element fields ("next.name") to the source's key names. The
    mapping is case-sensitive, and unmapped keys keep their names.
    """
    unmatched_paths = set(key_mapping)

    def apply_key_mapping(schema: StructType, prefix: str) -> StructType:
        fields = []
        for field in schema:
            path = prefix + field.name
            data_type = field.dataType
            unmatched_paths.discard(path)
            if isinstance(data_type, ArrayType):
                data_type = ArrayType(
                    apply_key_mapping(data_type.elementType, f"{path}.")
                )
            fields.append(
                StructField(
                    field.name,
                    data_type,
                    metadata={JSON_KEY: key_mapping.get(path, field.name)},
                )
            )
        if len({field.metadata[JSON_KEY] for field in fields}) < len(fields):
            raise ValueError(
                f"the mapping gives two keys of {prefix.rstrip('.') or 'the document'} the same name"
            )
        return StructType(fields)

    source_schema = apply_key_mapping(DOCUMENT_SCHEMA, "")
    if unmatched_paths:
        raise ValueError(
            f"the document has no key {', '.join(sorted(unmatched_paths))}"
        )
    return source_schema


def prune_schema(schema: StructType, paths: tuple[str, ...]) -> StructType:
    """Prune a schema to `paths`, which name top-level fields ("next") or array element fields ("next.id")."""
    selected_fields = []
    for field in schema:
        nested_names = [
            path.split(".")[1] for path in paths if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields.append(field)
        elif nested_names:
            element_type = StructType(
                [
                    nested
                    for nested in field.dataType.elementType
                    if nested.name in nested_names
                ]
            )
            selected_fields.append(
                StructField(
                    field.name, ArrayType(element_type), metadata=field.metadata
                )
            )
    return StructType(selected_fields)
