"""DuckDB reference SQL for the bronze queries."""

from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StructType

from instar.queries.common_sql import (
    BRONZE_UNION_STAGED,
    LATEST_FIRST,
    json_integer,
    json_object,
    valid_documents,
)
from instar.schemas import DOCUMENT_SCHEMA


def _latest_versions_sql(condition: str) -> str:
    return f"""
        SELECT entity_id, raw_json, ingested_at FROM {BRONZE_UNION_STAGED} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY {LATEST_FIRST}) = 1"""


BRONZE_UPSERT = _latest_versions_sql("true")

BRONZE_AS_OF = f"""
    SELECT earlier.*, earlier.raw_json != final.raw_json AS changed_since
    FROM ({_latest_versions_sql("batch_no IS NULL OR batch_no <= 12")}) earlier JOIN ({BRONZE_UPSERT}) final USING (entity_id)"""

_LANDED_LINES = "(SELECT translate(raw_json, chr(13) || chr(10), '  ') AS raw_json, batch_no FROM staged_entities)"

# Expected result of `bulk_file_load`, excluding the load timestamp, which is nondeterministic.
LOADED_LINES = f"""
    SELECT id AS entity_id, raw_json, batch_no, count(*) OVER (PARTITION BY id) AS line_count
    FROM ({valid_documents(_LANDED_LINES)})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, raw_json DESC) = 1"""

BRONZE_VERSION_HISTORY = f"""
    WITH versions AS (
        SELECT * FROM {BRONZE_UNION_STAGED}
        QUALIFY row_number() OVER (PARTITION BY entity_id, batch_no ORDER BY {LATEST_FIRST}) = 1),
    steps AS (
        SELECT *, lag(raw_json) OVER history AS old_text, lag(ingested_at) OVER history AS old_time
        FROM versions WINDOW history AS (PARTITION BY entity_id ORDER BY batch_no NULLS FIRST))
    SELECT batch_no,
           (SELECT count(*) FROM staged_entities s WHERE s.batch_no = steps.batch_no) AS staged_rows,
           count(*) FILTER (old_text IS NULL) AS inserted,
           count(*) FILTER (old_text != raw_json) AS changed,
           count(*) FILTER (old_text = raw_json) AS unchanged,
           count(*) FILTER (ingested_at < old_time) AS went_back,
           (SELECT count(DISTINCT entity_id) FROM versions v
            WHERE v.batch_no IS NULL OR v.batch_no <= steps.batch_no) AS bronze_rows
    FROM steps WHERE batch_no IS NOT NULL GROUP BY batch_no"""


def _get_allowed_json_types(path: str, data_type: DataType) -> dict[str, list[str]]:
    """Map each JSON path in a schema to its allowed JSON types. String fields also accept numbers."""
    if isinstance(data_type, ArrayType):
        return {path: ["ARRAY"]} | _get_allowed_json_types(
            f"{path}[*]", data_type.elementType
        )
    if isinstance(data_type, StructType):
        type_maps = (
            _get_allowed_json_types(f"{path}.{field.name}", field.dataType)
            for field in data_type
        )
        return {path: ["OBJECT"]} | {
            subpath: types
            for type_map in type_maps
            for subpath, types in type_map.items()
        }
    if isinstance(data_type, LongType):
        return {path: ["BIGINT", "UBIGINT"]}
    return {
        path: (
            ["BOOLEAN"]
            if isinstance(data_type, BooleanType)
            else ["VARCHAR", "BIGINT", "UBIGINT", "DOUBLE"]
        )
    }


_TYPE_CHECK = " AND ".join(
    (
        f"list_has_all({[*types, 'NULL']}, json_type(doc, '{path}'))"
        if "*" in path
        else f"coalesce(json_type(doc, '{path}'), 'NULL') IN {(*types, 'NULL')}"
    )
    for path, types in _get_allowed_json_types("$", DOCUMENT_SCHEMA).items()
)

PARSE_GATE = f"""
    SELECT batch_no, count(*) AS row_count, count(*) FILTER (id IS NULL) AS unparsed,
           count(*) FILTER (id IS NOT NULL AND NOT ({_TYPE_CHECK})) AS mistyped,
           unparsed = 0 AS passed, unparsed = 0 AND mistyped = 0 AS passed_strict
    FROM (SELECT batch_no, {json_object("raw_json")} AS doc, {json_integer("doc", "id")} AS id FROM staged_entities)
    GROUP BY batch_no"""

SCHEMA_DRIFT_REPORT = f"""
    WITH members AS (
        SELECT batch_no, doc, unnest(list_distinct(json_keys(doc) || {DOCUMENT_SCHEMA.names})) AS json_key
        FROM (SELECT batch_no, {json_object("raw_json")} AS doc FROM staged_entities) WHERE doc IS NOT NULL),
    kinds AS (
        SELECT batch_no, json_key,
               CASE coalesce(json_type(doc, '$."' || json_key || '"'), 'ABSENT')
                   WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                   WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'ABSENT' THEN 'absent'
                   ELSE 'number' END AS kind
        FROM members)
    SELECT batch_no, json_key, kind, count(*) AS document_count,
           CASE WHEN NOT list_contains({DOCUMENT_SCHEMA.names}, json_key) THEN 'unknown_key'
                WHEN kind = 'absent' AND json_key IN ('id', 'name', 'levels', 'types', 'attributes', 'fields')
                    THEN 'missing_required'
                WHEN kind NOT IN ('null', 'absent', CASE WHEN json_key = 'id' THEN 'number'
                    WHEN json_key = 'flag' THEN 'boolean' WHEN json_key IN ('name', 'releaseDate') THEN 'string'
                    ELSE 'array' END) THEN 'wrong_type'
                ELSE 'ok' END AS finding
    FROM kinds GROUP BY batch_no, json_key, kind"""
