"""DuckDB SQL equivalents of the silver queries."""

from instar.queries.common_sql import (
    document_edges,
    document_entities,
    document_entries,
    json_boolean,
    json_entries,
    json_integer,
    json_text,
    valid_documents,
)
from instar.schemas import DOCUMENT_SCHEMA, FACETS, facet_list_name

_DOCUMENTS = f"({valid_documents('raw_entities')})"
_JSON_EXTRACTORS = {"long": json_integer, "string": json_text, "boolean": json_boolean}


def _typed_array_sql(key: str) -> str:
    fields_sql = ", ".join(
        f"'{field.name}': {_JSON_EXTRACTORS[field.dataType.typeName()]('entry', field.name)}"
        for field in DOCUMENT_SCHEMA[key].dataType.elementType
    )
    element_sql = f"CASE WHEN json_type(entry) = 'OBJECT' THEN {{{fields_sql}}} END"
    return f'list_transform({json_entries("doc", key)}, lambda entry: {element_sql}) AS "{key}"'


PARSE_DOCUMENTS = f"""
    SELECT id AS entity_id, {json_text("doc", "name")} AS name, {json_boolean("doc", "flag")} AS flag,
           {json_text("doc", "releaseDate")} AS release_date,
           {", ".join(_typed_array_sql(key.name) for key in DOCUMENT_SCHEMA if key.dataType.typeName() == "array")}
    FROM {_DOCUMENTS}"""

DIM_ENTITY = document_entities(_DOCUMENTS)

_FACET_ENTRIES = " UNION ALL ".join(
    f"""SELECT id AS entity_id, '{facet}' AS facet, {json_integer("entry", "id")} AS facet_id,
               {json_text("entry", facet)} AS label, entry
        FROM ({document_entries(_DOCUMENTS, facet_list_name(facet))})"""
    for facet in FACETS
)

FACET_DIMENSIONS = f"""
    SELECT DISTINCT facet, facet_id, label,
           CASE WHEN facet = 'field' THEN {json_text("entry", "image")} END AS image_url,
           CASE WHEN facet = 'skill' THEN {json_text("entry", "translation")} END AS translation,
           CASE WHEN facet = 'skill' THEN {json_text("entry", "description")} END AS description
    FROM ({_FACET_ENTRIES})"""

FACET_BRIDGES = f"SELECT entity_id, facet, facet_id FROM ({_FACET_ENTRIES})"

DIM_SKILL = f"""
    SELECT facet_id AS skill_id, label AS skill_name, translation, description
    FROM ({FACET_DIMENSIONS}) WHERE facet = 'skill'"""

BRIDGE_SKILL = f"SELECT entity_id, facet_id AS skill_id FROM ({FACET_BRIDGES}) WHERE facet = 'skill'"

FACT_EDGES = document_edges(_DOCUMENTS)

_PRIOR_EDGES = f"""
    SELECT {json_integer("entry", "id")} AS src_id, id AS dst_id, {json_text("entry", "name")} AS src_name
    FROM ({document_entries(_DOCUMENTS, "prior")})"""

UNRECIPROCATED_EDGES = f"""
    SELECT src_id, dst_id, dst_name FROM ({FACT_EDGES}) ANTI JOIN ({_PRIOR_EDGES}) USING (src_id, dst_id)"""

DECLARED_PRIOR_EDGES = f"""
    SELECT *, EXISTS (SELECT 1 FROM ({FACT_EDGES}) e WHERE e.src_id = p.src_id AND e.dst_id = p.dst_id) AS confirmed
    FROM ({_PRIOR_EDGES}) p"""

_TABLE_NAMES = [
    "dim_entity",
    *[f"{prefix}_{facet}" for prefix in ("dim", "bridge") for facet in FACETS],
    "fact_edges",
    "dq_edge_inconsistencies",
]

SILVER_TRANSFORM = f"""
    WITH gate AS (SELECT (SELECT count(*) FROM raw_entities) - (SELECT count(*) FROM {_DOCUMENTS}) AS unparsed),
    stored AS (
        SELECT 'dim_entity' AS stored_in, entity_id AS id FROM ({DIM_ENTITY})
        UNION ALL SELECT 'dim_' || facet, facet_id FROM ({FACET_DIMENSIONS})
        UNION ALL SELECT 'bridge_' || facet, entity_id FROM ({FACET_BRIDGES})
        UNION ALL SELECT 'fact_edges', src_id FROM ({FACT_EDGES})
        UNION ALL SELECT 'dq_edge_inconsistencies', src_id FROM ({UNRECIPROCATED_EDGES}))
    SELECT table_name, count(stored_in) AS row_count, count(DISTINCT id) AS id_count
    FROM (SELECT unnest({_TABLE_NAMES}) AS table_name) LEFT JOIN stored ON stored_in = table_name
    WHERE (SELECT unparsed FROM gate) = 0 GROUP BY table_name
    UNION ALL SELECT 'unparsed', unparsed, 0 FROM gate WHERE unparsed > 0"""
