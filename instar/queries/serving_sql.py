"""DuckDB SQL equivalents of the serving queries."""

from instar.queries.gold_sql import (
    ENTITY_SUMMARY,
    FACET_DISTRIBUTIONS,
    NEIGHBORS_WITH_LEVELS,
)
from instar.queries.graph_sql import NAMED_CHAINS
from instar.schemas import MENU_FACETS

_ARRAY_COLUMNS = ("levels", "types", "attributes", "fields")
_OUT_OF_INT_RANGE = "NOT BETWEEN -2147483648 AND 2147483647"


def _parse_array_sql(column: str) -> str:
    return (
        f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'ARRAY' "
        f"THEN json_extract_string({column}, '$[*]') END END"
    )


_PARSED_ARRAYS = ", ".join(
    f"{_parse_array_sql(f'sent.{column}')} AS {column}" for column in _ARRAY_COLUMNS
)
_INVALID_ARRAY_COUNT = " + ".join(
    f"(sent.{column} IS NOT NULL AND {_parse_array_sql(f'sent.{column}')} IS NULL)::INT"
    for column in _ARRAY_COLUMNS
)
_COERCED = f"SELECT * REPLACE ({_PARSED_ARRAYS}), {_INVALID_ARRAY_COUNT} AS bad_lists FROM export_rows sent"

COERCE_ARRAYS = f"SELECT export_no, entity_id, levels, types, attributes, fields, bad_lists FROM ({_COERCED})"

CONSTRAINT_CHECK = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY export_no, entity_id) AS sharing FROM ({_COERCED})),
    tested AS (
        SELECT export_no, entity_id,
               unnest(['null_key', 'repeated_key', 'null_name', 'bad_list', 'count_overflow']) AS rule,
               unnest([entity_id IS NULL, entity_id IS NOT NULL AND sharing > 1, name IS NULL, bad_lists > 0,
                       next_count {_OUT_OF_INT_RANGE}]) AS broken
        FROM counted)
    SELECT export_no, rule, count(*) FILTER (broken) AS violations, min(entity_id) FILTER (broken) AS first_entity_id
    FROM tested GROUP BY export_no, rule"""

STAGED_PUBLISH = f"""
    SELECT export_no, entity_id, name, flag, release_date, image_url, levels, types, attributes, fields,
           try_cast(next_count AS INT) AS next_count
    FROM ({_COERCED})
    WHERE export_no = (
        SELECT max(export_no)
        FROM (SELECT export_no FROM ({CONSTRAINT_CHECK}) GROUP BY export_no HAVING sum(violations) = 0))"""

VARIANT_COLUMN_ROLLOUT = f"""
    SELECT *, CASE WHEN flag THEN 'Flagged' ELSE 'Normal' END AS variant FROM ({ENTITY_SUMMARY})"""

_BAD_ROW_RULES = {
    "summary": (
        f"name IS NULL OR next_count {_OUT_OF_INT_RANGE}",
        f"({ENTITY_SUMMARY})",
    ),
    **{
        f"stats_by_{facet}": (
            f"label IS NULL OR entity_count {_OUT_OF_INT_RANGE}",
            f"({FACET_DISTRIBUTIONS}) WHERE facet = '{facet}'",
        )
        for facet in MENU_FACETS
    },
    "named_chains": (f"depth {_OUT_OF_INT_RANGE}", f"({NAMED_CHAINS})"),
    "neighbors": (
        "entity_id IS NULL OR related_name IS NULL",
        f"({NEIGHBORS_WITH_LEVELS})",
    ),
}

_CHECKS = " UNION ALL ".join(
    f"""SELECT {i} AS place, '{name}' AS table_name, count(*) AS gold_rows, count(*) FILTER ({predicate}) AS bad_rows
        FROM {source}"""
    for i, (name, (predicate, source)) in enumerate(_BAD_ROW_RULES.items())
)

SERVING_EXPORT = f"""
    SELECT table_name,
           CASE WHEN place > stop THEN 'skipped' WHEN place = stop THEN 'rejected' ELSE 'published' END AS outcome,
           gold_rows, bad_rows, CASE WHEN outcome = 'published' THEN gold_rows ELSE 0 END AS live_rows
    FROM (SELECT *, min(place) FILTER (bad_rows > 0) OVER () AS stop FROM ({_CHECKS}))"""
