"""DuckDB SQL batch queries that compute the final results of the streaming jobs."""

from instar.queries.common_sql import (
    BRONZE_UNION_STAGED,
    LATEST_FIRST,
    latest_documents,
    document_edges,
    document_entities,
    document_entries,
    document_labels,
    json_integer,
    json_text,
    labelled_entities,
)
from instar.schemas import FACETS, MENU_FACETS, facet_list_name

STREAM_BRONZE_UPSERT = f"""
    SELECT *, count(batch_no) OVER (PARTITION BY entity_id) AS deliveries FROM {BRONZE_UNION_STAGED}
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY {LATEST_FIRST}) = 1"""

_LATEST_DOCUMENTS_CTE = (
    f"WITH winners AS MATERIALIZED ({latest_documents(BRONZE_UNION_STAGED)})"
)

_BRIDGE_ROWS = " UNION ALL ".join(
    f"SELECT id, '{facet}', {json_integer('entry', 'id')}, NULL FROM ({document_entries('winners', facet_list_name(facet))})"
    for facet in FACETS
)

INCREMENTAL_SILVER_REFRESH = f"""{_LATEST_DOCUMENTS_CTE}
    SELECT id AS entity_id, 'entity' AS kind, NULL::BIGINT AS ref_id, {json_text("doc", "name")} AS name FROM winners
    UNION ALL {_BRIDGE_ROWS}
    UNION ALL SELECT src_id, 'next', dst_id, dst_name FROM ({document_edges("winners")})"""

INCREMENTAL_GOLD_REFRESH = f"""{_LATEST_DOCUMENTS_CTE},
    links AS MATERIALIZED ({document_edges("winners")}),
    related AS ({labelled_entities(f"({document_entities('winners')})", document_labels("winners", ("level",)))}),
    ends AS (
        SELECT src_id AS own_id, 'next' AS direction, dst_id AS related_id, condition FROM links
        UNION ALL SELECT dst_id, 'prior', src_id, condition FROM links)
    SELECT own_id AS entity_id, direction, related_id, name AS related_name, image_url AS related_image_url, condition,
           levels AS related_levels
    FROM ends JOIN related ON related.entity_id = related_id"""

STREAM_FACET_DISTRIBUTIONS = f"""{_LATEST_DOCUMENTS_CTE}
    SELECT facet, label, count(DISTINCT entity_id) AS entity_count
    FROM ({document_labels("winners", MENU_FACETS)}) GROUP BY facet, label"""

STREAM_FETCH_HEALTH = """
    SELECT to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS hour_start, count(*) AS responses,
           count(*) FILTER (attempt > 1) AS retries,
           count(*) FILTER (status IS NULL OR status IN (429, 500, 502, 503, 504)) AS transient_errors,
           count(*) FILTER (status >= 400 AND status NOT IN (429, 500, 502, 503, 504)) AS final_errors,
           (transient_errors + final_errors) * 20 > responses AS alert
    FROM (SELECT DISTINCT run_id, entity_id, attempt, status, fetched_at FROM detail_responses) GROUP BY 1"""
