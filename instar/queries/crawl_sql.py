"""DuckDB reference SQL for the crawl queries."""

from instar.queries.common_sql import json_entries, json_integer, json_object, json_text

_REQUIRED_KEYS = "['attributes', 'fields', 'id', 'levels', 'name', 'types']"

_LISTING_SCAN_CTE = f"""
    WITH RECURSIVE pages AS (
        SELECT run_id, page_no, {json_entries("page", "content")} AS entries,
               CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
                    WHEN page IS NULL THEN 'not_json'
                    WHEN coalesce(len(entries), 0) = 0 THEN 'empty'
                    WHEN page_no + 1 >= coalesce({json_integer("page", "pageable.totalPages")}, 1) THEN 'last'
                    ELSE 'more' END AS state
        FROM (SELECT DISTINCT run_id, page_no, status, {json_object("body")} AS page FROM listing_pages)),
    visited AS (
        SELECT DISTINCT run_id, 0 AS page_no FROM pages
        UNION ALL
        SELECT run_id, page_no + 1 FROM visited JOIN pages USING (run_id, page_no) WHERE state = 'more'),
    ends AS (
        SELECT run_id, max(page_no)::BIGINT AS end_page, arg_max(coalesce(state, 'absent'), page_no) AS ending,
               ending NOT IN ('empty', 'last') AS aborted
        FROM visited LEFT JOIN pages USING (run_id, page_no) GROUP BY run_id)"""

LISTING_RUN_ENDS = f"{_LISTING_SCAN_CTE} SELECT * FROM ends"

PAGED_LISTING_SCAN = f"""{_LISTING_SCAN_CTE}
    SELECT run_id, page_no, entry_pos, {json_integer("entry", "id")} AS entity_id,
           {json_text("entry", "name")} AS name, {json_text("entry", "href")} AS href
    FROM (
        SELECT run_id, page_no, (generate_subscripts(entries, 1) - 1)::INT AS entry_pos, unnest(entries) AS entry
        FROM visited JOIN pages USING (run_id, page_no) JOIN ends USING (run_id) WHERE NOT aborted)"""

DETAIL_FETCH_OUTCOMES = f"""
    WITH deciding AS (
        SELECT run_id, entity_id, attempt, status, {json_object("body")} AS doc FROM detail_responses
        WHERE attempt BETWEEN 1 AND 6 AND status NOT IN (429, 500, 502, 503, 504)
        QUALIFY row_number() OVER (PARTITION BY run_id, entity_id ORDER BY attempt) = 1)
    SELECT run_id, entity_id,
           CASE WHEN attempt IS NULL THEN 'exhausted'
                WHEN status >= 400 THEN 'http_error'
                WHEN doc IS NULL THEN 'not_json'
                WHEN NOT list_has_all(json_keys(doc), {_REQUIRED_KEYS}) THEN 'missing_keys'
                WHEN {json_integer("doc", "id")} IS NULL THEN 'bad_id'
                ELSE 'ok' END AS outcome,
           attempt, status, CASE WHEN outcome = 'ok' THEN {json_integer("doc", "id")} END AS document_id
    FROM (SELECT DISTINCT run_id, entity_id FROM detail_responses) LEFT JOIN deciding USING (run_id, entity_id)"""

REQUIRED_KEYS_CHECK = f"""
    SELECT * FROM (
        SELECT DISTINCT run_id, entity_id, attempt, doc IS NOT NULL AS is_object,
               list_filter({_REQUIRED_KEYS}, lambda wanted: NOT list_contains(coalesce(json_keys(doc), []), wanted))
                   AS missing_keys
        FROM (SELECT *, {json_object("body")} AS doc FROM detail_responses WHERE status < 400))
    WHERE len(missing_keys) > 0"""

INGEST_FAILURE_GATE = f"""
    WITH counts AS (
        SELECT run_id, count(*) AS entries, count(*) FILTER (outcome IS DISTINCT FROM 'ok') AS failures
        FROM ({PAGED_LISTING_SCAN}) LEFT JOIN ({DETAIL_FETCH_OUTCOMES}) USING (run_id, entity_id) GROUP BY run_id)
    SELECT run_id, coalesce(entries, 0) AS listed, coalesce(failures, 0) AS failed,
           coalesce(failures / entries, 0) AS failure_ratio,
           CASE WHEN aborted THEN 'aborted' WHEN listed = 0 THEN 'empty'
                WHEN failed * 20 > listed THEN 'too_many_failures' ELSE 'passed' END AS verdict
    FROM ({LISTING_RUN_ENDS}) LEFT JOIN counts USING (run_id)"""

BRONZE_ENVELOPE = f"""
    SELECT document_id AS entity_id, body AS raw_json, fetched_at AS ingested_at, run_id AS batch_no
    FROM detail_responses
    JOIN ({DETAIL_FETCH_OUTCOMES}) USING (run_id, entity_id, attempt)
    SEMI JOIN ({PAGED_LISTING_SCAN}) USING (run_id, entity_id)
    WHERE outcome = 'ok'"""


def bronze_after_runs(condition: str) -> str:
    """Return SQL for the bronze table after upserting the runs whose id (`batch_no`) satisfies `condition`."""
    return f"""
        SELECT entity_id, raw_json, ingested_at
        FROM (SELECT entity_id, raw_json, ingested_at, NULL::BIGINT AS batch_no FROM raw_entities
              UNION ALL SELECT * FROM ({BRONZE_ENVELOPE}) WHERE {condition})
        QUALIFY row_number() OVER (
            PARTITION BY entity_id ORDER BY batch_no DESC NULLS LAST, ingested_at DESC, raw_json DESC) = 1"""


INGEST_TO_BRONZE = bronze_after_runs("true")

LISTING_BRONZE_RECONCILIATION = f"""
    WITH listed AS (SELECT * FROM ({PAGED_LISTING_SCAN}) WHERE entity_id IS NOT NULL)
    SELECT entity_id, 'not_listed' AS problem, NULL::BIGINT AS last_run_id, ingested_at
    FROM raw_entities ANTI JOIN listed USING (entity_id)
    UNION ALL
    SELECT entity_id, 'not_loaded', max(run_id), NULL
    FROM listed ANTI JOIN raw_entities USING (entity_id) GROUP BY entity_id"""
