"""DuckDB reference SQL for the explore queries. Every request is checked against every entity by brute force."""

from instar.queries.common_sql import LABELS, labelled_entities, summary
from instar.queries.gold_sql import NEIGHBORS_WITH_POSITION
from instar.schemas import MENU_FACETS

_NAME_MATCHES = r"""
    lower(name) LIKE '%' || replace(replace(lower(name_term), '\', '\\'), '%', '\%') || '%' ESCAPE '\'"""

_LIST_REQUESTS = """
    SELECT *, page_limit BETWEEN 1 AND 100 AND page_offset >= 0 AS valid
    FROM (SELECT DISTINCT * REPLACE (coalesce(page_limit, 20) AS page_limit, coalesce(page_offset, 0) AS page_offset)
          FROM api_requests WHERE route = 'list')"""

_MATCHES = f"""
    SELECT request_id, page_limit, entity.entity_id,
           row_number() OVER (PARTITION BY request_id ORDER BY entity.entity_id) - page_offset AS position,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM ({_LIST_REQUESTS}) request JOIN ({labelled_entities()}) entity
      ON (coalesce(level_name, '') = '' OR list_contains(levels, level_name))
     AND (coalesce(type_name, '') = '' OR list_contains(types, type_name))
     AND (coalesce(attribute_name, '') = '' OR list_contains(attributes, attribute_name))
     AND (request.flag IS NULL OR request.flag = entity.flag)
     AND (coalesce(name_term, '') = '' OR {_NAME_MATCHES})
    WHERE valid"""

_PAGES = f"""
    SELECT request_id, position::INT AS position, entity_id, total
    FROM ({_MATCHES}) WHERE position BETWEEN 1 AND page_limit"""

FACETED_SEARCH = f"SELECT request_id, position, entity.* FROM ({_PAGES}) JOIN ({summary()}) entity USING (entity_id)"

SEARCH_TOTAL = f"""
    SELECT request_id, valid, page_limit, page_offset, CASE WHEN valid THEN coalesce(total, 0) END AS total
    FROM ({_LIST_REQUESTS}) LEFT JOIN (SELECT DISTINCT request_id, total FROM ({_MATCHES})) USING (request_id)"""

SEARCH_BY_NAME = f"""
    SELECT name_term, count(entity_id) AS match_count,
           coalesce(list_sort(list(entity_id) FILTER (entity_id IS NOT NULL))[:20], []) AS first_ids
    FROM (SELECT DISTINCT name_term FROM api_requests WHERE name_term != '')
    LEFT JOIN entities ON {_NAME_MATCHES} GROUP BY name_term"""

FILTER_BY_FLAG = (
    "SELECT entity_id, name, flag, release_date, image_url FROM entities WHERE flag"
)

ENTITY_LOOKUP = f"""
    SELECT request_id, entity.entity_id IS NOT NULL AS found, request.entity_id, entity.* EXCLUDE (entity_id)
    FROM (SELECT DISTINCT request_id, entity_id FROM api_requests WHERE route = 'detail') request
    LEFT JOIN ({summary()}) entity ON entity.entity_id = request.entity_id"""

ENTITY_NEIGHBORS = f"""
    SELECT entity_id,
           row_number() OVER (
               PARTITION BY entity_id ORDER BY direction, related_name NULLS LAST, related_id, edge_pos) AS position,
           * EXCLUDE (entity_id, edge_pos)
    FROM ({NEIGHBORS_WITH_POSITION}) WHERE entity_id IN (SELECT entity_id FROM api_requests WHERE route = 'neighbors')"""

PAGINATE_CATALOG = """
    SELECT page_no, (page_no - 1) * 20 AS page_offset, list(entity_id ORDER BY entity_id) AS entity_ids, total
    FROM (SELECT entity_id, (row_number() OVER (ORDER BY entity_id) + 19) // 20 AS page_no, count(*) OVER () AS total
          FROM entities)
    GROUP BY page_no, total"""

FACET_OPTIONS = f"""
    SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY count(DISTINCT entity_id) DESC, label) AS position,
           label
    FROM ({LABELS}) WHERE facet IN {MENU_FACETS} AND label IS NOT NULL GROUP BY facet, label
    UNION ALL SELECT unnest({list(MENU_FACETS)}), 0, 'Todos'"""

FILTER_COMBINATION_TOTALS = f"""
    WITH choices AS (
        SELECT DISTINCT * FROM ({LABELS}) SEMI JOIN entities USING (entity_id) WHERE label IS NOT NULL
        UNION ALL SELECT entity_id, unnest({list(MENU_FACETS)}), NULL FROM entities)
    SELECT l.label AS level_name, t.label AS type_name, a.label AS attribute_name, count(*) AS total
    FROM choices l JOIN choices t USING (entity_id) JOIN choices a USING (entity_id)
    WHERE l.facet = 'level' AND t.facet = 'type' AND a.facet = 'attribute' GROUP BY ALL"""

DISPLAY_STAGE = f"""
    SELECT entity_id, coalesce(label, '?') AS stage, coalesce(level_ranks.stage_rank, 99) AS stage_rank
    FROM entities LEFT JOIN (SELECT * FROM ({LABELS}) WHERE facet = 'level') USING (entity_id)
    LEFT JOIN level_ranks ON level_name = label
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY level_ranks.stage_rank NULLS LAST, label NULLS LAST) = 1"""

DISPLAY_LABELS = f"""
    SELECT entity_id,
           name || ' — ' || coalesce(nullif(array_to_string(levels, ', '), ''), 'nível desconhecido') AS caption,
           coalesce(nullif(array_to_string(levels, ', '), ''), '—') AS level_text,
           coalesce(nullif(array_to_string(types, ', '), ''), '—') AS type_text,
           coalesce(nullif(array_to_string(attributes, ', '), ''), '—') AS attribute_text
    FROM ({labelled_entities()})"""

SUCCESSOR_LIST = """
    SELECT src_id AS entity_id, count(*) AS successor_count,
           coalesce(string_agg(name, ', ' ORDER BY name), '') AS successor_names
    FROM edges JOIN entities ON entities.entity_id = dst_id
    WHERE src_id IN (SELECT entity_id FROM entities) GROUP BY src_id"""

_LATER_SUCCESSORS = f"""
    WITH shown_at AS ({DISPLAY_STAGE})
    SELECT src_id AS entity_id, target.stage, target.stage_rank, dst_id AS related_id, name AS related_name,
           image_url AS related_image_url,
           (row_number() OVER (PARTITION BY src_id, target.stage ORDER BY name NULLS LAST, dst_id))::INT AS slot
    FROM edges JOIN shown_at origin ON origin.entity_id = src_id JOIN shown_at target ON target.entity_id = dst_id
    JOIN entities ON entities.entity_id = dst_id
    WHERE target.stage_rank > origin.stage_rank"""

FORWARD_STAGE_TREE = f"""
    SELECT entity_id, stage, stage_rank,
           (row_number() OVER (PARTITION BY entity_id ORDER BY stage_rank, stage))::INT AS stage_order,
           list(related_id ORDER BY slot) AS successor_ids
    FROM ({_LATER_SUCCESSORS}) GROUP BY entity_id, stage, stage_rank"""

TOP_N_PER_STAGE = f"""
    SELECT entity_id, stage, slot, related_id, related_name, related_image_url
    FROM ({_LATER_SUCCESSORS}) WHERE slot <= 8"""

HIDDEN_SUCCESSOR_COUNT = f"""
    SELECT entity_id, count(*) FILTER (slot <= 8) AS shown_count, count(*) FILTER (slot > 8) AS hidden_count
    FROM entities LEFT JOIN ({_LATER_SUCCESSORS}) USING (entity_id) GROUP BY entity_id"""

EXPLORE_PAGE_TREES = f"""
    WITH trees AS (
        SELECT entity_id, list(stage ORDER BY stage_order) AS stages,
               flatten(list(successor_ids[:8] ORDER BY stage_order)) AS ids
        FROM ({FORWARD_STAGE_TREE}) GROUP BY entity_id)
    SELECT request_id, position, entity_id, total, stage, coalesce(stages, []) AS tree_stages,
           coalesce(ids, []) AS shown_ids, hidden_count
    FROM ({_PAGES}) JOIN ({DISPLAY_STAGE}) USING (entity_id) JOIN ({HIDDEN_SUCCESSOR_COUNT}) USING (entity_id)
    LEFT JOIN trees USING (entity_id)"""
