"""DuckDB reference SQL for the gold queries."""

from instar.queries.common_sql import LABELS, label_sets, labelled_entities, summary
from instar.queries.graph_sql import LONGEST_CHAINS, NAMED_CHAINS
from instar.schemas import MENU_FACETS, SUMMARY_FACETS, facet_list_name

RESOLVE_FACET_LABELS = LABELS

FACET_LABEL_SETS = label_sets()

DISTINCT_SUCCESSOR_COUNT = "SELECT src_id AS entity_id, count(DISTINCT dst_id) AS next_count FROM edges GROUP BY 1"

ENTITY_SUMMARY = summary()

# The neighbor table with each edge's list position, used as a tiebreaker for duplicate pairs.
NEIGHBORS_WITH_POSITION = f"""
    WITH related AS ({labelled_entities()})
    SELECT src_id AS entity_id, 'next' AS direction, dst_id AS related_id, name AS related_name,
           image_url AS related_image_url, condition, levels AS related_levels, edge_pos
    FROM edges JOIN related ON related.entity_id = dst_id
    UNION ALL
    SELECT dst_id, 'prior', src_id, name, image_url, condition, levels, edge_pos
    FROM edges JOIN related ON related.entity_id = src_id"""

NEIGHBORS_WITH_LEVELS = f"SELECT * EXCLUDE (edge_pos) FROM ({NEIGHBORS_WITH_POSITION})"

FACET_DISTRIBUTIONS = f"""
    SELECT facet, label, count(DISTINCT entity_id) AS entity_count,
           row_number() OVER (PARTITION BY facet ORDER BY entity_count DESC, label NULLS LAST) AS position
    FROM ({LABELS}) WHERE facet IN {MENU_FACETS} GROUP BY facet, label"""

STATS_BY_SKILL = """
    SELECT skill_name, count(DISTINCT entity_id) AS entity_count
    FROM entity_facets JOIN skills ON skill_id = facet_id WHERE facet = 'skill' GROUP BY skill_name"""

FLAGGED_BY_TYPE = f"""
    SELECT label AS type_name, count(*) AS total
    FROM ({LABELS}) JOIN entities USING (entity_id) WHERE flag AND facet = 'type' GROUP BY label"""

TOP_LEVEL_COMBINATIONS = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, levels))::INT AS position, levels, count(*) AS entity_count
    FROM ({labelled_entities()}) GROUP BY levels QUALIFY position <= 5"""

MISSING_FACET_COUNT = " UNION ALL ".join(
    f"""SELECT '{facet}' AS facet, count(*) AS entity_count,
               count(*) FILTER (len({facet_list_name(facet)}) = 0) AS missing_count,
               missing_count / greatest(entity_count, 1) AS missing_share
        FROM ({labelled_entities()})""" for facet in SUMMARY_FACETS
)

FACET_LABEL_CONFLICTS = """
    SELECT facet, facet_id, count(*) AS row_count,
           coalesce(list_sort(list(DISTINCT label) FILTER (label IS NOT NULL)), []) AS labels,
           (SELECT count(DISTINCT entity_id) FROM entity_facets used
            WHERE used.facet = dimension.facet AND used.facet_id = dimension.facet_id) AS entity_count
    FROM (SELECT facet, facet_id, label FROM facet_labels
          UNION ALL SELECT 'skill', skill_id, skill_name FROM skills) dimension
    WHERE facet_id IS NOT NULL GROUP BY facet, facet_id HAVING count(*) > 1"""

EDGE_REFERENCE_AUDIT = """
    SELECT src_id, edge_pos, dst_id, dst_name,
           CASE WHEN dst_id IS NULL THEN 'null_target'
                WHEN entity_id IS NULL THEN 'unknown_target'
                WHEN src_id NOT IN (SELECT entity_id FROM entities) THEN 'unknown_source'
                WHEN dst_name IS DISTINCT FROM name THEN 'name_mismatch' END AS problem,
           name AS current_name
    FROM edges LEFT JOIN entities ON entity_id = dst_id WHERE problem IS NOT NULL"""

_CONTROL_TOTALS = {
    "summary": ("next_count", f"({ENTITY_SUMMARY})"),
    "neighbors": ("(direction = 'next')::INT", f"({NEIGHBORS_WITH_LEVELS})"),
    **{
        f"stats_by_{facet}": (
            "entity_count",
            f"({FACET_DISTRIBUTIONS}) WHERE facet = '{facet}'",
        )
        for facet in MENU_FACETS
    },
    "chains": ("depth", f"({LONGEST_CHAINS})"),
    "named_chains": ("depth", f"({NAMED_CHAINS})"),
}

GOLD_AGGREGATE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({expr}), 0)::BIGINT AS total FROM {source}"
    for name, (expr, source) in _CONTROL_TOTALS.items()
)
