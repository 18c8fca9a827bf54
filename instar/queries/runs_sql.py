"""DuckDB SQL equivalents of the scheduled pipeline queries."""

from instar.queries.common_sql import (
    document_chains,
    document_edges,
    document_entities,
    document_labels,
    summary,
    valid_documents,
)
from instar.queries.crawl_sql import INGEST_FAILURE_GATE, bronze_after_runs
from instar.queries.graph_sql import with_endpoint_names
from instar.queries.silver_sql import UNRECIPROCATED_EDGES
from instar.schemas import MENU_FACETS, SUMMARY_FACETS

TRANSFORM_WITH_REPAIR = f"""
    WITH parsed AS MATERIALIZED ({valid_documents("raw_entities")}), named AS ({document_entities("parsed")})
    {with_endpoint_names(document_chains("parsed"), "named")}
    WHERE (SELECT count(*) FROM parsed) = (SELECT count(*) FROM raw_entities)"""

_LAST_PASSED_RUN = (
    f"(SELECT max(run_id) FROM ({INGEST_FAILURE_GATE}) WHERE verdict = 'passed')"
)

DAILY_REFRESH = f"""
    WITH loaded AS MATERIALIZED ({bronze_after_runs(f"batch_no <= {_LAST_PASSED_RUN}")}),
    parsed AS MATERIALIZED ({valid_documents("loaded")}),
    named AS ({document_entities("parsed")})
    SELECT * REPLACE (next_count::INT AS next_count)
    FROM ({summary("named", document_labels("parsed", SUMMARY_FACETS), f"({document_edges('parsed')})")})
    WHERE {_LAST_PASSED_RUN} IS NOT NULL
      AND (SELECT count(DISTINCT entity_id) FROM named WHERE name IS NOT NULL) = (SELECT count(*) FROM loaded)"""

_DISTRIBUTIONS = f"""
    SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY count(DISTINCT entity_id) DESC, label NULLS LAST),
           label, count(DISTINCT entity_id), NULL, NULL, NULL, NULL
    FROM ({document_labels("parsed", MENU_FACETS)}) GROUP BY facet, label"""

DASHBOARD_STATISTICS = f"""
    WITH loaded AS MATERIALIZED ({bronze_after_runs(f"batch_no <= {_LAST_PASSED_RUN}")}),
    parsed AS MATERIALIZED ({valid_documents("loaded")}),
    named AS ({document_entities("parsed")}),
    deepest AS (
        SELECT 'chains' AS report,
               row_number() OVER (ORDER BY depth DESC, root_id, root_name NULLS LAST, leaf_name NULLS LAST) AS position,
               NULL::VARCHAR AS label, NULL::BIGINT AS entity_count, root_name, leaf_name, depth, path
        FROM ({with_endpoint_names(document_chains("parsed"), "named")}) QUALIFY position <= 10)
    SELECT * FROM (SELECT * FROM deepest UNION ALL ({_DISTRIBUTIONS}))
    WHERE {_LAST_PASSED_RUN} IS NOT NULL AND (SELECT count(*) FROM parsed) = (SELECT count(*) FROM loaded)"""

LAKE_AUDIT = f"""
    WITH parsed AS MATERIALIZED ({valid_documents("raw_entities")}),
    links AS MATERIALIZED ({document_edges("parsed")}),
    doubted AS MATERIALIZED ({UNRECIPROCATED_EDGES}),
    on_chains AS MATERIALIZED (SELECT unnest(path) AS id FROM ({document_chains("parsed")})),
    levelled AS MATERIALIZED (SELECT entity_id FROM ({document_labels("parsed", ("level",))}) WHERE label IS NOT NULL),
    ids AS (SELECT id AS traced FROM parsed UNION SELECT dst_id FROM links WHERE dst_id IS NOT NULL)
    SELECT traced AS entity_id,
           (SELECT count(*) FROM parsed WHERE id = traced) AS documents,
           (SELECT count(*) FROM links WHERE src_id = traced) AS out_edges,
           (SELECT count(*) FROM links WHERE dst_id = traced) AS in_edges,
           (SELECT count(*) FROM doubted WHERE src_id = traced) AS unconfirmed_edges,
           (SELECT count(*) FROM links JOIN parsed ON id = dst_id WHERE src_id = traced) AS next_rows,
           (SELECT count(*) FROM links JOIN parsed ON id = src_id WHERE dst_id = traced) AS prior_rows,
           (SELECT count(*) FROM on_chains WHERE id = traced) AS chain_count,
           CASE WHEN traced IN (SELECT id FROM parsed) THEN traced NOT IN (FROM levelled) END AS missing_level
    FROM ids WHERE (SELECT count(*) FROM parsed) = (SELECT count(*) FROM raw_entities)"""
