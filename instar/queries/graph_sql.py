"""DuckDB reference SQL for the graph queries. Chains are found by brute-force enumeration of all paths."""

from instar.queries.common_sql import (
    BRONZE_UNION_STAGED,
    all_chains,
    latest_documents,
    longest_path_per_root,
    document_chains,
    ranked_edges,
    ranks,
)

DEGREE_PROFILE = """
    WITH leaving AS (SELECT src_id AS entity_id, count(*) AS n, count(DISTINCT dst_id) AS ids FROM edges GROUP BY 1),
    arriving AS (
        SELECT dst_id AS entity_id, count(*) AS n, count(DISTINCT src_id) AS ids
        FROM edges WHERE dst_id IS NOT NULL GROUP BY 1)
    SELECT entity_id, coalesce(leaving.n, 0) AS out_edges, coalesce(leaving.ids, 0) AS out_targets,
           coalesce(arriving.n, 0) AS in_edges, coalesce(arriving.ids, 0) AS in_sources,
           rank() OVER (ORDER BY coalesce(leaving.n, 0) DESC) AS out_rank
    FROM leaving FULL JOIN arriving USING (entity_id)"""

MUTUAL_EDGES = """
    WITH pairs AS (SELECT src_id, dst_id, count(*) AS n FROM edges GROUP BY ALL)
    SELECT up.src_id AS low_id, up.dst_id AS high_id, up.n AS up_edges, down.n AS down_edges
    FROM pairs up JOIN pairs down ON down.src_id = up.dst_id AND down.dst_id = up.src_id
    WHERE up.src_id <= up.dst_id"""

STAGE_TRANSITION_MATRIX = f"""
    SELECT src_rank, dst_rank,
           CASE WHEN dst_rank > src_rank THEN 'forward' WHEN dst_rank = src_rank THEN 'sideways'
                ELSE 'backward' END AS movement,
           count(*) AS edge_count, count(DISTINCT (src_id, dst_id)) AS pair_count,
           count(DISTINCT dst_id) AS target_count
    FROM ({ranked_edges()}) GROUP BY src_rank, dst_rank"""

ENTITY_RANK = f"""
    SELECT entity_id, coalesce(stage_rank, 0) AS stage_rank FROM entities LEFT JOIN ({ranks()}) USING (entity_id)"""

ADVANCING_EDGES = f"SELECT * FROM ({ranked_edges()}) WHERE dst_rank > src_rank"

GRAPH_ROOTS = f"""
    WITH advancing AS ({ADVANCING_EDGES})
    SELECT src_id AS root_id, src_rank AS stage_rank, count(DISTINCT dst_id) AS successor_count
    FROM advancing WHERE src_id NOT IN (SELECT dst_id FROM advancing) GROUP BY src_id, src_rank"""

LONGEST_PATH_PER_NODE = f"""
    SELECT entity_id, coalesce(depth - 1, 0) AS hops, path[2] AS next_id
    FROM (SELECT DISTINCT unnest([src_id, dst_id]) AS entity_id FROM ({ADVANCING_EDGES}))
    LEFT JOIN ({longest_path_per_root(all_chains(roots_only=False))}) ON root_id = entity_id"""

LONGEST_CHAINS = longest_path_per_root(all_chains())


def with_endpoint_names(chains: str, entities: str) -> str:
    return f"""
        SELECT root_id, root.name AS root_name, leaf.name AS leaf_name, depth, path
        FROM ({chains}) JOIN {entities} root ON root.entity_id = root_id
        JOIN {entities} leaf ON leaf.entity_id = leaf_id"""


NAMED_CHAINS = with_endpoint_names(LONGEST_CHAINS, "entities")

TOP_CHAINS = f"""
    SELECT (row_number() OVER (ORDER BY depth DESC, root_id))::INT AS position, *,
           root_name || ' → ' || leaf_name || ' (' || depth || ' estágios)' AS caption
    FROM ({NAMED_CHAINS}) QUALIFY position <= 10"""

CHAIN_COUNTS_PER_ROOT = f"""
    SELECT root_id, count(*) AS chain_count, min(depth) AS min_depth, max(depth) AS max_depth
    FROM ({all_chains()}) WHERE complete GROUP BY root_id"""

CHAIN_RANK_SENSITIVITY = f"""
    SELECT root_id, usual.path, other.path AS alt_path, coalesce(usual.path = other.path, false) AS same_path
    FROM ({LONGEST_CHAINS}) usual
    FULL JOIN ({longest_path_per_root(all_chains(rank="alt_rank"))}) other USING (root_id)"""

CHAIN_CHANGES_AFTER_BATCHES = f"""
    WITH old_documents AS MATERIALIZED (
        {latest_documents(f"(SELECT * FROM {BRONZE_UNION_STAGED} WHERE batch_no IS NULL)")}),
    new_documents AS MATERIALIZED ({latest_documents(BRONZE_UNION_STAGED)})
    SELECT root_id,
           CASE WHEN earlier.path IS NULL THEN 'added' WHEN later.path IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           earlier.path AS old_path, later.path AS new_path
    FROM ({document_chains("old_documents")}) earlier
    FULL JOIN ({document_chains("new_documents")}) later USING (root_id)
    WHERE earlier.path IS DISTINCT FROM later.path"""


def _paths_from_roots(max_depth: int) -> str:
    return f"""
        WITH RECURSIVE walks AS (
            SELECT src_id AS root_id, dst_id AS leaf_id, [src_id, dst_id] AS path, [edge_pos] AS choices
            FROM edges
            WHERE dst_id IS NOT NULL AND src_id NOT IN (SELECT dst_id FROM edges WHERE dst_id IS NOT NULL)
            UNION ALL
            SELECT root_id, dst_id, path || [dst_id], choices || [edge_pos]
            FROM walks JOIN edges ON src_id = leaf_id
            WHERE len(path) < {max_depth} AND NOT list_contains(path, dst_id))
        SELECT *, len(path) AS depth FROM walks"""


BOUNDED_PATHS = (
    f"SELECT DISTINCT root_id, leaf_id, path, depth FROM ({_paths_from_roots(3)})"
)

BEST_PATH_PER_ROOT = longest_path_per_root(_paths_from_roots(4))

_VALID_EDGES = """
    SELECT DISTINCT src_id, dst_id FROM edges
    WHERE src_id IN (SELECT entity_id FROM entities) AND dst_id IN (SELECT entity_id FROM entities)"""

# Only an id lower than all its neighbors can be its component's minimum, so the traversal is seeded with those ids.
ENTITY_FAMILIES = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT src_id, dst_id FROM ({_VALID_EDGES}) UNION SELECT dst_id, src_id FROM ({_VALID_EDGES})),
    reached AS (
        SELECT entity_id AS start_id, entity_id FROM entities
        WHERE entity_id NOT IN (SELECT src_id FROM links WHERE dst_id < src_id)
        UNION
        SELECT start_id, dst_id FROM reached JOIN links ON src_id = entity_id WHERE dst_id > start_id)
    SELECT entity_id, min(start_id) AS family_id, count(*) OVER (PARTITION BY min(start_id)) AS family_size
    FROM reached GROUP BY entity_id"""
