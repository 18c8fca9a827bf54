"""DuckDB SQL fragments shared by the reference queries."""

from instar.schemas import SUMMARY_FACETS, facet_list_name


def json_object(text: str) -> str:
    """Build SQL that casts `text` to JSON if it is a single valid object and yields null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_integer(value: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string({value}, '$.{path}') AS BIGINT) END"
    )


def json_text(value: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({value}, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string({value}, '$.{path}') END"
    )


def json_boolean(value: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({value}, '$.{path}') = 'BOOLEAN' "
        f"THEN json_extract_string({value}, '$.{path}') = 'true' END"
    )


def json_entries(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{path}') = 'ARRAY' THEN json_extract({value}, '$.{path}[*]') END"


def valid_documents(table: str) -> str:
    """Build SQL that selects rows whose `raw_json` is a valid document, adding the parsed `doc` and its `id`."""
    return f"""
        SELECT * FROM (
            SELECT *, {json_integer("doc", "id")} AS id
            FROM (SELECT *, {json_object("raw_json")} AS doc FROM {table}))
        WHERE id IS NOT NULL"""


def document_entries(documents: str, array_key: str) -> str:
    """Build SQL that explodes an array field of `valid_documents` into one (id, pos, entry) row per element."""
    return f"""
        SELECT id, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry
        FROM (SELECT id, {json_entries("doc", array_key)} AS entries FROM {documents})"""


def document_labels(documents: str, facets: tuple[str, ...]) -> str:
    """Build SQL for (entity_id, facet, label) rows, resolving each facet id to all its labels across the documents."""
    entries = " UNION ALL ".join(
        f"""SELECT id, '{facet}' AS facet, {json_integer("entry", "id")} AS facet_id,
                   {json_text("entry", facet)} AS label
            FROM ({document_entries(documents, facet_list_name(facet))})"""
        for facet in facets
    )
    return f"""
        WITH stated AS ({entries})
        SELECT own.id AS entity_id, facet, carried.label
        FROM stated own JOIN (SELECT DISTINCT facet, facet_id, label FROM stated) carried USING (facet, facet_id)"""


def document_edges(documents: str) -> str:
    return f"""
        SELECT id AS src_id, pos AS edge_pos, {json_integer("entry", "id")} AS dst_id,
               {json_text("entry", "name")} AS dst_name, {json_text("entry", "condition")} AS condition
        FROM ({document_entries(documents, "next")})"""


def document_entities(documents: str) -> str:
    return f"""
        SELECT id AS entity_id, {json_text("doc", "name")} AS name, {json_boolean("doc", "flag")} AS flag,
               {json_text("doc", "releaseDate")} AS release_date,
               {json_text("doc", "images[0].href")} AS image_url
        FROM {documents}"""


LABELS = "SELECT entity_id, facet, label FROM entity_facets JOIN facet_labels USING (facet, facet_id)"

BRONZE_UNION_STAGED = """(
    SELECT entity_id, raw_json, ingested_at, NULL::INT AS batch_no FROM raw_entities
    UNION ALL SELECT entity_id, raw_json, ingested_at, batch_no FROM staged_entities)"""

LATEST_FIRST = "batch_no DESC NULLS LAST, ingested_at DESC, raw_json DESC"


def latest_documents(table: str) -> str:
    return f"{valid_documents(table)} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1"


def label_sets(labels: str = LABELS) -> str:
    agg_exprs = ", ".join(
        f"coalesce(list_sort(list(DISTINCT label) FILTER (facet = '{facet}' AND label IS NOT NULL)), []) "
        f"AS {facet_list_name(facet)}"
        for facet in SUMMARY_FACETS
    )
    return f"SELECT entity_id, {agg_exprs} FROM ({labels}) WHERE facet IN {SUMMARY_FACETS} GROUP BY entity_id"


def labelled_entities(entities: str = "entities", labels: str = LABELS) -> str:
    label_cols = ", ".join(
        f"coalesce({facet_list_name(facet)}, []) AS {facet_list_name(facet)}"
        for facet in SUMMARY_FACETS
    )
    return f"""
        SELECT entity_id, name, flag, release_date, image_url, {label_cols}
        FROM {entities} LEFT JOIN ({label_sets(labels)}) USING (entity_id)"""


def summary(
    entities: str = "entities", labels: str = LABELS, edges: str = "edges"
) -> str:
    return f"""
        SELECT labelled.*, coalesce(next_count, 0) AS next_count
        FROM ({labelled_entities(entities, labels)}) labelled
        LEFT JOIN (SELECT src_id, count(DISTINCT dst_id) AS next_count FROM {edges} GROUP BY src_id)
            ON src_id = entity_id"""


def ranks(labels: str = LABELS, rank: str = "stage_rank") -> str:
    return f"""
        SELECT entity_id, greatest(max({rank}), 0) AS stage_rank
        FROM ({labels}) JOIN level_ranks ON label = level_name WHERE facet = 'level' GROUP BY entity_id"""


def ranked_edges(
    labels: str = LABELS, edges: str = "edges", rank: str = "stage_rank"
) -> str:
    return f"""
        WITH ranks AS ({ranks(labels, rank)})
        SELECT src_id, edge_pos, dst_id, coalesce(s.stage_rank, 0) AS src_rank, coalesce(d.stage_rank, 0) AS dst_rank
        FROM {edges} LEFT JOIN ranks s ON s.entity_id = src_id LEFT JOIN ranks d ON d.entity_id = dst_id
        WHERE dst_id IS NOT NULL"""


def all_chains(
    labels: str = LABELS,
    edges: str = "edges",
    rank: str = "stage_rank",
    roots_only: bool = True,
) -> str:
    """Build SQL that enumerates every rank-increasing path with its edge positions and whether it ends at a leaf."""
    start_condition = (
        "src_id NOT IN (SELECT dst_id FROM steps)" if roots_only else "true"
    )
    return f"""
        WITH RECURSIVE steps AS MATERIALIZED (
            SELECT src_id, dst_id, min(edge_pos) AS edge_pos FROM ({ranked_edges(labels, edges, rank)})
            WHERE dst_rank > src_rank GROUP BY ALL),
        walks AS (
            SELECT src_id AS root_id, dst_id AS leaf_id, [src_id, dst_id] AS path, [edge_pos, dst_id] AS choices
            FROM steps WHERE {start_condition}
            UNION ALL
            SELECT root_id, dst_id, path || [dst_id], choices || [edge_pos, dst_id]
            FROM walks JOIN steps ON src_id = leaf_id)
        SELECT *, len(path) AS depth, leaf_id NOT IN (SELECT src_id FROM steps) AS complete FROM walks"""


def longest_path_per_root(paths: str) -> str:
    return f"""
        SELECT root_id, leaf_id, path, depth FROM ({paths})
        QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY depth DESC, choices) = 1"""


def document_chains(documents: str) -> str:
    return longest_path_per_root(
        all_chains(
            document_labels(documents, ("level",)), f"({document_edges(documents)})"
        )
    )
