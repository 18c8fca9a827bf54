"""DuckDB reference queries for the two exact similarity joins, using brute-force comparison of candidate pairs."""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
    reached(vec_id, from_id) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT other_id, from_id FROM reached JOIN links USING (vec_id) WHERE from_id < other_id)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(from_id) AS component_id, min(from_id) = vec_id AS kept
    FROM reached GROUP BY vec_id"""

DEDUPLICATED_LINES = r"""
    WITH lines AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY doc_id, place) AS number,
               list_distinct(regexp_extract_all(
                   translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+')) AS tokens
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
              FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
    postings AS MATERIALIZED (SELECT number, len(tokens) AS size, unnest(tokens) AS token FROM lines),
    matched AS (
        SELECT DISTINCT a.number FROM postings a JOIN postings b ON a.token = b.token AND b.number < a.number
        WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.number, b.number, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)),
    rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (matched.number IS NULL), '') AS rest,
               count(*) FILTER (len(tokens) > 0) AS n_lines, count(matched.number) AS n_removed
        FROM lines LEFT JOIN matched ON lines.number = matched.number GROUP BY doc_id)
    SELECT doc_id, CASE WHEN text IS NOT NULL THEN rest END AS text, n_lines, n_removed
    FROM documents JOIN rebuilt USING (doc_id)"""
