"""Brute-force reference implementations of the corpus operators, processing one text or pair at a time."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa

BASE_SECRETS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(conn.sql(sql))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = split_lowercase_words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def is_similar(left: set, right: set, threshold: str = "0.8") -> bool:
    if min(len(left), len(right)) + 1 < float(threshold) * max(len(left), len(right)):
        return False
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(threshold) * (
        len(left) + len(right) - overlap
    )


def find_connected_components(ids, edges) -> dict:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_documents(
    docs: dict[int, str | None], shingle_size: int, threshold: str = "0.8"
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in docs.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if is_similar(shingle_sets[a], shingle_sets[b], threshold)
    ]
    components = find_connected_components(docs, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in docs
    ]


def without_similar_lines(
    docs: dict[int, str | None], threshold: str = "0.8"
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs.items()):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            tokens = frozenset(split_lowercase_words(line))
            if not any(
                is_similar(tokens, seen_tokens, threshold) for seen_tokens in seen
            ):
                retained_lines.append(line)
            seen.add(tokens)
        n_lines = sum(bool(words(line)) for line in lines)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                n_lines,
                len(lines) - len(retained_lines),
            )
        )
    return result


def find_similar_vector_pairs(
    rows: list[tuple], threshold: float
) -> list[tuple[int, int]]:
    valid_rows = [
        (vec_id, vector, label, math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return [
        (id_a, id_b)
        for (id_a, a, label_a, norm_a), (id_b, b, label_b, norm_b) in combinations(
            valid_rows, 2
        )
        if (label_a, len(a)) == (label_b, len(b))
        and math.sumprod(a, b) / (norm_a * norm_b) >= threshold
    ]


def cluster_vectors(rows: list[tuple], threshold: float) -> list[tuple]:
    edges = find_similar_vector_pairs(rows, threshold)
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], component, component == vec_id)
        for vec_id, component in components.items()
    ]


def find_base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASE_SECRETS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_repeated_positions(tokens: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def longest_repeat(tokens: list[str]) -> int:
    return next(
        size
        for size in range(len(tokens) + 1)
        if not find_repeated_positions(tokens, size + 1)
    )


def compute_base_quality(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions(tokens, 3))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )
