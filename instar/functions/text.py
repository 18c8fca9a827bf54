"""Substring search where `_` matches any single character and all other characters are literal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    like,
    lit,
    regexp_replace,
    when,
)

WILDCARD = "_"

# Byte lengths of the n-grams (anchors) used to find candidate matches between texts and search terms.
ANCHOR_WIDTHS = (0, 1, 3)


def contains_term(text: Column, term: Column) -> Column:
    """Return whether the text contains the term. Case-sensitive; lowercase both inputs to ignore case."""
    like_pattern = concat(lit("%"), regexp_replace(term, r"[%\\]", r"\\$0"), lit("%"))
    return when(term.contains(WILDCARD), like(text, like_pattern)).otherwise(
        contains(text, term)
    )


def text_anchors(text_col: str) -> Column:
    """Return the distinct byte n-grams of a binary column that a term's anchor can match."""
    ngram_exprs = [
        f"transform(sequence(1, greatest(length(`{text_col}`) - {width - 1}, 1)), at -> substring(`{text_col}`, at, {width}))"
        for width in ANCHOR_WIDTHS
        if width
    ]
    # Cast to string because Spark deduplicates strings by hash but compares binary values pairwise.
    return expr(
        f"array_distinct(CAST(concat(array(X''), {', '.join(ngram_exprs)}) AS array<string>))"
    )


def term_anchor(term_col: str) -> Column:
    """Return a short byte prefix of the term's longest literal segment, which every matching text must contain."""
    literals_sql = f"transform(split(`{term_col}`, '{WILDCARD}'), part -> struct(octet_length(part) AS bytes, part))"
    width_sql = f"array_max(filter(array{ANCHOR_WIDTHS}, width -> width <= array_max({literals_sql}).bytes))"
    return expr(
        f"string(substring(binary(array_max({literals_sql}).part), 1, {width_sql}))"
    )
