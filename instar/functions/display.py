"""User-facing labels and captions for the catalog."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    when,
)

# Display strings for the catalog UI, which is in Portuguese.
NO_FILTER_LABEL = "Todos"
EMPTY_LABELS_PLACEHOLDER = "—"
UNKNOWN_LEVEL_LABEL = "nível desconhecido"
UNKNOWN_STAGE_LABEL = "?"
STAGES_LABEL = "estágios"
LIST_SEPARATOR = ", "


def format_labels(
    labels_col: str, placeholder: str = EMPTY_LABELS_PLACEHOLDER
) -> Column:
    """Join an array of labels into a string, using the placeholder if the result is null or empty."""
    return coalesce(
        nullif(array_join(labels_col, LIST_SEPARATOR), lit("")), lit(placeholder)
    )


def format_entity_caption(name_col: str, levels_col: str) -> Column:
    """Format an entity's name followed by its levels. Return null if the name is null."""
    return concat(name_col, lit(" — "), format_labels(levels_col, UNKNOWN_LEVEL_LABEL))


def format_chain_caption(
    root_name_col: str, leaf_name_col: str, depth_col: str
) -> Column:
    """Format a chain's root name, leaf name and stage count. Return null if either name is null."""
    stages_suffix = format_string(f" (%d {STAGES_LABEL})", depth_col)
    return concat(root_name_col, lit(" → "), leaf_name_col, stages_suffix)


def format_variant_label(flag_col: str) -> Column:
    """Return 'Flagged' if the flag is true, or 'Normal' if it is false or null."""
    return when(col(flag_col), "Flagged").otherwise("Normal")
