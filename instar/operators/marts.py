"""Denormalized views for the serving layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr

from instar.functions.display import (
    LIST_SEPARATOR,
    format_entity_caption,
    format_labels,
    format_variant_label,
)
from instar.operators.facets import with_label_sets
from instar.operators.ordering import collect_sorted_lists
from instar.operators.skew import detect_hot_keys, join_lookup, join_many, salted_join
from instar.schemas import MENU_FACETS, facet_list_name

NEIGHBOR_COLUMNS = (
    "entity_id",
    "direction",
    "related_id",
    "related_name",
    "related_image_url",
    "condition",
    "related_levels",
)


def count_successors(edges: DataFrame) -> DataFrame:
    """Count distinct targets per source, including targets that are not known entities."""
    return edges.groupBy(col("src_id").alias("entity_id")).agg(
        expr("count(DISTINCT dst_id) AS next_count")
    )


def with_successor_counts(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `next_count`, which is 0 for an entity without outgoing edges."""
    return entities.join(count_successors(edges), "entity_id", "left").fillna(
        {"next_count": 0}
    )


def build_entity_summary(
    entities: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each entity with its four label sets and its successor count.

    Labels and edges are aggregated to one row per entity before the join, so the cost is the sum of an
    entity's array lengths rather than their product.
    """
    return with_successor_counts(with_label_sets(entities, labels), edges)


def build_document_summary(
    entities: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Apply `build_entity_summary` to entities parsed from documents, where ids may be heavily duplicated."""
    hot_keys = detect_hot_keys(entities, ["entity_id"])
    if not hot_keys:
        return build_entity_summary(entities, labels, edges)
    summary_by_id = build_entity_summary(
        entities.select("entity_id").distinct(), labels, edges
    )
    return salted_join(entities, summary_by_id, ["entity_id"], "inner", hot_keys)


def with_variant(summary: DataFrame) -> DataFrame:
    """Add `variant`, the display label for `flag`."""
    return summary.withColumn("variant", format_variant_label("flag"))


def format_display_labels(summary: DataFrame) -> DataFrame:
    """Return each entity's caption and one formatted label string per menu facet."""
    label_cols = [
        format_labels(facet_list_name(facet)).alias(f"{facet}_text")
        for facet in MENU_FACETS
    ]
    return summary.select(
        "entity_id",
        format_entity_caption("name", "levels").alias("caption"),
        *label_cols,
    )


def expand_edge_directions(edges: DataFrame) -> DataFrame:
    """Emit two rows per edge: one keyed by its source ('next') and one by its target ('prior')."""
    other_cols = [
        column for column in edges.columns if column not in ("src_id", "dst_id")
    ]
    return edges.selectExpr(
        "*", "explode(array('next', 'prior')) AS direction"
    ).selectExpr(
        "IF(direction = 'next', src_id, dst_id) AS entity_id",
        "direction",
        "IF(direction = 'next', dst_id, src_id) AS related_id",
        *other_cols,
    )


def join_related_entities(
    expanded_edges: DataFrame,
    summary: DataFrame,
    shared_ids: bool = False,
    broadcast: bool = True,
) -> DataFrame:
    """Inner join `expand_edge_directions` rows to their related entity, adding its name, image and levels.

    Set `shared_ids` for a document summary, where ids may be heavily duplicated.
    """
    related = summary.selectExpr(
        "entity_id AS related_id",
        "name AS related_name",
        "image_url AS related_image_url",
        "levels AS related_levels",
    )
    return (join_many if shared_ids else join_lookup)(
        expanded_edges, related, ["related_id"], broadcast=broadcast
    )


def neighbors(
    edges: DataFrame,
    summary: DataFrame,
    shared_ids: bool = False,
    broadcast: bool = True,
) -> DataFrame:
    """Build the bidirectional neighbor table with a single edge scan and a single join."""
    expanded_edges = expand_edge_directions(
        edges.select("src_id", "dst_id", "edge_pos", "condition")
    )
    return join_related_entities(expanded_edges, summary, shared_ids, broadcast).select(
        *NEIGHBOR_COLUMNS
    )


def filter_valid_edges(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Keep edges whose source and target both exist in `entities`."""
    valid_edges = edges
    for join_key in ("dst_id", "src_id"):
        entity_ids = entities.selectExpr(f"entity_id AS {join_key}")
        valid_edges = join_lookup(
            valid_edges, entity_ids, [join_key], "left_semi", keys_like=edges
        )
    return valid_edges.select(*edges.columns)


def build_successor_lists(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Concatenate each entity's sorted successor names into one string, without truncation."""
    outgoing_edges = edges.selectExpr("src_id AS entity_id", "edge_pos", "dst_id")
    successors = join_lookup(
        outgoing_edges, entities.selectExpr("entity_id AS dst_id", "name"), ["dst_id"]
    )
    return (
        collect_sorted_lists(successors, ["entity_id"], ["name"])
        .join(entities, "entity_id", "left_semi")
        .select(
            "entity_id",
            expr("bigint(size(items)) AS successor_count"),
            array_join("items", LIST_SEPARATOR).alias("successor_names"),
        )
    )
