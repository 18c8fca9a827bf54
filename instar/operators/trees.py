"""Forward trees: an entity's direct successors at later stages, grouped by stage.

`entity_stages` holds the entities with their display stage, as returned by `stages.with_display_stage`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, least, lit, row_number

from instar.operators.ordering import collect_sorted_lists
from instar.operators.skew import join_lookup

SLOTS_PER_STAGE = 8

_STAGE_KEY = ["entity_id", "stage", "stage_rank"]


def get_later_stage_successors(edges: DataFrame, entity_stages: DataFrame) -> DataFrame:
    """Return one row per edge between known entities whose target has a later display stage than its source.

    Any additional columns of `entity_stages`, such as name, are taken from the target as `related_<column>`.
    """
    rename_map = {
        name: f"related_{name}"
        for name in entity_stages.columns
        if name not in _STAGE_KEY
    }
    targets = entity_stages.withColumnsRenamed({"entity_id": "dst_id", **rename_map})
    sources = entity_stages.selectExpr("entity_id AS src_id", "stage_rank AS src_rank")
    edges_with_rank = join_lookup(
        edges.select("src_id", "edge_pos", "dst_id"), sources, ["src_id"]
    )
    return (
        join_lookup(edges_with_rank, targets, ["dst_id"], keys_like=edges)
        .where("stage_rank > src_rank")
        .selectExpr(
            "src_id AS entity_id",
            "stage",
            "stage_rank",
            "dst_id AS related_id",
            *rename_map.values(),
        )
    )


def group_successors_by_stage(successors: DataFrame) -> DataFrame:
    """Return one row per entity and stage, numbered in stage order, with all successor ids sorted by name."""
    sort_keys = ["related_name IS NULL", "related_name", "related_id"]
    return collect_sorted_lists(successors, _STAGE_KEY, sort_keys).selectExpr(
        *_STAGE_KEY,
        "row_number() OVER (PARTITION BY entity_id ORDER BY stage_rank, stage) AS stage_order",
        "items AS successor_ids",
    )


def get_top_successors(
    successors: DataFrame, limit: int = SLOTS_PER_STAGE
) -> DataFrame:
    """Return the first `limit` successors by name per entity and stage. Each task shuffles only its local top rows."""
    window = Window.partitionBy(*_STAGE_KEY).orderBy(
        asc_nulls_last("related_name"), "related_id"
    )
    return successors.withColumn("slot", row_number().over(window)).where(
        col("slot") <= limit
    )


def with_slot_counts(
    entities: DataFrame, successors: DataFrame, limit: int = SLOTS_PER_STAGE
) -> DataFrame:
    """Add each entity's counts of shown and hidden successors, showing at most `limit` per stage."""
    counts = (
        successors.groupBy("entity_id", "stage")
        .count()
        .withColumn("shown", least("count", lit(limit)))
        .groupBy("entity_id")
        .agg(
            expr("sum(shown) AS shown_count"),
            expr("sum(count - shown) AS hidden_count"),
        )
    )
    return entities.join(counts, "entity_id", "left").fillna(
        0, ["shown_count", "hidden_count"]
    )


def with_trees(
    entities: DataFrame, successors: DataFrame, limit: int = SLOTS_PER_STAGE
) -> DataFrame:
    """Add each entity's display tree: `tree_stages`, `shown_ids` in stage order, and the shown and hidden counts."""
    tree_nodes = (
        get_top_successors(successors, limit)
        .groupBy("entity_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(stage_rank, stage, slot, related_id))) AS cards"
            )
        )
    )
    entity_trees = entities.join(tree_nodes, "entity_id", "left").selectExpr(
        *entities.columns,
        "coalesce(array_distinct(cards.stage), array()) AS tree_stages",
        "coalesce(cards.related_id, array()) AS shown_ids",
    )
    return with_slot_counts(entity_trees, successors, limit)
