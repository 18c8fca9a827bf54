"""Assign stage ranks to entities.

Chains and display intentionally use different rules. Chains use an entity's highest level, so that it never
appears too early in a chain; display uses its lowest level.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from instar.functions.display import UNKNOWN_STAGE_LABEL
from instar.operators.skew import join_lookup

# Stages missing from the rank table are displayed last.
UNRANKED_DISPLAY_RANK = 99


def compute_chain_ranks(
    labels: DataFrame, level_ranks: DataFrame, rank_column: str = "stage_rank"
) -> DataFrame:
    """Return (entity_id, stage_rank) for ids whose highest level ranks above 0. Omitted ids implicitly rank 0."""
    rank_lookup = level_ranks.select(
        col("level_name").alias("label"), col(rank_column).alias("stage_rank")
    )
    return (
        join_lookup(
            labels.where("facet = 'level'"),
            rank_lookup.where("stage_rank > 0"),
            ["label"],
        )
        .groupBy("entity_id")
        .agg(expr("max(stage_rank) AS stage_rank"))
    )


def with_chain_rank(entities: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add each entity's `stage_rank` from `compute_chain_ranks`, defaulting to 0."""
    return entities.join(ranks, "entity_id", "left").fillna({"stage_rank": 0})


def with_display_stage(
    entities: DataFrame, labels: DataFrame, level_ranks: DataFrame
) -> DataFrame:
    """Add `stage` and `stage_rank` from the lowest ranked level, else the first level by name, else a placeholder."""
    levels = labels.where("facet = 'level' AND label IS NOT NULL")
    lowest_levels = (
        join_lookup(
            levels,
            level_ranks.selectExpr("level_name AS label", "stage_rank"),
            ["label"],
            "left",
        )
        .groupBy("entity_id")
        .agg(
            expr(
                "min(struct(stage_rank IS NULL AS unranked, stage_rank, label)) AS lowest"
            )
        )
    )
    return entities.join(lowest_levels, "entity_id", "left").selectExpr(
        *entities.columns,
        f"coalesce(lowest.label, '{UNKNOWN_STAGE_LABEL}') AS stage",
        f"coalesce(lowest.stage_rank, {UNRANKED_DISPLAY_RANK}) AS stage_rank",
    )
