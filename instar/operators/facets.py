"""Facet aggregations: label sets, label distributions and filter menus.

Most functions take `labels`, the result of `resolve_labels`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from instar.functions.display import NO_FILTER_LABEL
from instar.operators.skew import join_lookup
from instar.schemas import MENU_FACETS, SUMMARY_FACETS, facet_list_name

FACET_KEY = ["facet", "facet_id"]


def resolve_labels(entity_facets: DataFrame, facet_labels: DataFrame) -> DataFrame:
    """Join bridge rows to dimension rows and return (entity_id, facet, label), preserving duplicates."""
    matches = join_lookup(
        entity_facets.select("entity_id", *FACET_KEY),
        facet_labels.select(*FACET_KEY, "label"),
        FACET_KEY,
    )
    return matches.select("entity_id", "facet", "label")


def get_skill_labels(skills: DataFrame) -> DataFrame:
    """Project the skill dimension to the label schema shared by the other four dimensions."""
    return skills.selectExpr(
        "'skill' AS facet", "skill_id AS facet_id", "skill_name AS label"
    )


def collect_label_sets(
    labels: DataFrame, facets: tuple[str, ...] = SUMMARY_FACETS
) -> DataFrame:
    """Collect each labelled entity's sorted, distinct labels into one array per facet, in a single shuffle."""
    agg_exprs = [
        expr(
            f"sort_array(collect_set(IF(facet = '{facet}', label, NULL))) AS {facet_list_name(facet)}"
        )
        for facet in facets
    ]
    return labels.where(col("facet").isin(*facets)).groupBy("entity_id").agg(*agg_exprs)


def with_label_sets(
    entities: DataFrame, labels: DataFrame, facets: tuple[str, ...] = SUMMARY_FACETS
) -> DataFrame:
    """Add label sets to entities, using empty arrays instead of null where there are no labels."""
    label_exprs = [
        f"coalesce({facet_list_name(facet)}, array()) AS {facet_list_name(facet)}"
        for facet in facets
    ]
    return entities.join(
        collect_label_sets(labels, facets), "entity_id", "left"
    ).selectExpr(*entities.columns, *label_exprs)


def distributions(
    labels: DataFrame, facets: tuple[str, ...] = MENU_FACETS
) -> DataFrame:
    """Count distinct entities per facet and label. Spark distributes a hot label's entities before counting."""
    return (
        labels.where(col("facet").isin(*facets))
        .groupBy("facet", "label")
        .agg(expr("count(DISTINCT entity_id) AS entity_count"))
    )


def rank_by_popularity(counts: DataFrame) -> DataFrame:
    """Rank `distributions` rows within each facet by descending entity count, starting at 1."""
    window = Window.partitionBy("facet").orderBy(
        desc("entity_count"), asc_nulls_last("label")
    )
    return counts.withColumn("position", row_number().over(window).cast("bigint"))


def build_menu_options(labels: DataFrame) -> DataFrame:
    """Build the filter menus: a no-filter option at position 0, then the labels in use by popularity."""
    no_filter_options = labels.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MENU_FACETS))).alias("facet"),
        lit(0).alias("position"),
        lit(NO_FILTER_LABEL).alias("label"),
    )
    ranked = rank_by_popularity(distributions(labels.where("label IS NOT NULL")))
    return ranked.select("facet", "position", "label").unionByName(no_filter_options)


def count_filter_combinations(summary: DataFrame) -> DataFrame:
    """Count matching entities for each combination of the three menu filters, where null means no filter.

    Entities with identical label sets are pre-aggregated before the combinations are exploded.
    """
    combinations = summary.groupBy(
        *[facet_list_name(facet) for facet in MENU_FACETS]
    ).count()
    for facet in MENU_FACETS:
        combinations = combinations.selectExpr(
            "*",
            f"explode(array_prepend({facet_list_name(facet)}, NULL)) AS {facet}_name",
        )
    return combinations.groupBy(*[f"{facet}_name" for facet in MENU_FACETS]).agg(
        expr("sum(count) AS total")
    )


def get_top_level_sets(summary: DataFrame, k: int = 5) -> DataFrame:
    """Return the k most common `levels` arrays."""
    sort_cols = [desc("entity_count"), "levels"]
    return (
        summary.groupBy("levels")
        .agg(expr("count(1) AS entity_count"))
        .orderBy(*sort_cols)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            "levels",
            "entity_count",
        )
    )


def flagged_by_type(entities: DataFrame, labels: DataFrame) -> DataFrame:
    """Count label matches of flagged entities per type, including duplicate bridge rows."""
    flagged_ids = entities.where("flag").select("entity_id")
    return (
        join_lookup(labels.where("facet = 'type'"), flagged_ids, ["entity_id"])
        .groupBy(col("label").alias("type_name"))
        .agg(expr("count(1) AS total"))
    )


def find_label_conflicts(
    dimension_rows: DataFrame, entity_facets: DataFrame
) -> DataFrame:
    """Find facet ids with multiple dimension rows, which cause join fan-out, and count the affected entities."""
    conflicts = (
        dimension_rows.where("facet_id IS NOT NULL")
        .groupBy(*FACET_KEY)
        .agg(
            expr("count(1) AS row_count"),
            expr("sort_array(collect_set(label)) AS labels"),
        )
        .where("row_count > 1")
    )
    affected_counts = (
        join_lookup(entity_facets, conflicts.select(*FACET_KEY), FACET_KEY, "left_semi")
        .groupBy(*FACET_KEY)
        .agg(expr("count(DISTINCT entity_id) AS entity_count"))
    )
    return conflicts.join(affected_counts, FACET_KEY, "left").fillna(
        {"entity_count": 0}
    )
