"""Aggregation and data quality queries on the flattened catalog."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import facets, marts, quality
from instar.plans.gold import build_gold_report, run_gold
from instar.queries.inputs import InputTables
from instar.runtime.scratch import scratch_location
from instar.sinks.tables import Table


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job and report metrics for its seven tables.

    Returns one row per table with its row count and a control `total`: the successor count for the summary, the 'next'
    row count for the neighbors, the sum of entity counts for a distribution, or the sum of depths for the chains.
    """
    gold_dir = scratch_location(spark, "gold")
    run_gold(spark, data_dir, gold_dir, InputTables(spark, data_dir).level_ranks)
    return build_gold_report(spark, gold_dir)


def resolve_facet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bridge row to every label for its facet id.

    Returns (entity_id, facet, label) rows, including duplicates. Null and unknown facet ids are dropped.
    """
    return InputTables(spark, data_dir).labels


def facet_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the four sorted label sets for every id that has a label.

    Returns one row per id, whether or not it is a known entity. Null labels are excluded from the sets.
    """
    return facets.collect_label_sets(InputTables(spark, data_dir).labels)


def distinct_successor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct targets of each source.

    Unknown targets are counted and null targets are not, so the count can differ from the length of the neighbor list.
    """
    return marts.count_successors(InputTables(spark, data_dir).edges)


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with its four label sets and its distinct successor count.

    This table serves search and lookups. Sets are sorted, and empty rather than null; `next_count` includes targets
    that are not known entities.
    """
    tables = InputTables(spark, data_dir)
    return marts.build_entity_summary(tables.entities, tables.labels, tables.edges)


def neighbors_with_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in both directions, with the neighbor's name, image and levels.

    An edge produces a 'next' row if its target is a known entity and a 'prior' row if its source is. The 'prior' row of
    an edge with a null target has a null entity_id, which the export rejects.
    """
    tables = InputTables(spark, data_dir)
    return marts.neighbors(
        tables.edges, facets.with_label_sets(tables.entities, tables.labels, ("level",))
    )


def facet_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities per level, type and attribute, ranked by descending count.

    Returns one row per label in use, including null, with its `position` within the facet. An entity is counted once
    for each of its labels, so a facet's counts can sum to more than the total entity count.
    """
    return facets.rank_by_popularity(
        facets.distributions(InputTables(spark, data_dir).labels)
    )


def stats_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct entities per skill name.

    Returns one row per name in use; an entity is counted once even if several of its skills share the name. Unlike the
    other dimensions, the skill dimension grows with the catalog.
    """
    tables = InputTables(spark, data_dir)
    labels = facets.resolve_labels(
        tables.entity_facets.where("facet = 'skill'"),
        facets.get_skill_labels(tables.skills).distinct(),
    )
    return facets.distributions(labels, ("skill",)).selectExpr(
        "label AS skill_name", "entity_count"
    )


def flagged_by_type(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return flagged entity counts per type from a table that is created only if it does not exist.

    `total` counts matching bridge rows, not distinct entities. If `location` is omitted, a new scratch location is
    used. Use `Table.drop` to remove the table.
    """
    tables = InputTables(spark, data_dir)
    output_table = Table(spark, location or scratch_location(spark, "flagged_by_type"))
    output_table.create_as(facets.flagged_by_type(tables.entities, tables.labels))
    return output_table.read()


def top_level_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common level sets.

    Shows how often entities have several levels or none; the empty set is ranked like any other.
    """
    tables = InputTables(spark, data_dir)
    return facets.get_top_level_sets(
        facets.with_label_sets(tables.entities, tables.labels, ("level",))
    )


def missing_facet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities missing each facet: level, type, attribute and field.

    Returns one row per facet, with the count and its share of all entities. 'Unknown' is treated as a regular label.
    """
    tables = InputTables(spark, data_dir)
    return quality.count_missing_facets(
        facets.with_label_sets(tables.entities, tables.labels)
    )


def facet_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facet ids with multiple dimension rows and count the affected entities.

    These duplicate keys cause join fan-out and give entities extra labels. Returns one row per facet and id, including
    skills, with all its distinct labels.
    """
    tables = InputTables(spark, data_dir)
    skills = facets.get_skill_labels(tables.skills)
    return facets.find_label_conflicts(
        tables.facet_labels.select(*skills.columns).union(skills), tables.entity_facets
    )


def edge_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges with a missing endpoint or a stale target name.

    Returns one row per invalid edge with its first `problem`: 'null_target', 'unknown_target', 'unknown_source' or
    'name_mismatch'. Null targets block the export of the neighbor table.
    """
    tables = InputTables(spark, data_dir)
    return quality.find_invalid_edges(tables.edges, tables.entities)
