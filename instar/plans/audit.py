"""Data quality audit that runs after gold and traces every id across the lake's tables, reading them by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from instar.operators.frames import union_all
from instar.sinks.layers import Layer

COUNT_COLUMNS = (
    "documents",
    "out_edges",
    "in_edges",
    "unconfirmed_edges",
    "next_rows",
    "prior_rows",
    "chain_count",
)


def audit_named_lake(spark: SparkSession, name: str) -> DataFrame:
    """Audit the lake registered under `name` by `layers.register_lake`. Fails unless gold has been written."""
    return _count_rows_per_entity(
        lambda layer, table: spark.table(f"{name}_{layer}.{table}")
    )


def audit_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Audit the lake at `lake_path`, whether or not it is registered in the catalog."""
    return _count_rows_per_entity(
        lambda layer, table: Layer(spark, f"{lake_path}/{layer}").read(table)
    )


def _count_rows_per_entity(read_table: Callable[[str, str], DataFrame]) -> DataFrame:
    """Count the rows in each table for every document id or edge target, and flag entities with no level.

    Every reference to an id becomes one narrow row, counted in a single aggregation. This avoids joins, and hot keys
    are partially aggregated before the shuffle.
    """
    reference_dfs = [
        read_table("silver", "dim_entity").selectExpr("entity_id", "'documents'"),
        read_table("silver", "fact_edges").selectExpr(
            "stack(2, src_id, 'out_edges', dst_id, 'in_edges')"
        ),
        read_table("silver", "dq_edge_inconsistencies").selectExpr(
            "src_id", "'unconfirmed_edges'"
        ),
        read_table("gold", "neighbors").selectExpr("entity_id", "direction || '_rows'"),
        read_table("gold", "chains").selectExpr("explode(path)", "'chain_count'"),
        read_table("gold", "summary")
        .where("size(levels) = 0")
        .selectExpr("entity_id", "'no_level'"),
    ]
    return (
        union_all([df.toDF("entity_id", "kind") for df in reference_dfs])
        .where("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(
            *[
                count_if(col("kind") == kind).alias(kind)
                for kind in (*COUNT_COLUMNS, "no_level")
            ]
        )
        .where("documents > 0 OR in_edges > 0")
        .selectExpr(
            "entity_id",
            *COUNT_COLUMNS,
            "IF(documents > 0, no_level > 0, NULL) AS missing_level",
        )
    )
