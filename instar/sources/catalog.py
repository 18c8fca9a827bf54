"""Read the flat catalog tables that feed the gold layer and queries, from any supported storage layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from instar.operators.frames import union_all
from instar.operators.versions import BRONZE_COLUMNS
from instar.runtime import files
from instar.schemas import FACETS, SUMMARY_FACETS
from instar.sinks.layers import Layer
from instar.sources.tables import default_level_ranks, read_table, table_path

_FLAT_TABLES = ("entities", "entity_facets", "facet_labels", "edges", "skills")


@dataclass(frozen=True)
class Catalog:
    """The four flat input tables for the gold layer. Columns match the entries in `schemas.TABLE_SCHEMAS`."""

    entities: DataFrame
    entity_facets: DataFrame
    facet_labels: DataFrame
    edges: DataFrame


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    return Catalog(*[read_input(spark, location, name) for name in _FLAT_TABLES[:4]])


def read_input(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.TABLE_SCHEMAS` from a directory of Parquet tables, a lake or a silver layer.

    `<location>/<name>.parquet` takes precedence. Otherwise the table is read from the batch or streaming job output
    at that location, and stage ranks fall back to the built-in defaults.
    """
    if not files.exists(spark, table_path(location, name)):
        bronze_table = Layer(spark, f"{location}/bronze").table("raw_entities")
        if name == "raw_entities" and bronze_table.exists():
            return bronze_table.read().select(*BRONZE_COLUMNS)
        for silver in (Layer(spark, f"{location}/silver"), Layer(spark, str(location))):
            for marker_table, read_fn in (
                ("dim_entity", _read_batch_silver),
                ("entities", _read_streaming_silver),
            ):
                if (
                    name in (*_FLAT_TABLES, "level_ranks")
                    and silver.table(marker_table).exists()
                ):
                    return (
                        default_level_ranks(spark)
                        if name == "level_ranks"
                        else read_fn(silver, name)
                    )
    return read_table(spark, location, name)


def _read_batch_silver(silver: Layer, name: str) -> DataFrame:
    def read_bridge(facet: str) -> DataFrame:
        return silver.read(f"bridge_{facet}").selectExpr(
            "entity_id", f"'{facet}' AS facet", f"{facet}_id AS facet_id"
        )

    def read_dimension(facet: str) -> DataFrame:
        select_exprs = [f"{facet}_id AS facet_id", f"{facet}_name AS label"]
        image_expr = "image_url" if facet == "field" else "string(NULL) AS image_url"
        return silver.read(f"dim_{facet}").selectExpr(
            f"'{facet}' AS facet", *select_exprs, image_expr
        )

    if name == "entity_facets":
        return union_all([read_bridge(facet) for facet in FACETS])
    if name == "facet_labels":
        return union_all([read_dimension(facet) for facet in SUMMARY_FACETS])
    return silver.read(
        {"entities": "dim_entity", "edges": "fact_edges", "skills": "dim_skill"}[name]
    )


def _read_streaming_silver(silver: Layer, name: str) -> DataFrame:
    if name == "entity_facets":
        return silver.read(name).select("entity_id", "facet", "facet_id")
    if name == "facet_labels":
        labels_df = silver.read("facet_dimensions").where("facet != 'skill'")
        return labels_df.select("facet", "facet_id", "label", "image_url")
    if name == "skills":
        skills_df = silver.read("facet_dimensions").where("facet = 'skill'")
        return skills_df.selectExpr(
            "facet_id AS skill_id", "label AS skill_name", "translation", "description"
        )
    return silver.read(name)
