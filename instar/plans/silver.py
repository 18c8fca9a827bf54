"""Silver job: parse bronze once, validate the documents, and rebuild the thirteen flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instar.operators import normalize
from instar.operators.quality import find_unreciprocated_edges
from instar.operators.skew import join_lookup
from instar.plans.reports import compute_table_metrics
from instar.plans.tasks import QualityGateFailure
from instar.runtime.scratch import save
from instar.schemas import DOCUMENT_SCHEMA, FACETS
from instar.sinks.bronze import BronzeTables
from instar.sinks.layers import Layer

# Maps each silver table to its main id column.
SILVER_TABLES = {
    "dim_entity": "entity_id",
    **{f"dim_{facet}": f"{facet}_id" for facet in FACETS},
    **{f"bridge_{facet}": "entity_id" for facet in FACETS},
    "fact_edges": "src_id",
    "dq_edge_inconsistencies": "src_id",
}

_SILVER_FIELDS = (
    *normalize.ENTITY_FIELDS,
    *normalize.FACET_FIELDS,
    *normalize.EDGE_FIELDS,
    "prior.id",
)


class ParseGateFailure(QualityGateFailure):
    """Raised when invalid bronze documents block the silver build. `refused` is the number of such documents."""

    def __init__(self, refused: int):
        super().__init__(f"{refused} bronze documents do not fit the declared schema")
        self.refused = refused


def run_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    strict: bool = False,
    schema: StructType = DOCUMENT_SCHEMA,
) -> None:
    """Rebuild silver from bronze, or raise `ParseGateFailure` and leave silver unchanged.

    The parse gate rejects payloads that are not valid documents and, if `strict`, documents with a type mismatch.
    For a source with custom key names, build the `schema` with `schemas.build_source_schema`.
    """
    bronze = BronzeTables(spark, bronze_location).entities.read()
    parsed = normalize.parse_bronze_rows(
        bronze, normalize.ALL_FIELDS if strict else _SILVER_FIELDS, schema=schema
    )
    reject_condition = (
        "entity_id IS NULL OR mistyped" if strict else "entity_id IS NULL"
    )
    with save(parsed, refused=f"count_if({reject_condition})") as documents:
        if documents.measures["refused"]:
            raise ParseGateFailure(documents.measures["refused"])
        Layer(spark, silver_location).refresh(build_silver_tables(documents.rows))


def build_silver_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """Return the silver DataFrames keyed by table name, with the slowest to write first."""
    return {
        "dq_edge_inconsistencies": find_unreciprocated_edges(documents),
        "fact_edges": normalize.extract_edges(documents),
        "dim_entity": normalize.extract_entities(documents),
        **{
            f"dim_{facet}": normalize.build_dimension(documents, facet)
            for facet in FACETS
        },
        **{f"bridge_{facet}": normalize.bridge(documents, facet) for facet in FACETS},
    }


def build_edge_report(spark: SparkSession, silver_location: str) -> DataFrame:
    """Return each stored edge, flagging whether its target reciprocates it and whether its source is a variant form.

    The results depend on three optional keys, so this report exposes an incorrect key mapping.
    """
    silver = Layer(spark, silver_location)
    edges = silver.read("fact_edges")
    unreciprocated = (
        silver.read("dq_edge_inconsistencies")
        .selectExpr("src_id", "dst_id", "true AS doubted")
        .distinct()
    )
    flagged_sources = (
        silver.read("dim_entity")
        .where("flag")
        .selectExpr("entity_id AS src_id", "flag")
        .distinct()
    )
    joined_edges = join_lookup(edges, unreciprocated, ["src_id", "dst_id"], "left")
    return join_lookup(
        joined_edges, flagged_sources, ["src_id"], "left", keys_like=edges
    ).selectExpr(
        *edges.columns,
        "dst_id IS NOT NULL AND doubted IS NULL AS confirmed",
        "flag IS NOT NULL AS src_flagged",
    )


def build_silver_report(spark: SparkSession, silver_location: str) -> DataFrame:
    """Return the row count and distinct id count of each stored silver table."""
    silver = Layer(spark, silver_location)
    id_dfs = {
        name: silver.read(name).selectExpr(f"{id_col} AS value")
        for name, id_col in SILVER_TABLES.items()
    }
    return compute_table_metrics(id_dfs, "count(DISTINCT value) AS id_count")
