"""Queries that normalize the raw documents in `raw_entities` into flat tables."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import normalize, quality
from instar.operators.frames import create_literal_df
from instar.plans.silver import ParseGateFailure, run_silver, build_silver_report
from instar.runtime.scratch import materialize, scratch_location
from instar.sinks.bronze import BronzeTables
from instar.sources.tables import read_table, table_path


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and report table counts, or the number of documents that failed the parse gate.

    Returns one row for each of the thirteen tables, with its row count and distinct id count. If the gate fails,
    nothing is written and the only row is 'unparsed'.
    """
    bronze_path = scratch_location(spark, "bronze")
    silver_path = scratch_location(spark, "silver")
    BronzeTables(spark, bronze_path).create_if_absent(
        table_path(data_dir, "raw_entities")
    )
    try:
        run_silver(spark, bronze_path, silver_path)
    except ParseGateFailure as exc:
        row = {"table_name": "unparsed", "row_count": exc.refused, "id_count": 0}
        return create_literal_df(
            spark, [row], "table_name string, row_count bigint, id_count bigint"
        )
    return build_silver_report(spark, silver_path)


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid documents into thirteen typed, nested columns.

    Returns one row per payload that is a single JSON object with an integer id. Unknown keys are ignored, numbers in
    string fields are cast to strings, and any other mistyped value becomes null without invalidating the document.
    """
    return _load_documents(spark, data_dir, *normalize.ALL_FIELDS)


def dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity dimension from each document's scalar fields and first image.

    Returns one row per valid document, using the id in its payload. The release date remains an unparsed string.
    """
    return normalize.extract_entities(
        _load_documents(spark, data_dir, *normalize.ENTITY_FIELDS)
    )


def facet_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five facet dimensions.

    Each facet's array elements are deduplicated on all fields, so an id with two label spellings in the source has two
    rows. Use `facet_label_conflicts` to find these.
    """
    return normalize.facet_dimensions(
        _load_documents(spark, data_dir, *normalize.FACET_FIELDS)
    )


def facet_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five entity-to-facet bridge tables.

    Each array element produces one (entity_id, facet, facet_id) row, including duplicates and nulls.
    """
    return normalize.build_facet_bridges(
        _load_documents(spark, data_dir, *normalize.BRIDGE_FIELDS)
    )


def dim_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver skill dimension, the only facet dimension that grows with the catalog.

    Returns one row per distinct combination of id, name, translation and description.
    """
    return normalize.build_dimension(
        _load_documents(spark, data_dir, "skills"), "skill"
    )


def bridge_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver entity-to-skill bridge table.

    Returns one (entity_id, skill_id) row per array element, including duplicates.
    """
    return normalize.bridge(_load_documents(spark, data_dir, "skills.id"), "skill")


def fact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table from each document's successor list.

    Returns one row per list entry, with its position as `edge_pos`. Duplicates, self-loops and null or unknown targets
    are kept. All graph queries use these edges, never the predecessor lists.
    """
    return normalize.extract_edges(
        _load_documents(spark, data_dir, *normalize.EDGE_FIELDS)
    )


def unreciprocated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges whose target does not list the source as a predecessor.

    Returns one row per unreciprocated list entry, including those with a null or unknown target. This is a
    non-blocking data quality check for inconsistencies in the source data.
    """
    documents_df = materialize(
        _load_documents(spark, data_dir, *normalize.EDGE_FIELDS, "prior.id")
    )
    return quality.find_unreciprocated_edges(documents_df)


def declared_prior_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from the predecessor lists and check them against the successor lists.

    Returns one row per predecessor entry. `confirmed` is true if that predecessor lists the document as a successor.
    """
    documents_df = materialize(
        _load_documents(spark, data_dir, "next.id", *normalize.PRIOR_FIELDS)
    )
    return quality.check_prior_edges(documents_df)


def _load_documents(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return normalize.parse_documents(read_table(spark, data_dir, "raw_entities"), parts)
