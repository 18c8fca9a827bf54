"""Incremental per-document updates to the silver layer, avoiding a full rebuild."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instar.operators import normalize
from instar.operators.frames import union_all
from instar.schemas import DOCUMENT_SCHEMA, TABLE_SCHEMAS
from instar.sinks.tables import TableSnapshot, KeyedTable, Table
from instar.sources.catalog import Catalog, read_catalog
from instar.streaming.documents import DocumentStream, apply_count_deltas

_ENTRY_SCHEMA = "facet string, facet_id bigint, label string, image_url string, translation string, description string"


class SilverStream(DocumentStream):
    """Replaces the entity row and all bridge and edge rows of each changed document.

    Each dimension row is reference-counted by its facet entries and deleted when the count reaches zero,
    so the dimensions always match a full rebuild.
    """

    parts = (*normalize.ENTITY_FIELDS, *normalize.FACET_FIELDS, *normalize.EDGE_FIELDS)

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType = DOCUMENT_SCHEMA
    ):
        super().__init__(spark, location, schema)
        self.entities = KeyedTable(spark, f"{location}/entities", "entity_id")
        self.entities.create_if_absent(TABLE_SCHEMAS["entities"])
        self.entries = KeyedTable(spark, f"{location}/entity_facets", "entity_id")
        self.entries.create_if_absent(f"entity_id bigint, {_ENTRY_SCHEMA}")
        self.edges = KeyedTable(spark, f"{location}/edges", "src_id")
        self.edges.create_if_absent(TABLE_SCHEMAS["edges"])
        self.entry_counts = KeyedTable(
            spark, f"{location}/facet_dimensions", "facet_id"
        )
        self.entry_counts.create_if_absent(f"{_ENTRY_SCHEMA}, count bigint")

    def changes(self, docs_df: DataFrame) -> dict[Table, Callable[[], TableSnapshot]]:
        ids_df = docs_df.select("entity_id")
        entries_df = normalize.explode_facet_entries(docs_df)
        added_df = entries_df.drop("entity_id")
        removed_df = self.entries.rows_of(ids_df).drop("entity_id")
        return {
            self.entry_counts: lambda: apply_count_deltas(
                self.entry_counts, added_df, removed_df
            ),
            self.entities: lambda: self.entities.upserted(
                normalize.extract_entities(docs_df), ids_df
            ),
            self.entries: lambda: self.entries.upserted(entries_df, ids_df),
            self.edges: lambda: self.edges.upserted(
                normalize.extract_edges(docs_df), ids_df.toDF("src_id")
            ),
        }

    def dimensions(self) -> DataFrame:
        return self.entry_counts.read().drop("count")

    def catalog(self) -> Catalog:
        """Return the silver tables as a catalog for the gold operators."""
        return read_catalog(self.spark, self.location)

    def all_rows(self) -> DataFrame:
        """Return all stored entity, bridge and edge rows as (entity_id, kind, ref_id, name)."""
        return union_all(
            [
                self.entities.read().selectExpr(
                    "entity_id", "'entity' AS kind", "bigint(NULL) AS ref_id", "name"
                ),
                self.entries.read().selectExpr(
                    "entity_id", "facet AS kind", "facet_id AS ref_id", "NULL AS name"
                ),
                self.edges.read().selectExpr(
                    "src_id AS entity_id",
                    "'next' AS kind",
                    "dst_id AS ref_id",
                    "dst_name AS name",
                ),
            ]
        )
