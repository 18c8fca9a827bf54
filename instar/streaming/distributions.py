"""Entity counts per level, type and attribute, updated incrementally as documents change."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from instar.operators.facets import FACET_KEY
from instar.operators.skew import join_lookup
from instar.schemas import DOCUMENT_SCHEMA, MENU_FACETS, facet_list_name
from instar.sinks.tables import TableSnapshot, KeyedTable, Table
from instar.streaming.documents import DocumentStream, apply_count_deltas

_ENTRY_SET_SCHEMA = (
    "facet string, entries array<struct<facet_id: bigint, label: string>>"
)


class DistributionStream(DocumentStream):
    """Counts entities per distinct set of facet entries and derives the distributions from those counts.

    A facet id maps to every label it has in any current document, so one document can relabel all entities
    that share the id. Pre-aggregating by set avoids rescanning the entities, which far outnumber the sets.
    """

    parts = tuple(facet_list_name(facet) for facet in MENU_FACETS)

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType = DOCUMENT_SCHEMA
    ):
        super().__init__(spark, location, schema)
        self.entry_sets = KeyedTable(spark, f"{location}/entry_sets", "entity_id")
        self.entry_sets.create_if_absent(f"entity_id bigint, {_ENTRY_SET_SCHEMA}")
        self.set_counts = KeyedTable(spark, f"{location}/set_counts", "entries")
        self.set_counts.create_if_absent(f"{_ENTRY_SET_SCHEMA}, count bigint")
        self.distributions = Table(spark, f"{location}/distributions")
        self.distributions.create_if_absent(
            "facet string, label string, entity_count bigint"
        )

    def changes(self, docs_df: DataFrame) -> dict[Table, Callable[[], TableSnapshot]]:
        entry_sets_df = _collect_entry_sets(docs_df)
        added_df = entry_sets_df.drop("entity_id")
        removed_df = self.entry_sets.rows_of(docs_df).drop("entity_id")
        return {
            self.set_counts: lambda: apply_count_deltas(
                self.set_counts, added_df, removed_df
            ),
            self.entry_sets: lambda: self.entry_sets.upserted(entry_sets_df, docs_df),
        }

    def after_changes(self) -> None:
        exploded_df = self.set_counts.read().selectExpr("*", "inline(entries)")
        labels_df = exploded_df.select(*FACET_KEY, "label").distinct()
        self.distributions.replace(
            join_lookup(exploded_df.drop("label"), labels_df, FACET_KEY)
            .select("facet", "entries", "count", "label")
            .distinct()
            .groupBy("facet", "label")
            .agg(expr("sum(count) AS entity_count"))
        )


def _collect_entry_sets(docs_df: DataFrame) -> DataFrame:
    """Return one row per document and facet with its sorted, deduplicated entries, excluding null ids."""
    stack_args = ", ".join(
        f"""'{facet}', sort_array(array_distinct(transform(
            filter({facet_list_name(facet)}, entry -> entry.id IS NOT NULL),
            entry -> struct(entry.id AS facet_id, entry.`{facet}` AS label))))"""
        for facet in MENU_FACETS
    )
    return docs_df.selectExpr(
        "entity_id", f"stack({len(MENU_FACETS)}, {stack_args}) AS (facet, entries)"
    )
