"""Incremental updates to the gold layer from the silver stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instar.operators import facets, marts
from instar.operators.normalize import parse_bronze_rows
from instar.operators.skew import join_lookup, materialize_lookup
from instar.plans.gold import build_gold, write_chains, write_distributions
from instar.runtime.parallel import run_concurrently
from instar.runtime.scratch import materialize, save, scratch_scope
from instar.schemas import DOCUMENT_SCHEMA, TABLE_SCHEMAS
from instar.sinks.layers import Layer
from instar.sinks.tables import KeyedTable, Table
from instar.sources.catalog import Catalog
from instar.streaming.silver import SilverStream


class GoldStream(SilverStream):
    """Refreshes the seven gold tables after each micro-batch is applied to silver.

    The two wide tables, summary and neighbors, are updated only for entities the micro-batch may have affected.
    Distributions and chains are fully recomputed from silver's id columns, because one renamed level or one changed hub
    node can alter nearly all of them. Every step is idempotent, so replaying the micro-batch recovers from an
    interruption at any point.

    Entity ranks, names and summaries use shuffle joins. Broadcasting them would send the whole catalog through the
    driver for every micro-batch, regardless of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver_location: str,
        gold_location: str,
        level_ranks: DataFrame,
        schema: StructType = DOCUMENT_SCHEMA,
    ):
        super().__init__(spark, silver_location, schema)
        self.gold = Layer(spark, gold_location)
        self._level_ranks = level_ranks
        self._summary = KeyedTable(spark, f"{gold_location}/summary", "entity_id")
        self._neighbors = KeyedTable(spark, f"{gold_location}/neighbors", "entity_id")
        self._labels_in_gold = Table(spark, f"{silver_location}/labels_in_gold")
        self._labels_in_gold.create_if_absent(TABLE_SCHEMAS["facet_labels"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        if self._labels_in_gold.has_applied(batch_id):
            return
        with scratch_scope(self.spark):
            silver = self.catalog()
            staged_labels = self._labels_in_gold.stage(silver.facet_labels)
            catalog = Catalog(
                silver.entities, silver.entity_facets, staged_labels.rows, silver.edges
            )
            if self._labels_in_gold.has_applied(batch_id - 1):
                self._update(catalog, self._affected(batch_df, catalog))
            else:
                build_gold(
                    self.spark,
                    catalog,
                    self.gold.location,
                    self._level_ranks,
                    broadcast=False,
                )
        self._labels_in_gold.swap_in(staged_labels, batch_id)

    def _affected(self, batch_df: DataFrame, catalog: Catalog) -> DataFrame:
        """Return the ids of entities that are in the micro-batch or have a facet id that gained or lost a label."""
        ids_df = (
            parse_bronze_rows(batch_df, (), schema=self.schema)
            .select("entity_id")
            .dropna()
        )
        old_df, new_df = (
            df.drop("image_url")
            for df in (self._labels_in_gold.read(), catalog.facet_labels)
        )
        changed_keys = save(
            old_df.subtract(new_df)
            .union(new_df.subtract(old_df))
            .select(*facets.FACET_KEY)
            .distinct()
        )
        if changed_keys.row_count:
            relabelled_df = join_lookup(
                catalog.entity_facets, changed_keys.rows, facets.FACET_KEY, "left_semi"
            )
            ids_df = ids_df.union(relabelled_df.select("entity_id"))
        return materialize(ids_df.distinct())

    def _update(self, catalog: Catalog, affected_df: DataFrame) -> None:
        labels_df = materialize_lookup(
            facets.resolve_labels(catalog.entity_facets, catalog.facet_labels)
        )
        with self.gold.rebuilding() as write:
            run_concurrently(
                self.spark,
                lambda: self._update_entities(catalog, affected_df),
                lambda: write_chains(
                    write, catalog, labels_df, self._level_ranks, broadcast=False
                ),
                lambda: write_distributions(write, labels_df),
            )

    def _update_entities(self, catalog: Catalog, affected_df: DataFrame) -> None:
        labels_df = facets.resolve_labels(
            self.entries.rows_of(affected_df), catalog.facet_labels
        )
        out_edges_df = self.edges.rows_of(affected_df.toDF("src_id"))
        self._summary.upsert(
            marts.build_entity_summary(
                self.entities.rows_of(affected_df), labels_df, out_edges_df
            ),
            affected_df,
        )

        edges_df = marts.expand_edge_directions(
            catalog.edges.select("src_id", "dst_id", "edge_pos", "condition")
        )
        edges_df = materialize(
            _flag_affected(edges_df, affected_df)
            .where("is_affected")
            .drop("is_affected")
        )
        related_df = self._summary.rows_of(
            edges_df.selectExpr("related_id AS entity_id")
        )
        updates_df = marts.join_related_entities(
            edges_df, related_df, broadcast=False
        ).select(*marts.NEIGHBOR_COLUMNS)
        flagged_df = _flag_affected(
            self._neighbors.read().select("entity_id", "direction", "related_id"),
            affected_df,
        )
        keys_df = materialize(
            flagged_df.where("is_affected")
            .select("entity_id")
            .union(edges_df.select("entity_id"))
            .distinct()
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return (
                _flag_affected(existing_df, affected_df)
                .where("NOT is_affected")
                .drop("is_affected")
                .unionByName(updates_df)
            )

        self._neighbors.commit(self._neighbors.merged(keys_df, merge))


def _flag_affected(edges_df: DataFrame, affected_df: DataFrame) -> DataFrame:
    """Add `is_affected` to per-direction edge rows: true if the edge's source or related entity is in `affected_df`."""
    flagged_df = join_lookup(
        edges_df,
        affected_df.selectExpr("entity_id", "true AS own"),
        ["entity_id"],
        "left",
    )
    related_df = affected_df.selectExpr("entity_id AS related_id", "true AS related")
    return join_lookup(
        flagged_df, related_df, ["related_id"], "left", keys_like=edges_df
    ).selectExpr(
        *edges_df.columns,
        "related IS NOT NULL OR (direction = 'next' AND own IS NOT NULL) AS is_affected",
    )
