"""Maintain the chains table from new document batches and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import chains, normalize
from instar.operators.facets import resolve_labels
from instar.operators.skew import materialize_lookup
from instar.operators.stages import compute_chain_ranks
from instar.operators.versions import PRECEDENCE, get_latest_versions
from instar.runtime.scratch import materialize, scratch_scope
from instar.sinks.tables import KeyedTable, Table


class ChainStore:
    """Stores a catalog's chains and their inputs: the levels and successor ids in the `outlines` table.

    Only new documents are parsed. The chains are fully recomputed from the stored inputs, because renaming
    one level or changing one hub node can affect nearly all of them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.outlines = KeyedTable(spark, f"{location}/outlines", "entity_id")
        self.chains = Table(spark, f"{location}/chains")

    def update(self, batches: DataFrame, level_ranks: DataFrame) -> DataFrame:
        """Apply the batches and return the chains that were added, removed or changed.

        The batches must be newer than all previously applied batches.
        """
        with scratch_scope(self.chains.spark):
            self.outlines.upsert(materialize(_extract_chain_inputs(batches)))
            staged_chains = self.chains.stage(
                _compute_chains(self.outlines.read(), level_ranks)
            )
        previous_chains = (
            self.chains.read()
            if self.chains.exists()
            else staged_chains.rows.where("false")
        )
        self.chains.swap_in(staged_chains)
        return chains.compare_chains(previous_chains, staged_chains.rows).where(
            "change IS NOT NULL"
        )


def _extract_chain_inputs(batches: DataFrame) -> DataFrame:
    """Extract the levels and successor ids from each entity's latest document."""
    parsed = normalize.parse_bronze_rows(
        batches, ("levels", "next.id"), keep=PRECEDENCE
    )
    latest = get_latest_versions(
        parsed.where("entity_id IS NOT NULL"),
        precedence=(*PRECEDENCE, "levels", "next"),
    )
    return latest.selectExpr("entity_id", "levels", "next.id AS next_ids")


def _compute_chains(chain_inputs: DataFrame, level_ranks: DataFrame) -> DataFrame:
    entries = normalize.explode_facet_entries(chain_inputs, ("level",))
    labels = resolve_labels(
        entries,
        materialize_lookup(entries.select("facet", "facet_id", "label").distinct()),
    )
    edges = chain_inputs.selectExpr(
        "entity_id AS src_id", "posexplode(next_ids) AS (edge_pos, dst_id)"
    )
    return chains.find_longest_chains(
        chains.filter_advancing_edges(edges, compute_chain_ranks(labels, level_ranks))
    )
