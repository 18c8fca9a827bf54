"""Gold job: rebuild the summary, neighbor, distribution and chain tables from silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from instar.operators import chains, facets, marts
from instar.operators.ordering import cluster_by_key
from instar.operators.skew import materialize_lookup
from instar.operators.stages import compute_chain_ranks
from instar.plans.reports import compute_table_metrics
from instar.runtime.parallel import run_concurrently
from instar.runtime.scratch import materialize, scratch_scope
from instar.schemas import MENU_FACETS
from instar.sinks.layers import Layer
from instar.sources.catalog import Catalog, read_catalog

# Maps each gold table to the SQL expression that is summed for its control total.
GOLD_TABLES = {
    "summary": "next_count",
    "neighbors": "IF(direction = 'next', 1L, 0L)",
    **{f"stats_by_{facet}": "entity_count" for facet in MENU_FACETS},
    "chains": "depth",
    "named_chains": "depth",
}

TableWriter = Callable[[str, DataFrame], DataFrame]


def run_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    level_ranks: DataFrame,
) -> None:
    """Rebuild the seven gold tables. No table is replaced unless all writes succeed."""
    build_gold(spark, read_catalog(spark, silver_location), gold_location, level_ranks)


def build_gold(
    spark: SparkSession,
    catalog: Catalog,
    gold_location: str,
    level_ranks: DataFrame,
    broadcast: bool = True,
) -> None:
    """Rebuild the gold tables as `run_gold` does, from the given catalog.

    If `broadcast` is false, joins to entity ranks, names and summaries always use a shuffle.
    """
    with scratch_scope(spark), Layer(spark, gold_location).rebuilding() as write:
        labels = materialize_lookup(
            facets.resolve_labels(catalog.entity_facets, catalog.facet_labels)
        )
        run_concurrently(
            spark,
            lambda: write_chains(write, catalog, labels, level_ranks, broadcast),
            lambda: _write_entities(write, catalog, labels, broadcast),
            lambda: write_distributions(write, labels),
        )


def write_chains(
    write: TableWriter,
    catalog: Catalog,
    labels: DataFrame,
    level_ranks: DataFrame,
    broadcast: bool = True,
) -> None:
    advancing_edges = chains.filter_advancing_edges(
        catalog.edges, compute_chain_ranks(labels, level_ranks), broadcast
    )
    longest_chains = write("chains", chains.find_longest_chains(advancing_edges))
    write(
        "named_chains", chains.named_chains(longest_chains, catalog.entities, broadcast)
    )


def write_distributions(write: TableWriter, labels: DataFrame) -> None:
    counts = materialize(facets.distributions(labels))
    for facet in MENU_FACETS:
        write(f"stats_by_{facet}", counts.where(f"facet = '{facet}'").drop("facet"))


def _write_entities(
    write: TableWriter, catalog: Catalog, labels: DataFrame, broadcast: bool
) -> None:
    summary = marts.build_document_summary(catalog.entities, labels, catalog.edges)
    stored_summary = write("summary", cluster_by_key(summary, "entity_id"))
    neighbors = marts.neighbors(
        catalog.edges, stored_summary, shared_ids=True, broadcast=broadcast
    )
    write("neighbors", cluster_by_key(neighbors, "entity_id"))


def build_gold_report(spark: SparkSession, gold_location: str) -> DataFrame:
    """Return the row count and control total of each stored gold table."""
    gold = Layer(spark, gold_location)
    value_dfs = {
        name: gold.read(name).selectExpr(f"{expr} AS value")
        for name, expr in GOLD_TABLES.items()
    }
    return compute_table_metrics(value_dfs, "coalesce(sum(value), 0) AS total")
