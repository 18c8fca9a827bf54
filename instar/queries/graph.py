"""Queries on the successor graph: structure, chains and reachability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instar.operators import chains, connectivity, paths, profile, stages
from instar.operators.versions import as_baseline_batch
from instar.plans.chain_updates import ChainStore
from instar.queries.inputs import InputTables
from instar.runtime.parallel import map_concurrently
from instar.runtime.scratch import scratch_location


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's out-degree and in-degree to identify hubs.

    Returns one row per id on any edge, with its edge count and distinct neighbor count in each direction. `out_rank` is
    1 for the highest out-degree, and ties share a rank.
    """
    return profile.compute_degree_profile(InputTables(spark, data_dir).edges)


def mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find self-loops and pairs of nodes with reciprocal edges.

    Returns one row per pair, lower id first, with the edge counts from (`up_edges`) and to (`down_edges`) the lower id.
    These short cycles prevent a naive traversal of successors from terminating.
    """
    return profile.find_mutual_edges(InputTables(spark, data_dir).edges)


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of stages, classified as forward, sideways or backward.

    Returns one row per pair of chain ranks connected by an edge, with counts of edges, distinct pairs and distinct
    targets. Only 'forward' transitions can be part of a chain.
    """
    tables = InputTables(spark, data_dir)
    return profile.count_stage_transitions(tables.edges, tables.ranks)


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's chain rank: the highest rank among its levels.

    An entity without a ranked level defaults to 0, so it can only appear at the start of a chain.
    """
    tables = InputTables(spark, data_dir)
    return stages.with_chain_rank(tables.entities.select("entity_id"), tables.ranks)


def advancing_edges(
    spark: SparkSession, data_dir: str, rank_column: str = "stage_rank"
) -> DataFrame:
    """Return the edges that lead to a strictly later stage.

    The result has one row per edge with the ranks of both endpoints, which need not be known entities. These edges form
    the DAG from which all chains are built.
    """
    tables = InputTables(spark, data_dir)
    ranks = stages.compute_chain_ranks(tables.labels, tables.level_ranks, rank_column)
    return chains.filter_advancing_edges(tables.edges, ranks)


def graph_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the chain roots: nodes with outgoing but no incoming advancing edges.

    Returns one row per root, with its rank and its count of distinct advancing successors.
    """
    return chains.find_chain_roots(advancing_edges(spark, data_dir))


def longest_path_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hop count and next node of the longest advancing path from each node.

    Returns one row per id on an advancing edge. Ties are broken by lowest edge position; `next_id` is null at a leaf.
    """
    return chains.find_longest_continuations(advancing_edges(spark, data_dir))


def longest_chains(
    spark: SparkSession, data_dir: str, rank_column: str = "stage_rank"
) -> DataFrame:
    """Find the longest stage-increasing chain from each root.

    Returns one row per root, with the `path` of ids from root to leaf and its `depth` in nodes. Ties between equally
    long chains are broken by following the successor with the lowest edge position.
    """
    return chains.find_longest_chains(advancing_edges(spark, data_dir, rank_column))


def named_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest chains with their root and leaf names.

    The result has one row per root. A chain is dropped if either endpoint is not a known entity.
    """
    return chains.named_chains(
        longest_chains(spark, data_dir), InputTables(spark, data_dir).entities
    )


def top_chains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` deepest chains with their endpoint names and a caption.

    Ties are broken by lowest root id, and `position` is 1-based. `k` must be between 1 and 50.
    """
    chains.validate_report_size(k)
    return chains.top_chains(named_chains(spark, data_dir), k)


def chain_counts_per_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete chains from each root, which indicates the cost of enumerating them.

    A chain is complete when its last node has no outgoing advancing edge. Counts are exact and are returned with the
    minimum and maximum chain depth.
    """
    return chains.count_chains(advancing_edges(spark, data_dir))


def chain_rank_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each root's chain under the default and alternative stage orderings.

    The stage ordering is a modelling choice, and this shows how sensitive the chains are to it. Returns one row per id
    that is a root under either ordering; its path is null for an ordering in which it is not a root.
    """
    default_chains, alt_chains = map_concurrently(
        spark,
        lambda rank_column: longest_chains(spark, data_dir, rank_column),
        ["stage_rank", "alt_rank"],
    )
    return chains.compare_chains(default_chains, alt_chains).selectExpr(
        "root_id",
        "old_path AS path",
        "new_path AS alt_path",
        "change IS NULL AS same_path",
    )


def chain_changes_after_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chains of `raw_entities`, apply the staged batches, and report the chains that changed.

    Returns one row per root whose chain was 'added', 'removed' or 'changed', with the old and new paths. A downstream
    change is reported for every root whose chain reaches it.
    """
    tables = InputTables(spark, data_dir)
    store = ChainStore(spark, scratch_location(spark, "chains"))
    store.update(as_baseline_batch(tables.raw_entities), tables.level_ranks)
    return store.update(tables.staged_entities, tables.level_ranks)


def bounded_paths(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Enumerate all cycle-free paths from the roots of the unfiltered graph, up to `max_depth`.

    Returns one row per path of 2 to `max_depth` nodes, regardless of stage. A root here is a source with no incoming
    edges. The result grows exponentially with depth, so keep `max_depth` small.
    """
    return paths.find_bounded_paths(InputTables(spark, data_dir).edges, max_depth)


def best_path_per_root(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Find the longest cycle-free path from each root of the unfiltered graph, up to `max_depth`.

    Returns one row per root. Ties are broken by lowest edge position, compared hop by hop from the root.
    """
    return paths.find_longest_paths(InputTables(spark, data_dir).edges, max_depth)


def cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the graph.

    Returns one row per id in a component of two or more nodes, with the component's lowest id and size. Within a
    component, following successors regardless of stage never terminates.
    """
    return connectivity.find_strongly_connected_components(
        InputTables(spark, data_dir).edges
    )


def entity_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into families: the weakly connected components of the successor graph.

    Returns one row per entity, with its family's lowest id and size. Small families are isolated entities or
    disconnected lineages. Edges to unknown ids are ignored.
    """
    tables = InputTables(spark, data_dir)
    return connectivity.find_weakly_connected_components(tables.entities, tables.edges)


def hops_to_top_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's shortest path to the final stage, or null if it is unreachable.

    Any edge between entities may be traversed, including sideways and backward edges. `target_id` is the nearest
    top-rank entity, with ties broken by lowest id. Top-rank entities are 0 hops from themselves.
    """
    tables = InputTables(spark, data_dir)
    (top_rank,) = tables.level_ranks.agg(F.max("stage_rank")).first()
    return connectivity.find_shortest_paths_to_rank(
        tables.entities, tables.edges, tables.ranks, top_rank
    )
