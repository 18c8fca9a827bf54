"""Connected components of an undirected graph, using the same join-based algorithm regardless of graph size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from instar.operators.skew import join_lookup
from instar.runtime.scratch import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to a lower id, where `component` is the lowest reachable id.

    `edges` has two id columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.

    Each edge is oriented from its higher id to its lower id. In each iteration, a node's edge to its lowest parent
    jumps to that parent's own parent (pointer jumping), and its other edges are reattached to that lowest parent. Paths
    halve and clusters contract until every component is a star around its root. The edge count never grows, and each
    iteration is materialized.
    """
    pointers = _canonicalize_links(
        edges.toDF("one", "other").selectExpr("*", "true AS moved")
    )
    state = save(pointers, moved="count_if(moved)")
    while state.measures["moved"]:
        with state:
            state = save(
                _canonicalize_links(_propagate_parents(state.rows)),
                moved="count_if(moved)",
            )
    return state.rows.selectExpr("node", "parent AS component")


def with_component(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each id in `id_column`, defaulting to the id itself if it is not in `components`."""
    joined = join_lookup(
        df, components.toDF(id_column, "component"), [id_column], "left"
    )
    return joined.withColumn("component", coalesce("component", id_column))


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    endpoints = [
        expr("greatest(one, other) AS node"),
        expr("least(one, other) AS parent"),
    ]
    return (
        edges.where("one != other")
        .groupBy(*endpoints)
        .agg(expr("bool_or(moved) AS moved"))
    )


def _propagate_parents(pointers: DataFrame) -> DataFrame:
    min_parents = pointers.groupBy("node").agg(F.min("parent"))
    with_min_parent = join_lookup(pointers, min_parents.toDF("node", "own"), ["node"])
    with_grandparent = join_lookup(
        with_min_parent,
        min_parents.toDF("parent", "onward"),
        ["parent"],
        "left",
        keys_like=pointers,
    )
    return with_grandparent.selectExpr(
        "IF(parent = own, node, own) AS one",
        "coalesce(onward, parent) AS other",
        "parent != own OR onward IS NOT NULL AS moved",
    )
