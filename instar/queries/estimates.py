"""Approximate aggregation and model inference queries."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import estimates, inference
from instar.operators.chains import filter_advancing_edges
from instar.queries.inputs import InputTables


def approx_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap approximate distinct count of entities per label, for charts.

    Returns one row per non-null label in use. `entity_estimate` has a standard error of at most 1.5%; `match_count` is
    exact and includes duplicate bridge rows.
    """
    return estimates.estimate_label_counts(InputTables(spark, data_dir).labels)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate out-degree and in-degree quantiles to measure the graph's density and skew.

    Returns one row per direction and `permille`, from the median to the exact maximum. Only ids with an edge in that
    direction are included.
    """
    return estimates.estimate_degree_quantiles(InputTables(spark, data_dir).edges)


def approx_hub_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: targets that receive at least 0.1% of all edges.

    There are no false negatives, and no target below half that threshold is reported. The error in `edge_estimate` is
    less than 0.05% of the total edge count.
    """
    return estimates.find_hub_targets(InputTables(spark, data_dir).edges)


def approx_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct descendants reachable from each id through advancing edges.

    Returns one row per source of an advancing edge. `direct_count` is exact; `descendant_estimate` has a standard error
    of about 2%.
    """
    tables = InputTables(spark, data_dir)
    return estimates.estimate_descendant_counts(
        filter_advancing_edges(tables.edges, tables.ranks)
    )


def infer_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rank for every entity, including those without a ranked level.

    Unranked entities default to rank 0 and could be mistaken for chain roots. The model is trained on the other facets
    and the neighbors of the 'train' split. Every fifth id is held out as 'test', and the holdout accuracy is logged.
    """
    tables = InputTables(spark, data_dir)
    splits = inference.assign_splits(tables.entities, tables.ranks)
    return inference.predict_and_report(splits, tables.entity_facets, tables.edges)


def level_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the rank predictions with a majority-class baseline.

    Returns a single row. The baseline always predicts the most common rank in the training set.
    """
    tables = InputTables(spark, data_dir)
    splits = inference.assign_splits(tables.entities, tables.ranks)
    return inference.compute_holdout_accuracy(
        inference.predict_ranks(splits, tables.entity_facets, tables.edges)
    )
