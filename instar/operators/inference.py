"""Predict the stage of entities without a ranked level, which would otherwise be treated as chain roots.

The model is naive Bayes, with an entity's other facets and its neighbors' ranks as features. Training is an
aggregation and prediction is a join, so the model is a table and scales with the catalog's number of skills.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from instar.operators.marts import expand_edge_directions
from instar.operators.skew import join_lookup
from instar.operators.stages import with_chain_rank
from instar.runtime.scratch import materialize, save, scratch_scope
from instar.schemas import FACETS

# Entities whose id is a multiple of this are held out for model evaluation.
HOLDOUT_MODULUS = 5

# Additive smoothing: the pseudocount per feature, split according to the baseline rank distribution.
SMOOTHING = 10

# Weights are fixed-point integers (millionths), so scores do not depend on summation order.
WEIGHT_SCALE = 1_000_000

_FEATURE_KEY = ["kind", "clue"]

log = logging.getLogger(__name__)


def assign_splits(entities: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each entity's split as `role` ('train', 'test' or 'unlabelled') and its `known_rank`."""
    split_sql = f"""
        CASE WHEN stage_rank = 0 THEN 'unlabelled'
             WHEN entity_id % {HOLDOUT_MODULUS} = 0 THEN 'test'
             ELSE 'train' END"""
    return with_chain_rank(entities.select("entity_id"), ranks).selectExpr(
        "entity_id", f"{split_sql} AS role", "nullif(stage_rank, 0) AS known_rank"
    )


def predict_ranks(
    splits: DataFrame, entity_facets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add `predicted_rank` to every entity, training only on the levels of 'train' entities."""
    splits = materialize(splits)
    train = splits.where("role = 'train'").select("entity_id", "known_rank")
    rank_counts = dict(train.groupBy("known_rank").count().collect())
    if not rank_counts:
        return splits.selectExpr("*", "int(NULL) AS predicted_rank")
    features = materialize(_build_features(entity_facets, edges, train))
    log_likelihoods = (
        join_lookup(
            features,
            _compute_feature_weights(features, train, list(rank_counts)),
            _FEATURE_KEY,
        )
        .groupBy("entity_id")
        .agg(
            *[
                expr(f"sum(times * weight_{rank}) AS evidence_{rank}")
                for rank in rank_counts
            ]
        )
    )
    candidates_sql = ", ".join(
        f"struct(coalesce(evidence_{rank}, 0) + {int(WEIGHT_SCALE * math.log(count))} AS score, {rank} AS rank)"
        for rank, count in rank_counts.items()
    )
    return splits.join(log_likelihoods, "entity_id", "left").selectExpr(
        *splits.columns, f"array_max(array({candidates_sql})).rank AS predicted_rank"
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on the 'test' split and the majority-class baseline."""
    per_rank = predictions.groupBy("known_rank").agg(
        expr("count_if(role = 'train') AS trained"),
        expr("count_if(role = 'test') AS tested"),
        expr("count_if(role = 'test' AND predicted_rank = known_rank) AS correct"),
    )
    baseline_correct_sql = (
        "max_by(IF(trained > 0, tested, 0), struct(trained, -known_rank))"
    )
    return per_rank.agg(
        expr("coalesce(sum(tested), 0) AS test_rows"),
        expr("try_divide(sum(correct), sum(tested)) AS accuracy"),
        expr(f"try_divide({baseline_correct_sql}, sum(tested)) AS baseline_accuracy"),
    )


def predict_and_report(
    splits: DataFrame, entity_facets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Run `predict_ranks` and log its holdout accuracy."""
    with scratch_scope(splits.sparkSession) as parent_scope:
        predictions = save(
            predict_ranks(splits, entity_facets, edges), parent_scope
        ).rows
    log.info(
        "level inference: %s", compute_holdout_accuracy(predictions).first().asDict()
    )
    return predictions


def _build_features(
    entity_facets: DataFrame, edges: DataFrame, train: DataFrame
) -> DataFrame:
    """Build (entity_id, kind, clue, times) rows from distinct non-level facets and neighbor counts per rank."""
    facet_features = (
        entity_facets.where(
            f"facet IN {FACETS} AND facet != 'level' AND facet_id IS NOT NULL"
        )
        .selectExpr("entity_id", "facet AS kind", "facet_id AS clue", "1L AS times")
        .distinct()
    )
    non_loop_edges = edges.where("src_id != dst_id").select("src_id", "dst_id")
    known_ranks = train.selectExpr(
        "entity_id AS related_id", "bigint(known_rank) AS clue"
    )
    neighbor_features = (
        join_lookup(expand_edge_directions(non_loop_edges), known_ranks, ["related_id"])
        .groupBy("entity_id", expr("direction AS kind"), "clue")
        .agg(expr("count(1) AS times"))
    )
    return facet_features.unionByName(neighbor_features)


def _compute_feature_weights(
    features: DataFrame, train: DataFrame, ranks: list[int]
) -> DataFrame:
    """Compute smoothed log weights per feature and rank, relative to the feature kind's rank distribution."""
    feature_counts = materialize(
        join_lookup(features, train, ["entity_id"])
        .groupBy(*_FEATURE_KEY)
        .agg(
            *[
                expr(f"sum(IF(known_rank = {rank}, times, 0)) AS seen_{rank}")
                for rank in ranks
            ]
        )
    )
    total_sql = " + ".join(f"sum(seen_{rank}) + 1" for rank in ranks)
    # One row for each of the four facets and the two directions.
    base_rates = feature_counts.groupBy("kind").agg(
        *[
            expr(f"(sum(seen_{rank}) + 1) / ({total_sql}) AS usual_{rank}")
            for rank in ranks
        ]
    )
    weight_exprs = [
        f"bigint({WEIGHT_SCALE} * ln(seen_{rank} / usual_{rank} + {SMOOTHING})) AS weight_{rank}"
        for rank in ranks
    ]
    return feature_counts.join(broadcast(base_rates), "kind").selectExpr(
        *_FEATURE_KEY, *weight_exprs
    )
