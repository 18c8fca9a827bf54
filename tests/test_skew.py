"""Test correctness and partition balance under data skew, with a third of all rows on one key and no broadcast joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from instar.operators.chains import named_chains
from instar.operators.marts import (
    build_document_summary,
    build_entity_summary,
    neighbors,
)
from instar.operators.ordering import with_row_number, range_partition_and_sort
from instar.operators.paths import find_bounded_paths
from instar.operators.skew import detect_hot_keys, join_lookup, join_many, salted_join
from instar.queries import explore, explore_sql, gold, gold_sql, graph, graph_sql
from instar.runtime.parallel import map_concurrently
from instar.sources.tables import read_table
from tests.graphs import make_edge_rows
from tests.helpers import (
    LEVEL_RANKS,
    timestamp_at,
    to_multiset,
    create_df,
    run_sql,
    to_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 1000 END"
    )
    return spark.range(60_000).selectExpr("id", f"{key_expr} AS key")


def largest_partition_fraction(df, partition_col) -> float:
    sizes = [
        size
        for _, size in to_tuples(
            df.select(partition_col.alias("part")).groupBy("part").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(700).selectExpr("id % 600 AS key", "id AS value")
    assert len(detect_hot_keys(skewed, ["key"])) == 2
    assert to_multiset(join_lookup(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, ["key"], how)
    )


def test_salted_full_join_keeps_each_unmatched_lookup_row_once(spark, skewed):
    lookup = spark.range(5, 1200).selectExpr("id AS key", "-id AS value")
    hot_keys = detect_hot_keys(skewed, ["key"])
    sparse_df = skewed.where("id < 6")  # Too few rows to cover every salt value.
    for df in (skewed, sparse_df):
        assert to_multiset(
            salted_join(df, lookup, ["key"], "full", hot_keys)
        ) == to_multiset(df.join(lookup, ["key"], "full"))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup = spark.range(1000).toDF("key")
    assert (
        largest_partition_fraction(
            skewed.join(lookup, "key", "left"), spark_partition_id()
        )
        > 1 / 3
    )
    assert (
        largest_partition_fraction(
            join_lookup(skewed, lookup, ["key"], "left"), spark_partition_id()
        )
        < 1 / 5
    )


def test_row_numbering_distributes_large_group_across_partitions(skewed):
    expected = skewed.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert to_multiset(with_row_number(skewed, ["key"], [desc("id")])) == to_multiset(
        expected
    )
    assert (
        largest_partition_fraction(
            range_partition_and_sort(skewed, ["key", "id"]), col("slice_no")
        )
        < 1 / 5
    )


def test_join_with_skew_on_both_sides_matches_unsalted_join(spark, skewed):
    right_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 3 THEN 7 WHEN id % 3 = 0 THEN -1 ELSE id END AS key", "-id"
    )
    left_df = skewed.union(spark.range(2).selectExpr("id", "-1"))
    assert detect_hot_keys(left_df, ["key"]) and detect_hot_keys(right_df, ["key"])
    assert to_multiset(join_many(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_leaf_and_neighbor_name_joins_distribute_duplicate_ids_across_partitions(
    spark, skewed
):
    documents = skewed.selectExpr(
        "key AS entity_id",
        "string(id) AS name",
        "'' AS image_url",
        "array('') AS levels",
    )
    chain = create_df(
        spark,
        "root_id bigint, leaf_id bigint, path array<bigint>, depth bigint",
        [(-1, 7, [-1, 7], 2)],
    )
    root = create_df(spark, "entity_id bigint, name string", [(-1, "root")])
    named_chains_df = named_chains(
        chain, documents.select("entity_id", "name").union(root)
    )
    neighbors_df = neighbors(
        create_df(spark, "edges", make_edge_rows([(-1, 7)])), documents, shared_ids=True
    )
    for df in (named_chains_df, neighbors_df):
        assert df.count() == skewed.where("key = 7").count()
        assert largest_partition_fraction(df, spark_partition_id()) < 1 / 2


def test_paths_through_high_fanout_node_are_distributed_across_partitions(spark):
    edges = spark.range(-1, 30_000).selectExpr(
        "IF(id < 0, -2, -1) AS src_id", "int(id) AS edge_pos", "id AS dst_id"
    )
    paths = find_bounded_paths(edges.withColumn("src_id", col("src_id").cast("bigint")))
    assert (
        paths.count() == 30_001
        and largest_partition_fraction(paths, spark_partition_id()) < 1 / 2
    )


def test_document_summary_distributes_duplicate_ids_across_partitions(spark, skewed):
    entities = skewed.where("key IS NOT NULL").selectExpr(
        "key AS entity_id", "string(id) AS name"
    )
    labels = spark.range(500).selectExpr(
        "id AS entity_id", "'level' AS facet", "'Child' AS label"
    )
    edges = create_df(spark, "edges", make_edge_rows([(7, 1), (7, 2), (1, 7)]))
    summary = build_document_summary(entities, labels, edges)
    assert to_multiset(summary) == to_multiset(
        build_entity_summary(entities, labels, edges)
    )
    assert largest_partition_fraction(summary, spark_partition_id()) < 1 / 4


def test_queries_match_reference_sql_with_skewed_in_and_out_degrees(spark, tmp_path):
    ids = range(900)
    pairs = [(n % 900, n * 7 % 907) for n in range(1500)] + [
        (n % 900, 6) for n in range(4000)
    ]
    pairs += [(1, n % 901) for n in range(4000)]
    requests = [
        (
            n,
            timestamp_at(0),
            "list",
            *[None] * 4,
            "n1" if n % 2 else None,
            None,
            30,
            n * 17,
        )
        for n in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        entities=[(n, f"N{n % 97}") for n in ids],
        edges=make_edge_rows(pairs),
        entity_facets=[(n, "level", n % 9) for n in ids]
        + [(n % 900, "skill", 1) for n in range(4000)],
        facet_labels=[("level", rank, name) for name, _, rank in LEVEL_RANKS],
        skills=[(1, "Bite"), (1, "Nip")],
        level_ranks=LEVEL_RANKS,
        api_requests=[
            *requests,
            (100, timestamp_at(0), "neighbors", 6),
            (101, timestamp_at(0), "neighbors", 1),
        ],
    )
    assert all(
        detect_hot_keys(read_table(spark, data_dir, "edges"), [key_col])
        for key_col in ("src_id", "dst_id")
    )
    cases = {
        gold.neighbors_with_levels: gold_sql.NEIGHBORS_WITH_LEVELS,
        gold.stats_by_skill: gold_sql.STATS_BY_SKILL,
        gold.edge_reference_audit: gold_sql.EDGE_REFERENCE_AUDIT,
        graph.longest_chains: graph_sql.LONGEST_CHAINS,
        graph.entity_families: graph_sql.ENTITY_FAMILIES,
        graph.stage_transition_matrix: graph_sql.STAGE_TRANSITION_MATRIX,
        explore.entity_neighbors: explore_sql.ENTITY_NEIGHBORS,
        explore.paginate_catalog: explore_sql.PAGINATE_CATALOG,
        explore.faceted_search: explore_sql.FACETED_SEARCH,
        explore.explore_page_trees: explore_sql.EXPLORE_PAGE_TREES,
        explore.forward_stage_tree: explore_sql.FORWARD_STAGE_TREE,
        explore.successor_list: explore_sql.SUCCESSOR_LIST,
    }
    results = map_concurrently(
        spark, lambda query: to_multiset(query(spark, data_dir)), cases
    )
    for (query, sql), actual in zip(cases.items(), results, strict=True):
        assert actual == to_multiset(run_sql(data_dir, sql)), query.__name__
