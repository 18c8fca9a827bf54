"""Tests for downstream jobs and readers of a lake built by the daily run."""

import json

import pyarrow.dataset as ds
import pytest
from pyspark.errors import AnalysisException

from instar.cli import main
from instar.plans import refresh
from instar.plans.audit import audit_named_lake
from instar.plans.dashboard import read_report
from instar.plans.gold import GOLD_TABLES, run_gold
from instar.plans.silver import SILVER_TABLES, build_edge_report, run_silver
from instar.queries import explore, gold, graph
from instar.schemas import build_source_schema
from instar.sinks.layers import Layer
from instar.sinks.serving import FileStore
from instar.sources.tables import default_level_ranks
from instar.streaming.silver import SilverStream
from tests.graphs import make_edge_rows
from tests.helpers import (
    timestamp_at,
    to_multiset,
    document,
    get_file_mtimes,
    create_df,
    to_tuples,
    write_tables,
)
from tests.test_jobs import make_crawl_tables, load

DOCUMENTS = {
    1: document(1, "Child", [2, 9], skills=[{"id": 5, "skill": "Bite"}]),
    2: document(2, "Adult", [3], prior=[{"id": 1}]),
    3: document(3, "Perfect"),
    4: document(4, "Child"),
    5: document(5),
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("daily")
    source = write_tables(base_dir / "source", **make_crawl_tables({1: DOCUMENTS}))
    store = FileStore(spark, f"{base_dir}/store")
    refresh.run_setup(spark, f"{base_dir}/lake", name="daily")
    assert refresh.run_daily(
        spark, source, f"{base_dir}/lake", store, default_level_ranks(spark), "first"
    ).succeeded
    return f"{base_dir}/lake"


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    job = SilverStream(spark, str(tmp_path_factory.mktemp("streamed")))
    job.seed(
        create_df(
            spark,
            "raw_entities",
            [
                (entity_id, raw_json, timestamp_at(0))
                for entity_id, raw_json in DOCUMENTS.items()
            ],
        )
    )
    return job.location


@pytest.mark.parametrize("location", ["lake", "streamed"])
def test_queries_read_batch_and_streaming_output(spark, request, location):
    data_dir = request.getfixturevalue(location)
    assert to_tuples(graph.top_chains(spark, data_dir).select("root_name", "path")) == [
        ("E1", (1, 2, 3))
    ]
    degrees = graph.degree_profile(spark, data_dir).select(
        "entity_id", "out_edges", "in_edges"
    )
    assert to_multiset(degrees) == to_multiset(
        [(1, 2, 0), (2, 1, 1), (3, 0, 1), (9, 0, 1)]
    )
    assert to_tuples(gold.stats_by_skill(spark, data_dir)) == [("Bite", 1)]
    assert to_multiset(explore.successor_list(spark, data_dir)) == to_multiset(
        [(1, 1, "E2"), (2, 1, "E3")]
    )


def test_new_session_reads_all_tables_by_name(spark, lake):
    new_session = spark.newSession()
    tables_by_layer = {
        "bronze": ["raw_entities", "run_verdicts"],
        "silver": SILVER_TABLES,
        "gold": GOLD_TABLES,
    }
    for layer_name, table_names in tables_by_layer.items():
        layer = Layer(spark, f"{lake}/{layer_name}")
        for name in table_names:
            assert to_multiset(
                new_session.sql(f"SELECT * FROM daily_{layer_name}.{name}")
            ) == to_multiset(layer.read(name))


def test_audit_traces_all_ids_without_modifying_files(spark, lake):
    mtimes_before = get_file_mtimes(lake)
    assert to_multiset(audit_named_lake(spark.newSession(), "daily")) == to_multiset(
        [
            (1, 1, 2, 0, 1, 1, 0, 1, False),
            (2, 1, 1, 1, 1, 1, 1, 1, False),
            (3, 1, 0, 1, 0, 0, 1, 1, False),
            (4, 1, 0, 0, 0, 0, 0, 0, False),
            (5, 1, 0, 0, 0, 0, 0, 0, True),
            (9, 0, 0, 1, 0, 0, 1, 0, None),
        ]
    )
    assert get_file_mtimes(lake) == mtimes_before


def test_audit_fails_before_gold_is_built(spark, tmp_path):
    refresh.run_setup(spark, str(tmp_path), name="unfinished")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        audit_named_lake(spark, "unfinished")
    assert main(["audit", "--lake", str(tmp_path)]) == 2


def test_each_report_reads_only_its_own_table(spark, lake):
    level_report = read_report(spark, f"{lake}/gold", "level")
    assert to_multiset(level_report) == to_multiset(
        [(1, "Child", 2), (2, "Adult", 1), (3, "Perfect", 1)]
    )
    chain_report = read_report(spark, f"{lake}/gold", "chains", k=50)
    assert to_tuples(chain_report) == [(1, "E1", "E3", 3, (1, 2, 3))]
    assert all("/named_chains/" in path for path in chain_report.inputFiles())
    assert [
        main(["report", "chains", "--lake", lake, "--k", k]) for k in ("0", "1", "51")
    ] == [2, 0, 2]


def test_id_filter_prunes_row_groups_and_cli_prints_all_neighbors(
    spark, tmp_path, capsys, large_data_plans
):
    pairs = [(n, (7 * n + step) % 4000) for n in range(4000) for step in (1, 2)] + [
        (n, -1) for n in range(300)
    ]
    silver_dir = write_tables(
        tmp_path / "silver",
        entities=[(n, f"{n:080}") for n in range(4000)],
        edges=make_edge_rows(pairs),
    )
    run_gold(spark, silver_dir, f"{tmp_path}/gold", default_level_ranks(spark))
    for name in ("summary", "neighbors"):
        files = list(
            ds.dataset(
                *Layer(spark, f"{tmp_path}/gold").table(name).folders()
            ).get_fragments()
        )
        matching_row_groups = [
            group
            for file in files
            for group in file.split_by_row_group(ds.field("entity_id") == 2024)
        ]
        assert len(files) == 8 and len(matching_row_groups) <= 2
    assert main(["neighbors", "--lake", str(tmp_path), "--", "-1"]) == 0
    printed_names = [
        json.loads(line)["related_name"]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_names == [f"{n:080}" for n in range(300)]


def test_silver_supports_custom_source_key_mapping(spark, tmp_path):
    key_mapping = {
        "id": "${no}",
        "flag": "it's `odd`",
        "prior": "NAME",
        "next": "grows.into",
        "next.name": "form",
    }
    first_doc = {
        "${no}": 1,
        "name": "a",
        "it's `odd`": True,
        "grows.into": [{"id": 2, "form": "b", "name": "unmapped"}],
    }
    second_doc = {
        "${no}": 2,
        "name": 1.50,
        "NAME": [{"id": 1}],
        "grows.into": [{"id": 1}, 7],
        "next": [{"id": 5}],
    }
    load(spark, tmp_path, {1: json.dumps(first_doc), 2: json.dumps(second_doc)})
    run_silver(
        spark,
        f"{tmp_path}/bronze",
        f"{tmp_path}/silver",
        schema=build_source_schema(key_mapping),
    )
    assert to_multiset(
        build_edge_report(spark, f"{tmp_path}/silver").drop("condition")
    ) == to_multiset(
        [
            (1, 0, 2, "b", True, True),
            (2, 0, 1, None, False, False),
            (2, 1, None, None, False, False),
        ]
    )


@pytest.mark.parametrize(
    "keys", [{"successors": "x"}, {"next.label": "x"}, {"flag": "name"}]
)
def test_rejects_invalid_key_mapping(keys):
    with pytest.raises(ValueError, match="key"):
        build_source_schema(keys)
