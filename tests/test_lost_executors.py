"""Test that results stay correct when shuffle output is lost mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager

from instar.queries import (
    explore,
    explore_sql,
    gold,
    gold_sql,
    graph,
    graph_sql,
    streams,
    streams_sql,
)
from instar.runtime.parallel import map_concurrently
from tests.helpers import to_multiset, run_sql


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, with exponential backoff so that every stage eventually completes."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    stop_event = threading.Event()
    injected_faults = []

    def inject_faults():
        while not stop_event.wait(2 * 1.3 ** len(injected_faults)):
            injected_faults.append(tracker.removeOutputsOnExecutor(executor_id))

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield injected_faults
    finally:
        stop_event.set()
        injector_thread.join()


def test_batch_iterative_and_streaming_queries_recover_from_shuffle_loss(
    spark, sample_dir, large_data_plans
):
    cases = {
        gold.gold_aggregate: gold_sql.GOLD_AGGREGATE,
        graph.entity_families: graph_sql.ENTITY_FAMILIES,
        explore.entity_neighbors: explore_sql.ENTITY_NEIGHBORS,
        explore.faceted_search: explore_sql.FACETED_SEARCH,
        streams.stream_bronze_upsert: streams_sql.STREAM_BRONZE_UPSERT,
        streams.stream_fetch_health: streams_sql.STREAM_FETCH_HEALTH,
    }
    with losing_shuffle_output(spark) as injected_faults:
        results = map_concurrently(
            spark, lambda query: to_multiset(query(spark, sample_dir)), cases
        )
    assert injected_faults
    for (query, sql), actual in zip(cases.items(), results, strict=True):
        assert actual == to_multiset(run_sql(sample_dir, sql)), query.__name__
