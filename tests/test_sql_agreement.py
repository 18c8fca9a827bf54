"""Test that each query with reference SQL returns exactly the same rows and has a scalable plan at every step."""

import importlib
import inspect
import os
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest

import instar.queries
from tests.helpers import to_multiset, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InArrow",
)


def _find_queries_with_sql() -> dict:
    queries = {}
    for module in pkgutil.iter_modules(instar.queries.__path__, "instar.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            sql_definitions = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if not name.startswith("_") and name.upper() in sql_definitions:
                    queries[name] = (query, sql_definitions[name.upper()])
    return queries


QUERIES = _find_queries_with_sql()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since a single query on small tables leaves most cores idle."""
    plans: ContextVar[list[str]] = ContextVar("plans")
    dataframe_cls = type(spark.range(0))
    original_observe = dataframe_cls.observe

    def record_plan_and_observe(df, *args):
        """Record the physical plan. Every step that a query materializes calls observe() when it is written."""
        plans.get([]).append(_get_physical_plan(df))
        return original_observe(df, *args)

    def run_query(name: str, data_dir: str):
        plans.set(step_plans := [])
        result_df = QUERIES[name][0](spark, data_dir)
        return result_df.toArrow(), "\n".join(
            [*step_plans, _get_physical_plan(result_df)]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runnable_cases = [
        case
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "observe", record_plan_and_observe)
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in runnable_cases
        }
        pool.shutdown(cancel_futures=True)


def _get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), QUERIES[name][1])
    actual, plan = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
