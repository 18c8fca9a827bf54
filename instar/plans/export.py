"""Export job: publish the gold tables to the serving store, atomically per table."""

import logging
from collections import deque
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from instar.operators.constraints import ServingTable, count_bad_rows
from instar.runtime.parallel import map_concurrently, started
from instar.schemas import MENU_FACETS, SUMMARY_FACETS, facet_list_name
from instar.sinks.layers import Layer
from instar.sinks.serving import ServingStore, publish

SUMMARY = ServingTable(
    "summary",
    {
        "entity_id": "bigint",
        "name": "string",
        "flag": "boolean",
        "release_date": "string",
        "image_url": "string",
        **{facet_list_name(facet): "array<string>" for facet in SUMMARY_FACETS},
        "next_count": "int",
    },
    key="entity_id",
    required=("name",),
)
DISTRIBUTIONS = tuple(
    ServingTable(
        f"stats_by_{facet}", {"label": "string", "entity_count": "int"}, key="label"
    )
    for facet in MENU_FACETS
)
NAMED_CHAINS = ServingTable(
    "named_chains",
    {
        "root_name": "string",
        "leaf_name": "string",
        "depth": "int",
        "path": "array<bigint>",
    },
)
NEIGHBORS = ServingTable(
    "neighbors",
    {
        "entity_id": "bigint",
        "direction": "string",
        "related_id": "bigint",
        "related_name": "string",
        "related_image_url": "string",
        "condition": "string",
        "related_levels": "array<string>",
    },
    required=("entity_id", "direction", "related_id", "related_name"),
)

# Listed in publish order.
SERVING_TABLES = (SUMMARY, *DISTRIBUTIONS, NAMED_CHAINS, NEIGHBORS)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Result of publishing one table: 'published', 'rejected', or 'skipped' after an earlier rejection."""

    table_name: str
    outcome: str
    gold_rows: int
    bad_rows: int
    live_rows: int


def run_export(
    spark: SparkSession, gold_location: str, store: ServingStore
) -> list[PublishResult]:
    """Publish the gold tables in order, stopping before the first with a bad row. Earlier tables stay live.

    All tables are validated up front to avoid copying one that would then be rejected.
    """
    gold = Layer(spark, gold_location)
    gold_dfs = {table.name: gold.read(table.name) for table in SERVING_TABLES}
    counts = map_concurrently(
        spark,
        lambda table: count_bad_rows(gold_dfs[table.name], table).first(),
        SERVING_TABLES,
    )
    checks = dict(zip(gold_dfs, counts, strict=True))

    to_publish = list(
        takewhile(lambda table: not checks[table.name].bad_rows, SERVING_TABLES)
    )
    _publish_in_order(spark, store, to_publish, gold_dfs)
    live_counts = map_concurrently(spark, store.count, to_publish)

    results = []
    for i, (name, check) in enumerate(checks.items()):
        published = i < len(to_publish)
        outcome = (
            "published"
            if published
            else "rejected" if i == len(to_publish) else "skipped"
        )
        results.append(
            PublishResult(
                name,
                outcome,
                check.row_count,
                check.bad_rows,
                live_counts[i] if published else 0,
            )
        )
        log.log(logging.INFO if published else logging.WARNING, "%s", results[-1])
    return results


def _publish_in_order(
    spark: SparkSession,
    store: ServingStore,
    tables: list[ServingTable],
    gold_dfs: dict[str, DataFrame],
) -> None:
    """Load all tables concurrently, and swap each in as soon as it and all preceding tables are loaded.

    If a load or swap fails, earlier tables stay live and the staged copies of later tables are discarded.
    """
    with started(
        spark, lambda table: store.load(table, gold_dfs[table.name]), tables
    ) as futures:
        pending = deque(zip(tables, futures, strict=True))
        try:
            while pending:
                table, future = pending.popleft()
                store.swap_in(table, future.result())
        finally:
            for table, future in pending:
                if not future.exception():
                    store.abandon(table, future.result())


def publish_extracts(
    extracts: DataFrame, sequence_col: str, table: ServingTable, store: ServingStore
) -> list[dict]:
    """Validate and publish successive full extracts of one table, ordered by `sequence_col`.

    An extract with a bad row is reported and leaves the live table unchanged. Returns one dict per
    extract with its sequence number, `row_count`, `bad_rows` and `outcome`.
    """
    results = []
    for check in sorted(count_bad_rows(extracts, table, by=(sequence_col,)).collect()):
        if check.bad_rows:
            log.warning(
                "extract %s of %s rejected: %d bad rows",
                check[sequence_col],
                table.name,
                check.bad_rows,
            )
        else:
            publish(
                store, table, extracts.where(col(sequence_col) == check[sequence_col])
            )
        results.append(
            check.asDict() | {"outcome": "rejected" if check.bad_rows else "published"}
        )
    store.discard_backups(table)
    return results
