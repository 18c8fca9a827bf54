"""Crawl the paginated source in parallel and record the responses for the ingest job."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import DataFrame

from instar.operators.crawl import (
    extract_listed_entities,
    find_listing_ends,
    classify_pages,
)
from instar.operators.frames import union_all
from instar.runtime.scratch import materialize, save
from instar.sources.http import RateLimitedClient, CrawlPolicy, Source
from instar.sources.tables import table_path

# Cap each round at the number of pages already read plus this many, so a wrong page count wastes few requests.
PREFETCH_PAGES = 64
RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class CrawlResult:
    """Responses recorded by a crawl: the final attempt for each listing page and every attempt for each entity ID."""

    listing_pages: DataFrame
    detail_responses: DataFrame

    def append_to(self, source_dir: str) -> None:
        """Append responses to a source directory. Pages are written last because they make a run visible to ingest."""
        self.detail_responses.write.mode("append").parquet(
            table_path(source_dir, "detail_responses")
        )
        self.listing_pages.write.mode("append").parquet(
            table_path(source_dir, "listing_pages")
        )


def crawl(runs_df: DataFrame, source: Source, policy: CrawlPolicy) -> CrawlResult:
    """For each distinct run_id, paginate through the listing and then fetch each listed ID once."""
    pages_df, listing_ends_df = _crawl_listing(runs_df, source, policy)
    ids_df = (
        extract_listed_entities(pages_df, listing_ends_df)
        .select("run_id", "entity_id")
        .dropna()
        .distinct()
    )
    responses_df = _send_requests(
        source.detail_requests(ids_df), "entity_id", source, policy
    ).drop("is_final")
    return CrawlResult(pages_df, materialize(responses_df))


def _crawl_listing(
    runs_df: DataFrame, source: Source, policy: CrawlPolicy
) -> tuple[DataFrame, DataFrame]:
    """Fetch pages in rounds until every run has ended. Each round is materialized to avoid resending requests."""
    pending_pages_df = runs_df.selectExpr("run_id", "0 AS page_no").distinct()
    round_dfs = []
    while True:
        responses_df = _send_requests(
            source.page_requests(pending_pages_df, policy.page_size),
            "page_no",
            source,
            policy,
        )
        round_dfs.append(
            materialize(responses_df.where("is_final").drop("attempt", "is_final"))
        )
        pages_df = union_all(round_dfs)
        page_states_df = classify_pages(pages_df)
        listing_ends = save(
            find_listing_ends(page_states_df), unfinished="count_if(ending = 'absent')"
        )
        if not listing_ends.measures["unfinished"]:
            return pages_df, listing_ends.rows
        last_page_expr = f"least(total_pages - 1, 2 * page_no + {PREFETCH_PAGES})"
        pending_pages_df = (
            listing_ends.rows.where("ending = 'absent'")
            .selectExpr("run_id", "int(end_page - 1) AS page_no")
            .join(page_states_df, ["run_id", "page_no"])
            .selectExpr(
                "run_id",
                f"explode(sequence(page_no + 1, int({last_page_expr}))) AS page_no",
            )
        )


def _send_requests(
    requests_df: DataFrame, key: str, source: Source, policy: CrawlPolicy
) -> DataFrame:
    """Send requests from `policy.workers` tasks and return one row per attempt for each (run_id, key, request)."""

    def fetch_partition(batches: Iterator) -> Iterator:
        import pyarrow as pa

        response_fields = {
            "attempt": pa.int32(),
            "status": pa.int32(),
            "body": pa.string(),
            "seconds": pa.float64(),
            "is_final": pa.bool_(),
        }
        with closing(source.connect()) as session:
            client = RateLimitedClient(session, policy, TaskContext.get().partitionId())
            for batch in batches:
                schema = pa.schema(
                    [batch.field("run_id"), batch.field(key), *response_fields.items()]
                )
                attempts = (
                    row | attempt
                    for row in batch.to_pylist()
                    for attempt in client.attempts(row["request"])
                )
                while responses := list(islice(attempts, RESPONSES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(responses, schema)

    key_type = dict(requests_df.dtypes)[key]
    return (
        requests_df.select("run_id", key, "request")
        .repartition(policy.workers, "run_id", key)
        .mapInArrow(
            fetch_partition,
            f"run_id bigint, {key} {key_type}, attempt int, status int, body string, seconds double, "
            "is_final boolean",
        )
        .selectExpr(
            "run_id",
            key,
            "attempt",
            "status",
            "body",
            "timestamp_seconds(seconds) AS fetched_at",
            "is_final",
        )
    )
