"""Derive listed ids, fetch outcomes and per-run verdicts from recorded crawl responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when, window

from instar.functions.evaluation import evaluate_once
from instar.functions.http import (
    MAX_RETRIES,
    exceeds_failure_threshold,
    is_success,
    is_transient,
)
from instar.functions.json import parse_json_object
from instar.operators.skew import join_lookup
from instar.schemas import (
    LISTING_PAGE_SCHEMA,
    REQUIRED_KEYS,
    REQUIRED_KEYS_SCHEMA,
    prune_schema,
)

RESPONSE_KEY = ["run_id", "entity_id", "attempt"]


def classify_pages(listing_pages: DataFrame) -> DataFrame:
    """Classify each listing page as 'failed', 'not_json', 'empty', 'last' or 'more'."""
    pruned_schema = prune_schema(LISTING_PAGE_SCHEMA, ("content.id", "pageable"))
    return (
        listing_pages.withColumn(
            "page", evaluate_once(parse_json_object("body", pruned_schema))
        )
        .withColumn("total_pages", expr("coalesce(page.pageable.totalPages, 1)"))
        .withColumn("succeeded", is_success("status"))
        .selectExpr(
            "run_id",
            "page_no",
            "total_pages",
            """CASE WHEN NOT succeeded THEN 'failed'
                    WHEN page IS NULL THEN 'not_json'
                    WHEN coalesce(array_size(page.content), 0) = 0 THEN 'empty'
                    WHEN page_no + 1L >= total_pages THEN 'last'
                    ELSE 'more' END AS state""",
        )
    )


def find_listing_ends(page_states: DataFrame) -> DataFrame:
    """Return each run's end page when paginating from page 0, its state, and whether it aborts the run.

    Each page also emits placeholder rows for page 0 and the next page. A page with only placeholders is
    'absent', so two aggregations detect gaps without sorting any run.
    """
    expected_pages = page_states.selectExpr(
        "run_id",
        "stack(3, bigint(page_no), state, page_no + 1L, NULL, 0L, NULL) AS (page_no, state)",
    )
    return (
        expected_pages.where("page_no >= 0")
        .groupBy("run_id", "page_no")
        .agg(expr("coalesce(max(state), 'absent') AS state"))
        .where("state != 'more'")
        .groupBy("run_id")
        .agg(expr("min(page_no) AS end_page"), expr("min_by(state, page_no) AS ending"))
        .withColumn("aborted", expr("ending NOT IN ('empty', 'last')"))
    )


def extract_listed_entities(
    listing_pages: DataFrame, listing_ends: DataFrame
) -> DataFrame:
    """Return one row per listing entry up to each run's end page, excluding aborted runs."""
    completed_runs = listing_ends.where("NOT aborted").select("run_id", "end_page")
    pages = listing_pages.select("run_id", "page_no", "body").distinct()
    return (
        join_lookup(pages, completed_runs, ["run_id"], keys_like=listing_pages)
        .where("page_no BETWEEN 0 AND end_page")
        .withColumn(
            "page", evaluate_once(parse_json_object("body", LISTING_PAGE_SCHEMA))
        )
        .selectExpr(
            "run_id", "page_no", "posexplode(page.content) AS (entry_pos, entry)"
        )
        .selectExpr(
            "run_id",
            "page_no",
            "entry_pos",
            "entry.id AS entity_id",
            "entry.name",
            "entry.href",
        )
    )


def _with_missing_keys(responses: DataFrame) -> DataFrame:
    """Add `document` (the partially parsed body, null unless it is a JSON object) and its `missing_keys`.

    Parsing cannot distinguish a missing key from a null value, so the few bodies with either are parsed again.
    """
    required_keys_sql = f"array{tuple(sorted(REQUIRED_KEYS))}"
    all_non_null_sql = " AND ".join(
        f"document.{key} IS NOT NULL" for key in REQUIRED_KEYS
    )
    return responses.withColumn(
        "document", evaluate_once(parse_json_object("body", REQUIRED_KEYS_SCHEMA))
    ).selectExpr(
        "*",
        f"""CASE WHEN document IS NULL THEN {required_keys_sql}
                 WHEN {all_non_null_sql} THEN array()
                 ELSE array_except({required_keys_sql}, json_object_keys(body)) END AS missing_keys""",
    )


def find_incomplete_responses(detail_responses: DataFrame) -> DataFrame:
    """Return successful responses that are not JSON objects or lack required keys, listing the missing keys."""
    return (
        _with_missing_keys(detail_responses.where(is_success("status")))
        .where("size(missing_keys) > 0")
        .selectExpr(*RESPONSE_KEY, "document IS NOT NULL AS is_object", "missing_keys")
        .distinct()
    )


def resolve_fetch_outcomes(
    detail_responses: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Resolve each (run_id, entity_id) from its first non-transient response within the retry limit.

    Bodies are validated map-side, so only outcomes are shuffled.
    """
    is_terminal = col("attempt").between(1, max_retries + 1) & ~is_transient("status")
    outcome_sql = """
        CASE WHEN NOT succeeded THEN 'http_error'
             WHEN document IS NULL THEN 'not_json'
             WHEN size(missing_keys) > 0 THEN 'missing_keys'
             WHEN document.id IS NULL THEN 'bad_id'
             ELSE 'ok' END"""
    attempt_result = expr(
        f"IF(decides, struct(attempt, status, {outcome_sql} AS outcome, document.id), NULL)"
    )
    return (
        _with_missing_keys(detail_responses)
        .withColumns({"decides": is_terminal, "succeeded": is_success("status")})
        .withColumn("answer", evaluate_once(attempt_result))
        .groupBy("run_id", "entity_id")
        .agg(expr("min(answer) AS answer"))
        .selectExpr(
            "run_id",
            "entity_id",
            "coalesce(answer.outcome, 'exhausted') AS outcome",
            "answer.attempt",
            "answer.status",
            "IF(answer.outcome = 'ok', answer.id, NULL) AS document_id",
        )
    )


def join_listed_outcomes(listed_entities: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each listed id's occurrence count and fetch outcome per run, defaulting to 'no_response'."""
    return (
        listed_entities.groupBy("run_id", "entity_id")
        .agg(expr("count(1) AS times_listed"))
        .join(outcomes, ["run_id", "entity_id"], "left")
        .fillna({"outcome": "no_response"})
    )


def run_verdicts(listing_ends: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute each run's verdict from the output of `find_listing_ends` and `join_listed_outcomes`."""
    counts = fetches.groupBy("run_id").agg(
        expr("sum(times_listed) AS listed"),
        expr("sum(IF(outcome = 'ok', 0, times_listed)) AS failed"),
    )
    verdict = (
        when(col("aborted"), "aborted")
        .when(col("listed") == 0, "empty")
        .when(
            exceeds_failure_threshold(col("failed"), col("listed")), "too_many_failures"
        )
        .otherwise("passed")
    )
    failure_ratio = expr("coalesce(try_divide(failed, listed), 0D) AS failure_ratio")
    return (
        listing_ends.join(counts, "run_id", "left")
        .fillna(0, ["listed", "failed"])
        .select("run_id", "listed", "failed", failure_ratio, verdict.alias("verdict"))
    )


def extract_accepted_documents(
    detail_responses: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Convert accepted responses to bronze rows keyed by the id in the document. Each run is one batch."""
    accepted = fetches.where("outcome = 'ok'").select(*RESPONSE_KEY, "document_id")
    bodies = detail_responses.where(is_success("status")).select(
        *RESPONSE_KEY, "body", "fetched_at"
    )
    return join_lookup(bodies, accepted, RESPONSE_KEY).selectExpr(
        "document_id AS entity_id",
        "body AS raw_json",
        "fetched_at AS ingested_at",
        "run_id AS batch_no",
    )


def count_hourly_responses(responses: DataFrame) -> DataFrame:
    """Count responses, retries and errors per UTC hour. Expects deduplicated `responses`."""
    is_transient_error = is_transient("status")
    return responses.groupBy(
        window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        expr("count(1) AS responses"),
        expr("count_if(attempt > 1) AS retries"),
        count_if(is_transient_error).alias("transient_errors"),
        count_if(~is_transient_error & ~is_success("status")).alias("final_errors"),
    )


def with_alert(hourly_counts: DataFrame) -> DataFrame:
    """Flag rows from `count_hourly_responses` whose error rate exceeds the failure threshold."""
    return hourly_counts.withColumn(
        "alert",
        exceeds_failure_threshold(
            expr("transient_errors + final_errors"), col("responses")
        ),
    )
