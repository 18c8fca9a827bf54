"""Command-line interface with one subcommand per job, intended for use by a scheduler.

Exits with status 1 if a quality gate fails, and 2 if an argument or input is invalid.
"""

import argparse
import inspect
import json
import logging
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from instar.operators import browse
from instar.plans.audit import audit_lake
from instar.plans.dashboard import REPORTS, read_report
from instar.plans.export import run_export
from instar.plans.gold import run_gold
from instar.plans.ingest import run_ingest
from instar.plans.refresh import run_daily, run_setup, run_transform
from instar.plans.silver import run_silver
from instar.plans.tasks import QualityGateFailure
from instar.queries import (
    bronze,
    crawl,
    estimates,
    explore,
    gold,
    graph,
    runs,
    serving,
    silver,
    streams,
)
from instar.runtime.session import build_session
from instar.schemas import DOCUMENT_SCHEMA, build_source_schema
from instar.sinks.bronze import BronzeTables
from instar.sinks.layers import LAYERS, Layer
from instar.sinks.serving import ServingStore, open_store
from instar.sinks.tables import unused_folders
from instar.sources import crawler
from instar.sources.http import CrawlPolicy, HttpSource
from instar.sources.tables import default_level_ranks, stream_table
from instar.streaming.bronze import BronzeStream, FileLoader
from instar.streaming.distributions import DistributionStream
from instar.streaming.documents import DocumentStream
from instar.streaming.gold import GoldStream
from instar.streaming.health import HealthStream
from instar.streaming.silver import SilverStream

_QUERIES = {
    name: function
    for module in (
        crawl,
        bronze,
        silver,
        gold,
        graph,
        estimates,
        explore,
        serving,
        runs,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}

log = logging.getLogger(__name__)


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Create any missing lake layers and bronze tables, and register the lake in the Spark catalog."""
    run_setup(spark, args.lake, args.existing_bronze, args.catalog_name)
    return True


def _run_crawl(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Crawl the paginated source once and append the responses to the source folder."""
    run_id = time.time_ns() // 1_000_000
    run_df = spark.range(run_id, run_id + 1).toDF("run_id")
    policy = CrawlPolicy(interval=args.interval, workers=args.workers)
    crawler.crawl(run_df, HttpSource(args.url), policy).append_to(args.source)
    log.info("recorded run %d", run_id)
    return True


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load recorded crawl runs into bronze and validate each run."""
    report = run_ingest(
        spark, args.source, f"{args.lake}/bronze", _resolve_first_run(spark, args)
    )
    return report.runs > 0 and report.failed_runs == 0


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild silver from bronze if the parse quality gate passes."""
    run_silver(
        spark,
        f"{args.lake}/bronze",
        f"{args.lake}/silver",
        args.strict,
        _resolve_schema(args),
    )
    return True


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild gold from silver."""
    run_gold(
        spark, f"{args.lake}/silver", f"{args.lake}/gold", _level_ranks(spark, args)
    )
    return True


def _run_transform(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run or resume the setup, silver and gold jobs."""
    run = run_transform(
        spark,
        args.lake,
        _level_ranks(spark, args),
        args.run_name,
        args.stop_before,
        _resolve_schema(args),
    )
    return run.succeeded


def _run_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish gold to the serving store."""
    return all(
        table.outcome == "published"
        for table in run_export(
            spark, f"{args.lake}/gold", _open_serving_store(spark, args)
        )
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run or resume the ingest, transform and export jobs."""
    store = _open_serving_store(spark, args)
    level_ranks = _level_ranks(spark, args)
    options = {
        "first_run": _resolve_first_run(spark, args),
        "stop_before": args.stop_before,
        "schema": _resolve_schema(args),
    }
    return run_daily(
        spark, args.source, args.lake, store, level_ranks, args.run_name, **options
    ).succeeded


def _run_load_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the JSON-lines files that have landed since the last load."""
    FileLoader(spark, args.location).load(args.landing)
    return True


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally update tables from new staged_entities files (detail_responses for the health job)."""
    if args.job == "health":
        HealthStream(spark, args.location).watch(
            stream_table(spark, args.source, "detail_responses"), args.every
        )
        return True
    if args.job == "bronze":
        job = BronzeStream(spark, args.location, args.existing_bronze)
    else:
        job = _create_document_stream(spark, args)
        if args.existing_bronze:
            job.seed(spark.read.parquet(args.existing_bronze))
    job.consume(stream_table(spark, args.source, "staged_entities"), args.every)
    return True


def _run_search(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show one page of gold summaries matching the given filters."""
    summary_df = Layer(spark, f"{args.lake}/gold").read("summary")
    matches_df = browse.search(
        summary_df, args.level, args.type, args.attribute, args.term, args.flag
    )
    _write_result(browse.page(matches_df, args.limit, args.offset), args)
    log.info("%d matches in all", matches_df.count())
    return True


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show one entity's gold summary; fail if there is no such entity."""
    entity_df = browse.lookup(
        Layer(spark, f"{args.lake}/gold").read("summary"), args.entity_id
    )
    _write_result(entity_df, args)
    return not entity_df.isEmpty()


def _neighbors(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show one entity's successors and predecessors."""
    _write_result(
        browse.get_neighbors(
            Layer(spark, f"{args.lake}/gold").read("neighbors"), args.entity_id
        ),
        args,
    )
    return True


def _run_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show a full distribution or the deepest chains from the gold tables."""
    _write_result(
        read_report(spark, f"{args.lake}/gold", args.report, args.k).orderBy(
            "position"
        ),
        args,
    )
    return True


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile ids across the lake's silver and gold tables (read-only)."""
    _write_result(audit_lake(spark, args.lake), args)
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL on the lake, with tables exposed as views such as silver_fact_edges and gold_summary."""
    for layer in LAYERS:
        Layer(spark, f"{args.lake}/{layer}").register_views(layer)
    _write_result(spark.sql(args.statement), args)
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query on a folder of input tables or on a lake."""
    _write_result(_QUERIES[args.name](spark, args.source), args)
    return True


def _run_unused_folders(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List orphaned folders that no table references, without deleting them."""
    for folder in unused_folders(spark, args.folder):
        print(folder)
    return True


_OPTIONS = {
    "job": {"choices": ["bronze", "silver", "gold", "distributions", "health"]},
    "report": {"choices": REPORTS},
    "name": {
        "choices": _QUERIES,
        "metavar": "name",
        "help": "one of the queries below",
    },
    "entity_id": {"type": int},
    "statement": {"help": "a Spark SQL query"},
    "folder": {"help": "a lake, a serving folder or a stream job's location"},
    "--lake": {
        "required": True,
        "help": "folder that holds the bronze, silver and gold layers",
    },
    "--source": {"required": True, "help": "folder that holds the input tables"},
    "--location": {
        "required": True,
        "help": "folder for the job's tables and checkpoint; for gold, a lake",
    },
    "--landing": {
        "required": True,
        "help": "folder with one batch_no=N folder per batch",
    },
    "--store": {"required": True, "help": "JDBC URL or folder of the serving store"},
    "--store-properties": {
        "help": "local JSON file with JDBC properties, such as user and password"
    },
    "--url": {"required": True, "help": "address of the source's listing"},
    "--interval": {
        "type": float,
        "default": CrawlPolicy.interval,
        "help": "seconds between calls, overall",
    },
    "--workers": {
        "type": int,
        "default": CrawlPolicy.workers,
        "help": "tasks that make calls",
    },
    "--existing-bronze": {
        "help": "Parquet files with one raw document per id to start from"
    },
    "--catalog-name": {
        "help": "NAME, to let any session read the tables as NAME_gold.summary and so on"
    },
    "--keys": {
        "help": 'local JSON file with the source\'s own key names, such as {"next": "later"}'
    },
    "--k": {"type": int, "default": 10, "help": "chains in the report"},
    "--first-run": {"type": int, "help": "ignore the crawl runs with a lower run_id"},
    "--new-runs": {
        "action": "store_true",
        "help": "ignore the crawl runs up to the last one that was ingested",
    },
    "--strict": {
        "action": "store_true",
        "help": "also refuse documents with a mistyped value",
    },
    "--level-ranks": {
        "help": "Parquet table of level_name and stage_rank; by default the built-in order"
    },
    "--run-name": {
        "default": f"{datetime.now(UTC):%F}",
        "help": "the run to start or resume; by default today's",
    },
    "--stop-before": {"help": "hold the run at this task"},
    "--every": {"help": 'keep running at an interval such as "1 minute"'},
    "--level": {"help": "a level that the entity must have"},
    "--type": {"help": "a type that the entity must have"},
    "--attribute": {"help": "an attribute that the entity must have"},
    "--term": {"help": "part of the name in any case, with _ for any one character"},
    "--flag": {
        "action": argparse.BooleanOptionalAction,
        "help": "only variant forms, or only the others",
    },
    "--limit": {
        "type": int,
        "default": browse.DEFAULT_PAGE_SIZE,
        "help": "entities on the page",
    },
    "--offset": {"type": int, "default": 0, "help": "matches to skip"},
    "--output": {
        "help": "new Parquet folder for the result; by default all of it is printed as JSON lines"
    },
}

_COMMANDS = {
    "setup": (_run_setup, "--lake --existing-bronze --catalog-name"),
    "crawl": (_run_crawl, "--url --source --interval --workers"),
    "ingest": (_run_ingest, "--source --lake --first-run --new-runs"),
    "silver": (_run_silver, "--lake --strict --keys"),
    "gold": (_run_gold, "--lake --level-ranks"),
    "transform": (
        _run_transform,
        "--lake --level-ranks --run-name --stop-before --keys",
    ),
    "export": (_run_export, "--lake --store --store-properties"),
    "daily": (
        _run_daily,
        "--source --lake --store --store-properties --level-ranks --run-name --first-run --new-runs --stop-before "
        "--keys",
    ),
    "load-files": (_run_load_files, "--landing --location"),
    "stream": (
        _run_stream,
        "job --source --location --existing-bronze --every --keys --level-ranks",
    ),
    "search": (
        _run_search,
        "--lake --level --type --attribute --term --flag --limit --offset --output",
    ),
    "lookup": (_run_lookup, "entity_id --lake --output"),
    "neighbors": (_neighbors, "entity_id --lake --output"),
    "report": (_run_report, "report --lake --k --output"),
    "audit": (_run_audit, "--lake --output"),
    "sql": (_sql, "statement --lake --output"),
    "query": (_query, "name --source --output"),
    "unused-folders": (_run_unused_folders, "folder"),
}


def _write_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        for (line,) in df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def _create_document_stream(
    spark: SparkSession, args: argparse.Namespace
) -> DocumentStream:
    if args.job == "gold":
        layer_paths = f"{args.location}/silver", f"{args.location}/gold"
        return GoldStream(
            spark, *layer_paths, _level_ranks(spark, args), _resolve_schema(args)
        )
    return {"silver": SilverStream, "distributions": DistributionStream}[args.job](
        spark, args.location, _resolve_schema(args)
    )


def _resolve_schema(args: argparse.Namespace) -> StructType:
    return (
        build_source_schema(json.loads(Path(args.keys).read_text()))
        if args.keys
        else DOCUMENT_SCHEMA
    )


def _resolve_first_run(spark: SparkSession, args: argparse.Namespace) -> int | None:
    return (
        BronzeTables(spark, f"{args.lake}/bronze").first_new_run()
        if args.new_runs
        else args.first_run
    )


def _level_ranks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.level_ranks)
        if args.level_ranks
        else default_level_ranks(spark)
    )


def _open_serving_store(spark: SparkSession, args: argparse.Namespace) -> ServingStore:
    properties = (
        json.loads(Path(args.store_properties).read_text())
        if args.store_properties
        else None
    )
    return open_store(spark, args.store, properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="instar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    query_help_lines = [
        f"  {name:<31}{query.__doc__.splitlines()[0]}"
        for name, query in _QUERIES.items()
    ]
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help_lines])
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("instar").setLevel(logging.INFO)
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except QualityGateFailure as failure:
        log.error("%s", failure)
        return 1
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 2
