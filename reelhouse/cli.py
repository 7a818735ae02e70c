"""Command-line interface: run with ``python -m reelhouse COMMAND ...`` or ``spark-submit``."""

import argparse
import logging
import os
import signal
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse import plans
from reelhouse.jobs import (
    extracts,
    guarded,
    merges,
    pull,
    refresh,
    repair,
    reports,
    snapshots,
)
from reelhouse.session import build_session
from reelhouse.sources import json_records
from reelhouse.sources.archive import ResponseArchive
from reelhouse.sources.jdbc import Database, DatabaseUnavailable
from reelhouse.sources.remote import PAGE_PAUSE_SECONDS, WORKERS, Service
from reelhouse.sources.store import TableStore, UnreachableLocation
from reelhouse.sources.tables import Catalog, LandingZone, read_table
from reelhouse.streaming.refresh import REFRESH_INTERVAL, CatalogRefresher
from reelhouse.streaming.responses import CreditMatcher, FetchHealth, RepeatCounter
from reelhouse.streaming.sightings import (
    MovieUpserter,
    PresenceSessions,
    TrendingMovies,
)
from reelhouse.tasks.fetching import FetchSettings, HttpFetcher

CREDENTIAL_ENV_VAR = "REELHOUSE_CREDENTIAL"

_EXTRACT_TABLES = {"movies": "movies", "cast": "movie_cast", "crew": "movie_crew"}
_MERGES = {
    "insert-movies": (merges.insert_absent_movies, "incoming_movies"),
    "upsert-movies": (merges.upsert_movies, "incoming_movies"),
    "append-credits": (merges.append_credits, "incoming_credits"),
    "replace-credits": (merges.replace_credits, "incoming_credits"),
}
_STREAM_JOBS = (
    FetchHealth,
    CreditMatcher,
    RepeatCounter,
    MovieUpserter,
    TrendingMovies,
    PresenceSessions,
)
_STREAM_JOBS_BY_NAME = {job.name: job for job in _STREAM_JOBS}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelhouse").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (UnreachableLocation, DatabaseUnavailable) as error:
        print(f"reelhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _pull(spark: SparkSession, args: Namespace) -> None:
    """Fetch the feed and its credits, and write the raw responses to the landing zone."""
    common_options = {
        "locale": args.locale,
        "timeout_seconds": args.timeout,
        "workers": args.workers,
        "credential": os.environ.get(CREDENTIAL_ENV_VAR, ""),
    }
    feed = Service.feed(
        HttpFetcher(args.page_url), pause_seconds=args.page_pause, **common_options
    )
    credits = Service.credits(
        HttpFetcher(args.credits_url), requests_per_second=args.rate, **common_options
    )
    print(
        pull.run_pull(
            LandingZone(spark, args.landing),
            feed,
            credits,
            args.first_page,
            args.last_page,
        )
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace the catalog with the latest finished pull."""
    landing = LandingZone(spark, args.landing)
    store = TableStore(spark, args.catalog)
    run_id = None
    if args.repairs:
        run_id = landing.latest_finished_run()
        repair.repair_credits(landing, TableStore(spark, args.repairs))
        landing = LandingZone(spark, args.landing, repairs=args.repairs)
    version = refresh.refresh_catalog(
        landing,
        store,
        run_id,
        args.reserve_real_ids,
        database=_get_database(spark, args),
    )
    for log_table in ("load_log", "coverage_log"):
        if log_table in version.tables:
            version.table(log_table).filter(
                f"run_id = {refresh.served_run(version)}"
            ).show(truncate=False)


def _get_database(spark: SparkSession, args: Namespace) -> Database | None:
    return Database(spark, args.jdbc_url, strict=True) if args.jdbc_url else None


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Validate each new pull, and publish only those that finished and contain movies."""
    landing = LandingZone(spark, args.landing)
    store = TableStore(spark, args.catalog)
    version = guarded.publish_valid_pulls(
        landing, store, args.allow_empty, args.reserve_real_ids
    )
    guarded.read_decisions(version).orderBy("run_id", ascending=False).show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load every finished pull into its own snapshot."""
    landing = LandingZone(spark, args.landing)
    store = TableStore(spark, args.output)
    version = snapshots.backfill(landing, store, args.reserve_real_ids)
    version.table("loaded_runs").orderBy("run_id", ascending=False).show()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep the catalog in sync with the latest finished pull."""
    landing = LandingZone(spark, args.landing)
    store = TableStore(spark, args.catalog)
    database = _get_database(spark, args)
    refresher = CatalogRefresher(
        landing, store, args.reserve_real_ids, database=database
    )
    _run_until_stopped(
        refresher.start(None if args.once else args.every), refresher.stop
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming records into the catalog."""
    job, table = _MERGES[args.how]
    job(TableStore(spark, args.catalog), read_table(spark, args.input, table))


def _merge_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the catalog with duplicate movies merged."""
    repair.merge_duplicates(
        Catalog.open(spark, args.catalog), TableStore(spark, args.output)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, by default until all available input is processed."""
    query = _STREAM_JOBS_BY_NAME[args.job](
        args.input, TableStore(spark, args.output)
    ).start(args.every)
    _run_until_stopped(query, query.stop)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table as a JSON array."""
    print(
        extracts.extract_json(
            spark, args.catalog, _EXTRACT_TABLES[args.table], args.limit
        )
    )


def _write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the validation, cleaning and analysis reports."""
    catalog = Catalog.open(spark, args.catalog)
    store = TableStore(spark, args.output)
    reports.build_report_index(reports.publish_reports(catalog, store)).show(
        truncate=False
    )


def _export_json(spark: SparkSession, args: Namespace) -> None:
    """Write the whole catalog as JSON lines."""
    json_records.export_catalog(Catalog.open(spark, args.catalog), args.output)


def _export_jdbc(spark: SparkSession, args: Namespace) -> None:
    """Load the whole catalog into a relational database."""
    database = Database(
        spark, args.url, connections=args.connections, strict=args.strict
    )
    database.write_catalog(Catalog.open(spark, args.catalog))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add landed responses to a JSON-lines archive."""
    ResponseArchive(spark, args.output).add(LandingZone(spark, args.landing, args.runs))


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL against the views movies, movie_cast and movie_crew."""
    for name, df in Catalog.open(spark, args.catalog).tables().items():
        df.createOrReplaceTempView(name)
    spark.sql(args.statement).show(extracts.DEFAULT_ROW_LIMIT, truncate=False)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a published location that its latest versions no longer reference."""
    for folder in TableStore(spark, args.location).unused_folders(args.keep_versions):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show or publish its result."""
    result_df = plans.by_name()[args.name](spark, args.input)
    if args.output:
        TableStore(spark, args.output).replace({args.name: result_df})
    else:
        result_df.show()


def _run_until_stopped(query: StreamingQuery, stop: Callable[[], None]) -> None:
    """Wait for a streaming query to terminate, stopping it gracefully on Ctrl+C or SIGTERM."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelhouse", description="A film catalog on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    _add_pull_options(add_command("pull", _pull, "landing"))

    load = add_command("load", _load, "landing", "catalog")
    publish = add_command("publish", _publish, "landing", "catalog")
    publish.add_argument(
        "--allow-empty", action="store_true", help="serve a pull without movies"
    )
    backfill = add_command("backfill", _backfill, "landing", "output")
    follow = add_command("follow", _follow, "landing", "catalog")
    follow.add_argument(
        "--every", default=REFRESH_INTERVAL, help="default: %(default)s"
    )
    follow.add_argument(
        "--once", action="store_true", help="work off what has arrived, and end"
    )
    for load_parser in (load, publish, backfill, follow):
        load_parser.add_argument(
            "--reserve-real-ids",
            action="store_true",
            help="never give a variant a real movie's id",
        )
    for load_parser in (load, follow):
        load_parser.add_argument(
            "--jdbc-url", help="refresh the tables of this database as well"
        )
    load.add_argument(
        "--repairs",
        metavar="LOCATION",
        help="first fill in failed credits, keeping them there",
    )

    add_command("merge-duplicates", _merge_duplicates, "catalog", "output")
    add_command("merge", _merge, "input", "catalog").add_argument(
        "how", choices=_MERGES
    )
    stream = add_command("stream", _stream, "input", "output")
    stream.add_argument("job", choices=_STREAM_JOBS_BY_NAME)
    stream.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    extract = add_command("extract", _extract, "catalog")
    extract.add_argument("table", choices=_EXTRACT_TABLES)
    extract.add_argument("--limit", type=int, default=extracts.DEFAULT_ROW_LIMIT)
    add_command("reports", _write_reports, "catalog", "output")
    add_command("export-json", _export_json, "catalog", "output")
    jdbc = add_command("export-jdbc", _export_jdbc, "catalog")
    jdbc.add_argument("--url", required=True, help="JDBC address")
    jdbc.add_argument("--connections", type=int, default=Database.connections)
    jdbc.add_argument(
        "--strict", action="store_true", help="create foreign keys and text widths"
    )
    archive = add_command("archive", _archive, "landing", "output")
    archive.add_argument("--runs", type=int, nargs="+", help="default: all")
    add_command("sql", _run_sql, "catalog").add_argument("statement")
    add_command("unused", _list_unused_folders, "location").add_argument(
        "--keep-versions", type=int, default=2
    )

    query = add_command("query", _query, "input")
    query.add_argument(
        "name", choices=plans.by_name(), metavar="NAME", help="listed below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28} {plan.__doc__}" for name, plan in plans.by_name().items()
    )
    query.add_argument("--output", metavar="LOCATION")
    return parser


def _add_pull_options(parser: argparse.ArgumentParser) -> None:
    common_help = (
        f"{{locale}} and {{credential}}, which is read from ${CREDENTIAL_ENV_VAR}"
    )
    parser.add_argument(
        "--page-url", required=True, help=f"template with {{page}}, {common_help}"
    )
    parser.add_argument(
        "--credits-url", required=True, help=f"template with {{id}}, {common_help}"
    )
    parser.add_argument("--first-page", type=int, default=pull.FIRST_PAGE)
    parser.add_argument("--last-page", type=int, default=pull.LAST_PAGE)
    parser.add_argument("--locale", default=FetchSettings.locale)
    parser.add_argument("--timeout", type=float, default=FetchSettings.timeout_seconds)
    parser.add_argument("--page-pause", type=float, default=PAGE_PAUSE_SECONDS)
    parser.add_argument(
        "--rate", type=float, help="credits requests per second, over all workers"
    )
    parser.add_argument(
        "--workers", type=int, default=WORKERS, help="tasks that send requests"
    )
