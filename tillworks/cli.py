"""Command-line interface with one subcommand per scheduled job and one to run catalog queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import QUERIES
from tillworks.clickstream.envelopes import count_records_by_key
from tillworks.plans import exports, feed_run, retail_run, snapshots
from tillworks.plans.lake import Lake
from tillworks.session import build_session
from tillworks.sources.feed_service import FeedSource
from tillworks.sources.http_transport import HttpTransport
from tillworks.sources.json_files import read_documents

# The feed service's Authorization header comes from the environment to stay out of process lists.
AUTHORIZATION_ENV_VAR = "TILLWORKS_FEED_AUTHORIZATION"

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result, or write it to the ``--out`` directory."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "query":
        valid_params = _get_query_parameters(options.name)
        if options.root and "root" not in valid_params:
            parser.error(f"{options.name} stores no tables, so it takes no --root")
        if unknown_params := [
            name for name, _ in options.parameters if name not in valid_params
        ]:
            parser.error(
                f"{options.name} has no parameter {unknown_params[0]}, only {valid_params}"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=False)


def _run_retail_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build bronze, silver and gold from the CSV files in ROOT/raw and report rows per stage."""
    run = retail_run.run_daily(
        spark,
        options.root,
        infer_types=options.infer_types,
        strict=options.strict,
        retries=options.retries,
    )
    amount_totals = run.tables().withColumnRenamed("layer", "stage").drop("row_count")
    return run.stages().join(amount_totals, ["table_name", "stage"], "left")


def _rebuild_from_bronze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild silver and gold as plain Spark tables from the plain tables in ROOT/bronze."""
    return retail_run.take_over(spark, options.root, options.format)


def _validate_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate and bundle the daily JSON files in FOLDER/logins, views and checkouts."""
    return feed_run.validate_landed_feeds(
        spark, options.folder, options.start, options.end or options.start
    )


def _export_gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the stored gold tables as Parquet directories under TARGET."""
    return exports.export_gold(Lake(spark, options.root), options.target, options.files)


def _export_silver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the stored silver tables as Parquet directories under TARGET."""
    targets = {options.layout: options.target}
    return exports.export_silver(Lake(spark, options.root), targets, options.files)


def _ingest_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch, land, validate and bundle the feeds for a date range (default: yesterday)."""
    start = options.start or datetime.now(UTC).date() - timedelta(days=1)
    transport = HttpTransport(spark, options.url, limit=options.limit)
    source = FeedSource(transport, os.environ.get(AUTHORIZATION_ENV_VAR))
    return feed_run.ingest_feeds(
        spark, options.root, source, start, options.end or start
    )


def _snapshot_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch all feeds in one request and save the response under the run timestamp."""
    request = snapshots.build_snapshot_request(
        spark, options.start, options.end, options.limit
    )
    transport = HttpTransport(spark, options.url)
    envelopes = transport.envelopes(request, os.environ.get(AUTHORIZATION_ENV_VAR))
    return snapshots.save_snapshots(envelopes, options.root)


def _count_records_by_key(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Count records per top-level key in files that each contain one JSON object."""
    return count_records_by_key(read_documents(spark, options.paths))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a catalog query on a directory of input tables."""
    parameters = dict(options.parameters) | (
        {"root": options.root} if options.root else {}
    )
    return QUERIES[options.name](spark, options.data_dir, **parameters)


def _get_query_parameters(query_name: str) -> list[str]:
    """Return a query's parameter names, excluding the session and input directory."""
    return list(inspect.signature(QUERIES[query_name]).parameters)[2:]


def _parse_parameter(assignment: str) -> tuple[str, int | date]:
    name, value = assignment.split("=")
    return name, int(value) if value.isdigit() else date.fromisoformat(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries of the catalog.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--out", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to show without --out"
        )
        subparser.set_defaults(run=handler)
        return subparser

    retail = add_command("retail-run", _run_retail_pipeline)
    retail.add_argument("root")
    retail.add_argument(
        "--infer-types", action="store_true", help="infer bronze's column types"
    )
    retail.add_argument(
        "--strict", action="store_true", help="fail on an unreadable cell"
    )
    retail.add_argument("--retries", type=int, default=2)

    rebuild = add_command("take-over", _rebuild_from_bronze)
    rebuild.add_argument("root")
    rebuild.add_argument(
        "--format", default="parquet", help="any table format that Spark has"
    )

    gold = add_command("export-gold", _export_gold)
    silver = add_command("export-silver", _export_silver)
    for export in (gold, silver):
        export.add_argument("root")
        export.add_argument("target")
        export.add_argument(
            "--files", type=int, help="data files per table (default: as stored)"
        )
    silver.add_argument("--layout", choices=exports.SILVER_LAYOUTS, default="prefixed")

    for fetch in (
        add_command("ingest-feeds", _ingest_feeds),
        add_command("snapshot", _snapshot_feeds),
    ):
        fetch.epilog = (
            f"The Authorization header is read from ${AUTHORIZATION_ENV_VAR}."
        )
        fetch.add_argument("root")
        fetch.add_argument(
            "--url", required=True, help="base address of the feed service"
        )
        fetch.add_argument("--start", type=date.fromisoformat)
        fetch.add_argument("--end", type=date.fromisoformat)
        fetch.add_argument("--limit", type=int, help="logins to ask for per request")

    validate = add_command("gate-feeds", _validate_feeds)
    validate.add_argument("folder")
    validate.add_argument("--start", type=date.fromisoformat, required=True)
    validate.add_argument("--end", type=date.fromisoformat)

    add_command("census", _count_records_by_key).add_argument("paths", nargs="+")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--root", help="where a job keeps its tables (default: a scratch folder)"
    )
    query.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a number or a day for one of the query's parameters, such as k=20",
    )
    return parser
