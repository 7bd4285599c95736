"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.awards import load as awards_load
from filmlake.plans.awards import queries as awards
from filmlake.plans.awards.staging import validate_and_stage
from filmlake.plans.catalog import queries as catalog
from filmlake.plans.catalog import search
from filmlake.plans.catalog.cards import CARD_TABLES, build_film_cards
from filmlake.plans.catalog.load import load_catalog
from filmlake.plans.database import build
from filmlake.plans.database import queries as database
from filmlake.plans.database.publish import (
    DEFAULT_DATABASE,
    register_session_objects,
    publish,
)
from filmlake.plans.integrity import queries as integrity
from filmlake.plans.integrity.checks import summarize_foreign_keys
from filmlake.plans.integrity.repair import enforce_constraints, rows_set_aside
from filmlake.plans.market import queries as market
from filmlake.plans.models import queries as models
from filmlake.plans.network import queries as network
from filmlake.plans.revenue import queries as revenue
from filmlake.plans.revenue.corrections import correct_reports
from filmlake.plans.revenue.ingest import ingest_reports
from filmlake.schema import AWARD_CATEGORIES, NOMINATIONS, TABLES
from filmlake.session import build_session
from filmlake.sources.inputs import (
    EXPORTED_TABLES,
    FILM_FEED_SCHEMA,
    REVENUE_FEED_SCHEMA,
    read_input,
)
from filmlake.sources.scratch import temporary_scratch
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming import awards as awards_stream
from filmlake.streaming import monitors, ratings
from filmlake.streaming import queries as streaming
from filmlake.streaming import revenue as revenue_streams

# Streaming jobs with a Parquet source: job name -> (start function, feed schema).
STREAMS = {
    "revenue": (revenue_streams.start_feed, REVENUE_FEED_SCHEMA),
    "ingest": (revenue_streams.start_ingest, REVENUE_FEED_SCHEMA),
    "corrections": (revenue_streams.start_corrections, REVENUE_FEED_SCHEMA),
    "monthly-gross": (revenue_streams.start_monthly_gross, REVENUE_FEED_SCHEMA),
    "arrivals": (monitors.start_daily_arrivals, REVENUE_FEED_SCHEMA),
    "alerts": (monitors.start_alerts, REVENUE_FEED_SCHEMA),
    "ratings": (ratings.start_latest_scores, FILM_FEED_SCHEMA),
}

_ARGUMENTS = {
    "folder": "folder with the Parquet tables and feeds",
    "warehouse": "location of the written tables",
    "feed": "file or folder with the feed",
    "load": "name of this piece of work; use it again to resume",
    "inbox": "folder in which new files appear",
    "checkpoint": "folder for the stream's progress",
    "text": "what to look for",
    "statement": "a Spark SQL statement",
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on an input folder, keyed by name."""
    return {
        name: function
        for module in (
            database,
            catalog,
            revenue,
            awards,
            integrity,
            market,
            network,
            models,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        result_df = args.run(spark, args)
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(args.rows, truncate=False)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """build the warehouse, load all three feeds and show the seasonal report"""
    return build.run_all_loads(spark, args.folder, args.warehouse, args.report_year)


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """create or replace all tables from an input folder"""
    build.create_tables(Warehouse(spark, args.warehouse), args.folder)


def _enforce(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """create the tables from an input folder, quarantine rows that violate key constraints and show their counts"""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {
        table: read_input(spark, args.folder, table.name) for table in EXPORTED_TABLES
    }
    enforce_constraints(warehouse, tables, args.load)
    return rows_set_aside(warehouse)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the warehouse tables to a new input folder"""
    build.export_tables(Warehouse(spark, args.warehouse), args.folder)


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """rewrite the tables, clustered for their most common access pattern"""
    warehouse = Warehouse(spark, args.warehouse)
    for table in TABLES:
        warehouse.cluster(table)


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """load a catalog feed"""
    load_catalog(
        Warehouse(spark, args.warehouse),
        spark.read.schema(FILM_FEED_SCHEMA).parquet(args.feed),
        args.load,
    )


def _load_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """apply a revenue feed's corrections, then ingest its new reports"""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = spark.read.schema(REVENUE_FEED_SCHEMA).parquet(args.feed)
    correct_reports(warehouse, feed_df, f"correct-{args.load}", strict=args.strict)
    ingest_reports(warehouse, feed_df, f"ingest-{args.load}", strict=args.strict)


def _import_awards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """import awards from CSV files, quarantine malformed records and show the inserted nominations"""
    warehouse = Warehouse(spark, args.warehouse)
    validate_and_stage(warehouse, args.feed, args.load)
    inserted_df = awards_load.import_staged(warehouse, args.load, args.match_year)
    if args.preview:
        for table in (AWARD_CATEGORIES, NOMINATIONS):
            awards_load.preview(warehouse, table).show(
                awards_load.PREVIEW_ROWS, truncate=False
            )
    return inserted_df


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """process new files in a folder, once or at a trigger interval"""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "awards":
        query = awards_stream.start_import(
            warehouse, args.inbox, args.checkpoint, args.interval
        )
    else:
        start_stream, schema = STREAMS[args.job]
        feed_df = (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", args.batch_bytes)
            .parquet(args.inbox)
        )
        query = start_stream(warehouse, feed_df, args.checkpoint, args.interval)
    query.awaitTermination()


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """search film cards by substring"""
    tables = map(Warehouse(spark, args.warehouse).read, CARD_TABLES)
    if args.all_fields:
        return search.search(
            build_film_cards(*tables), args.text, search.ALL_FIELDS, args.wildcards
        )
    return search.search_titles(*tables, [args.text], args.wildcards).drop(
        "search_text"
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """count the null and orphaned rows for every declared foreign key"""
    warehouse = Warehouse(spark, args.warehouse)
    return summarize_foreign_keys({table: warehouse.read(table) for table in TABLES})


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """register the warehouse's tables, views and functions in the Spark catalog for other tools"""
    publish(Warehouse(spark, args.warehouse), args.database)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a SQL statement against the warehouse's tables, views and functions"""
    register_session_objects(Warehouse(spark, args.warehouse), args.report_year)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the listed queries on an input folder"""
    return named_queries()[args.name](spark, args.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filmlake", description="Film-market analytics on Spark."
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_ARGUMENTS[arg_name])
        return subparser

    subparsers.add_parser("list", help="list the queries")
    add_command("query", _query, "folder").add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    add_command("run-all", _run_all, "folder", "warehouse").add_argument(
        "--report-year", type=int
    )
    add_command("create", _create, "folder", "warehouse")
    add_command("enforce", _enforce, "folder", "warehouse", "load")
    add_command("export", _export, "warehouse", "folder")
    add_command("cluster", _cluster, "warehouse")
    add_command("load-catalog", _load_catalog, "warehouse", "feed", "load")
    revenue_parser = add_command(
        "load-revenue", _load_revenue, "warehouse", "feed", "load"
    )
    revenue_parser.add_argument(
        "--strict", action="store_true", help="stop instead of setting bad lines aside"
    )
    awards_parser = add_command(
        "import-awards", _import_awards, "warehouse", "feed", "load"
    )
    awards_parser.add_argument(
        "--match-year",
        action="store_true",
        help="pair people and titles within a year only",
    )
    awards_parser.add_argument(
        "--preview",
        action="store_true",
        help="also show the first rows of both targets",
    )
    stream_parser = add_command("stream", _stream, "warehouse", "inbox", "checkpoint")
    stream_parser.add_argument("job", choices=[*STREAMS, "awards"])
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '10 minutes'"
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=2**36,
        help="bytes of Parquet per batch, about",
    )
    search_parser = add_command("search", _search, "warehouse", "text")
    search_parser.add_argument(
        "--all-fields",
        action="store_true",
        help="search the whole card, not only the titles",
    )
    search_parser.add_argument(
        "--wildcards",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="expand %% and _",
    )
    add_command("audit", _audit, "warehouse")
    add_command("publish", _publish, "warehouse").add_argument(
        "--database", default=DEFAULT_DATABASE
    )
    add_command("sql", _sql, "warehouse", "statement").add_argument(
        "--report-year", type=int
    )
    return parser
