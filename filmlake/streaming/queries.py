"""Queries that replay an input directory's feeds through the streaming jobs into a scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.joins import find_hot_keys
from filmlake.plans.awards.categories import with_category_names
from filmlake.plans.awards.load import NOMINATION_COLUMNS
from filmlake.plans.revenue import monthly_table
from filmlake.plans.revenue.corrections import CORRECTABLE_COLUMNS
from filmlake.plans.revenue.gross import MONTH_KEY
from filmlake.plans.revenue.ingest import INSERTED_COLUMNS
from filmlake.schema import AWARD_CATEGORIES, NOMINATIONS, REVENUE_REPORTS
from filmlake.sources.inputs import read_input
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming import awards, monitors, ratings, revenue
from filmlake.streaming.runner import replay_feed


def stream_revenue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the revenue feed and return the inserted reports."""
    warehouse = Warehouse.trial(spark, folder, REVENUE_REPORTS)
    replay_feed(
        read_input(spark, folder, "revenue_feed"),
        partial(revenue.start_ingest, warehouse),
    )
    return (
        warehouse.read(REVENUE_REPORTS)
        .filter("line_id IS NOT NULL")
        .select(INSERTED_COLUMNS)
    )


def stream_revenue_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the revenue feed and return the corrected reports, each with the ``line_id`` of the applied correction."""
    warehouse = Warehouse.trial(spark, folder, REVENUE_REPORTS)
    replay_feed(
        read_input(spark, folder, "revenue_feed"),
        partial(revenue.start_corrections, warehouse),
    )
    corrected_df = warehouse.read(REVENUE_REPORTS).filter(
        "correction_line_id IS NOT NULL"
    )
    return corrected_df.selectExpr(
        "id", "correction_line_id AS line_id", "film_id", *CORRECTABLE_COLUMNS
    )


def stream_monthly_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the revenue feed on top of the existing reports and return the monthly gross."""
    warehouse = Warehouse.trial(spark, folder)
    replay_feed(
        read_input(spark, folder, "revenue_feed"),
        partial(revenue.start_monthly_gross, warehouse),
    )
    return warehouse.read(monthly_table.MONTHLY_TABLE).select(
        *MONTH_KEY, "monthly_gross"
    )


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the revenue feed and return report and correction counts per arrival date and market."""
    warehouse = Warehouse.trial(spark, folder)
    replay_feed(
        read_input(spark, folder, "revenue_feed"),
        partial(monitors.start_daily_arrivals, warehouse),
    )
    return warehouse.read(monitors.DAILY_ARRIVALS)


def stream_falling_total_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the revenue feed and return the reports whose running total is lower than on an earlier date."""
    warehouse = Warehouse.trial(spark, folder)
    replay_feed(
        read_input(spark, folder, "revenue_feed"),
        partial(monitors.start_alerts, warehouse),
    )
    return warehouse.read(monitors.TOTAL_ALERTS)


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the catalog feed and return the latest valid scores for each title."""
    warehouse = Warehouse.trial(spark, folder)
    replay_feed(
        read_input(spark, folder, "film_feed"),
        partial(ratings.start_latest_scores, warehouse),
    )
    return warehouse.read(ratings.LATEST_SCORES)


def stream_awards_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the awards feed one delivery at a time and return the inserted nominations."""
    warehouse = Warehouse.trial(spark, folder, AWARD_CATEGORIES, NOMINATIONS)
    awards.replay_deliveries(warehouse, read_input(spark, folder, "awards"))
    nominations_df = warehouse.read(NOMINATIONS)
    categories_df = warehouse.read(AWARD_CATEGORIES)
    inserted_df = nominations_df.join(
        warehouse.read(awards.NOMINATION_DELIVERIES), "nomination_id"
    )
    output_df = inserted_df.select("delivered_on", *NOMINATION_COLUMNS, "id")
    return with_category_names(
        output_df, categories_df, find_hot_keys(nominations_df, "award_id")
    )
