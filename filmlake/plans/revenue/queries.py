"""Entry points that run the revenue jobs on an input folder. Jobs that write use a trial warehouse."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from filmlake.plans.revenue import (
    corrections,
    countries,
    gross,
    ingest,
    monthly_table,
    partners,
    quality,
    series,
)
from filmlake.schema import REVENUE_REPORTS
from filmlake.session import run_concurrently
from filmlake.sources.inputs import read_input, read_inputs
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

# Reporting period for the standard queries, fixed to make results reproducible.
REPORT_YEAR = 2026
RUN_TIME = datetime.datetime(2027, 1, 7)


def monthly_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross per film, market and month, and register it as the ``monthly_gross`` view."""
    gross.monthly_gross(
        read_input(spark, folder, "revenue_reports")
    ).createOrReplaceTempView(gross.MONTHLY_VIEW)
    return spark.table(gross.MONTHLY_VIEW)


def seasonal_gross(
    spark: SparkSession, folder: str, report_year: int | None = REPORT_YEAR
) -> DataFrame:
    """Compute gross by season over five years, and register it as the ``seasonal_gross`` view."""
    gross.register_views(read_input(spark, folder, "revenue_reports"), report_year)
    return spark.table(gross.SEASONAL_VIEW)


def monthly_gross_continuous(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly gross, carrying totals across year boundaries and gaps to avoid double counting."""
    return gross.compute_continuous_monthly_gross(
        read_input(spark, folder, "revenue_reports")
    )


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reported gross and maximum running total per film, market and month."""
    return gross.monthly_totals(read_input(spark, folder, "revenue_reports"))


def totals_with_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three inputs to each monthly gross calculation, for debugging unexpected values."""
    return gross.with_previous_total(monthly_totals(spark, folder))


def film_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each film's worldwide gross and market count."""
    return gross.film_gross(read_input(spark, folder, "revenue_reports"))


def gross_by_month(
    spark: SparkSession, folder: str, report_year: int = REPORT_YEAR
) -> DataFrame:
    """Compute gross by month, pivoted to one column for each of five years."""
    return gross.gross_by_month(
        gross.monthly_gross(read_input(spark, folder, "revenue_reports")), report_year
    )


def monthly_gross_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Compute continuous monthly gross with canonical country names, so spelling variants don't split a run."""
    reports = read_input(spark, folder, "revenue_reports")
    return gross.compute_continuous_monthly_gross(
        countries.with_unified_country(reports, unify_country_names(spark, folder))
    )


def completed_insert_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's insert lines with defaults and derived columns populated, before validation."""
    return ingest.prepare_insert_lines(
        read_input(spark, folder, "revenue_feed")
    ).distinct()


def ingest_revenue(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Append the feed's new reports to the revenue table and return them."""
    warehouse = Warehouse.trial(spark, folder, REVENUE_REPORTS)
    inserted = ingest.ingest_reports(
        warehouse, read_input(spark, folder, "revenue_feed"), "ingest", strict=strict
    )
    return inserted.select(ingest.INSERTED_COLUMNS)


def correct_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's corrections, compact the revenue table and return the corrected reports."""
    warehouse = Warehouse.trial(spark, folder)
    corrected = corrections.correct_reports(
        warehouse, read_input(spark, folder, "revenue_feed"), "correct"
    )
    warehouse.compact(REVENUE_REPORTS)
    return corrected.select(
        "id", "film_id", *corrections.CORRECTABLE_COLUMNS, "created_at", "updated_at"
    )


def refresh_monthly_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly gross table, load the revenue feed, refresh the table and return the changed months."""
    warehouse = Warehouse.trial(spark, folder)
    reports, feed = read_inputs(spark, folder, "revenue_reports", "revenue_feed")

    def load_feed() -> None:
        corrections.correct_reports(warehouse, feed, "correct")
        ingest.ingest_reports(warehouse, feed, "ingest")

    run_concurrently(
        spark,
        lambda: monthly_table.rebuild_monthly_table(warehouse, reports),
        load_feed,
    )
    return monthly_table.refresh_monthly_table(
        warehouse, monthly_table.get_affected_series(warehouse, "correct", "ingest")
    )


def backfill_weekdays(
    spark: SparkSession, folder: str, now: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Fix missing or incorrect weekdays and return the reports that changed."""
    return quality.backfill_weekdays(Warehouse.trial(spark, folder), now)


def refile_report_weeks(
    spark: SparkSession, folder: str, now: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Reassign dated reports to the week of their date and return the outcome for every report."""
    reassigned = quality.reassign_report_weeks(Warehouse.trial(spark, folder), now)
    return reassigned.select(
        "id",
        "outcome",
        "year",
        "week",
        "date",
        "day_of_week",
        "created_at",
        "updated_at",
    )


def compact_revenue_table(
    spark: SparkSession, folder: str, appends: int = 10
) -> DataFrame:
    """Append the feed's reports in small batches, rewrite the table partitioned by year and return control totals."""
    inserted, warehouse = run_concurrently(
        spark,
        lambda: ingest.ingest_reports(
            Warehouse.trial(spark, folder),
            read_input(spark, folder, "revenue_feed"),
            "all",
        ),
        lambda: Warehouse.trial(spark, folder, REVENUE_REPORTS),
    )
    for batch_index in range(appends):
        warehouse.append(
            REVENUE_REPORTS, inserted.filter(pmod("line_id", appends) == batch_index)
        )
    warehouse.cluster(REVENUE_REPORTS)
    return quality.compute_yearly_control_totals(warehouse.read(REVENUE_REPORTS))


def deduplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the latest version of each report and return the removed duplicates."""
    return quality.deduplicate_reports(Warehouse.trial(spark, folder))


def audit_report_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Check reporting years and weeks against the report dates."""
    return quality.audit_weeks(read_input(spark, folder, "revenue_reports"))


def reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reporting delays and correction counts per market and year."""
    return quality.reporting_delays(read_input(spark, folder, "revenue_reports"))


def falling_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which a running total decreased or stalled."""
    return series.find_running_total_anomalies(
        read_input(spark, folder, "revenue_reports")
    )


def release_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continuous periods in which each film played in each market."""
    return series.release_spells(read_input(spark, folder, "revenue_reports"))


def daily_gross_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate daily gross from increases in the running total."""
    return series.daily_gross_from_totals(read_input(spark, folder, "revenue_reports"))


def unify_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a country to its canonical name."""
    sources = read_inputs(
        spark, folder, "revenue_reports", "revenue_feed", "partner_reports"
    )
    return materialize(
        countries.build_country_mapping(
            sources, *read_inputs(spark, folder, "films", "countries")
        ),
        "names",
    )


def reconcile_partner_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile partner and stored running totals, counting matching, mismatched and single-source dates."""
    reports = read_inputs(spark, folder, "partner_reports", "revenue_reports")
    return partners.reconcile_reports(*reports, unify_country_names(spark, folder))
