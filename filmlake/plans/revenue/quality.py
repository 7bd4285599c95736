"""Data quality audits and repairs for the stored revenue reports."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofyear,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    year,
)

from filmlake.functions.dates import (
    week_start_sunday,
    monday_week,
    timestamp_literal,
    week_tuesday,
    weekday_name,
)
from filmlake.operators.changes import update_where
from filmlake.operators.constraints import any_of, first_violated_rule
from filmlake.operators.joins import salted_lookup
from filmlake.plans.revenue.gross import with_uppercase_country
from filmlake.schema import REVENUE_REPORTS, YEAR_BOUNDS
from filmlake.session import HASH_JOIN_THRESHOLD_KEY, tuned
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

# A report that arrives more than this many days after its date is late.
LATE_AFTER_DAYS = 7

_REPORT_DEDUP_KEY = ["film_id", "country", "city", "year", "week", "date"]


def backfill_weekdays(
    warehouse: Warehouse, now: datetime.datetime | None = None
) -> DataFrame:
    """Recompute ``day_of_week`` from each report's date and return the reports that changed.

    ``updated_at`` is set to ``now`` for changed reports only.
    """
    reports = warehouse.read(REVENUE_REPORTS).withColumn(
        "old_day_of_week", col("day_of_week")
    )
    needs_update = ~col("old_day_of_week").eqNullSafe(weekday_name("date"))
    updated = update_where(
        reports,
        needs_update,
        {"day_of_week": weekday_name("date"), "updated_at": timestamp_literal(now)},
    )
    warehouse.replace(REVENUE_REPORTS, updated)
    return updated.filter(needs_update).select(
        "id", "date", "old_day_of_week", "day_of_week", "created_at", "updated_at"
    )


def reassign_report_weeks(
    warehouse: Warehouse, now: datetime.datetime | None = None
) -> DataFrame:
    """Reassign each dated report to the Sunday-based week of its date, as the monthly aggregation expects.

    Returns all reports with an ``outcome`` column. 'changed' reports, including weekday-only changes, have
    ``updated_at`` set to ``now``. The others are 'unchanged', 'skipped' (null date) or 'refused' (year
    outside the table's bounds).
    """
    week_start = week_start_sunday(col("date"))
    week = ceil(dayofyear(week_start) / 7).cast("int")
    new_values = {
        "year": year(week_start),
        "week": week,
        "day_of_week": weekday_name("date"),
    }
    needs_update = any_of(
        ~col(column).eqNullSafe(value) for column, value in new_values.items()
    )
    outcome_rules = {
        "skipped": week_start.isNull(),
        "refused": ~new_values["year"].between(*YEAR_BOUNDS),
        "changed": needs_update,
    }
    outcome = coalesce(first_violated_rule(outcome_rules), lit("unchanged"))
    reports = warehouse.read(REVENUE_REPORTS).withColumn("outcome", outcome)
    updated = update_where(
        reports,
        col("outcome") == "changed",
        {**new_values, "updated_at": timestamp_literal(now)},
    )
    warehouse.replace(REVENUE_REPORTS, updated)
    return updated


def superseded_reports(reports: DataFrame) -> DataFrame:
    """Return the reports superseded by a duplicate, each with the id of the latest version.

    The latest version has the newest ``updated_at`` (nulls count as oldest); ties go to the highest id.
    Key hashes are counted first, so only the few candidate duplicates are compared on the full key.
    """
    version = struct("updated_at", "id", "gross_profit", "gross_up_to_date").alias(
        "version"
    )
    hashed = with_uppercase_country(reports).select(
        *_REPORT_DEDUP_KEY, version, xxhash64(*_REPORT_DEDUP_KEY).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash"), "suspects"
    )
    candidates = materialize(
        salted_lookup(hashed, duplicate_hashes, "hash", "left_semi").drop("hash"),
        "versions",
    )
    latest = candidates.groupBy(_REPORT_DEDUP_KEY).agg(
        F.max("version").alias("kept"), count("*").alias("versions")
    )
    return (
        salted_lookup(
            candidates,
            latest.filter("versions > 1"),
            _REPORT_DEDUP_KEY,
            "inner",
            match_nulls=True,
        )
        .filter("version.id <> kept.id")
        .selectExpr(
            "version.id AS id",
            "kept.id AS kept_id",
            "version.gross_profit = kept.gross_profit"
            " AND version.gross_up_to_date = kept.gross_up_to_date AS same_amounts",
        )
    )


def deduplicate_reports(warehouse: Warehouse) -> DataFrame:
    """Delete the reports identified by ``superseded_reports`` and return that result."""
    reports = warehouse.read(REVENUE_REPORTS)
    superseded = materialize(superseded_reports(reports), "superseded")
    # If the ids are too large to broadcast, a shuffled hash join avoids sorting the table.
    with tuned(warehouse.spark, HASH_JOIN_THRESHOLD_KEY):
        warehouse.replace(REVENUE_REPORTS, reports.join(superseded, "id", "left_anti"))
    return superseded


def audit_weeks(reports: DataFrame) -> DataFrame:
    """Flag each reporting year, week and date whose gross the monthly view assigns to a different month."""
    report_counts = (
        reports.filter("date IS NOT NULL")
        .groupBy("year", "week", "date")
        .agg(count("*").alias("report_count"))
    )
    calendar_columns = {
        "monday_week": monday_week("date"),
        "week_tuesday": week_tuesday(col("year"), col("week")),
    }
    return report_counts.withColumns(calendar_columns).selectExpr(
        "year",
        "week",
        "date",
        *calendar_columns,
        "(year = year(date) AND month(week_tuesday) = month(date)) IS NOT TRUE AS misfiled",
        "report_count",
    )


def reporting_delays(reports: DataFrame) -> DataFrame:
    """Compute reporting delay statistics and correction counts per market and calendar year.

    The exact 99th percentile is computed from a histogram with one bucket per day of delay.
    """
    histogram = (
        with_uppercase_country(
            reports.filter("date IS NOT NULL AND created_at IS NOT NULL")
        )
        .groupBy(
            "country",
            year("date").alias("year"),
            datediff("created_at", "date").alias("delay"),
        )
        .agg(
            count("*").alias("reports"),
            count_if(expr("updated_at > created_at")).alias("corrected"),
        )
    )
    window = Window.partitionBy("country", "year")
    reaches_p99 = (
        F.sum("reports").over(window.orderBy("delay")) * 100
        >= F.sum("reports").over(window) * 99
    )
    return (
        histogram.withColumn("covering_delay", when(reaches_p99, col("delay")))
        .groupBy("country", "year")
        .agg(
            F.sum("reports").alias("report_count"),
            F.sum(expr(f"if(delay > {LATE_AFTER_DAYS}, reports, 0)")).alias(
                "late_count"
            ),
            F.sum("corrected").alias("corrected_count"),
            F.min("covering_delay").alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def compute_yearly_control_totals(reports: DataFrame) -> DataFrame:
    """Compute control totals per reporting year and market, for reconciling two copies of the table."""
    by_year_and_market = with_uppercase_country(reports).groupBy("year", "country")
    return by_year_and_market.agg(
        count("*").alias("report_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("gross_profit").alias("gross"),
        F.max("updated_at").alias("last_updated_at"),
    )
