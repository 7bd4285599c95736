"""Derive monthly and seasonal gross from running totals.

Summing the reported gross would undercount, because many markets report only weekends while their
running total includes weekdays. Monthly gross is therefore the increase in the running total.

Reports are aggregated first, so window functions process one row per month regardless of how many
reports a film has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_date,
    expr,
    find_in_set,
    lag,
    lit,
    upper,
    when,
    year,
)

from filmlake.functions.dates import SEASONS, season, week_month

MONTHLY_VIEW = "monthly_gross"
SEASONAL_VIEW = "seasonal_gross"

RUN_KEY = ["film_id", "country"]
SERIES_KEY = [*RUN_KEY, "year"]
MONTH_KEY = [*SERIES_KEY, "month"]
# Report columns required to compute monthly gross.
GROSS_INPUT_COLUMNS = [*SERIES_KEY, "week", "gross_profit", "gross_up_to_date"]

# Seasonal report columns, keyed by the number of years before the report year.
YEAR_COLUMNS = {
    4: "years_ago_4",
    3: "years_ago_3",
    2: "years_ago_2",
    1: "years_ago_1",
    0: "current_year",
}


def with_uppercase_country(reports: DataFrame) -> DataFrame:
    """Uppercase ``country`` so that inconsistent casing doesn't split a market."""
    return reports.withColumn("country", upper("country"))


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Compute the summed gross and maximum running total per film, market, reporting year and month.

    The month is derived from the reporting week, since weekly reports have no date.
    """
    return _aggregate_by_month(
        reports.withColumn("month", week_month(col("year"), col("week")))
    )


def with_previous_total(totals: DataFrame) -> DataFrame:
    """Add the previous month's running total; null in January and after a gap."""
    window = Window.partitionBy(SERIES_KEY).orderBy("month")
    is_consecutive = lag("month").over(window) == col("month") - 1
    return totals.withColumn(
        "previous_total", when(is_consecutive, lag("running_total").over(window))
    )


def with_monthly_gross(totals: DataFrame) -> DataFrame:
    """Add ``monthly_gross`` to the output of ``monthly_totals``; null if the total is unchanged."""
    return (
        with_previous_total(totals)
        .withColumn("monthly_gross", _monthly_gross_expr(if_unchanged=None))
        .drop("previous_total")
    )


def monthly_gross(reports: DataFrame) -> DataFrame:
    """Compute gross per film, market, reporting year and month.

    In January and after a gap, a month's gross is the full running total.
    Use ``compute_continuous_monthly_gross`` to avoid this double counting.
    """
    return with_monthly_gross(monthly_totals(reports)).select(
        *MONTH_KEY, "monthly_gross"
    )


def compute_continuous_monthly_gross(reports: DataFrame) -> DataFrame:
    """Compute monthly gross relative to the last reported month, across gaps and year boundaries."""
    reports_with_month = reports.filter("week BETWEEN 1 AND 53").withColumn(
        "month", week_month(col("year"), col("week"))
    )
    # The Tuesday of a year's last weeks may fall in January of the next year.
    totals = _aggregate_by_month(
        reports_with_month.withColumn(
            "year", expr("if(month = 1 AND week >= 52, year + 1, year)")
        )
    )
    previous_total = lag("running_total").over(
        Window.partitionBy(RUN_KEY).orderBy("year", "month")
    )
    return totals.withColumn("previous_total", previous_total).select(
        *MONTH_KEY, _monthly_gross_expr(if_unchanged=0).alias("monthly_gross")
    )


def seasonal_gross(monthly: DataFrame, report_year: int | None = None) -> DataFrame:
    """Compute gross by season for the report year (default: the current year) and the four prior years.

    A season appears if it has data in any year. A null month counts as winter but contributes no gross.
    """
    end_year = year(current_date()) if report_year is None else lit(report_year)
    amount = expr("if(month IS NULL, NULL, monthly_gross)")
    yearly_sums = [
        F.sum(when(col("year") == end_year - years_ago, amount)).alias(name)
        for years_ago, name in YEAR_COLUMNS.items()
    ]
    seasonal_totals = monthly.groupBy(season(col("month")).alias("season")).agg(
        *yearly_sums
    )
    return seasonal_totals.orderBy(find_in_set("season", lit(",".join(SEASONS))))


def gross_by_month(monthly: DataFrame, report_year: int) -> DataFrame:
    """Compute gross by month, pivoted over the same five years as the seasonal report."""
    monthly_with_offset = monthly.filter("month IS NOT NULL").withColumn(
        "years_ago", report_year - col("year").cast("bigint")
    )
    pivoted = (
        monthly_with_offset.groupBy("month")
        .pivot("years_ago", list(YEAR_COLUMNS))
        .sum("monthly_gross")
    )
    return pivoted.toDF("month", *YEAR_COLUMNS.values()).orderBy("month")


def register_views(reports: DataFrame, report_year: int | None = None) -> None:
    """Register temporary SQL views for monthly gross and the seasonal gross derived from it."""
    monthly_gross(reports).createOrReplaceTempView(MONTHLY_VIEW)
    seasonal_gross(
        reports.sparkSession.table(MONTHLY_VIEW), report_year
    ).createOrReplaceTempView(SEASONAL_VIEW)


def compute_run_totals(reports: DataFrame) -> DataFrame:
    """Compute ``total_gross`` for each theatrical run (one film in one market)."""
    return (
        with_uppercase_country(reports)
        .groupBy(RUN_KEY)
        .agg(F.max("gross_up_to_date").alias("total_gross"))
    )


def film_gross(reports: DataFrame) -> DataFrame:
    """Compute each reported film's ``gross`` across all markets and its ``country_count``."""
    runs_by_film = compute_run_totals(reports).groupBy("film_id")
    return runs_by_film.agg(
        F.sum("total_gross").alias("gross"), count("*").alias("country_count")
    )


def _aggregate_by_month(reports: DataFrame) -> DataFrame:
    reports_by_month = with_uppercase_country(reports).groupBy(MONTH_KEY)
    return reports_by_month.agg(
        F.sum("gross_profit").alias("period_gross"),
        F.max("gross_up_to_date").alias("running_total"),
    )


def _monthly_gross_expr(if_unchanged: int | None) -> Column:
    """Build the monthly gross expression. A decreasing total is unreliable, so fall back to the reported gross."""
    running_total = col("running_total")
    previous_total = col("previous_total")
    return (
        when(previous_total.isNull(), running_total)
        .when(running_total == previous_total, lit(if_unchanged))
        .when(running_total < previous_total, col("period_gross"))
        .otherwise(running_total - previous_total)
    )
