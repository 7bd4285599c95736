"""Daily time series for each theatrical run (one film in one market).

Cities and duplicate reports are aggregated first, so a window partition has at most one row per date.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, when

from filmlake.plans.revenue.gross import RUN_KEY, with_uppercase_country

# A gap of more than this many days between reports counts as an interruption of the run.
MAX_GAP_DAYS = 14


def compute_daily_totals(reports: DataFrame) -> DataFrame:
    """Compute gross and running total per run and date, along with the previous reported date and total."""
    daily_totals = (
        with_uppercase_country(reports.filter("date IS NOT NULL"))
        .groupBy(*RUN_KEY, "date")
        .agg(
            F.max("gross_up_to_date").alias("running_total"),
            F.sum("gross_profit").alias("day_gross"),
        )
    )
    return daily_totals.select(
        *RUN_KEY,
        "date",
        lag("date").over(_run_date_window()).alias("previous_date"),
        "running_total",
        lag("running_total").over(_run_date_window()).alias("previous_total"),
        "day_gross",
    )


def find_running_total_anomalies(reports: DataFrame) -> DataFrame:
    """Return the dates on which a running total decreased, or was unchanged despite a positive daily gross."""
    decreased = expr("running_total < previous_total")
    stalled = expr("running_total = previous_total AND day_gross > 0")
    return (
        compute_daily_totals(reports)
        .filter(decreased | stalled)
        .withColumn("issue", when(decreased, "fell").otherwise("stalled"))
    )


def release_spells(reports: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Split each run into sessions at gaps longer than ``max_gap_days``, revealing re-releases and reporting gaps."""
    gap_days = datediff("date", "previous_date")
    daily_totals = compute_daily_totals(reports).withColumn(
        "gap_days", when(gap_days > max_gap_days, gap_days)
    )
    sessionized = daily_totals.withColumn(
        "spell_no", (count("gap_days").over(_run_date_window()) + 1).cast("int")
    )
    return sessionized.groupBy(*RUN_KEY, "spell_no").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("report_days"),
        F.sum("day_gross").alias("gross"),
        F.max("gap_days").alias("gap_days"),
    )


def daily_gross_from_totals(
    reports: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Spread each running total increase evenly over its interval, for markets that don't report daily."""
    intervals = compute_daily_totals(reports).withColumn(
        "span_days", datediff("date", "previous_date")
    )
    return intervals.filter(
        (col("span_days") <= max_gap_days) & expr("running_total >= previous_total")
    ).selectExpr(
        *RUN_KEY,
        "explode(sequence(date_add(previous_date, 1), date)) AS date",
        "(running_total - previous_total) / span_days AS daily_gross",
        "span_days",
    )


def _run_date_window() -> WindowSpec:
    return Window.partitionBy(RUN_KEY).orderBy("date")
