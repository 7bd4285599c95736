"""Opening-week and retention metrics for theatrical runs. A run is one film in one market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, log, regr_slope, try_divide

from filmlake.plans.revenue.gross import RUN_KEY, with_uppercase_country


def summarize_opening_weeks(reports_df: DataFrame) -> DataFrame:
    """Return opening-week metrics and total gross for each run that has a report in its first seven days."""
    opening_week_filter = "FILTER (WHERE days_in_theaters BETWEEN 1 AND 7)"
    grouped_by_run = with_uppercase_country(reports_df).groupBy(RUN_KEY)
    return grouped_by_run.agg(
        expr(f"max(gross_up_to_date) {opening_week_filter} AS opening_gross"),
        expr(f"max(screens) {opening_week_filter} AS opening_screens"),
        expr(f"max(days_in_theaters) {opening_week_filter} AS opening_days"),
        F.max("gross_up_to_date").alias("total_gross"),
    ).filter("opening_gross IS NOT NULL")


def compute_opening_multipliers(reports_df: DataFrame) -> DataFrame:
    """Compute the ratio of total gross to opening-week gross for each run."""
    return (
        summarize_opening_weeks(reports_df)
        .drop("opening_days")
        .withColumn("multiplier", try_divide("total_gross", "opening_gross"))
    )


def compute_decay_rates(reports_df: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Estimate each run's week-over-week gross retention rate by linear regression on log weekly gross."""
    weekly_gross_df = (
        with_uppercase_country(reports_df.filter("weeks_in_theaters >= 1"))
        .groupBy(*RUN_KEY, col("weeks_in_theaters").alias("run_week"))
        .agg(F.sum("gross_profit").alias("gross"))
        .filter("gross > 0")
    )
    decay_rates_df = weekly_gross_df.groupBy(RUN_KEY).agg(
        count("*").alias("week_count"),
        exp(regr_slope(log("gross"), "run_week")).alias("weekly_hold"),
        expr("min_by(run_week, struct(-gross, run_week)) AS peak_week"),
    )
    return decay_rates_df.filter(col("week_count") >= min_weeks)
