"""Award analysis: nominations and wins per person, and the effect of wins on box office gross."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lower,
    row_number,
    sequence,
    try_divide,
    unix_date,
)

from filmlake.functions.dates import utc_day
from filmlake.functions.text import fold
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup, semi_join
from filmlake.plans.awards.staging import is_true
from filmlake.sources.scratch import materialize


def is_win() -> Column:
    """Return whether a stored nomination is a win. A null result evaluates to false."""
    return lower("award_result").eqNullSafe("winner")


def summarize_awards_by_person(
    nominations_df: DataFrame, award_categories_df: DataFrame
) -> DataFrame:
    """Count each nominee's nominations, wins, festivals and longest streak of consecutive nomination years."""
    deduplicated_df = (
        nominations_df.filter("person_id IS NOT NULL")
        .groupBy("person_id", "film_id", "year", "award_id")
        .agg(bool_or(is_win()).alias("won"))
    )
    yearly_counts_df = deduplicated_df.groupBy("person_id", "year").agg(
        count("*").alias("nominated"), count_if("won").alias("wins")
    )
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = col("year").cast("bigint") - row_number().over(
        Window.partitionBy("person_id").orderBy("year")
    )
    person_totals_df = (
        yearly_counts_df.withColumn("streak", streak_id)
        .withColumn(
            "streak_length", count("*").over(Window.partitionBy("person_id", "streak"))
        )
        .groupBy("person_id")
        .agg(
            F.sum("nominated").alias("nomination_count"),
            F.sum("wins").alias("win_count"),
            expr("min(year) FILTER (WHERE wins > 0) AS first_win_year"),
            F.max("streak_length").cast("int").alias("longest_streak"),
        )
    )
    festivals_df = award_categories_df.select(
        col("event_id").alias("award_id"), fold("event_name").alias("festival")
    )
    festival_nominations_df = lookup(
        deduplicated_df,
        festivals_df,
        "award_id",
        "inner",
        hot=find_hot_keys(nominations_df, "award_id"),
    )
    festival_counts_df = festival_nominations_df.groupBy("person_id").agg(
        count_distinct("festival").alias("festival_count")
    )
    return person_totals_df.join(festival_counts_df, "person_id", "left").fillna(
        {"festival_count": 0}
    )


def compute_award_gross_lift(
    awards_df: DataFrame,
    details_df: DataFrame,
    reports_df: DataFrame,
    window_days: int = 28,
) -> DataFrame:
    """Compare a film's gross in the ``window_days`` before each win date with the same span starting on that date.

    The range join is binned into periods of ``window_days``, so each win is matched against three
    periods of its film's daily gross rather than the whole run.
    """
    win_date = utc_day(col("win_announcement_time")).alias("win_date")
    win_dates_df = awards_df.filter(is_true("is_winner")).select("const", win_date)
    film_ids_df = details_df.selectExpr("imdb_reference AS const", "film_id")
    wins_df = salted_lookup(
        film_ids_df.dropna(), win_dates_df.dropna().distinct(), "const", "inner"
    )
    win_period = floor(unix_date("win_date") / window_days)
    win_periods_df = materialize(
        wins_df.select(
            "film_id",
            "win_date",
            explode(sequence(win_period - 1, win_period + 1)).alias("period"),
        )
    )
    dated_reports_df = reports_df.select("film_id", "date", "gross_profit").dropna()
    dated_reports_df = dated_reports_df.withColumn(
        "period", floor(unix_date("date") / window_days)
    )
    join_keys = ["film_id", "period"]
    grouped_by_day = semi_join(
        dated_reports_df,
        win_periods_df,
        join_keys,
        find_hot_keys(dated_reports_df, join_keys),
    ).groupBy(*join_keys, "date")
    daily_gross_df = win_periods_df.join(
        grouped_by_day.agg(F.sum("gross_profit").alias("gross")), join_keys, "left"
    )
    totals_df = daily_gross_df.groupBy("film_id", "win_date").agg(
        expr(
            f"sum(if(datediff(win_date, date) BETWEEN 1 AND {window_days}, gross, 0)) AS gross_before"
        ),
        expr(
            f"sum(if(datediff(date, win_date) BETWEEN 0 AND {window_days - 1}, gross, 0)) AS gross_after"
        ),
    )
    return totals_df.withColumn("lift", try_divide("gross_after", "gross_before"))
