"""Box office gross by market: weekly charts, weekday distribution, daily trends, origins and subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    upper,
)

from filmlake.functions.dates import weekday_name
from filmlake.operators.joins import lookup
from filmlake.operators.ordering import top_n_per_group
from filmlake.plans.revenue.gross import with_uppercase_country, compute_run_totals
from filmlake.sources.scratch import materialize

_MARKET_WEEK_KEY = ["country", "year", "week"]


def build_weekly_charts(reports_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's weekly top films, with their rank and gross in the previous week.

    The previous rank may be far outside the top ``top_n``. It is computed by counting the films ranked
    ahead, which avoids a full sort of any week.
    """
    weekly_df = (
        with_uppercase_country(reports_df)
        .groupBy(*_MARKET_WEEK_KEY, "film_id")
        .agg(F.sum("gross_profit").alias("gross"))
    )
    weekly_df = materialize(weekly_df, "weeks")
    chart_df = materialize(
        top_n_per_group(weekly_df, _MARKET_WEEK_KEY, [desc("gross"), "film_id"], top_n),
        "chart",
    )
    previous_week_df = weekly_df.selectExpr(
        "country",
        "year",
        "try_add(week, 1) AS week",
        "film_id",
        "gross AS previous_gross",
    )
    holdovers_df = (
        previous_week_df.join(
            chart_df.select(*_MARKET_WEEK_KEY, "film_id"),
            [*_MARKET_WEEK_KEY, "film_id"],
            "left_semi",
        )
        .groupBy(_MARKET_WEEK_KEY)
        .agg(
            collect_list(struct("film_id", "previous_gross")).alias("holdovers"),
            F.min("previous_gross").alias("lowest"),
        )
    )
    competitors_df = previous_week_df.withColumnsRenamed(
        {"film_id": "rival", "previous_gross": "rival_gross"}
    )
    previous_ranks_df = (
        lookup(competitors_df, holdovers_df, _MARKET_WEEK_KEY, "inner")
        .filter("rival_gross >= lowest")
        .selectExpr(*_MARKET_WEEK_KEY, "rival", "rival_gross", "inline(holdovers)")
        .filter(
            "rival_gross > previous_gross OR rival_gross = previous_gross AND rival <= film_id"
        )
        .groupBy(*_MARKET_WEEK_KEY, "film_id")
        .agg(
            count("*").cast("int").alias("previous_place"),
            F.max("previous_gross").alias("previous_gross"),
        )
    )
    return chart_df.join(
        previous_ranks_df, [*_MARKET_WEEK_KEY, "film_id"], "left"
    ).select(
        *_MARKET_WEEK_KEY,
        "place",
        "film_id",
        "gross",
        "previous_place",
        "previous_gross",
    )


def weekday_profile(reports_df: DataFrame) -> DataFrame:
    """Compute each market's gross and share of gross by day of the week, using daily reports only."""
    daily_reports_df = with_uppercase_country(
        reports_df.filter("date IS NOT NULL AND date_comment IS NULL")
    )
    weekday_totals_df = daily_reports_df.groupBy(
        "country", weekday_name("date").alias("day_of_week")
    ).agg(count("*").alias("report_count"), F.sum("gross_profit").alias("gross"))
    return weekday_totals_df.withColumn("week_share", _gross_share_within("country"))


def compute_daily_trend(reports_df: DataFrame) -> DataFrame:
    """Compute each market's gross per calendar day, with a 28-day rolling sum and the gross 52 weeks earlier."""
    date_window = Window.partitionBy("country").orderBy("date")
    daily_totals_df = (
        with_uppercase_country(reports_df.filter("date IS NOT NULL"))
        .groupBy("country", "date")
        .agg(
            F.sum("gross_profit").alias("gross"),
            count_distinct("film_id").alias("film_count"),
        )
    )
    # Fill date gaps: expand each reported date with zero-valued rows up to the next reported date.
    gap_filled_df = (
        daily_totals_df.withColumn(
            "covers", coalesce(datediff(lead("date").over(date_window), "date"), lit(1))
        )
        .selectExpr("*", "explode(sequence(0, covers - 1)) AS later")
        .selectExpr(
            "country",
            "date_add(date, later) AS date",
            "if(later = 0, gross, 0) AS gross",
            "if(later = 0, film_count, 0) AS film_count",
        )
    )
    return gap_filled_df.withColumns(
        {
            "gross_28d": F.sum("gross").over(date_window.rowsBetween(-27, 0)),
            "gross_year_ago": lag("gross", 364).over(date_window),
        }
    )


def compute_gross_by_origin(films_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Break down each market's gross by the films' country of production."""
    origins_df = films_df.select("film_id", upper("country").alias("origin"))
    origin_gross_df = (
        lookup(compute_run_totals(reports_df), origins_df, "film_id", "inner")
        .groupBy(col("country").alias("market"), "origin")
        .agg(count("*").alias("film_count"), F.sum("total_gross").alias("gross"))
    )
    return origin_gross_df.withColumns(
        {
            "market_share": _gross_share_within("market"),
            "is_home": expr("origin = market"),
        }
    )


def compute_revenue_subtotals(reports_df: DataFrame) -> DataFrame:
    """Compute gross, admissions and average ticket price per currency, by country and year with subtotals."""
    measures = {
        "report_count": "1",
        "gross": "gross_profit",
        "viewers": "viewers",
        "ticketed_gross": "if(viewers > 0, gross_profit, NULL)",
        "tickets": "if(viewers > 0, viewers, NULL)",
    }
    # Pre-aggregate so that the four grouping sets replicate only these sums, not the raw reports.
    per_film_df = (
        with_uppercase_country(reports_df)
        .groupBy("currency", "country", "year", "film_id")
        .agg(
            *(
                expr(f"sum({expression}) AS {name}")
                for name, expression in measures.items()
            )
        )
    )
    grouping_sets = [
        ("currency", "country", "year"),
        ("currency", "country"),
        ("currency", "year"),
        ("currency",),
    ]
    totals_df = per_film_df.groupingSets(
        grouping_sets, "currency", "country", "year"
    ).agg(
        count_distinct("film_id").alias("film_count"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return totals_df.selectExpr(
        "currency",
        "if(country IS NULL, if(year IS NULL, 'all', 'year'), if(year IS NULL, 'country', 'country_year')) AS level",
        "country",
        "year",
        "report_count",
        "film_count",
        "gross",
        "viewers",
        "ticketed_gross / tickets AS ticket_price",
    )


def _gross_share_within(partition_column: str) -> Column:
    """Return a row's share of its window partition's gross. Meant for small partitions, e.g. weekdays or countries."""
    return try_divide(
        "gross", F.sum("gross").over(Window.partitionBy(partition_column))
    )
