"""Fast approximate market metrics with bounded error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from filmlake.operators.joins import lookup
from filmlake.plans.revenue.gross import RUN_KEY, with_uppercase_country

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def estimate_films_on_release(reports_df: DataFrame) -> DataFrame:
    """Estimate the distinct film count per market and year, with subtotals for each and a grand total.

    One HyperLogLog sketch is built per market and year; the totals merge those sketches.
    """
    sketches_df = (
        with_uppercase_country(reports_df)
        .groupBy("country", "year")
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("film_id", _SKETCH_BITS).alias("films"),
        )
    )
    return sketches_df.cube("country", "year").agg(
        F.sum("reports").alias("report_count"),
        hll_sketch_estimate(hll_union_agg("films")).alias("film_estimate"),
    )


def estimate_screen_gross_quantiles(reports_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of gross per screen, by market and year."""
    quantiles = percentile_approx(
        expr("gross_profit / screens"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        with_uppercase_country(reports_df.filter("screens > 0"))
        .groupBy("country", "year")
        .agg(count("*").alias("report_count"), quantiles.alias("at"))
        .selectExpr(
            "country",
            "year",
            "report_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def dominant_films(reports_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the films that account for at least ``min_share`` of a market's reported gross.

    The shares are exact: partial aggregation of sums reduces the shuffle about as well as a sketch would.
    """
    run_gross_df = (
        with_uppercase_country(reports_df.filter("gross_profit > 0"))
        .groupBy(RUN_KEY)
        .agg(F.sum("gross_profit").alias("gross"))
    )
    market_gross_df = run_gross_df.groupBy("country").agg(
        F.sum("gross").alias("country_gross")
    )
    return (
        lookup(run_gross_df, market_gross_df, "country", "inner", match_nulls=True)
        .selectExpr(
            "country",
            "film_id",
            "gross / country_gross AS share_estimate",
            "country_gross",
        )
        .filter(col("share_estimate") >= min_share)
    )
