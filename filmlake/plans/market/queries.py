"""Entry points that run the market analyses on an input folder."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.market import estimates, films, honours, markets, runs
from filmlake.plans.revenue.queries import REPORT_YEAR
from filmlake.sources.inputs import read_input, read_inputs


def film_market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog data, scores, gross and award counts for every film."""
    return films.build_film_profiles(
        *read_inputs(
            spark, folder, "films", "details", "revenue_reports", "nominations"
        )
    )


def top_films_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-grossing films of each production year."""
    return films.top_films_per_year(
        *read_inputs(spark, folder, "films", "revenue_reports")
    )


def studio_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank studios by gross within each production year."""
    return films.compute_studio_shares(
        *read_inputs(spark, folder, "films", "details", "revenue_reports")
    )


def genre_season_gross(
    spark: SparkSession, folder: str, report_year: int = REPORT_YEAR
) -> DataFrame:
    """Return the five-year seasonal report by genre."""
    return films.compute_seasonal_gross_by_genre(
        *read_inputs(spark, folder, "revenue_reports", "films_genre", "genres"),
        report_year
    )


def budget_return_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compare gross with budget per genre."""
    return films.compute_budget_returns(
        *read_inputs(spark, folder, "details", "revenue_reports", "films_genre")
    )


def director_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each director's films, gross and mean IMDb score."""
    input_dfs = read_inputs(
        spark, folder, "filmography", "persons", "films", "details", "revenue_reports"
    )
    return films.director_careers(*input_dfs)


def collection_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total gross and top-grossing film of each collection (franchise or list)."""
    return films.collection_gross(
        *read_inputs(spark, folder, "film_feed", "details", "revenue_reports")
    )


def score_gross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between each external score and gross."""
    return films.compute_score_correlations(
        *read_inputs(spark, folder, "details", "revenue_reports")
    )


def release_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from premiere to digital release, by premiere year and age rating."""
    return films.release_windows(read_input(spark, folder, "details"))


def weekly_country_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's weekly top ten with the previous week's rank and gross."""
    return markets.build_weekly_charts(read_input(spark, folder, "revenue_reports"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's daily gross aggregated by day of the week."""
    return markets.weekday_profile(read_input(spark, folder, "revenue_reports"))


def daily_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily time series per market, with a rolling sum and the prior-year gross."""
    return markets.compute_daily_trend(read_input(spark, folder, "revenue_reports"))


def home_and_foreign_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's gross by the films' country of production."""
    return markets.compute_gross_by_origin(
        *read_inputs(spark, folder, "films", "revenue_reports")
    )


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross, admissions and average ticket price per currency, with subtotals by country and year."""
    return markets.compute_revenue_subtotals(
        read_input(spark, folder, "revenue_reports")
    )


def opening_week_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's total gross as a multiple of its opening-week gross."""
    return runs.compute_opening_multipliers(
        read_input(spark, folder, "revenue_reports")
    )


def run_decay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's week-over-week gross retention rate."""
    return runs.compute_decay_rates(read_input(spark, folder, "revenue_reports"))


def person_award_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Count each person's nominations, wins, festivals and longest nomination streak."""
    return honours.summarize_awards_by_person(
        *read_inputs(spark, folder, "nominations", "award_categories")
    )


def award_gross_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a film's gross in the four weeks before and after each win."""
    return honours.compute_award_gross_lift(
        *read_inputs(spark, folder, "awards", "details", "revenue_reports")
    )


def approx_films_on_release(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct film count per market and year."""
    return estimates.estimate_films_on_release(
        read_input(spark, folder, "revenue_reports")
    )


def approx_screen_gross_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of gross per screen, by market and year."""
    return estimates.estimate_screen_gross_quantiles(
        read_input(spark, folder, "revenue_reports")
    )


def approx_dominant_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the films that account for at least 1% of a market's reported gross."""
    return estimates.dominant_films(read_input(spark, folder, "revenue_reports"))
