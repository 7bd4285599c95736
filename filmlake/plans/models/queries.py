"""Entry points that run the models on an input folder."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.models import catalog, takings
from filmlake.sources.inputs import read_input, read_inputs

# Models are trained on the years before this one.
FIRST_PREDICTED_YEAR = 2025


def predict_run_total(
    spark: SparkSession, folder: str, from_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the total gross of recent theatrical runs from their opening week."""
    return takings.predict_run_totals(
        *read_inputs(spark, folder, "revenue_reports", "films", "details"), from_year
    )


def predict_foreign_gross(
    spark: SparkSession, folder: str, from_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict recent films' gross in each foreign market from their domestic gross."""
    return takings.predict_foreign_gross(
        *read_inputs(spark, folder, "revenue_reports", "films", "details"), from_year
    )


def forecast_country_gross(
    spark: SparkSession, folder: str, year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return forecast and actual monthly gross per market for ``year``."""
    return takings.forecast_market_gross(
        read_input(spark, folder, "revenue_reports"), year
    )


def segment_run_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster runs into four segments by their distribution of gross over the first eight weeks."""
    return takings.cluster_runs(read_input(spark, folder, "revenue_reports"))


def predict_award_winners(
    spark: SparkSession, folder: str, from_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the win probability of each recent nomination."""
    return catalog.predict_winners(
        *read_inputs(spark, folder, "nominations", "details"), from_year
    )


def impute_critic_scores(
    spark: SparkSession, folder: str, from_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Impute Metacritic scores from each film's other scores."""
    return catalog.impute_critic_scores(
        *read_inputs(spark, folder, "details", "films"), from_year
    )


def suggest_film_genre(
    spark: SparkSession, folder: str, from_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict a genre for each unlabeled or recent film from its description."""
    return catalog.suggest_genres(
        *read_inputs(spark, folder, "details", "films", "films_genre", "genres"),
        from_year
    )
