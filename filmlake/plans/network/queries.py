"""Entry points that run the graph analyses on an input folder."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.network import credits, festivals
from filmlake.sources.inputs import read_input, read_inputs


def frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of people with three or more films together."""
    return credits.frequent_collaborators(
        *read_inputs(spark, folder, "filmography", "films")
    )


def similar_films_by_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of films with largely overlapping crews, which may belong to the same franchise."""
    return credits.find_similar_crews(read_input(spark, folder, "filmography"))


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's connected component in the collaboration graph."""
    return credits.find_connected_components(read_input(spark, folder, "filmography"))


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's distance, in shared films, from the most prolific person."""
    return credits.compute_degrees_of_separation(
        read_input(spark, folder, "filmography")
    )


def person_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's PageRank centrality in the credits graph."""
    return credits.compute_pagerank(read_input(spark, folder, "filmography"))


def approx_collaborator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate number of distinct collaborators per person."""
    return credits.estimate_collaborator_counts(
        read_input(spark, folder, "filmography")
    )


def festival_prestige(spark: SparkSession, folder: str) -> DataFrame:
    """Score festivals by how often other prestigious festivals nominate the same films."""
    return festivals.compute_festival_prestige(
        *read_inputs(spark, folder, "nominations", "award_categories")
    )
