"""Prestige scores computed on the festival-film graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from filmlake.functions.text import fold
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.sources.scratch import materialize

# Iterations between checkpointing and normalizing the scores. In between, Spark reuses the shuffled edges.
_CHECKPOINT_INTERVAL = 4


def compute_festival_prestige(
    nominations: DataFrame, award_categories: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Score festivals by the prestige of the festivals that nominate their films, normalized to a maximum of 1.

    In each iteration, a film's acclaim is the sum of its festivals' prestige, and a festival's
    prestige is the mean acclaim of its films. Both updates are linear, so the result does not depend
    on how often the scores are normalized.
    """
    categories = award_categories.withColumn(
        "festival", fold("event_name")
    ).withColumnRenamed("event_id", "award_id")
    edges = salted_lookup(
        nominations.select("award_id", "film_id"), categories, "award_id", "inner"
    )
    edges = materialize(edges.select("festival", "film_id").distinct(), "picks")
    hot_festival_keys = find_hot_keys(edges, "festival")
    hot_film_keys = find_hot_keys(edges, "film_id")
    scores = edges.groupBy("festival").agg(
        count("*").alias("film_count"), lit(1.0).alias("prestige")
    )
    for iteration in range(1, num_iterations + 1):
        scored_edges = lookup(
            edges, scores.drop("film_count"), "festival", "inner", hot=hot_festival_keys
        )
        film_scores = scored_edges.groupBy("film_id").agg(
            F.sum("prestige").alias("acclaim")
        )
        scores = (
            lookup(edges, film_scores, "film_id", "inner", hot=hot_film_keys)
            .groupBy("festival")
            .agg(count("*").alias("film_count"), avg("acclaim").alias("prestige"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            scores = materialize(scores, "scores")
            max_prestige = scores.agg(F.max("prestige")).first()[0] or 1.0
            scores = scores.withColumn("prestige", col("prestige") / max_prestige)
    display_names = categories.groupBy("festival").agg(
        F.min("event_name").alias("event_name")
    )
    return display_names.join(scores, "festival").drop("festival")
