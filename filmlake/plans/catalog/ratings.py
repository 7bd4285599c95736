"""Refresh external rating scores from the catalogue feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    struct,
    to_json,
    when,
)

from filmlake.functions.parsing import parse_field
from filmlake.operators.joins import salted_lookup
from filmlake.plans.inserts import quarantine_rejected
from filmlake.schema import DETAILS, RATINGS, SCORE_COLUMNS
from filmlake.session import run_concurrently
from filmlake.sources.warehouse import Warehouse

_SCORES_STRUCT = f"struct({', '.join(SCORE_COLUMNS)})"


def latest_scores(feed: DataFrame) -> DataFrame:
    """Return the latest valid value of each score per ``imdb_reference``, using the highest ``line_id``.

    Duplicate and out-of-order lines do not affect the result, so ``feed`` may be a streaming DataFrame.
    """
    parsed = feed.select(
        "line_id",
        "imdb_reference",
        *(_parse_score(score).alias(score) for score in SCORE_COLUMNS),
    )
    valid = parsed.filter("imdb_reference IS NOT NULL").dropna(
        "all", subset=list(SCORE_COLUMNS)
    )
    latest_exprs = [
        expr(f"max_by({score}, line_id) FILTER (WHERE {score} IS NOT NULL) AS {score}")
        for score in SCORE_COLUMNS
    ]
    return valid.groupBy("imdb_reference").agg(
        *latest_exprs, F.max("line_id").alias("last_line_id")
    )


def find_invalid_scores(feed: DataFrame) -> DataFrame:
    """Return one row with a ``reason`` for each non-numeric or out-of-range score in each feed line."""
    reasons = [
        when(col(score).isNotNull() & _parse_score(score).isNull(), f"invalid {score}")
        for score in SCORE_COLUMNS
    ]
    feed_columns = ["line_id", "imdb_reference", *SCORE_COLUMNS]
    invalid = feed.select(
        *feed_columns, explode(array(*reasons)).alias("reason")
    ).filter("reason IS NOT NULL")
    return invalid.select(
        "line_id", "reason", to_json(struct(*feed_columns)).alias("record")
    ).distinct()


def get_changed_ratings(
    ratings: DataFrame, details: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the rows to upsert for films whose scores changed. Null scores never overwrite existing values."""
    incoming = salted_lookup(
        details.select("film_id", "imdb_reference"),
        latest_scores(feed),
        "imdb_reference",
        "inner",
    )
    joined = incoming.join(
        ratings.selectExpr("film_id", f"{_SCORES_STRUCT} AS stored"), "film_id", "left"
    )
    merged = joined.withColumns(
        {score: coalesce(score, f"stored.{score}") for score in SCORE_COLUMNS}
    )
    return merged.filter(f"stored IS DISTINCT FROM {_SCORES_STRUCT}").select(
        RATINGS.columns
    )


def refresh_ratings(warehouse: Warehouse, feed: DataFrame, load: str) -> DataFrame:
    """Upsert the feed's scores into the ratings table and return the table with each row's ``outcome``."""
    previous_ratings = warehouse.read(RATINGS, before=load)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejected(
            warehouse, RATINGS, find_invalid_scores(feed), load
        ),
        lambda: warehouse.merge(
            RATINGS,
            get_changed_ratings(previous_ratings, warehouse.read(DETAILS), feed),
            load,
        ),
    )
    joined = warehouse.read(RATINGS).join(
        previous_ratings.selectExpr("film_id", f"{_SCORES_STRUCT} AS stored"),
        "film_id",
        "left",
    )
    outcome_sql = f"if(stored IS NULL, 'inserted', if(stored <=> {_SCORES_STRUCT}, 'unchanged', 'updated'))"
    return joined.withColumn("outcome", expr(outcome_sql)).drop("stored")


def _parse_score(score: str) -> Column:
    return parse_field(col(score), RATINGS.field(score))
