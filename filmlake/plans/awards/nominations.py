"""Identify the new nominations in a batch of the awards feed.

A broadcast collects data to the driver, which is only worthwhile when it avoids shuffling a stored table.
Joins where both sides grow with the batch use a sort-merge hint instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, bool_or, col, explode, expr, lit, when

from filmlake.functions.parsing import match_enum_value
from filmlake.operators.constraints import apply_rejection_rules, init_validation
from filmlake.operators.joins import (
    find_common_members,
    find_hot_keys,
    lookup,
    semi_join,
    without_match,
)
from filmlake.plans.awards.categories import FEED_NAME_COLUMNS, assign_category_keys
from filmlake.plans.awards.staging import award_result
from filmlake.schema import AWARD_RESULTS, NOMINATIONS
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize

# Identifies a film's outcome in a category and year. Once an outcome is stored, the import adds no nominees to it.
AWARD_OUTCOME_KEY = ["film_id", "year", "award_id", "award_result"]


class BatchScope(NamedTuple):
    """The subset of the stored tables relevant to a batch: the known ``films`` it references by
    IMDb ID, and those films' ``nominations`` and ``crews``."""

    films: DataFrame
    nominations: DataFrame
    crews: DataFrame


def mentions(
    staging: DataFrame, category_mapping: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Return the distinct title and person mentions in cleaned staging, with their category key, year and flags."""
    required_cols = ["year", "is_winner", "is_primary", "const"]
    rekeyed = assign_category_keys(
        staging.filter("const IS NOT NULL").select(
            "event_id", *FEED_NAME_COLUMNS, *required_cols
        ),
        category_mapping,
        hot,
    )
    return materialize(
        rekeyed.filter("matched")
        .selectExpr("event_id AS award_id", *required_cols)
        .distinct(),
        "mentions",
    )


def find_referenced_films(staging: DataFrame, details: DataFrame) -> DataFrame:
    """Return the ``const`` and ``film_id`` of each known film referenced in staging."""
    films = details.filter("imdb_reference IS NOT NULL").selectExpr(
        "imdb_reference AS const", "film_id"
    )
    return materialize(
        semi_join(films, staging, "const", find_hot_keys(films, "const")), "films"
    )


def filter_by_films(rows: DataFrame, films: DataFrame) -> DataFrame:
    """Filter a stored table to the films returned by ``find_referenced_films``.

    Spark knows the size of ``films``, so for a small batch it filters the table without shuffling it.
    """
    return lookup(
        rows,
        films.select("film_id"),
        "film_id",
        "left_semi",
        hot=find_hot_keys(rows, "film_id"),
    )


def build_batch_scope(
    staging: DataFrame,
    details: DataFrame,
    nominations: DataFrame,
    filmography: DataFrame,
    persons: DataFrame,
) -> BatchScope:
    """Read each stored table once, keeping only the rows relevant to the staged batch."""
    films = find_referenced_films(staging, details)

    def read_nominations() -> DataFrame:
        return materialize(
            filter_by_films(nominations.select(*AWARD_OUTCOME_KEY, "person_id"), films),
            "nominations",
        )

    def read_crews() -> DataFrame:
        credits = filmography.select("film_id", "person_id")
        references = persons.filter("imdb_reference IS NOT NULL").selectExpr(
            "person_id", "imdb_reference AS const"
        )
        batch_credits = filter_by_films(credits, films).distinct()
        hot_persons = find_hot_keys(credits, "person_id")
        return materialize(
            lookup(batch_credits, references, "person_id", "inner", hot=hot_persons),
            "crews",
        )

    return BatchScope(
        films, *run_concurrently(staging.sparkSession, read_nominations, read_crews)
    )


def exclude_loaded(outcomes: DataFrame, nominations: DataFrame) -> DataFrame:
    """Drop rows whose award outcome is already stored. A stored null result matches both results.

    Exploding a null into both results keeps this a plain equi-join.
    """
    result = col("award_result")
    matching_results = when(result.isNull(), lit(list(AWARD_RESULTS))).otherwise(
        array(match_enum_value(result, AWARD_RESULTS))
    )
    return without_match(
        outcomes.hint("merge"),
        nominations.withColumn("award_result", explode(matching_results)),
        AWARD_OUTCOME_KEY,
    )


def find_pending_titles(
    mentions_df: DataFrame, films: DataFrame, nominations: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Return the mentions of ``films`` whose award outcome is not stored yet. Only these can produce nominations.

    ``hot`` holds the hashes of the most frequent IMDb references in staging.
    """
    complete_mentions = mentions_df.filter(
        "year IS NOT NULL AND is_primary IS NOT NULL"
    )
    film_mentions = lookup(
        complete_mentions, films.hint("merge"), "const", "inner", hot=hot
    )
    outcomes = film_mentions.withColumn(
        "award_result", award_result("is_winner")
    ).select(*AWARD_OUTCOME_KEY, "is_winner", "is_primary")
    return materialize(exclude_loaded(outcomes, nominations), "titles")


def build_film_candidates(titles: DataFrame) -> DataFrame:
    """Return candidate nominations for the pending titles where the film itself is the nominee."""
    return titles.filter("is_primary = 'True'").select(AWARD_OUTCOME_KEY).distinct()


def build_person_candidates(
    titles: DataFrame,
    mentions_df: DataFrame,
    crews: DataFrame,
    match_year: bool = False,
) -> DataFrame:
    """Return candidate nominations of people for their work on the pending titles.

    The feed has no column linking a person to a title, so the link is inferred from the credits:
    nominees are the film's crew members mentioned in the same category with the same result.
    Mentions from any year match unless ``match_year`` is set.
    """
    titles = titles.filter("is_primary = 'False' AND is_winner IS NOT NULL")
    join_keys = ["award_id", "is_winner", *(["year"] if match_year else [])]
    nominees = mentions_df.select(*join_keys, "const").dropna().distinct()
    return find_common_members(
        titles, crews, ["film_id"], nominees, join_keys, "const"
    ).select(*AWARD_OUTCOME_KEY, "person_id")


def validate_candidates(
    films: DataFrame, person_candidates: DataFrame, nominations: DataFrame
) -> DataFrame:
    """Union the film and person candidates, setting a rejection ``reason`` on natural key violations.

    The natural key excludes the result, so a person's stored nomination blocks one with a different
    result. If a batch has both a win and a nomination for a key, the win is kept. Film candidates
    never conflict.
    """
    natural_key = list(NOMINATIONS.natural_key)
    existing_keys = (
        nominations.select(natural_key)
        .dropna()
        .distinct()
        .withColumn("_stored", lit(True))
    )
    # Each window partition has at most two rows, one per result.
    has_win = bool_or(col("award_result") == "Winner").over(
        Window.partitionBy(natural_key)
    )
    flagged = lookup(
        init_validation(person_candidates).withColumn("_won", has_win),
        existing_keys.hint("merge"),
        natural_key,
    )
    rules = {
        "duplicate": col("_stored"),
        "duplicate of a win": expr("_won AND award_result = 'Nominee'"),
    }
    film_candidates = init_validation(
        films.withColumn("person_id", lit(None).cast("string"))
    )
    return film_candidates.unionByName(
        apply_rejection_rules(flagged, rules).drop("_won", "_stored")
    )
