"""Build film cards: one summary row per film, as displayed in search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from filmlake.functions.text import fold
from filmlake.operators.joins import find_hot_keys_for_tables, lookup
from filmlake.schema import FILMOGRAPHY, FILMS, FILMS_GENRE, GENRES, PERSONS
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize

CARDS_VIEW = "film_general_info"
CARD_TABLES = (FILMS, FILMOGRAPHY, PERSONS, FILMS_GENRE, GENRES)
CARD_COLUMNS = [
    "film_id",
    "title",
    "original_title",
    "year",
    "country",
    "genres",
    "directors",
    "duration",
]

# Russian labels the catalogue uses for "director" and "min".
DIRECTOR_ROLE = "режиссер"
MINUTES_SUFFIX = " мин"


def build_film_cards(
    films: DataFrame,
    filmography: DataFrame,
    persons: DataFrame,
    films_genre: DataFrame,
    genres: DataFrame,
    director_role: str = DIRECTOR_ROLE,
    minutes_suffix: str = MINUTES_SUFFIX,
) -> DataFrame:
    """Return every film with its sorted genres (null if none) and directors ('' if none)."""
    credits = get_director_credits(filmography, director_role)
    hot_genre_ids, hot_person_ids = find_hot_keys_for_tables(
        (films_genre, "genre_id"), (credits, "person_id")
    )
    name_lists = genre_lists(films_genre, genres, hot_genre_ids), collect_directors(
        credits, persons, hot_person_ids
    )
    return _join_name_lists(build_card_headers(films, minutes_suffix), *name_lists)


def build_selected_cards(
    headers: DataFrame,
    filmography: DataFrame,
    persons: DataFrame,
    films_genre: DataFrame,
    genres: DataFrame,
) -> DataFrame:
    """Build full cards for a subset of ``build_card_headers`` rows. Extra columns are preserved and placed first.

    The subset is materialized first, so Spark knows its size when semi-joining the link tables to it.
    """
    credits = get_director_credits(filmography)
    join_keys = (
        (films_genre, "film_id"),
        (films_genre, "genre_id"),
        (credits, "film_id"),
        (credits, "person_id"),
    )
    selected, (
        hot_genre_film_ids,
        hot_genre_ids,
        hot_credit_film_ids,
        hot_person_ids,
    ) = run_concurrently(
        headers.sparkSession,
        lambda: materialize(headers, "headings"),
        lambda: find_hot_keys_for_tables(*join_keys),
    )
    genre_links = lookup(
        films_genre,
        selected.select("film_id"),
        "film_id",
        "left_semi",
        hot=hot_genre_film_ids,
    )
    credits = lookup(
        credits,
        selected.select("film_id"),
        "film_id",
        "left_semi",
        hot=hot_credit_film_ids,
    )
    return _join_name_lists(
        selected,
        genre_lists(genre_links, genres, hot_genre_ids),
        collect_directors(credits, persons, hot_person_ids),
    )


def build_card_headers(
    films: DataFrame, minutes_suffix: str = MINUTES_SUFFIX
) -> DataFrame:
    """Return the card columns that come directly from the films table."""
    duration = concat(col("runtime_min").cast("string"), lit(minutes_suffix))
    return films.withColumn("duration", duration).selectExpr(
        "film_id",
        "name AS title",
        "original_name AS original_title",
        "year",
        "country",
        "duration",
    )


def get_director_credits(
    filmography: DataFrame, role: str = DIRECTOR_ROLE
) -> DataFrame:
    """Return the film and person IDs of each director credit, including duplicates."""
    return filmography.filter(fold("role_in_team") == fold(lit(role))).select(
        "film_id", "person_id"
    )


def genre_lists(
    films_genre: DataFrame, genres: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Aggregate non-null genre names per film into ``genres``. ``hot_keys`` are the most frequent genre IDs."""
    names = genres.filter("name IS NOT NULL").select(
        col("id").alias("genre_id"), "name", fold("name").alias("key")
    )
    return _collect_distinct_names(
        lookup(films_genre, names, "genre_id", "inner", hot=hot_keys), "genres"
    )


def collect_directors(
    credits: DataFrame, persons: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Aggregate known directors' names per film into ``directors``.

    ``credits`` comes from ``get_director_credits``. ``hot_keys`` are the most frequent person IDs.
    """
    names = lookup(
        credits,
        persons.selectExpr("person_id", "name_rus AS name"),
        "person_id",
        "inner",
        hot=hot_keys,
    )
    return _collect_distinct_names(names.withColumn("key", fold("name")), "directors")


def _join_name_lists(
    headers: DataFrame, genre_names: DataFrame, director_names: DataFrame
) -> DataFrame:
    """Join the name lists to the headers. Both are pre-aggregated per film to avoid a genre-by-director fan-out."""
    return (
        headers.join(genre_names, "film_id", "left")
        .join(director_names, "film_id", "left")
        .fillna({"directors": ""})
        .select(
            *(column for column in headers.columns if column not in CARD_COLUMNS),
            *CARD_COLUMNS
        )
    )


def _collect_distinct_names(names: DataFrame, output_column: str) -> DataFrame:
    """Deduplicate each film's names by ``key``, keeping the spelling that sorts first, then concatenate them."""
    deduplicated = names.groupBy("film_id", "key").agg(F.min("name").alias("name"))
    return deduplicated.groupBy("film_id").agg(
        expr("listagg(name, ', ') WITHIN GROUP (ORDER BY key)").alias(output_column)
    )
