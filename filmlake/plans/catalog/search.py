"""Substring search over film cards. Matching ignores case and accents, but whitespace is significant.

In a search text, % matches any sequence of characters and _ matches a single character, unless
escaped with a backslash or ``wildcards`` is disabled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    contains,
    explode,
    expr,
    like,
    lit,
    when,
)

from filmlake.functions.routines import create_function
from filmlake.functions.text import (
    fold,
    normalize_text_sql,
    like_anywhere,
    like_contains_sql,
)
from filmlake.operators.constraints import any_of
from filmlake.operators.joins import lookup
from filmlake.operators.substrings import find_substring_matches
from filmlake.plans.catalog.cards import (
    CARD_COLUMNS,
    CARDS_VIEW,
    build_card_headers,
    build_selected_cards,
)
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize

MAX_TEXT_LENGTH = 100

TITLE_FIELDS = ("title", "original_title")
ALL_FIELDS = tuple(column for column in CARD_COLUMNS if column != "film_id")
SEARCH_FUNCTIONS = {
    "search_by_film_name": TITLE_FIELDS,
    "search_in_film_general_info": ALL_FIELDS,
}

_TEXT_TOO_LONG_MESSAGE = f"A search text has {MAX_TEXT_LENGTH} characters at most"


def search(
    cards: DataFrame,
    text: str | None,
    fields: Sequence[str] = TITLE_FIELDS,
    wildcards: bool = True,
) -> DataFrame:
    """Return the cards in which any of ``fields`` contains ``text``. Empty text matches all; None matches none."""
    values = [fold(col(field).cast("string")) for field in fields]
    return cards.filter(
        _matches_any(values, fold(_build_search_pattern(text, wildcards)), wildcards)
    )


def search_titles(
    films: DataFrame,
    filmography: DataFrame,
    persons: DataFrame,
    films_genre: DataFrame,
    genres: DataFrame,
    texts: Sequence[str],
    wildcards: bool = True,
) -> DataFrame:
    """Run ``search_each`` on titles and build full cards only for the matching films."""
    matches = search_each(build_card_headers(films), texts, TITLE_FIELDS, wildcards)
    return build_selected_cards(matches, filmography, persons, films_genre, genres)


def search_each(
    cards: DataFrame,
    texts: Sequence[str],
    fields: Sequence[str] = TITLE_FIELDS,
    wildcards: bool = True,
) -> DataFrame:
    """Search for a small list of texts in one pass, returning a row per ``search_text`` and matching card."""
    normalized_columns = {
        f"_{field}": fold(col(field).cast("string")) for field in fields
    }
    values = [col(name) for name in normalized_columns]
    match_exprs = [
        when(
            _matches_any(
                values, fold(_build_search_pattern(text, wildcards)), wildcards
            ),
            text,
        )
        for text in texts
    ]
    exploded = cards.withColumns(normalized_columns).select(
        explode(array(*match_exprs)).alias("search_text"), *cards.columns
    )
    return exploded.filter("search_text IS NOT NULL")


def count_title_matches(films: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the match count and lowest matching film ID per distinct ``search_text``. ``texts`` may be any size."""
    substrings = (
        texts.select("search_text").distinct().withColumn("piece", fold("search_text"))
    )
    # Group films with identical titles so that each title pair is searched only once.
    title_groups = films.groupBy("name", "original_name").agg(
        expr("struct(count(*) AS films, min(film_id) AS first) AS id")
    )
    title_column = explode(array_distinct(array(fold("name"), fold("original_name"))))
    texts, titles = run_concurrently(
        films.sparkSession,
        lambda: materialize(substrings, "texts"),
        lambda: materialize(
            title_groups.select("id", title_column).toDF("text_id", "text"), "titles"
        ),
    )
    grouped_matches = find_substring_matches(titles, texts).groupBy("piece")
    match_counts = grouped_matches.agg(
        F.sum("text_id.films").alias("match_count"),
        F.min("text_id.first").alias("first_film_id"),
    )
    return lookup(texts, match_counts, "piece").fillna({"match_count": 0}).drop("piece")


def register_search_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register both card searches as SQL table functions, e.g. ``SELECT * FROM search_by_film_name('s_lt')``.

    They are persisted in ``database`` if given, otherwise session-scoped. ``wildcards => false`` matches literally.
    """
    cards_view = f"{database}.{CARDS_VIEW}" if database else CARDS_VIEW
    text_sql = normalize_text_sql(
        f"if(length(search_text) > {MAX_TEXT_LENGTH}, raise_error('{_TEXT_TOO_LONG_MESSAGE}'), search_text)"
    )
    for name, fields in SEARCH_FUNCTIONS.items():
        values = [normalize_text_sql(f"CAST({field} AS STRING)") for field in fields]
        literal_predicate = " OR ".join(
            f"contains({value}, {text_sql})" for value in values
        )
        like_predicate = " OR ".join(
            f"{value} LIKE {like_contains_sql(text_sql)}" for value in values
        )
        signature = (
            f"{name}(search_text STRING, wildcards BOOLEAN DEFAULT true) RETURNS TABLE"
        )
        body = f"SELECT * FROM {cards_view} WHERE if(wildcards, {like_predicate}, {literal_predicate})"
        create_function(spark, signature, body, database)


def _build_search_pattern(text: str | None, wildcards: bool) -> Column:
    if text is None:
        return lit(None).cast("string")
    if len(text) > MAX_TEXT_LENGTH:
        raise ValueError(_TEXT_TOO_LONG_MESSAGE)
    return like_anywhere(lit(text)) if wildcards else lit(text)


def _matches_any(values: Sequence[Column], pattern: Column, wildcards: bool) -> Column:
    return any_of(
        like(value, pattern) if wildcards else contains(value, pattern)
        for value in values
    )
