"""Catalogue jobs that run on an input folder. Jobs that write data use a temporary warehouse."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmlake import schema
from filmlake.operators.joins import find_hot_keys, salted_lookup
from filmlake.plans.awards.staging import find_unknown_titles
from filmlake.plans.catalog import cards, duplicates, keys, load, ratings, search
from filmlake.sources.inputs import EXPORTED_TABLES, read_input, read_inputs
from filmlake.sources.warehouse import Warehouse

# Default search texts for the search jobs.
TITLE_SEARCH_TEXTS = ("k", "CAFE", "Маяк", "C_FE%r", r"100\%")
CARD_SEARCH_TEXTS = ("k", "2021", "95 МИН", "y, d")
WILDCARD_SEARCH_TEXTS = ("s_l", "KA%ro", r"100\%", r"\_redux")

_LOAD_NAME = "catalog"


def film_general_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return one card per film and register the result as the ``film_general_info`` view."""
    cards.build_film_cards(*_read_card_tables(spark, folder)).createOrReplaceTempView(
        cards.CARDS_VIEW
    )
    return spark.table(cards.CARDS_VIEW)


def search_by_film_name(
    spark: SparkSession, folder: str, texts: Sequence[str] = TITLE_SEARCH_TEXTS
) -> DataFrame:
    """Return the cards whose local or original title contains any of the search texts.

    ``search.register_search_functions`` exposes the same search in SQL for a single text.
    """
    return search.search_titles(*_read_card_tables(spark, folder), texts=texts)


def search_in_film_general_info(
    spark: SparkSession, folder: str, texts: Sequence[str] = CARD_SEARCH_TEXTS
) -> DataFrame:
    """Return the cards in which any field contains any of the search texts.

    ``search.register_search_functions`` exposes the same search in SQL for a single text.
    """
    return search.search_each(
        cards.build_film_cards(*_read_card_tables(spark, folder)),
        texts,
        search.ALL_FIELDS,
    )


def search_with_wildcards(
    spark: SparkSession, folder: str, texts: Sequence[str] = WILDCARD_SEARCH_TEXTS
) -> DataFrame:
    """Return the films whose titles match any of the search texts, treating % and _ as wildcards."""
    titles = cards.build_card_headers(read_input(spark, folder, "films")).select(
        "film_id", *search.TITLE_FIELDS
    )
    return search.search_each(titles, texts)


def search_from_sql(
    spark: SparkSession, folder: str, text: str = "dr_m%, %e"
) -> DataFrame:
    """Run the accent-insensitive, all-field wildcard search through SQL, with ``text`` as a bind parameter."""
    film_general_info(spark, folder)
    search.register_search_functions(spark)
    return spark.sql(
        "SELECT * FROM search_in_film_general_info(:text)", args={"text": text}
    )


def genre_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each film's genres into a sorted list."""
    film_genres, genres = read_inputs(spark, folder, "films_genre", "genres")
    return cards.genre_lists(
        film_genres, genres, find_hot_keys(film_genres, "genre_id")
    )


def search_many_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest films for award titles whose external reference has no match in the catalogue."""
    awards, details, films = read_inputs(spark, folder, "awards", "details", "films")
    return search.count_title_matches(
        films, find_unknown_titles(awards, details).selectExpr("name AS search_text")
    )


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue feed, simulating a restart after the films, and return row counts before and after."""
    feed = read_input(spark, folder, "film_feed")
    interrupted_warehouse = Warehouse.trial(spark, folder, *schema.CATALOG_TABLES)
    load.insert_films(interrupted_warehouse, feed, _LOAD_NAME)
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.location)
    load.load_catalog(resumed_warehouse, feed, _LOAD_NAME)
    counts = (
        resumed_warehouse.read(table, before_load).selectExpr(
            f"'{table.name}' AS table_name", f"count(*) AS {column}"
        )
        for table in schema.CATALOG_TABLES
        for column, before_load in (("rows_before", _LOAD_NAME), ("rows_after", None))
    )
    by_table = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), counts
    ).groupBy("table_name")
    return by_table.agg(
        F.max("rows_before").alias("rows_before"),
        F.max("rows_after").alias("rows_after"),
    )


def screened_film_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the catalogue feed, returning each line's film as it would be stored or its rejection reason."""
    return (
        load.validate_films(read_input(spark, folder, "film_feed"))
        .drop("fed")
        .distinct()
    )


def load_films(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the feed's new films and return them."""
    feed = read_input(spark, folder, "film_feed")
    inserted = load.insert_films(
        Warehouse.trial(spark, folder, schema.FILMS), feed, _LOAD_NAME
    )
    return inserted.select(
        "line_id", "id", "film_id", *(field.name for field in load.FILM_FIELDS)
    )


def load_details(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the new films' details and return them."""
    warehouse, film_lines = _load_films_into_trial_warehouse(
        spark, folder, schema.DETAILS
    )
    return load.insert_details(warehouse, film_lines, _LOAD_NAME).select(
        schema.DETAILS.columns
    )


def load_genre_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link the new films to their genres, inserting any missing genres, and return the links."""
    warehouse, film_lines = _load_films_into_trial_warehouse(
        spark, folder, schema.GENRES, schema.FILMS_GENRE
    )
    links = load.insert_genre_links(warehouse, film_lines, _LOAD_NAME)
    existing_genres = warehouse.read(schema.GENRES, before=_LOAD_NAME).selectExpr(
        "id", "name", "false"
    )
    new_genres = warehouse.written(schema.GENRES, _LOAD_NAME).selectExpr(
        "id", "name", "true"
    )
    return salted_lookup(
        links,
        existing_genres.union(new_genres).toDF("genre_id", "genre_name", "is_new"),
        "genre_id",
        "inner",
    )


def load_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the new persons from the new films' credits and return them."""
    inserted = load.insert_persons(
        *_load_films_into_trial_warehouse(spark, folder, schema.PERSONS), _LOAD_NAME
    )
    return inserted.select(
        *load.ENTRY_KEY,
        "id",
        "person_id",
        *(field.name for field in load.PERSON_FIELDS),
    )


def load_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the new films' credits and return them."""
    warehouse, film_lines = _load_films_into_trial_warehouse(
        spark, folder, schema.FILMOGRAPHY
    )
    persons = load.insert_persons(warehouse, film_lines, _LOAD_NAME)
    return load.insert_credits(warehouse, film_lines, persons, _LOAD_NAME).select(
        schema.FILMOGRAPHY.columns
    )


def load_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Build the collections named in the feed and return each with its films."""
    warehouse = Warehouse.trial(spark, folder)
    links = load.insert_collections(
        warehouse, read_input(spark, folder, "film_feed"), _LOAD_NAME
    )
    collections = warehouse.read(schema.COLLECTIONS)
    # Use an inner join plus an anti join: an outer join cannot split its inner side when a large collection skews it.
    empty_collections = collections.join(
        links.select("collection_id").distinct(), "collection_id", "left_anti"
    )
    return collections.join(links, "collection_id").unionByName(
        empty_collections, allowMissingColumns=True
    )


def refresh_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's scores into the ratings table and return each film's ratings with the merge outcome."""
    warehouse = Warehouse.trial(spark, folder, schema.RATINGS)
    return ratings.refresh_ratings(
        warehouse, read_input(spark, folder, "film_feed"), _LOAD_NAME
    )


def cascade_film_key_update(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign film keys in year order, cascade the update to every table, and count the rows per new key."""
    warehouse = Warehouse.trial(spark, folder)
    mappings = {
        schema.FILMS: keys.keys_in_order_of(
            warehouse.read(schema.FILMS), schema.FILMS, "year"
        )
    }
    keys.cascade_key_updates(warehouse, mappings, "renumber")
    counts = keys.count_rows_per_key(warehouse, mappings)
    exported_counts = counts.filter(
        col("table_name").isin([table.name for table in EXPORTED_TABLES])
    )
    return exported_counts.selectExpr(
        "table_name", "new_key AS film_id", "old_key AS old_film_id", "row_count"
    )


def restrict_delete_persons(
    spark: SparkSession,
    folder: str,
    born_before: datetime.date = datetime.date(1940, 1, 1),
    strict: bool = False,
) -> DataFrame:
    """Delete persons born before the given date, unless a credit or nomination references them."""
    condition = col("birthday") < born_before
    delete_results = keys.restrict_delete(
        Warehouse.trial(spark, folder), schema.PERSONS, condition, "delete", strict
    )
    return delete_results.withColumnsRenamed(
        {"filmography_rows": "credit_count", "nominations_rows": "nomination_count"}
    )


def merge_duplicate_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate person records and return the removed duplicates."""
    return duplicates.merge_persons(Warehouse.trial(spark, folder), "merge")


def near_duplicate_films(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate films that differ slightly in title or runtime."""
    return duplicates.find_near_duplicate_films(read_input(spark, folder, "films"))


def _read_card_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_inputs(spark, folder, *(table.name for table in cards.CARD_TABLES))


def _load_films_into_trial_warehouse(
    spark: SparkSession, folder: str, *targets: schema.Table
) -> tuple[Warehouse, DataFrame]:
    """Load the feed's films into a temporary warehouse and return it with the inserted films' feed lines."""
    warehouse = Warehouse.trial(spark, folder, *targets)
    feed = read_input(spark, folder, "film_feed")
    return warehouse, load.get_inserted_film_lines(
        load.insert_films(warehouse, feed, _LOAD_NAME), feed
    )
