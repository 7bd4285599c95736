"""Load the catalogue feed table by table, parent tables first.

Each step writes its table under the load's name and returns the inserted rows with their source feed
lines. If the load has already written that table, the step returns the previously inserted rows, so a
restarted load gives child rows the same keys as an uninterrupted one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from filmlake import schema
from filmlake.functions.text import fold
from filmlake.operators.constraints import (
    reject_duplicates,
    reject_orphans,
    validate_fields,
    init_validation,
)
from filmlake.operators.joins import find_hot_keys, salted_lookup, without_match
from filmlake.plans.catalog.ratings import refresh_ratings
from filmlake.plans.inserts import insert_new, validate_and_insert
from filmlake.schema import Table
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

FILM_FIELDS = schema.FILMS.without("film_id", "id")
DETAIL_FIELDS = schema.DETAILS.without("film_id", "budget_currency")
PERSON_FIELDS = schema.PERSONS.without("person_id", "id")

# Identifies an array element by its feed line and its position in the array.
ENTRY_KEY = ["line_id", "entry_no"]


def load_catalog(warehouse: Warehouse, feed: DataFrame, load: str) -> None:
    """Load the feed into all nine catalogue tables. Branches that share no table run concurrently."""
    film_lines = get_inserted_film_lines(insert_films(warehouse, feed, load), feed)

    def load_details_and_dependents() -> None:
        insert_details(warehouse, film_lines, load)
        run_concurrently(
            warehouse.spark,
            lambda: insert_collections(warehouse, feed, load),
            lambda: refresh_ratings(warehouse, feed, load),
        )

    run_concurrently(
        warehouse.spark,
        load_details_and_dependents,
        lambda: insert_genre_links(warehouse, film_lines, load),
        lambda: insert_credits(
            warehouse, film_lines, insert_persons(warehouse, film_lines, load), load
        ),
    )


def with_default_title(films: DataFrame) -> DataFrame:
    """Fall back to the original title when the localized title is null."""
    return films.withColumn("name", coalesce("name", "original_name"))


def validate_films(feed: DataFrame) -> DataFrame:
    """Cast each line's film fields to their declared types and record the first row-level rule violation."""
    incoming = feed.select("line_id", *(field.name for field in FILM_FIELDS))
    return validate_fields(with_default_title(incoming), FILM_FIELDS)


def insert_films(
    warehouse: Warehouse, feed: DataFrame, load: str, strict: bool = False
) -> DataFrame:
    """Insert a film for each valid line with a new natural key (original title, year and runtime)."""

    def validate() -> DataFrame:
        existing = warehouse.read(schema.FILMS)
        return reject_duplicates(
            validate_films(feed), existing, schema.FILMS.natural_fields, ["line_id"]
        )

    return validate_and_insert(
        warehouse, schema.FILMS, validate, ["line_id"], load, strict
    )


def get_inserted_film_lines(inserted_films: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the deduplicated feed lines that inserted a film, with the assigned ``film_id``."""
    # The join's shuffle co-locates duplicate lines, so distinct() needs no additional shuffle.
    return materialize(
        feed.join(inserted_films.select("line_id", "film_id"), "line_id").distinct(),
        "lines",
    )


def insert_details(
    warehouse: Warehouse, film_lines: DataFrame, load: str, strict: bool = False
) -> DataFrame:
    """Insert the new films' details. A film stays in the catalogue even if its details are rejected."""

    def validate() -> DataFrame:
        incoming = film_lines.select(
            "line_id", "film_id", *(field.name for field in DETAIL_FIELDS)
        )
        existing = warehouse.read(schema.DETAILS)
        natural_key = schema.DETAILS.natural_fields
        return reject_duplicates(
            validate_fields(incoming, DETAIL_FIELDS),
            existing,
            natural_key,
            ["line_id"],
            rejected_claim=True,
        )

    return validate_and_insert(
        warehouse, schema.DETAILS, validate, ["line_id"], load, strict
    )


def insert_genre_links(
    warehouse: Warehouse, film_lines: DataFrame, load: str
) -> DataFrame:
    """Insert any missing genres for the new films, then link each film to its genres."""
    entries = _get_or_create_name_keys(
        warehouse, schema.GENRES, explode_names(film_lines, "genres", "film_id"), load
    )
    return warehouse.append(
        schema.FILMS_GENRE,
        entries.selectExpr("film_id", "id AS genre_id").distinct(),
        load,
    )


def insert_persons(
    warehouse: Warehouse, film_lines: DataFrame, load: str, strict: bool = False
) -> DataFrame:
    """Insert credited people with a new name and birthday. A person with a null birthday is always treated as new."""

    def validate() -> DataFrame:
        existing = warehouse.read(schema.PERSONS)
        validated = reject_duplicates(
            explode_credits(film_lines),
            existing,
            schema.PERSONS.natural_fields,
            ENTRY_KEY,
        )
        # Repeat credits for a known person are expected, so drop duplicates instead of quarantining them.
        return validated.filter("reason IS DISTINCT FROM 'duplicate'")

    return validate_and_insert(
        warehouse, schema.PERSONS, validate, ENTRY_KEY, load, strict
    )


def validate_credits(
    film_lines: DataFrame,
    inserted_persons: DataFrame,
    films: DataFrame,
    persons: DataFrame,
) -> DataFrame:
    """Build a credit for each valid entry and validate its foreign keys.

    The person is matched on name and birthday, falling back to the person inserted for that entry.
    """
    person_groups = persons.filter("birthday IS NOT NULL").groupBy(
        fold("name_rus").alias("name_key"), "birthday"
    )
    entries = (
        explode_credits(film_lines)
        .filter("reason IS NULL")
        .withColumn("name_key", fold("name_rus"))
    )
    credits = (
        salted_lookup(
            entries,
            person_groups.agg(F.min("person_id").alias("known")),
            ["name_key", "birthday"],
        )
        .join(
            inserted_persons.selectExpr(*ENTRY_KEY, "person_id AS added"),
            ENTRY_KEY,
            "left",
        )
        .selectExpr(
            *ENTRY_KEY,
            "film_id",
            "coalesce(known, added) AS person_id",
            "role_in_team",
            "role_in_film",
        )
    )
    film_fk, person_fk = foreign_keys = schema.FILMOGRAPHY.pick("film_id", "person_id")
    credits = materialize(credits, "credits")
    validated = reject_orphans(
        validate_fields(credits, foreign_keys),
        film_fk,
        films,
        find_hot_keys(credits, film_fk.name),
    )
    return reject_orphans(
        validated, person_fk, persons, find_hot_keys(credits, person_fk.name)
    )


def insert_credits(
    warehouse: Warehouse, film_lines: DataFrame, inserted_persons: DataFrame, load: str
) -> DataFrame:
    """Insert the new films' credits after checking that the referenced film and person both exist."""

    def validate() -> DataFrame:
        return validate_credits(
            film_lines,
            inserted_persons,
            warehouse.read(schema.FILMS),
            warehouse.read(schema.PERSONS),
        )

    return validate_and_insert(warehouse, schema.FILMOGRAPHY, validate, ENTRY_KEY, load)


def insert_collections(warehouse: Warehouse, feed: DataFrame, load: str) -> DataFrame:
    """Insert new collections from all feed lines, then link them to films by IMDb reference.

    A link is quarantined if it matches a details row whose film is not in the catalogue.
    """
    entries = _get_or_create_name_keys(
        warehouse,
        schema.COLLECTIONS,
        explode_names(feed, "collections", "imdb_reference"),
        load,
    )
    table = schema.FILMS_COLLECTIONS

    def validate() -> DataFrame:
        collection_references = entries.select(
            "collection_id", "imdb_reference"
        ).distinct()
        films = (
            warehouse.read(schema.DETAILS).select("film_id", "imdb_reference").dropna()
        )
        links = salted_lookup(
            films, collection_references, "imdb_reference", "inner"
        ).select(table.columns)
        new_links = init_validation(
            without_match(links, warehouse.read(table), table.columns)
        )
        return reject_orphans(
            new_links, table.field("film_id"), warehouse.read(schema.FILMS)
        )

    return validate_and_insert(warehouse, table, validate, [], load)


def explode_credits(film_lines: DataFrame) -> DataFrame:
    """Explode the ``credits`` array into one row per entry and validate the person fields."""
    entries = film_lines.selectExpr(
        "line_id", "film_id", "posexplode(credits) AS (index, credit)"
    )
    return validate_fields(
        entries.selectExpr("line_id", "index + 1 AS entry_no", "film_id", "credit.*"),
        PERSON_FIELDS,
    )


def explode_names(
    lines: DataFrame, array_column: str, passthrough_column: str
) -> DataFrame:
    """Explode an array column into one row per non-null name, with its feed position and normalized ``name_key``."""
    entries = lines.selectExpr(
        "line_id", passthrough_column, f"posexplode({array_column}) AS (entry_no, name)"
    )
    return entries.filter("name IS NOT NULL").withColumn("name_key", fold("name"))


def deduplicate_names(entries: DataFrame) -> DataFrame:
    """Return the first entry for each ``name_key``, in feed order."""
    first_entries = entries.groupBy("name_key").agg(
        F.min(struct(*ENTRY_KEY, "name")).alias("first")
    )
    return first_entries.select("name_key", "first.*")


def _get_or_create_name_keys(
    warehouse: Warehouse, table: Table, entries: DataFrame, load: str
) -> DataFrame:
    """Insert new names into ``table`` in feed order and return each entry with its name's surrogate key."""

    def read_existing_names() -> DataFrame:
        return (
            warehouse.read(table)
            .groupBy(fold("name").alias("name_key"))
            .agg(F.min(table.key).alias(table.key))
        )

    insert_new(
        warehouse,
        table,
        deduplicate_names(entries).join(read_existing_names(), "name_key", "left_anti"),
        ENTRY_KEY,
        load,
    )
    return salted_lookup(entries, read_existing_names(), "name_key", "inner")
