"""The end-to-end awards import.

The import is idempotent and keeps no state between runs, since it inserts only missing rows.
Rerunning a batch adds no duplicates, completes an interrupted import and restores deleted nominations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmlake import schema
from filmlake.operators.constraints import (
    ConstraintError,
    apply_rejection_rules,
    init_validation,
)
from filmlake.operators.joins import (
    find_hot_keys_for_tables,
    find_hot_keys,
    semi_join,
    without_match,
)
from filmlake.plans.awards import categories, nominations
from filmlake.plans.awards.staging import normalize
from filmlake.plans.inserts import (
    validate_and_insert,
    quarantine_rejected,
    with_rejected_record,
)
from filmlake.session import run_concurrently
from filmlake.sources.warehouse import Warehouse, generate_load_name

PREVIEW_ROWS = 100

NOMINATION_COLUMNS = [*nominations.AWARD_OUTCOME_KEY, "person_id"]


def import_awards(
    warehouse: Warehouse,
    batch: DataFrame,
    load_name: str | None = None,
    match_year: bool = False,
) -> DataFrame:
    """Stage a batch of the feed, import it and return the inserted nominations."""
    warehouse.replace(schema.AWARDS, batch)
    return import_staged(warehouse, load_name, match_year)


def import_staged(
    warehouse: Warehouse, load_name: str | None = None, match_year: bool = False
) -> DataFrame:
    """Insert new categories and then new nominations from the staging table, then truncate it.

    Steps that do not depend on the category keys run concurrently with the category insert.
    """
    load_name = load_name or generate_load_name()
    staging = normalize(warehouse.read(schema.AWARDS))
    year_checked = apply_rejection_rules(
        init_validation(categories.filter_with_festival(staging)),
        {"missing year": col("year").isNull()},
    )

    def load_categories_and_build_mentions() -> tuple[DataFrame, list[int]]:
        (_, category_mapping), (hot_names, hot_references) = run_concurrently(
            warehouse.spark,
            lambda: categories.add_categories(warehouse, staging, load_name),
            lambda: find_hot_keys_for_tables(
                (staging, categories.FEED_NAME_COLUMNS), (staging, "const")
            ),
        )
        return (
            nominations.mentions(staging, category_mapping, hot_names),
            hot_references,
        )

    def build_validated_candidates() -> DataFrame:
        tables = map(
            warehouse.read,
            (schema.DETAILS, schema.NOMINATIONS, schema.FILMOGRAPHY, schema.PERSONS),
        )
        (mentions_df, hot_references), scope, _ = run_concurrently(
            warehouse.spark,
            load_categories_and_build_mentions,
            lambda: nominations.build_batch_scope(staging, *tables),
            lambda: quarantine_rejected(
                warehouse,
                schema.NOMINATIONS,
                with_rejected_record(year_checked),
                f"{load_name}-undated",
            ),
        )
        titles = nominations.find_pending_titles(
            mentions_df, scope.films, scope.nominations, hot_references
        )
        person_candidates = nominations.build_person_candidates(
            titles, mentions_df, scope.crews, match_year
        )
        return nominations.validate_candidates(
            nominations.build_film_candidates(titles),
            person_candidates,
            scope.nominations,
        )

    inserted = validate_and_insert(
        warehouse,
        schema.NOMINATIONS,
        build_validated_candidates,
        NOMINATION_COLUMNS,
        load_name,
    )
    warehouse.truncate(schema.AWARDS)
    return inserted


def delete_nominations(warehouse: Warehouse, films: DataFrame) -> None:
    """Delete all nominations for the given films and verify that none remain."""
    existing = warehouse.read(schema.NOMINATIONS)
    hot_films = find_hot_keys(existing, "film_id")
    warehouse.replace(
        schema.NOMINATIONS, without_match(existing, films, "film_id", hot_films)
    )
    if remaining_row := semi_join(
        warehouse.read(schema.NOMINATIONS), films, "film_id", hot_films
    ).first():
        raise ConstraintError(f"{remaining_row.nomination_id} is still stored")


def preview(
    warehouse: Warehouse, table: schema.Table, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of a target table, ordered by key, to inspect what was loaded."""
    return warehouse.read(table).orderBy(table.key).limit(rows)
