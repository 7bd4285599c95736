"""Awards jobs that run against an input folder. Jobs that write use a trial warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake.operators.joins import find_hot_keys
from filmlake.plans.awards import categories, load, nominations, staging
from filmlake.schema import AWARD_CATEGORIES, AWARDS, NOMINATIONS
from filmlake.session import run_concurrently
from filmlake.sources.awards_csv import round_trip_csv
from filmlake.sources.inputs import read_input, read_inputs
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse


def import_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Import the feed from CSV and return the inserted nominations."""
    warehouse, batch = _prepare_warehouse_and_batch(spark, folder)
    return _resolve_category_names(
        warehouse, load.import_awards(warehouse, batch), "id", "nomination_id"
    )


def read_awards_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed from CSV files into the staging table and return it."""
    return Warehouse.trial(spark, folder).replace(
        AWARDS, round_trip_csv(read_input(spark, folder, "awards"))
    )


def normalize_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalized staging table and return its rows with their award result."""
    staging.register_award_result(spark)
    normalized = Warehouse.trial(spark, folder).replace(
        AWARDS, staging.normalize(read_input(spark, folder, "awards"))
    )
    output_columns = [
        "event_id",
        *categories.FEED_NAME_COLUMNS,
        "year",
        "name",
        "const",
        "is_winner",
        "is_primary",
    ]
    return normalized.select(
        *output_columns, staging.award_result("is_winner").alias("award_result")
    )


def new_award_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the feed's new categories and return them."""
    normalized = staging.normalize(read_input(spark, folder, "awards"))
    inserted, _ = categories.add_categories(
        Warehouse.trial(spark, folder, AWARD_CATEGORIES), normalized, "awards"
    )
    return inserted.select(*categories.NAME_COLUMNS, "id", "event_id")


def insert_award_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the feed's (event, award, category) names without normalization and return each row's outcome."""
    raw_names = (
        read_input(spark, folder, "awards")
        .select(categories.FEED_NAME_COLUMNS)
        .toDF(*categories.NAME_COLUMNS)
    )
    return categories.insert_categories(
        Warehouse.trial(spark, folder, AWARD_CATEGORIES), raw_names, "awards"
    )


def rekey_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging table with the existing category keys and return its rows."""
    awards, existing_categories = read_inputs(
        spark, folder, "awards", "award_categories"
    )
    normalized = staging.normalize(awards)
    rekeyed = categories.assign_category_keys(
        normalized, categories.resolve_category_ids(normalized, existing_categories)
    )
    written = Warehouse.trial(spark, folder).append(AWARDS, rekeyed, keep=("matched",))
    return written.select(
        "event_id", "matched", *categories.FEED_NAME_COLUMNS, "year", "const"
    )


def categorized_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first half of the import: insert new categories, then return the re-keyed staging rows."""
    warehouse = Warehouse.trial(spark, folder, AWARD_CATEGORIES)
    normalized = staging.normalize(read_input(spark, folder, "awards"))
    _, category_mapping = categories.add_categories(warehouse, normalized, "awards")
    rekeyed = categories.assign_category_keys(normalized, category_mapping)
    return warehouse.replace(AWARDS, rekeyed).select(
        "event_id", *categories.FEED_NAME_COLUMNS, "year", "const"
    )


def added_nomination_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Import the feed directly from its input table and return the inserted rows as stored."""
    warehouse = Warehouse.trial(spark, folder, AWARD_CATEGORIES, NOMINATIONS)
    return load.import_awards(warehouse, read_input(spark, folder, "awards"))


def nominations_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 stored nominations."""
    return load.preview(Warehouse.trial(spark, folder), NOMINATIONS)


def fed_results_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's primary nominees by year and award result, using the ``win_or_not`` SQL function."""
    staging.register_award_result(spark)
    return spark.sql(
        "SELECT year, award_result, count(*) AS row_count "
        "FROM (SELECT year, win_or_not(is_winner) AS award_result FROM {awards} WHERE is_primary ILIKE 'true') "
        "GROUP BY year, award_result",
        awards=read_input(spark, folder, "awards"),
    )


def film_nominations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's nominations for known films, excluding those already loaded."""
    normalized, mentions, all_categories = _dry_run_import(spark, folder)
    details, existing_nominations = read_inputs(spark, folder, "details", "nominations")
    films = nominations.find_referenced_films(normalized, details)
    titles = nominations.find_pending_titles(
        mentions,
        films,
        nominations.filter_by_films(existing_nominations, films),
        find_hot_keys(normalized, "const"),
    )
    return categories.with_category_names(
        nominations.build_film_candidates(titles),
        all_categories,
        find_hot_keys(titles, "award_id"),
    )


def person_nominations(
    spark: SparkSession, folder: str, match_year: bool = False
) -> DataFrame:
    """Return the feed's nominations for credited people, excluding those already loaded."""
    tables = read_inputs(
        spark, folder, "details", "nominations", "filmography", "persons"
    )
    normalized, mentions, all_categories = _dry_run_import(spark, folder)
    scope = nominations.build_batch_scope(normalized, *tables)
    titles = nominations.find_pending_titles(
        mentions, scope.films, scope.nominations, find_hot_keys(normalized, "const")
    )
    candidates = nominations.build_person_candidates(
        titles, mentions, scope.crews, match_year
    )
    return categories.with_category_names(
        candidates, all_categories, find_hot_keys(titles, "award_id")
    )


def person_nominations_same_year(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``person_nominations``, requiring the person and title rows to have the same year."""
    return person_nominations(spark, folder, match_year=True)


def unmatched_award_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows the import skips, to identify missing titles and people."""
    return staging.find_unmatched_rows(
        *read_inputs(spark, folder, "awards", "details", "persons")
    )


def resume_awards_import(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: stop an import after the category step, rerun it twice, and count rows after each run."""
    interrupted_warehouse, batch = _prepare_warehouse_and_batch(spark, folder)
    categories.add_categories(
        interrupted_warehouse,
        staging.normalize(interrupted_warehouse.replace(AWARDS, batch)),
        "stopped",
    )
    stage_counts = [_count_target_rows(interrupted_warehouse, "stopped")]
    for stage in ("resumed", "repeated"):
        reopened_warehouse = Warehouse(
            spark, interrupted_warehouse.location, base=folder
        )
        load.import_awards(reopened_warehouse, batch, stage)
        stage_counts.append(_count_target_rows(reopened_warehouse, stage))
    return reduce(DataFrame.union, stage_counts)


def restore_film_nominations(
    spark: SparkSession, folder: str, film_year: int = 2024
) -> DataFrame:
    """Import the feed, delete the nominations for films from ``film_year``, and return the rows a reload restores."""
    warehouse, batch = _prepare_warehouse_and_batch(spark, folder)
    load.import_awards(warehouse, batch)
    load.delete_nominations(
        warehouse, read_input(spark, folder, "films").filter(col("year") == film_year)
    )
    return _resolve_category_names(
        warehouse, load.import_awards(warehouse, batch), "id"
    )


def _dry_run_import(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the normalized feed, mentions and categories an import would use, without writing any table."""
    awards, existing_categories = read_inputs(
        spark, folder, "awards", "award_categories"
    )
    normalized = staging.normalize(awards)
    category_mapping = materialize(
        categories.resolve_category_ids(normalized, existing_categories), "spellings"
    )
    category_mapping, all_categories = categories.with_placeholder_keys(
        category_mapping, existing_categories
    )
    return (
        normalized,
        nominations.mentions(normalized, category_mapping),
        all_categories,
    )


def _prepare_warehouse_and_batch(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, DataFrame]:
    warehouse, batch = run_concurrently(
        spark,
        lambda: Warehouse.trial(spark, folder, AWARD_CATEGORIES, NOMINATIONS),
        lambda: round_trip_csv(read_input(spark, folder, "awards")),
    )
    return warehouse, batch


def _resolve_category_names(
    warehouse: Warehouse, inserted: DataFrame, *key_columns: str
) -> DataFrame:
    projected = inserted.select(*load.NOMINATION_COLUMNS, *key_columns)
    return categories.with_category_names(
        projected, warehouse.read(AWARD_CATEGORIES), find_hot_keys(inserted, "award_id")
    )


def _count_target_rows(warehouse: Warehouse, stage: str) -> DataFrame:
    category_ids = warehouse.read(AWARD_CATEGORIES).selectExpr("id AS category")
    nomination_ids = warehouse.read(NOMINATIONS).selectExpr("id AS nomination")
    return category_ids.unionByName(
        nomination_ids, allowMissingColumns=True
    ).selectExpr(
        f"'{stage}' AS stage",
        "count(category) AS category_rows",
        "count(nomination) AS nomination_rows",
        "max(category) AS max_category_id",
        "max(nomination) AS max_nomination_id",
    )
