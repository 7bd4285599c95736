"""Database-level jobs that run on an input folder, using a new warehouse in scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, lower, trim, upper

from filmlake.operators.constraints import rejection_category
from filmlake.plans.catalog import keys
from filmlake.plans.catalog.load import load_catalog
from filmlake.plans.database import build, edits, publish
from filmlake.plans.integrity.checks import summarize_foreign_keys
from filmlake.plans.revenue.queries import REPORT_YEAR, RUN_TIME
from filmlake.schema import (
    AWARD_CATEGORIES,
    COLLECTIONS,
    FILMOGRAPHY,
    FILMS,
    NOMINATIONS,
    PERSONS,
    QUARANTINE,
    RATINGS,
    REVENUE_REPORTS,
    TABLES,
)
from filmlake.session import run_concurrently
from filmlake.sources.inputs import INPUT_SCHEMAS, read_input
from filmlake.sources.scratch import materialize, new_scratch_path
from filmlake.sources.warehouse import Warehouse

# Sort column used when reassigning the keys of each table with prefixed keys.
_SORT_COLUMNS = {
    FILMS: "original_name",
    PERSONS: "name_rus",
    AWARD_CATEGORIES: "event_name",
    COLLECTIONS: "name",
}


def create_database(
    spark: SparkSession, folder: str, database: str = "filmlake_trial"
) -> DataFrame:
    """Recreate the database from the exported tables and return the row count of every table and view."""
    publish.publish(_create_warehouse(spark, folder), database, REPORT_YEAR)
    # Materialize the result now because the next run drops the database.
    return materialize(publish.list_tables_with_counts(spark, database), "inventory")


def use_published_database(
    spark: SparkSession, folder: str, database: str = "filmlake_shared"
) -> DataFrame:
    """Publish the database, then smoke-test its views and functions from a fresh session."""
    publish.publish(_create_warehouse(spark, folder), database, REPORT_YEAR)
    return materialize(
        publish.run_smoke_test(spark.newSession(), database), "uses", spark
    )


def run_all_loads(
    spark: SparkSession, folder: str, report_year: int | None = REPORT_YEAR
) -> DataFrame:
    """Build the database, load all three feeds and return the seasonal report."""
    report = build.run_all_loads(
        spark,
        folder,
        new_scratch_path(spark, "warehouse"),
        report_year,
        "filmlake_loaded",
    )
    return materialize(report, "report")


def quarantine_summary(
    spark: SparkSession, folder: str, database: str = "filmlake_rejects"
) -> DataFrame:
    """Run all loads and count the quarantined rows in the published database."""
    return materialize(
        publish.summarize_quarantine(
            _create_loaded_warehouse(spark, folder, database), database
        ),
        "summary",
    )


def audit_loaded_references(spark: SparkSession, folder: str) -> DataFrame:
    """Run all loads and check every declared foreign key in the resulting tables."""
    warehouse = _create_loaded_warehouse(spark, folder, "filmlake_audited")
    return summarize_foreign_keys({table: warehouse.read(table) for table in TABLES})


def cascade_all_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue, rekey films, persons, categories and collections in name order, and count rows per key."""
    warehouse = _create_warehouse(spark, folder)
    load_catalog(warehouse, read_input(spark, folder, "film_feed"), "catalog")
    jobs = (
        partial(keys.keys_in_order_of, warehouse.read(table), table, sort_column)
        for table, sort_column in _SORT_COLUMNS.items()
    )
    mappings = dict(zip(_SORT_COLUMNS, run_concurrently(spark, *jobs)))
    keys.cascade_key_updates(warehouse, mappings, "renumber")
    return keys.count_rows_per_key(warehouse, mappings)


def insert_nominations(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Insert the manually entered nominations with all constraints enforced and return each line's outcome."""
    warehouse = Warehouse.trial(spark, folder, NOMINATIONS)
    inserted = edits.insert_lines(
        warehouse,
        NOMINATIONS,
        read_input(spark, folder, "nomination_feed"),
        strict=strict,
    )
    source_record = from_json("record", INPUT_SCHEMAS["nomination_feed"]).dropFields(
        "nomination_id", "award_result"
    )
    rejected = warehouse.read(QUARANTINE).select(
        source_record.alias("fed"), rejection_category(col("reason")).alias("outcome")
    )
    outcomes = inserted.withColumn("outcome", lit("added")).unionByName(
        rejected.select("fed.*", "outcome"), True
    )
    return outcomes.select(
        "line_id", "outcome", "id", *(field.name for field in NOMINATIONS.without("id"))
    )


def stored_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Create the ratings table from the scores in the exported details, and read it back."""
    return Warehouse.trial(spark, folder, RATINGS).read(RATINGS)


def reloaded_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the credits table and reload its export with all constraints enforced, quarantining orphan rows."""
    warehouse = Warehouse.trial(spark, folder)
    warehouse.truncate(FILMOGRAPHY)
    edits.insert_rows(
        warehouse, FILMOGRAPHY, read_input(spark, folder, "filmography"), strict=False
    )
    return warehouse.read(FILMOGRAPHY)


def tidied_market_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and uppercase the revenue reports' country names and return the changed reports."""
    normalized_country = upper(trim("country"))
    warehouse = Warehouse.trial(spark, folder)
    changed = edits.update_rows(
        warehouse,
        REVENUE_REPORTS,
        col("country") != normalized_country,
        {"country": normalized_country},
        RUN_TIME,
    )
    return changed.select(
        "id", "country", "date", "day_of_week", "created_at", "updated_at"
    )


def nominations_without_old_losers(
    spark: SparkSession, folder: str, before_year: int = 2022
) -> DataFrame:
    """Delete nominations before ``before_year`` that are known not to have won, and return the remaining rows."""
    warehouse = Warehouse.trial(spark, folder)
    edits.delete_rows(
        warehouse,
        NOMINATIONS,
        (col("year") < before_year) & (lower("award_result") == "nominee"),
    )
    return warehouse.read(NOMINATIONS)


def _create_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    build.create_tables(warehouse, folder)
    return warehouse


def _create_loaded_warehouse(
    spark: SparkSession, folder: str, database: str
) -> Warehouse:
    location = new_scratch_path(spark, "warehouse")
    build.run_all_loads(spark, folder, location, REPORT_YEAR, database)
    return Warehouse(spark, location)
