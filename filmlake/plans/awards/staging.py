"""Load the awards feed into the staging table and normalize it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
)

from filmlake.functions.parsing import match_enum_value
from filmlake.functions.routines import create_function
from filmlake.operators.changes import delete_where, update_where
from filmlake.operators.constraints import first_violated_rule
from filmlake.operators.joins import lookup, without_match
from filmlake.plans.inserts import quarantine_rejected
from filmlake.schema import AWARDS
from filmlake.session import run_concurrently
from filmlake.sources.awards_csv import read_validated_csv
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

RESULT_FUNCTION_NAME = "win_or_not"

_AWARD_RESULT_SQL = "if(lower({flag}) = 'true', 'Winner', 'Nominee')"


def is_true(flag_column: str) -> Column:
    """Return whether the flag column equals 'true', ignoring case. The result is never null."""
    return lower(flag_column).eqNullSafe("true")


def award_result(flag_column: str) -> Column:
    """Return 'Winner' if the flag column is 'true' and 'Nominee' for any other value, including null."""
    return expr(_AWARD_RESULT_SQL.format(flag=flag_column))


def register_award_result(spark: SparkSession, database: str | None = None) -> None:
    """Register ``award_result`` as the SQL function ``win_or_not``, in ``database`` or for the current session."""
    signature = f"{RESULT_FUNCTION_NAME}(flag STRING) RETURNS STRING"
    create_function(spark, signature, _AWARD_RESULT_SQL.format(flag="flag"), database)


def normalize(awards: DataFrame) -> DataFrame:
    """Drop rows with a null award name, fill in missing categories, and normalize the flag values.

    If the category is null, the award name becomes the category and is then prefixed with the event name.
    """
    award_name = col("award_name")
    assignments = {
        "category_name": award_name,
        "award_name": concat("event_name", lit(" - "), award_name),
    }
    updated = update_where(
        delete_where(awards, award_name.isNull()),
        col("category_name").isNull(),
        assignments,
    )
    flag_fields = [field for field in AWARDS.fields if field.values]
    return updated.withColumns(
        {
            flag.name: match_enum_value(col(flag.name), flag.values)
            for flag in flag_fields
        }
    )


def validate_and_stage(warehouse: Warehouse, path: str, load: str) -> DataFrame:
    """Overwrite the staging table with the valid CSV records and quarantine the invalid ones.

    Returns all records with their rejection ``reason``, which is null for staged records.
    """
    # Parse all columns once: with column pruning, the CSV reader only detects errors in the columns a query uses.
    records = materialize(read_validated_csv(warehouse.spark, path), "records")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejected(warehouse, AWARDS, records, f"{load}-csv"),
        lambda: warehouse.replace(AWARDS, records.filter("reason IS NULL")),
    )
    return records


def count_delivery_outcomes(records: DataFrame) -> DataFrame:
    """Count the records from ``validate_and_stage`` by delivery and outcome ('loaded' or the rejection reason)."""
    outcome = coalesce("reason", lit("loaded")).alias("outcome")
    return records.groupBy("delivered_on", outcome).agg(
        count("*").alias("record_count")
    )


def find_unknown_titles(awards: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct, non-empty names of titles whose IMDb reference is not in the catalogue."""
    titles = awards.filter(is_true("is_title") & (col("name") != "")).select(
        "const", "name"
    )
    return (
        without_match(titles, details.selectExpr("imdb_reference AS const"), "const")
        .select("name")
        .distinct()
    )


def find_unmatched_rows(
    awards: DataFrame, details: DataFrame, persons: DataFrame
) -> DataFrame:
    """Summarize the rows an import skips by reason and external ID, to identify titles and people to add."""
    incomplete_reason = first_violated_rule(
        {
            "no_award": col("award_name").isNull(),
            "no_festival": col("event_name").isNull(),
            "no_reference": col("const").isNull(),
        }
    )
    award_counts = awards.groupBy(
        "const",
        incomplete_reason.alias("incomplete"),
        is_true("is_title").alias("title"),
        is_true("is_person").alias("person"),
        col("year").isNull().alias("undated"),
    ).agg(
        F.min("name").alias("name"),
        count("*").alias("rows"),
        count_if(is_true("is_winner")).alias("winners"),
    )
    references = details.selectExpr("imdb_reference AS const", "true AS title").union(
        persons.selectExpr("imdb_reference", "false")
    )
    known_references = references.groupBy("const").agg(
        expr("bool_or(title) AS known_title"),
        expr("bool_or(NOT title) AS known_person"),
    )
    unmatched_reason = first_violated_rule(
        {
            "unknown_title": expr("title AND known_title IS NOT TRUE"),
            "unknown_person": expr("person AND known_person IS NOT TRUE"),
            "no_year": expr("title AND undated"),
        }
    )
    return (
        lookup(award_counts, known_references, "const")
        .withColumn("reason", coalesce("incomplete", unmatched_reason))
        .filter("reason IS NOT NULL")
        .groupBy("reason", "const")
        .agg(
            F.min("name").alias("name"),
            F.sum("rows").alias("row_count"),
            F.sum("winners").alias("winner_rows"),
        )
    )
