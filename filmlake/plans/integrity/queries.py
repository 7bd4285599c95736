"""Entry points that run the integrity checks on an input folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.integrity import checks, repair
from filmlake.schema import AWARDS, NOMINATIONS, Table
from filmlake.sources.inputs import EXPORTED_TABLES, read_input, read_inputs
from filmlake.sources.scratch import new_scratch_path
from filmlake.sources.warehouse import Warehouse


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed lines that are missing a required value."""
    return checks.find_missing_required_values(
        *read_inputs(spark, folder, "film_feed", "revenue_feed")
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return new revenue reports whose supplied id causes a primary key conflict."""
    return checks.colliding_report_ids(
        *read_inputs(spark, folder, "revenue_feed", "revenue_reports")
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows that have a duplicate natural key."""
    return checks.shared_natural_keys(_read_exported_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys that reference nonexistent films, people, genres or categories."""
    return checks.missing_parents(_read_exported_tables(spark, folder))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw value of the enum columns with its canonical value, or null if there is no match."""
    fields_by_input = {
        "film_feed": checks.FILM_FEED_FIELDS,
        "nominations": NOMINATIONS.fields,
        "awards": AWARDS.fields,
    }
    profile_dfs = [
        checks.enum_spellings(name, read_input(spark, folder, name), fields)
        for name, fields in fields_by_input.items()
    ]
    return reduce(DataFrame.union, profile_dfs)


def check_types_and_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog feed values that violate their declared type, range or length."""
    return checks.unstorable_values(read_input(spark, folder, "film_feed"))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored tables to a new warehouse, enforcing unique and foreign keys, and return quarantine counts."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    repair.enforce_constraints(
        warehouse, _read_exported_tables(spark, folder), "enforce"
    )
    return repair.rows_set_aside(warehouse)


def _read_exported_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return {table: read_input(spark, folder, table.name) for table in EXPORTED_TABLES}
