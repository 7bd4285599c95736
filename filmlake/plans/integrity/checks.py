"""Read-only integrity checks that list violations of the constraints declared in the schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from filmlake.functions.parsing import match_enum_value, get_validation_error
from filmlake.operators.constraints import (
    find_missing_values,
    find_orphan_keys,
    find_duplicate_keys,
)
from filmlake.operators.joins import find_hot_keys, lookup
from filmlake.plans.catalog.load import DETAIL_FIELDS, FILM_FIELDS, with_default_title
from filmlake.schema import RATINGS, SCORE_COLUMNS, Field, Table

# Required revenue feed columns per operation. Inserts can omit the reporting period, which has a default.
REQUIRED_BY_OPERATION = {
    "insert": ("film_id", "country", "gross_profit", "gross_up_to_date"),
    "update": ("id", "year", "week", "gross_profit", "gross_up_to_date"),
}

FILM_FEED_FIELDS = FILM_FIELDS + DETAIL_FIELDS + RATINGS.pick(*SCORE_COLUMNS)


def find_missing_required_values(
    film_feed_df: DataFrame, revenue_feed_df: DataFrame
) -> DataFrame:
    """Return the feed line and column of each required value that is still null after defaults are applied."""
    required_columns = [field.name for field in FILM_FEED_FIELDS if field.required]
    violation_dfs = [
        find_missing_values(
            with_default_title(film_feed_df), "line_id", required_columns
        ).withColumn("feed", lit("film_feed"))
    ]
    for operation, columns in REQUIRED_BY_OPERATION.items():
        operation_df = revenue_feed_df.filter(col("op") == operation)
        violation_dfs.append(
            find_missing_values(operation_df, "line_id", columns).withColumn(
                "feed", lit("revenue_feed")
            )
        )
    return reduce(DataFrame.union, violation_dfs).select(
        "feed", "line_id", "column_name"
    )


def colliding_report_ids(feed_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return insert lines whose supplied id already exists ('stored') or appears on another line ('repeated')."""
    inserts_df = feed_df.filter("op = 'insert' AND id IS NOT NULL").select(
        "line_id", "id"
    )
    distinct_inserts_df = inserts_df.distinct()
    id_counts_df = distinct_inserts_df.groupBy("id").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    # Semi-join the stored ids to the supplied ids first, so a small feed doesn't shuffle the table.
    existing_ids_df = reports_df.join(id_counts_df, "id", "left_semi").selectExpr(
        "id", "'stored' AS reason"
    )
    conflicts_df = id_counts_df.join(existing_ids_df, "id", "left").filter(
        "reason IS NOT NULL OR line_count > 1"
    )
    violations_df = lookup(
        distinct_inserts_df,
        conflicts_df.fillna({"reason": "repeated"}),
        "id",
        "inner",
        hot=find_hot_keys(inserts_df, "id"),
    )
    return violations_df.select(
        "line_id", "id", "reason", "line_count", "first_line_id"
    )


def shared_natural_keys(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the rows of the given tables that have a duplicate natural key."""
    violation_dfs = [
        find_duplicate_keys(df, table.natural_fields, table.key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, df in table_dfs.items()
        if table.natural_key
    ]
    return reduce(DataFrame.union, violation_dfs)


def missing_parents(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the orphaned foreign key values among the given tables, with a row count for each."""
    violation_dfs = [
        find_orphan_keys(df, field, table_dfs[field.references]).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            col("missing_key").cast("string"),
            "row_count",
        )
        for table, df in table_dfs.items()
        for field in table.fields
        if field.references in table_dfs
    ]
    return reduce(DataFrame.union, violation_dfs)


def summarize_foreign_keys(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the child rows, null rows, orphan rows and missing keys of each foreign key among the given tables."""

    def summarize_foreign_key(table: Table, field: Field) -> DataFrame:
        key_counts_df = table_dfs[table].groupBy(col(field.name).alias("key")).count()
        parent_keys_df = table_dfs[field.references].selectExpr(
            f"{field.references.key} AS key", "true AS known"
        )
        is_orphan = "key IS NOT NULL AND known IS NULL"
        return key_counts_df.join(parent_keys_df, "key", "left").selectExpr(
            f"'{table.name}' AS table_name",
            f"'{field.name}' AS column_name",
            f"'{field.references.name}' AS parent_table",
            "coalesce(sum(count), 0) AS child_rows",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_rows",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS missing_keys",
        )

    summary_dfs = [
        summarize_foreign_key(table, field)
        for table in table_dfs
        for field in table.fields
        if field.references in table_dfs
    ]
    return reduce(DataFrame.union, summary_dfs)


def enum_spellings(
    table_name: str, df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return each raw value of the enum fields in ``fields``, with its row count and canonical value."""
    fields = [field for field in fields if field.values]
    value_counts_df = (
        _unpivot_fields(df, [], fields)
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )
    canonical_exprs = [
        when(
            col("column_name") == field.name,
            match_enum_value(col("raw_value"), field.values),
        )
        for field in fields
    ]
    stored_as = coalesce(*canonical_exprs).alias("stored_as")
    return value_counts_df.select(
        lit(table_name).alias("table_name"),
        "column_name",
        "raw_value",
        stored_as,
        "row_count",
    )


def unstorable_values(film_feed_df: DataFrame) -> DataFrame:
    """Return the catalog feed values that violate their column's type, range or length."""
    fields = [
        field
        for field in FILM_FEED_FIELDS
        if field.type != "string" or field.max_length
    ]
    error_exprs = [
        when(
            col("column_name") == field.name,
            get_validation_error(col("raw_value"), field),
        )
        for field in fields
    ]
    unpivoted_df = _unpivot_fields(film_feed_df, ["line_id"], fields)
    return (
        unpivoted_df.withColumn("reason", coalesce(*error_exprs))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def _unpivot_fields(
    df: DataFrame, id_columns: list[str], fields: Sequence[Field]
) -> DataFrame:
    unpivoted_df = df.unpivot(
        id_columns, [field.name for field in fields], "column_name", "raw_value"
    )
    return unpivoted_df.filter("raw_value IS NOT NULL")
