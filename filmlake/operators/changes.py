"""Inserts, updates and deletes as DataFrame transformations. Each returns the resulting table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from filmlake.operators.joins import find_hot_keys, lookup
from filmlake.operators.ordering import top_n_per_group
from filmlake.schema import Table


def conform_to_schema(
    df: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table schema, followed by ``extra_columns``.

    A missing column is filled with its declared default, or null. Explicit nulls are preserved.
    """
    input_columns = set(df.columns)
    select_exprs = []
    for field in table.fields:
        default = "NULL" if field.default is None else repr(field.default)
        select_exprs.append(
            f"CAST({field.name if field.name in input_columns else default} AS {field.type}) AS {field.name}"
        )
    return df.selectExpr(
        *select_exprs,
        *(column for column in extra_columns if column not in table.columns),
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows matching ``condition``. All assignments read the pre-update values."""
    return df.withColumns(
        {
            column: when(condition, value).otherwise(col(column))
            for column, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Update columns from the source row with the same join key, and add a boolean ``matched`` column.

    Keys must be unique in ``source_df``. ``assignments`` maps target columns to source columns.
    If ``target_df`` is expensive to compute, pass the ``hot`` keys of its underlying table.
    """
    updates_df = source_df.select(
        *on, *assignments.values(), lit(True).alias("matched")
    )
    hot = find_hot_keys(target_df, on) if hot is None else hot
    joined_df = lookup(target_df, updates_df, on, hot=hot).withColumn(
        "matched", col("matched").isNotNull()
    )
    updated_df = update_where(
        joined_df,
        col("matched"),
        {column: col(source_column) for column, source_column in assignments.items()},
    )
    return updated_df.drop(*assignments.values())


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    version_column: str,
    deleted: Column,
) -> DataFrame:
    """Apply each key's latest change, replacing rows with an older version or removing them if ``deleted``.

    ``changes_df`` must have at most one row per key and version.
    """
    superseded_condition = " AND ".join(
        [
            *(f"old.{column} <=> new.{column}" for column in key_columns),
            f"old.{version_column} < new.{version_column}",
        ]
    )
    unchanged_df = target_df.alias("old").join(
        changes_df.alias("new"), expr(superseded_condition), "left_anti"
    )
    latest_changes_df = top_n_per_group(
        changes_df, key_columns, [desc(version_column)], 1
    )
    return unchanged_df.union(
        delete_where(latest_changes_df, deleted).select(target_df.columns)
    )
