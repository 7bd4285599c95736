"""Batch validation of declared constraints.

``validate_fields``, ``apply_rejection_rules`` and the ``reject_*`` functions never drop rows. They set
``reason`` to the first rule each row violates, so a load can write the valid rows and quarantine the rest.
The ``find_*`` functions report violations in existing tables.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from filmlake.functions.parsing import parse_field
from filmlake.functions.text import fold
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.schema import Field
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize


class ConstraintError(ValueError):
    """Raised when an entire change is rejected and nothing is written."""


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items()),
        lit(None).cast("string"),
    )


def init_validation(df: DataFrame) -> DataFrame:
    """Add a null ``reason`` column and a ``fed`` struct that preserves the original input row."""
    return df.selectExpr("*", "struct(*) AS fed", "CAST(NULL AS STRING) AS reason")


def apply_rejection_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set ``reason`` to the first violated rule for each row that is not already rejected."""
    return df.withColumn("reason", coalesce(col("reason"), first_violated_rule(rules)))


def rejection_category(reason: Column) -> Column:
    """Categorize a rejection reason as 'missing', 'orphan', 'duplicate' or, by default, 'invalid'."""
    rule_type = substring_index(reason, " ", 1)
    is_orphan = rule_type.isin("unknown", "orphan", "parent_refused")
    return (
        when(rule_type.isin("missing", "duplicate"), rule_type)
        .when(is_orphan, "orphan")
        .otherwise("invalid")
    )


def validate_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse columns to their declared types and check required fields, length, bounds and allowed values.

    Missing values are reported ahead of any other violation. An unparseable date becomes null without
    rejecting the row.
    """
    dtypes = dict(df.dtypes)
    parsed_columns = {}
    rules = {
        f"missing {field.name}": col(field.name).isNull()
        for field in fields
        if field.required
    }
    for field in fields:
        raw_value = col(field.name)
        if dtypes[field.name] == "string" and (field.type != "string" or field.values):
            parsed_value = parsed_columns[field.name] = parse_field(raw_value, field)
            if field.type != "date":
                rules[f"invalid {field.name}"] = (
                    raw_value.isNotNull() & parsed_value.isNull()
                )
        elif field.bounds:
            rules[f"invalid {field.name}"] = ~raw_value.between(*field.bounds)
        if field.max_length:
            rules[f"overlong {field.name}"] = length(raw_value) > field.max_length
    return apply_rejection_rules(init_validation(df), rules).withColumns(parsed_columns)


def reject_orphans(
    df: DataFrame,
    field: Field,
    parent_df: DataFrame,
    hot: Sequence[int] = (),
    feed: DataFrame | None = None,
) -> DataFrame:
    """Reject rows whose foreign key ``field`` has no match in ``parent_df``. Null foreign keys pass.

    Pass ``feed`` if the foreign keys appear unchanged in a stored feed. Rows are then joined only to the
    keys missing from ``parent_df``, so no task has to hold the full set of parent keys.
    """
    if feed is None:
        keys_df = parent_df.select(field.references.key)
        is_orphan = expr(f"{field.name} IS NOT NULL AND _listed IS NULL")
    else:
        keys_df = materialize(_find_unmatched_keys(feed, field, parent_df), "unknown")
        is_orphan = expr("_listed IS NOT NULL")
    joined_df = lookup(
        df,
        keys_df.toDF(field.name).withColumn("_listed", lit(True)),
        field.name,
        hot=hot,
    )
    return apply_rejection_rules(joined_df, {f"unknown {field.name}": is_orphan}).drop(
        "_listed"
    )


def reject_duplicates(
    df: DataFrame,
    existing_df: DataFrame | None,
    key_fields: Sequence[Field],
    order_by: Sequence[str],
    rejected_claim: bool = False,
    is_primary: bool = False,
    feed: DataFrame | None = None,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Reject as 'duplicate' the rows whose unique key appears in ``existing_df`` or in an earlier row.

    Keys containing a null never conflict. Already rejected rows don't reserve their key unless
    ``rejected_claim`` is set. Identical rows tie in the ordering and are accepted or rejected together.

    Only keys are compared, and intermediate results are materialized so that Spark knows their size.
    This avoids shuffling the table or the batch for a few conflicts. Set ``is_primary`` for a primary
    key, which cannot be skewed in the table. If the keys appear unchanged in a stored ``feed``, passing
    it along with its ``hot`` keys saves a step.
    """
    keyed_df, key_columns = _with_normalized_key(df, key_fields)
    raw_key_columns = [field.name for field in key_fields]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    candidates_df = (
        keyed_df if rejected_claim else keyed_df.filter("reason IS NULL")
    ).dropna(subset=raw_key_columns)
    key_stats_df = candidates_df.groupBy(key_columns).agg(
        F.min(sort_key).alias("_first"), count("*").alias("_claims")
    )
    if feed is None:
        key_stats_df, hot = run_concurrently(
            df.sparkSession,
            lambda: materialize(key_stats_df),
            lambda: find_hot_keys(keyed_df, key_columns),
        )
        incoming_keys_df = key_stats_df.select(key_columns)
    else:
        incoming_keys_df = (
            _with_normalized_key(feed, key_fields)[0].select(key_columns).distinct()
        )
    conflicts_df = key_stats_df.filter("_claims > 1")
    if existing_df is not None:
        existing_keys_df = _with_normalized_key(
            existing_df.dropna(subset=raw_key_columns), key_fields
        )[0].select(key_columns)
        existing_keys_df = lookup(
            existing_keys_df,
            incoming_keys_df,
            key_columns,
            "left_semi",
            hot=() if is_primary else find_hot_keys(existing_keys_df, key_columns),
        )
        conflicts_df = conflicts_df.unionByName(
            existing_keys_df, allowMissingColumns=True
        )
    duplicate_keys_df = conflicts_df.groupBy(key_columns).agg(
        F.min("_first").alias("_first"), expr("bool_or(_claims IS NULL) AS _held")
    )
    is_duplicate = col("_held") | (sort_key > col("_first"))
    joined_df = lookup(
        keyed_df,
        materialize(duplicate_keys_df, "contested"),
        key_columns,
        match_nulls=True,
        hot=hot,
    )
    return apply_rejection_rules(joined_df, {"duplicate": is_duplicate}).drop(
        *key_columns, "_first", "_held"
    )


def find_duplicate_keys(
    df: DataFrame, key_fields: Sequence[Field], row_key: str
) -> DataFrame:
    """Return the rows that violate a unique key, with the first row key and size of each duplicate group."""
    keyed_df, key_columns = _with_normalized_key(df, key_fields)
    keyed_df = keyed_df.dropna(subset=[field.name for field in key_fields]).select(
        *key_columns, col(row_key).alias("row_key")
    )
    groups_df = keyed_df.groupBy(key_columns).agg(
        F.min("row_key").alias("first_key"), count("*").alias("group_size")
    )
    return salted_lookup(
        keyed_df,
        groups_df.filter("group_size > 1"),
        key_columns,
        "inner",
        match_nulls=True,
    ).drop(*key_columns)


def find_orphan_keys(
    child_df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Return each value of the foreign key ``field`` that is missing from ``parent_df``, with its row count."""
    grouped_by_key = child_df.filter(col(field.name).isNotNull()).groupBy(
        col(field.name).alias("missing_key")
    )
    parent_keys_df = parent_df.select(col(field.references.key).alias("missing_key"))
    return grouped_by_key.agg(count("*").alias("row_count")).join(
        parent_keys_df, "missing_key", "left_anti"
    )


def find_missing_values(
    df: DataFrame, row_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return a distinct (``row_key``, ``column_name``) pair for each null value in ``columns``."""
    null_column_names = array(
        *(when(col(column).isNull(), column) for column in columns)
    )
    incomplete_df = df.filter(any_of(col(column).isNull() for column in columns))
    return (
        incomplete_df.select(row_key, explode(null_column_names).alias("column_name"))
        .dropna()
        .distinct()
    )


def _find_unmatched_keys(
    feed: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Find ``field`` values missing from ``parent_df`` by aggregation; a join would broadcast or sort the parent keys."""
    feed_keys_df = feed.select(field.name, lit(False).alias("_known"))
    all_keys_df = feed_keys_df.union(parent_df.select(field.references.key, lit(True)))
    return (
        all_keys_df.groupBy(field.name)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def _with_normalized_key(
    df: DataFrame, key_fields: Sequence[Field]
) -> tuple[DataFrame, list[str]]:
    """Add key columns normalized for comparison, and return the DataFrame with the new column names."""
    normalized_columns = {
        f"_key_{field.name}": fold(field.name) if field.is_name else col(field.name)
        for field in key_fields
    }
    return df.withColumns(normalized_columns), list(normalized_columns)
