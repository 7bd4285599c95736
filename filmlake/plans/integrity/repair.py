"""Rebuild tables so that they satisfy their declared unique and foreign key constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, lit

from filmlake.operators.constraints import (
    ConstraintError,
    any_of,
    apply_rejection_rules,
    reject_duplicates,
    init_validation,
)
from filmlake.operators.joins import find_hot_keys, lookup
from filmlake.plans.inserts import quarantine_rejected, with_rejected_record
from filmlake.plans.integrity.checks import missing_parents, shared_natural_keys
from filmlake.schema import DETAILS, QUARANTINE, RATINGS, SCORE_COLUMNS, TABLES, Table
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse


def enforce_constraints(
    warehouse: Warehouse, table_dfs: Mapping[Table, DataFrame], load_id: str
) -> None:
    """Create the given tables in the warehouse, excluding rows that violate a constraint.

    ``table_dfs`` must include every referenced parent table. Rejected rows go to a new quarantine table
    with the first reason that applies: 'orphan' if a foreign key has no parent row, 'parent_refused' if
    a parent row was quarantined, or 'duplicate' if a remaining row has the same natural key and a
    smaller value in the first column. The written tables are verified at the end.
    """
    validated_dfs: dict[Table, DataFrame] = {}

    def validate_and_write(table: Table) -> None:
        df = validated_dfs[table] = materialize(
            with_rejected_record(
                _validate_table(table, table_dfs[table], validated_dfs)
            ),
            table.name,
        )
        quarantine_rejected(warehouse, table, df, load_id)
        warehouse.create(table, df.filter("reason IS NULL"), load_id)
        if table is DETAILS and set(SCORE_COLUMNS) <= set(df.columns):
            warehouse.create(
                RATINGS,
                df.filter("reason IS NULL").dropna("all", subset=list(SCORE_COLUMNS)),
                load_id,
            )

    warehouse.create(QUARANTINE, load=load_id)
    for depth in sorted(set(map(_get_dependency_depth, table_dfs))):
        run_concurrently(
            warehouse.spark,
            *(
                partial(validate_and_write, table)
                for table in table_dfs
                if _get_dependency_depth(table) == depth
            ),
        )
    written_dfs = {table: warehouse.read(table) for table in table_dfs}
    for violation in run_concurrently(
        warehouse.spark,
        missing_parents(written_dfs).first,
        shared_natural_keys(written_dfs).first,
    ):
        if violation:
            raise ConstraintError(f"The written tables still break a rule: {violation}")


def rows_set_aside(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by table, ``row_key`` (the value of the table's first column) and reason."""
    key_json_paths = create_map(
        *(
            lit(item)
            for table in TABLES
            for item in (table.name, f"$.{table.columns[0]}")
        )
    )
    quarantine_df = warehouse.read(QUARANTINE).withColumn(
        "path", key_json_paths[col("target")]
    )
    row_keys_df = quarantine_df.selectExpr(
        "target AS table_name", "get_json_object(record, path) AS row_key", "reason"
    )
    return row_keys_df.groupBy(row_keys_df.columns).agg(count("*").alias("row_count"))


def _validate_table(
    table: Table, df: DataFrame, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    validated_df, flag_names = init_validation(df), []
    for field in table.fields:
        if parent := field.references:
            flag_names.append(f"_{field.name}_kept")
            parent_keys_df = parent_dfs[parent].selectExpr(
                f"{parent.key} AS {field.name}", f"reason IS NULL AS {flag_names[-1]}"
            )
            validated_df = lookup(
                validated_df,
                parent_keys_df,
                field.name,
                hot=find_hot_keys(df, field.name),
            )
            validated_df = validated_df.withColumn(
                flag_names[-1], col(field.name).isNull() | col(flag_names[-1])
            )
    if flag_names:
        parent_valid_flags = list(map(col, flag_names))
        rules = {
            "orphan": any_of(flag.isNull() for flag in parent_valid_flags),
            "parent_refused": any_of(~flag for flag in parent_valid_flags),
        }
        validated_df = apply_rejection_rules(validated_df, rules).drop(*flag_names)
    return (
        reject_duplicates(validated_df, None, table.natural_fields, [table.key])
        if table.natural_key
        else validated_df
    )


def _get_dependency_depth(table: Table) -> int:
    """Return the length of the longest foreign key chain from the table to a table without parents."""
    return max(
        (
            _get_dependency_depth(field.references) + 1
            for field in table.fields
            if field.references
        ),
        default=0,
    )
