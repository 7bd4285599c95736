"""Update and delete rows that are referenced by foreign keys.

Each job reads the pre-load snapshot of its tables and writes each table once under the load's name.
After an interruption, a rerun writes only the remaining tables and never remaps a key twice.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from filmlake.operators.changes import update_from
from filmlake.operators.constraints import ConstraintError, find_orphan_keys
from filmlake.operators.joins import find_hot_keys, lookup, semi_join
from filmlake.operators.ordering import with_row_number
from filmlake.schema import Table, get_referencing_columns
from filmlake.session import HASH_JOIN_THRESHOLD_KEY, run_concurrently, tuned
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse


def keys_in_order_of(rows: DataFrame, table: Table, column: str) -> DataFrame:
    """Return an ``(old_key, new_key)`` mapping that reassigns the existing keys in ``column`` order."""
    by_column, by_key = run_concurrently(
        rows.sparkSession,
        lambda: with_row_number(
            rows.selectExpr(column, f"{table.key} AS old_key"), [column, "old_key"]
        ),
        lambda: with_row_number(
            rows.selectExpr(f"{table.key} AS new_key"), ["new_key"]
        ),
    )
    return materialize(
        by_column.join(by_key, "position").select("old_key", "new_key"), "mapping"
    )


def cascade_key_updates(
    warehouse: Warehouse, mappings: Mapping[Table, DataFrame], load: str
) -> None:
    """Remap each parent table's keys simultaneously and cascade the changes to all referencing tables.

    A mapping is rejected unless its old keys exist, appear only once, and the resulting keys are unique.
    After writing, verify that the number of orphan rows has not increased.
    """
    spark = warehouse.spark
    checks = (
        partial(
            _validate_mapping, warehouse.read(parent, load), parent, mappings[parent]
        )
        for parent in mappings
    )
    run_concurrently(spark, *checks)
    _apply_key_mappings(
        warehouse,
        [(parent, parent.key, mapping) for parent, mapping in mappings.items()],
        load,
    )
    foreign_key_updates = [
        (*reference, mappings[parent])
        for parent in mappings
        for reference in get_referencing_columns(parent)
    ]
    _apply_key_mappings(warehouse, foreign_key_updates, load)
    run_concurrently(
        spark,
        *(
            partial(_check_no_new_orphans, warehouse, parent, load)
            for parent in mappings
        ),
    )


def redirect_references(
    warehouse: Warehouse, parent: Table, mapping: DataFrame, load: str
) -> None:
    """Update the foreign keys to ``parent`` using ``mapping``. Unmapped keys are left unchanged."""
    _apply_key_mappings(
        warehouse,
        [(*reference, mapping) for reference in get_referencing_columns(parent)],
        load,
    )


def count_rows_per_key(
    warehouse: Warehouse, mappings: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count rows by table, column and ``new_key`` after ``cascade_key_updates``, including the ``old_key``."""

    def count_for_parent(parent: Table) -> DataFrame:
        key_dfs = (
            warehouse.read(table).selectExpr(f"'{table.name}'", f"'{column}'", column)
            for table, column in [
                (parent, parent.key),
                *get_referencing_columns(parent),
            ]
        )
        keys = (
            reduce(DataFrame.union, key_dfs)
            .toDF("table_name", "column_name", "new_key")
            .dropna()
        )
        return lookup(
            keys.groupBy(keys.columns).count(), mappings[parent], "new_key"
        ).selectExpr(
            *keys.columns, "coalesce(old_key, new_key) AS old_key", "count AS row_count"
        )

    return reduce(DataFrame.union, map(count_for_parent, mappings))


def with_reference_counts(
    warehouse: Warehouse, parent: Table, rows: DataFrame, before: str
) -> DataFrame:
    """Add a ``<child>_rows`` reference count for each child table. ``rows`` must be distinct rows of ``parent``."""
    for child, column in get_referencing_columns(parent):
        count_column = f"{child.name}_rows"
        counts = (
            warehouse.read(child, before)
            .groupBy(col(column).alias(parent.key))
            .agg(count("*").alias(count_column))
        )
        rows = rows.join(counts, parent.key, "left").fillna({count_column: 0})
    return rows


def restrict_delete(
    warehouse: Warehouse,
    parent: Table,
    condition: Column,
    load: str,
    strict: bool = False,
) -> DataFrame:
    """Delete the rows that match ``condition`` and are not referenced by any foreign key.

    Returns each requested key with its reference counts and its ``outcome``, 'deleted' or 'refused'.
    In ``strict`` mode, any referenced row raises ``ConstraintError`` and nothing is deleted.
    """
    rows = warehouse.read(parent, before=load)
    requests = with_reference_counts(
        warehouse, parent, rows.filter(condition).select(parent.key), load
    )
    reference_count = sum(
        (col(name) for name in requests.columns if name != parent.key), lit(0)
    )
    requests = materialize(
        requests.withColumn(
            "outcome", when(reference_count > 0, "refused").otherwise("deleted")
        )
    )
    if strict and (refused := requests.filter("outcome = 'refused'").first()):
        raise ConstraintError(
            f"{parent.name}: {refused[parent.key]} is still referred to"
        )
    warehouse.replace(
        parent,
        rows.join(requests.filter("outcome = 'deleted'"), parent.key, "left_anti"),
        load,
    )
    return requests


def _apply_key_mappings(
    warehouse: Warehouse, updates: list[tuple[Table, str, DataFrame]], load: str
) -> None:
    """Apply all of each table's column mappings in a single write."""

    def rewrite_table(table: Table) -> None:
        rows = snapshot = warehouse.read(table, before=load)
        for _, column, mapping in (update for update in updates if update[0] is table):
            if table.partitioned_by:
                # Partitioned tables are much larger than their parents. Pruning the mapping to the keys
                # in use avoids shuffling the table if the result is small enough to broadcast.
                mapping = _get_applicable_mapping(snapshot, column, mapping)
            rows = _remap_column(
                rows,
                column,
                mapping,
                (
                    ()
                    if (column,) == table.primary_key
                    else find_hot_keys(snapshot, column)
                ),
            )
        warehouse.replace(table, rows, load)

    # Use a shuffled hash join for mappings too large to broadcast, to avoid sorting the tables' rows.
    with tuned(warehouse.spark, HASH_JOIN_THRESHOLD_KEY):
        run_concurrently(
            warehouse.spark,
            *(
                partial(rewrite_table, table)
                for table in {table for table, _, _ in updates}
            ),
        )


def _remap_column(
    rows: DataFrame, column: str, mapping: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    updates = mapping.withColumnRenamed("old_key", column)
    return update_from(rows, updates, [column], {column: "new_key"}, hot_keys).drop(
        "matched"
    )


def _get_applicable_mapping(
    rows: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Return the ``mapping`` entries that change a value in ``column``, materialized so Spark knows their size."""
    changed_keys = mapping.filter("old_key IS DISTINCT FROM new_key")
    return materialize(
        semi_join(changed_keys, rows.selectExpr(f"{column} AS old_key"), "old_key"),
        "moves",
    )


def _validate_mapping(rows: DataFrame, parent: Table, mapping: DataFrame) -> None:
    keys = rows.select(col(parent.key).alias("old_key"))
    violations = {
        "is not stored": lookup(mapping, keys, "old_key", "left_anti"),
        "is mapped twice": mapping.groupBy("old_key").count().filter("count > 1"),
        "would not be a unique key": (
            _remap_column(keys, "old_key", mapping)
            .groupBy("old_key")
            .count()
            .filter("count > 1 OR old_key IS NULL")
        ),
    }
    violation_dfs = (
        df.select("old_key", lit(message).alias("fault"))
        for message, df in violations.items()
    )
    if violation := reduce(DataFrame.union, violation_dfs).first():
        raise ConstraintError(f"{parent.name}: {violation.old_key} {violation.fault}")


def _check_no_new_orphans(warehouse: Warehouse, parent: Table, load: str) -> None:
    orphans_before, orphans_after = run_concurrently(
        warehouse.spark,
        *(
            partial(_count_orphan_rows, warehouse, parent, before)
            for before in (load, None)
        ),
    )
    if orphans_after > orphans_before:
        raise ConstraintError(
            f"{orphans_after - orphans_before} rows lost their row in {parent.name}"
        )


def _count_orphan_rows(warehouse: Warehouse, parent: Table, before: str | None) -> int:
    parent_rows = warehouse.read(parent, before)
    orphan_dfs = [
        find_orphan_keys(
            warehouse.read(child, before), child.field(column), parent_rows
        )
        for child, column in get_referencing_columns(parent)
    ]
    if not orphan_dfs:
        return 0
    return reduce(DataFrame.union, orphan_dfs).agg(F.sum("row_count")).first()[0] or 0
