"""Insert steps shared by all loads: quarantine invalid rows, assign surrogate keys and append the valid rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from filmlake.functions.text import prefixed_key
from filmlake.operators.constraints import ConstraintError, init_validation
from filmlake.operators.joins import without_match
from filmlake.operators.ordering import with_row_number
from filmlake.schema import QUARANTINE, Table
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse


def get_max_id(warehouse: Warehouse, table: Table) -> int | None:
    """Return the table's maximum ``id``, or None if the table is empty.

    The maximum is usually in the latest append. Using that append's maximum as a lower bound lets the
    scan skip older files.
    """
    stored_df = warehouse.read(table)
    last_append_df = warehouse.last_appended(table)
    if last_append_df is not None:
        max_id = _max_id(
            stored_df.filter(col("id") >= last_append_df.agg(F.max("id")).scalar())
        )
        if max_id is not None:
            return max_id
    return _max_id(stored_df)


def assign_keys(
    warehouse: Warehouse, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys to the valid rows (null ``reason``), ordered by ``order_by``.

    For tables with prefixed keys, ids continue from the maximum stored id and overwrite any supplied
    ids. For other tables, supplied ids are preserved and missing ids continue from the maximum stored
    or supplied id.
    """
    preserve_ids = table.key_prefix is None and "id" in df.columns
    if not preserve_ids:
        df = df.withColumn("id", lit(None).cast("bigint"))
    needs_id = expr("reason IS NULL AND id IS NULL")
    numbered_df, max_stored_id = run_concurrently(
        warehouse.spark,
        lambda: with_row_number(df, [~needs_id, *order_by]),
        lambda: get_max_id(warehouse, table),
    )
    max_supplied_id = (
        _max_id(numbered_df.filter("reason IS NULL")) if preserve_ids else None
    )
    id_offset = max(
        (max_id for max_id in (max_stored_id, max_supplied_id) if max_id is not None),
        default=0,
    )
    keyed_df = numbered_df.withColumn(
        "id", when(needs_id, col("position") + id_offset).otherwise(col("id"))
    )
    if table.key_prefix:
        keyed_df = keyed_df.withColumn(
            table.key, prefixed_key(table.key_prefix, col("id"))
        )
    return keyed_df.drop("position")


def insert_new(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    load_id: str,
) -> DataFrame:
    """Assign keys to rows that need no validation and append them. Returns them as ``validate_and_insert`` does."""
    if (inserted_df := warehouse.written(table, load_id)) is not None:
        return inserted_df
    keyed_df = assign_keys(warehouse, table, init_validation(df).drop("fed"), order_by)
    return warehouse.append(table, keyed_df, load_id, keep=order_by)


def validate_and_insert(
    warehouse: Warehouse,
    table: Table,
    validate_batch: Callable[[], DataFrame],
    order_by: Sequence[str],
    load_id: str,
    strict: bool = False,
) -> DataFrame:
    """Validate a batch, append the valid rows and quarantine the rejected rows.

    Returns the inserted rows, including their ``order_by`` columns. Idempotent per load: if this load
    has already written the table, validation is skipped and the previously inserted rows are returned.
    In ``strict`` mode, any invalid row fails the whole batch.
    """
    if (inserted_df := warehouse.written(table, load_id)) is not None:
        return inserted_df
    selected_columns = {*table.columns, *order_by, "reason", "record"}
    df = with_rejected_record(validate_batch())
    df = df.select([column for column in df.columns if column in selected_columns])
    if "line_id" in order_by:
        # A redelivered feed line is an exact duplicate. Deduplicating this late keeps validation shuffle-free.
        df = df.distinct()
    df = (
        assign_keys(warehouse, table, df, order_by)
        if "id" in table.columns
        else materialize(df)
    )
    # Write the quarantine first: once the table is written, a restart skips this step.
    quarantine_rejected(warehouse, table, df, load_id, strict)
    return warehouse.append(table, df.filter("reason IS NULL"), load_id, keep=order_by)


def with_rejected_record(validated_df: DataFrame) -> DataFrame:
    """Replace ``fed`` with ``record``: the raw input row as JSON for rejected rows, null otherwise."""
    return validated_df.withColumn(
        "record", expr("if(reason IS NULL, NULL, to_json(fed))")
    ).drop("fed")


def raise_if_rejected(target_table: Table, df: DataFrame) -> None:
    """Raise ``ConstraintError`` if any row has a rejection ``reason``."""
    if (
        rejected_row := df.filter("reason IS NOT NULL")
        .select("reason", "record")
        .first()
    ):
        raise ConstraintError(
            f"{target_table.name}: {rejected_row.reason} in {rejected_row.record}"
        )


def quarantine_rejected(
    warehouse: Warehouse,
    target_table: Table,
    df: DataFrame,
    load_id: str,
    strict: bool = False,
) -> None:
    """Quarantine rows that have a rejection ``reason``, with their ``record``. Redelivered lines are stored once."""
    if strict:
        raise_if_rejected(target_table, df)
        return
    rejected_df = df.filter("reason IS NOT NULL").withColumn(
        "target", lit(target_table.name)
    )
    if "line_id" in rejected_df.columns and warehouse.current_writes(QUARANTINE):
        # Parquet statistics let this filter skip all quarantined rows from before the batch's first line.
        is_recent = col("line_id") >= rejected_df.agg(F.min("line_id")).scalar()
        quarantined_df = warehouse.read(QUARANTINE).filter(
            (col("target") == target_table.name) & is_recent
        )
        rejected_df = without_match(rejected_df, quarantined_df, ["line_id", "record"])
    warehouse.append(QUARANTINE, rejected_df, f"{load_id}-{target_table.name}")


def _max_id(df: DataFrame) -> int | None:
    return df.agg(F.max("id")).first()[0]
