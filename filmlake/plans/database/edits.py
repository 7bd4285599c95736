"""Insert, update and delete rows in any table while enforcing its declared constraints.

Feeds have dedicated loads. Use these functions for other changes, such as seed data, fixes and deletions.
Changes are all-or-nothing by default: a single invalid row raises ``ConstraintError``.
"""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from filmlake import schema
from filmlake.functions.dates import timestamp_literal
from filmlake.operators.changes import delete_where
from filmlake.operators.constraints import (
    reject_duplicates,
    reject_orphans,
    validate_fields,
)
from filmlake.operators.joins import find_hot_keys
from filmlake.operators.ordering import with_surrogate_key
from filmlake.plans.awards.categories import fill_missing_category
from filmlake.plans.catalog.keys import restrict_delete
from filmlake.plans.catalog.load import with_default_title
from filmlake.plans.inserts import (
    validate_and_insert,
    raise_if_rejected,
    with_rejected_record,
)
from filmlake.plans.revenue.ingest import with_default_period, with_weekday
from filmlake.schema import Field, Table
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse, generate_load_name

_ROW_NUMBER_COLUMN = "row_no"


def insert_rows(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    now: datetime.datetime | None = None,
    load: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Insert rows in input order and return them as stored.

    Columns are matched by name, or mapped by position to ``columns`` if given. Strings are parsed
    into the declared types, omitted columns take their defaults, and keys and derived columns are
    generated. If ``strict`` is false, invalid rows are quarantined and the rest are inserted.
    """
    rows = rows.toDF(*columns) if columns else rows
    numbered = with_surrogate_key(rows, _ROW_NUMBER_COLUMN)
    return insert_lines(
        warehouse, table, numbered, _ROW_NUMBER_COLUMN, now, load, strict
    ).drop(_ROW_NUMBER_COLUMN)


def insert_lines(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    order_by: str = "line_id",
    now: datetime.datetime | None = None,
    load: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Like ``insert_rows``, but for rows with an ordering column. Rows are deduplicated by ``line_id``."""
    _check_allowed_columns(table, lines.columns, [*table.columns, order_by])
    default_columns = {
        field.name: lit(field.default).cast(field.type)
        for field in table.without(*lines.columns)
    }
    with_defaults = _fill_defaults(
        lines.withColumns(default_columns), table, timestamp_literal(now)
    )
    if table.key_prefix:
        fields = table.without("id", table.key)
        unique_keys = [table.natural_key]
    else:
        fields = tuple(
            field.optional() if field.name == "id" else field for field in table.fields
        )
        unique_keys = [table.primary_key, table.natural_key]
    validate = partial(
        _validate_constraints,
        warehouse,
        table,
        with_defaults,
        fields,
        unique_keys,
        warehouse.read(table),
        order_by,
    )
    return validate_and_insert(
        warehouse, table, validate, [order_by], load or generate_load_name(), strict
    )


def update_rows(
    warehouse: Warehouse,
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    now: datetime.datetime | None = None,
    load: str | None = None,
) -> DataFrame:
    """Apply ``assignments`` to the rows matching ``condition`` and return the changed rows.

    All assignments are evaluated against the old values. For changed revenue reports, the weekday is
    recomputed and ``updated_at`` is set to ``now``. Keys can only be changed with ``cascade_key_updates``.
    """
    _check_allowed_columns(
        table,
        assignments,
        [field.name for field in table.without("id", *table.primary_key)],
    )
    existing = warehouse.read(table, before=load)
    unmatched = delete_where(existing, condition)
    matched = (
        existing.filter(condition)
        .withColumn("old", struct(*table.columns))
        .withColumns(dict(assignments))
    )
    unique_keys = (
        [table.natural_key] if set(table.natural_key) & set(assignments) else []
    )
    validated = _validate_constraints(
        warehouse,
        table,
        with_surrogate_key(matched, _ROW_NUMBER_COLUMN),
        table.pick(*assignments),
        unique_keys,
        unmatched,
    )
    staged = materialize(with_rejected_record(validated), "updated")
    raise_if_rejected(table, staged)
    changed = staged.filter(~col("old").eqNullSafe(struct(*table.columns))).select(
        table.columns
    )
    if not table.primary_key:
        warehouse.replace(table, unmatched.union(staged.select(table.columns)), load)
        return changed
    if "updated_at" in table.columns and "updated_at" not in assignments:
        changed = changed.withColumn("updated_at", timestamp_literal(now))
    return warehouse.merge(table, changed, load)


def delete_rows(
    warehouse: Warehouse,
    table: Table,
    condition: Column,
    load: str | None = None,
    strict: bool = True,
) -> None:
    """Delete the rows for which ``condition`` is true. Without ``strict``, those still referred to stay."""
    if schema.get_referencing_columns(table):
        restrict_delete(
            warehouse, table, condition, load or generate_load_name(), strict
        )
    else:
        warehouse.replace(table, delete_where(warehouse.read(table), condition), load)


def _fill_defaults(rows: DataFrame, table: Table, now: Column) -> DataFrame:
    """Fill missing values with table-specific defaults."""
    if table is schema.FILMS:
        return with_default_title(rows)
    if table is schema.AWARD_CATEGORIES:
        return fill_missing_category(rows)
    if table is schema.REVENUE_REPORTS:
        timestamps = {
            column: coalesce(col(column).cast("timestamp_ntz"), now)
            for column in ("created_at", "updated_at")
        }
        return with_default_period(rows, now).withColumns(timestamps)
    return rows


def _validate_constraints(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    fields: Sequence[Field],
    unique_keys: Sequence[tuple[str, ...]],
    others: DataFrame,
    order_by: str = _ROW_NUMBER_COLUMN,
) -> DataFrame:
    """Validate ``fields``, their foreign keys, and key uniqueness within ``rows`` and against ``others``."""
    validated = validate_fields(rows, fields)
    for field in fields:
        if field.references:
            validated = reject_orphans(
                validated,
                field,
                warehouse.read(field.references),
                find_hot_keys(rows, field.name),
            )
    for key in filter(None, unique_keys):
        is_primary = key == table.primary_key
        validated = reject_duplicates(
            validated, others, table.pick(*key), [order_by], is_primary=is_primary
        )
    return with_weekday(validated) if table is schema.REVENUE_REPORTS else validated


def _check_allowed_columns(
    table: Table, columns: Sequence[str] | Mapping[str, Column], allowed: Sequence[str]
) -> None:
    if disallowed := sorted(set(columns) - set(allowed)):
        raise ValueError(f"Cannot set {', '.join(disallowed)} in {table.name}")
