"""Maintain monthly gross as an incrementally refreshed, materialized table.

A month depends only on its own series (film, market and reporting year). A refresh therefore
recomputes the series affected by new or corrected reports and writes only the changed rows.
The table is sorted by film, so data skipping limits the scan to little more than those series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmlake.operators.joins import lookup, salted_lookup, semi_join
from filmlake.operators.pruning import build_key_range_filter
from filmlake.plans.revenue.gross import (
    GROSS_INPUT_COLUMNS,
    MONTH_KEY,
    SERIES_KEY,
    with_uppercase_country,
    monthly_totals,
    with_monthly_gross,
)
from filmlake.schema import REVENUE_REPORTS, Field, Table
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse, sort_by_clustering_columns

MONTHLY_TABLE = Table(
    "stored_monthly_gross",
    "Gross per film, market and month",
    (
        *REVENUE_REPORTS.pick(*SERIES_KEY),
        Field("month", "int", "Month of the filed week; null for an impossible week"),
        Field("period_gross", "bigint", "Sum of the reported takings", required=True),
        Field("running_total", "bigint", "Highest running total", required=True),
        Field("monthly_gross", "bigint", "Gross of the month"),
    ),
    primary_key=tuple(MONTH_KEY),
)

_AMOUNTS_STRUCT = "struct(period_gross, running_total, monthly_gross)"


def rebuild_monthly_table(
    warehouse: Warehouse, reports: DataFrame, load: str | None = None
) -> DataFrame:
    """Recompute the table from all reports and overwrite it."""
    monthly_gross = sort_by_clustering_columns(
        with_monthly_gross(monthly_totals(reports)), MONTHLY_TABLE
    )
    return warehouse.replace(MONTHLY_TABLE, monthly_gross, load)


def get_affected_series(warehouse: Warehouse, *loads: str) -> DataFrame:
    """Return the series keys of the reports written by ``loads``, including their pre-correction keys."""
    affected = warehouse.read(REVENUE_REPORTS).select(SERIES_KEY).limit(0)
    for load in loads:
        written = warehouse.written(REVENUE_REPORTS, load)
        if written is None:
            raise ValueError(
                f"The load {load!r} has not written {REVENUE_REPORTS.name}"
            )
        corrected = written.filter("correction_line_id IS NOT NULL")
        previous_versions = warehouse.read(REVENUE_REPORTS, before=load).join(
            corrected, "id", "left_semi"
        )
        affected = affected.union(written.select(SERIES_KEY)).union(
            previous_versions.select(SERIES_KEY)
        )
    return with_uppercase_country(affected).distinct()


def refresh_monthly_table(
    warehouse: Warehouse, series_keys: DataFrame, load: str | None = None
) -> DataFrame:
    """Recompute the given series and return the months whose gross changed. ``series_keys`` must be distinct."""
    series_keys = materialize(series_keys, "series")
    range_filter = build_key_range_filter(
        series_keys, "film_id"
    ) & build_key_range_filter(series_keys, "year")
    candidates = with_uppercase_country(
        warehouse.read(REVENUE_REPORTS).filter(range_filter)
    ).select(GROSS_INPUT_COLUMNS)
    reports = salted_lookup(candidates, series_keys, SERIES_KEY, "left_semi")
    existing = lookup(
        warehouse.read(MONTHLY_TABLE, before=load).filter(range_filter),
        series_keys,
        SERIES_KEY,
        "left_semi",
    )
    changes = materialize(
        _changes(existing, with_monthly_gross(monthly_totals(reports))), "months"
    )
    _merge_changes(warehouse, changes, load)
    return changes.selectExpr(
        *MONTH_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS outcome",
        "old.monthly_gross AS gross_before",
        "new.monthly_gross AS gross_after",
    ).filter("outcome <> 'changed' OR gross_before IS DISTINCT FROM gross_after")


def add_reports(warehouse: Warehouse, reports: DataFrame, load: str) -> None:
    """Merge new reports into the stored sums and maxima, without rereading earlier reports."""
    new_totals = monthly_totals(reports)
    existing = semi_join(
        warehouse.read(MONTHLY_TABLE).filter(
            build_key_range_filter(reports, "film_id")
        ),
        new_totals,
        SERIES_KEY,
    )
    totals = (
        existing.drop("monthly_gross")
        .unionByName(new_totals)
        .groupBy(MONTH_KEY)
        .agg(
            F.sum("period_gross").alias("period_gross"),
            F.max("running_total").alias("running_total"),
        )
    )
    warehouse.merge(MONTHLY_TABLE, with_monthly_gross(totals), load)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months whose ``old`` and ``new`` amounts differ; a missing side is null."""
    old = before.selectExpr(*MONTH_KEY, f"{_AMOUNTS_STRUCT} AS old")
    new = after.selectExpr(*MONTH_KEY, f"{_AMOUNTS_STRUCT} AS new")
    by_month = old.unionByName(new, allowMissingColumns=True).groupBy(MONTH_KEY)
    return by_month.agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(
        "old IS DISTINCT FROM new"
    )


def _merge_changes(warehouse: Warehouse, changes: DataFrame, load: str | None) -> None:
    updates = changes.selectExpr(*MONTH_KEY, "new.*", "new IS NULL AS removed")
    warehouse.merge(MONTHLY_TABLE, updates, load, deleted=col("removed"))
