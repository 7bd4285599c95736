"""Validate corrections from the feed and merge them into stored revenue reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, min_by, shiftright, struct

from filmlake.operators.constraints import apply_rejection_rules, validate_fields
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup, semi_join
from filmlake.operators.ordering import top_n_per_group
from filmlake.operators.pruning import build_key_range_filter
from filmlake.plans.inserts import quarantine_rejected, with_rejected_record
from filmlake.plans.revenue.ingest import RELAXED_SCREENS_FIELD, with_weekday
from filmlake.schema import REVENUE_REPORTS
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

# Columns that a correction overwrites. The weekday is derived from the date.
CORRECTABLE_COLUMNS = [
    "year",
    "week",
    "date",
    "day_of_week",
    "gross_profit",
    "screens",
    "gross_up_to_date",
]

_VALIDATED_FIELDS = (
    RELAXED_SCREENS_FIELD,
    *REVENUE_REPORTS.pick("id", "year", "week", "gross_profit", "gross_up_to_date"),
)
# IDs are assigned in insertion order, so those differing only in this many low bits are stored close together.
_NEARBY_ID_BITS = 16


def validate_corrections(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Validate the feed's update records and join each to the ``stored`` report it corrects."""
    updates = feed.filter("op = 'update'")
    corrections = validate_fields(updates.distinct(), _VALIDATED_FIELDS)
    id_range_filter, hot_id_keys = run_concurrently(
        feed.sparkSession,
        lambda: build_key_range_filter(
            updates, "id", shiftright("id", _NEARBY_ID_BITS)
        ),
        lambda: find_hot_keys(updates, "id"),
    )
    # Filter to the referenced IDs first, so a small feed skips most files and avoids shuffling the table.
    stored_reports = semi_join(
        reports.filter(id_range_filter), updates, "id"
    ).selectExpr("id", "struct(*) AS stored")
    joined = lookup(corrections, stored_reports, "id", hot=hot_id_keys)
    validated = with_rejected_record(
        with_weekday(
            apply_rejection_rules(joined, {"unknown id": col("stored").isNull()})
        )
    )
    return validated.select(
        "line_id",
        "received_at",
        "id",
        struct(*CORRECTABLE_COLUMNS).alias("values"),
        "stored",
        "reason",
        "record",
    )


def corrected_reports(validated: DataFrame) -> DataFrame:
    """Apply the accepted corrections in ``line_id`` order and return the affected reports.

    A correction is skipped if it or a later one has already been applied to the report. ``updated_at``
    comes from the last correction that changed a value, i.e. the first in the trailing sequence of
    identical corrections. That sequence is found by aggregation, which scales to any number of
    corrections per report.
    """
    pending = validated.filter(
        "reason IS NULL AND (line_id <= stored.correction_line_id) IS NOT TRUE"
    )
    versions = pending.groupBy("id", "stored", "values").agg(
        F.max("line_id").alias("last_line")
    )
    latest_versions = (
        top_n_per_group(versions, ["id"], [desc("last_line")], 2)
        .groupBy("id", "stored")
        .agg(
            max_by("values", "last_line").alias("values"),
            F.max("last_line").alias("last_line"),
            expr("max(if(place = 2, last_line, NULL))").alias("last_other_line"),
        )
    )
    final_state = (
        salted_lookup(
            pending.select("id", "line_id", "received_at"),
            latest_versions,
            "id",
            "inner",
        )
        .filter("last_other_line IS NULL OR line_id > last_other_line")
        .groupBy(latest_versions.columns)
        .agg(min_by("received_at", "line_id").alias("changed_at"))
    )
    update_exprs = {
        **{column: f"values.{column}" for column in CORRECTABLE_COLUMNS},
        "updated_at": "if(last_other_line IS NULL AND values <=> before, stored.updated_at, changed_at)",
        "correction_line_id": "last_line",
    }
    return final_state.withColumn(
        "before", struct(*(f"stored.{column}" for column in CORRECTABLE_COLUMNS))
    ).selectExpr(
        *(
            f"{update_exprs.get(column, 'stored.' + column)} AS {column}"
            for column in REVENUE_REPORTS.columns
        )
    )


def correct_reports(
    warehouse: Warehouse, feed: DataFrame, load: str, strict: bool = False
) -> DataFrame:
    """Merge the feed's corrections into the revenue table and return the corrected reports."""
    if (corrected := warehouse.written(REVENUE_REPORTS, load)) is not None:
        return corrected
    validated = materialize(
        validate_corrections(feed, warehouse.read(REVENUE_REPORTS)), "corrections"
    )
    quarantine_rejected(warehouse, REVENUE_REPORTS, validated, load, strict)
    return warehouse.merge(REVENUE_REPORTS, corrected_reports(validated), load)
