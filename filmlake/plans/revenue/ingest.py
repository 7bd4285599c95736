"""Ingest new revenue reports from the feed."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from filmlake.functions.dates import monday_week, weekday_name
from filmlake.operators.constraints import (
    reject_duplicates,
    reject_orphans,
    validate_fields,
)
from filmlake.operators.joins import find_hot_keys_for_tables, semi_join
from filmlake.plans.inserts import validate_and_insert
from filmlake.schema import AMOUNT_BOUNDS, FEED_LINEAGE_COLUMNS, FILMS, REVENUE_REPORTS
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

# Output columns for each inserted row.
INSERTED_COLUMNS = [
    "line_id",
    *(
        field.name
        for field in REVENUE_REPORTS.without(
            "weeks_in_theaters", "viewers", *FEED_LINEAGE_COLUMNS
        )
    ),
]

RELAXED_SCREENS_FIELD = replace(REVENUE_REPORTS.field("screens"), bounds=AMOUNT_BOUNDS)

_VALIDATED_FIELDS = REVENUE_REPORTS.pick(
    "film_id", "year", "week", "days_in_theaters", "gross_profit", "gross_up_to_date"
)
_SIZE_LIMITED_FIELDS = REVENUE_REPORTS.pick(
    "country", "city", "date_comment", "screens"
)
_RELAXED_FIELDS = (
    replace(REVENUE_REPORTS.field("country"), max_length=None),
    RELAXED_SCREENS_FIELD,
)


def with_default_period(reports: DataFrame, entered_at: Column) -> DataFrame:
    """Fill a null year or week from ``entered_at`` rather than from the report date."""
    dtypes = dict(reports.dtypes)
    defaults = {"year": year(entered_at), "week": monday_week(entered_at)}
    return reports.withColumns(
        {
            name: coalesce(name, value.cast(dtypes[name]))
            for name, value in defaults.items()
        }
    )


def with_weekday(reports: DataFrame) -> DataFrame:
    """Derive ``day_of_week`` from the date, overwriting any supplied value."""
    return reports.withColumn("day_of_week", weekday_name("date"))


def prepare_insert_lines(feed: DataFrame) -> DataFrame:
    """Return the feed's insert lines with period, weekday, currency and audit timestamps populated."""
    received_at = col("received_at")
    currency = lit(REVENUE_REPORTS.field("currency").default)
    derived_columns = {
        "currency": currency,
        "created_at": received_at,
        "updated_at": received_at,
    }
    insert_lines = with_default_period(feed.filter("op = 'insert'"), received_at)
    return (
        with_weekday(insert_lines).withColumns(derived_columns).select(INSERTED_COLUMNS)
    )


def screen_reports(
    feed: DataFrame,
    reports: DataFrame,
    films: DataFrame,
    keep_ids: bool = True,
    limits: bool = True,
) -> DataFrame:
    """Prepare and validate the insert lines that have not yet been loaded into ``reports``."""
    # Parquet statistics let this filter skip all reports older than the feed's first line.
    recent_line_ids = reports.select("line_id").filter(
        col("line_id") >= feed.agg(F.min("line_id")).scalar()
    )
    loaded_line_ids, (hot_film_ids, hot_report_ids) = run_concurrently(
        feed.sparkSession,
        # Force a sort-merge join: Spark underestimates one column of a compressed file and would broadcast millions of ids.
        lambda: materialize(
            semi_join(recent_line_ids, feed.hint("merge"), "line_id"), "loaded"
        ),
        lambda: find_hot_keys_for_tables((feed, "film_id"), (feed, "id")),
    )
    new_lines = prepare_insert_lines(feed).join(loaded_line_ids, "line_id", "left_anti")
    validated = validate_fields(
        new_lines,
        _VALIDATED_FIELDS + (_SIZE_LIMITED_FIELDS if limits else _RELAXED_FIELDS),
    )
    validated = reject_orphans(
        validated, REVENUE_REPORTS.field("film_id"), films, hot_film_ids, feed=feed
    )
    if not keep_ids:
        return validated.drop("id")
    key_fields = REVENUE_REPORTS.pick("id")
    return reject_duplicates(
        validated,
        reports,
        key_fields,
        ["line_id"],
        is_primary=True,
        feed=feed,
        hot=hot_report_ids,
    )


def ingest_reports(
    warehouse: Warehouse,
    feed: DataFrame,
    load: str,
    keep_ids: bool = True,
    strict: bool = False,
    limits: bool = True,
) -> DataFrame:
    """Append the feed's new reports and return them; invalid lines are quarantined.

    Each report records its feed line, so ingestion is idempotent even under a different load name.
    If ``keep_ids`` is false, supplied ids are ignored. In ``strict`` mode, any invalid line fails the whole
    load. If ``limits`` is false, string length limits and the upper bound on ``screens`` are lifted.
    """
    reports = warehouse.read(REVENUE_REPORTS)
    films = warehouse.read(FILMS)
    validate = partial(screen_reports, feed, reports, films, keep_ids, limits)
    return validate_and_insert(
        warehouse, REVENUE_REPORTS, validate, ["line_id"], load, strict
    )
