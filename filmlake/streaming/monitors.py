"""Streaming monitors for the revenue feed: daily arrival counts and alerts on decreasing running totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from filmlake.operators.joins import find_hot_keys, salted_lookup, semi_join
from filmlake.operators.pruning import build_key_range_filter
from filmlake.plans.revenue.gross import RUN_KEY, with_uppercase_country
from filmlake.plans.revenue.quality import LATE_AFTER_DAYS
from filmlake.schema import REVENUE_REPORTS, Field, Table
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming.runner import start

DAILY_ARRIVALS = Table(
    "daily_arrivals",
    "Lines of the revenue feed per day of arrival and market",
    (
        Field("received_on", "date", "Day of arrival", required=True),
        Field("country", "string", "The market"),
        Field("line_count", "bigint", "All lines"),
        Field("insert_count", "bigint", "New reports"),
        Field("update_count", "bigint", "Corrections"),
        Field("late_count", "bigint", "New reports that came late"),
        Field("inserted_gross", "bigint", "Takings of the new reports"),
    ),
    primary_key=("received_on", "country"),
)

_RUNNING_TOTAL_FIELDS = REVENUE_REPORTS.pick(
    "line_id", *RUN_KEY, "date", "gross_up_to_date"
)
_RUN_TABLE_OPTIONS = {"primary_key": ("line_id",), "clustered_by": tuple(RUN_KEY)}
SEEN_TOTALS = Table(
    "seen_totals",
    "Every dated running total that was fed",
    _RUNNING_TOTAL_FIELDS,
    **_RUN_TABLE_OPTIONS,
)
TOTAL_ALERTS = Table(
    "total_alerts",
    "Fed totals below that of an earlier date",
    _RUNNING_TOTAL_FIELDS,
    **_RUN_TABLE_OPTIONS,
)


def daily_arrivals(feed: DataFrame) -> DataFrame:
    """Compute the ``DAILY_ARRIVALS`` aggregates from a batch or streaming DataFrame."""
    deduplicated_df = (
        with_uppercase_country(feed)
        .withColumn("received_on", to_date("received_at"))
        .dropDuplicates(["line_id"])
    )
    return deduplicated_df.groupBy("received_on", "country").agg(
        count("*").alias("line_count"),
        expr("count_if(op = 'insert') AS insert_count"),
        expr("count_if(op = 'update') AS update_count"),
        expr(
            f"count_if(op = 'insert' AND datediff(received_on, date) > {LATE_AFTER_DAYS}) AS late_count"
        ),
        expr("coalesce(sum(if(op = 'insert', gross_profit, 0)), 0) AS inserted_gross"),
    )


def start_daily_arrivals(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ``DAILY_ARRIVALS``. Batches carry cumulative counts, so the merge is idempotent."""
    counts_df = daily_arrivals(feed)
    return start(
        counts_df,
        checkpoint,
        lambda batch, _: warehouse.merge(DAILY_ARRIVALS, batch),
        interval,
        "update",
    )


def find_decreasing_totals(totals_df: DataFrame) -> DataFrame:
    """Return the rows whose running total is lower than on an earlier date of the same theatrical run.

    Each row is compared with the maximum over all prior dates, never with rows from the same date.
    """
    prior_days_window = (
        Window.partitionBy(RUN_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max_df = totals_df.groupBy(*RUN_KEY, "date").agg(
        F.max("gross_up_to_date").alias("peak")
    )
    prior_max_df = daily_max_df.withColumn(
        "peak", F.max("peak").over(prior_days_window)
    )
    return (
        salted_lookup(totals_df, prior_max_df, [*RUN_KEY, "date"], "inner")
        .filter("gross_up_to_date < peak")
        .drop("peak")
    )


def raise_alerts(warehouse: Warehouse, batch: DataFrame, load: str) -> DataFrame:
    """Record a micro-batch's running totals and append an alert for each newly detected decrease.

    Alerts can apply to previously seen rows, since a late report can reveal that later totals are too low.
    Both tables are read once, pruned to the batch's ``film_id`` ranges.
    """
    inserts_df = with_uppercase_country(batch.filter("op = 'insert'"))
    batch_totals_df = materialize(
        inserts_df.select(SEEN_TOTALS.columns).dropna().distinct(),
        "lines",
        warehouse.spark,
    )
    film_range_filter = build_key_range_filter(batch_totals_df, "film_id")
    hot_keys = find_hot_keys(batch_totals_df, RUN_KEY)

    def read_affected_runs(table: Table) -> DataFrame:
        return semi_join(
            warehouse.read(table, before=load).filter(film_range_filter),
            batch_totals_df,
            RUN_KEY,
            hot_keys,
        )

    existing_df = materialize(read_affected_runs(SEEN_TOTALS), "totals")
    inserted_df = warehouse.append(
        SEEN_TOTALS, batch_totals_df.join(existing_df, "line_id", "left_anti"), load
    )
    alerts_df = find_decreasing_totals(existing_df.union(inserted_df))
    return warehouse.append(
        TOTAL_ALERTS,
        alerts_df.join(read_affected_runs(TOTAL_ALERTS), "line_id", "left_anti"),
        load,
    )


def start_alerts(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``TOTAL_ALERTS``. State is kept in a table, since one run may hold most of the rows."""
    return start(
        feed,
        checkpoint,
        lambda batch, load: raise_alerts(warehouse, batch, load),
        interval,
    )
