"""Streaming jobs that incrementally update the revenue tables from the revenue feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmlake.plans.revenue import monthly_table
from filmlake.plans.revenue.corrections import correct_reports
from filmlake.plans.revenue.gross import GROSS_INPUT_COLUMNS
from filmlake.plans.revenue.ingest import ingest_reports
from filmlake.schema import REVENUE_REPORTS
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming.runner import start


def start_ingest(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends new reports with generated IDs and without enforcing string length limits.

    Feed lines are deduplicated against the target table, so the stream itself is stateless.
    """
    return start(
        feed,
        checkpoint,
        partial(ingest_reports, warehouse, keep_ids=False, limits=False),
        interval,
    )


def start_corrections(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges corrections. The highest ``line_id`` takes precedence regardless of arrival order."""
    return start(
        feed,
        checkpoint,
        lambda batch_df, load: correct_reports(warehouse, batch_df, load),
        interval,
    )


def start_feed(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a single stream for both corrections and new reports, since the table allows only one writer at a time."""

    def process_batch(batch_df: DataFrame, load: str) -> None:
        correct_reports(warehouse, batch_df, f"correct-{load}")
        ingest_reports(
            warehouse, batch_df, f"ingest-{load}", keep_ids=False, limits=False
        )

    return start(feed, checkpoint, process_batch, interval)


def start_monthly_gross(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that adds each insert to the monthly table exactly once, however late it arrives.

    Inserts with a null required column are skipped. The first run backfills the table from the existing reports.
    """
    if not warehouse.current_writes(monthly_table.MONTHLY_TABLE):
        monthly_table.rebuild_monthly_table(warehouse, warehouse.read(REVENUE_REPORTS))
    inserts_df = (
        feed.filter("op = 'insert'")
        .select("line_id", *GROSS_INPUT_COLUMNS)
        .dropna()
        .dropDuplicates(["line_id"])
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        # Materialize the batch so its state update runs exactly once, even when the load is replayed.
        monthly_table.add_reports(
            warehouse, materialize(batch_df, "batch", warehouse.spark), load
        )

    return start(inserts_df, checkpoint, process_batch, interval)
