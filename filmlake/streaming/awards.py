"""Streaming import of awards CSV deliveries as they arrive."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from filmlake.plans.awards.load import import_awards
from filmlake.plans.inserts import quarantine_rejected
from filmlake.schema import AWARDS, Field, Table
from filmlake.sources import files
from filmlake.sources.awards_csv import (
    parse_csv,
    flag_malformed_records,
    stream_csv,
    write_csv,
)
from filmlake.sources.scratch import materialize, new_scratch_path
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming.runner import start

# Empty marker file that the sender writes to a delivery directory after all its data files.
COMPLETION_MARKER = "COMPLETE"

NOMINATION_DELIVERIES = Table(
    "nomination_deliveries",
    "The delivery that added each streamed nomination",
    (
        Field("nomination_id", "string", "The nomination", required=True),
        Field("delivered_on", "date", "Day of the delivery", required=True),
    ),
)


def start_import(
    warehouse: Warehouse,
    inbox_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Import each ``delivered_on=<day>`` partition of ``inbox_dir``, oldest first, once it has a ``COMPLETE`` file.

    Rows are only paired within a delivery, so each is imported in full even if it spans micro-batches, and an
    incomplete delivery blocks later ones. Malformed records are quarantined and the rest are loaded. If a file
    is added to a completed delivery, the delivery is reimported and only missing rows are inserted.
    """
    spark = warehouse.spark

    def import_deliveries(batch_df: DataFrame, _: str) -> None:
        for delivery_dir in sorted(files.children(spark, inbox_dir)):
            partition_column, _, delivery_date = delivery_dir.rpartition("/")[
                2
            ].partition("=")
            if partition_column != "delivered_on":
                continue
            file_paths = sorted(files.children(spark, delivery_dir))
            if f"{delivery_dir}/{COMPLETION_MARKER}" not in file_paths:
                return
            load = f"delivery-{delivery_date}-{hashlib.sha256(repr(file_paths).encode()).hexdigest()[:16]}"
            if not warehouse.has_written(NOMINATION_DELIVERIES, load):
                records_df = _read_full_delivery(
                    spark,
                    batch_df.filter(col("delivered_on") == delivery_date),
                    delivery_dir,
                )
                quarantine_rejected(warehouse, AWARDS, records_df, load)
                inserted_df = import_awards(
                    warehouse, records_df.filter("reason IS NULL"), load
                )
                warehouse.append(
                    NOMINATION_DELIVERIES,
                    inserted_df.withColumn("delivered_on", lit(delivery_date)),
                    load,
                )

    return start(
        stream_csv(spark, inbox_dir), checkpoint_dir, import_deliveries, interval
    )


def write_delivery(awards_df: DataFrame, inbox_dir: str, delivery_date: str) -> None:
    """Write feed rows to the inbox as one delivery and mark it complete."""
    write_csv(awards_df, f"{inbox_dir}/delivered_on={delivery_date}")
    files.touch(
        awards_df.sparkSession,
        f"{inbox_dir}/delivered_on={delivery_date}/{COMPLETION_MARKER}",
    )


def replay_deliveries(warehouse: Warehouse, awards_df: DataFrame) -> None:
    """Replay an archived feed in delivery order, restarting the stream for each delivery."""
    inbox_dir = new_scratch_path(warehouse.spark, "inbox")
    checkpoint_dir = new_scratch_path(warehouse.spark, "checkpoint")
    for (delivery_date,) in sorted(
        awards_df.select(col("delivered_on").cast("string")).distinct().collect()
    ):
        write_delivery(
            awards_df.filter(col("delivered_on") == delivery_date),
            inbox_dir,
            delivery_date,
        )
        start_import(warehouse, inbox_dir, checkpoint_dir).awaitTermination()


def _read_full_delivery(
    spark: SparkSession, batch_df: DataFrame, delivery_dir: str
) -> DataFrame:
    """Union this micro-batch's records with the delivery's remaining files and flag malformed records."""
    batch_df = materialize(batch_df.drop("delivered_on"), "records", spark)
    batch_files = [
        file_name for (file_name,) in batch_df.select("file_name").distinct().collect()
    ]
    remaining_df = materialize(
        parse_csv(spark, files.escape_glob(delivery_dir)).filter(
            ~col("file_name").isin(batch_files)
        ),
        "records",
    )
    return flag_malformed_records(batch_df.unionByName(remaining_df))
