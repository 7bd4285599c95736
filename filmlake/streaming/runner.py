"""Run streaming queries that load each micro-batch into the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from filmlake.sources.scratch import new_scratch_path, temporary_scratch

# The streams have no watermark, so their state is unbounded. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing writes only each batch's changes. Existing session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    load_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``load_batch`` with each micro-batch and a load name that is stable across replays.

    With a trigger ``interval`` such as '10 minutes', the query keeps running. Without one, it processes
    the available data and stops, which suits scheduled jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is unique per stream and stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch(batch_df.sparkSession):
            load_batch(batch_df, f"stream-{query_id}-{batch_id}")

    for key, value in STATE_STORE_CONF.items():
        if stream_df.sparkSession.conf.get(key, None) is None:
            stream_df.sparkSession.conf.set(key, value)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def replay_feed(
    feed_df: DataFrame,
    start_stream: Callable[[DataFrame, str], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay an archived feed through a stream, split into ``deliveries`` batches by arrival time.

    ``start_stream`` takes the file stream and a checkpoint path. Its query terminates after each batch
    and is restarted from the checkpoint for the next.
    """
    spark = feed_df.sparkSession
    input_path = new_scratch_path(spark, "inbox")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    arrival_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
    min_arrival, max_arrival = (
        seconds or 0
        for seconds in feed_df.agg(
            F.min(arrival_seconds), F.max(arrival_seconds)
        ).first()
    )
    window_seconds = (max_arrival - min_arrival) // deliveries + 1
    for window_start in range(min_arrival, max_arrival + 1, window_seconds):
        feed_df.filter(
            arrival_seconds.between(window_start, window_start + window_seconds - 1)
        ).write.mode("append").parquet(input_path)
        start_stream(
            spark.readStream.schema(feed_df.schema).parquet(input_path), checkpoint_path
        ).awaitTermination()
