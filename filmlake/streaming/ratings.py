"""Streaming job that maintains the latest external scores for each title from the catalog feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmlake.plans.catalog.ratings import latest_scores
from filmlake.schema import RATINGS, SCORE_COLUMNS, Field, Table
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming.runner import start

LATEST_SCORES = Table(
    "latest_scores",
    "Newest outside scores per title, whether or not the catalogue knows it",
    (
        Field("imdb_reference", "string", "External title id", required=True),
        *RATINGS.pick(*SCORE_COLUMNS),
        Field(
            "last_line_id",
            "bigint",
            "Highest feed line with a usable score",
            required=True,
        ),
    ),
    primary_key=("imdb_reference",),
)


def start_latest_scores(
    warehouse: Warehouse, feed: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each title's latest scores. The state store holds one row per title."""
    scores_df = latest_scores(feed)
    return start(
        scores_df,
        checkpoint,
        lambda batch_df, _: warehouse.merge(LATEST_SCORES, batch_df),
        interval,
        "update",
    )
