"""Command-line interface that runs one corpus operator on an input folder and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm import chat, queries
from filmlake.session import build_session
from filmlake.sources.scratch import temporary_scratch


def _load_formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return chat.format_conversations(queries.read_table(spark, folder, "conversations"))


JOBS = {
    "quality": queries.document_quality,
    "chat": _load_formatted_conversations,
    "near-duplicates": queries.near_duplicate_classes,
    "urls": queries.url_verdicts,
    "tokens": queries.token_digests,
    "personal-data": queries.personal_data,
    "mix": queries.mixed_documents,
    "languages": queries.predicted_languages,
    "exact-duplicates": queries.exact_duplicate_groups,
    "articles": queries.page_texts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="filmlake.llm", description="Prepare training data on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "folder",
        help="folder with documents.parquet, pages.parquet or conversations.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        JOBS[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
