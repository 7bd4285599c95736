"""Five-stage pipeline that turns raw documents into shuffled training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``, the output of the previous stage.
Every stage except the last returns complete rows of ``docs``, including any extra columns. Empty
input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from filmlake.llm import dedup, jaccard, language, mixing, queries
from filmlake.llm.expressions import all_columns
from filmlake.session import build_session
from filmlake.sources.scratch import materialize, new_scratch_path, temporary_scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or an ambiguous language, leaving ``lang`` unchanged.

    If no document has a ``lang`` label to train on, only documents with no letters are dropped.
    """
    model = queries.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    nested_df = docs.select("text", struct(*all_columns(docs)).alias("document"))
    return (
        language.identify_languages(nested_df, model)
        .filter("NOT ambiguous")
        .select("document.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null text is treated as empty."""
    retained_keys_df = _materialize_decisions(
        spark,
        lambda: dedup.find_exact_duplicates(docs)
        .filter("kept")
        .select("doc_id", "text_sha256"),
    )
    return dedup.select_listed_documents(docs, retained_keys_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Rows with no ID or no words are kept."""
    duplicate_ids_df = _materialize_decisions(
        spark,
        lambda: jaccard.find_near_duplicates(docs)
        .filter("doc_id <> component_id")
        .select("doc_id"),
    )
    return docs.join(duplicate_ids_df, "doc_id", "left_anti").select(*all_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle the documents."""
    return mixing.mix_sources(
        docs, mixing.temperature_weights(queries.MIXING_EXPONENT), numbered=False
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and whether the tokens decode to the original bytes."""
    tokenizer = queries.load_tokenizer(spark)
    decoded_df = tokenizer.decode(tokenizer.encode(docs))
    round_trips = (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
        "round_trips"
    )
    return decoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trips,
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training tokens."
    )
    parser.add_argument("folder", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        run(spark, args.folder).write.parquet(args.output)


def _materialize_decisions(
    spark: SparkSession, compute_decisions: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize an operator's keep/drop decisions and delete its much larger intermediate files."""
    path = new_scratch_path(spark, "decisions")
    with temporary_scratch(spark):
        compute_decisions().write.parquet(path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    main()
