"""Exact deduplication using an extendible hash index."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from filmlake.llm.expressions import all_columns
from filmlake.llm.hash_index import BUCKET_BYTES, HashIndex, write_index
from filmlake.operators.joins import lookup, salted_lookup
from filmlake.sources.scratch import materialize, new_scratch_path


def find_exact_duplicates(
    documents: DataFrame,
    location: str | None = None,
    base: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared byte for byte, and null is treated as the empty string. Exactly one row per
    duplicate group is kept: the one with the largest ``doc_id``, or one of them if that id is repeated.
    A row with a null id is kept only if its group has no non-null id.

    The index is written to the new directory ``location``, which defaults to a scratch path. Pass an
    existing index as ``base`` to include previously indexed rows in the groups. ``key`` is the 64-bit hash
    function used for bucketing; a weak one lengthens the collision chains but does not affect the result.
    """
    text = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        col("doc_id").cast("long"),
        key(text).cast("long").alias("key"),
        text.alias("text"),
    )
    digest = sha2("text", 256).alias("text_sha256")
    probes = materialize(
        texts.select("doc_id", "key", digest, length("text").alias("n_bytes")), "probes"
    )
    location = location or new_scratch_path(documents.sparkSession, "hash-index")
    index_entries = write_index(texts, probes, location, base, bucket_bytes).pages()

    # Entries without hash collisions can be joined on the key alone. Only collisions need the full text.
    non_colliding = index_entries.filter("chain_length = 1").select(
        "key", "keep_id", "group_size"
    )
    colliding = materialize(
        index_entries.filter("chain_length > 1").select(
            "key", "text", "keep_id", "group_size"
        ),
        "chains",
    )
    key_matches = salted_lookup(probes, non_colliding, "key", "inner").select(
        "doc_id", "keep_id", "group_size", "text_sha256"
    )
    text_matches = lookup(texts, colliding, ["key", "text"], "inner").select(
        "doc_id", "keep_id", "group_size", digest
    )

    row_counts = key_matches.union(text_matches).groupBy(key_matches.columns).count()
    numbered = row_counts.withColumn("repeat", explode(sequence(lit(1), "count")))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return numbered.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def select_listed_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` per ``doc_id`` and ``text_sha256`` in ``keys_df``, in a single shuffle.

    If several rows share both values, the one with the lowest hash over all columns is kept.
    """

    def build_join_key(digest: Column) -> Column:
        return concat_ws(":", col("doc_id").cast("long").cast("string"), digest).alias(
            "identity"
        )

    text_digest = sha2(coalesce("text", lit("")), 256)
    packed = documents.select(
        build_join_key(text_digest), struct(*all_columns(documents)).alias("document")
    )
    # Spark also applies this window group limit before the shuffle, so heavily duplicated rows are safe.
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("document").cast("string")))
    )
    deduplicated = packed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(
        keys_df.select(build_join_key(col("text_sha256"))), "identity", "left_semi"
    ).select("document.*")
