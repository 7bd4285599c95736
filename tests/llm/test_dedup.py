"""Tests for exact deduplication and its hash index."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from filmlake.expected import expected_sql
from filmlake.llm import queries
from filmlake.llm.dedup import find_exact_duplicates, select_listed_documents
from filmlake.llm.hash_index import BucketDirectory, HashIndex
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents, sha256
from tests.support import assert_matches_sql, get_data_dir, create_df, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[::2],
    "é",
    "e\u0301",
    "One",
    "one ",
    *(f"text {n % 300}" for n in range(500)),
]
TEXTS += ["hot"] * 400


def compute_expected_rows(texts):
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect().execute(
        f"CREATE VIEW documents AS FROM '{get_data_dir('sf0.01')}/documents.parquet'"
    )
    groups_df = queries.exact_duplicate_groups(spark, get_data_dir("sf0.01"))
    assert_matches_sql(groups_df, connection, expected_sql("exact_duplicate_groups"))


@pytest.mark.parametrize(
    "key", [xxhash64, lambda text: xxhash64(length(text)), lambda text: lit(7)]
)
def test_hash_collisions_are_resolved_by_byte_comparison(spark, configure, key):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = find_exact_duplicates(
        make_documents(spark, TEXTS).repartition(3), bucket_bytes=50_000, key=key
    )
    assert rows(result_df) == compute_expected_rows(TEXTS)


def test_splits_only_overflowing_buckets_and_doubles_directory():
    directory = BucketDirectory.single_bucket().split(
        np.array([9, 30, 1, 1, 1, 1, 1, 1]), capacity=10
    )
    assert list(directory.local_depths) == [3, 3, 2, 2, 1, 1, 1, 1]
    keys = (np.arange(8, dtype=np.uint64) << 61 | 5).view(np.int64)
    assert list(directory.buckets(keys)) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert BucketDirectory.single_bucket().split(np.ones(8), capacity=8).depth == 0


def test_incremental_batch_extends_index_without_modifying_base(spark, tmp_path):
    documents_df, base_index, updated_index = make_documents(spark, TEXTS), *(
        HashIndex(spark, f"{tmp_path}/v{n}") for n in (1, 2)
    )
    find_exact_duplicates(
        documents_df.filter("doc_id < 60"), base_index.location, bucket_bytes=20_000
    )
    original_pages = rows(base_index.pages())
    incremental_df = find_exact_duplicates(
        documents_df.filter("doc_id >= 60"),
        updated_index.location,
        base=base_index,
        bucket_bytes=20_000,
    )
    assert (
        rows(incremental_df) == compute_expected_rows(TEXTS)[60:]
        and rows(base_index.pages()) == original_pages
    )
    assert updated_index.directory().size > base_index.directory().size
    keys, buckets = np.array(rows(updated_index.pages(), "key", "bucket")).T
    assert len(keys) == len({text or "" for text in TEXTS})
    assert (updated_index.directory().buckets(keys.copy()) == buckets).all()


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    records = [
        (2, "a", "x"),
        (2, "a", "y"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (1, ""),
    ]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, records)
    documents_df = documents_df.withColumns(
        {name: lit("mine") for name in ("key", "kept", "identity", "place")}
    )
    flagged_df = find_exact_duplicates(documents_df)
    assert rows(flagged_df.filter("kept"), "doc_id", "keep_id", "group_size") == [
        (None, None, 2),
        (2, 2, 2),
        (2, 2, 3),
    ]
    deduplicated_df = select_listed_documents(documents_df, flagged_df.filter("kept"))
    assert flagged_df.count() == 7 and deduplicated_df.columns == documents_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [(None, "b"), (2, None), (2, "a")]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
