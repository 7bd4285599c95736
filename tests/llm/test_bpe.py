"""Tests that BPE encoding matches tiktoken on unchunked texts and round-trips losslessly."""

import os
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from filmlake.llm import queries
from filmlake.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    read_ranks,
    split_at_safe_boundaries,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_executed_plan,
    sample,
    sha256,
)
from tests.support import get_data_dir, create_df, rows


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def encode_whole(rank_file):
    ranks = read_ranks(rank_file)
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken_and_encodes_each_text_once(spark, encode_whole):
    digests_df = queries.token_digests(spark, get_data_dir("sf0.001"))
    encoded = [
        (doc_id, text, encode_whole(text))
        for doc_id, text, *_ in rows(sample(spark, "documents", "sf0.001"))
    ]
    assert rows(digests_df) == [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert get_executed_plan(digests_df).count(
        "as_struct("
    ) == 2 and "Exchange" not in get_executed_plan(digests_df)


@pytest.mark.parametrize("chunk_chars", [1, 5, 16_384])
def test_chunking_does_not_change_tokens(spark, rank_file, encode_whole, chunk_chars):
    rng = random.Random(0)
    fragments = [
        *"ab1'sé灯、。.,!_ \n\t\r\xa0\x1c\u3000🎬²",
        "'ll",
        "  ",
        "\n\n",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    tokenizer = Tokenizer(spark, rank_file, chunk_chars)
    actual = rows(
        tokenizer.decode(tokenizer.encode(make_documents(spark, texts))),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == [
        (doc_id, encode_whole(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_chunks_long_texts_with_or_without_whitespace():
    for text in (EDGE_CASE_TEXTS[-1], "灯台の光、海を照らす。" * 5000):
        chunks = list(split_at_safe_boundaries(text, 1000))
        assert "".join(chunks) == text and max(map(len, chunks)) < 1020


def test_long_whitespace_run_round_trips(spark, rank_file):
    text = " " * 1_200_000 + "x"
    tokenizer = Tokenizer(spark, rank_file)
    assert collect_column(
        tokenizer.decode(tokenizer.encode(make_documents(spark, [text]))), "decoded"
    ) == [text.encode()]


def test_decode_returns_raw_bytes_or_null(spark, rank_file, encode_whole):
    partial_ids = encode_whole("🎬")[:1]
    token_ids_df = create_df(
        spark,
        "doc_id int, ids array<int>",
        enumerate([partial_ids, [], None, [None], [10**6], [-1]]),
    )
    partial_bytes, *others = collect_column(
        Tokenizer(spark, rank_file).decode(token_ids_df), "decoded"
    )
    assert (
        "🎬".encode().startswith(partial_bytes)
        and 0 < len(partial_bytes) < 4
        and others == [b"", None, None, None, None]
    )


def test_handles_empty_input_duplicates_invalid_utf8_and_column_name_collisions(
    spark, rank_file, encode_whole
):
    tokenizer = Tokenizer(spark, rank_file)
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).collect() == []
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(2).select(
        lit(b"a\xff").cast("string").alias("text"), lit("mine").alias("ids")
    )
    assert (
        rows(tokenizer.encode(invalid_utf8_df), "ids")
        == [(encode_whole("a\ufffd"),)] * 2
    )


def test_encoding_tables_are_built_only_on_executors(
    spark, rank_file, encode_whole, monkeypatch
):
    driver_init_calls = []
    monkeypatch.setattr(
        tiktoken.Encoding, "__init__", lambda *args, **_: driver_init_calls.append(args)
    )
    encoded_df = Tokenizer(spark, rank_file).encode(
        make_documents(spark, ["a few words"])
    )
    assert (
        collect_column(encoded_df, "ids") == [encode_whole("a few words")]
        and not driver_init_calls
    )
