"""Compute prefix-filter signatures for each document from corpus-wide shingle frequencies.

Exploding to one row per shingle would shuffle many times the corpus size. Instead, documents are
hash-partitioned into blocks, and shingles are counted in a sharded table of hashed counters that scales
with the corpus. Each block sends each shard three-byte counter addresses with pre-aggregated counts, and
receives a one-byte frequency level per address. Hash collisions overestimate frequencies, which adds a
little work but never causes a missed match.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from filmlake.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    group_by_partition_id,
)
from filmlake.llm.shingles import JaccardSimilarity, run_start_mask

BLOCK_BYTES = 8 * 2**20

_ADDRESS_BYTES = 3
_COUNTERS_PER_SHARD = 256**_ADDRESS_BYTES
# Per-document memory overhead in a block, excluding the text.
_ROW_BYTES = 100


def compute_signatures(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int = BLOCK_BYTES,
    merge_copies: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``signatures`` and, if it has signatures, binary ``text``.

    With ``merge_copies``, exact duplicates within a block are collapsed: only the smallest id gets signatures,
    and the others reference it in ``copy_of``. A row with neither signatures nor ``copy_of`` matches nothing.
    Each task holds one block of about ``block_bytes`` or one shard, where a shingle takes at most one entry
    per block regardless of its frequency.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    total_bytes = (
        texts_df.agg(F.sum(length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )

    def to_counter_ids(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(shingle_sets) % np.uint64(
            num_partitions * _COUNTERS_PER_SHARD
        )

    def shingle_block(block: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the shingle hashes of each distinct text and each row's index into that list."""
        encoded = block["text"].combine_chunks().dictionary_encode()
        return [
            similarity.hashes(text.as_py()) for text in encoded.dictionary
        ], encoded.indices.to_numpy()

    def build_block_requests(block: pa.Table) -> pa.Table:
        shingle_sets, text_indices = shingle_block(block)
        return _build_counter_requests(
            block["block"][0].as_py(),
            np.sort(to_counter_ids([shingle_sets[index] for index in text_indices])),
        )

    def compute_block_signatures(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        shingle_sets, text_indices = shingle_block(block)
        request_indices = np.unique(to_counter_ids(shingle_sets), return_inverse=True)[
            1
        ]
        levels = _from_binary_array(responses.sort_by("shard")["levels"])[0][
            request_indices
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        signatures_by_text = list(
            map(similarity.signatures, shingle_sets, np.split(levels, np.cumsum(sizes)))
        )
        canonical_rows = np.unique(text_indices, return_index=True)[1][text_indices]
        is_duplicate = (
            (canonical_rows < np.arange(len(block)))
            & (sizes[text_indices] > 0)
            & merge_copies
        )
        signatures = [
            signatures_by_text[index][: 0 if is_merged else None]
            for index, is_merged in zip(text_indices, is_duplicate)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes[text_indices],
                "signatures": to_list_array(signatures, np.int64),
                "text": pc.if_else(
                    pa.array(
                        [len(row_signatures) > 0 for row_signatures in signatures]
                    ),
                    block["text"],
                    None,
                ),
                "copy_of": pc.if_else(
                    is_duplicate, block["doc_id"].take(canonical_rows), None
                ),
            }
        )

    # Both passes over the blocks reuse the same shuffle output.
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_partitions)).cast("int")
    blocks = group_by_partition_id(
        texts_df.withColumn("block", block_id), "block", num_partitions
    )
    requests_df = blocks.applyInArrow(
        build_block_requests, "asker int, shard int, addresses binary, counts binary"
    )
    responses_df = group_by_partition_id(
        requests_df, "shard", num_partitions
    ).applyInArrow(_build_counter_responses, "asker int, shard int, levels binary")
    output_schema = "doc_id long, n_shingles long, signatures array<long>, text binary, copy_of long"
    return blocks.cogroup(
        group_by_partition_id(responses_df, "asker", num_partitions)
    ).applyInArrow(compute_block_signatures, output_schema)


def _build_counter_requests(block_id: int, counter_ids: np.ndarray) -> pa.Table:
    """Build one request row per shard with the block's distinct counter addresses, ascending, and their counts."""
    run_starts = np.flatnonzero(run_start_mask(counter_ids))
    counts = np.diff(run_starts, append=len(counter_ids)).clip(max=255).astype(np.uint8)
    distinct_ids = counter_ids[run_starts].astype("<u8", copy=False)
    shards = (distinct_ids // _COUNTERS_PER_SHARD).astype(np.int32)
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(distinct_ids))
    addresses = distinct_ids.view(np.uint8).reshape(-1, 8)[:, :_ADDRESS_BYTES].flatten()
    return pa.table(
        {
            "asker": np.full(len(shard_starts), block_id, np.int32),
            "shard": shards[shard_starts],
            "addresses": _to_binary_array(addresses, offsets * _ADDRESS_BYTES),
            "counts": _to_binary_array(counts, offsets),
        }
    )


def _build_counter_responses(questions: pa.Table) -> pa.Table:
    """Aggregate one shard's counts and return the log2 frequency level of every counter each block requested."""
    counts, offsets = _from_binary_array(questions["counts"])
    padded = np.zeros((len(counts), 4), np.uint8)
    padded[:, :_ADDRESS_BYTES] = _from_binary_array(questions["addresses"])[0].reshape(
        -1, _ADDRESS_BYTES
    )
    addresses = padded.view("<u4").ravel()
    totals = np.zeros(_COUNTERS_PER_SHARD, np.float32)
    np.add.at(totals, addresses, counts.astype(np.float32))
    levels = np.frexp(totals[addresses] - 1)[1].astype(np.uint8)
    return questions.select(["asker", "shard"]).append_column(
        "levels", _to_binary_array(levels, offsets)
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and row offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a binary column."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])
