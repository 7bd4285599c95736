"""Extendible hash index of distinct texts, stored as Parquet files on shared storage.

The directory maps the leading bits of a text's 64-bit key to a bucket, so each bucket is a key range.
An overflowing bucket splits in two, and the directory doubles when a local depth would exceed the global
depth (Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979). Each bucket is built by one task,
which chains texts that share a key and compares their bytes, so hash collisions never affect the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, shiftrightunsigned
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.batches import limit_arrow_batch_size, group_by_partition_id
from filmlake.sources import files

# The directory is broadcast at one byte per slot. At this depth it is 16 MB and addresses 128 TB of text
# at the default bucket size; beyond that, buckets grow instead of splitting.
MAX_DEPTH = 24
BUCKET_BYTES = 8 * 2**20

_ENTRY_SCHEMA = "bucket int, key long, text binary, keep_id long, group_size long"
_PAGE_SCHEMA = f"{_ENTRY_SCHEMA}, chain_length int"
# Memory overhead per entry, excluding the text, in the task that builds its bucket.
_ENTRY_BYTES = 400


@dataclass(frozen=True)
class BucketDirectory:
    """Hash directory that stores the bucket's local depth for each ``depth``-bit key prefix."""

    local_depths: np.ndarray

    @classmethod
    def single_bucket(cls) -> BucketDirectory:
        return cls(np.zeros(1, np.uint8))

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def size(self) -> int:
        """The number of buckets."""
        return int(self._slot_buckets[-1]) + 1

    @cached_property
    def _slot_buckets(self) -> np.ndarray:
        widths = len(self.local_depths) >> self.local_depths.astype(np.int32)
        return (
            np.cumsum(
                np.arange(len(widths), dtype=np.int32) % widths == 0, dtype=np.int32
            )
            - 1
        )

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id of each key. Buckets are numbered from 0 in key range order."""
        return self._slot_buckets[keys.view(np.uint64) >> 1 >> 63 - self.depth]

    def split(self, range_sizes: np.ndarray, capacity: int) -> BucketDirectory:
        """Split buckets until each fits ``capacity`` or covers just one equal-width key range of ``range_sizes``."""
        prefix_sums = np.append(0, np.cumsum(range_sizes))
        depths = self.local_depths
        while True:
            widths = len(range_sizes) >> depths.astype(int)
            starts = (
                np.arange(len(depths))
                * (len(range_sizes) // len(depths))
                // widths
                * widths
            )
            needs_split = (
                prefix_sums[starts + widths] - prefix_sums[starts] > capacity
            ) & (widths > 1)
            if not needs_split.any():
                return BucketDirectory(depths)
            depths = depths + needs_split
            if 2 ** int(depths.max()) > len(depths):
                depths = np.repeat(depths, 2)


@dataclass(frozen=True)
class HashIndex:
    """Immutable index stored at ``location``. Inserts write a new version to a different location."""

    spark: SparkSession
    location: str

    def pages(self) -> DataFrame:
        """Read one row per distinct ``text``, with its ``bucket``, ``key``, ``keep_id`` (largest doc id),
        ``group_size`` (row count) and ``chain_length`` (number of distinct texts with the same key).
        """
        return self.spark.read.schema(_PAGE_SCHEMA).parquet(
            files.escape_glob(f"{self.location}/pages")
        )

    def directory(self) -> BucketDirectory:
        row = self.spark.read.parquet(
            files.escape_glob(f"{self.location}/directory")
        ).first()
        return BucketDirectory(np.frombuffer(row.local_depths, np.uint8))


def write_index(
    texts: DataFrame,
    sizes: DataFrame,
    location: str,
    base: HashIndex | None = None,
    capacity: int = BUCKET_BYTES,
) -> HashIndex:
    """Write an index of ``texts`` (``doc_id``, ``key``, binary ``text``) merged with the entries of ``base``.

    ``sizes`` provides the ``key`` and ``n_bytes`` of the same rows and is used to split buckets before any
    text is shuffled. Duplicates are pre-aggregated within each batch before the shuffle, and each task keeps
    only distinct texts in memory, so a text may have any number of duplicates.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    entries = texts.select(
        "key",
        "text",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
    )
    directory = BucketDirectory.single_bucket()
    if base:
        entries = entries.unionByName(base.pages().select(entries.columns))
        sizes = sizes.select("key", "n_bytes").union(
            base.pages().select("key", length("text"))
        )
        directory = base.directory()
    directory = directory.split(
        _compute_key_range_sizes(sizes, directory.depth, capacity), capacity
    )
    broadcast_depths = spark.sparkContext.broadcast(directory.local_depths)
    page_schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_directory = BucketDirectory(broadcast_depths.value)
        for batch in batches:
            grouped = pa.table(batch).group_by(["key", "text"], use_threads=False)
            merged = grouped.aggregate([("keep_id", "max"), ("group_size", "sum")])
            buckets = worker_directory.buckets(merged["key"].to_numpy())
            columns = [
                buckets,
                *merged.select(["key", "text", "keep_id_max", "group_size_sum"]),
            ]
            yield from pa.table(columns, names=page_schema.names[:-1]).to_batches()

    def build_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = _build_collision_chains(
            entry for batch in batches for entry in batch.to_pylist()
        )
        page = [
            {**entry, "chain_length": len(chains[key])}
            for key in sorted(chains)
            for entry in chains[key]
        ]
        yield pa.RecordBatch.from_pylist(page, page_schema)

    pages = group_by_partition_id(
        entries.mapInArrow(assign_buckets, _ENTRY_SCHEMA), "bucket", directory.size
    ).applyInArrow(build_page, _PAGE_SCHEMA)
    pages.write.parquet(f"{location}/pages", compression="zstd")
    directory_df = spark.createDataFrame(
        pa.table({"local_depths": [directory.local_depths.tobytes()]})
    )
    directory_df.write.parquet(f"{location}/directory")
    return HashIndex(spark, location)


def _compute_key_range_sizes(
    sizes: DataFrame, min_depth: int, capacity: int
) -> np.ndarray:
    """Return the total bytes of distinct keys per equal-width key range, each a small fraction of a bucket."""
    entry_size = col("n_bytes").cast("long") + _ENTRY_BYTES
    total_bytes = sizes.agg(F.sum(entry_size)).first()[0] or 0
    depth = min(
        max(min_depth, math.ceil(total_bytes / capacity).bit_length() + 3), MAX_DEPTH
    )
    key_sizes = sizes.groupBy("key").agg(F.max(entry_size).alias("size"))
    range_totals = (
        key_sizes.groupBy(shiftrightunsigned("key", 64 - depth)).sum("size").toArrow()
    )
    range_sizes = np.zeros(2**depth, np.int64)
    range_sizes[range_totals[0].to_numpy()] = range_totals[1].to_numpy()
    return range_sizes


def _build_collision_chains(entries: Iterator[dict]) -> dict[int, list[dict]]:
    """Group entries by key, merging those whose texts are byte-identical."""
    chains = defaultdict(list)
    for entry in entries:
        chain = chains[entry["key"]]
        existing = next(
            (candidate for candidate in chain if candidate["text"] == entry["text"]),
            None,
        )
        if existing is None:
            chain.append(entry)
        else:
            existing["group_size"] += entry["group_size"]
            existing["keep_id"] = max(
                {existing["keep_id"], entry["keep_id"]} - {None}, default=None
            )
    return chains
