"""Key-range predicates that let the Parquet reader skip data outside a batch's keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filmlake.operators.constraints import any_of

_MAX_RANGES = 64


def build_key_range_filter(
    batch: DataFrame, key: str, bucket_by: Column | None = None
) -> Column:
    """Build a predicate covering every non-null ``key`` in the batch, to apply before the exact join.

    The predicate is a small set of ranges, which prunes files and row groups if the table is sorted
    by the key. Keys with the same ``bucket_by`` value share a range. With many keys, the ranges merge
    into a single one that spans them all.
    """
    bucket = pmod(
        xxhash64(col(key) if bucket_by is None else bucket_by), lit(_MAX_RANGES)
    )
    bounds = (
        batch.filter(col(key).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    ranges = []
    for low, high in sorted(row[1:] for row in bounds):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(high, ranges[-1][1])
        else:
            ranges.append([low, high])
    return any_of([lit(False), *(col(key).between(low, high) for low, high in ranges)])
