"""Helpers for running Python functions on Arrow batches with a bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 256
_MAX_TASKS = 10_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Arrays with one element per character use many times more memory than the source text.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def sanitize_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(column, lit("")))


def with_batch_columns(
    df: DataFrame, batch_fn: Callable[..., Sequence], ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``ddl``. ``batch_fn`` takes one Arrow array per input and returns one sequence per column."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def compute_struct_array(*arrays: pa.Array) -> pa.Array:
        columns = batch_fn(*arrays) if len(arrays[0]) else [[]] * len(fields)
        typed_arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    struct_col = arrow_udf(compute_struct_array, schema)(*input_cols)
    return df.withColumns({name: struct_col[name] for name in schema.names})


def with_row_columns(
    df: DataFrame, row_fn: Callable[..., tuple], ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``ddl``. ``row_fn`` takes one row's inputs and returns a tuple of its new values."""

    def map_rows(*arrays: pa.Array) -> list[tuple]:
        return list(zip(*map(row_fn, *(array.to_pylist() for array in arrays))))

    return with_batch_columns(df, map_rows, ddl, *input_cols)


def reduce_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reduce_fn: Callable[[Iterator[dict]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Stream each group's rows through ``reduce_fn`` in sorted order and return the rows it produces."""
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in reduce_fn(group)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(reduce_partition, ddl)
    )


def group_by_partition_id(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by ``column`` (IDs 0 to ``num_groups`` - 1), spreading groups evenly without hash collisions.

    Each group gets its own partition, up to the larger of 10,000 and the session's shuffle partition count.
    """
    max_partitions = max(
        _MAX_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(min(num_groups, max_partitions), column).groupBy(column)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array, without creating a Python object per element."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)
