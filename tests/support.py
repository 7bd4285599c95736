"""Test helpers for building small tables and comparing Spark results with DuckDB."""

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.sources.inputs import INPUT_SCHEMAS


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(ddl: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling omitted columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    assert all(set(record) <= set(schema.names) for record in row_dicts)
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(
    spark: SparkSession, ddl: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. `ddl` is a DDL schema string or the name of an input table whose schema to use."""
    ddl = INPUT_SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(create_arrow_table(ddl, records), ddl)


def write_input_tables(path: os.PathLike, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to `path` as Parquet. Tables that are not provided are written empty."""
    os.makedirs(path, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])),
            os.path.join(path, f"{name}.parquet"),
        )
    return str(path)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        if os.path.exists(f"{input_dir}/{name}.parquet"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
    return connection


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically with nulls first, using floating-point values only as tie-breakers."""

    def sort_key(record: tuple) -> list:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in record
        ]
        return non_float_key + [
            (True, value) for value in record if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def sum_scan_metric(df: DataFrame, table: str, metric: str = "numOutputRows") -> int:
    """Execute `df` and sum a metric over its scans of `table`. Requires AQE to be off or a plan with no shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if scan.nodeName().startswith("Scan parquet")
    )
    table_scans = (
        scan
        for scan in scans
        if f"/{table}/" in scan.relation().location().rootPaths().mkString()
    )
    return sum(scan.metrics().apply(metric).value() for scan in table_scans)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df.collect(), cursor.fetchall())


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
