"""CSV I/O for the awards feed: the twenty staging columns plus a trailing ``notes`` column that is never loaded.

Values may contain line breaks, so files are not splittable and each is read by a single task. Large
deliveries therefore arrive as a directory of many files, and this module writes them the same way.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json, when
from pyspark.sql.streaming import DataStreamReader

from filmlake.functions.parsing import match_enum_value
from filmlake.operators.constraints import any_of, first_violated_rule
from filmlake.schema import AWARDS
from filmlake.sources.scratch import new_scratch_path

CSV_SCHEMA = f"{AWARDS.ddl}, notes string"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is null and a quoted one is the empty string. Spark only distinguishes them
# when nullValue is non-empty, so use a code point that never appears in text.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"}
_RECORDS_PER_FILE = 250_000
_CORRUPT_RECORD_COLUMN = "_unparsed"


def write_csv(awards_df: DataFrame, output_dir: str, by_delivery: bool = False) -> None:
    """Write feed rows as CSV files to a new directory, optionally partitioned by delivery date."""
    partition_columns = ["delivered_on"] if by_delivery else []
    output_df = awards_df.select(*AWARDS.columns, "notes", *partition_columns)
    output_df.write.partitionBy(*partition_columns).options(
        **_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(output_dir)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the staging columns from the files under ``path``, failing on any malformed record."""
    return (
        spark.read.schema(CSV_SCHEMA)
        .options(**_READ_OPTIONS, mode="FAILFAST")
        .csv(path)
        .drop("notes")
    )


def round_trip_csv(awards_df: DataFrame) -> DataFrame:
    """Write archived feed rows to CSV and read them back, so they are parsed like a real delivery."""
    scratch_dir = new_scratch_path(awards_df.sparkSession, "delivery")
    write_csv(awards_df, scratch_dir)
    return read_csv(awards_df.sparkSession, scratch_dir)


def stream_csv(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream the ``delivered_on=<day>`` partitions of ``inbox_dir`` as ``parse_csv`` rows plus ``delivered_on``."""
    return _read_permissive(
        spark.readStream.schema(
            f"{CSV_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string, delivered_on date"
        ),
        inbox_dir,
    )


def parse_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` with their ``file_name``, keeping malformed records' raw text in ``_unparsed``.

    The CSV reader only detects errors in the columns a query uses, so materialize the result with all columns.
    """
    return _read_permissive(
        spark.read.schema(f"{CSV_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"), path
    )


def read_validated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_csv``, but set ``reason`` and ``record`` on rows that violate the staging schema.

    ``delivered_on`` comes from the ``delivered_on=<day>`` partition directory, or is null if there is none.
    """
    records_df = parse_csv(spark, path)
    if "delivered_on" not in records_df.columns:
        records_df = records_df.withColumn("delivered_on", lit(None).cast("date"))
    return _with_rejection_reason(records_df, _rejection_reason())


def flag_malformed_records(records_df: DataFrame) -> DataFrame:
    """Set ``reason`` and ``record`` on the ``parse_csv`` rows that failed to parse."""
    return _with_rejection_reason(
        records_df, when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "malformed")
    )


def _read_permissive(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    records_df = reader.options(
        **_READ_OPTIONS, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).csv(path)
    return records_df.select("*", "_metadata.file_name")


def _with_rejection_reason(records_df: DataFrame, reason: Column) -> DataFrame:
    raw_record = coalesce(
        col(_CORRUPT_RECORD_COLUMN), to_json(struct(*AWARDS.columns, "notes"))
    )
    flagged_df = records_df.withColumn("reason", reason).withColumn(
        "record", when(col("reason").isNotNull(), raw_record)
    )
    return flagged_df.drop("notes", "file_name", _CORRUPT_RECORD_COLUMN)


def _rejection_reason() -> Column:
    enum_columns = [
        (col(field.name), field.values) for field in AWARDS.fields if field.values
    ]
    length_limited_fields = [field for field in AWARDS.fields if field.max_length]
    return first_violated_rule(
        {
            "malformed": col(_CORRUPT_RECORD_COLUMN).isNotNull(),
            "bad_year": ~col("year").between(*AWARDS.field("year").bounds),
            "bad_flag": any_of(
                column.isNotNull() & match_enum_value(column, values).isNull()
                for column, values in enum_columns
            ),
            "too_long": any_of(
                length(field.name) > field.max_length for field in length_limited_fields
            ),
        }
    )
