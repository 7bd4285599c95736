"""Readers for the input directory, which holds one Parquet file or directory per exported table and feed.

Every source is read with an explicit schema; schemas are never inferred.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from filmlake import schema
from filmlake.operators.changes import conform_to_schema
from filmlake.schema import Table
from filmlake.sources import files

REVENUE_FEED_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, op string, id bigint, film_id string, country string, "
    "city string, year int, week int, date date, day_of_week string, date_comment string, "
    "days_in_theaters int, gross_profit bigint, screens bigint, gross_up_to_date bigint"
)

FILM_FEED_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, name string, original_name string, year string, "
    "country string, runtime_min string, age_rating string, mpaa_rating string, description string, "
    "logline string, studio string, budget string, int_premier_date string, digital_release_date string, "
    "imdb_reference string, imdb string, rotten_tomatoes string, metacritic string, "
    "genres array<string>, collections array<string>, "
    "credits array<struct<name_rus: string, name_eng: string, birthday: string, birth_place: string, "
    "imdb_reference: string, role_in_team: string, role_in_film: string>>"
)

# Tables present in every input directory. In the input, details also includes the score columns,
# and revenue_reports has no feed lineage columns.
EXPORTED_TABLES = (
    schema.FILMS,
    schema.DETAILS,
    schema.GENRES,
    schema.FILMS_GENRE,
    schema.PERSONS,
    schema.FILMOGRAPHY,
    schema.AWARD_CATEGORIES,
    schema.NOMINATIONS,
    schema.REVENUE_REPORTS,
)

# Tables present only if the input directory was exported from a warehouse.
COLLECTION_TABLES = (schema.COLLECTIONS, schema.FILMS_COLLECTIONS)

FEED_SCHEMAS = {
    "revenue_feed": REVENUE_FEED_SCHEMA,
    "film_feed": FILM_FEED_SCHEMA,
    "awards": f"{schema.AWARDS.ddl}, notes string, delivered_on date",
}

# Optional inputs, read as empty DataFrames when missing.
OPTIONAL_SCHEMAS = {
    **{table.name: table.ddl for table in COLLECTION_TABLES},
    "countries": "id bigint, name_eng string, name_rus string, code2 string, code3 string, other_names array<string>",
    "partner_reports": (
        "id bigint, film_id string, country string, year int, week int, date date, gross_profit bigint, "
        "gross_up_to_date bigint"
    ),
    "nomination_feed": f"line_id bigint, {schema.ddl(schema.NOMINATIONS.without('id'))}",
}

INPUT_SCHEMAS = {
    **{table.name: table.ddl for table in EXPORTED_TABLES},
    "details": schema.ddl(
        schema.DETAILS.fields + schema.RATINGS.pick(*schema.SCORE_COLUMNS)
    ),
    "revenue_reports": schema.ddl(
        schema.REVENUE_REPORTS.without(*schema.FEED_LINEAGE_COLUMNS)
    ),
    **FEED_SCHEMAS,
    **OPTIONAL_SCHEMAS,
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one table or feed from the input directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        *_get_input_paths(spark, input_dir, name)
    )


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables or feeds from the input directory, in the given order."""
    return [read_input(spark, input_dir, name) for name in names]


def is_exported(table: Table) -> bool:
    """Return whether the input directory provides rows for a warehouse table."""
    return table is schema.RATINGS or table in (*EXPORTED_TABLES, *COLLECTION_TABLES)


def read_exported_rows(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the input rows for a warehouse table. Ratings come from the details rows with at least one score."""
    if table is schema.RATINGS:
        return conform_to_schema(
            read_input(spark, input_dir, "details").dropna(
                "all", subset=list(schema.SCORE_COLUMNS)
            ),
            table,
        )
    return conform_to_schema(read_input(spark, input_dir, table.name), table)


def fingerprint_inputs(spark: SparkSession, input_dir: str, *names: str) -> str:
    """Return a short hash of the inputs' current file metadata, used to identify a load across restarts."""
    paths = _get_input_paths(spark, input_dir, *names)
    file_metadata = [
        (
            files.size(spark, path),
            files.get_modification_time(spark, path),
            files.children(spark, path),
        )
        for path in paths
    ]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]


def _get_input_paths(spark: SparkSession, input_dir: str, *names: str) -> list[str]:
    paths = {name: f"{input_dir}/{name}.parquet" for name in names}
    return [
        path
        for name, path in paths.items()
        if name not in OPTIONAL_SCHEMAS or files.exists(spark, path)
    ]
