"""Build the database from an input folder and load the three feeds into it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmlake import schema
from filmlake.plans.awards.load import import_awards
from filmlake.plans.catalog.load import load_catalog
from filmlake.plans.database.publish import DEFAULT_DATABASE, publish
from filmlake.plans.revenue.corrections import correct_reports
from filmlake.plans.revenue.gross import SEASONAL_VIEW
from filmlake.plans.revenue.ingest import ingest_reports
from filmlake.session import HASH_JOIN_THRESHOLD_KEY, run_concurrently, tuned
from filmlake.sources.awards_csv import round_trip_csv
from filmlake.sources.inputs import (
    COLLECTION_TABLES,
    EXPORTED_TABLES,
    FEED_SCHEMAS,
    read_exported_rows,
    fingerprint_inputs,
    is_exported,
    read_inputs,
)
from filmlake.sources.scratch import temporary_scratch
from filmlake.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse, folder: str, load: str | None = None) -> None:
    """Recreate every table and seed it with the input folder's rows, without validation."""

    def create_table(table: schema.Table) -> None:
        warehouse.create(
            table,
            (
                read_exported_rows(warehouse.spark, folder, table)
                if is_exported(table)
                else None
            ),
            load,
        )

    run_concurrently(
        warehouse.spark,
        *(
            partial(create_table, table)
            for table in (*schema.TABLES, schema.QUARANTINE)
        ),
    )


def export_tables(warehouse: Warehouse, folder: str) -> None:
    """Export the warehouse tables to a new input folder that any named query can run against.

    The feeds are written empty because their data has already been loaded into the tables.
    """

    def export_table(table: schema.Table) -> None:
        df = warehouse.read(table)
        if table is schema.DETAILS:
            df = df.join(warehouse.read(schema.RATINGS), "film_id", "full")
        df.drop(*schema.FEED_LINEAGE_COLUMNS).write.parquet(
            f"{folder}/{table.name}.parquet"
        )

    run_concurrently(
        warehouse.spark,
        *(
            partial(export_table, table)
            for table in (*EXPORTED_TABLES, *COLLECTION_TABLES)
        ),
    )
    for name, feed_schema in FEED_SCHEMAS.items():
        warehouse.spark.read.schema(feed_schema).parquet().write.parquet(
            f"{folder}/{name}.parquet"
        )


def run_all_loads(
    spark: SparkSession,
    folder: str,
    location: str,
    report_year: int | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Create the database at ``location``, load the folder's feeds and return the seasonal report.

    Load names include a fingerprint of the input files. A rerun on the same files skips
    completed writes; a run on different files rebuilds the database.
    """
    warehouse = Warehouse(spark, location)
    fingerprint = fingerprint_inputs(
        spark,
        folder,
        *(table.name for table in (*EXPORTED_TABLES, *COLLECTION_TABLES)),
        *FEED_SCHEMAS,
    )
    film_feed, revenue_feed, awards = read_inputs(
        spark, folder, "film_feed", "revenue_feed", "awards"
    )
    with temporary_scratch(spark), tuned(spark, HASH_JOIN_THRESHOLD_KEY):
        create_tables(warehouse, folder, f"create-{fingerprint}")
        load_catalog(warehouse, film_feed, f"catalog-{fingerprint}")
        correct_reports(warehouse, revenue_feed, f"correct-{fingerprint}")
        ingest_reports(warehouse, revenue_feed, f"ingest-{fingerprint}")
        # Publishing needs the corrections compacted into the revenue table, which the awards load doesn't touch.
        run_concurrently(
            spark,
            lambda: import_awards(
                warehouse, round_trip_csv(awards), f"awards-{fingerprint}"
            ),
            lambda: warehouse.compact(schema.REVENUE_REPORTS),
        )
    publish(warehouse, database, report_year)
    return spark.table(f"{database}.{SEASONAL_VIEW}")
