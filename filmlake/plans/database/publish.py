"""Expose a warehouse's tables, three views and three functions through Spark SQL."""

from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from filmlake import schema
from filmlake.operators.constraints import ConstraintError, rejection_category
from filmlake.plans.awards.staging import RESULT_FUNCTION_NAME, register_award_result
from filmlake.plans.catalog.cards import CARD_TABLES, CARDS_VIEW, build_film_cards
from filmlake.plans.catalog.search import SEARCH_FUNCTIONS, register_search_functions
from filmlake.plans.database.views import VIEWS, build_view_queries
from filmlake.plans.revenue import gross
from filmlake.session import run_concurrently
from filmlake.sources import files
from filmlake.sources.warehouse import Warehouse

DEFAULT_DATABASE = "filmlake"

_PUBLISHED_TABLES = (*schema.TABLES, schema.QUARANTINE)
_DATABASE_COMMENT = "Film catalogue, takings and awards"
_VIEW_CHECK_EXPRESSIONS = ("sum(monthly_gross)", "sum(current_year)", "max(film_id)")


def register_session_objects(
    warehouse: Warehouse, report_year: int | None = None
) -> None:
    """Register the current table snapshots, views and functions in this session without writing anything."""
    tables = {table: warehouse.read(table) for table in _PUBLISHED_TABLES}
    for table, df in tables.items():
        df.createOrReplaceTempView(table.name)
    build_film_cards(*(tables[table] for table in CARD_TABLES)).createOrReplaceTempView(
        CARDS_VIEW
    )
    gross.register_views(tables[schema.REVENUE_REPORTS], report_year)
    register_search_functions(warehouse.spark)
    register_award_result(warehouse.spark)


def publish(
    warehouse: Warehouse,
    database: str = DEFAULT_DATABASE,
    report_year: int | None = None,
) -> None:
    """Drop and recreate ``database`` in the catalog with the warehouse's tables, views and functions.

    Any session that shares the catalog can then use them by name. The tables are external, so dropping
    them does not delete data. They stay in sync with writes made through this ``warehouse`` instance; republish
    after any other writes. Plain Parquet tables cannot merge on read, so tables with pending merges are compacted.
    """
    spark = warehouse.spark
    warehouse.followers.pop(database, None)
    _recreate_database(spark, database, warehouse.location)
    run_concurrently(
        spark,
        *(
            partial(_create_table, warehouse, database, table)
            for table in _PUBLISHED_TABLES
        ),
    )
    for view, query in build_view_queries(database, report_year).items():
        spark.sql(f"CREATE VIEW {database}.{view} AS {query}")
    register_search_functions(spark, database)
    register_award_result(spark, database)
    warehouse.followers[database] = partial(_sync_table_location, warehouse, database)


def list_tables_with_counts(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the row count of every table and view in a published database, querying each by name."""
    object_types = {
        **{table.name: "table" for table in schema.TABLES},
        **dict.fromkeys(VIEWS, "view"),
    }
    counts = (
        spark.sql(
            f"SELECT '{name}' AS object_name, '{object_type}' AS kind, count(*) AS row_count FROM {database}.{name}"
        )
        for name, object_type in object_types.items()
    )
    return reduce(DataFrame.union, counts)


def run_smoke_test(
    spark: SparkSession, database: str = DEFAULT_DATABASE, text: str = "k"
) -> DataFrame:
    """Smoke-test a published database by querying every view and calling every function as a client would.

    Each check returns a ``row_count`` and a ``result``: a total, the highest film ID or the function's value.
    Spark SQL does not allow database-qualified table function names, so this sets ``database`` as the
    session's current database in order to call the two search functions.
    """
    spark.catalog.setCurrentDatabase(database)
    checks = [
        (view, None, f"{database}.{view}", result_expr)
        for view, result_expr in zip(VIEWS, _VIEW_CHECK_EXPRESSIONS)
    ]
    checks += [
        (name, text, f"{name}(:argument)", "max(film_id)") for name in SEARCH_FUNCTIONS
    ]
    function_subquery = (
        f"(SELECT {database}.{RESULT_FUNCTION_NAME}(string(:argument)) AS value)"
    )
    checks += [
        (RESULT_FUNCTION_NAME, flag, function_subquery, "max(value)")
        for flag in ("TRUE", "False", None)
    ]
    select_template = ":name AS object_name, string(:argument) AS argument, count(*) AS row_count, string({}) AS result"
    results = (
        spark.sql(
            f"SELECT {select_template.format(result_expr)} FROM {source}",
            args={"name": name, "argument": argument},
        )
        for name, argument, source, result_expr in checks
    )
    return reduce(DataFrame.union, results)


def summarize_quarantine(
    warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Count the published quarantine rows by target table and rejection category, raising if any are missing."""
    published = warehouse.spark.table(f"{database}.{schema.QUARANTINE.name}")
    if missing_row := warehouse.read(schema.QUARANTINE).exceptAll(published).first():
        raise ConstraintError(
            f"{database} lacks a reject of {missing_row.target}: {missing_row.record}"
        )
    grouped = published.groupBy(
        col("target").alias("target_table"),
        rejection_category(col("reason")).alias("reason"),
    )
    return grouped.agg(count("*").alias("row_count"))


def _recreate_database(spark: SparkSession, database: str, location: str) -> None:
    """Drop the published objects and recreate the database. Raise if this module did not create it."""
    if not database.isidentifier():
        raise ValueError(f"{database!r} is no database name")
    folder = f"_catalog-{spark.sparkContext.applicationId}-{database}"
    if spark.catalog.databaseExists(database):
        existing = spark.catalog.getDatabase(database)
        if existing.description != _DATABASE_COMMENT:
            raise ValueError(f"The database {database} holds something else")
        for function in (*SEARCH_FUNCTIONS, RESULT_FUNCTION_NAME):
            spark.sql(f"DROP FUNCTION IF EXISTS {database}.{function}")
        for view in reversed(VIEWS):
            spark.sql(f"DROP VIEW IF EXISTS {database}.{view}")
        for table in _PUBLISHED_TABLES:
            name = f"{database}.{table.name}"
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).tableType == "EXTERNAL"
            ):
                spark.sql(f"DROP TABLE {name}")
        is_empty = (
            spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").isEmpty()
        )
        # Dropping a database deletes its folder, so keep an empty database created by an earlier Spark application.
        if is_empty and existing.locationUri.endswith(folder):
            spark.sql(f"DROP DATABASE {database}")
    database_path = f"{location}/{folder}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {_text(_DATABASE_COMMENT)} LOCATION {_text(database_path)}"
    )


def _create_table(warehouse: Warehouse, database: str, table: schema.Table) -> None:
    columns_ddl = ", ".join(
        f"{field.name} {field.type} COMMENT {_text(field.comment)}"
        for field in table.fields
    )
    warehouse.spark.sql(
        f"CREATE TABLE {database}.{table.name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
        f"COMMENT {_text(table.comment)} LOCATION {_text(_get_active_folders_glob(warehouse, table))}"
    )


def _sync_table_location(
    warehouse: Warehouse, database: str, table: schema.Table
) -> None:
    """Set a table's location to its active folders, unless the database was republished from another warehouse."""
    spark = warehouse.spark
    name = f"{database}.{table.name}"
    if table in _PUBLISHED_TABLES and spark.catalog.tableExists(name):
        if unquote(spark.catalog.getDatabase(database).locationUri).startswith(
            f"{warehouse.location}/"
        ):
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_text(_get_active_folders_glob(warehouse, table))}"
            )


def _get_active_folders_glob(warehouse: Warehouse, table: schema.Table) -> str:
    """Compact the table and return a glob matching its active data folders."""
    warehouse.compact(table)
    writes = warehouse.current_writes(table)
    if len({write.number for write in writes}) < len(writes):
        raise RuntimeError(
            f"Two processes wrote {table.name} at once; check its rows and rewrite it"
        )
    folder_names = ",".join(write.path.rpartition("/")[2] for write in writes)
    return f"{files.escape_glob(warehouse.location)}/{table.name}/" + (
        f"{{{folder_names}}}" if len(writes) > 1 else folder_names
    )


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
