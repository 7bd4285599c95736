"""Database integration tests: DML with constraint enforcement, catalog publishing and the CLI."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from filmlake import cli, schema
from filmlake.expected import expected_sql
from filmlake.operators.constraints import ConstraintError
from filmlake.plans.catalog.load import load_catalog
from filmlake.plans.database.build import export_tables, run_all_loads
from filmlake.plans.database.edits import (
    delete_rows,
    insert_lines,
    insert_rows,
    update_rows,
)
from filmlake.plans.database.publish import publish, summarize_quarantine
from filmlake.plans.database.views import VIEWS
from filmlake.plans.integrity.repair import enforce_constraints
from filmlake.sources.awards_csv import write_csv
from filmlake.sources.inputs import (
    EXPORTED_TABLES,
    FEED_SCHEMAS,
    read_exported_rows,
    read_input,
)
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming.monitors import DAILY_ARRIVALS
from tests.support import assert_matches_sql, connect_duckdb, create_df, rows

NOW = datetime.datetime(2024, 12, 30, 12)
FILM_SCHEMA = "original_name string, year int, country string, runtime_min int"


@pytest.fixture
def stocked(spark, small_folder):
    return Warehouse.trial(spark, small_folder)


def test_insert_fills_film_titles_and_generates_keys_in_input_order(spark, warehouse):
    positional_df = create_df(
        spark,
        "a string, b string, c string, d int",
        [("Z", "2020", "X", 90), ("A", "2020", "X", 90)],
    )
    inserted_df = insert_rows(
        warehouse,
        schema.FILMS,
        positional_df,
        ["original_name", "year", "country", "runtime_min"],
    )
    assert rows(inserted_df) == [
        ("ff00000001", 1, "Z", "Z", 2020, "X", 90),
        ("ff00000002", 2, "A", "A", 2020, "X", 90),
    ]
    explicit_keys_df = create_df(
        spark,
        f"{FILM_SCHEMA}, id bigint, film_id string",
        [("B", 2020, "X", 90, 77, "mine")],
    )
    assert rows(
        insert_rows(warehouse, schema.FILMS, explicit_keys_df), "film_id", "id"
    ) == [("ff00000003", 3)]


def test_insert_fills_report_columns_and_update_timestamps_only_changed_rows(
    spark, stocked
):
    ddl = "film_id string, country string, date string, gross_profit int, gross_up_to_date int"
    reports = create_df(
        spark,
        ddl,
        [
            ("ff00000001", "X", "2021-04-01", 1, 1),
            ("ff00000001", "X", "2021-04-02", 1, 1),
        ],
    )
    inserted_df = insert_rows(stocked, schema.REVENUE_REPORTS, reports, now=NOW)
    assert rows(inserted_df, "id", "year", "week", "day_of_week", "currency") == [
        (1, 2024, 53, "Thursday", "USD"),
        (2, 2024, 53, "Friday", "USD"),
    ]
    update_time = NOW + datetime.timedelta(1)
    update_rows(
        stocked,
        schema.REVENUE_REPORTS,
        lit(True),
        {"date": lit("2021-04-02")},
        update_time,
    )
    assert rows(
        stocked.read(schema.REVENUE_REPORTS),
        "id",
        "day_of_week",
        "created_at",
        "updated_at",
    ) == [
        (1, "Friday", NOW, update_time),
        (2, "Friday", NOW, NOW),
    ]


def test_insert_preserves_decimal_scores_and_treats_null_birthdays_as_distinct(
    spark, stocked
):
    score_df = create_df(spark, "film_id string, imdb string", [("ff00000001", "6.5")])
    assert rows(insert_rows(stocked, schema.RATINGS, score_df), "imdb") == [
        (Decimal("6.5"),)
    ]
    ddl = "name_rus string, name_eng string, birthday string"
    duplicates_df = create_df(spark, ddl, [("Max Orr", "Max Orr", "2001-01-00")] * 2)
    assert rows(
        insert_rows(stocked, schema.PERSONS, duplicates_df), "id", "birthday"
    ) == [(5, None), (6, None)]


@pytest.mark.parametrize(
    ("table", "ddl", "record", "reason"),
    [
        (schema.FILMS, FILM_SCHEMA, ("SALT", 2022, "X", 88), "duplicate"),
        (schema.FILMS, FILM_SCHEMA, ("New", 1900, "X", 88), "invalid year"),
        (schema.DETAILS, "film_id string", ("ff00000001",), "duplicate"),
        (
            schema.DETAILS,
            "film_id string, age_rating string",
            ("ff00000001", "21+"),
            "invalid age_rating",
        ),
        (
            schema.FILMOGRAPHY,
            "film_id string, person_id string",
            ("ff00000009", "pp00000001"),
            "unknown film_id",
        ),
        (
            schema.FILMS_COLLECTIONS,
            "film_id string, collection_id string",
            ("ff00000001", "cc1"),
            "unknown collection",
        ),
        (schema.GENRES, "name string", ("x" * 101,), "overlong name"),
        (
            schema.AWARD_CATEGORIES,
            "event_name string",
            ("Harbour",),
            "missing category",
        ),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_insert_rejects_constraint_violations(
    spark, stocked, table, ddl, record, reason
):
    with pytest.raises(ConstraintError, match=reason):
        insert_rows(stocked, table, create_df(spark, ddl, [record]))
    assert not stocked.current_writes(table)


def test_update_enforces_constraints(stocked):
    with pytest.raises(ConstraintError, match="duplicate"):
        update_rows(
            stocked,
            schema.DETAILS,
            col("imdb_reference") == "tt1",
            {"imdb_reference": lit("tt2")},
        )
    with pytest.raises(ConstraintError, match="unknown genre_id"):
        update_rows(stocked, schema.FILMS_GENRE, lit(True), {"genre_id": lit(9)})
    with pytest.raises(ValueError, match="Cannot set film_id"):
        update_rows(stocked, schema.FILMS, lit(True), {"film_id": lit("x")})


def test_update_without_primary_key_preserves_all_rows(stocked):
    updated_df = update_rows(
        stocked,
        schema.FILMS_GENRE,
        col("film_id") == "ff00000001",
        {"genre_id": lit(2)},
    )
    assert updated_df.count() == 2
    assert rows(stocked.read(schema.FILMS_GENRE)) == [("ff00000001", 2)] * 3 + [
        ("ff00000002", 1)
    ]


def test_parent_can_be_deleted_after_its_children_and_its_id_is_reused(spark, stocked):
    is_target_film = col("film_id") == "ff00000003"
    with pytest.raises(ConstraintError, match="still referred to"):
        delete_rows(stocked, schema.FILMS, is_target_film)
    delete_rows(stocked, schema.DETAILS, is_target_film)
    delete_rows(stocked, schema.FILMS, is_target_film)
    assert rows(
        insert_rows(
            stocked,
            schema.FILMS,
            create_df(spark, FILM_SCHEMA, [("New", 2020, "X", 1)]),
        ),
        "id",
    ) == [(3,)]


def test_published_tables_match_declared_schemas(spark, stocked):
    publish(stocked, "published")
    publish(stocked, "published")
    for table in schema.TABLES:
        expected_fields = [
            (field.name, field.type, field.comment) for field in table.fields
        ]
        actual_schema = spark.table(f"published.{table.name}").schema
        assert [
            (field.name, field.dataType.simpleString(), field.metadata["comment"])
            for field in actual_schema
        ] == expected_fields
        assert (
            spark.catalog.getTable(f"published.{table.name}").description
            == table.comment
        )


def test_new_session_sees_changes_after_publish_through_stored_functions(
    spark, small_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] {1}"), small_folder)
    publish(warehouse, "followed")
    insert_rows(
        warehouse,
        schema.FILMS,
        create_df(spark, FILM_SCHEMA, [("Saltmarsh", 2020, "X", 1)]),
    )
    update_rows(
        warehouse, schema.PERSONS, col("id") == 1, {"name_rus": lit("Søren Lind")}
    )
    client = spark.newSession()
    assert rows(
        client.sql("SELECT followed.win_or_not('TRUE'), followed.win_or_not(NULL)")
    ) == [("Winner", "Nominee")]
    assert client.table("followed.film_general_info").count() == 4
    client.sql("USE followed")
    assert rows(
        client.sql("SELECT original_title FROM search_by_film_name('S_LT')")
    ) == [("Salt",), ("Saltmarsh",)]
    assert rows(
        client.sql("SELECT directors FROM search_in_film_general_info('soren')")
    ) == [("Ada Roy, Søren Lind",)]


def test_published_views_match_reference_sql(spark, awkward_folder):
    publish(Warehouse.trial(spark, awkward_folder), "viewed", 2026)
    for view in VIEWS:
        assert_matches_sql(
            spark.newSession().table(f"viewed.{view}"),
            connect_duckdb(awkward_folder),
            expected_sql(view),
        )


def test_publish_rejects_concurrent_writes_with_the_same_version(spark, warehouse):
    warehouse.create(schema.GENRES)
    for load_id in ("one", "other"):
        create_df(spark, "genres", [(1, load_id)]).write.parquet(
            f"{warehouse.location}/genres/00000002.append.{load_id}"
        )
    with pytest.raises(RuntimeError, match="wrote genres at once"):
        publish(warehouse, "raced")


def test_enforce_constraints_keeps_non_quarantined_rows_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    cli.main(["enforce", awkward_folder, first.location, "once"])
    quarantine_counts = Counter(
        target for (target,) in rows(first.read(schema.QUARANTINE), "target")
    )
    for table in EXPORTED_TABLES:
        source_rows = Counter(rows(read_exported_rows(spark, awkward_folder, table)))
        valid_rows = Counter(rows(first.read(table)))
        assert (
            valid_rows <= source_rows
            and (source_rows - valid_rows).total() == quarantine_counts[table.name]
        )
    enforce_constraints(
        second, {table: first.read(table) for table in EXPORTED_TABLES}, "again"
    )
    assert second.read(schema.QUARANTINE).isEmpty()


def test_strict_mode_rejects_all_nominations_if_any_line_is_invalid(
    spark, awkward_folder
):
    warehouse = Warehouse.trial(spark, awkward_folder)
    with pytest.raises(ConstraintError):
        insert_lines(
            warehouse,
            schema.NOMINATIONS,
            read_input(spark, awkward_folder, "nomination_feed"),
        )
    assert (
        warehouse.current_writes(schema.NOMINATIONS)
        == warehouse.current_writes(schema.QUARANTINE)
        == []
    )


def test_export_round_trips_all_tables_and_writes_empty_feeds(
    spark, awkward_folder, tmp_path
):
    source_warehouse = Warehouse.trial(spark, awkward_folder)
    export_dir = str(tmp_path / "exported")
    load_catalog(
        source_warehouse, read_input(spark, awkward_folder, "film_feed"), "catalog"
    )
    export_tables(source_warehouse, export_dir)
    assert not source_warehouse.read(schema.FILMS_COLLECTIONS).isEmpty()
    restored_warehouse = Warehouse.trial(spark, export_dir)
    assert all(
        rows(restored_warehouse.read(table)) == rows(source_warehouse.read(table))
        for table in schema.TABLES
    )
    assert all(
        read_input(spark, export_dir, name).isEmpty()
        for name in (*FEED_SCHEMAS, "countries")
    )


def test_publish_refuses_to_overwrite_an_unrelated_database(stocked):
    with pytest.raises(ValueError, match="something else"):
        publish(stocked, "default")


def test_restarting_after_each_job_applies_lines_exactly_once(
    spark, awkward_folder, warehouse, stop_at
):
    def run():
        return run_all_loads(
            spark, awkward_folder, warehouse.location, 2026, "restarted"
        )

    for table in (
        schema.FILMS,
        schema.REVENUE_REPORTS,
        schema.REVENUE_REPORTS,
        schema.NOMINATIONS,
    ):
        with pytest.raises(stop_at(table, after=True)):
            run()
    connection = connect_duckdb(awkward_folder)
    assert_matches_sql(run(), connection, expected_sql("seasonal_gross_after_loads"))
    for name, _, row_count in connection.execute(
        expected_sql("loaded_catalog_sizes")
    ).fetchall():
        assert spark.table(f"restarted.{name}").count() == row_count
    assert spark.table("restarted.awards").isEmpty()
    rejected = rows(warehouse.read(schema.QUARANTINE).filter("line_id IS NOT NULL"))
    assert len(rejected) == len(set(rejected)) > 0
    assert rows(spark.table("restarted.quarantine")) == rows(
        warehouse.read(schema.QUARANTINE)
    )
    assert_matches_sql(
        summarize_quarantine(warehouse, "restarted"),
        connection,
        expected_sql("rejects_by_reason"),
    )


def test_cli_loads_each_feed(spark, awkward_folder, warehouse, tmp_path):
    revenue_dir = str(tmp_path / "inbox")
    awards_dir = str(tmp_path / "deliveries")
    read_input(spark, awkward_folder, "revenue_feed").write.parquet(revenue_dir)
    write_csv(read_input(spark, awkward_folder, "awards"), awards_dir)
    cli.main(["create", awkward_folder, warehouse.location])
    for table, command, *arguments in (
        (
            schema.FILMS,
            "load-catalog",
            f"{awkward_folder}/film_feed.parquet",
            "december",
        ),
        (schema.REVENUE_REPORTS, "load-revenue", revenue_dir, "december"),
        (schema.NOMINATIONS, "import-awards", awards_dir, "december", "--preview"),
        (
            DAILY_ARRIVALS,
            "stream",
            revenue_dir,
            str(tmp_path / "checkpoint"),
            "arrivals",
        ),
    ):
        count_before = warehouse.read(table).count()
        cli.main([command, warehouse.location, *arguments])
        assert warehouse.read(table).count() > count_before


def test_cli_end_to_end(spark, awkward_folder, tmp_path, capsys):
    location, export_dir, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "exported", "found")
    )
    cli.main(["create", awkward_folder, location])
    cli.main(["export", location, export_dir])
    for table in EXPORTED_TABLES:
        assert rows(read_input(spark, export_dir, table.name)) == rows(
            read_input(spark, awkward_folder, table.name)
        )
    cli.main(["--output", output_dir, "search", location, "МАЯ_", "--wildcards"])
    titles = rows(spark.read.parquet(output_dir), "title", "original_title")
    assert titles and all("маяк" in " ".join(pair).lower() for pair in titles)
    cli.main(["query", export_dir, "seasonal_gross"])
    cli.main(
        [
            "sql",
            location,
            "SELECT 'films: ' || count(*) FROM films JOIN search_by_film_name('') USING (film_id)",
        ]
    )
    cli.main(["list"])
    cli.main(["audit", location])
    stdout = capsys.readouterr().out
    assert (
        "Winter" in stdout
        and "films: 21" in stdout
        and "import_awards" in stdout
        and "orphan_rows" in stdout
    )
