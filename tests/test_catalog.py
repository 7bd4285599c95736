"""Tests for film cards, search, the catalog load and key maintenance."""

import pytest
from pyspark.sql.functions import col

from filmlake import schema
from filmlake.expected import expected_sql
from filmlake.operators.constraints import ConstraintError
from filmlake.plans.catalog import duplicates, keys, queries
from filmlake.plans.catalog.load import load_catalog
from filmlake.plans.catalog.search import ALL_FIELDS, register_search_functions, search
from filmlake.plans.integrity.checks import missing_parents
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_df,
    write_input_tables,
    rows,
)


@pytest.fixture(scope="module")
def cards(spark, small_folder):
    return materialize(queries.film_general_info(spark, small_folder))


def collect_film_numbers(df):
    return [int(film_id[2:]) for (film_id,) in rows(df, "film_id")]


def snapshot_tables(warehouse, tables=schema.CATALOG_TABLES):
    return {table.name: rows(warehouse.read(table)) for table in tables}


def test_film_card_names_are_deduplicated_and_sorted(cards):
    assert rows(cards, "film_id", "genres", "directors", "duration") == [
        ("ff00000001", "Comedy, Drama", "Ada Roy, Zoe Lind", "101 мин"),
        ("ff00000002", "Drama", "", "95 мин"),
        ("ff00000003", None, "", "88 мин"),
    ]


@pytest.mark.parametrize(
    ("text", "wildcards", "in_titles", "anywhere"),
    [
        ("k", False, [1], [1, 2]),
        ("МАЯК", False, [1], [1]),
        ("cafe", False, [2], [2]),
        ("s_lt", False, [], []),
        ("s_lt", True, [3], [3]),
        ("CAFE%r", True, [2], [2]),
        (r"s\_lt", True, [], []),
        (r"s\alt", True, [3], [3]),
        ("salt\\", True, [], []),
        ("2022", False, [], [2, 3]),
        ("Roy, Zoe", False, [], [1]),
        ("Orr", False, [], []),
        ("ff0", False, [], []),
        ("Chile%88", True, [], []),
        ("' OR '1'='1", False, [], []),
        (None, True, [], []),
        ("", False, [1, 2, 3], [1, 2, 3]),
    ],
)
def test_python_and_sql_search_return_same_results(
    spark, cards, text, wildcards, in_titles, anywhere
):
    assert collect_film_numbers(search(cards, text, wildcards=wildcards)) == in_titles
    assert collect_film_numbers(search(cards, text, ALL_FIELDS, wildcards)) == anywhere
    cards.createOrReplaceTempView("film_general_info")
    register_search_functions(spark)
    assert (
        collect_film_numbers(
            spark.sql("SELECT * FROM search_by_film_name(?, ?)", [text, wildcards])
        )
        == in_titles
    )
    assert (
        collect_film_numbers(
            spark.sql(
                "SELECT * FROM search_in_film_general_info(?, ?)", [text, wildcards]
            )
        )
        == anywhere
    )


def test_rejects_search_text_over_max_length(spark, cards):
    assert collect_film_numbers(search(cards, "x" * 100)) == []
    with pytest.raises(ValueError, match="100 characters"):
        search(cards, "x" * 101)
    cards.createOrReplaceTempView("film_general_info")
    register_search_functions(spark)
    with pytest.raises(Exception, match="100 characters"):
        spark.sql("SELECT * FROM search_by_film_name(?)", ["x" * 101]).collect()


def test_repeatedly_interrupted_load_matches_uninterrupted_load(
    spark, awkward_folder, stop_at
):
    feed_df = read_input(spark, awkward_folder, "film_feed")
    baseline = Warehouse.trial(spark, awkward_folder)
    interrupted = Warehouse.trial(spark, awkward_folder)
    load_catalog(baseline, feed_df, "december")
    failure_points = [
        (schema.FILMS, False),
        (schema.FILMS, True),
        (schema.PERSONS, True),
        (schema.FILMOGRAPHY, False),
    ]
    for table, after_write in failure_points:
        with pytest.raises(stop_at(table, after_write)):
            load_catalog(interrupted, feed_df, "december")
    load_catalog(interrupted, feed_df, "december")
    tables = (*schema.CATALOG_TABLES, schema.QUARANTINE)
    expected = snapshot_tables(baseline, tables)
    assert snapshot_tables(interrupted, tables) == expected
    assert {row[0] for row in expected.pop("quarantine")} == {
        "films",
        "details",
        "persons",
        "ratings",
    }

    def collect_orphans(before):
        return set(
            rows(
                missing_parents(
                    {
                        table: baseline.read(table, before)
                        for table in schema.CATALOG_TABLES
                    }
                )
            )
        )

    # Collections look up their films through the details table, so they inherit its orphaned references.
    inherited_orphans = {
        ("films_collections", key)
        for table, _, key, _ in collect_orphans("december")
        if table == "details"
    }
    assert {
        (table, key)
        for table, _, key, _ in collect_orphans(None) - collect_orphans("december")
    } <= inherited_orphans
    load_catalog(baseline, feed_df, "under-another-name")
    assert snapshot_tables(baseline) == expected


def test_retry_completes_interrupted_key_swap_without_reverting_it(
    spark, small_folder, stop_at
):
    warehouse = Warehouse.trial(spark, small_folder)
    key_mapping_df = create_df(
        spark,
        "old_key string, new_key string",
        [("ff00000001", "ff00000002"), ("ff00000002", "ff00000001")],
    )
    with pytest.raises(stop_at(schema.DETAILS)):
        keys.cascade_key_updates(warehouse, {schema.FILMS: key_mapping_df}, "swap")
    keys.cascade_key_updates(warehouse, {schema.FILMS: key_mapping_df}, "swap")
    assert [id for _, id in rows(warehouse.read(schema.FILMS), "film_id", "id")] == [
        2,
        1,
        3,
    ]
    assert [row[-1] for row in rows(warehouse.read(schema.DETAILS))] == [
        "tt2",
        "tt1",
        "tt3",
    ]
    assert collect_film_numbers(warehouse.read(schema.FILMOGRAPHY)) == [1, 2, 2, 2]


@pytest.mark.parametrize(
    ("moves", "fault"),
    [
        ([("ff00000001", "ff00000002")], "would not be a unique key"),
        ([("ff00000001", None)], "would not be a unique key"),
        ([("ff00000001", "a"), ("ff00000001", "b")], "is mapped twice"),
        ([("ff00000009", "a")], "is not stored"),
    ],
)
def test_rejects_invalid_key_mapping(spark, small_folder, moves, fault):
    warehouse = Warehouse.trial(spark, small_folder)
    with pytest.raises(ConstraintError, match=fault):
        keys.cascade_key_updates(
            warehouse,
            {schema.FILMS: create_df(spark, "old_key string, new_key string", moves)},
            "m",
        )
    assert not any(warehouse.current_writes(table) for table in schema.TABLES)


def test_restrict_delete_removes_only_unreferenced_persons(spark, small_folder):
    warehouse = Warehouse.trial(spark, small_folder)
    with pytest.raises(ConstraintError, match="pp00000003"):
        keys.restrict_delete(
            warehouse, schema.PERSONS, col("id") > 2, "strict", strict=True
        )
    assert warehouse.read(schema.PERSONS).count() == 4
    outcomes_df = keys.restrict_delete(
        warehouse, schema.PERSONS, col("id") > 2, "lenient"
    )
    assert rows(outcomes_df) == [
        ("pp00000003", 2, 0, "refused"),
        ("pp00000004", 0, 0, "deleted"),
    ]
    assert rows(warehouse.read(schema.PERSONS), "id") == [(1,), (2,), (3,)]


def test_merge_persons_remaps_foreign_keys_and_removes_duplicates(
    spark, awkward_folder
):
    warehouse = Warehouse.trial(spark, awkward_folder)
    survivor_ids = dict(
        rows(duplicates.merge_persons(warehouse, "merge"), "person_id", "survivor_id")
    )
    for table in (schema.FILMOGRAPHY, schema.NOMINATIONS):
        rows_before = rows(warehouse.read(table, before="merge"), "id", "person_id")
        assert rows(warehouse.read(table), "id", "person_id") == [
            (id, survivor_ids.get(key, key)) for id, key in rows_before
        ]
    persons_before = rows(warehouse.read(schema.PERSONS, before="merge"))
    assert survivor_ids and rows(warehouse.read(schema.PERSONS)) == [
        row for row in persons_before if row[0] not in survivor_ids
    ]
    assert duplicates.merged_persons(warehouse.read(schema.PERSONS)).isEmpty()


def test_near_duplicate_detection_has_no_false_positives_and_high_recall(
    spark, awkward_folder, tmp_path
):
    titles = ["The Kestrel Point", "THE KESTREL POINT", "The Kestrel Points", "Salt"]
    duplicate_films = [
        (f"ff{n * 37 % 101:08d}", n, "", titles[n % 4], 2020, "X", 94 + n % 5)
        for n in range(100)
    ]
    for input_dir in (
        awkward_folder,
        get_data_dir("sf0.01"),
        write_input_tables(tmp_path, films=duplicate_films),
    ):
        expected_pairs = (
            connect_duckdb(input_dir)
            .execute(expected_sql("similar_title_pairs"))
            .fetchall()
        )
        actual_pairs = rows(queries.near_duplicate_films(spark, input_dir))
        actual_keys = {pair[:2] for pair in actual_pairs}
        assert_same_rows(
            actual_pairs,
            [
                pair
                for pair in expected_pairs
                if pair[:2] in actual_keys or pair[2] == 1
            ],
        )
        assert len(actual_pairs) >= 0.95 * len(expected_pairs) > 0
