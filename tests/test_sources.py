"""Tests for the warehouse, scratch storage and the CSV feed."""

import datetime
import os
import random
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col

from filmlake.plans.awards.staging import count_delivery_outcomes, validate_and_stage
from filmlake.plans.database.edits import insert_rows
from filmlake.schema import AWARDS, GENRES, QUARANTINE, REVENUE_REPORTS
from filmlake.session import run_concurrently
from filmlake.sources import warehouse as warehouse_module
from filmlake.sources.awards_csv import round_trip_csv, read_csv
from filmlake.sources.scratch import materialize, get_scratch_root, temporary_scratch
from filmlake.sources.warehouse import Warehouse
from tests.support import create_df, write_input_tables, rows, sum_scan_metric


def create_genres_df(spark, *records):
    return create_df(spark, "genres", records)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_writes_are_applied_in_order(spark, warehouse):
    assert rows(warehouse.read(GENRES)) == []
    warehouse.append(GENRES, create_genres_df(spark, (1, "a"), (2, "b")))
    warehouse.merge(
        GENRES,
        create_genres_df(spark, (1, "A"), (2, None), (3, "c")),
        deleted=col("name").isNull(),
    )
    warehouse.merge(GENRES, create_genres_df(spark, (1, "AA")), "second")
    warehouse.append(GENRES, create_genres_df(spark, (2, "again")))
    assert rows(warehouse.read(GENRES)) == [(1, "AA"), (2, "again"), (3, "c")]
    assert rows(warehouse.read(GENRES, before="second")) == [(1, "A"), (3, "c")]
    warehouse.replace(GENRES, warehouse.read(GENRES).filter("id > 1"))
    assert rows(Warehouse(spark, warehouse.location).read(GENRES)) == [
        (2, "again"),
        (3, "c"),
    ]
    warehouse.truncate(GENRES)
    assert (rows(warehouse.read(GENRES)), warehouse.read(GENRES).columns) == (
        [],
        GENRES.columns,
    )


def test_named_load_is_idempotent_until_table_is_recreated(spark, warehouse):
    warehouse.append(GENRES, create_genres_df(spark, (1, "a")), "monday")
    warehouse.compact(GENRES)
    assert rows(
        warehouse.append(GENRES, create_genres_df(spark, (2, "b")), "monday")
    ) == [(1, "a")]
    assert rows(warehouse.read(GENRES)) == [(1, "a")]
    warehouse.create(GENRES)
    warehouse.append(GENRES, create_genres_df(spark, (2, "b")), "monday")
    assert rows(warehouse.read(GENRES)) == [(2, "b")]
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(GENRES, create_genres_df(spark), "../elsewhere")


def test_uncommitted_write_is_invisible_and_does_not_block_retry(spark, warehouse):
    warehouse.create(GENRES, create_genres_df(spark, (1, "old")))
    uncommitted_writer = create_genres_df(spark, (9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{warehouse.location}/genres/00000002.replace.monday")
    failing_df = spark.range(9).selectExpr(
        "id", "if(id < 8, 'x', raise_error('lost')) AS name"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(GENRES, failing_df, "monday")
    assert rows(warehouse.read(GENRES)) == [(1, "old")]
    warehouse.replace(GENRES, create_genres_df(spark, (2, "new")), "monday")
    assert rows(warehouse.read(GENRES)) == [(2, "new")]


def test_merges_are_compacted_at_live_write_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_LIVE_WRITES", 3)
    for version in range(4):
        warehouse.merge(
            GENRES, create_genres_df(spark, (1, str(version)), (version + 2, "x"))
        )
    assert [write.mode for write in warehouse.current_writes(GENRES)] == [
        "replace",
        "merge",
    ]
    assert rows(warehouse.read(GENRES)) == [
        (1, "3"),
        (2, "x"),
        (3, "x"),
        (4, "x"),
        (5, "x"),
    ]


def test_concurrent_appends_get_unique_sequence_numbers(spark, warehouse):
    barrier = Barrier(4)

    def append(genre_id):
        thread_warehouse = Warehouse(spark, warehouse.location)
        genres_df = create_genres_df(spark, (genre_id, "x"))
        barrier.wait()
        thread_warehouse.append(GENRES, genres_df)

    run_concurrently(spark, *(partial(append, genre_id) for genre_id in range(4)))
    assert [write.number for write in warehouse.current_writes(GENRES)] == [1, 2, 3, 4]


def test_repeated_appends_stay_below_live_write_limit_without_rewriting_base(
    spark, warehouse
):
    warehouse.create(GENRES, create_genres_df(spark, (-1, "base")), "base")
    for i in range(50):
        warehouse.append(GENRES, create_genres_df(spark, (i, "x")), f"load-{i}")
        assert len(warehouse.current_writes(GENRES)) < warehouse_module.MAX_LIVE_WRITES
    assert warehouse.current_writes(GENRES)[0].load == "base"
    assert rows(
        warehouse.append(GENRES, create_genres_df(spark, (99, "again")), "load-3")
    ) == [(3, "x")]
    assert rows(warehouse.read(GENRES), "id") == list(zip(range(-1, 50)))
    assert rows(warehouse.read(GENRES, before="load-20"), "id") == list(
        zip(range(-1, 20))
    )


def test_compaction_of_merges_deletes_and_appends_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_LIVE_WRITES", 8)
    monkeypatch.setattr(warehouse_module, "MERGED_SHARE_PER_REWRITE", 1)
    rng, expected = random.Random(0), dict.fromkeys(range(4), "base")
    warehouse.create(GENRES, create_genres_df(spark, *expected.items()))
    for step in map(str, range(22)):
        if (key := rng.randrange(6)) not in expected:
            expected[key] = step
            warehouse.append(GENRES, create_genres_df(spark, (key, step)))
        else:
            expected[key] = rng.choice([step, None])
            warehouse.merge(
                GENRES,
                create_genres_df(spark, (key, expected[key])),
                deleted=col("name").isNull(),
            )
        expected = {key: name for key, name in expected.items() if name}
        assert (
            rows(warehouse.read(GENRES)) == sorted(expected.items())
            and len(warehouse.current_writes(GENRES)) < 8
        )


def test_clustering_preserves_rows_and_enables_pruning_by_year(spark, awkward_folder):
    warehouse = Warehouse.trial(spark, awkward_folder)
    for i in range(3):
        warehouse.append(
            REVENUE_REPORTS,
            warehouse.read(REVENUE_REPORTS).filter(col("id") % 30 == 2 * i),
        )
    rows_before = rows(warehouse.read(REVENUE_REPORTS))
    warehouse.cluster(REVENUE_REPORTS)
    reports_df = warehouse.read(REVENUE_REPORTS)
    assert (
        rows(reports_df) == rows_before
        and len(reports_df.inputFiles()) == reports_df.select("year").distinct().count()
    )
    assert (
        sum_scan_metric(reports_df.filter("year = 2024"), "revenue_reports", "numFiles")
        == 1
    )
    film_ids = [report.film_id for report in reports_df.filter("year = 2024").collect()]
    assert film_ids == sorted(film_ids)


def test_task_retry_leaves_no_duplicate_rows_or_id_gaps(spark, warehouse):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    names_df = spark.range(0, 400, 1, 2).selectExpr("string(id) AS name")
    insert_rows(
        warehouse, GENRES, names_df.mapInArrow(fail_first_attempt, names_df.schema)
    )
    assert rows(warehouse.read(GENRES)) == [(i + 1, str(i)) for i in range(400)]


def test_writes_do_not_modify_base_or_previously_written_files(spark, tmp_path):
    base_dir = write_input_tables(tmp_path / "base", genres=[(1, "stored")])
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] {1}"), base_dir)
    warehouse.append(GENRES, create_genres_df(spark, (2, "added")))
    mtimes_before = get_file_mtimes(tmp_path)
    snapshot_df = warehouse.read(GENRES)
    warehouse.truncate(GENRES)
    warehouse.create(GENRES)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert rows(snapshot_df) == [(1, "stored"), (2, "added")]


def test_scratch_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert (
        materialize(spark.range(1))
        .inputFiles()[0]
        .startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")
    )

    def make_unconfigured_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert os.path.isdir(get_scratch_root(make_unconfigured_session("local[2]")))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_unconfigured_session("yarn"))


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    existing_df = materialize(spark.range(2))
    entries_before = set(os.listdir(f"{get_scratch_root(spark)}/filmlake"))
    with temporary_scratch(spark):
        run_concurrently(
            spark, lambda: materialize(existing_df), lambda: materialize(existing_df)
        )
    assert set(os.listdir(f"{get_scratch_root(spark)}/filmlake")) == entries_before
    assert existing_df.count() == 2


CSV_CELL_STRATEGY = (
    st.none() | st.text('a,"\\\r\n \t#я🎬\ufeff', max_size=6) | st.just("NULL")
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            CSV_CELL_STRATEGY, CSV_CELL_STRATEGY, CSV_CELL_STRATEGY, CSV_CELL_STRATEGY
        ),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, records):
    awards_df = create_df(
        spark,
        "awards",
        [dict(zip(("event_id", "name", "const", "notes"), cells)) for cells in records],
    )
    assert rows(round_trip_csv(awards_df)) == rows(awards_df, *AWARDS.columns)


def test_malformed_records_are_quarantined_with_raw_content(spark, warehouse, tmp_path):
    def make_csv_record(**cells):
        return ",".join(
            {"year": "2020", **cells}.get(column, "")
            for column in [*AWARDS.columns, "notes"]
        )

    # Synthetic test data with intentionally invalid records.
    lines = [
        ",".join([*AWARDS.columns, "notes"]),
        make_csv_record(name='"two\nlines"', is_winner="tRue", notes="x" * 999),
        make_csv_record(year=""),
        make_csv_record(year="n/a", is_winner="yes"),
        "too,short",
        make_csv_record(year="1900", is_winner="yes"),
        make_csv_record(is_company='""', const="x" * 61),
        make_csv_record(song_names="x" * 256),
    ]
    delivery_dir = tmp_path / "inbox" / "delivered_on=2026-10-05"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "awards.csv").write_bytes("\r\n".join(lines).encode())
    outcomes_df = count_delivery_outcomes(
        validate_and_stage(warehouse, str(delivery_dir.parent), "october")
    )
    expected_counts = {
        "bad_flag": 1,
        "bad_year": 1,
        "loaded": 2,
        "malformed": 2,
        "too_long": 1,
    }
    assert rows(outcomes_df) == [
        (datetime.date(2026, 10, 5), *outcome_count)
        for outcome_count in expected_counts.items()
    ]
    assert rows(warehouse.read(AWARDS), "year", "name") == [
        (None, None),
        (2020, "two\nlines"),
    ]
    malformed_df = warehouse.read(QUARANTINE).filter("reason = 'malformed'")
    assert {content.strip() for (content,) in rows(malformed_df, "record")} == set(
        lines[3:5]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_csv(spark, str(delivery_dir)).collect()
