"""The streams: their results, and that a crash or another cut into batches changes nothing."""

import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from filmlake.expected import expected_sql
from filmlake.plans.revenue import monthly_table
from filmlake.plans.revenue.corrections import CORRECTABLE_COLUMNS, correct_reports
from filmlake.plans.revenue.gross import MONTH_KEY
from filmlake.plans.revenue.ingest import INSERTED_COLUMNS
from filmlake.schema import NOMINATIONS, QUARANTINE, REVENUE_REPORTS
from filmlake.sources.awards_csv import write_csv
from filmlake.sources.inputs import read_input
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming import awards, monitors, queries, ratings, revenue
from filmlake.streaming.runner import replay_feed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    sort_rows,
    rows,
    sum_scan_metric,
)

# Per stream: its feed, its target, the part of the target to compare, and the SQL for that part.
STREAM_CASES = {
    revenue.start_ingest: (
        "revenue_feed",
        REVENUE_REPORTS,
        lambda table: table.filter("line_id IS NOT NULL")
        .select(INSERTED_COLUMNS)
        .drop("id"),
        expected_sql("streamed_reports"),
    ),
    revenue.start_corrections: (
        "revenue_feed",
        REVENUE_REPORTS,
        lambda table: table.filter("correction_line_id IS NOT NULL").selectExpr(
            "id", "correction_line_id AS line_id", "film_id", *CORRECTABLE_COLUMNS
        ),
        expected_sql("winning_corrections"),
    ),
    revenue.start_monthly_gross: (
        "revenue_feed",
        monthly_table.MONTHLY_TABLE,
        lambda table: table.select(*MONTH_KEY, "monthly_gross"),
        expected_sql("streamed_monthly_gross"),
    ),
    monitors.start_daily_arrivals: (
        "revenue_feed",
        monitors.DAILY_ARRIVALS,
        None,
        expected_sql("daily_arrivals"),
    ),
    monitors.start_alerts: (
        "revenue_feed",
        monitors.TOTAL_ALERTS,
        None,
        expected_sql("falling_total_alerts"),
    ),
    ratings.start_latest_scores: (
        "film_feed",
        ratings.LATEST_SCORES,
        None,
        expected_sql("latest_scores"),
    ),
}


@pytest.mark.parametrize("start", STREAM_CASES, ids=lambda start: start.__name__)
def test_a_stream_survives_a_crash_and_reversed_and_resent_lines(
    spark, awkward_folder, tmp_path, stop_at, start
):
    feed_name, target, part, sql = STREAM_CASES[start]
    warehouse = Warehouse.trial(spark, awkward_folder)
    feed = read_input(spark, awkward_folder, feed_name)
    inbox = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")

    def deliver(lines):
        feed.filter(lines).write.mode("append").parquet(inbox)
        start(
            warehouse, spark.readStream.schema(feed.schema).parquet(inbox), checkpoint
        ).awaitTermination()

    deliver("line_id > 110")
    stop_at(target, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        deliver("line_id BETWEEN 50 AND 130")
    deliver("line_id < 70")
    table = warehouse.read(target)
    assert_matches_sql(
        part(table) if part else table, connect_duckdb(awkward_folder), sql
    )
    rejected = rows(warehouse.read(QUARANTINE), "line_id")
    assert len(rejected) == len(set(rejected)) and bool(rejected) == (
        target is REVENUE_REPORTS
    )


def test_streamed_reports_get_distinct_ids_above_the_stored_ones(spark, awkward_folder):
    added = queries.stream_revenue_ingest(spark, awkward_folder)
    tables = connect_duckdb(awkward_folder)
    assert_matches_sql(added.drop("id"), tables, STREAM_CASES[revenue.start_ingest][-1])
    ((last_id,),) = tables.execute("SELECT max(id) FROM revenue_reports").fetchall()
    ids = [id for (id,) in rows(added, "id")]
    assert ids == list(range(last_id + 1, last_id + 1 + len(ids)))


def test_one_stream_can_both_correct_and_add(spark, awkward_folder):
    warehouse = Warehouse.trial(spark, awkward_folder)
    replay_feed(
        read_input(spark, awkward_folder, "revenue_feed"),
        partial(revenue.start_feed, warehouse),
        deliveries=2,
    )
    for _, target, part, sql in (
        STREAM_CASES[revenue.start_ingest],
        STREAM_CASES[revenue.start_corrections],
    ):
        assert_matches_sql(
            part(warehouse.read(target)), connect_duckdb(awkward_folder), sql
        )


def import_batches_with_duckdb(folder):
    """Import the deliveries in turn with DuckDB: the rows added, and the nominations at the end."""
    tables, added = connect_duckdb(folder), []
    for name in ("award_categories", "nominations"):
        tables.execute(
            f"DROP VIEW {name}; CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'"
        )
    for (day,) in tables.execute(
        "SELECT DISTINCT delivered_on FROM awards ORDER BY 1"
    ).fetchall():
        tables.execute(
            f"CREATE OR REPLACE VIEW awards AS FROM '{folder}/awards.parquet' WHERE delivered_on = '{day}'"
        )
        added += [
            (day, *row[:-1])
            for row in tables.execute(expected_sql("imported_nominations")).fetchall()
        ]
        tables.execute(
            f"INSERT INTO award_categories BY NAME ({expected_sql('added_categories')})"
        )
        tables.execute(
            f"INSERT INTO nominations BY NAME ({expected_sql('added_nomination_rows')})"
        )
    return added, sort_rows(tables.execute("FROM nominations").fetchall())


def test_deliveries_are_imported_one_by_one(spark, awkward_folder):
    added, _ = import_batches_with_duckdb(awkward_folder)
    assert len({row[0] for row in added}) > 1
    assert_same_rows(
        queries.stream_awards_import(spark, awkward_folder).collect(), added
    )


def test_deliveries_that_wait_together_stay_apart_also_after_a_crash(
    spark, awkward_folder, tmp_path, stop_at
):
    warehouse = Warehouse.trial(spark, awkward_folder)
    inbox = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")
    write_csv(read_input(spark, awkward_folder, "awards"), inbox, by_delivery=True)
    for folder in (tmp_path / "inbox").glob("delivered_on=*"):
        (folder / awards.COMPLETION_MARKER).touch()
    stop_at(NOMINATIONS, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        awards.start_import(warehouse, inbox, checkpoint).awaitTermination()
    awards.start_import(warehouse, inbox, checkpoint).awaitTermination()
    added, stored = import_batches_with_duckdb(awkward_folder)
    assert rows(warehouse.read(NOMINATIONS)) == stored
    assert warehouse.read(awards.NOMINATION_DELIVERIES).count() == len(added)


def test_a_delivery_in_two_parts_with_a_malformed_record_loads_like_a_whole_one(
    spark, awkward_folder, tmp_path
):
    warehouse = Warehouse.trial(spark, awkward_folder)
    feed = read_input(spark, awkward_folder, "awards")
    inbox = tmp_path / "inbox"
    first = feed.filter("delivered_on = '2026-10-05'")

    def look():
        awards.start_import(
            warehouse, str(inbox), str(tmp_path / "checkpoint")
        ).awaitTermination()

    folder = inbox / "delivered_on=2026-10-05"
    write_csv(first.filter("const LIKE 'zt%'"), str(folder))
    awards.write_delivery(
        feed.filter("delivered_on = '2026-11-05'"), str(inbox), "2026-11-05"
    )
    look()
    write_csv(
        first.filter("(const LIKE 'zt%') IS NOT TRUE").coalesce(1),
        str(tmp_path / "rest"),
    )
    # The last record is corrupted on purpose for the test.
    rest = (
        next((tmp_path / "rest").glob("*.csv")).read_bytes()
        + b"zv1,Harbour,Gull,n/a"
        + b"," * 17
        + b"\n"
    )
    (folder / "rest.csv").write_bytes(rest)
    look()
    assert warehouse.current_writes(NOMINATIONS) == []
    (folder / awards.COMPLETION_MARKER).touch()
    look()
    assert (
        rows(warehouse.read(NOMINATIONS))
        == import_batches_with_duckdb(awkward_folder)[1]
    )
    ((record,),) = rows(
        warehouse.read(QUARANTINE).filter("reason = 'malformed'"), "record"
    )
    assert "n/a" in record


def test_a_malformed_record_in_the_streamed_files_is_set_aside(
    spark, small_folder, tmp_path
):
    warehouse = Warehouse.trial(spark, small_folder)
    folder = tmp_path / "inbox" / "delivered_on=2026-10-05"
    folder.mkdir(parents=True)
    # The second record is corrupted on purpose for the test.
    records = (
        f"zv1,Harbour,Gull,{year},,,Best Film,,,,,,,TRUE,TRUE,,,,,tt1,"
        for year in ("year", 2024, "n/a")
    )
    (folder / "awards.csv").write_text("\n".join(records))
    (folder / awards.COMPLETION_MARKER).touch()
    awards.start_import(
        warehouse, str(folder.parent), str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert rows(warehouse.read(NOMINATIONS), "film_id", "year") == [
        ("ff00000001", 2024)
    ]
    assert rows(warehouse.read(QUARANTINE), "target", "reason") == [
        ("awards", "malformed")
    ]


def test_state_is_kept_in_rocksdb_and_checkpointed_as_changes(
    spark, awkward_folder, warehouse, tmp_path
):
    feed = read_input(spark, awkward_folder, "revenue_feed")
    feed.write.parquet(str(tmp_path / "inbox"))
    stream = spark.readStream.schema(feed.schema).parquet(str(tmp_path / "inbox"))
    query = monitors.start_daily_arrivals(
        warehouse, stream, str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert all(
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    assert list((tmp_path / "checkpoint").rglob("*.changelog"))


@pytest.mark.parametrize(
    ("table", "op", "load_batch"),
    [
        (REVENUE_REPORTS, "update", correct_reports),
        (monthly_table.MONTHLY_TABLE, "insert", monthly_table.add_reports),
        (monitors.SEEN_TOTALS, "insert", monitors.raise_alerts),
    ],
    ids=["corrections", "monthly_gross", "alerts"],
)
def test_a_small_batch_skips_the_files_of_other_keys(
    spark, warehouse, configure, monkeypatch, table, op, load_batch
):
    for first in range(0, 1000, 100):
        keys = spark.range(first, first + 100, numPartitions=1).selectExpr(
            "id", "printf('ff%03d', id) AS film_id"
        )
        warehouse.append(
            table,
            keys.selectExpr("*", "id AS line_id", "'X' AS country", "2024 AS year"),
        )
    line = dict(
        line_id=5000,
        op=op,
        id=250,
        film_id="ff250",
        country="X",
        year=2024,
        week=1,
        gross_profit=1,
    )
    batch = create_df(
        spark,
        "revenue_feed",
        [dict(line, gross_up_to_date=1, date=datetime.date(2024, 1, 8))],
    )
    read, write = [], DataFrameWriter.parquet
    configure({"spark.sql.adaptive.enabled": "false"})

    def counted_write(writer, path):
        read.append(sum_scan_metric(writer._df, table.name))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted_write)
    load_batch(warehouse, batch, "small")
    # One of the ten files, once. The few rows beyond it are the batch's own.
    assert 100 <= sum(read) < 105
