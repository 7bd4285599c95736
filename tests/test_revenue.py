"""Tests for monthly and seasonal gross calculations and the revenue load jobs."""

import datetime
import json

import pytest

from filmlake.operators.constraints import ConstraintError
from filmlake.plans.revenue import gross, monthly_table, quality, queries
from filmlake.plans.revenue.corrections import correct_reports
from filmlake.plans.revenue.ingest import ingest_reports
from filmlake.schema import FEED_LINEAGE_COLUMNS, FILMS, QUARANTINE, REVENUE_REPORTS
from filmlake.sources.inputs import read_input
from filmlake.sources.warehouse import Warehouse
from tests.support import create_df, rows

# (film_id, year, week, gross_profit, gross_up_to_date), where the last value is the running total.
REVENUE_SERIES = [
    ("a", 2023, 1, 100, 100),
    ("a", 2023, 5, 50, 180),
    ("a", 2023, 6, 40, 260),
    ("a", 2023, 10, 7, 255),
    ("a", 2023, 14, 3, 255),
    ("a", 2023, 23, 9, 300),
    ("a", 2023, 49, 20, 400),
    ("a", 2024, 1, 30, 450),
    ("b", 2023, 52, 10, 10),
    ("b", 2023, 53, 5, 15),
]

BASE_REPORT = dict(
    film_id="a",
    country="Norland",
    year=2023,
    week=1,
    gross_profit=1,
    gross_up_to_date=1,
)


def make_timestamp(day: int) -> datetime.datetime:
    return datetime.datetime(2021, 1, day)


def make_feed_record(line_id: int, op: str, **overrides) -> dict:
    return {
        **BASE_REPORT,
        "line_id": line_id,
        "op": op,
        "received_at": make_timestamp(line_id),
        **overrides,
    }


@pytest.fixture
def series(spark):
    columns = ("film_id", "year", "week", "gross_profit", "gross_up_to_date")
    return create_df(
        spark,
        "revenue_reports",
        [{**BASE_REPORT, **dict(zip(columns, report))} for report in REVENUE_SERIES],
    )


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.create(FILMS, create_df(spark, "films", [dict(film_id="a")]))
    warehouse.create(
        REVENUE_REPORTS,
        create_df(
            spark,
            "revenue_reports",
            [{**BASE_REPORT, "id": report_id} for report_id in (1, 2, 3, 7)],
        ),
    )
    return warehouse


def test_monthly_gross_handles_increasing_decreasing_and_flat_totals_and_gaps(series):
    assert rows(gross.monthly_gross(series).drop("country")) == [
        ("a", 2023, 1, 180),
        ("a", 2023, 2, 80),
        ("a", 2023, 3, 7),
        ("a", 2023, 4, None),
        ("a", 2023, 6, 300),
        ("a", 2023, 12, 400),
        ("a", 2024, 1, 450),
        ("b", 2023, 1, 15),
        ("b", 2023, 12, 10),
    ]


def test_continuous_gross_spans_gaps_and_year_boundaries(series):
    monthly_rows = rows(gross.compute_continuous_monthly_gross(series))
    assert [row[-1] for row in monthly_rows] == [180, 80, 7, 0, 45, 100, 50, 10, 5]
    assert monthly_rows[-1] == ("b", "NORLAND", 2024, 1, 5)


def test_seasonal_view_is_in_calendar_order_with_nulls_instead_of_zeros(spark, series):
    gross.register_views(series, 2024)
    assert spark.sql("SELECT * FROM seasonal_gross").collect() == [
        ("Winter", None, None, None, 685, 450),
        ("Spring", None, None, None, 7, None),
        ("Summer", None, None, None, 300, None),
    ]


def test_seasonal_gross_defaults_to_current_year_and_excludes_invalid_week_revenue(
    spark,
):
    current_year_report = {**BASE_REPORT, "year": datetime.date.today().year}
    reports_df = create_df(
        spark,
        "revenue_reports",
        [{**current_year_report, "week": 0}, {**current_year_report, "week": 40}],
    )
    seasonal_df = gross.seasonal_gross(gross.monthly_gross(reports_df))
    assert seasonal_df.select("season", "current_year").collect() == [
        ("Winter", None),
        ("Autumn", 1),
    ]


def test_ingest_fills_defaults_assigns_ids_and_quarantines_invalid_records(
    spark, stocked
):
    records = [
        make_feed_record(
            1,
            "insert",
            year=None,
            week=None,
            date=datetime.date(2021, 4, 1),
            day_of_week="Monday",
        ),
        make_feed_record(2, "insert", id=7),
        make_feed_record(3, "insert", id=20, gross_profit=-1),
        make_feed_record(4, "insert", id=20, day_of_week="Monday"),
        make_feed_record(5, "insert", id=20),
        make_feed_record(6, "insert", film_id="unknown"),
    ]
    feed_df = create_df(spark, "revenue_feed", records * 2)
    inserted_df = ingest_reports(stocked, feed_df, "first")
    assert rows(
        inserted_df,
        "line_id",
        "id",
        "year",
        "week",
        "day_of_week",
        "currency",
        "created_at",
    ) == [
        (1, 21, 2021, 0, "Thursday", "USD", make_timestamp(1)),
        (4, 20, 2023, 1, None, "USD", make_timestamp(4)),
    ]
    assert ingest_reports(stocked, feed_df, "second").isEmpty()
    assert stocked.read(REVENUE_REPORTS).count() == 6
    rejected_rows = rows(stocked.read(QUARANTINE), "line_id", "reason", "record")
    assert [row[1] for row in rejected_rows] == [
        "duplicate",
        "invalid gross_profit",
        "duplicate",
        "unknown film_id",
    ]
    assert json.loads(rejected_rows[1][2])["gross_profit"] == -1


@pytest.mark.parametrize(
    ("job", "op"), [(ingest_reports, "insert"), (correct_reports, "update")]
)
def test_strict_load_writes_nothing_if_any_record_is_invalid(spark, stocked, job, op):
    feed_df = create_df(
        spark,
        "revenue_feed",
        [
            make_feed_record(1, op, id=1 if op == "update" else None),
            make_feed_record(2, op, id=2, week=-1),
        ],
    )
    with pytest.raises(ConstraintError, match="invalid week"):
        job(stocked, feed_df, "strict", strict=True)
    assert len(stocked.current_writes(REVENUE_REPORTS)) == 1
    assert not stocked.current_writes(QUARANTINE)


def test_updated_at_tracks_last_correction_that_changed_a_value(spark, stocked):
    changes = [
        (1, 1),
        (1, 1),
        (2, 9),
        (2, 1),
        (2, 1),
        (3, 5),
        (3, 6),
        (3, 5),
        (3, 5),
        (3, -1),
        (4, 5),
    ]
    records = [
        make_feed_record(line_id, "update", id=report_id, week=week)
        for line_id, (report_id, week) in enumerate(changes, start=1)
    ]
    expected = [
        (1, 1, None),
        (2, 1, make_timestamp(4)),
        (3, 5, make_timestamp(8)),
        (7, 1, None),
    ]
    for load_name in ("first", "second"):
        correct_reports(
            stocked, create_df(spark, "revenue_feed", reversed(records)), load_name
        )
        assert (
            rows(stocked.read(REVENUE_REPORTS), "id", "week", "updated_at") == expected
        )
        assert rows(stocked.read(QUARANTINE), "line_id", "reason") == [
            (10, "invalid week"),
            (11, "unknown id"),
        ]


def test_incremental_monthly_refresh_matches_full_rebuild(spark, awkward_folder):
    warehouse = Warehouse.trial(spark, awkward_folder)
    feed_df = read_input(spark, awkward_folder, "revenue_feed")
    # Add a series with a single report, which a correction then moves to another year.
    warehouse.append(
        REVENUE_REPORTS,
        create_df(spark, "revenue_reports", [{**BASE_REPORT, "id": 5001}]),
    )
    feed_df = feed_df.union(
        create_df(
            spark, "revenue_feed", [make_feed_record(7, "update", id=5001, year=2022)]
        )
    )
    monthly_table.rebuild_monthly_table(warehouse, warehouse.read(REVENUE_REPORTS))
    correct_reports(warehouse, feed_df, "correct")
    ingest_reports(warehouse, feed_df, "ingest")
    changes_df = monthly_table.refresh_monthly_table(
        warehouse, monthly_table.get_affected_series(warehouse, "correct", "ingest")
    )
    assert set(rows(changes_df, "outcome")) == {("added",), ("changed",), ("removed",)}
    refreshed_rows = rows(warehouse.read(monthly_table.MONTHLY_TABLE))
    assert refreshed_rows == rows(
        monthly_table.rebuild_monthly_table(warehouse, warehouse.read(REVENUE_REPORTS))
    )


def test_repairs_modify_only_returned_rows_and_are_idempotent(spark, awkward_folder):
    original_df = read_input(spark, awkward_folder, "revenue_reports")
    for repair, retains_rows in (
        (quality.backfill_weekdays, True),
        (quality.deduplicate_reports, False),
    ):
        warehouse = Warehouse.trial(spark, awkward_folder)
        affected_ids = rows(repair(warehouse), "id")
        repaired_df = warehouse.read(REVENUE_REPORTS).drop(*FEED_LINEAGE_COLUMNS)
        assert (
            affected_ids
            and rows(original_df.exceptAll(repaired_df), "id") == affected_ids
        )
        assert rows(repaired_df.exceptAll(original_df), "id") == (
            affected_ids if retains_rows else []
        )
        assert repair(warehouse).isEmpty()


def test_normalized_country_names_merge_split_series(spark, awkward_folder):
    trimmed_df = read_input(spark, awkward_folder, "revenue_reports").replace(
        "NORLAND ", "NORLAND"
    )
    assert rows(queries.monthly_gross_unified(spark, awkward_folder)) == rows(
        gross.compute_continuous_monthly_gross(trimmed_df)
    )
