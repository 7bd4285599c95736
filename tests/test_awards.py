"""Tests for the awards import, using a small hand-written feed."""

import datetime

import pytest

from filmlake.plans.awards.categories import (
    NAME_COLUMNS,
    insert_categories,
    with_category_names,
)
from filmlake.plans.awards.load import delete_nominations, import_awards, preview
from filmlake.schema import (
    AWARD_CATEGORIES,
    AWARDS,
    FILMOGRAPHY,
    NOMINATIONS,
    PERSONS,
    QUARANTINE,
)
from filmlake.sources.warehouse import Warehouse
from tests.support import create_df, rows

BEST_ACTOR_RECORD = ("Gull", "Best Actor", 2022, "FALSE", "FALSE", "tt1")

# Fields: award, category, year, winner flag, primary flag, external ID. All records belong to one fictional festival.
FEED_RECORDS = [
    ("Gull", "Best Film", 2022, "TRUE", "TRUE", "tt1"),
    ("Gull", "Best Film", 2022, "TRUE", "TRUE", "tt1"),
    BEST_ACTOR_RECORD,
    ("Gull", "Best Actor", 2022, "FALSE", "TRUE", "nm3"),
    ("gull", "Bést Actor", 2019, "FALSE", "TRUE", "nm1"),
    ("Jury Prize", None, 2022, "False", "True", "tt2"),
    (None, "Best Film", 2022, "TRUE", "TRUE", "tt2"),
    ("Gull", "Best Score", 2022, "TRUE", "TRUE", "tt9"),
    ("Gull", "Best Actor", 2022, "TRUE", "FALSE", "tt3"),
]

EXPECTED_NOMINATIONS = [
    ("ff00000001", "Gull", "Best Actor", "Nominee", "pp00000001"),
    ("ff00000001", "Gull", "Best Actor", "Nominee", "pp00000003"),
    ("ff00000001", "Gull", "Best Film", "Winner", None),
    ("ff00000002", "Harbour - Jury Prize", "Jury Prize", "Nominee", None),
]


@pytest.fixture
def targets(spark, small_folder):
    return Warehouse.trial(spark, small_folder)


def create_awards_batch(spark, records, festival="Harbour"):
    columns = (
        "award_name",
        "category_name",
        "year",
        "is_winner",
        "is_primary",
        "const",
    )
    common_fields = {"event_name": festival, "delivered_on": datetime.date(2026, 10, 5)}
    return create_df(
        spark,
        "awards",
        [{**common_fields, **dict(zip(columns, record))} for record in records],
    )


def collect_nominations_with_names(warehouse, nominations):
    enriched_df = with_category_names(nominations, warehouse.read(AWARD_CATEGORIES))
    return rows(
        enriched_df,
        "film_id",
        "event_award_name",
        "category",
        "award_result",
        "person_id",
    )


def test_import_rerun_delete_and_reload(spark, targets):
    assert (
        collect_nominations_with_names(
            targets, import_awards(targets, create_awards_batch(spark, FEED_RECORDS))
        )
        == EXPECTED_NOMINATIONS
    )
    assert rows(preview(targets, AWARD_CATEGORIES), "event_id") == [
        (f"ee0000000{id}",) for id in (1, 2, 3, 4)
    ]
    assert rows(preview(targets, NOMINATIONS, rows=2), "nomination_id") == [
        ("ec00000001",),
        ("ec00000002",),
    ]
    assert targets.read(AWARDS).isEmpty()

    late_co_nominee = ("Gull", "Best Actor", 2022, "FALSE", "TRUE", "nm2")
    assert import_awards(
        targets, create_awards_batch(spark, [*FEED_RECORDS, late_co_nominee])
    ).isEmpty()

    delete_nominations(targets, create_df(spark, "film_id string", [("ff00000001",)]))
    assert (
        collect_nominations_with_names(
            targets, import_awards(targets, create_awards_batch(spark, FEED_RECORDS))
        )
        == EXPECTED_NOMINATIONS[:3]
    )
    assert (
        collect_nominations_with_names(targets, targets.read(NOMINATIONS))
        == EXPECTED_NOMINATIONS
    )
    assert targets.read(AWARD_CATEGORIES).count() == 4


def test_large_crew_does_not_change_nominees(spark, targets):
    extra_crew_df = spark.range(10, 3000).selectExpr(
        "id",
        "'ff00000001' AS film_id",
        "'pp' || id AS person_id",
        "'nm' || id AS imdb_reference",
    )
    targets.append(PERSONS, extra_crew_df)
    targets.append(FILMOGRAPHY, extra_crew_df)
    assert (
        collect_nominations_with_names(
            targets, import_awards(targets, create_awards_batch(spark, FEED_RECORDS))
        )
        == EXPECTED_NOMINATIONS
    )


def test_match_year_excludes_person_nominated_in_different_year(spark, targets):
    assert (
        collect_nominations_with_names(
            targets,
            import_awards(
                targets, create_awards_batch(spark, FEED_RECORDS), match_year=True
            ),
        )
        == EXPECTED_NOMINATIONS[1:]
    )


def test_retry_after_failure_between_writes_preserves_category_keys(
    spark, targets, stop_at
):
    with pytest.raises(stop_at(NOMINATIONS)):
        import_awards(targets, create_awards_batch(spark, FEED_RECORDS))
    categories = rows(targets.read(AWARD_CATEGORIES))
    assert len(categories) == 4 and targets.read(NOMINATIONS).isEmpty()
    assert (
        collect_nominations_with_names(
            targets, import_awards(targets, create_awards_batch(spark, FEED_RECORDS))
        )
        == EXPECTED_NOMINATIONS
    )
    assert rows(targets.read(AWARD_CATEGORIES)) == categories


def test_conflicts_and_incomplete_rows_are_quarantined(spark, targets):
    winner_records = [
        ("Gull", "Best Actor", 2022, "TRUE", "FALSE", "tt1"),
        ("Gull", "Best Actor", None, "TRUE", "TRUE", "nm3"),
    ]
    inserted_df = import_awards(
        targets,
        create_awards_batch(spark, FEED_RECORDS[2:4] + winner_records).union(
            create_awards_batch(spark, FEED_RECORDS[:1], festival=None)
        ),
    )
    assert collect_nominations_with_names(targets, inserted_df) == [
        ("ff00000001", "Gull", "Best Actor", "Winner", "pp00000003")
    ]
    reasons = [reason for (reason,) in rows(targets.read(QUARANTINE), "reason")]
    assert reasons == ["duplicate of a win", "missing event_name", "missing year"]


def test_direct_inserts_continue_existing_key_sequence(spark, warehouse):
    warehouse.create(
        AWARD_CATEGORIES,
        create_df(
            spark, "award_categories", [("ee00000007", 7, "Bay", "Gull", "Gull")]
        ),
    )
    category_names = [
        ("BAY", "gull", None),
        ("Bay", None, "Film"),
        ("bay", None, "Film"),
        ("Bay", None, None),
    ]
    ddl = ", ".join(f"{name} string" for name in NAME_COLUMNS)
    outcomes_df = insert_categories(
        warehouse, create_df(spark, ddl, category_names), "direct"
    )
    assert [row[-1] for row in rows(outcomes_df)] == [
        "duplicate",
        "missing",
        "added",
        "added",
    ]
    assert rows(warehouse.read(AWARD_CATEGORIES), "event_id", "id") == [
        (f"ee0000000{id}", id) for id in (7, 8, 9)
    ]
