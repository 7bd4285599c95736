"""Tests for country name normalization and partner report reconciliation. Norland and similar names are fictional."""

import datetime

import pytest

from filmlake.expected import expected_sql
from filmlake.plans.revenue import countries, queries
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    connect_duckdb,
    create_df,
    rows,
)


def unified(spark, names=(), series=(), registry_rows=()):
    """Build the country mapping from film countries and revenue series that report the same total on a given day."""
    films = create_df(spark, "films", [dict(country=name) for name in names])
    report_rows = [
        dict(
            film_id=film,
            country=name,
            date=datetime.date(2024, 1, day),
            gross_profit=1,
            gross_up_to_date=day,
        )
        for film, name, days in series
        for day in days
    ]
    reports = create_df(spark, "revenue_reports", report_rows)
    mapping = countries.build_country_mapping(
        [reports], films, create_df(spark, "countries", registry_rows)
    )
    return {
        country: tuple(rest)
        for country, *rest in rows(mapping, "country", "unified_country", "match")
    }


def test_resolves_country_codes_and_localized_names(spark):
    spellings_by_country = {
        "UNITED KINGDOM": [
            "United Kingdom",
            " united  kingdom",
            "U.K.",
            "Great Britain",
            "GB",
        ],
        "UNITED ARAB EMIRATES": ["UAE"],
        "CZECHIA": ["Czech Rep.", "Czech Republic"],
        "TRINIDAD & TOBAGO": ["Trinidad and Tobago"],
        "MEXICO": ["México", "MEX"],
        "GERMANY": ["DE", "DEU", "Deutschland"],
        "RUSSIA": ["RU", "Россия"],
        "UNITED STATES": ["США"],
        **{"AUSTRALIA": ["AUS"], "INDIA": ["IND"], "CHINA": ["CHN"], "JAPAN": ["JPN"]},
        **{
            name: [name]
            for name in (
                "AUSTRIA",
                "INDONESIA",
                "NIGER",
                "NIGERIA",
                "AUST.",
                "SUDIA",
                "",
            )
        },
    }
    expected = {
        spelling: name
        for name, spellings in spellings_by_country.items()
        for spelling in spellings
    }
    assert {
        spelling: name for spelling, (name, _) in unified(spark, expected).items()
    } == expected


def test_links_names_sharing_a_series_and_ignores_coincidental_matches(spark):
    series = [
        ("a", name, (1, 2, 3)) for name in ("Alba", "Midland", "Zeta", "Midland")
    ] + [("a", "Sudia", (4, 5, 6))]
    mapping = unified(spark, series=series)
    assert mapping == {
        **dict.fromkeys(("Alba", "Midland", "Zeta"), ("MIDLAND", "series")),
        "Sudia": ("SUDIA", "unknown"),
    }


def test_series_matching_never_merges_two_known_countries(spark):
    series = [("a", name, (1, 2, 3)) for name in ("Netherlands", "Belgium", "Benelux")]
    series += [("b", "Spain", (1, 2, 3)), ("b", "Elsewhere", (1, 2, 3))]
    series += [("c", "Italy", (7, 8)), ("c", "Elsewhere", (7, 8))]
    mapping = unified(spark, series=[*series, ("b", "Hispania", (2, 3, 4))])
    assert mapping.pop("Hispania") == ("SPAIN", "series")
    assert all(name == spelling.upper() for spelling, (name, _) in mapping.items())


def test_registry_takes_precedence_and_handles_alias_conflicts(spark):
    registry_rows = [
        (1, "Norland", "Норландия", "DE", "NOR", ["Old Union", "Sudia", None]),
        (2, "Sudia", None, None, "SUD", ["Old Union", "NOR"]),
        (3, "Russian Federation", None, None, None, None),
    ]
    expected = {
        "DE": "NORLAND",
        "n.o.r.": "NORLAND",
        "Norl.": "NORLAND",
        "Sudia": "SUDIA",
        "FR": "FR",
    }
    expected |= {
        "Old Union": "OLD UNION",
        "RU": "RUSSIAN FEDERATION",
        "Франция": "FRANCE",
    }
    mapping = unified(
        spark,
        expected,
        [("a", name, (1, 2, 3)) for name in ("Sudia", "Old Union")],
        registry_rows,
    )
    assert {spelling: name for spelling, (name, _) in mapping.items()} == expected
    assert [mapping[spelling][1] for spelling in ("DE", "Norl.", "Old Union")] == [
        "listed",
        "abbreviation",
        "ambiguous",
    ]


@pytest.mark.parametrize("tables", ["awkward_folder", "skewed_folder", "sf0.01"])
def test_reconciliation_matches_reference_sql(request, spark, tables):
    data_dir = (
        request.getfixturevalue(tables)
        if tables.endswith("folder")
        else get_data_dir(tables)
    )
    connection = connect_duckdb(data_dir).register(
        "country_names", queries.unify_country_names(spark, data_dir).toArrow()
    )
    result = queries.reconcile_partner_reports(spark, data_dir)
    assert_matches_sql(result, connection, expected_sql("reconciled_runs"))


def test_nearly_all_partner_reports_map_to_a_registered_country(spark):
    data_dir = get_data_dir("sf0.1")
    connection = connect_duckdb(data_dir).register(
        "names", queries.unify_country_names(spark, data_dir).toArrow()
    )
    is_registered = "unified_country IN (SELECT upper(name_eng) FROM countries)"
    match_rate_sql = f"SELECT avg(({is_registered})::INTEGER) FROM partner_reports JOIN names USING (country)"
    assert connection.execute(match_rate_sql).fetchall()[0][0] > 0.95
    renamed_sql = "FROM revenue_reports JOIN names USING (country) WHERE unified_country <> upper(trim(country))"
    assert connection.execute(renamed_sql).fetchall() == []
    assert connection.execute(
        "FROM names WHERE country = 'Other Territories' AND match = 'unknown'"
    ).fetchall()
