"""Tests for column expressions, checked against Python's datetime and hand-picked values."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, collate, collect_list, expr, lit, struct

from filmlake.functions.dates import (
    WEEKDAYS,
    monday_week,
    season,
    utc_day,
    week_month,
    week_tuesday,
    weekday_name,
)
from filmlake.functions.parsing import parse_field, get_validation_error
from filmlake.functions.text import (
    fold,
    normalize_text_sql,
    like_anywhere,
    prefixed_key,
)
from filmlake.schema import DETAILS, FILMS, RATINGS
from tests.support import create_df


def evaluate_expression(spark, expression, values, value_type="string"):
    results = create_df(
        spark, f"value {value_type}", [(value,) for value in values]
    ).select(expression(col("value")))
    return dict(zip(values, (result for (result,) in results.collect())))


def test_fold_normalizes_case_and_accents_but_preserves_short_i_and_whitespace(spark):
    expected = {
        "Café": "cafe",
        "Cafe\u0301": "cafe",
        "ЁЛКА": "елка",
        "ЧАЙ": "чай",
        "чаи\u0306": "чай",
        "чаи": "чаи",
        " İzmir\t": " izmir\t",
        "Việt": "viet",
        "ΟΔΌΣ": "οδοσ",
        "灯🎬": "灯🎬",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, fold, expected) == expected
    assert (
        evaluate_expression(
            spark, lambda _: expr(normalize_text_sql("value")), expected
        )
        == expected
    )


def test_backslash_escapes_any_character_in_like_patterns(spark):
    patterns = {
        "s_l": "%s_l%",
        r"100\%": r"%100\%%",
        r"\a": "%a%",
        "a\\": r"%a\\%",
        r"\\%": r"%\\%%",
        "": "%%",
    }
    assert evaluate_expression(spark, like_anywhere, patterns) == patterns


def test_prefixed_key_pads_without_truncating(spark):
    expected = {1: "ff00000001", 99_999_999: "ff99999999", 100_000_000: "ff100000000"}
    assert (
        evaluate_expression(
            spark, lambda number: prefixed_key("ff", number), expected, "bigint"
        )
        == expected
    )


def test_weekday_name_and_monday_week_match_datetime_over_thirty_years(spark):
    def expected_week(day):
        iso = day.isocalendar()
        return iso.week if iso.year == day.year else 0 if iso.year < day.year else 53

    days = [
        datetime.date(1999, 12, 1) + datetime.timedelta(offset)
        for offset in range(11_000)
    ]
    assert evaluate_expression(spark, monday_week, days, "date") == {
        day: expected_week(day) for day in days
    }
    expected_names = {None: None, **{day: WEEKDAYS[day.weekday()] for day in days}}
    assert (
        evaluate_expression(spark, weekday_name, expected_names, "date")
        == expected_names
    )


def test_week_tuesday_counts_weeks_from_the_first_sunday(spark):
    def expected_tuesday(year, week):
        first_sunday = next(
            day
            for day in (datetime.date(year, 1, n) for n in range(1, 8))
            if day.weekday() == 6
        )
        return (
            first_sunday + datetime.timedelta(weeks=week - 1, days=2)
            if 1 <= week <= 53
            else None
        )

    year_weeks = [
        (year, week)
        for year in (1901, *range(1995, 2031), 2100, 2155)
        for week in (*range(-1, 56), 2**31 - 1)
    ]
    year, week = col("year"), col("week")
    result = create_df(spark, "year int, week int", year_weeks).select(
        week_tuesday(year, week), week_month(year, week)
    )
    assert result.collect() == [
        (day, day and day.month)
        for day in (expected_tuesday(*pair) for pair in year_weeks)
    ]


def test_week_month_handles_out_of_range_years(spark):
    months = evaluate_expression(
        spark, lambda year: week_month(year, lit(7)), [-(2**31), 0, 2**31 - 1], "int"
    )
    assert set(months.values()) == {2}


def test_maps_months_to_seasons(spark):
    seasons = evaluate_expression(spark, season, [None, *range(1, 13)], "int")
    assert list(seasons.values()) == ["Winter"] * 3 + ["Spring"] * 3 + [
        "Summer"
    ] * 3 + ["Autumn"] * 3 + ["Winter"]


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        -1: datetime.date(1969, 12, 31),
        86_399: datetime.date(1970, 1, 1),
        86_400: datetime.date(1970, 1, 2),
    }
    assert evaluate_expression(spark, utc_day, expected, "bigint") == expected


# Raw feed text mapped to (parsed value, validation error). Many inputs are deliberately malformed.
TEXT_PARSING_CASES = {
    FILMS.field("year"): {
        " 02024 ": (2024, None),
        "0" * 500 + "1901": (1901, None),
        "2156": (None, "range"),
        "-2024": (None, "range"),
        "9" * 5000: (None, "range"),
        "+2024": (None, "type"),
        "2024\n": (None, "type"),
        "2024.0": (None, "type"),
        "": (None, "type"),
        None: (None, None),
    },
    DETAILS.field("budget"): {
        str(2**63 - 1): (2**63 - 1, None),
        str(2**63): (None, "range"),
    },
    RATINGS.field("imdb"): {
        "6.45": (Decimal("6.5"), None),
        "6.44" + "9" * 60: (Decimal("6.4"), None),
        "9.95": (Decimal("10.0"), None),
        "0" * 60 + "10." + "0" * 60: (Decimal("10.0"), None),
        "10." + "0" * 60 + "1": (None, "range"),
        "-0." + "0" * 60 + "1": (None, "range"),
        "7" * 60 + ".5": (None, "range"),
        "7,1": (None, "type"),
        "7.": (None, "type"),
    },
    DETAILS.field("int_premier_date"): {
        "2020-02-29": (datetime.date(2020, 2, 29), None),
        "2021-02-29": (None, "type"),
        "2001-01-00": (None, "type"),
        "0000-01-01": (None, "type"),
        "2020-2-9": (None, "type"),
        "2020-02-09T10": (None, "type"),
    },
    FILMS.field("name"): {
        "🎬" * 120: ("🎬" * 120, None),
        "x" * 121: ("x" * 121, "length"),
    },
}


@pytest.mark.parametrize("field", TEXT_PARSING_CASES, ids=lambda field: field.name)
def test_parsing_reports_validation_errors_without_raising(spark, field):
    actual = evaluate_expression(
        spark,
        lambda text: struct(
            parse_field(text, field), get_validation_error(text, field)
        ),
        TEXT_PARSING_CASES[field],
    )
    assert actual == TEXT_PARSING_CASES[field]


def test_fold_matches_unicode_collation_for_latin_and_cyrillic_letters(spark):
    blocks = (range(0x41, 0x250), range(0x400, 0x530), range(0x1E00, 0x1F00))
    # Exclude digraphs such as ǆ: the collation expands them to two letters, while fold keeps one character.
    letters = [
        chr(code)
        for block in blocks
        for code in block
        if chr(code).isalpha() and chr(code) not in "ǄǅǆǱǲǳ"
    ]
    folded_df = create_df(spark, "letter string", zip(letters)).withColumn(
        "key", fold("letter")
    )
    equivalence_classes = [
        {
            frozenset(members)
            for _, members in folded_df.groupBy(key)
            .agg(collect_list("letter"))
            .collect()
        }
        for key in ("key", collate("letter", "UNICODE_CI_AI"))
    ]
    assert equivalence_classes[0] == equivalence_classes[1]
