"""Generators for small edge-case input tables. All values are synthetic, and many are deliberately invalid.

Values are drawn from small pools, so key collisions, tied amounts and orphaned foreign keys are frequent.
Only primary keys and required columns are kept valid, and redelivered feed records are exact duplicates.
"""

import datetime
import random
from decimal import Decimal

from filmlake.sources.inputs import INPUT_SCHEMAS

TITLES = [
    *("Café", "CAFE", "cafe ", "Маяк", "маяк", "Чай", "Чаи", "Ёлка", "елка"),
    *("Salt", "s_l", "100%", "Karo_redux", ""),
]
NAMES = [
    "Зоя Линд",
    "ЗОЯ ЛИНД",
    "Ада Рой",
    "Ада Рои",
    "Пётр",
    "Петр",
    "Zoé",
    "zoe",
    " Zoe",
    "NULL",
    "Zøe",
    "Łukasz",
]
COUNTRIES = ["Norland", "NORLAND", "norland", "NORLAND ", "Sudia"]
GENRES = ["Drama", "DRAMA", "Épopée", "epopee", "Comedy", "очерк", None]
ROLES = ["режиссер", "Режиссёр", "режиссер ", "звукорежиссер", "артист", None]
FESTIVALS = ["Harbour", "HARBOUR", "Matinée", "Matinee", "Harbour ", ""]
AWARDS = ["Gull", "gull", "Harbour - Gull", "Étoile", None]
CATEGORIES = ["Best Film", "BEST FILM", "Gull", ""]
FLAGS = ["TRUE", "true", "True", "FALSE", "False", "false", "false", "yes", "", None]
INVALID_DATES = ["2021-02-29", "2001-01-00", "2020-1-5", " 2020-01-05", "2020-01-05\n"]
DATES = ["2020-02-29", "1950-01-01", *INVALID_DATES, "1500-03-01", None]
TEXTS_NEEDING_QUOTES = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
]
FREE_TEXT = [*TEXTS_NEEDING_QUOTES, " padded ", "NULL", "", "#", "я" * 300, None]
WEEKS = [0, 1, 4, 5, 6, 9, 10, 14, 23, 36, 49, 52, 53, 54]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, keyed by table name."""
    rng = random.Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def pick_biased(default, *edge_cases):
        return default if rng.random() < 0.88 else pick(*edge_cases)

    def random_id(prefix: str, max_id: int) -> str:
        return f"{prefix}{rng.randint(1, max_id):08d}"

    def random_date() -> datetime.date | None:
        start = pick(datetime.date(2023, 12, 20), datetime.date(2024, 12, 20))
        return pick_biased(start + datetime.timedelta(rng.randint(0, 45)), None)

    def random_timestamp() -> datetime.datetime:
        return datetime.datetime(2026, 12, 26) + datetime.timedelta(
            hours=17 * rng.randint(0, 16)
        )

    def random_amount() -> int:
        return pick(0, 10, 10, 20, 50, 70, 100, 400)

    def random_list(make_item, max_length: int) -> list | None:
        return pick_biased(
            [pick_biased(make_item(), None) for _ in range(rng.randint(0, max_length))],
            None,
        )

    def ids_with_gaps(max_id: int) -> list[int]:
        return [n for n in range(1, max_id + 1) if n % 7]

    def shuffle_with_duplicates(records: list[dict]) -> list[dict]:
        return rng.sample(records + records[::5], len(records) + len(records[::5]))

    def make_report() -> dict:
        return dict(
            film_id=random_id("ff", pick(2, 22)),
            country=pick(*COUNTRIES),
            city=pick(None, None, "Port"),
            year=pick(2021, 2023, 2024, 2024, 2026),
            week=pick(*WEEKS),
            date=random_date(),
            day_of_week=pick(None, "Monday", "monday"),
            date_comment=pick(None, None, "whole week"),
            days_in_theaters=pick(None, 0, 1, 7, 8),
            gross_profit=random_amount(),
            screens=pick(None, 0, 3),
            gross_up_to_date=random_amount(),
        )

    reports = [make_report() for _ in range(500)]
    reports = [
        dict(
            fields,
            id=n * 2,
            weeks_in_theaters=pick(None, 0, 1, 2, 3, 4, 9),
            currency=pick_biased("USD", "usd", "EUR", None),
            viewers=pick(None, 0, 5),
            created_at=pick_biased(random_timestamp(), None),
            updated_at=pick_biased(random_timestamp(), None),
            gross_profit=pick_biased(fields["gross_profit"], 5, -10),
        )
        for n, fields in enumerate(reports + reports[:30] + reports[:10], start=1)
    ]

    def make_revenue_record(line_id: int) -> dict:
        existing_report = pick(*reports[:25])
        record = (
            make_report()
            if rng.random() < 0.6
            else {column: existing_report[column] for column in make_report()}
        )
        op = pick("insert", "insert", "update", "update", "delete")
        record.update(line_id=line_id, received_at=random_timestamp(), op=op)
        record["id"] = (
            pick_biased(existing_report["id"], None, 3)
            if op == "update"
            else pick(None, None, None, 2, 3, 5, 7, 9001, 9002)
        )
        amount_columns = ("gross_profit", "gross_up_to_date")
        overrides = [
            {column: None}
            for column in ("film_id", "country", "year", "week", *amount_columns)
        ]
        overrides += [
            {column: -1}
            for column in ("week", "days_in_theaters", "screens", *amount_columns)
        ]
        overrides += [
            {"year": 1900},
            {"year": 2155},
            {"year": 20260},
            {"week": 65535},
            {"week": 65536},
        ]
        overrides += [
            {"country": "x" * 101},
            {"city": "я" * 101},
            {"date_comment": "x" * 256},
            {"screens": 2**32},
        ]
        return {**record, **pick({}, {}, pick(*overrides))}

    def make_credit() -> dict:
        return dict(
            name_rus=pick_biased(pick(*NAMES), None, "я" * 120, "я" * 121),
            name_eng=pick_biased("Someone", None),
            birthday=pick(*DATES),
            birth_place=pick_biased(None, "x" * 160, "x" * 161),
            imdb_reference=pick_biased(random_id("zn", 20), None, "zn123456789"),
            role_in_team=pick(*ROLES),
        )

    def make_film_record(line_id: int) -> dict:
        return dict(
            line_id=line_id,
            received_at=random_timestamp(),
            name=pick_biased(pick(None, *TITLES), "🎬" * 120, "x" * 121),
            original_name=pick_biased(pick(*TITLES), None),
            year=pick_biased(
                pick("2024", " 2025 ", "02026"),
                None,
                "",
                "1900",
                "2155",
                "-2024",
                "2O24",
                "2024\n",
                "٢٠٢٤",
            ),
            country=pick_biased(pick(*COUNTRIES), None, "x" * 101, ""),
            runtime_min=pick_biased(
                pick("90", "91", "0095"),
                None,
                "95 min",
                "2147483647",
                "2147483648",
                "+90",
                "-0",
                "9" * 60,
            ),
            age_rating=pick_biased(pick("0+", "18+", None), "21+", "6+ "),
            mpaa_rating=pick_biased(pick("pg-13", "R", None), "", "X"),
            description=pick(*FREE_TEXT),
            studio=pick_biased("Reel", "x" * 151, None),
            budget=pick_biased(
                pick("100", " 7 ", None), "-1", "1e3", "1.0", str(2**63 - 1), str(2**63)
            ),
            int_premier_date=pick(*DATES),
            digital_release_date=pick(*DATES),
            imdb_reference=pick_biased(random_id("zt", 70), None, "zt123456789"),
            imdb=pick(
                None,
                "7",
                " 6.45",
                "6.449",
                "9.95",
                "10.0",
                "10.01",
                "7,1",
                ".5",
                "7.",
                "-0.0",
                "-0.01",
            ),
            rotten_tomatoes=pick(None, "0", "100", "101", "55.0", "070"),
            metacritic=pick(None, None, "50", "tbd", "-1"),
            genres=random_list(lambda: pick(*GENRES, "Noir", "NOIR", "noir ", ""), 4),
            collections=random_list(lambda: pick(*TITLES), 2),
            credits=random_list(make_credit, 5),
        )

    def make_award() -> dict:
        return dict(
            event_id=pick_biased("zv1", None, "v" * 61),
            event_name=pick_biased(pick(*FESTIVALS[:4]), None, *FESTIVALS),
            award_name=pick(*AWARDS),
            year=pick_biased(pick(2023, 2024), None, 1800),
            occurrence=pick(1, None),
            win_announcement_time=pick(
                None,
                Decimal(1704067199),
                Decimal(1704067200),
                Decimal(1736000000),
                Decimal(-1),
            ),
            category_name=pick(*CATEGORIES[:3], None),
            nominee_note=pick(*FREE_TEXT),
            name=pick(*TITLES, None, "a", "é", "ал", "fe", "%"),
            **{
                flag: pick(*FLAGS)
                for flag in ("is_winner", "is_primary", "is_person", "is_title")
            },
            const=pick_biased(
                pick(random_id("zt", 14), random_id("zn", 12)),
                None,
                "zc1",
                "ZT00000001",
            ),
            notes=pick(*FREE_TEXT),
            delivered_on=datetime.date(2026, pick(10, 11), 5),
        )

    def make_nomination_record(line_id: int) -> dict:
        return dict(
            line_id=line_id,
            nomination_id=pick_biased(None, "ec00000001"),
            film_id=pick_biased(random_id("ff", 3), None, "ff00000007"),
            year=pick_biased(2024, None, 1900, 2155),
            award_id=pick_biased(random_id("ee", 3), None, "EE00000001"),
            award_result=pick_biased(
                pick("Winner", "nominee", None), "Won", "Winner ", ""
            ),
            person_id=pick(None, random_id("pp", 8), random_id("pp", 8)),
        )

    def make_partner_report(report_id: int) -> dict:
        existing_report = pick(*reports)
        shared_fields = {
            column: existing_report[column]
            for column in ("film_id", "year", "week", "date", "gross_profit")
        }
        country = pick_biased(pick("N.O.R.", "Норландия"), "SU", "Old Union", "", None)
        return dict(
            shared_fields,
            id=report_id,
            country=country,
            gross_up_to_date=pick_biased(existing_report["gross_up_to_date"], 0, 30),
        )

    return {
        "films": [
            (
                f"ff{n:08d}",
                n,
                pick(*TITLES),
                pick(*TITLES),
                pick(2021, 2024, 2025),
                pick(*COUNTRIES),
                pick(90, 91, 95),
            )
            for n in ids_with_gaps(24)
        ],
        "details": [
            dict(
                film_id=f"ff{n:08d}",
                age_rating=pick("0+", None),
                description=pick(*FREE_TEXT),
                studio=pick("Reel", "REEL", "Lens", "Frame", None),
                budget=pick(None, 0, 50, 100, 400),
                budget_currency=pick_biased("USD", "usd", None),
                int_premier_date=random_date(),
                digital_release_date=random_date(),
                imdb_reference=pick_biased(random_id("zt", 14), None),
                imdb=pick(None, Decimal("6.5"), Decimal("7.0"), Decimal("7.1")),
                rotten_tomatoes=pick(None, 0, 70, 100),
                metacritic=pick(None, 50),
            )
            for n in range(1, 21)
        ],
        "genres": list(enumerate(GENRES, start=2)),
        "films_genre": [(random_id("ff", 22), rng.randint(1, 9)) for _ in range(70)],
        "persons": [
            dict(
                person_id=f"pp{n:08d}",
                id=n,
                name_rus=pick(*NAMES),
                name_eng="Someone",
                birthday=pick(
                    None,
                    datetime.date(1939, 12, 31),
                    datetime.date(1940, 1, 1),
                    datetime.date(1950, 1, 1),
                ),
                imdb_reference=pick(random_id("zn", 12), random_id("zn", 40), None),
            )
            for n in ids_with_gaps(30)
        ],
        "filmography": [
            (n, random_id("ff", 16), random_id("pp", 12), pick(*ROLES), None)
            for n in ids_with_gaps(130)
        ]
        + [
            (200 + n, f"ff{17 + n // 2:08d}", f"pp{20 + (n + 1) // 2:08d}", None, None)
            for n in range(9)
        ],
        "award_categories": [
            (f"ee{n:08d}", n, pick(*FESTIVALS), pick(*AWARDS), pick(*CATEGORIES))
            for n in ids_with_gaps(18)
        ],
        "nominations": [
            dict(
                nomination_id=f"ec{n:08d}",
                id=n,
                film_id=random_id("ff", 16),
                year=pick(2021, 2023, 2024, 2025),
                award_id=random_id("ee", 18),
                award_result=pick("Winner", "winner", "Nominee", "NOMINEE", None),
                person_id=pick(None, random_id("pp", 8), random_id("pp", 8)),
            )
            for n in ids_with_gaps(400)
        ],
        "revenue_reports": reports,
        "revenue_feed": shuffle_with_duplicates(
            [make_revenue_record(line_id) for line_id in ids_with_gaps(300)]
        ),
        "film_feed": shuffle_with_duplicates(
            [make_film_record(line_id) for line_id in ids_with_gaps(150)]
        ),
        "awards": shuffle_with_duplicates([make_award() for _ in range(700)]),
        "nomination_feed": shuffle_with_duplicates(
            [make_nomination_record(line_id) for line_id in ids_with_gaps(200)]
        ),
        "partner_reports": [make_partner_report(report_id) for report_id in range(300)],
        "countries": [
            (1, "Norland", "Норландия", "NL", "NOR", ["Old Union", None]),
            (2, "Sudia", None, "SU", None, ["Old Union", "NOR"]),
        ],
    }


def generate_skewed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables with key skew.

    One film, person, category, IMDb reference and feed record each account for over a third of the rows.
    """
    hot_keys = dict(
        film_id="ff00000001",
        person_id="pp00000001",
        award_id="ee00000001",
        genre_id=2,
        const="zt00000001",
    )
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)

    def inject_hot_keys(table_name: str, row: dict | tuple) -> dict:
        record = (
            row
            if isinstance(row, dict)
            else dict(
                zip(
                    (
                        field.split()[0]
                        for field in INPUT_SCHEMAS[table_name].split(",")
                    ),
                    row,
                )
            )
        )
        return {
            column: (
                hot_keys[column]
                if column in hot_keys and rng.random() < 0.45
                else record[column]
            )
            for column in record
        }

    for table_name in (
        "films_genre",
        "filmography",
        "nominations",
        "revenue_reports",
        "partner_reports",
        "awards",
    ):
        tables[table_name] = [
            inject_hot_keys(table_name, row) for row in tables[table_name]
        ]
    for row in tables["details"][::2]:
        row["imdb_reference"] = hot_keys["const"]
    for table_name in ("revenue_feed", "film_feed", "nomination_feed"):
        tables[table_name] += tables[table_name][:1] * (
            len(tables[table_name]) * 2 // 3
        )
    return tables
