"""Spark SQL definitions of the three views, since a catalog can only persist views as SQL.

They return the same rows as ``gross.monthly_gross``, ``gross.seasonal_gross`` and ``cards.build_film_cards``.
"""

from filmlake.functions.dates import SEASONS
from filmlake.functions.text import normalize_text_sql
from filmlake.plans.catalog.cards import CARDS_VIEW, DIRECTOR_ROLE, MINUTES_SUFFIX
from filmlake.plans.revenue.gross import MONTHLY_VIEW, SEASONAL_VIEW, YEAR_COLUMNS

VIEWS = (MONTHLY_VIEW, SEASONAL_VIEW, CARDS_VIEW)


def build_view_queries(database: str, report_year: int | None = None) -> dict[str, str]:
    """Return each view's SQL query over the tables in ``database``, in dependency order."""
    return dict(
        zip(
            VIEWS,
            (
                _build_monthly_sql(database),
                _build_seasonal_sql(database, report_year),
                _build_cards_sql(database),
            ),
        )
    )


def _build_monthly_sql(database: str) -> str:
    # The Gregorian calendar repeats every 400 years, so the modulo keeps a mistyped year within the valid date range.
    tuesday_sql = "date_add(next_day(make_date(pmod(year, 400) + 1999, 12, 31), 'Sunday'), (week - 1) * 7 + 2)"
    return f"""
        WITH totals AS (
            SELECT film_id, upper(country) AS country, year,
                   if(week BETWEEN 1 AND 53, month({tuesday_sql}), NULL) AS month,
                   sum(gross_profit) AS takings, max(gross_up_to_date) AS total
            FROM {database}.revenue_reports
            GROUP BY ALL
        ), compared AS (
            SELECT *, if(lag(month) OVER months = month - 1, lag(total) OVER months, NULL) AS previous
            FROM totals
            WINDOW months AS (PARTITION BY film_id, country, year ORDER BY month)
        )
        SELECT film_id, country, year, month,
               CASE WHEN previous IS NULL THEN total
                    WHEN total > previous THEN total - previous
                    WHEN total < previous THEN takings END AS monthly_gross
        FROM compared"""


def _build_seasonal_sql(database: str, report_year: int | None) -> str:
    report_year_sql = (
        "year(current_date())" if report_year is None else int(report_year)
    )
    pivot_columns = ", ".join(
        f"sum(if(year = {report_year_sql} - {years_ago} AND month IS NOT NULL, monthly_gross, NULL)) AS {name}"
        for years_ago, name in YEAR_COLUMNS.items()
    )
    return f"""
        SELECT array{SEASONS}[int(coalesce(month, 1) % 12 DIV 3)] AS season, {pivot_columns}
        FROM {database}.{MONTHLY_VIEW}
        GROUP BY ALL
        ORDER BY array_position(array{SEASONS}, season)"""


def _build_cards_sql(database: str) -> str:
    def build_listagg_sql(source: str, name_column: str) -> str:
        return f"""
            SELECT film_id, listagg(name, ', ') WITHIN GROUP (ORDER BY key) AS names
            FROM (SELECT film_id, {normalize_text_sql(name_column)} AS key, min({name_column}) AS name FROM {source} GROUP BY ALL)
            GROUP BY film_id"""

    genres_source = f"{database}.films_genre JOIN {database}.genres ON genre_id = id"
    credits_source = f"{database}.filmography JOIN {database}.persons USING (person_id)"
    directors_source = f"{credits_source} WHERE {normalize_text_sql('role_in_team')} = {normalize_text_sql(repr(DIRECTOR_ROLE))}"
    return f"""
        SELECT film_id, name AS title, original_name AS original_title, year, country,
               genres.names AS genres, coalesce(directors.names, '') AS directors,
               string(runtime_min) || '{MINUTES_SUFFIX}' AS duration
        FROM {database}.films
        LEFT JOIN ({build_listagg_sql(genres_source, "name")}) AS genres USING (film_id)
        LEFT JOIN ({build_listagg_sql(directors_source, "name_rus")}) AS directors USING (film_id)"""
