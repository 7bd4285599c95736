"""Table schemas: types, comments, keys, defaults and allowed values.

Parquet does not enforce these constraints. Loads and integrity checks read these definitions and
apply them to whole batches, so each constraint is defined in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Inclusive bounds for numeric columns.
YEAR_BOUNDS = (1901, 2155)
SMALL_COUNT_BOUNDS = (0, 2**16 - 1)
MINUTES_BOUNDS = (0, 2**31 - 1)
LARGE_COUNT_BOUNDS = (0, 2**32 - 1)
AMOUNT_BOUNDS = (0, 2**63 - 1)
PERCENT_BOUNDS = (0, 100)

# Allowed values for enum columns.
AGE_RATINGS = ("0+", "6+", "12+", "16+", "18+")
MPAA_RATINGS = ("G", "PG", "PG-13", "R", "NC-17", "NR")
AWARD_RESULTS = ("Nominee", "Winner")
FLAG_VALUES = ("True", "False")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``is_name`` marks text that is compared case- and accent-insensitively. ``references`` makes
    the column a foreign key to the given table's primary key.
    """

    name: str
    type: str
    comment: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    values: tuple[str, ...] = ()
    default: str | None = None
    is_name: bool = False
    references: Table | None = None

    def optional(self) -> Field:
        return replace(self, required=False)


@dataclass(frozen=True)
class Table:
    """A table definition. If ``key_prefix`` is set, the primary key is that prefix followed by the ``id``.

    ``clustered_by`` lists the columns that reads mostly filter on, if they differ from the primary key.
    ``partitioned_by`` names the partition column, which is written as one directory per value.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    key_prefix: str | None = None
    clustered_by: tuple[str, ...] = ()
    partitioned_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ddl(self.fields)

    @property
    def key(self) -> str:
        """The primary key column name. Only valid for single-column primary keys."""
        (column,) = self.primary_key
        return column

    @property
    def natural_fields(self) -> tuple[Field, ...]:
        return self.pick(*self.natural_key)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(self.field(name) for name in names)

    def without(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name not in names)


def ddl(fields: tuple[Field, ...]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


_ID_FIELD = Field("id", "bigint", "Running number", required=True)

FILMS = Table(
    "films",
    "One row per film",
    (
        Field("film_id", "string", "Key: ff and the padded id", required=True),
        _ID_FIELD,
        Field(
            "name", "string", "Local title", required=True, max_length=120, is_name=True
        ),
        Field(
            "original_name",
            "string",
            "Original title",
            required=True,
            max_length=120,
            is_name=True,
        ),
        Field("year", "int", "Year of production", required=True, bounds=YEAR_BOUNDS),
        Field(
            "country", "string", "Country of production", required=True, max_length=100
        ),
        Field(
            "runtime_min",
            "int",
            "Length in minutes",
            required=True,
            bounds=MINUTES_BOUNDS,
        ),
    ),
    primary_key=("film_id",),
    natural_key=("original_name", "year", "runtime_min"),
    key_prefix="ff",
)

_FILM_ID_FIELD = Field("film_id", "string", "The film", required=True, references=FILMS)

DETAILS = Table(
    "details",
    "Rarely read facts about a film",
    (
        _FILM_ID_FIELD,
        Field("age_rating", "string", "Local age limit", values=AGE_RATINGS),
        Field("mpaa_rating", "string", "American age rating", values=MPAA_RATINGS),
        Field("description", "string", "Synopsis"),
        Field("logline", "string", "The story in one sentence"),
        Field("studio", "string", "Producing studio", max_length=150),
        Field("budget", "bigint", "Budget in whole units", bounds=AMOUNT_BOUNDS),
        Field(
            "budget_currency",
            "string",
            "Currency of the budget",
            max_length=3,
            default="USD",
        ),
        Field("int_premier_date", "date", "World premiere"),
        Field("digital_release_date", "date", "First digital release"),
        Field("imdb_reference", "string", "External title id", max_length=10),
    ),
    primary_key=("film_id",),
    natural_key=("imdb_reference",),
)

RATINGS = Table(
    "ratings",
    "Outside scores, kept apart because they change often",
    (
        _FILM_ID_FIELD,
        Field("imdb", "decimal(3,1)", "Audience score out of 10", bounds=(0, 10)),
        Field(
            "rotten_tomatoes",
            "smallint",
            "Share of favourable reviews",
            bounds=PERCENT_BOUNDS,
        ),
        Field(
            "metacritic", "smallint", "Critics' score out of 100", bounds=PERCENT_BOUNDS
        ),
    ),
    primary_key=("film_id",),
)

SCORE_COLUMNS = ("imdb", "rotten_tomatoes", "metacritic")

GENRES = Table(
    "genres",
    "One row per genre",
    (
        _ID_FIELD,
        Field("name", "string", "Name of the genre", max_length=100, is_name=True),
    ),
    primary_key=("id",),
)

FILMS_GENRE = Table(
    "films_genre",
    "Links between films and genres",
    (
        _FILM_ID_FIELD,
        Field("genre_id", "bigint", "The genre", required=True, references=GENRES),
    ),
    clustered_by=("film_id", "genre_id"),
)

PERSONS = Table(
    "persons",
    "One row per person who works on films",
    (
        Field("person_id", "string", "Key: pp and the padded id", required=True),
        _ID_FIELD,
        Field(
            "name_rus",
            "string",
            "Name in Russian",
            required=True,
            max_length=120,
            is_name=True,
        ),
        Field(
            "name_eng",
            "string",
            "Name in English",
            required=True,
            max_length=120,
            is_name=True,
        ),
        Field("birthday", "date", "Day of birth"),
        Field("birth_place", "string", "Place of birth", max_length=160),
        Field("imdb_reference", "string", "External person id", max_length=10),
    ),
    primary_key=("person_id",),
    natural_key=("name_rus", "birthday"),
    key_prefix="pp",
)

FILMOGRAPHY = Table(
    "filmography",
    "One row per credit",
    (
        _ID_FIELD,
        _FILM_ID_FIELD,
        Field(
            "person_id",
            "string",
            "The credited person",
            required=True,
            references=PERSONS,
        ),
        Field(
            "role_in_team", "string", "Job on the film", max_length=120, is_name=True
        ),
        Field("role_in_film", "string", "An actor's character", max_length=150),
    ),
    primary_key=("id",),
    clustered_by=("film_id",),
)

COLLECTIONS = Table(
    "collections",
    "Franchises and curated lists",
    (
        Field("collection_id", "string", "Key: cc and the padded id", required=True),
        _ID_FIELD,
        Field(
            "name",
            "string",
            "Name of the collection",
            required=True,
            max_length=255,
            is_name=True,
        ),
    ),
    primary_key=("collection_id",),
    key_prefix="cc",
)

FILMS_COLLECTIONS = Table(
    "films_collections",
    "Links between films and collections",
    (
        _FILM_ID_FIELD,
        Field(
            "collection_id",
            "string",
            "The collection",
            required=True,
            references=COLLECTIONS,
        ),
    ),
    clustered_by=("film_id", "collection_id"),
)

AWARD_CATEGORIES = Table(
    "award_categories",
    "One row per festival, award and category",
    (
        Field("event_id", "string", "Key: ee and the padded id", required=True),
        _ID_FIELD,
        Field(
            "event_name",
            "string",
            "Festival",
            required=True,
            max_length=255,
            is_name=True,
        ),
        Field("event_award_name", "string", "Award", max_length=255, is_name=True),
        Field(
            "category",
            "string",
            "Category",
            required=True,
            max_length=255,
            is_name=True,
        ),
    ),
    primary_key=("event_id",),
    natural_key=("event_name", "event_award_name", "category"),
    key_prefix="ee",
)

NOMINATIONS = Table(
    "nominations",
    "Nominations of films, and of people for their work on a film",
    (
        Field("nomination_id", "string", "Key: ec and the padded id", required=True),
        _ID_FIELD,
        _FILM_ID_FIELD,
        Field("year", "int", "Year of the ceremony", required=True, bounds=YEAR_BOUNDS),
        Field(
            "award_id",
            "string",
            "The category",
            required=True,
            references=AWARD_CATEGORIES,
        ),
        Field("award_result", "string", "Outcome", values=AWARD_RESULTS),
        Field(
            "person_id",
            "string",
            "The nominee, unless it is the film itself",
            references=PERSONS,
        ),
    ),
    primary_key=("nomination_id",),
    natural_key=("film_id", "year", "award_id", "person_id"),
    key_prefix="ec",
    clustered_by=("film_id", "year"),
)

REVENUE_REPORTS = Table(
    "revenue_reports",
    "Takings of a film in a market over a day, a weekend or a week",
    (
        _ID_FIELD,
        _FILM_ID_FIELD,
        Field("country", "string", "The market", required=True, max_length=100),
        Field("city", "string", "Null for a whole country", max_length=100),
        Field("year", "int", "Year as filed", required=True, bounds=YEAR_BOUNDS),
        Field("week", "int", "Week as filed", required=True, bounds=SMALL_COUNT_BOUNDS),
        Field("date", "date", "Null in weekly reports"),
        Field("day_of_week", "string", "English weekday of the date"),
        Field(
            "date_comment",
            "string",
            "The period, where it is not one day",
            max_length=255,
        ),
        Field(
            "days_in_theaters",
            "int",
            "Day of the run, from 1",
            bounds=SMALL_COUNT_BOUNDS,
        ),
        Field(
            "weeks_in_theaters",
            "int",
            "Week of the run, from 1",
            bounds=SMALL_COUNT_BOUNDS,
        ),
        Field(
            "currency",
            "string",
            "Currency of both amounts",
            max_length=3,
            default="USD",
        ),
        Field(
            "gross_profit",
            "bigint",
            "Takings of the period",
            required=True,
            bounds=AMOUNT_BOUNDS,
        ),
        Field(
            "screens", "bigint", "Screens showing the film", bounds=LARGE_COUNT_BOUNDS
        ),
        Field("viewers", "bigint", "Admissions", bounds=LARGE_COUNT_BOUNDS),
        Field(
            "gross_up_to_date",
            "bigint",
            "Running total in the country",
            required=True,
            bounds=AMOUNT_BOUNDS,
        ),
        Field("created_at", "timestamp_ntz", "When the report was entered"),
        Field("updated_at", "timestamp_ntz", "When a value last changed"),
        Field("line_id", "bigint", "Feed line that added the report"),
        Field(
            "correction_line_id", "bigint", "Latest feed line that corrected the report"
        ),
    ),
    primary_key=("id",),
    clustered_by=("film_id", "country", "week"),
    partitioned_by="year",
)

# Revenue lineage columns that loads use to detect feed lines that were already applied.
FEED_LINEAGE_COLUMNS = ("line_id", "correction_line_id")

AWARDS = Table(
    "awards",
    "Staging for the awards feed: one row per title, person or company in a nomination",
    (
        Field(
            "event_id",
            "string",
            "The feed's festival id; the category key once re-keyed",
            max_length=60,
        ),
        Field("event_name", "string", "Festival", max_length=255),
        Field("award_name", "string", "Award", max_length=255),
        Field("year", "int", "Year of the ceremony", bounds=YEAR_BOUNDS),
        Field("occurrence", "int", "Edition within the year"),
        Field("win_announcement_time", "decimal(10,0)", "Epoch seconds, for winners"),
        Field("category_name", "string", "Category", max_length=255),
        Field("nominee_note", "string", "Remark on the nominee", max_length=255),
        Field("name", "string", "Name of the title, person or company", max_length=255),
        Field(
            "original_name",
            "string",
            "That name in the original language",
            max_length=255,
        ),
        Field("song_names", "string", "Nominated songs", max_length=255),
        Field("episode_names", "string", "Nominated episodes", max_length=255),
        Field("character_names", "string", "Nominated characters", max_length=255),
        Field("is_winner", "string", "The nomination won", values=FLAG_VALUES),
        Field(
            "is_primary", "string", "The row is the nominee proper", values=FLAG_VALUES
        ),
        Field(
            "is_secondary",
            "string",
            "The row accompanies the nominee",
            values=FLAG_VALUES,
        ),
        Field("is_person", "string", "The row names a person", values=FLAG_VALUES),
        Field("is_title", "string", "The row names a title", values=FLAG_VALUES),
        Field("is_company", "string", "The row names a company", values=FLAG_VALUES),
        Field(
            "const",
            "string",
            "External id of the title, person or company",
            max_length=60,
        ),
    ),
)

QUARANTINE = Table(
    "quarantine",
    "Rows that a load set aside",
    (
        Field("target", "string", "Table that the row was meant for", required=True),
        Field("line_id", "bigint", "Feed line, where the feed numbers them"),
        Field("reason", "string", "First rule that the row broke", required=True),
        Field("record", "string", "The row as it came", required=True),
    ),
    clustered_by=("target", "line_id", "record"),
)

# Listed in dependency order: parent tables precede their children.
CATALOG_TABLES = (
    FILMS,
    DETAILS,
    RATINGS,
    GENRES,
    FILMS_GENRE,
    PERSONS,
    FILMOGRAPHY,
    COLLECTIONS,
    FILMS_COLLECTIONS,
)
TABLES = (*CATALOG_TABLES, AWARD_CATEGORIES, NOMINATIONS, REVENUE_REPORTS, AWARDS)


def get_referencing_columns(parent: Table) -> list[tuple[Table, str]]:
    """Return the child table and column of every foreign key that references ``parent``."""
    return [
        (table, field.name)
        for table in TABLES
        for field in table.fields
        if field.references is parent
    ]
