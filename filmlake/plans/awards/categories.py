"""The dimension table of festivals, awards and categories.

A category's natural key is its three names, ignoring case and accents. The feed's names are
deduplicated before normalization, so matching cost scales with the number of categories, not rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, struct, to_json

from filmlake.functions.text import fold
from filmlake.operators.changes import update_from
from filmlake.operators.constraints import (
    apply_rejection_rules,
    reject_duplicates,
    init_validation,
)
from filmlake.operators.joins import lookup
from filmlake.plans.inserts import insert_new, quarantine_rejected, with_rejected_record
from filmlake.schema import AWARD_CATEGORIES
from filmlake.session import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.warehouse import Warehouse

# A category's three name columns, in the feed and in the dimension table respectively.
FEED_NAME_COLUMNS = ["event_name", "award_name", "category_name"]
NAME_COLUMNS = list(AWARD_CATEGORIES.natural_key)

_KEY_COLUMNS = ["festival_key", "award_key", "category_key"]


def filter_with_festival(staging: DataFrame) -> DataFrame:
    """Keep the cleaned staging rows that have a festival name, and therefore a complete category."""
    return staging.filter("event_name IS NOT NULL")


def get_distinct_names(staging: DataFrame) -> DataFrame:
    """Return the distinct festival, award and category names in cleaned staging, compared exactly."""
    return (
        filter_with_festival(staging)
        .select(FEED_NAME_COLUMNS)
        .distinct()
        .toDF(*NAME_COLUMNS)
    )


def resolve_category_ids(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Map each name variant in the feed to the smallest matching ``event_id``, or null if there is no match."""
    category_ids = (
        _with_normalized_keys(categories)
        .groupBy(_KEY_COLUMNS)
        .agg(F.min("event_id").alias("event_id"))
    )
    return _with_normalized_keys(get_distinct_names(staging)).join(
        category_ids, _KEY_COLUMNS, "left"
    )


def find_new_categories(category_mapping: DataFrame) -> DataFrame:
    """Return one row per unmatched category, using the name variant that sorts first."""
    unmatched = category_mapping.filter("event_id IS NULL").groupBy(_KEY_COLUMNS)
    return unmatched.agg(F.min(struct(*NAME_COLUMNS)).alias("names")).select("names.*")


def with_placeholder_keys(
    category_mapping: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping and the dimension with new categories added under placeholder keys, for a dry run."""
    placeholder_key = to_json(array(*_KEY_COLUMNS))
    new_categories = _with_normalized_keys(
        find_new_categories(category_mapping)
    ).select(placeholder_key, *NAME_COLUMNS)
    all_categories = categories.select("event_id", *NAME_COLUMNS).union(new_categories)
    return (
        category_mapping.withColumn("event_id", coalesce("event_id", placeholder_key)),
        all_categories,
    )


def assign_category_keys(
    staging: DataFrame, category_mapping: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Replace the feed's festival ID with the category key, so that later joins use a single column.

    Rows without a stored category keep their ID and are not flagged as ``matched``.
    """
    keys = (
        category_mapping.filter("event_id IS NOT NULL")
        .select(*NAME_COLUMNS, "event_id")
        .toDF(*FEED_NAME_COLUMNS, "category_id")
    )
    return update_from(
        filter_with_festival(staging),
        keys,
        FEED_NAME_COLUMNS,
        {"event_id": "category_id"},
        hot,
    )


def with_category_names(
    nominations: DataFrame, categories: DataFrame, hot: Sequence[int] = ()
) -> DataFrame:
    """Replace ``award_id`` with the category's three name columns, preserving column order."""
    joined = lookup(
        nominations,
        categories.selectExpr("event_id AS award_id", *NAME_COLUMNS),
        "award_id",
        "inner",
        hot=hot,
    )
    index = nominations.columns.index("award_id")
    return joined.select(
        *nominations.columns[:index], *NAME_COLUMNS, *nominations.columns[index + 1 :]
    )


def add_categories(
    warehouse: Warehouse, staging: DataFrame, load_name: str
) -> tuple[DataFrame, DataFrame]:
    """Append the new categories in cleaned staging and quarantine rows without a festival.

    Returns the inserted categories and the updated mapping from name variants to category keys.
    """

    def insert_and_resolve() -> tuple[DataFrame, DataFrame]:
        category_mapping = materialize(
            resolve_category_ids(staging, warehouse.read(AWARD_CATEGORIES)), "spellings"
        )
        inserted = insert_new(
            warehouse,
            AWARD_CATEGORIES,
            find_new_categories(category_mapping),
            NAME_COLUMNS,
            load_name,
        )
        joined = category_mapping.join(
            _with_normalized_keys(inserted).selectExpr(
                *_KEY_COLUMNS, "event_id AS added_id"
            ),
            _KEY_COLUMNS,
            "left",
        )
        return inserted, joined.withColumn(
            "event_id", coalesce("event_id", "added_id")
        ).drop("added_id")

    validated = with_rejected_record(
        apply_rejection_rules(
            init_validation(staging), {"missing event_name": col("event_name").isNull()}
        )
    )
    return run_concurrently(
        warehouse.spark,
        insert_and_resolve,
        lambda: quarantine_rejected(warehouse, AWARD_CATEGORIES, validated, load_name),
    )[0]


def fill_missing_category(category_names: DataFrame) -> DataFrame:
    """A missing category takes the award's name. Unlike in the import, the award keeps its own."""
    return category_names.withColumn(
        "category", coalesce("category", "event_award_name")
    )


def insert_categories(
    warehouse: Warehouse, category_names: DataFrame, load_name: str
) -> DataFrame:
    """Insert categories directly and return each distinct one's outcome: 'added', 'duplicate' or 'missing' (a null name)."""
    candidates = init_validation(
        fill_missing_category(category_names).select(NAME_COLUMNS).distinct()
    )
    null_checked = apply_rejection_rules(
        candidates, {"missing": expr("event_name IS NULL OR category IS NULL")}
    )
    existing = warehouse.read(AWARD_CATEGORIES, before=load_name)
    validated = reject_duplicates(
        null_checked, existing, AWARD_CATEGORIES.natural_fields, NAME_COLUMNS
    )
    outcomes = materialize(
        validated.selectExpr(*NAME_COLUMNS, "coalesce(reason, 'added') AS outcome"),
        "categories",
    )
    insert_new(
        warehouse,
        AWARD_CATEGORIES,
        outcomes.filter("outcome = 'added'"),
        NAME_COLUMNS,
        load_name,
    )
    return outcomes


def _with_normalized_keys(category_names: DataFrame) -> DataFrame:
    return category_names.withColumns(
        {key: fold(name) for key, name in zip(_KEY_COLUMNS, NAME_COLUMNS)}
    )
