"""Canonicalize country names so that a market's revenue series are not split across spellings.

Names are looked up in the caller's country registry, then in ISO 3166. Only names found in neither
are matched heuristically, each to at most one other name. Recognized countries have no outgoing
links, so transitive matches can never merge two of them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    regexp_replace,
    replace,
    struct,
    trim,
    upper,
    when,
)

from filmlake.functions.text import fold
from filmlake.operators.changes import update_from
from filmlake.operators.graph import connected_components
from filmlake.operators.joins import lookup, salted_lookup, semi_join
from filmlake.sources.iso_countries import build_iso_country_lookup
from filmlake.sources.scratch import materialize

# Thresholds for linking an unknown name to a market: the number of matching running totals, the share
# of the name's films with a match, and the share of all its matches that are with that market.
MIN_MATCHES = 3
MIN_FILM_SHARE = 0.5
MIN_MATCH_SHARE = 0.9

_REVENUE_COLUMNS = ["film_id", "country", "date", "gross_profit", "gross_up_to_date"]
# Marks recognized countries and sorts them first. Normalized names never contain this character.
_RECOGNISED_PREFIX = "!"


def build_country_mapping(
    sources: Sequence[DataFrame], films: DataFrame, registry: DataFrame
) -> DataFrame:
    """Map every country spelling in ``films`` and the revenue ``sources`` to a ``unified_country``.

    Matching ignores case, accents, punctuation and spacing. ``match`` records how a name was resolved:

    - 'listed': found in the registry or in ISO 3166.
    - 'abbreviation': ends with a period and is a prefix of exactly one listed country.
    - 'series': its running totals match those of another name.
    - 'ambiguous': matches several listed countries; keeps its own name in uppercase.
    - 'unknown': has no match; keeps its own name in uppercase.
    """
    revenue = reduce(
        DataFrame.union, (source.select(_REVENUE_COLUMNS) for source in sources)
    )
    raw_countries = revenue.select("country").union(films.select("country")).dropna()
    spelling_counts = raw_countries.groupBy("country").agg(
        count("*").alias("row_count")
    )
    spellings = materialize(_lookup_spellings(spelling_counts, registry), "spellings")

    revenue_with_names = salted_lookup(
        revenue, spellings.select("country", "name", "match"), "country", "inner"
    )
    edges = _link_names_by_series(
        revenue_with_names.filter("match <> 'ambiguous' AND name <> ''")
    )
    components = connected_components(
        spellings.selectExpr("name AS a", "name AS b").union(edges)
    )
    clustered = lookup(
        spellings, components.withColumnRenamed("vertex", "name"), "name", "inner"
    )
    name_counts = clustered.groupBy(
        "component", "name", _clean_display_name("country").alias("tidy")
    ).agg(F.sum("row_count").alias("uses"))
    most_common_names = name_counts.groupBy("component").agg(
        expr("min(struct(-uses, tidy)).tidy").alias("most_used")
    )
    return lookup(clustered, most_common_names, "component", "inner").selectExpr(
        "country",
        f"if(startswith(component, '{_RECOGNISED_PREFIX}'), substr(component, 2), most_used) AS unified_country",
        "if(match = 'unknown' AND size > 1, 'series', match) AS match",
        "row_count",
    )


def with_unified_country(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``country`` using a mapping from ``build_country_mapping``; unmapped spellings are unchanged."""
    return update_from(df, mapping, ["country"], {"country": "unified_country"}).drop(
        "matched"
    )


def _lookup_spellings(spellings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each spelling's preliminary ``match`` type and its ``name``: canonical if recognized, else normalized."""
    aliases = materialize(_build_country_aliases(registry), "countries")
    full_names = aliases.filter("rank % 3 <> 1 AND length(name) > 3")
    prefixes = full_names.withColumn(
        "cut", expr("explode(sequence(3, length(name) - 1))")
    )
    prefix_lookup = _resolve_aliases(
        prefixes.withColumn("name", expr("left(name, cut)"))
    ).toDF("name", "begun", "_")
    joined = lookup(
        lookup(
            spellings.withColumn("name", _normalize_name("country")),
            _resolve_aliases(aliases),
            "name",
        ),
        prefix_lookup,
        "name",
    )
    is_abbreviation = (
        "entries IS NULL AND endswith(trim(country), '.') AND begun IS NOT NULL"
    )
    return joined.selectExpr(
        *spellings.columns,
        f"coalesce('{_RECOGNISED_PREFIX}' || if({is_abbreviation}, begun, meaning), name) AS name",
        f"CASE WHEN meaning IS NOT NULL THEN 'listed' WHEN {is_abbreviation} THEN 'abbreviation'"
        " WHEN entries > 0 THEN 'ambiguous' ELSE 'unknown' END AS match",
    )


def _build_country_aliases(registry: DataFrame) -> DataFrame:
    """Map each country alias (``name``) to its canonical name (``meaning``). A lower ``rank`` takes precedence.

    A registry may define its own codes, so if it is non-empty, ISO codes apply only to the countries in it.
    """

    def explode_aliases(countries: DataFrame, base_rank: int) -> DataFrame:
        ranked_names_expr = "posexplode(array(array(name_eng, name_rus), array(code2, code3), other_names)) AS (rank, names)"
        alias_arrays = countries.select(
            _clean_display_name("name_eng").alias("meaning"), expr(ranked_names_expr)
        )
        aliases = alias_arrays.withColumn("name", explode("names"))
        return aliases.select(
            _normalize_name("name").alias("name"),
            (col("rank") + base_rank).alias("rank"),
            "meaning",
        )

    registry_aliases = explode_aliases(registry, 0)
    iso_aliases = explode_aliases(build_iso_country_lookup(registry.sparkSession), 3)
    if not registry.isEmpty():
        # Use the registry's canonical name for an ISO country when both sources share a full name.
        shared_names = (
            iso_aliases.filter("rank <> 4")
            .toDF("name", "rank", "iso")
            .join(_resolve_aliases(registry_aliases.filter("rank = 0")), "name")
        )
        iso_to_registry = shared_names.groupBy(col("iso").alias("meaning")).agg(
            F.min("meaning").alias("own")
        )
        iso_aliases = iso_aliases.join(iso_to_registry, "meaning", "left").filter(
            "rank <> 4 OR own IS NOT NULL"
        )
        iso_aliases = iso_aliases.selectExpr("name", "rank", "coalesce(own, meaning)")
    return registry_aliases.union(iso_aliases).filter("name <> ''")


def _resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each ``name`` to its lowest-rank ``meaning`` (null if countries tie) and count its ``entries``."""
    first_candidate = "min(struct(rank, meaning)).meaning"
    last_candidate = "max(struct(-rank, meaning)).meaning"
    canonical_name = expr(
        f"if({first_candidate} = {last_candidate}, {first_candidate}, NULL)"
    )
    return aliases.groupBy("name").agg(
        canonical_name.alias("meaning"), count("*").alias("entries")
    )


def _link_names_by_series(revenue: DataFrame) -> DataFrame:
    """Link each unknown name to the name whose revenue series it mostly duplicates or continues.

    Each report yields two running totals: one for its date and, after subtracting its gross, one for
    the previous day. Names with the same film, day and total are matched to the name that sorts first,
    which is a recognized country if there is one. Totals shared by two recognized countries are
    ambiguous and ignored.
    """
    daily_totals_expr = "stack(2, date, gross_up_to_date, date_sub(date, 1), try_subtract(gross_up_to_date, gross_profit))"
    totals = (
        revenue.selectExpr("film_id", "name", f"{daily_totals_expr} AS (day, total)")
        .filter("total > 0")
        .dropna()
    )
    join_key = ["film_id", "day", "total"]
    unknown_totals = materialize(
        totals.filter(~col("name").startswith(_RECOGNISED_PREFIX)).distinct(), "totals"
    )
    last_country = F.max(
        when(col("name").startswith(_RECOGNISED_PREFIX), col("name"))
    ).alias("last_country")
    candidates = (
        semi_join(totals, unknown_totals, join_key)
        .groupBy(join_key)
        .agg(F.min("name").alias("host"), last_country)
    )
    matches = lookup(
        unknown_totals,
        candidates.filter("coalesce(last_country, host) = host"),
        join_key,
        "inner",
    ).filter("name <> host")
    match_counts = matches.groupBy("name", "host").agg(
        count("*").alias("meetings"), count_distinct("film_id").alias("films")
    )
    best_matches = match_counts.groupBy("name").agg(
        F.max(struct("meetings", "films", "host")).alias("best"),
        F.sum("meetings").alias("all_meetings"),
    )
    return (
        best_matches.join(
            unknown_totals.groupBy("name").agg(
                count_distinct("film_id").alias("own_films")
            ),
            "name",
        )
        .filter(col("best.meetings") >= MIN_MATCHES)
        .filter(col("best.meetings") >= col("all_meetings") * MIN_MATCH_SHARE)
        .filter(col("best.films") >= col("own_films") * MIN_FILM_SHARE)
        .select("name", "best.host")
    )


def _normalize_name(country: Column | str) -> Column:
    """Normalize case, accents, punctuation and whitespace. Periods are removed, so U.K. matches UK."""
    cleaned = regexp_replace(
        replace(fold(country), lit("&"), lit(" and ")), r"[.'’]", ""
    )
    return trim(regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))


def _clean_display_name(country: str) -> Column:
    return upper(trim(regexp_replace(country, r"(?U)\s+", " ")))
