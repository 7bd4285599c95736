"""ISO 3166 country lookup built from JVM locale data, using the schema of the ``countries`` input."""

import json
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from filmlake.sources.inputs import INPUT_SCHEMAS

# Common names and abbreviations missing from some or all JVM versions, keyed by alpha-2 code.
_COUNTRY_ALIASES = {
    "AE": ["UAE", "ОАЭ"],
    "CZ": ["Czech Republic", "Czechia"],
    "GB": ["Great Britain", "UK"],
    "KR": ["Republic of Korea", "Южная Корея"],
    "NL": ["Holland"],
    "RU": ["Russian Federation", "РФ"],
    "TR": ["Turkey", "Türkiye"],
    "US": ["United States of America", "США"],
}
_LANGUAGES = ("en", "ru", "de", "fr", "es")


def build_iso_country_lookup(spark: SparkSession) -> DataFrame:
    """Return one row per country with its ISO codes, English and Russian names, and aliases."""
    countries_array = from_json(
        lit(_build_countries_json(spark.sparkContext)),
        f"array<struct<{INPUT_SCHEMAS['countries']}>>",
    )
    return spark.range(1, numPartitions=1).select(inline(countries_array))


@cache
def _build_countries_json(context: SparkContext) -> str:
    locale_class = getattr(context._jvm, "java.util.Locale")
    display_locales = [locale_class(language) for language in _LANGUAGES]

    def build_country_record(code: str) -> dict:
        country_locale = locale_class("", code)
        english_name, russian_name, *other_names = map(
            country_locale.getDisplayCountry, display_locales
        )
        codes = {"code2": code, "code3": country_locale.getISO3Country()}
        return {
            "name_eng": english_name,
            "name_rus": russian_name,
            **codes,
            "other_names": other_names + _COUNTRY_ALIASES.get(code, []),
        }

    return json.dumps(
        [build_country_record(code) for code in locale_class.getISOCountries()]
    )
