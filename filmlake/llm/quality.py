"""Document quality filters based on distribution divergence, using only built-in Spark functions.

Prose in a given language has stable frequencies of lowercase letters, uppercase letters, digits,
whitespace and punctuation, and of its most common words. Keyword lists, all-caps text and symbol noise
don't. Both histograms of a document are compared with its language profile using the Jensen-Shannon
distance, which ranges from 0 to 1.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from filmlake.llm.expressions import let, unique_column_name
from filmlake.operators.ordering import top_n_per_group

# Profiles are embedded in the query plan as a literal, so their number is capped.
MAX_LANGUAGES = 1000

# Character classes other than lowercase, whitespace and the catch-all: uppercase letters, caseless
# letters, digits and common sentence punctuation.
_MINOR_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。，、""",
)
_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_PROFILES_SCHEMA = "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """Reference histograms for a language. The last bin of ``word_shares`` covers all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality filters.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A histogram built from fewer than
    ``min_sample`` characters or words is unreliable and always passes. Larger samples are still subject
    to sampling noise, so a squared distance may exceed its squared threshold by
    ``noise * num_bins / sample_size``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    min_sample: int = 50
    noise: float = 0.3


def fit_language_profiles(
    documents: DataFrame, num_top_words: int = 24, min_words: int = 1000
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` that has at least ``min_words`` words across all its documents.

    Character class frequencies are medians over documents, so low-quality outliers don't skew them.
    """
    labelled_df = documents.filter(col("lang").isNotNull() & (col("text") != ""))
    word_counts_df = (
        labelled_df.select("lang", explode(_split_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    totals_df = (
        word_counts_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= min_words)
    )
    top_words_df = top_n_per_group(
        word_counts_df,
        ["lang"],
        [desc(_is_alphabetic(col("word"))), desc("count"), "word"],
        num_top_words,
    )
    vocabulary_df = top_words_df.groupBy("lang").agg(
        collect_list(when(_is_alphabetic(col("word")), struct("word", "count")))
    )
    # Rounding keeps the cardinality low, which bounds the memory needed for an exact median.
    shares = transform(
        _normalize_counts(_count_char_classes(col("text"))),
        lambda share: F.round(share * 1000).cast("int"),
    )
    medians = [
        F.median(col("shares")[index]) for index in range(len(_MINOR_CHAR_CLASSES) + 3)
    ]
    class_medians_df = (
        labelled_df.select("lang", explode(array(shares)).alias("shares"))
        .groupBy("lang")
        .agg(array(*medians))
    )

    language_rows = (
        totals_df.join(vocabulary_df, "lang")
        .join(class_medians_df, "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    return [_build_profile(*row) for row in sorted(language_rows)]


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. The added columns are ``n_words``; ``word_chars``; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words in
    trigrams that occur more than once; ``base_failed``; ``kept``; and ``reference_lang`` with the
    ``class_distance`` and ``word_distance`` to its profile.

    A document whose ``lang`` is null or has no profile is compared with the nearest profile. If it has
    no words, or there are no profiles, the last three columns are null and only the base rules apply.
    """
    text = coalesce("text", lit(""))
    # Wrapping the metrics in a generator stops Spark from recomputing them for every reference.
    metrics_col_name = unique_column_name(documents, "measures")
    metrics_df = documents.withColumn(
        metrics_col_name,
        explode(
            transform(
                array(_split_words(text)),
                lambda words: _compute_metrics(text, words, profiles),
            )
        ),
    )
    metrics = col(metrics_col_name)
    nearest = metrics["nearest"]

    def is_within_threshold(
        distance: Column, threshold: float, num_bins: Column, sample_size: Column
    ) -> Column:
        max_squared_distance = threshold**2 + limits.noise * try_divide(
            num_bins, sample_size
        )
        return (sample_size < limits.min_sample) | coalesce(
            distance * distance <= max_squared_distance, lit(True)
        )

    too_repetitive = (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < limits.min_words) | too_repetitive
    passes_class_check = is_within_threshold(
        nearest["class_distance"],
        limits.max_class_distance,
        nearest["classes"],
        metrics["length"],
    )
    passes_word_check = is_within_threshold(
        nearest["word_distance"],
        limits.max_word_distance,
        nearest["words"],
        metrics["n_words"],
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return metrics_df.withColumns(
        {
            **{name: metrics[name] for name in count_columns},
            "base_failed": base_failed,
            "kept": ~base_failed & passes_class_check & passes_word_check,
            "reference_lang": nearest["lang"],
            "class_distance": nearest["class_distance"],
            "word_distance": nearest["word_distance"],
        }
    ).drop(metrics_col_name)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _build_profile(
    lang: str,
    total_words: int,
    top_words: list[tuple[str, int]],
    class_medians: list[float],
) -> LanguageProfile:
    counts = dict(sorted(top_words))
    word_shares = [
        count / total_words
        for count in (*counts.values(), total_words - sum(counts.values()))
    ]
    return LanguageProfile(
        lang,
        [median / (sum(class_medians) or 1) for median in class_medians],
        list(counts),
        word_shares,
    )


def _compute_metrics(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != ""
    )
    counts = {
        "length": length(text),
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_chars(text, _SYMBOLS),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    nearest = when(size(words) > 0, _profile_distances(text, words, profiles))
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        nearest.alias("nearest"),
    )


def _profile_distances(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return the distances to the profile for the row's ``lang``, falling back to the nearest profile."""
    all_profiles = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_SCHEMA
    )
    has_profile = coalesce(
        array_contains(all_profiles["lang"], col("lang")), lit(False)
    )
    candidates = F.filter(
        all_profiles, lambda profile: ~has_profile | (profile["lang"] == col("lang"))
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    document_features = struct(
        _normalize_counts(_count_char_classes(text)).alias("class_shares"),
        F.filter(words, lambda word: word.isin(vocabulary)).alias("common"),
    )

    def compute_distances(features: Column, profile: Column) -> Column:
        common_words = features["common"]
        word_counts = transform(
            profile["words"],
            lambda word: size(common_words) - size(array_remove(common_words, word)),
        )
        word_shares = _normalize_counts(
            let(
                word_counts,
                lambda counts: concat(counts, array(size(words) - _array_sum(counts))),
            )
        )
        return struct(
            jensen_shannon_distance(word_shares, profile["word_shares"]).alias(
                "word_distance"
            ),
            jensen_shannon_distance(
                features["class_shares"], profile["class_shares"]
            ).alias("class_distance"),
            profile["lang"].alias("lang"),
            size(profile["word_shares"]).alias("words"),
            size(profile["class_shares"]).alias("classes"),
        )

    return let(
        document_features,
        lambda features: array_min(
            transform(candidates, lambda profile: compute_distances(features, profile))
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low
    bits, because integers sort much faster than strings. Only the few trigrams that share a hash are
    then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def matches_neighbor(
            sorted_items: Column, item: Column, index: Column
        ) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return let(
            sort_array(items),
            lambda sorted_items: F.filter(
                sorted_items,
                lambda item, index: matches_neighbor(sorted_items, item, index),
            ),
        )

    positions = sequence(lit(0), size(words) - 3)
    packed_hashes = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 31) + pos
    )
    candidate_positions = transform(
        find_duplicates(packed_hashes, lambda packed: shiftright(packed, 31)),
        lambda packed: pmod(packed, 2**31).cast("int"),
    )
    candidate_trigrams = transform(
        candidate_positions,
        lambda pos: struct(
            concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("at")
        ),
    )
    repeated_trigrams = find_duplicates(candidate_trigrams, lambda item: item["window"])
    return size(
        array_distinct(
            flatten(
                transform(repeated_trigrams["at"], lambda pos: sequence(pos, pos + 2))
            )
        )
    )


def _count_char_classes(text: Column) -> Column:
    """Count characters per class. Lowercase and whitespace are removed first to keep later scans short."""

    def build_counts(non_lowercase: Column, remainder: Column) -> Column:
        minor_counts = [
            _count_chars(remainder, char_class) for char_class in _MINOR_CHAR_CLASSES
        ]
        other_count = length(_remove_chars(remainder, "".join(_MINOR_CHAR_CLASSES)))
        return array(
            length(text) - length(non_lowercase),
            length(non_lowercase) - length(remainder),
            *minor_counts,
            other_count,
        )

    return let(
        _remove_chars(text, r"\p{Ll}"),
        lambda non_lowercase: let(
            _remove_chars(non_lowercase, _WHITESPACE),
            lambda remainder: build_counts(non_lowercase, remainder),
        ),
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _is_alphabetic(word: Column) -> Column:
    return word.rlike(r"\A[\p{L}\p{M}]+\z")


def _remove_chars(text: Column, char_class: str) -> Column:
    return regexp_replace(text, f"[{char_class}]+", "")


def _count_chars(text: Column, char_class: str) -> Column:
    return length(_remove_chars(text, f"^{char_class}"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda bins: let(
            _array_sum(bins), lambda total: transform(bins, lambda count: count / total)
        ),
    )
