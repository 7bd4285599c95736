"""Tests for the quality rules against a pure-Python reference implementation and labelled documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from filmlake.llm import queries
from filmlake.llm.quality import (
    QualityThresholds,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_executed_plan,
    generate_prose,
    sample,
    split_words,
)
from tests.support import get_data_dir, create_df, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        make_documents(
            spark, [generate_prose(seed, 400) for seed in range(20)], lang="en"
        )
    )


def test_metrics_for_edge_case_texts(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a a a a",
        "a a a",
        "a b c d b c d e <#>",
        "ab c d a bc d",
    ]
    quality_df = evaluate_quality(make_documents(spark, texts), references)
    assert rows(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_column(quality_df, "kept") == [
        text is EDGE_CASE_TEXTS[-1] for text in texts
    ]


def test_query_matches_reference_metrics_and_labels(spark):
    quality_df = queries.document_quality(spark, get_data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(quality_df))
    texts = rows(sample(spark, "documents"), "doc_id", "text")
    assert rows(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (id, *compute_expected_metrics(text)) for id, text in texts
    ]
    confusion = Counter(
        rows(
            quality_df.filter("NOT base_failed").join(
                sample(spark, "labels"), "doc_id"
            ),
            "quality",
            "kept",
        )
    )
    assert (
        confusion[1, True] > 99 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )


def test_word_and_class_histograms_detect_different_defects(spark, references):
    clean = generate_prose(100, 300)
    keywords = " ".join(
        word for word in generate_prose(101, 500).split() if len(word) > 4
    )
    with_digits = re.sub(r"\w{5,}", r"\g<0>2024", clean)
    quality_df = evaluate_quality(
        make_documents(spark, [clean, keywords, with_digits, clean.upper()], lang="en"),
        references,
    )
    assert collect_column(quality_df, "kept") == [True, False, False, False]
    assert [
        distance > 0.3 for distance in collect_column(quality_df, "word_distance")
    ] == [False, True, False, True]
    assert [
        distance > 0.2 for distance in collect_column(quality_df, "class_distance")
    ] == [False, False, True, True]


def test_text_below_min_sample_passes_histogram_checks(spark, references):
    short_df = make_documents(spark, ["WARNING 42"], lang="en")
    assert collect_column(
        evaluate_quality(short_df, references, QualityThresholds(min_words=1)), "kept"
    ) == [True]
    assert collect_column(
        evaluate_quality(
            short_df, references, QualityThresholds(min_words=1, min_sample=5)
        ),
        "kept",
    ) == [False]


def test_unknown_language_falls_back_to_nearest_profile(spark):
    def generate_reversed_prose(seed):
        return generate_prose(seed, 1200)[::-1]

    corpus = make_documents(spark, [generate_prose(1, 1200)], lang="en").union(
        make_documents(spark, [generate_reversed_prose(2)], lang="ne")
    )
    profiles = fit_language_profiles(
        corpus.union(make_documents(spark, ["too few words"], lang="xx"))
    )
    input_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (0, generate_reversed_prose(3), None),
            (1, generate_reversed_prose(3), "en"),
            (2, generate_prose(4, 200), "xx"),
        ],
    )
    actual = rows(
        evaluate_quality(input_df, profiles), "lang", "reference_lang", "kept"
    )
    assert actual == [(None, "ne", True), ("en", "en", False), ("xx", "en", True)]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        (0, [0.5, 0.5], [0.5, 0.5]),
        (1, [1.0, 0.0], [0.0, 1.0]),
        (2, [1.0, 0.0], [0.5, 0.5]),
    ]
    distributions_df = create_df(
        spark, "doc_id int, p array<double>, q array<double>", pairs
    )
    distances = collect_column(
        distributions_df.withColumn(
            "distance", jensen_shannon_distance(col("p"), col("q"))
        ),
        "distance",
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_handles_empty_input_no_profiles_duplicates_and_column_collisions(spark):
    assert (
        fit_language_profiles(make_documents(spark, []))
        == fit_language_profiles(make_documents(spark, EDGE_CASE_TEXTS))
        == []
    )
    assert evaluate_quality(make_documents(spark, []), []).collect() == []
    single_doc_df = make_documents(spark, [generate_prose(0, 80)]).withColumns(
        {name: lit("mine") for name in ("kept", "measures", "words")}
    )
    quality_df = evaluate_quality(single_doc_df.union(single_doc_df), [])
    assert (
        rows(quality_df, "kept", "word_distance", "measures", "words")
        == [(True, None, "mine", "mine")] * 2
    )
