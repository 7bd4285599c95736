"""Tests for language identification: the codebook, decoding, and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from filmlake.llm import language as language_module
from filmlake.llm import queries
from filmlake.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_executed_plan,
    generate_prose,
    sample,
)
from tests.support import get_data_dir, create_df, rows


def generate_synthetic_text(language: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language with its own set of syllables."""
    syllable_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("aeioubdgklmnprstäжф", k=2)) for _ in range(15)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors_up_to_code_capacity(classes):
    codebook = build_codebook(classes)
    min_distance = min(
        (a != b).sum() for index, a in enumerate(codebook) for b in codebook[:index]
    )
    assert (
        min_distance >= codebook.shape[1] / 4
        and (abs(codebook.sum(axis=0)) < classes).all()
    )
    margins = 3 * codebook
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.empty(0)
    )
    assert list(model.decode(margins).argmax(axis=1)) == list(range(classes))


def test_decoding_downweights_unreliable_bits():
    codebook = build_codebook(3)
    margins = np.array([[2.0, -2.0, -9.0]])
    uniform = np.full((3, 3), 1 / 3)
    weighted = np.array([[0.49, 0.49, 0.02], [1 / 3] * 3, [1 / 3] * 3])
    models = (
        LanguageModel([], codebook, reliability, np.empty(0))
        for reliability in (uniform, weighted)
    )
    assert [model.decode(margins).argmax() for model in models] == [2, 0]


def test_predicts_language_of_held_out_documents(spark):
    predictions_df = queries.predicted_languages(spark, get_data_dir("sf0.01"))
    assert get_executed_plan(predictions_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(predictions_df)
    results = predictions_df.join(sample(spark, "documents"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in results
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.ambiguous
                for row in results
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_held_out_documents_do_not_leak_into_training(spark):
    corpus = sample(spark, "documents", "sf0.001")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    modified_df = corpus.withColumns(
        {
            name: when(is_held_out, "xx").otherwise(col(name))
            for name in ("text", "lang")
        }
    )
    assert np.array_equal(
        *(
            queries.fit_language_model(df).weights
            for df in (corpus, modified_df.repartition(5))
        )
    )


def test_learns_many_languages_from_bounded_sample_of_imbalanced_corpus(spark):
    doc_counts = {language: 2000 if language == 0 else 12 for language in range(12)}
    training_rows = [
        (seed, generate_synthetic_text(lang, seed, 60), f"l{lang}")
        for lang in doc_counts
        for seed in range(doc_counts[lang])
    ]
    model = fit_language_classifier(
        create_df(spark, DOCUMENTS_SCHEMA, training_rows), sample_size=120
    )
    unseen_df = make_documents(
        spark, [generate_synthetic_text(language, -1, 12) for language in doc_counts]
    )
    assert collect_column(identify_languages(unseen_df, model), "lang_pred") == [
        f"l{language}" for language in doc_counts
    ]


def test_flags_mixed_language_text_as_ambiguous(spark):
    corpus = make_documents(spark, ["ab " * 90] * 9, lang="one").union(
        make_documents(spark, ["cd " * 90] * 9, lang="two")
    )
    predictions_df = identify_languages(
        make_documents(spark, ["ab ab", "ab cd", "cd"]), fit_language_classifier(corpus)
    )
    assert collect_column(predictions_df, "ambiguous") == [False, True, False]


def test_handles_edge_case_texts_single_or_no_language_and_column_collisions(spark):
    edge_case_df = make_documents(spark, EDGE_CASE_TEXTS, lang="en").withColumns(
        {"score": lit("mine"), "draw": lit("mine")}
    )
    expected = [
        ("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0)
        for text in EDGE_CASE_TEXTS
    ]
    predictions_df = identify_languages(
        edge_case_df, fit_language_classifier(edge_case_df.union(edge_case_df))
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, *row) for doc_id, row in enumerate(expected)
    ]
    untrained_model = fit_language_classifier(
        make_documents(spark, [generate_prose(0, 50)])
    )
    assert set(
        rows(
            identify_languages(edge_case_df, untrained_model),
            "lang_pred",
            "score",
            "ambiguous",
        )
    ) == {("und", 0.0, True)}
    assert (
        identify_languages(
            make_documents(spark, []),
            fit_language_classifier(make_documents(spark, [])),
        ).collect()
        == []
    )


def test_training_does_not_retain_arrow_copy_of_sample(spark, monkeypatch):
    corpus = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (seed, generate_synthetic_text(seed % 2, seed, 200), f"l{seed % 2}")
            for seed in range(100)
        ],
    )
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()
    fit_bits = language_module._fit_bits
    monkeypatch.setattr(
        language_module,
        "_fit_bits",
        lambda *args: allocated_bytes.append(pa.total_allocated_bytes())
        or fit_bits(*args),
    )
    assert (
        fit_language_classifier(corpus).languages == ["l0", "l1"]
        and allocated_bytes[0] <= baseline_bytes
    )
