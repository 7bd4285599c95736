"""Tests for PII detection: pattern matching, the CRF and the tagger. All names, numbers and secrets are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from filmlake.llm import queries
from filmlake.llm.crf import CRFModel, propagate_beliefs
from filmlake.llm.pii import SPANS_SCHEMA, detect_pii, fit_tagger, mask_spans
from filmlake.llm.pii_examples import plant, generate_synthetic_examples
from filmlake.llm.pii_patterns import KINDS, pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_executed_plan,
    generate_prose,
    sample,
    sha256,
)
from tests.support import get_data_dir, create_df, rows

SAMPLE_DOCUMENT = f"we met Dr. Amara Okafor in Lagos last week. {generate_prose(1, 3000)} and then OKAFOR left Lagos for good."


def find_reference_spans(text):
    def is_luhn_valid(digits):
        return (
            sum(
                int(digit)
                for digit in "".join(
                    str(int(d) << n % 2) for n, d in enumerate(digits[::-1])
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(sample(spark, "documents")))


def detect_entities(spark, tagger, *texts):
    spans = collect_column(detect_pii(make_documents(spark, texts), tagger), "spans")
    return [
        [(kind, text[start:end]) for kind, start, end in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a@.-_ +(1é٣🎬",
        "@b.c",
        "25",
        "256",
        "007",
        ".1.",
        "1.2.3",
        "4111 1111",
        "-1111-1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    assert all(pattern_spans(text) == find_reference_spans(text) for text in texts)
    assert {span[0] for text in texts for span in pattern_spans(text)} == set(KINDS)
    assert not any(
        map(
            pattern_spans,
            ["a" * 10**6 + "@", "1" * 10**6, "9" * 5000 + ".1.1.1", "@" * 10**6],
        )
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(2, 3, 3)) / 2
    for skip_edges, tolerance in (([(1, 4)], 1e-9), ([(1, 4), (0, 3)], 0.03)):
        edges_by_type = [[(0, 1), (1, 2), (2, 3)], skip_edges]
        node_weights = np.zeros((3, 5))
        pair_weights = np.zeros((2, 3, 3))
        for labels in product(range(3), repeat=5):
            pair_indices = [
                (edge_type, labels[a], labels[b])
                for edge_type, edges in enumerate(edges_by_type)
                for a, b in edges
            ]
            weight = np.exp(
                scores[labels, range(5)].sum()
                + sum(pairwise[index] for index in pair_indices)
            )
            node_weights[labels, range(5)] += weight
            np.add.at(pair_weights, tuple(zip(*pair_indices)), weight)
        marginals = propagate_beliefs(
            scores, [tuple(np.array(edges).T) for edges in edges_by_type], pairwise
        )
        for actual, exact in zip(marginals, (node_weights, pair_weights)):
            assert actual == pytest.approx(
                exact / node_weights[:, 0].sum(), abs=tolerance
            )


def test_label_propagates_to_distant_mention_only_via_skip_edges(spark, tagger):
    text_without_honorific = SAMPLE_DOCUMENT.replace("Dr. ", "")
    assert detect_entities(spark, tagger, SAMPLE_DOCUMENT, text_without_honorific) == [
        [("name", "Amara Okafor"), ("name", "OKAFOR")],
        [],
    ]
    linear_chain_model = CRFModel(
        tagger.known, tagger.unary, tagger.pairwise * np.array([1, 1, 0])[:, None, None]
    )
    assert detect_entities(spark, linear_chain_model, SAMPLE_DOCUMENT) == [
        [("name", "Amara Okafor")]
    ]


def test_detects_held_out_entities_regardless_of_partitioning(spark, tagger):
    texts, spans = zip(*(plant(generate_prose(seed, 200), seed) for seed in range(400)))
    expected_spans = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    single_partition_df, multi_partition_df = (
        detect_pii(make_documents(spark, texts).repartition(count), tagger)
        for count in (1, 7)
    )
    assert collect_column(single_partition_df, "spans") == collect_column(
        multi_partition_df, "spans"
    )
    detected_spans = {
        (doc_id, *span)
        for doc_id, doc_spans in enumerate(collect_column(single_partition_df, "spans"))
        for span in doc_spans
    }
    for kind, min_precision_recall in (("name", 0.75), ("secret", 0.95)):
        actual, expected = (
            {span for span in span_set if span[1] == kind}
            for span_set in (detected_spans, expected_spans)
        )
        assert len(actual & expected) >= min_precision_recall * max(
            len(actual), len(expected)
        )


def test_query_keeps_pattern_spans_and_adds_secrets_with_few_false_positives(spark):
    result_df = queries.personal_data(spark, get_data_dir("sf0.01"))
    texts = collect_column(sample(spark, "documents"), "text")
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    mismatch_count = 0
    for text, (_, *counts, digest, spans) in zip(texts, rows(result_df), strict=True):
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        secret_spans = [
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in KINDS
        ]
        assert digest == sha256(",".join(base_spans)) and spans.startswith(
            ",".join(base_spans)
        )
        assert set(secret_spans) <= set(spans.split(","))
        mismatch_count += spans != ",".join(base_spans + secret_spans)
    assert mismatch_count <= 0.01 * len(texts)


def test_masking_merges_overlapping_spans(spark, tagger):
    texts = ["🎬 mail a@10.0.0.1 or Mr. Bolan, password=x7k2m9q4z1 ok", "nothing", None]
    detected_df = detect_pii(make_documents(spark, texts), tagger)
    expected = ["🎬 mail [EMAIL] or Mr. [NAME], password=[SECRET] ok", "nothing", None]
    assert (
        collect_column(
            detected_df.withColumn("masked", mask_spans(col("text"), col("spans"))),
            "masked",
        )
        == expected
    )


def test_handles_edge_case_texts_empty_inputs_duplicates_and_column_collisions(
    spark, tagger
):
    assert not any(detect_entities(spark, tagger, *EDGE_CASE_TEXTS))
    assert generate_synthetic_examples(make_documents(spark, EDGE_CASE_TEXTS)).filter(
        "text IS NOT NULL"
    ).count() == len(EDGE_CASE_TEXTS)
    single_doc_df = make_documents(spark, ["Dr. Okafor, a@b.c"]).withColumn(
        "spans", lit("mine")
    )
    for examples in ([], [(None, None), ("a", [("email", 0, 1)])]):
        untrained_tagger = fit_tagger(
            create_df(spark, f"text string, spans {SPANS_SCHEMA}", examples)
        )
        assert (
            collect_column(
                detect_pii(single_doc_df.union(single_doc_df), untrained_tagger),
                "spans",
            )
            == [[("email", 12, 17)]] * 2
        )
    assert detect_pii(make_documents(spark, []), tagger).collect() == []
