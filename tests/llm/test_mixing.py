"""Tests for source mixing: the Poisson quantile function, source proportions, and output order."""

import math
import statistics
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, expr, lit

from filmlake.llm import queries
from filmlake.llm.mixing import (
    weights_by_source,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    temperature_weights,
)
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents, sample
from tests.support import get_data_dir, create_df, rows


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 100 < 10 THEN NULL ELSE 'web' END AS source"
    return (
        spark.range(20_000)
        .selectExpr("id AS doc_id", source_expr)
        .withColumn("text", lit("0123456789"))
    )


def test_poisson_quantile_matches_cumulative_sum_of_pmf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1.0
            for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.01, 0.3, 0.5, 0.77, 0.999999)
        for mean in (0.0, 0.001, 0.5, 1.0, 7.3, 5000.0)
    ]
    result_df = create_df(spark, "p double, mean double", cases).withColumn(
        "k", poisson_quantile(col("p"), col("mean"))
    )
    assert rows(result_df, "k", "p", "mean") == sorted(
        (reference_quantile(*case), *case) for case in cases
    )


def test_sources_match_target_weights_with_poisson_copy_counts(corpus):
    mixed_rows = mix_sources(
        corpus, weights_by_source({"web": 5, "rare": 3}, others=2), epochs=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 20_000, "rare": 12_000, None: 8000}, rel=0.04
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    web_counts = [copy_counts[id] for id in range(20_000) if id % 100 >= 10]
    assert statistics.variance(web_counts) == pytest.approx(
        statistics.mean(web_counts), rel=0.05
    )
    assert {(row.doc_id, row.copy) for row in mixed_rows} == {
        (id, n + 1) for id in copy_counts for n in range(copy_counts[id])
    }


def test_order_is_shuffled_and_depends_only_on_seed(corpus, configure):
    def collect_doc_ids(documents, seed):
        return [
            row.doc_id
            for row in mix_sources(
                documents, temperature_weights(0.5), seed=seed
            ).collect()
        ]

    baseline_ids = collect_doc_ids(corpus, seed=1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    assert (
        baseline_ids
        == collect_doc_ids(corpus.repartition(5), seed=1)
        != collect_doc_ids(corpus, seed=2)
    )
    assert abs(statistics.correlation(baseline_ids, range(len(baseline_ids)))) < 0.03
    assert sum(a == b for a, b in zip(baseline_ids, baseline_ids[1:])) < 10


def test_sampling_rates_for_edge_case_sources(spark):
    edge_case_df = create_df(
        spark,
        "source string, text string",
        [("a", "xxx"), ("a", None), ("b", ""), ("c", "x"), (None, "xx")],
    )
    rates_df = compute_sampling_rates(
        edge_case_df,
        weights_by_source({"a": 1, "b": 1, "c": -1, "absent": 9}, others=1),
    )
    assert rows(rates_df) == [
        (None, 2, 1.5),
        ("a", 3, 1.0),
        ("b", 0, 0.0),
        ("c", 1, 0.0),
    ]
    assert set(
        rows(compute_sampling_rates(edge_case_df, weights_by_source({})), "rate")
    ) == {(0.0,)}


def test_preserves_edge_case_rows_regardless_of_column_names(spark):
    edge_case_df = make_documents(spark, EDGE_CASE_TEXTS).union(
        create_df(spark, DOCUMENTS_SCHEMA, [(None, "twice")] * 2)
    )
    edge_case_df = edge_case_df.withColumns(
        {
            name: lit("mine")
            for name in ("rate", "copy", "identity", "document", "size", "a.b")
        }
    )
    mixed_df = mix_sources(
        edge_case_df, temperature_weights(1), epochs=20, numbered=False
    )
    assert mixed_df.columns == edge_case_df.columns and set(rows(mixed_df)) == set(
        rows(edge_case_df)
    )
    assert mixed_df.filter("doc_id IS NULL").count() % 2 == 0
    assert mix_sources(edge_case_df, temperature_weights(1)).columns == [
        *edge_case_df.columns,
        "shuffle_key",
    ]
    assert (
        mix_sources(
            edge_case_df.withColumn("tags", expr("map(1, 2)")),
            temperature_weights(1),
            epochs=20,
        ).count()
        == mixed_df.count()
    )
    assert (
        mix_sources(make_documents(spark, []), temperature_weights(0.5)).collect() == []
    )


def test_query_preserves_approximate_corpus_size(spark):
    mixed_df = queries.mixed_documents(spark, get_data_dir("sf0.01"))
    corpus = sample(spark, "documents")
    assert set(rows(mixed_df, *corpus.columns)) <= set(rows(corpus))
    assert mixed_df.count() == pytest.approx(corpus.count(), rel=0.1)
