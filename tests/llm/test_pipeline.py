"""Tests for the corpus pipeline, stage by stage and end to end."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from filmlake.llm.__main__ import main
from filmlake.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_similar_pairs,
    find_connected_components,
    make_documents,
    generate_prose,
    sample,
    build_shingles,
)
from tests.support import get_data_dir, create_df, rows


def collect_stage_results(spark, docs):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], os.devnull)))
    assert all(result.columns == docs.columns for result in results[:-1])
    return results


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    results = collect_stage_results(spark, sample(spark, "documents", "sf0.001"))
    input_docs, identified, exact_deduped, near_deduped = (
        dict(rows(result, "doc_id", "text")) for result in results[:4]
    )
    assert identified.items() <= input_docs.items() and len(identified) >= 0.98 * len(
        input_docs
    )
    assert exact_deduped == {
        id: text for text, id in {text: id for id, text in identified.items()}.items()
    }
    components = find_connected_components(
        exact_deduped,
        find_similar_pairs(
            {id: build_shingles(text) for id, text in exact_deduped.items()}
        ),
    )
    assert set(near_deduped) == set(components.values()) and len(near_deduped) < len(
        exact_deduped
    ) < len(identified)
    mixed_rows = rows(results[4], "doc_id", "text")
    tokens_df = results[5]
    assert set(mixed_rows) < near_deduped.items() and len(set(mixed_rows)) < len(
        mixed_rows
    ) == pytest.approx(len(near_deduped), rel=0.25)
    assert rows(tokens_df, "doc_id", "round_trips") == [
        (id, True) for id, _ in mixed_rows
    ]
    corpus_pipeline.main([get_data_dir("sf0.001"), f"{tmp_path}/tokens"])
    assert rows(spark.read.parquet(f"{tmp_path}/tokens")) == rows(tokens_df)


def test_cli_runs_single_operator(spark, tmp_path):
    main(["chat", get_data_dir("sf0.001"), f"{tmp_path}/formatted"])
    total_turns = sum(
        count
        for (count,) in rows(spark.read.parquet(f"{tmp_path}/formatted"), "n_turns")
    )
    assert total_turns == sample(spark, "conversations", "sf0.001").count()


@pytest.mark.parametrize("lang", ["en", None])
def test_every_stage_handles_edge_case_rows_and_column_collisions(spark, lang):
    duplicate_rows = [
        (None, generate_prose(1, 20), lang),
        (50, generate_prose(2, 20), lang),
    ] * 2 + [(None, None, None)]
    edge_case_df = make_documents(spark, EDGE_CASE_TEXTS, lang=lang).union(
        create_df(spark, DOCUMENTS_SCHEMA, duplicate_rows)
    )
    edge_case_df = edge_case_df.withColumns(
        {
            name: lit("mine")
            for name in ("ambiguous", "document", "kept", "component_id", "ids")
        }
    )
    *filtered_dfs, tokens_df = (
        stage(spark, edge_case_df, os.devnull) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.columns == edge_case_df.columns
        and set(rows(result)) <= set(rows(edge_case_df))
        for result in filtered_dfs
    )
    assert [edge_case_df.count() - result.count() for result in filtered_dfs[:3]] == [
        5,
        4,
        0,
    ]
    assert rows(tokens_df, "round_trips") == [(True,)] * edge_case_df.count()


def test_empty_corpus_produces_empty_output(spark):
    assert all(
        result.isEmpty()
        for result in collect_stage_results(spark, make_documents(spark, []))
    )


def test_task_retries_do_not_change_stage_output(spark):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    docs = sample(spark, "documents", "sf0.001")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        flaky_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
        assert rows(stage(spark, flaky_df, os.devnull)) == rows(
            stage(spark, docs, os.devnull)
        )
