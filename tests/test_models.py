"""Tests that the models beat naive baselines on holdout years and have no target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, expr, upper, when, year

from filmlake.expected import expected_sql
from filmlake.plans.models import catalog, queries, takings
from filmlake.sources.inputs import read_input, read_inputs
from tests.support import get_data_dir, connect_duckdb, rows


@pytest.fixture(params=["awkward", "sf0.01", "sf0.1"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


def pair_with_baseline(result, data_dir, naive_sql):
    """Append the ``naive`` baseline to the predictions (last column), asserting that all other columns match."""
    shared_cols = result.columns[:-1]
    predictions = result.toPandas().sort_values(shared_cols, ignore_index=True)
    baseline = (
        connect_duckdb(data_dir)
        .execute(expected_sql(naive_sql))
        .df()
        .sort_values(shared_cols, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        predictions[shared_cols],
        baseline[shared_cols].astype(predictions[shared_cols].dtypes),
        check_exact=True,
    )
    assert len(predictions) and np.isfinite(predictions.iloc[:, -1]).all()
    return predictions.assign(naive=baseline.naive)


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


@pytest.mark.parametrize(
    ("query", "naive_sql", "enough_runs", "share_of_naive_error"),
    [
        (queries.predict_run_total, "naive_run_totals", 200, 0.95),
        (queries.predict_foreign_gross, "naive_foreign_gross", 100, 0.85),
    ],
)
def test_gross_predictions_beat_ratio_baseline(
    spark, folder, query, naive_sql, enough_runs, share_of_naive_error
):
    runs = pair_with_baseline(query(spark, folder), folder, naive_sql)
    assert (runs.predicted_gross > 0).all()
    if len(runs) >= enough_runs:
        predicted = np.log(runs.predicted_gross)
        baseline = np.log(runs.naive)
        actual = np.log(runs.total_gross)
        assert rmse(predicted, actual) <= share_of_naive_error * rmse(baseline, actual)


def test_forecast_beats_previous_year_baseline(spark, folder, awkward_folder):
    forecast = pair_with_baseline(
        queries.forecast_country_gross(spark, folder), folder, "naive_market_forecast"
    )
    assert (forecast.forecast_gross >= 0).all()
    if folder != awkward_folder:
        assert (forecast.forecast_gross - forecast.actual_gross).abs().sum() < (
            forecast.naive - forecast.actual_gross
        ).abs().sum()


def test_win_probabilities_rank_winners_above_nominees(spark, folder):
    predictions = pair_with_baseline(
        queries.predict_award_winners(spark, folder), folder, "naive_win_chances"
    )
    assert predictions.win_probability.between(0, 1).all()
    if len(predictions) >= 200:
        mean_rank = predictions.win_probability.rank()[predictions.won].mean()
        roc_auc = (mean_rank - (predictions.won.sum() + 1) / 2) / (
            ~predictions.won
        ).sum()
        assert roc_auc >= (0.7 if len(predictions) >= 2000 else 0.6)


def test_imputed_scores_beat_mean_baseline(spark, folder):
    scores = pair_with_baseline(
        queries.impute_critic_scores(spark, folder), folder, "naive_critic_scores"
    )
    assert scores.predicted_metacritic.between(0, 100).all()
    if len(scores := scores.dropna()) >= 100:
        assert rmse(scores.predicted_metacritic, scores.metacritic) <= 0.75 * rmse(
            scores.naive, scores.metacritic
        )


def test_suggested_genres_beat_most_frequent_baseline(spark, folder):
    films = pair_with_baseline(
        queries.suggest_film_genre(spark, folder), folder, "naive_genres"
    )
    assert set(zip(films.suggested_genre_id)) <= set(
        connect_duckdb(folder).execute(expected_sql("taught_genres")).fetchall()
    )
    if len(films := films[films.label_count > 0]) >= 100:
        true_labels = set(rows(read_input(spark, folder, "films_genre")))
        hits, baseline_hits = (
            true_labels & set(zip(films.film_id, films[column]))
            for column in ("suggested_genre_id", "naive")
        )
        assert len(hits) - len(baseline_hits) >= 0.1 * len(films)


def test_segments_are_compact_and_ordered_by_descending_opening_share(spark, folder):
    runs = sorted(connect_duckdb(folder).execute(expected_sql("run_shapes")).fetchall())
    actual = sorted(map(tuple, queries.segment_run_shapes(spark, folder).collect()))
    assert [row[:3] for row in actual] == [
        (film, country, shape[0]) for film, country, shape in runs
    ]
    shapes = np.array([run[2] for run in runs])
    segments = np.array([row[3] - 1 for row in actual])
    assert set(segments) <= {0, 1, 2, 3}
    if len(runs) >= 500:
        centroids = np.array(
            [shapes[segments == segment].mean(axis=0) for segment in range(4)]
        )
        assert ((shapes - centroids[segments]) ** 2).sum() <= 0.6 * (
            (shapes - shapes.mean(axis=0)) ** 2
        ).sum()
        assert (
            ((shapes[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        ).mean() >= 0.95
        assert (np.diff(centroids[:, 0]) < 0).all()


def test_holdout_labels_do_not_leak_into_predictions(spark):
    data_dir = get_data_dir("sf0.001")
    reports, films, details = read_inputs(
        spark, data_dir, "revenue_reports", "films", "details"
    )
    nominations = read_input(spark, data_dir, "nominations")
    is_holdout = col("film_id").isin(
        [film for (film,) in rows(films.where("year >= 2025"), "film_id")]
    )
    film_country_key = concat("film_id", upper("country"))
    is_foreign = ~film_country_key.isin(
        [domestic_key for (domestic_key,) in rows(films.select(film_country_key))]
    )

    def make_perturbed_pair(df, column, condition, value_sql):
        return [
            df,
            df.withColumn(
                column, when(condition, expr(value_sql)).otherwise(col(column))
            ),
        ]

    def make_tripled_pair(column, condition):
        return make_perturbed_pair(reports, column, condition, f"{column} * 3")

    flipped_result_sql = "if(award_result = 'Winner', 'Nominee', 'Winner')"
    cases = [
        (
            lambda df: takings.forecast_market_gross(df, 2025),
            make_tripled_pair("gross_profit", year("date") >= 2025),
        ),
        (
            lambda df: takings.predict_run_totals(df, films, details, 2025),
            make_tripled_pair(
                "gross_up_to_date", is_holdout & (col("days_in_theaters") > 7)
            ),
        ),
        (
            lambda df: takings.predict_foreign_gross(df, films, details, 2025),
            make_tripled_pair("gross_up_to_date", is_holdout & is_foreign),
        ),
        (
            lambda df: catalog.impute_critic_scores(df, films, 2025),
            make_perturbed_pair(details, "metacritic", is_holdout, "1"),
        ),
        (
            lambda df: catalog.predict_winners(df, details, 2025),
            make_perturbed_pair(
                nominations,
                "award_result",
                expr("year >= 2025 AND award_result IS NOT NULL"),
                flipped_result_sql,
            ),
        ),
    ]
    for predict, input_dfs in cases:
        before, after = (rows(predict(df)) for df in input_dfs)
        assert before != after
        assert [row[-1] for row in after] == pytest.approx(
            [row[-1] for row in before], rel=1e-6
        )
