"""Accuracy tests comparing approximate aggregations with exact results."""

import math

import pytest

from filmlake.expected import expected_sql
from filmlake.plans.market.queries import (
    approx_films_on_release,
    approx_screen_gross_quantiles,
)
from filmlake.plans.network.credits import estimate_collaborator_counts
from filmlake.plans.network.queries import approx_collaborator_counts
from tests.support import get_data_dir, connect_duckdb, sort_rows, rows


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


def pair_with_exact_values(estimated, data_dir, sql):
    """Return (estimate, exact) pairs from the last column, asserting that all other columns match."""
    estimated, exact = rows(estimated), sort_rows(
        connect_duckdb(data_dir).execute(sql).fetchall()
    )
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    return [
        (estimated_row[-1], exact_row[-1])
        for estimated_row, exact_row in zip(estimated, exact)
    ]


def test_films_on_release_are_within_five_percent(spark, folder):
    exact_sql = expected_sql("exact_films_on_release")
    for estimate, exact in pair_with_exact_values(
        approx_films_on_release(spark, folder), folder, exact_sql
    ):
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = expected_sql("sorted_takings_per_screen")
    groups = {
        (country, year): values
        for country, year, values in connect_duckdb(folder)
        .execute(exact_sql)
        .fetchall()
    }
    for country, year, count, *estimates in approx_screen_gross_quantiles(
        spark, folder
    ).collect():
        values = groups.pop((country, year))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not groups


def test_collaborator_counts_are_within_ten_percent(spark, folder):
    exact_sql = expected_sql("exact_collaborator_counts")
    for estimate, exact in pair_with_exact_values(
        approx_collaborator_counts(spark, folder), folder, exact_sql
    ):
        assert estimate >= 0 and abs(estimate - exact) <= max(2, 0.1 * exact)


def test_collaborator_counts_do_not_truncate_large_crews(spark):
    large_crew = spark.range(20_000).selectExpr(
        "'epic' AS film_id", "string(id) AS person_id"
    )
    small_crews = spark.range(6000).selectExpr(
        "string(id) AS film_id", "explode(array('0', string(-1 - id)))"
    )
    estimates = dict(
        rows(
            estimate_collaborator_counts(large_crew.union(small_crews)),
            "person_id",
            "collaborator_estimate",
        )
    )
    assert (estimates["0"], estimates["1"], estimates["-1"]) == pytest.approx(
        (25_999, 19_999, 1), rel=0.05
    )
