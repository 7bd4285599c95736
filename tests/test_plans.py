"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from filmlake.operators import joins
from filmlake.operators.joins import lookup, without_match
from filmlake.plans.awards import nominations
from filmlake.plans.catalog import queries as catalog
from filmlake.plans.integrity import queries as integrity
from filmlake.plans.market import queries as market
from filmlake.plans.revenue import queries as revenue
from filmlake.plans.revenue.corrections import validate_corrections
from filmlake.sources.inputs import read_inputs
from tests.support import get_data_dir, create_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

REPORT_QUERIES = [
    revenue.monthly_gross,
    revenue.seasonal_gross,
    revenue.monthly_gross_continuous,
    revenue.reporting_delays,
    revenue.release_spells,
    market.film_market_profile,
    market.top_films_per_year,
    market.genre_season_gross,
    market.director_careers,
    market.daily_market_trend,
    market.revenue_subtotals,
    market.approx_dominant_films,
    catalog.search_in_film_general_info,
    catalog.search_many_titles,
    integrity.check_foreign_keys,
]


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_stage(plan: str, column: str) -> str:
    """Return the plan fragment between the scan of a column and the first exchange above it."""
    return next(
        stage
        for stage in plan.split("Exchange")
        if re.search(rf"FileScan parquet \[[^]]*{column}", stage)
    )


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=lambda query: query.__name__)
def test_report_avoids_unscalable_operators_and_scans_revenue_at_most_once(
    spark, configure, query
):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(query(spark, get_data_dir("sf0.001")))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert len(re.findall(r"FileScan.*revenue_reports", plan)) <= 1


def test_monthly_gross_prunes_columns_and_aggregates_before_shuffle(spark):
    plan = get_final_plan(revenue.monthly_gross(spark, get_data_dir("sf0.001")))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)]", plan)[1]
    )
    assert scanned_columns == [
        "film_id",
        "country",
        "year",
        "week",
        "gross_profit",
        "gross_up_to_date",
    ]
    assert plan.count("Exchange") == 2 and "partial_max" in plan.split("Exchange")[-1]


def test_title_search_semi_joins_both_bridge_tables_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = get_final_plan(
        catalog.search_by_film_name(spark, get_data_dir("sf0.01"), ["CAFE"])
    )
    for column in ("genre_id", "role_in_team"):
        assert re.search(r"BroadcastHashJoin.*LeftSemi", get_scan_stage(plan, column))


def test_existing_nominations_are_scanned_once_and_filtered_before_shuffle(
    spark, monkeypatch
):
    plans, materialize = [], nominations.materialize
    monkeypatch.setattr(
        nominations,
        "materialize",
        lambda df, _: plans.append(get_final_plan(df)) or materialize(df),
    )
    tables = read_inputs(
        spark,
        get_data_dir("sf0.01"),
        "details",
        "nominations",
        "filmography",
        "persons",
    )
    batch_scope = nominations.build_batch_scope(
        tables[0].limit(20).selectExpr("imdb_reference AS const"), *tables
    )
    (plan,) = [plan for plan in plans if "/nominations.parquet" in plan]
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi", get_scan_stage(plan, "award_result")
    )
    assert 0 < batch_scope.nominations.count() < tables[1].count() / 2


def test_hot_key_detection_does_not_scan_revenue_table_during_ingest(
    spark, monkeypatch
):
    probed_dfs = []
    frequent_keys = joins._frequent_keys
    monkeypatch.setattr(
        joins,
        "_frequent_keys",
        lambda probe: probed_dfs.append(probe.hashes) or frequent_keys(probe),
    )
    revenue.ingest_revenue(spark, get_data_dir("sf0.001"))
    assert {
        path.rpartition("/")[2]
        for hashes_df in probed_dfs
        for path in hashes_df.inputFiles()
    } == {"revenue_feed.parquet"}


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_final_plan(market.top_films_per_year(spark, get_data_dir("sf0.001"))),
    )


def test_small_correction_feed_does_not_shuffle_large_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    validated_df = validate_corrections(
        *read_inputs(spark, get_data_dir("sf0.01"), "revenue_feed", "revenue_reports")
    )
    assert re.search(r"BroadcastHashJoin.*LeftSemi", get_final_plan(validated_df))


@pytest.mark.parametrize("join", [lookup, without_match])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, join
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    joined_df = join(
        facts_df,
        facts_df.groupBy("key").agg(F.max("id").alias("last")).filter("last % 2 = 0"),
        "key",
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    )


def test_awards_import_does_not_broadcast_after_filtering_existing_tables(
    spark, monkeypatch
):
    plans, materialize = [], nominations.materialize
    monkeypatch.setattr(
        nominations,
        "materialize",
        lambda df, _: plans.append(get_final_plan(df)) or materialize(df),
    )
    schema = (
        "award_id string, year int, is_winner string, is_primary string, const string"
    )
    awards_df = create_df(
        spark,
        schema,
        [("e", 2024, "True", "False", "tt1"), ("e", 2024, "True", "True", "nm1")],
    )
    existing_df = create_df(
        spark,
        "nominations",
        [dict(film_id="f", year=2023, award_id="e", person_id="p")],
    )
    films_df = create_df(spark, "const string, film_id string", [("tt1", "f")])
    titles_df = nominations.find_pending_titles(awards_df, films_df, existing_df, [])
    crews_df = create_df(
        spark, "film_id string, person_id string, const string", [("f", "p", "nm1")]
    )
    person_candidates_df = nominations.build_person_candidates(
        titles_df, awards_df, crews_df
    )
    validated_df = nominations.validate_candidates(
        nominations.build_film_candidates(titles_df), person_candidates_df, existing_df
    )
    assert "Broadcast" not in "".join([*plans, get_final_plan(validated_df)])
    assert validated_df.select("film_id", "person_id", "reason").collect() == [
        ("f", "p", None)
    ]
