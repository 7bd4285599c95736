"""Tests for the generic operators, checked against brute-force Python implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from filmlake.operators import graph, joins
from filmlake.operators.changes import (
    delete_where,
    conform_to_schema,
    update_from,
    update_where,
)
from filmlake.operators.graph import connected_components, distances
from filmlake.operators.joins import (
    find_common_members,
    find_hot_keys,
    lookup,
    salted_lookup,
    semi_join,
    without_match,
)
from filmlake.operators.ordering import exact_median, with_row_number, with_ranks
from filmlake.operators.pruning import build_key_range_filter
from filmlake.operators.similarity import (
    minhash_signatures,
    count_overlaps,
    find_overlapping_sets,
    self_join_on_signature,
)
from filmlake.operators.substrings import find_substring_matches
from filmlake.schema import DETAILS
from tests.support import create_df, sort_rows, rows


@pytest.fixture
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_null_join_keys_match_only_with_match_nulls(spark):
    fact_df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    dim_df = create_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert rows(lookup(fact_df, dim_df, "key")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    assert rows(lookup(fact_df, dim_df, "key", "inner", match_nulls=True)) == [
        (None, "none"),
        (1, "one"),
        (1, "one"),
    ]
    assert rows(semi_join(fact_df, dim_df.union(dim_df), "key")) == [(1,), (1,)]
    assert rows(without_match(fact_df, dim_df, "key")) == [(None,), (2,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_lookup(
    spark, configure, many_partitions, how, match_nulls
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(0, 3000, 1, 4).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN 0 WHEN 2 THEN 7 END AS key"
    )
    dim_df = create_df(
        spark,
        "key int, name string",
        [(0, "hot"), (0, "hot too"), (8, "cold"), (None, "none")],
    )
    assert len(find_hot_keys(fact_df, "key")) == 3
    salted_df, unsalted_df = (
        join(fact_df, dim_df, "key", how, match_nulls)
        for join in (salted_lookup, lookup)
    )
    assert rows(salted_df) == rows(unsalted_df)


def test_salting_spreads_a_hot_key_without_adaptive_execution(
    spark, configure, many_partitions
):
    fact_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = salted_lookup(
        fact_df, spark.range(30_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id())
            .agg(F.count("value"))
            .collect()
        )
        < 7500
    )


def test_hot_keys_are_detected_after_a_selective_filter_and_cached(
    spark, many_partitions
):
    def build_filtered_df():
        return (
            spark.range(20_000_000)
            .filter("id % 100000 = 0")
            .selectExpr("if(id < 8000000, -1, id) AS key")
        )

    def get_last_job_id():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    hot_keys = find_hot_keys(build_filtered_df(), "key")
    job_id = get_last_job_id()
    assert (
        len(hot_keys) == 1
        and find_hot_keys(build_filtered_df(), "key") == hot_keys
        and get_last_job_id() == job_id
    )


def test_hot_key_detection_scans_each_table_once(spark, many_partitions, monkeypatch):
    wide_df = spark.range(900).selectExpr(
        "id", "id % 2 AS half", "if(id < 300, -1, id) AS third"
    )
    narrow_df = spark.range(900).selectExpr("id % 3 AS half")
    probes = [
        (wide_df, "half"),
        (narrow_df, "half"),
        (wide_df, "id"),
        (wide_df, ["half", "third"]),
        (wide_df, "third"),
    ]
    expected = [find_hot_keys(*probe) for probe in probes]
    scans = []
    original_frequent_keys = joins._frequent_keys
    monkeypatch.setattr(
        joins,
        "_frequent_keys",
        lambda probe: scans.append(probe) or original_frequent_keys(probe),
    )
    assert joins.find_hot_keys_for_tables(*probes) == expected
    assert list(map(len, expected)) == [2, 3, 0, 2, 1] and len(scans) == 2


@pytest.mark.parametrize("size", [0, 3, 400])
def test_key_range_filter_covers_all_batch_keys(spark, size):
    keys = random.Random(size).sample(range(2000), size)
    range_filter = build_key_range_filter(
        create_df(spark, "id bigint", zip([*keys, None])), "id"
    )
    covered_keys = {id for (id,) in spark.range(2000).filter(range_filter).collect()}
    assert set(keys) <= covered_keys and (size > 3 or covered_keys == set(keys))


def test_updates_read_old_values_and_null_conditions_leave_rows_unchanged(spark):
    target_df = create_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    condition = col("a") < 3
    assert rows(
        update_where(target_df, condition, {"a": col("b") + 5, "b": col("a")})
    ) == [(None, 7), (5, 6), (7, 1)]
    assert rows(delete_where(target_df, condition)) == [(None, 7), (5, 6)]
    source_df = create_df(spark, "a int, new int", [(1, None), (9, 9)])
    assert rows(update_from(target_df, source_df, ["a"], {"b": "new"})) == [
        (None, 7, False),
        (1, None, True),
        (5, 6, False),
    ]


def test_defaults_apply_only_to_omitted_columns(spark):
    input_df = create_df(
        spark, "film_id string, budget_currency string", [("ff1", None)]
    )
    assert rows(conform_to_schema(input_df, DETAILS), "budget_currency") == [(None,)]
    assert rows(
        conform_to_schema(input_df.select("film_id"), DETAILS),
        "budget_currency",
        "budget",
    ) == [("USD", None)]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, size):
    values = random.Random(size).sample(range(10_000), size)
    numbered_df = with_row_number(
        create_df(spark, "value int", [(value,) for value in values]).repartition(5),
        [desc("value")],
    )
    assert rows(numbered_df, "position", "value") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_ranks_and_medians_of_groups_that_span_partitions(spark, many_partitions):
    rng = random.Random(0)
    records = [
        (key, rng.choice(["hot"] * 6 + ["cold", None]), rng.randint(0, 12))
        for key in range(200)
    ]
    records += [(200, "single", 4), (201, "pair", 1), (202, "pair", 2)]
    df = create_df(spark, "key int, team string, value int", records)
    values_by_team = {
        team: [value for _, other, value in records if other == team]
        for _, team, _ in records
    }
    expected_ranks = [
        (
            key,
            1 + sum(other < value for other in values_by_team[team]),
            sum(other <= value for other in values_by_team[team]),
        )
        for key, team, value in records
    ]
    assert (
        rows(
            with_ranks(df, ["team"], col("value"), ["key"]),
            "key",
            "first_rank",
            "last_rank",
        )
        == expected_ranks
    )
    expected_medians = sort_rows(
        (team, len(values), statistics.median(values))
        for team, values in values_by_team.items()
    )
    assert (
        rows(exact_median(df, ["team"], "value", ["key"], size=F.count("*")))
        == expected_medians
    )


def test_common_members_match_three_way_join(spark):
    rng = random.Random(0)
    pairs = {(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(50)}
    left, right = (
        {
            (group, member)
            for group in range(9)
            for member in rng.sample(range(20), group * 2)
        }
        for _ in "lr"
    )
    left_df = create_df(spark, "a int, m int", left)
    right_df = create_df(spark, "b int, m int", right)
    result = find_common_members(
        create_df(spark, "a int, b int", pairs), left_df, ["a"], right_df, ["b"], "m"
    )
    expected = [
        (a, b, m)
        for a, b in pairs
        for m in range(20)
        if (a, m) in left and (b, m) in right
    ]
    assert rows(result, "a", "b", "m") == sorted(expected)


def test_common_members_avoid_join_explosion_with_skew_on_either_side(spark):
    # Either fixed join order would produce ten billion intermediate rows.
    size = 100_000
    pairs = spark.range(1, size).selectExpr(
        "inline(array(struct(0L AS a, id AS b), struct(id AS a, 0L AS b)))"
    )
    members = spark.range(1, size).selectExpr("explode(array(0, id))", "id")
    result = find_common_members(
        pairs, members.toDF("a", "m"), ["a"], members.toDF("b", "m"), ["b"], "m"
    )
    assert result.count() == 2 * (size - 1)


def test_connected_components_handle_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(1000, 3000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 500)),
        (7, 7),
        (8, 9),
        (9, 8),
        (8, 9),
    ]
    components = [chain, range(100, 501), [7], [8, 9]]
    expected = sorted(
        (vertex, min(component), len(component))
        for component in components
        for vertex in component
    )
    assert (
        rows(connected_components(create_df(spark, "a int, b int", edges))) == expected
    )


def test_distances_use_the_shortest_path_in_a_cycle(spark):
    cycle = [(member % 9, group) for group in range(9) for member in (group, group + 1)]
    memberships = create_df(spark, "member int, team int", [*cycle, (20, 30), (21, 30)])
    result = distances(
        memberships, create_df(spark, "member int", [(0,)]), "member", "team"
    )
    assert rows(result) == [(member, min(member, 9 - member)) for member in range(9)]


def test_distances_prune_memberships_each_iteration_and_return_a_plan_without_unions(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = graph.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts.extend([materialized_df.count()] if purpose == "memberships" else [])
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    chain = create_df(
        spark,
        "member int, team int",
        [(team + step, team) for team in range(4) for step in (0, 1)],
    )
    result = distances(chain, create_df(spark, "member int", [(0,)]), "member", "team")
    assert (
        row_counts == [8, 6, 4, 2]
        and "Union" not in result._jdf.queryExecution().analyzed().toString()
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_overlap_counts_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    sets = {
        set_id: {0, *rng.sample(range(rng.choice([7, 12, 60])), rng.randint(0, 7))}
        for set_id in range(80)
    }
    members = create_df(
        spark,
        "set_id int, item int, value int",
        [(n, item, -item) for n in sets for item in sets[n]],
    )
    intersections = {(a, b): sets[a] & sets[b] for a, b in combinations(sets, 2)}
    expected = [
        (*pair, len(items), -max(items), -min(items))
        for pair, items in intersections.items()
        if len(items) >= min_shared
    ]
    assert expected and rows(count_overlaps(members, min_shared)) == expected


def test_overlap_counts_avoid_expanding_large_sets_that_share_one_item(spark):
    # Every pair of sets shares one item. Expanding a set for each pair would produce half a billion rows.
    sets = spark.range(1000).selectExpr(
        "id AS set_id", "explode(sequence(0, 999)) AS other"
    )
    members = sets.selectExpr(
        "set_id",
        "least(set_id, other) * 1000 + greatest(set_id, other) AS item",
        "0 AS value",
    )
    assert count_overlaps(members, 2).isEmpty()


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0.0), (3, 0.0), (3, 0.5), (2, 0.7)]
)
def test_overlapping_sets_have_no_false_negatives(spark, min_shared, min_jaccard):
    rng = random.Random(min_shared)
    sets = {
        set_id: {0, *rng.sample(range(rng.choice([6, 12, 60])), rng.randint(0, 6))}
        for set_id in range(80)
    }
    sets[80] = set(range(60))

    def meets_thresholds(a, b, shared_count):
        return (
            shared_count >= min_shared
            and shared_count / len(sets[a] | sets[b]) >= min_jaccard
        )

    members = create_df(
        spark,
        "set_id int, item int",
        [(set_id, item) for set_id in sets for item in sets[set_id]],
    )
    pair_counts = Counter(
        rows(find_overlapping_sets(members, min_shared, min_jaccard), "set_a", "set_b")
    )
    assert all(
        shared_count == len(sets[a] & sets[b])
        for (a, b), shared_count in pair_counts.items()
    )
    expected = {
        (a, b)
        for a, b in combinations(sets, 2)
        if meets_thresholds(a, b, len(sets[a] & sets[b]))
    }
    assert expected and expected <= set(pair_counts)


def test_items_shared_by_all_sets_generate_no_candidate_pairs(spark):
    members = spark.range(3000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id DIV 2)) AS item"
    )
    assert (
        find_overlapping_sets(members, min_shared=3)
        .select("set_a", "set_b")
        .distinct()
        .count()
        == 1500
    )


def test_frequent_items_generate_no_candidate_pairs_below_jaccard_threshold(spark):
    items_sql = "array(-1, -2, -3, id DIV 2, 10000 + id, 20000 + id)"
    members = spark.range(3000).selectExpr(
        "id AS set_id", f"explode({items_sql}) AS item"
    )
    assert (
        find_overlapping_sets(members, 3, 0.5)
        .select("set_a", "set_b")
        .distinct()
        .count()
        == 1500
    )


def test_tiled_self_join_returns_all_pairs_for_a_hot_signature(spark):
    skewed_df = create_df(
        spark, "signature int, key int", [(key // 40, key) for key in range(43)]
    )
    expected = sorted([*combinations(range(40), 2), *combinations(range(40, 43), 2)])
    assert (
        rows(
            self_join_on_signature(skewed_df, ["signature"], "key", tile_rows=6),
            "key_a",
            "key_b",
        )
        == expected
    )


def test_minhash_has_high_recall_at_the_jaccard_threshold(spark):
    # Each pair has an intersection of 7 items and a union of 10, so its Jaccard similarity is 0.7.
    sides = spark.range(2000).selectExpr("id AS pair", "explode(array(0, 1)) AS side")
    members = sides.selectExpr(
        "*", "explode(sequence(pair * 10 + side, pair * 10 + 7 + 2 * side)) AS item"
    )
    buckets = (
        minhash_signatures(members, "item", 0.7)
        .groupBy("signature")
        .agg(collect_list("pair").alias("pairs"))
    )
    collisions = {
        tuple(pairs)
        for (pairs,) in buckets.filter("size(pairs) > 1").select("pairs").collect()
    }
    assert all(a == b for a, b in collisions)
    assert len(collisions) >= 1985


TEXT_LIST_STRATEGY = st.lists(st.text("aб🎬 %", max_size=20), max_size=12)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=TEXT_LIST_STRATEGY, others=TEXT_LIST_STRATEGY)
def test_substring_matches_equal_brute_force_search(spark, texts, others):
    substrings = others + [
        text[start:end]
        for text in texts
        for start, end in ((0, 99), (1, 4), (2, 11), (-3, 99))
    ]
    result = find_substring_matches(
        create_df(spark, "text_id int, text string", enumerate(texts)),
        create_df(spark, "piece string", zip(substrings)),
    )
    expected = {
        (text_id, substring)
        for text_id, text in enumerate(texts)
        for substring in substrings
        if substring in text
    }
    assert rows(result) == sorted(expected)
