"""Tests for URL rule matching against a brute-force reference implementation."""

import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from filmlake.expected import expected_sql
from filmlake.llm import queries, urls
from filmlake.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from tests.llm.support import get_executed_plan, sample
from tests.support import assert_matches_sql, create_df, rows

PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?/en/",
        "http://example.com/en",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x#y",
        "http://example.com/EN/",
        "http://badexample.com/en/",
        "x://net/es/?a=b://c",
    ),
    *(
        "http://a.www.example.com/en/",
        "http://example.com:80/en/",
        "http://É.net/fr/\n",
        "http://.com//",
    ),
    "http://" + "a." * 50_000 + "net" + "/es" * 50_000,
]


def test_query_matches_reference_sql_including_edge_case_urls(spark, tmp_path):
    edge_case_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(-index, url) for index, url in enumerate(EDGE_CASE_URLS, 1)],
    )
    sample(spark, "pages").select(edge_case_df.columns).union(
        edge_case_df
    ).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect().execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(verdicts_df, connection, expected_sql("url_verdicts"))
    assert (
        "Exchange" not in get_executed_plan(verdicts_df)
        and get_executed_plan(verdicts_df).count("ArrowEvalPython") == 1
    )


def test_trie_finds_longest_matching_rule(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(
            "/" + rng.choice(["", "x", "xy", "y"]) for _ in range(rng.randint(0, 3))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), generate_host(), generate_path())
        for _ in range(80)
    ]
    test_urls = [(generate_host(), generate_path()) for _ in range(600)]

    def find_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (best.host + best.path, best.verdict) if best else (None, BLOCK)

    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(test_urls)
        ],
    )
    actual = rows(
        apply_url_rules(pages_df, rules, default=BLOCK), "page_id", "rule", "verdict"
    )
    assert actual == [
        (page_id, *find_expected_match(*url)) for page_id, url in enumerate(test_urls)
    ]


def test_handles_no_rules_empty_input_duplicates_and_column_collisions(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(None, "http://a/b")] * 2).withColumns(
        {"host": lit(1), "verdict": lit(2)}
    )
    assert (
        rows(apply_url_rules(pages_df, []), "host", "rule", "verdict")
        == [("a", None, ALLOW)] * 2
    )
    assert apply_url_rules(pages_df.limit(0), queries.URL_RULES).collect() == []


def test_rejects_malformed_and_oversized_rule_lists(monkeypatch):
    with pytest.raises(ValueError, match="Not a URL rule"):
        urls.build_trie([Rule(BLOCK, "example.com/en")])
    monkeypatch.setattr(urls, "MAX_RULE_CHARS", 20)
    with pytest.raises(ValueError, match="too many to broadcast"):
        urls.build_trie(queries.URL_RULES)
