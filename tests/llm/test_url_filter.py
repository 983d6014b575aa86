"""Tests for the Bloom filter cascade and URL rules, compared with brute-force matching. All hosts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from lakelens.llm import queries
from lakelens.llm.bloom_cascade import build_cascade
from lakelens.llm.url_filter import apply_url_rules
from tests.support import (
    assert_same_table,
    run_sql_definition,
    final_plan,
    table,
    collect_tuples,
)

RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000).selectExpr("string(id % 20000) as key")
    members_df = universe_df.filter("key % 50 = 0")
    cascade = build_cascade(members_df, universe_df, error_rate=1 / 8)
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].might_contain(col("key"))).count()
        > members_df.count()
    )
    assert collect_tuples(
        universe_df.filter(cascade.contains(col("key")))
    ) == collect_tuples(members_df)
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


@pytest.mark.parametrize("rules_per_pass", [25, 1000])
def test_applies_longest_matching_rule_without_join(spark, rules_per_pass):
    rng = random.Random(3)

    def generate_host_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_path(3), rng.choice(["allow", "block"])) for _ in range(50)
    ]
    host_paths = [generate_host_path(5) for _ in range(800)]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *((best[0] + best[1], best[2]) if best else (None, "allow")),
            )
        )
    urls = [f"https://{host.upper()}{path}?q=/a#b" for host, path in host_paths]
    pages_df = table(spark, "page_id int, url string", enumerate(urls))
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), rules_per_pass=rules_per_pass
    )
    assert collect_tuples(verdicts_df.drop("url")) == expected
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python")
        if operator in final_plan(verdicts_df)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "net"
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "a.net/x": ("", "", None),
        ":///x": ("", "/x", None),
        "http://a.net": ("a.net", "", None),
        "http://a.net?u=http://b.net/": ("a.net", "", None),
        "http://internet/": ("internet", "/", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "x://ÉA\n.NET/P\n#/": ("Éa\n.net", "/P\n", "net/"),
        "http://org": ("org", "", "org"),
        f"http://{long_host}/": (long_host, "/", "net/"),
    }
    rules = [
        ("NET", "/", "allow"),
        ("org", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
    ]
    rules.append(("a.net", "", None))
    pages_df = table(
        spark,
        "rule int, page_id int, url string",
        [(0, *page) for page in enumerate([*cases] * 2)],
    )
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), default="block"
    )
    expected = [
        (n, *case, "allow" if case[2] else "block")
        for n, case in enumerate([*cases.values()] * 2)
    ]
    assert (
        collect_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert collect_tuples(
        apply_url_rules(pages_df, table(spark, RULES_SCHEMA, []))
        .select("rule", "verdict")
        .distinct()
    ) == [(None, "allow")]


def test_url_verdicts_match_sql_definition(spark, small):
    assert_same_table(
        queries.url_verdicts(spark, small), run_sql_definition(small, "url_verdicts")
    )
