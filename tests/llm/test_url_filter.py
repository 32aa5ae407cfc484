import random

import pytest
from pyspark.sql.functions import col, count_if

from tabwright.llm import jobs, jobs_sql
from tabwright.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from tabwright.llm.url_filter import apply_url_rules
from tabwright.runtime import create_local_df
from tests.helpers import assert_matches_sql, assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"
# Synthetic URLs with their expected host, path, rule and verdict.
URL_VERDICT_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "x://example.com/de/http://a.org/fr/",
        "example.com",
        "/de/http://a.org/fr/",
        "example.com/de/",
        "block",
    ),
    ("http://É.org/fr/\n😀", "É.org", "/fr/\n😀", "org/fr/", "allow"),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_cascade_is_exact_on_its_universe_unlike_single_bloom_filter(spark):
    universe = spark.range(60_000).selectExpr(
        "id % 7 = 0 as wanted", "concat('site', id) as key"
    )
    cascade = BloomCascade.build(universe.filter("wanted"), universe)
    predicates = cascade.contains(col("key")), cascade.levels[0].might_contain(
        col("key")
    )
    cascade_errors, first_level_errors = universe.agg(
        *[count_if(predicate != col("wanted")) for predicate in predicates]
    ).first()
    assert cascade_errors == 0 < first_level_errors
    assert len(cascade.levels) >= 3
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 60_000 / 7


@pytest.mark.parametrize("max_cascade_bytes", [MAX_CASCADE_BYTES, 0])
def test_longest_match_wins_with_single_or_per_rule_cascades(spark, max_cascade_bytes):
    edge_case_rules = [
        ("allow", "Both.test", None),
        ("block", "both.test", ""),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    rules = create_local_df(
        spark, [*jobs.URL_RULES, *jobs.URL_RULES, *edge_case_rules], RULES_SCHEMA
    )
    pages = create_local_df(
        spark,
        [(url, 1, 2, 3) for url, *_ in URL_VERDICT_CASES],
        "url string, Host int, row int, candidates int",
    )
    verdicts = apply_url_rules(pages, rules, max_cascade_bytes=max_cascade_bytes)
    assert verdicts.columns == [
        "url",
        "row",
        "candidates",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(verdicts.drop("row", "candidates").collect(), URL_VERDICT_CASES)


def test_rules_exceeding_one_cascade_match_reference_without_join(spark, monkeypatch):
    rng = random.Random(0)

    def generate_site(n_labels, n_segments):
        return ".".join(rng.choices("abcdef", k=n_labels)), "/" + "/".join(
            rng.choices("xyz", k=n_segments)
        )

    verdict_by_rule = {
        generate_site(rng.randint(2, 3), rng.randint(0, 2)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(150)
    }
    sites = [generate_site(4, 3) for _ in range(500)]

    def reference_verdict(host, path):
        matches = [
            rule
            for rule in verdict_by_rule
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            verdict_by_rule.get(longest_match, "allow"),
        )

    rules = create_local_df(
        spark,
        [(verdict, *rule) for rule, verdict in verdict_by_rule.items()],
        RULES_SCHEMA,
    )
    pages = create_local_df(
        spark, [(f"http://{host}{path}",) for host, path in sites], "url string"
    )
    monkeypatch.setattr(type(pages), "join", None)
    verdicts = apply_url_rules(pages, rules, max_cascade_bytes=len(verdict_by_rule))
    assert_same_rows(
        verdicts.drop("url").collect(), [reference_verdict(*site) for site in sites]
    )


def test_empty_tables(spark):
    pages = create_local_df(spark, [("http://a.net/",)], "url string")
    rules = create_local_df(spark, jobs.URL_RULES, RULES_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert apply_url_rules(pages, rules.limit(0), default="block").select(
        "rule", "verdict"
    ).collect() == [(None, "block")]


def test_job_matches_sql_without_joins_or_python_udfs(spark, small_tables):
    verdicts = jobs.url_verdicts(spark, small_tables)
    assert_matches_sql(verdicts, jobs_sql.URL_VERDICTS, small_tables)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(
        word in plan for word in ("Join", "Exchange", "Python", "Arrow", "html")
    )
