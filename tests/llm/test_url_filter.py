"""Tests for URL rules and Bloom filter cascades against exact lookups. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.corpus import assert_matches_reference_sql, with_conflicting_columns
from tests.rows import values
from voltweave.llm.bloom import Cascade
from voltweave.llm.queries import URL_RULES, url_verdicts
from voltweave.llm.url_filter import apply_url_rules

RULE_SCHEMA = "verdict string, host string, path string"


def test_sample_matches_reference_sql_without_joins_shuffles_or_python_udfs(sample):
    verdicts = url_verdicts(sample.spark, sample.folder)
    assert not any(
        operator in get_executed_plan(verdicts)
        for operator in ("Join", "Exchange", "Python")
    )
    assert_matches_reference_sql(verdicts, "url_verdicts", sample.folder)


def test_multilevel_cascade_is_exact_and_compact(spark):
    universe = spark.range(100_000).select(F.col("id").cast("string").alias("key"))
    is_member = F.col("key").endswith("7")
    cascade = Cascade.build(universe.filter(is_member), universe, 100_000)
    assert universe.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    assert (
        len(cascade.levels) > 3
        and sum(len(level.bits) for level in cascade.levels) < 20_000
    )


def test_handles_edge_case_urls_and_rules(make):
    long_path = "/en/1" + "x" * 300_000
    cases = {
        None: ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "http://a.org": ("a.org", "", None, "block"),
        "://WWW.Ä.Example.ORG/es/É?x#y": (
            "www.Ä.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "x://notexample.org/es/\n": ("notexample.org", "/es/\n", "org/", "allow"),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://a.net?u=http://a.com/de/": ("a.net", "", "net", "allow"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "block"),
        "x://example.org"
        + long_path: ("example.org", long_path, "example.org/en/1", "block"),
    }
    edge_case_rules = [("block", "COM", "/fr/"), ("allow", "net", None)]
    invalid_rules = [(None, "a.org", ""), ("allow", None, "")]
    rules = make.table(RULE_SCHEMA, [*URL_RULES * 2, *edge_case_rules, *invalid_rules])
    pages = make.table("url string", [(url,) for url in cases] * 2)
    pages = with_conflicting_columns(pages, "rule", "key")
    verdicts = apply_url_rules(pages, rules, default="block")
    assert values(verdicts, "host", "path", "rule", "verdict") == [*cases.values()] * 2
    assert set(values(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")) == {
        (None, "allow")
    }
    assert apply_url_rules(pages.limit(0), rules).isEmpty()


def test_rules_applied_in_multiple_passes_match_brute_force(make):
    rng = random.Random(1)

    def make_address(max_length):
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [(rng.choice(["allow", "block"]), *make_address(3)) for _ in range(300)]
    addresses = [make_address(5) for _ in range(2000)]

    def expected_verdict(host, path):
        host_rules = [(v, h, p) for v, h, p in rules if f".{host}".endswith(f".{h}")]
        matches = [
            (len(h + p), v, h + p) for v, h, p in host_rules if path.startswith(p)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    pages = make.table(
        "url string", [(f"http://{host}{path}",) for host, path in addresses]
    )
    rows = apply_url_rules(
        pages, make.table(RULE_SCHEMA, rules), rules_per_pass=200
    ).collect()
    assert len(rows) == 2000
    assert all(
        (row.verdict, row.rule) == expected_verdict(row.host, row.path) for row in rows
    )
