"""Tests that URL filtering with the digest index matches a brute-force scan of all rules."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from labelyard.errors import InvalidRequest
from labelyard.llm.url_filter import build_index, classify_urls
from tests.comparison import get_query_plan
from tests.llm.corpora import with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"


def _brute_force(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(matches)[:1:-1] if matches else (None, "allow")


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda rule: xxhash64(rule) % 7], ids=["full", "colliding"]
)
def test_longest_matching_rule_takes_precedence(spark_in_pieces, digest):
    rng = random.Random(1)

    def make_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(
            f"/{part}" for part in rng.choices("xy", k=rng.randint(0, 3))
        )

    rules = [(*make_url_parts(), rng.choice(["allow", "block"])) for _ in range(150)]
    urls = {
        f"http://{host}{path}": (host, path)
        for host, path in (make_url_parts() for _ in range(400))
    }
    index = build_index(
        spark_in_pieces.createDataFrame(rules, RULES_SCHEMA), 500, digest=digest
    )
    result = classify_urls(
        spark_in_pieces.createDataFrame(zip(urls), "url string"), index
    )

    assert len(index.file_names) > 2 and "Exchange" not in get_query_plan(result)
    assert {row.url: (row.rule, row.verdict) for row in result.collect()} == {
        url: _brute_force(*parts, rules) for url, parts in urls.items()
    }


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        (None, "/", "block"),
        ("a.org", "/", None),
        ("b.org", "/", "maybe"),
        ("C.org", None, "allow"),
        ("c.org", "", "block"),
    ]
    urls = ["http://a.org/", "http://b.org/", "http://c.org", "http://c.org", None]
    pages = with_clashing_columns(spark.createDataFrame(zip(urls), "url string"))
    result = classify_urls(
        pages, build_index(spark.createDataFrame(rules, RULES_SCHEMA))
    )
    assert result.columns == pages.columns
    assert [(row.host, row.verdict, row.row) for row in result.collect()] == [
        ("a.org", "allow", "mine"),
        ("b.org", "allow", "mine"),
        ("c.org", "block", "mine"),
        ("c.org", "block", "mine"),
        ("", "allow", "mine"),
    ]


def test_without_rules_every_url_is_unlisted(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    result = classify_urls(
        pages, build_index(spark.createDataFrame([], RULES_SCHEMA)), unlisted="block"
    )
    assert result.select("rule", "verdict").collect() == [(None, "block")]


def test_rules_match_when_most_partitions_are_empty(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    index = build_index(session.createDataFrame([("org", "/", "block")], RULES_SCHEMA))
    result = classify_urls(
        session.createDataFrame([("http://a.org/",)], "url string"), index
    )
    assert len(index.file_names) == 2 and result.first().verdict == "block"


def test_rejects_oversized_rule_list(spark):
    with pytest.raises(InvalidRequest):
        build_index(
            spark.createDataFrame([("a.org", "/", "block")], RULES_SCHEMA), max_bytes=10
        )
