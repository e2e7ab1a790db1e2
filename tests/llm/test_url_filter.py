"""URL verdicts: rules against a plain reading of them, reputations against their formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stargaze.llm import url_filter
from stargaze.llm.url_filter import RULES, UrlRule


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[end:]
    path = path[: min((path.index(c) for c in "?#" if c in path), default=len(path))]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def rule_for(host: str, path: str) -> UrlRule | None:
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.text), default=None)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_rules_decide_where_they_fit(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    urls = {row[0]: row[1] for row in spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url").collect()}
    judged = url_filter.judge_pages(spark, tables_dir).collect()
    assert len(judged) == spark.read.parquet(f"{tables_dir}/pages.parquet").count()
    for row in judged:
        host, path = parts(urls[row["page_id"]])
        rule = rule_for(host, path)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule.text if rule else None)
        assert row["verdict"] == rule.verdict if rule else row["verdict"] in ("allow", "block")


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://User@WWW.Example.ORG:80/en/1", "x://Example.org?/es/", "a://b://org/",
        "http://example.org/es/", "http://notexample.org/es/", "//com/fr/", "http://com/fr/", "http://\u00c4.COM/de/#x", "http://a.com\n/de/\n?q",
    ] * 2
    frame = spark.createDataFrame([(u, "h", 1, "kept") for u in urls], "url string, host string, verdict int, extra string")
    judged = url_filter.judge_urls(frame)
    assert judged.columns == ["extra", "host", "path", "rule", "verdict"]
    expected = sorted((*parts(u), rule.text if (rule := rule_for(*parts(u))) else "") for u in urls)
    assert sorted((r["host"], r["path"], r["rule"] or "") for r in judged.collect()) == expected
    assert url_filter.judge_urls(frame.limit(0)).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(frame, rules=[]).collect()} == {"allow"}


def test_pages_follow_the_reputation_of_their_host(spark):
    """Made-up hosts: blocked pages on one block its other pages, and new hosts of its domain."""
    blocked = [f"http://bad{k}.spam.com/de/{n}" for k in range(4) for n in range(30)]
    allowed = [f"http://good{k}.fine.com/fr/{n}" for k in range(4) for n in range(30)]
    asked = ["http://bad1.spam.com/en/", "http://new.spam.com/en/", "http://good1.fine.com/en/", "http://new.fine.com/en/", "http://other.net/"]
    judged = url_filter.judge_urls(spark.createDataFrame([(u, u) for u in blocked + allowed + asked], "url string, id string"))
    verdicts = {row["id"]: row["verdict"] for row in judged.collect()}
    assert [verdicts[u] for u in asked] == ["block", "block", "allow", "allow", "allow"]


def test_few_outcomes_stay_near_their_domain(spark):
    rows = [("a.x.com", 100, 10), ("b.x.com", 100, 12), ("c.x.com", 1, 1), ("d.x.com", 0, 0), ("y.co.uk", 50, 50), ("uk", 2, 0), ("", 0, 0)]
    found = url_filter.host_reputations(spark.createDataFrame(rows, "host string, pages bigint, blocked bigint"))
    means = {row["host"]: row["mean"] for row in found.collect()}
    bounds = {row["host"]: row["bound"] for row in found.collect()}
    assert len(means) == len(rows)
    assert means["a.x.com"] < means["b.x.com"] < means["c.x.com"] < 0.5 < means["y.co.uk"]
    assert means["a.x.com"] < means["d.x.com"] < means["c.x.com"]
    assert all(0 <= bounds[host] <= means[host] <= 1 for host in means)


def test_registered_domains(spark):
    hosts = {"a.b.example.com": "example.com", "shop.example.co.uk": "example.co.uk", "co.uk": "co.uk", "localhost": "localhost", "": ""}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = frame.select("host", url_filter.registered_domain(F.col("host")).alias("domain")).collect()
    assert {row["host"]: row["domain"] for row in found} == hosts
