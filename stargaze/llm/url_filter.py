"""Filtering pages by rules and by the reputation of their hosts.

Rules judge part of the pages. Their outcomes tell how trustworthy each host
is, but many hosts have few. Every host therefore starts from what is known
of its registered domain, the domain from its suffix, and the suffix from all
pages: the shares of blocked pages at one level are the means of beta
distributions for the level below. How strongly they hold is estimated from
how much the shares differ in fact. A page that no rule judges is blocked if
its host's share of blocked pages is high beyond doubt.

Outcomes are counted per host before they move, so a host may hold any share
of the pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

#: Suffixes of two parts under which domains are registered; all others have one.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
#: A host is blocked if its share of blocked pages exceeds this in all but one of 20 cases.
MAX_BLOCKED = 0.5
DEVIATIONS = 1.645
#: Limits of a prior's weight, in pages.
WEAKEST, STRONGEST = 1.0, 1000.0


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) on the paths of a host and its subdomains that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, the first of equally long ones; else null.

    The list is part of the plan, so it should hold hundreds of rules at most.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule.text))
    table = F.array(*[
        F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("host"), F.lit(r.path).alias("path"))
        for r in longest_first
    ])
    fits = lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"])
    return F.get(F.filter(table, fits), F.lit(0)) if rules else F.lit(None).cast("struct<rule: string, verdict: string>")


def registered_domain(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The suffix of a host and the part before it; the host itself where it has no more."""
    parts = F.when(F.substring_index(host, ".", -2).isin(*suffixes), 3).otherwise(2)
    return F.when(parts == 3, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def host_reputations(outcomes: DataFrame, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Share of blocked pages to expect of every host.

    ``outcomes`` has columns host, pages (judged ones) and blocked, one row per
    host. Returns host, ``mean`` and ``bound``, which the share exceeds in all
    but one of 20 cases. Without any judged page the mean is one half.
    """
    levels = outcomes.withColumn("domain", registered_domain(F.col("host"), suffixes)).withColumn(
        "suffix", F.when(F.col("domain").contains("."), F.substring(F.col("domain"), F.instr("domain", ".") + 1, F.length("domain"))).otherwise(F.col("domain"))
    )
    levels = stored(levels, "host-outcomes")
    total = levels.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    overall = F.lit((total[0] + 0.5) / (total[1] + 1.0))
    suffix = _shrunk(levels.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")).withColumn("prior", overall))
    suffix = suffix.select("suffix", F.col("mean").alias("prior"))
    domain = levels.groupBy("suffix", "domain").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    domain = _shrunk(domain.join(suffix, "suffix")).select("domain", F.col("mean").alias("prior"))
    host = _shrunk(levels.select("host", "domain", "pages", "blocked").join(domain, "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return host.select("host", "mean", F.greatest(F.col("mean") - DEVIATIONS * deviation, F.lit(0.0)).alias("bound"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` (pages, blocked, prior) with the mean and weight of their posteriors.

    The prior's weight follows from the correlation of outcomes within a
    group, by the method of moments over all groups.
    """
    groups = stored(groups, "outcome-groups")
    n, k, m = F.col("pages"), F.col("blocked"), F.col("prior")
    excess, most = F.sum((k - n * m) ** 2 - n * m * (1 - m)), F.sum(n * (n - 1) * m * (1 - m))
    sums = groups.agg(excess.alias("excess"), most.alias("most")).first()
    likeness = (sums["excess"] or 0.0) / sums["most"] if sums["most"] else 0.0
    strength = min(max((1 - likeness) / likeness if likeness > 0 else STRONGEST, WEAKEST), STRONGEST)
    return groups.withColumns({"mean": (strength * m + k) / (strength + n), "weight": strength + n})


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES, max_blocked: float = MAX_BLOCKED, url: str = "url"
) -> DataFrame:
    """``pages`` with host, path, rule and verdict in place of ``url``.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    verdict is block if the bound of the host's share of blocked pages exceeds
    ``max_blocked``, else allow. Null URLs and those without ``://`` share an
    empty host. Repeated rows count as separate pages. Columns of ``pages``
    with the names of added ones are replaced.
    """
    parsed = pages.select(
        *[f"`{c}`" for c in pages.columns if c not in (url, "host", "path", "rule", "verdict")],
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
    ).withColumn("__match", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("__match.verdict")
    outcomes = parsed.groupBy("host").agg(F.count(verdict).alias("pages"), F.count_if(verdict == "block").alias("blocked"))
    reputations = host_reputations(outcomes).select(F.col("host").alias("__host"), (F.col("bound") > max_blocked).alias("__bad"))
    # Of known size, so that the planner can tell whether the pages must move.
    joined = parsed.join(stored(reputations, "host-reputations"), F.col("host") == F.col("__host"))
    return joined.select(
        *[f"`{c}`" for c in parsed.columns if c != "__match"],
        F.col("__match.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("__bad"), "block").otherwise("allow")).alias("verdict"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
