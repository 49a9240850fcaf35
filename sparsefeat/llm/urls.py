"""Judge web addresses by rules and, where no rule fits, by their host's reputation.

A host's share of blocked pages is estimated with beta-binomial priors: the suffix
(``com``) informs the registered domain, and the domain informs the host.  How
strongly each level is pulled towards the one above is itself estimated from the
pages.  An address is blocked if even a cautious bound of its host's share is high.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.llm.common import salted_join


@dataclass(frozen=True)
class Rule:
    """Holds for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Block where the host's share of blocked pages is above this even at the lower bound.
BLOCKED_SHARE = 0.5
#: Standard deviations between the posterior mean and its bound.
CAUTION = 1.64
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty where the address is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...], field: str) -> Column:
    """``field`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(*(F.when(((host == rule.host) | host.endswith("." + rule.host))
                               & path.startswith(rule.path), F.lit(getattr(rule, field)))
                        for rule in ordered), F.lit(None).cast("string"))


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of blocked pages as ``(host, mean, bound)``.

    ``outcomes`` has one row for each page with ``host`` and ``blocked``: 1, 0, or null
    where it isn't known.  Hosts without known pages take over their domain's estimate.
    """
    counts = (outcomes.groupBy("host")
              .agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
              .withColumn("suffix", F.substring_index("host", ".", -1))
              .withColumn("domain", F.substring_index("host", ".", -2)))
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    above = None
    for level in LEVELS:
        keys = [*LEVELS[:LEVELS.index(level)], level]
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)))
        else:
            groups = salted_join(groups, above, keys[:-1], level)
        strength = F.lit(_strength(groups))
        a, b = F.col("bad") + strength * F.col("prior"), F.col("n") - F.col("bad") + strength * (1 - F.col("prior"))
        above = groups.select(*keys, (a / (a + b)).alias("prior"), a.alias("a"), b.alias("b"))
        if level != "host":
            above = above.drop("a", "b")
    spread = F.sqrt(F.col("a") * F.col("b") / (F.col("a") + F.col("b") + 1)) / (F.col("a") + F.col("b"))
    return above.select("host", F.col("prior").alias("mean"), (F.col("prior") - CAUTION * spread).alias("bound"))


def _strength(groups: DataFrame) -> float:
    """How many pages the prior is worth, from how far the groups' shares scatter around it."""
    even = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - even).alias("extra"),
                     F.sum(even * (F.col("n") - 1)).alias("most")).first()
    alike = (row["extra"] or 0.0) / row["most"] if row["most"] else 0.5
    return 1 / min(max(alike, 0.001), 0.9) - 1


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``reputation``.

    The pages that a rule decides are the known outcomes from which the hosts' and
    domains' reputations are learned.  A null address has an empty host and is judged
    like any other host.  Without any known outcome every page is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.select("*", *(fitting_rule(F.col("host"), F.col("path"), rules, field).alias(name)
                                 for field, name in (("name", "rule"), ("verdict", "given"))))
    known = reputations(ruled.select("host", F.when(F.col("given").isNotNull(),
                                                    (F.col("given") == "block").cast("int")).alias("blocked")))
    learned = F.when(F.col("bound") > BLOCKED_SHARE, "block").otherwise("allow")
    return salted_join(ruled, known, ["host"], "page_id").select(
        "page_id", "host", "path", "rule", F.coalesce("given", learned).alias("verdict"),
        F.col("mean").alias("reputation"))
