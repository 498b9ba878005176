"""URL filtering by host reputation, with empirical-Bayes shrinkage.

Labelled pages say how often a host's pages are bad. A host with few labelled
pages says little by itself, so its rate is pulled towards that of its
registered domain, and a domain's towards that of its suffix. How hard is not
a choice: the strength of each beta-binomial prior comes from how much the
groups of a level differ beyond chance. A page is blocked if even the lower
bound of its host's posterior bad rate is over the limit, so a host is never
blocked for lack of evidence. Explicit rules come first.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import stored


class Rule(NamedTuple):
    """A verdict for a host with all subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://`` or is null."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def with_registered_domain(hosts: DataFrame) -> DataFrame:
    """``hosts`` with ``suffix`` and ``domain``: the suffix and one more label; an address is its own."""
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), F.lit(3)), ".")
    long = two.isin(*TWO_LABEL_SUFFIXES)
    address = name.rlike(r"^[0-9.]*$|^\[")
    return (hosts.withColumn("suffix", F.when(address, name).when(long, two).otherwise(F.element_at(labels, -1)))
            .withColumn("domain", F.when(address, name).when(long, three).otherwise(two)))


def prior_strength(groups: DataFrame, mean: F.Column) -> DataFrame:
    """The size of the beta prior around ``mean``, in pages, by the method of moments.

    ``groups`` has ``n`` labelled and ``bad`` pages per group. One row. Groups
    that differ no more than chance allows give the strongest prior, 1,000,000.
    """
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * mean, 2) / F.col("n") - mean * (1 - mean))
    # Groups of one page say nothing about how pages of a group hang together.
    spread = F.coalesce(F.greatest(excess / F.nullif(F.sum(F.col("n") - 1), F.lit(0)), F.lit(0.0)), F.lit(0.0))
    chance = F.avg(mean * (1 - mean))
    strength = F.when(spread * 1e6 > chance, chance / spread - 1).otherwise(1e6)
    return groups.agg(F.coalesce(F.greatest(strength, F.lit(0.1)), F.lit(1e6)).alias("strength"))


def reputation(pages: DataFrame, outcomes: DataFrame, z: float = 2.33) -> DataFrame:
    """Posterior of each host's bad rate: ``host``, ``labelled``, ``bad_rate`` and its lower ``bound``.

    ``pages`` has ``host``; ``outcomes`` has ``host`` and ``bad`` (0 or 1) of checked
    pages, which need not be among ``pages``. Outcomes without a value don't count. The bound is the normal one, ``z`` standard
    deviations down. Without any outcome every rate is 0.
    """
    # Summed per host before anything moves, so a hot host is a few rows.
    unlabelled = pages.select("host", F.lit(None).cast("long").alias("bad"))
    counts = (outcomes.select("host", F.col("bad").cast("long").alias("bad")).unionByName(unlabelled).groupBy("host")
              .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    hosts = stored(with_registered_domain(counts))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = hosts.agg(F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).first()[0] or 0.0

    def shrunk(groups: DataFrame, prior: F.Column) -> tuple[DataFrame, float]:
        strength = prior_strength(groups.filter("n > 0"), prior).first()[0]
        rate = (F.col("bad") + strength * prior) / (F.col("n") + strength)
        return groups.withColumn("rate", rate), strength

    suffixes, _ = shrunk(suffixes, F.lit(float(total)))
    domains, _ = shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"), F.col("prior"))
    hosts, strength = shrunk(hosts.join(domains.select("domain", "suffix", F.col("rate").alias("prior")),
                                        ["domain", "suffix"]), F.col("prior"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
    return hosts.select("host", F.col("n").alias("labelled"), F.col("rate").alias("bad_rate"),
                        F.greatest(F.col("rate") - z * deviation, F.lit(0.0)).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, limit: float = 0.5) -> DataFrame:
    """Block or allow every row of ``pages`` (``page_id`` and ``url``).

    ``outcomes`` has the ``url`` of each checked page and whether it was ``bad`` (0 or 1).

    The rule with the longest host, then path, decides; where none fits, the
    host's reputation does (over ``limit`` is blocked). A null or relative URL
    has an empty host and path, fits no rule, and its host is judged like any
    other. Repeated page ids are judged row by row.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        rule = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(rule)
    known = stored(reputation(parts, outcomes.select(host.alias("host"), "bad")))
    by_host = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return (parts.withColumn("own", rule).join(known, "host", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", by_host).alias("verdict"), "labelled", "bad_rate", "bound"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page, from the last outcome of each page that was checked."""
    checks = spark.read.parquet(f"{root}/page_labels.parquet").filter("bad is not null")
    last = checks.groupBy("url").agg(F.max(F.struct("checked_at", "bad")).alias("last")).select("url", "last.bad")
    return judge(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), last)
