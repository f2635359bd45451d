"""Allow or block pages by their address: written rules first, else the reputation of the host.

Reputation is learnt from labelled pages. A host with few of them says little by itself, so its rate
of good pages is shrunk towards that of its registered domain, that towards its suffix and that
towards all pages, each through a beta-binomial prior. What a group is shrunk towards is learnt from its siblings
only, so no page counts twice. How strongly a level pulls is estimated from how much its groups really
differ from what their siblings suggest. A host passes if the lower bound of its posterior is high enough.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jevons.llm.rows import saved

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Some suffixes of two labels under which domains are registered; pass the full public list for real traffic.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx",
                 "com.tr", "gov.uk", "org.au", "org.uk")
STRENGTH = (1.0, 1000.0)  # least and most pseudo-pages that a prior counts for


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or an address without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), LETTERS, LETTERS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    name = verdict = None
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        name = (F if name is None else name).when(fits, F.lit(rule.host + rule.path))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(rule.verdict))
    missing = F.lit(None).cast("string")
    return (missing, missing) if name is None else (name, verdict)


def registered_domain(host: Column, long_suffixes: Collection[str] = LONG_SUFFIXES) -> Column:
    long = F.substring_index(host, ".", -2).isin(*long_suffixes)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def suffix(host: Column, long_suffixes: Collection[str] = LONG_SUFFIXES) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index(host, ".", -1))


def _strength(groups: DataFrame) -> float:
    """Pseudo-pages of a level's prior, from how far its groups' rates spread around their priors beyond chance."""
    chance = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(F.sum(F.col("pages") * (F.col("good") / F.col("pages") - F.col("prior")) ** 2).alias("spread"),
                     F.sum(chance).alias("chance"), F.sum(chance * (F.col("pages") - 1)).alias("room")).first()
    if not row["room"] or row["spread"] <= row["chance"]:
        return STRENGTH[1]
    return min(max(row["room"] / (row["spread"] - row["chance"]) - 1, STRENGTH[0]), STRENGTH[1])


def host_reputation(outcomes: DataFrame, long_suffixes: Collection[str] = LONG_SUFFIXES) -> tuple[
        DataFrame, DataFrame, DataFrame, tuple[float, float]]:
    """Posterior (mean, weight) of good pages by host, registered domain and suffix, and for all pages.

    ``outcomes`` has host and good (0 or 1), one row per labelled page.
    """
    hosts = saved(outcomes.groupBy("host").agg(F.count("*").alias("pages"), F.sum("good").alias("good")).withColumns(
        {"domain": registered_domain(F.col("host"), long_suffixes), "suffix": suffix(F.col("host"), long_suffixes)}), "hosts")
    pages, good = hosts.agg(F.coalesce(F.sum("pages"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    everything = F.struct(F.lit(pages).alias("pages"), F.lit(good).alias("good"), F.lit(0.5).alias("prior"), F.lit(2.0).alias("pull"))
    levels, parent = {}, None
    for key in ("suffix", "domain", "host"):
        groups = hosts.groupBy(*filter(None, (key, parent))).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        if parent is None:
            groups = groups.withColumn("above", everything)
        else:
            groups = groups.join(levels[parent].select(parent, F.struct("pages", "good", "prior", "pull").alias("above")), parent)
        above = F.col("above")
        siblings = (above["good"] - F.col("good") + above["pull"] * above["prior"]) / (above["pages"] - F.col("pages") + above["pull"])
        groups = groups.select(key, "pages", "good", siblings.alias("prior"))
        levels[key] = groups.withColumn("pull", F.lit(_strength(groups)))
        parent = key
    mean = (F.col("good") + F.col("pull") * F.col("prior")) / (F.col("pages") + F.col("pull"))
    by_host, by_domain, by_suffix = (
        levels[key].select(key, mean.alias("mean"), (F.col("pages") + F.col("pull")).alias("weight")) for key in ("host", "domain", "suffix"))
    return by_host, by_domain, by_suffix, ((good + 1) / (pages + 2), pages + 2.0)


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least: float = 0.5, z: float = 1.64,
               long_suffixes: Collection[str] = LONG_SUFFIXES) -> DataFrame:
    """(page_id, host, path, rule, verdict, reputation) for every row of ``pages``.

    ``outcomes`` has page_id and good (0 or 1; null: not labelled). Without a rule, a page is allowed if
    the lower posterior bound (``z`` standard deviations below the mean) of its host reaches ``least``;
    a host without labelled pages takes its domain's, else its suffix's, else the overall posterior.
    ``long_suffixes`` lists the suffixes of two labels. Addresses without a host share one reputation. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = rows.select("page_id", "host").join(
        outcomes.where(F.col("good").isNotNull()).select("page_id", F.col("good").cast("int")), "page_id")
    by_host, by_domain, by_suffix, (mean, weight) = host_reputation(labelled, long_suffixes)
    names = rows.select("host").distinct().withColumns(
        {"domain": registered_domain(F.col("host"), long_suffixes), "suffix": suffix(F.col("host"), long_suffixes)})
    for level, table in (("host", by_host), ("domain", by_domain), ("suffix", by_suffix)):
        names = names.join(table.select(level, F.struct("mean", "weight").alias(f"by_{level}")), level, "left")
    known = F.coalesce("by_host", "by_domain", "by_suffix", F.struct(F.lit(mean).alias("mean"), F.lit(weight).alias("weight")))
    m, w = known["mean"], known["weight"]
    names = names.select("host", (m - z * F.sqrt(m * (1 - m) / (w + 1))).alias("reputation"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(names, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("reputation") >= least, "allow").otherwise("block")).alias("verdict"), "reputation")
