"""Judging pages by the reputation of their hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.tables import saved

# Names that countries put before their own ending, to register names under, as in co.uk.
CATEGORIES = ["ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "gv", "id", "ltd", "me", "mil", "ne", "net", "nhs",
              "nom", "or", "org", "plc", "sch", "school", "web"]

# Services that give each customer a name of their own.
HOSTING = ["appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "firebaseapp.com", "github.io", "gitlab.io",
           "herokuapp.com", "neocities.org", "netlify.app", "pages.dev", "readthedocs.io", "substack.com", "tumblr.com",
           "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com", "workers.dev"]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host of a url, lower-cased, and its path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (_ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def matching_rule(host: str, path: str, rules: list[tuple[str, str]]) -> Column:
    """The longest of the hand-kept ``(verdict, rule)`` rules that fits, as a struct, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``.
    It also fits all subdomains of its host.
    """
    fit = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        hit = (F.concat(F.lit("."), F.col(host)).endswith(f".{name}")) & F.col(path).startswith(slash + start)
        fit = F.when(hit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fit)
    return fit


def _owner(host: str) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix under which it is registered.

    A user name, a port and a closing dot count for nothing. Numeric addresses
    are domains of their own, and all have an empty suffix.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"(?s)^.*@", ""), r"\.?(:[0-9]*)?$", "")
    last = F.substring_index(name, ".", -2)
    shared = last.isin(HOSTING) | last.rlike(rf"^({'|'.join(CATEGORIES)})\.[a-z]{{2}}$")
    numeric = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")
    return (F.when(numeric, name).when(shared, F.substring_index(name, ".", -3)).otherwise(last),
            F.when(numeric, "").when(shared, last).otherwise(F.substring_index(name, ".", -1)))


def _shrunk(groups: DataFrame, level: str, parent: str) -> DataFrame:
    """Add the posterior of each group of ``level`` under the mean of its ``parent``.

    The strength of the prior, in pages, is the beta-binomial moment estimate
    over all groups of the level: the less their rates differ beyond chance,
    the more each leans on its parent. One row of sums is joined to all.
    """
    rate, m = F.col("bad") / F.col("pages"), F.col(f"{parent}_mean")
    moments = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * (rate - m) ** 2).alias("spread"), F.sum(m * (1 - m)).alias("chance"),
        F.sum(F.col("pages") * m * (1 - m)).alias("whole"))
    # E[spread] = chance + (whole - chance) * rho, and the strength is 1 / rho - 1.
    rho = (F.col("spread") - F.col("chance")) / (F.col("whole") - F.col("chance"))
    rho = F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce(rho, F.lit(0.001))))
    prior = F.broadcast(moments.select((1 / rho - 1).alias("strength")))
    return groups.join(prior).withColumn(
        f"{level}_mean", (F.col("bad") + F.col("strength") * m) / (F.col("pages") + F.col("strength"))).withColumn(
        f"{level}_weight", F.col("pages") + F.col("strength")).drop("strength")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, bad_mean, bad_weight)``: the beta posterior of each host's share of bad pages.

    ``outcomes`` has ``host`` and ``bad``: 1 or 0, or null where a page has no
    label. Rates are shrunk step by step: a suffix towards all pages, a
    registered domain towards its suffix, a host towards its domain. A host
    without a label takes over its domain's mean. Counts are combined before
    each shuffle, so a host with most of the pages costs no more than others.
    """
    domain, suffix = _owner("host")
    counts = [F.sum("bad").alias("bad"), F.sum("pages").alias("pages")]
    hosts = saved(outcomes.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("pages"))
                  .withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    # One bad and one good page more keep the overall rate inside 0 and 1.
    everything = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1)
                               / (F.coalesce(F.sum("pages"), F.lit(0)) + 2)).alias("all_mean"))
    suffixes = _shrunk(suffixes.join(F.broadcast(everything)), "suffix", "all")
    domains = _shrunk(domains.join(suffixes.select("suffix", "suffix_mean"), "suffix"), "domain", "suffix")
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_mean"), "domain"), "host", "domain")
    return hosts.select("host", F.col("host_mean").alias("bad_mean"), F.col("host_weight").alias("bad_weight"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]],
               most_bad: float = 0.25, deviations: float = 1.645) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share, bad_at_least)`` for every page.

    The longest fitting rule decides; other pages are blocked when their
    host's share of bad pages exceeds ``most_bad`` even at the lower bound of
    its posterior, ``deviations`` standard deviations under the mean. So a
    host is blocked only on evidence, and unknown hosts are allowed.

    ``labels`` has ``page_id`` and ``bad`` (1 or 0). Pages with a null url
    have an empty host, which is judged like any other. Repeated pages are
    judged each; a page with several labels counts with their mean.
    """
    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = labels.groupBy("page_id").agg(F.avg("bad").alias("bad"))
    hosts = host_reputation(pages.join(labels, "page_id", "left"))
    mean, weight = F.col("bad_mean"), F.col("bad_weight")
    at_least = F.greatest(F.lit(0.0), mean - deviations * F.sqrt(mean * (1 - mean) / (weight + 1)))
    hosts = hosts.select("host", mean.alias("bad_share"), at_least.alias("bad_at_least"))
    judged = pages.join(hosts, "host", "left").withColumn("fit", matching_rule("host", "path", rules))
    own = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), "bad_share", "bad_at_least")
