"""URL filtering by fixed rules and by the reputation of hosts.

A rule such as ``example.com/en/`` settles the URLs that it fits. All others are judged
by their host: the share of bad pages among its labelled ones, shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, and that towards all hosts.
How strongly a level is shrunk follows from the labelled pages themselves (empirical
Bayes with beta-binomial counts). A host is blocked only when its bad share lies
above the limit with high certainty, so a host with few labelled pages stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import regularized_beta
from ..session import stored
from .batches import prepare

ALLOW, BLOCK = "allow", "block"
#: A host is blocked if more than this share of its pages is bad, with this certainty.
MAX_BAD_SHARE, CERTAINTY = 0.5, 0.95
#: Least and most labelled pages that the average of the level above may weigh.
MIN_WEIGHT, MAX_WEIGHT = 1.0, 1000.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels that belong to the suffix below a country's domain, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or URL."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain under which a host is registered, and the suffix below which it is registered."""
    labels = F.split(host, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_LABELS)
    size = F.when(country, 2).otherwise(1)
    last = [F.array_join(F.slice(labels, -F.least(k, F.size(labels)), k), ".") for k in (size + 1, size)]
    return last[0], last[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path, verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, where the path starts with its own. Of rules of
    equal length, that of the longer host wins. The rules become one expression: meant for hundreds.
    """
    rule = verdict = None
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0].find("/"))):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = (F.when(fits, F.lit(value)).otherwise(F.lit(None) if other is None else other)
                         for value, other in ((text, rule), (says, verdict)))
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule.cast("string"), verdict.cast("string"))


def _weight(groups: DataFrame) -> float:
    """Labelled pages that the prior of ``groups`` (n, bad, prior) weighs: the fewer, the more the groups differ.

    Counts of a beta-binomial law vary by ``n * p * (1 - p) * (1 + (n - 1) * r)``; the weight is ``1 / r - 1``.
    """
    chance = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    excess, pairs = groups.agg(F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - chance),
                               F.sum(chance * (F.col("n") - 1))).first()
    if not pairs or excess <= 0:
        return MAX_WEIGHT
    return min(max(pairs / excess - 1, MIN_WEIGHT), MAX_WEIGHT)


def host_reputation(hosts: DataFrame, outcomes: DataFrame, limit: float = MAX_BAD_SHARE) -> DataFrame:
    """Reputation of every host of ``hosts`` or ``outcomes``: (host, n, bad, bad_share, certainty).

    ``hosts`` has a column host without repeats; ``outcomes`` (url, bad) are labelled pages. Rows with null ``bad``
    count for nothing. ``bad_share`` is the expected share of bad pages, ``certainty`` the probability that it lies
    above ``limit``. A host without labelled pages takes over what its domain suggests.
    """
    prepare(hosts.sparkSession)
    counted = (outcomes.filter("bad is not null").groupBy(host_and_path(F.col("url"))[0].alias("host"))
               .agg(F.count("*").alias("n"), F.count_if("bad").alias("bad")))
    domain, suffix = registered_domain(F.col("host"))
    known = stored(hosts.join(counted, "host", "full").select(
        "host", domain.alias("domain"), suffix.alias("suffix"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "bad")]), "hosts")
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    # what a group expects comes from the others of the level above, never from its own pages
    n, bad = known.agg(*totals).first()
    others = (F.lit(bad or 0) - F.col("bad") + 0.5) / (F.lit(n or 0) - F.col("n") + 1)
    level = known.groupBy("suffix").agg(*totals).withColumn("prior", others)
    for key, below in (("suffix", known.groupBy("domain", "suffix").agg(*totals)), ("domain", known)):
        weight = _weight(level)
        above = stored(level.select(key, F.col("n").alias("all_n"), F.col("bad").alias("all_bad"), F.col("prior").alias("above")), key)
        others = (F.col("above") * weight + F.col("all_bad") - F.col("bad")) / (F.col("all_n") - F.col("n") + weight)
        level = stored(below.join(above, key).withColumn("prior", others).drop("all_n", "all_bad", "above"), f"below-{key}")
    weight = _weight(level)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            a, b = rows["prior"] * weight + rows["bad"], (1 - rows["prior"]) * weight + rows["n"] - rows["bad"]
            rows["bad_share"] = a / (a + b)
            rows["certainty"] = [1 - regularized_beta(x, y, limit) for x, y in zip(a, b)]
            yield rows[["host", "n", "bad", "bad_share", "certainty"]]

    return level.mapInPandas(judge, "host string, n long, bad long, bad_share double, certainty double")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
               limit: float = MAX_BAD_SHARE, certainty: float = CERTAINTY) -> DataFrame:
    """Judge the URL of every row of ``pages``: (page_id, host, path, rule, verdict).

    ``rule`` is the rule that decided, or null where the host's reputation did. Repeated rows are
    all judged. Null URLs and those without ``://`` have an empty host, which is judged like
    any other. Other columns are ignored, whatever their names and however long their values.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), says.alias("says"))
    hosts = parts.filter("rule is null").select("host").distinct()
    # blocked hosts are few, so the pages are joined with them alone
    blocked = stored(host_reputation(hosts, outcomes, limit).filter(F.col("certainty") >= certainty).select(
        "host", F.lit(BLOCK).alias("reputation")), "blocked")
    return parts.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", "reputation", F.lit(ALLOW)).alias("verdict"))
