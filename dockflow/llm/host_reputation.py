"""Filtering of URLs by rules and by the reputation of their hosts.

A host's share of bad pages is estimated from the pages whose outcome is known.
A host with few of them says little by itself, so its share is shrunk towards
that of its registered domain, that one towards its suffix's, and that towards
the share of all pages. How far depends on how much the hosts of a domain, the
domains of a suffix and the suffixes differ from one another in the data. A URL
is blocked only when the share is almost surely too high.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import work_dir

# Second-level labels that belong to the suffix under a country's domain (co.uk).
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95


def url_host(url: Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix_and_domain(hosts: DataFrame) -> DataFrame:
    """Add the suffix and the registered domain of ``host``, without port or
    user. An address of numbers is its own domain."""
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), r":\d*$", "")
    labels = F.filter(F.split(name, r"\."), lambda x: x != "")
    split = hosts.withColumn("labels", labels).withColumn("size", F.size("labels"))
    last = F.coalesce(F.get("labels", F.col("size") - 1), F.lit(""))
    shared = (F.length(last) == 2) & F.get("labels", F.col("size") - 2).isin(*SHARED_LABELS)
    n = F.when(F.coalesce(shared, F.lit(False)), 2).otherwise(1)
    tail = lambda k: F.concat_ws(".", F.slice("labels", F.greatest(F.col("size") - k + 1, F.lit(1)), k))
    numeric = last.rlike(r"^\d*$") | name.contains("[")
    return split.withColumns({
        "suffix": F.when(numeric, "").otherwise(tail(n)),
        "domain": F.when(numeric, name).otherwise(tail(n + 1))}).drop("labels", "size")


def _beta_share(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function, by its continued fraction on the
    side where that converges fast."""
    turn = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(turn, 1 - x, x), np.where(turn, b, a), np.where(turn, a, b)
    logs = np.vectorize(lgamma, otypes=[float])
    front = np.exp(logs(a + b) - logs(a) - logs(b) + a * np.log(x) + b * np.log1p(-x)) / a
    c, d = np.ones_like(x), 1 / (1 - (a + b) * x / (a + 1))
    total = d.copy()
    for m in range(1, 2000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            c, d = 1 + term / c, 1 / (1 + term * d)
            total *= c * d
        if np.abs(c * d - 1).max(initial=0) < 1e-14:
            break
    return np.where(turn, 1 - front * total, front * total)


def beta_quantile(p: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The value below which a beta variable falls with probability ``p``."""
    low, high = np.zeros(len(a)), np.ones(len(a))
    for _ in range(50):
        middle = (low + high) / 2
        below = _beta_share(middle, a, b) < p
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def _shrink(groups: DataFrame) -> DataFrame:
    """Posterior of each group's bad share, given the share of the group above
    as ``prior``. The prior's weight in pages follows from how far the groups'
    counts scatter beyond what chance explains."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess, scale = groups.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread),
        F.sum(F.col("n") * (F.col("n") - 1.0) * spread)).first()
    alike = min(max(excess / scale, 1e-4), 0.99) if scale else 0.5
    weight = 1 / alike - 1
    return groups.withColumns({
        "alpha": F.col("prior") * weight + F.col("bad"),
        "beta": (1 - F.col("prior")) * weight + F.col("n") - F.col("bad")}) \
        .withColumn("share", F.col("alpha") / (F.col("alpha") + F.col("beta")))


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bound = beta_quantile(1 - CONFIDENCE, *(np.asarray(batch.column(c)) for c in ("alpha", "beta")))
        yield batch.append_column("bound", pa.array(bound, pa.float64()))


def rate_hosts(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages`` (url, and ``bad``: true, false, or null where
    the outcome is unknown) with the posterior ``share`` of bad pages and its
    lower ``bound``."""
    counted = pages.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad")) \
        .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    folder = work_dir(pages.sparkSession, "host-reputation")
    _suffix_and_domain(counted).write.parquet(folder)
    hosts = pages.sparkSession.read.parquet(folder)
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrink(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(((bad or 0) + 0.5) / ((n or 0) + 1))))
    domains = _shrink(hosts.groupBy("suffix", "domain").agg(*sums)
                      .join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    rated = _shrink(hosts.join(domains.select("suffix", "domain", F.col("share").alias("prior")), ["suffix", "domain"]))
    return rated.select("host", "n", "bad", "alpha", "beta", "share").mapInArrow(
        _bounds, "host string, n long, bad long, alpha double, beta double, share double, bound double")


def _rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that name a host or a domain above it, longest first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    named = hosts.select(F.col("host"), F.explode(above).alias("rule_host"))
    listed = rules.select(
        F.col("host").alias("rule_host"), "path", "verdict", F.concat("host", "path").alias("rule"))
    return named.join(listed, "rule_host").groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
        F.length("rule").alias("length"), "rule", "path", "verdict")), asc=False).alias("rules"))


def judge_urls(pages: DataFrame, hosts: DataFrame, rules: DataFrame, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """The verdict on each page's url, allow or block.

    ``rules`` has host, path and verdict. A rule fits its host and all hosts
    below it where the path starts with the rule's; the longest one decides, of
    equally long ones the greatest text. Elsewhere a url is blocked if its host's
    lower bound exceeds ``max_bad_share``. Null urls and those without ``://``
    have an empty host, rated like any other. ``hosts`` comes from
    ``rate_hosts``; hosts that it lacks are allowed. Adds host, path, rule and
    verdict in place of columns of these names.
    """
    known = hosts.select("host", (F.col("bound") > max_bad_share).alias("_bad_host"))
    # A stored table of hosts lets Spark split the pages of a large host, or
    # broadcast the hosts if they are few.
    folder = work_dir(pages.sparkSession, "host-verdicts")
    known.join(_rules_of_hosts(known, rules), "host", "left").write.parquet(folder)
    known = pages.sparkSession.read.parquet(folder)
    placed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return placed.join(known, "host", "left").withColumn("_rule", fitting).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("_bad_host"), "block").otherwise("allow"))}) \
        .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
