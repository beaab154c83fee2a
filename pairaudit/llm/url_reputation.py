"""Page filtering by host reputation, learned from labelled pages.

Each host's share of bad pages is estimated by empirical Bayes. The counts of
a host are shrunk towards its registered domain, the domain's towards its
suffix, and the suffix's towards all pages, each through a beta prior whose
strength is fitted to the spread of the shares on that level. A host with few
labelled pages or none thus takes its parents' reputation, and one with many
keeps its own. Suffixes are those of the public suffix list, such as co.uk. A page is blocked when its host's share of bad pages exceeds ``MAX_BAD``
with the given confidence. Explicit rules come first.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairaudit.llm.exact_dedup import UPPER
from pairaudit.session import checkpoint_root

MAX_BAD = 0.5
#: Standard normal quantile of 95 % one-sided confidence.
CONFIDENCE = 1.645
#: Prior strength in pages where no parent has two labelled pages to compare.
UNKNOWN_STRENGTH = 10.0
LEVELS = ("suffix", "domain", "host")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for NULL or an address without ``://``."""
    value = F.coalesce(F.col(url).cast("string"), F.lit(""))
    mark = F.instr(value, "://")
    rest = F.when(mark > 0, F.substring(value, mark + 3, F.char_length(value))).otherwise("")
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), UPPER, UPPER.lower()),
            "path": F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1),
        }
    )


def matching_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; NULL without one.

    A rule is a host, a slash and the rest of a path. It fits the host and its
    subdomains when the page's path starts with the rule's.
    """
    name = verdict = F.when(F.lit(False), F.lit(""))
    for decision, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        name, verdict = name.when(fits, rule), verdict.when(fits, decision)
    return name, verdict


@cache
def suffix_rules() -> frozenset[str]:
    """The rules of the public suffix list; those with other letters also in their ASCII form."""
    lines = files("pairaudit.llm").joinpath("public_suffixes.txt").read_text("utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {rule.encode("idna").decode() for rule in rules})


def suffix_and_domain(host: str) -> tuple[str, str]:
    """Public suffix of a host and the domain registered under it.

    A numeric address has no parents and stands for both.
    """
    name = re.sub(r":[0-9]*$", "", host.rpartition("@")[2]).rstrip(".")
    if name.endswith("]") or re.fullmatch(r"[0-9.]*", name):
        return name, name
    rules, labels = suffix_rules(), name.split(".")
    for start in range(len(labels)):
        rest, above = ".".join(labels[start:]), ".".join(labels[start + 1 :])
        if f"!{rest}" in rules:
            return above, rest
        if rest in rules or f"*.{above}" in rules:
            break
    return rest, ".".join(labels[max(start - 1, 0) :])


@F.pandas_udf(StructType().add("suffix", "string").add("domain", "string"))
def _parents(hosts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([suffix_and_domain(host) for host in hosts], columns=["suffix", "domain"])


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, ``(host, bad_share, bad_share_low)``.

    ``pages`` has a ``host`` and a column ``bad`` per page: 0, 1, or NULL
    without a label. A level's prior strength follows from the moments of its
    shares (the closer the shares lie to their parents', the stronger the
    prior), between 1 and 1,000 pages. A host or domain without labels has its
    parent's share, with the doubt about the parent and the spread among its
    children in the bound. Hosts under a suffix without labels are left out.
    Only counts per host are shuffled, after partial sums.
    """
    checkpoint_root(pages.sparkSession)
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    hosts = hosts.withColumn("parents", _parents("host")).select("host", "parents.*", "n", "k").checkpoint()
    overall = hosts.agg((F.sum("k") + 1) / (F.sum("n") + 2)).first()[0]
    parent = hosts.where("n > 0").select("suffix").distinct()
    parent = parent.withColumns({"share": F.lit(0.5 if overall is None else overall), "doubt": F.lit(0.0)})
    key = "suffix"
    for level in LEVELS:
        counts = hosts.groupBy(*{key, level}).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        joined = counts.join(parent.withColumnsRenamed({"share": "mean", "doubt": "above"}), key)
        mean, rate = F.col("mean"), F.col("k") / F.col("n")
        # Expected squared distance from the parent is mean(1-mean)(1/n + (1-1/n)/(strength+1)).
        spread = mean * (1 - mean)
        excess = F.sum(F.col("n") * ((rate - mean) ** 2 - spread / F.col("n")))
        labelled = joined.where("n > 0")
        share = labelled.agg(F.try_divide(excess, F.sum((F.col("n") - 1) * spread))).first()[0]
        strength = UNKNOWN_STRENGTH if share is None else min(max(1 / max(share, 1e-3) - 1, 1.0), 1000.0)
        # Doubt is the posterior variance as a part of share(1-share).
        inherited = 1 - (1 - F.col("above")) * (1 - 1 / (strength + 1))
        parent = joined.select(
            level,
            ((F.col("k") + strength * mean) / (F.col("n") + strength)).alias("share"),
            F.when(F.col("n") > 0, 1 / (F.col("n") + strength + 1)).otherwise(inherited).alias("doubt"),
        )
        key = level
    low = F.col("share") - CONFIDENCE * F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("doubt"))
    return parent.select("host", F.col("share").alias("bad_share"), F.greatest(low, F.lit(0.0)).alias("bad_share_low"))


def judge_pages(
    pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id", url: str = "url"
) -> DataFrame:
    """Verdict on every page: ``(id, host, path, rule, verdict, bad_share, bad_share_low)``.

    ``labels`` gives ``(id, bad)`` for some pages, ``bad`` being 0, 1 or NULL.
    A matching rule decides first; else the page is blocked when the lower
    posterior bound of its host's bad share exceeds ``MAX_BAD``. Hosts without
    labelled pages take the share of their domain or suffix. Where these have
    no labels either, shares are NULL and the page is allowed.
    One row per input row.
    """
    hosts = with_host_and_path(pages.select(F.col(id_column).alias("_id"), F.col(url).alias("_url")), "_url")
    known = labels.select(F.col(id_column).alias("_id"), F.col("bad").cast("int").alias("bad"))
    reputation = host_reputation(hosts.join(known, "_id", "left").select("host", "bad"))
    rule, verdict = matching_rule(rules)
    learned = F.when(F.col("bad_share_low") > MAX_BAD, "block").otherwise("allow")
    return hosts.join(reputation, "host", "left").select(
        F.col("_id").alias(id_column),
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"),
        "bad_share",
        "bad_share_low",
    )
