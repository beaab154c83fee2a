"""Reviews that follow from other reviews.

Records that reviewers joined, directly or through others, are one person and
form a group. A pair inside a group needs no review of its own, and neither does
a pair whose two groups a reviewer told apart. Groups are connected components,
found in a number of joins that grows with the logarithm of their size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.operators.components import connected_components
from pairaudit.operators.profiles import normalised_review
from pairaudit.operators.verdicts import usable_keys_sql
from pairaudit.session import checkpoint_root
from pairaudit.spec import CORRECTED, AuditSpec


class ImpliedReviews(NamedTuple):
    """``implied`` reviews of open pairs, and the ``contradictions``: 'N' pairs inside a group."""

    implied: DataFrame
    contradictions: DataFrame


def _with_groups(pairs: DataFrame, groups: DataFrame, spec: AuditSpec) -> DataFrame:
    """Adds the group of each record; one without 'Y' pairs is its own."""
    source, target = spec.key_columns
    for kind, key in (("s", source), ("t", target)):
        own = F.concat(F.lit(kind), F.col(key))
        named = groups.select(F.col("node").alias(f"_{kind}"), F.col("component").alias(f"_{kind}_component"))
        pairs = pairs.join(named, own == F.col(f"_{kind}"), "left").withColumn(
            f"{kind}_group", F.coalesce(f"_{kind}_component", own)
        ).drop(f"_{kind}", f"_{kind}_component")
    return pairs


def implied_reviews(predictions: DataFrame, truth: DataFrame, spec: AuditSpec = CORRECTED) -> ImpliedReviews:
    """Answers for predicted pairs without a review that existing reviews already give.

    ``implied_review`` is 'Y' for two records of one group and 'N' where an 'N'
    pair joins their groups. ``disputed`` tells that an 'N' pair lies inside one of
    the two groups. Pairs reviewed both ways prove nothing. Rows with an
    incomplete key don't count.
    """
    checkpoint_root(predictions.sparkSession)
    keys = list(spec.key_columns)
    source, target = keys
    flags = truth.where(usable_keys_sql(spec)).select(*keys, normalised_review(F.col("human_review")).alias("flag"))
    reviewed = flags.where("flag IN ('Y', 'N')").groupBy(*keys).agg(
        F.expr("CASE WHEN min(flag) = max(flag) THEN min(flag) END AS flag")
    ).checkpoint()
    # Source and target records are different, even if their keys are equal.
    same = reviewed.where("flag = 'Y'").select(F.concat(F.lit("s"), source).alias("a"), F.concat(F.lit("t"), target).alias("b"))
    groups = connected_components(same, "a", "b").checkpoint()
    apart = _with_groups(reviewed.where("flag = 'N'").drop("flag"), groups, spec).checkpoint()
    inside = apart.where("s_group = t_group")
    disputed = inside.select(F.col("s_group").alias("group")).distinct()
    told_apart = apart.where("s_group != t_group").selectExpr(
        "least(s_group, t_group) AS low", "greatest(s_group, t_group) AS high", "true AS apart"
    ).distinct()
    open_pairs = predictions.where(usable_keys_sql(spec)).select(*keys).distinct().join(reviewed, keys, "left_anti")
    placed = _with_groups(open_pairs, groups, spec).selectExpr(
        "*", "least(s_group, t_group) AS low", "greatest(s_group, t_group) AS high"
    )
    answered = placed.join(told_apart, ["low", "high"], "left").where("low = high OR apart")
    for side in ("s", "t"):
        marked = disputed.select(F.col("group").alias(f"{side}_group"), F.lit(True).alias(f"{side}_disputed"))
        answered = answered.join(marked, f"{side}_group", "left")
    implied = answered.selectExpr(
        *keys, "CASE WHEN low = high THEN 'Y' ELSE 'N' END AS implied_review",
        "coalesce(s_disputed, t_disputed, false) AS disputed",
    )
    return ImpliedReviews(implied, inside.select(*keys))
