"""Distributed running totals.

A running total over a whole table is usually written as a window with no
partitioning, which moves every row into one task. Here the ordering column is
cut into ranges at approximate quantiles (one small job computes at most
``ranges - 1`` split points), each range is summed in its own task,
and each range's total is offset by the totals of the ranges before it. The
offsets table has one row per range, so it is broadcast safely.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    ranges: int = 64,
) -> DataFrame:
    """Replaces ``sum_cols`` with inclusive running sums in ``order_col`` order.

    ``order_col`` must be numeric and unique (for example the keys of an
    aggregation); its NULLs are dropped.
    """
    key = -F.col(order_col) if descending else F.col(order_col)
    keyed = df.where(F.col(order_col).isNotNull()).withColumn("_rt_key", key.cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    # At most ranges - 1 split points, one small job.
    splits = sorted(set(keyed.approxQuantile("_rt_key", probs, 0.001)))
    position = F.lit(0)
    for s in splits:
        position = position + (F.col("_rt_key") > F.lit(s)).cast("int")
    bucketed = keyed.withColumn("_rt_range", position)

    totals = bucketed.groupBy("_rt_range").agg(*[F.sum(c).alias(f"_rt_total_{c}") for c in sum_cols])
    before = Window.orderBy("_rt_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_rt_range", *[F.coalesce(F.sum(f"_rt_total_{c}").over(before), F.lit(0)).alias(f"_rt_off_{c}") for c in sum_cols]
    )

    within = Window.partitionBy("_rt_range").orderBy("_rt_key").rowsBetween(Window.unboundedPreceding, 0)
    summed = bucketed.select(
        *[F.col(c) for c in df.columns if c not in sum_cols],
        "_rt_range",
        *[F.sum(c).over(within).alias(c) for c in sum_cols],
    )
    joined = summed.join(F.broadcast(offsets), on="_rt_range", how="inner")
    return joined.select(
        *[c for c in df.columns if c not in sum_cols],
        *[(F.col(c) + F.col(f"_rt_off_{c}")).alias(c) for c in sum_cols],
    )
