"""How decisions changed from month to month.

An audit as of an earlier month sees only the predictions scored before that
month's end. Running it once per month would read the tables again and again.
Here every key's best prediction of each month is found in one aggregation; a
running maximum over the months of a key gives its survivor as of each of them.
Only the months in which a key's verdict changes count: they are added up, and
the sums of all months before give the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.functions.rules import rule_sql
from pairaudit.functions.time import utc_day_sql
from pairaudit.operators.dedupe import SURVIVOR_ORDER_SQL, tie_break_sql, with_optional
from pairaudit.operators.labels import PAIR, pair_key_sql
from pairaudit.operators.verdicts import class_flags_sql, truth_verdicts
from pairaudit.spec import CORRECTED, AuditSpec


def monthly_error_turnover(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Per month: pair keys compared and wrong at its end, and what changed since the month before.

    Months run from the earliest to the latest scoring, those without scorings
    included, in UTC. ``new_wrong`` keys were not compared
    before, ``regressed`` ones were right, ``fixed`` ones were wrong. Predictions
    without a scoring time take no part; without any, the result is empty.
    """
    predictions = with_optional(predictions, ["scored_at"])
    day = utc_day_sql("scored_at", predictions.schema["scored_at"].dataType)
    month = f"trunc({day}, 'MM')"
    best = "max(struct(" + ", ".join([*SURVIVOR_ORDER_SQL, f"{tie_break_sql(predictions, spec)} AS _o_tie"])
    scored = predictions.where("scored_at IS NOT NULL")
    monthly = scored.groupBy(F.expr(f"{pair_key_sql(spec)} AS {PAIR}"), F.expr(f"{month} AS month")).agg(
        F.expr(f"{best}, {rule_sql(spec.rule)} AS matched)) AS best")
    )
    # A key has at most one row per month of the tables' time span.
    so_far = Window.partitionBy(PAIR).orderBy("month")
    decided = monthly.select(PAIR, "month", F.max("best").over(so_far)["matched"].alias("matched"))
    flags = class_flags_sql("matched")
    judged = decided.join(truth_verdicts(truth, exceptions, spec), PAIR).selectExpr(
        PAIR, "month", f"({flags['FP']} OR {flags['FN']}) AS wrong"
    )
    steps = judged.select("month", "wrong", F.lag("wrong").over(so_far).alias("before"))
    changes = steps.groupBy("month").agg(
        F.expr("count_if(before IS NULL) AS compared"),
        F.expr("count_if(before IS NULL AND wrong) AS new_wrong"),
        F.expr("count_if(NOT before AND wrong) AS regressed"),
        F.expr("count_if(before AND NOT wrong) AS fixed"),
    )
    span = scored.selectExpr(f"min({month}) AS first", f"max({month}) AS last").where("first IS NOT NULL")
    months = span.selectExpr("explode(sequence(first, last, INTERVAL 1 MONTH)) AS month")
    filled = months.join(changes, "month", "left").na.fill(0)
    # One row per month, so one task can add them up.
    until = Window.orderBy("month")
    return filled.select(
        F.col("month").alias("run_month"),
        F.sum("compared").over(until).alias("compared_pairs"),
        F.sum(F.expr("new_wrong + regressed - fixed")).over(until).alias("wrong_pairs"),
        "new_wrong",
        "regressed",
        "fixed",
    )
