"""Models fitted to the audit: score calibration and a learned match classifier.

Both train with Spark ML on the error-matrix rows that have a truth decision.

* The calibration is a one-variable logistic regression of the truth
  decision on ``er_score``, fitted by iteratively reweighted least squares
  (Spark's ``GeneralizedLinearRegression``), which converges to the exact
  maximum-likelihood estimate. Rows are first aggregated to one row per
  ``(er_score, label)`` with a count weight, so the fit reads a table whose
  size is bounded by the number of distinct scores.
* The classifier is a logistic regression on the nine score columns (NULL
  scores replaced by 0 with a missing-value indicator), trained on a
  deterministic hash split of pair keys and compared with the threshold rule
  on the held-out pairs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.operators.evaluate import classified
from pairaudit.operators.labels import PRED_MATCHED, TRUTH_MATCHED
from pairaudit.operators.reconcile import P, T
from pairaudit.spec import CORRECTED, SCORE_COLUMNS


def _training_rows(frame: DataFrame) -> DataFrame:
    rows = classified(frame).where(F.col("error_matrix").isNotNull())
    return rows.select(
        F.col(f"{P}__er_score").alias("x"),
        F.col(f"{T}__{TRUTH_MATCHED}").cast("double").alias("y"),
    ).where(F.col("x").isNotNull())


def logistic_score_calibration(frame: DataFrame) -> DataFrame:
    """One row: intercept, slope, training rows and mean log loss.

    Intercept and slope are NULL when all labels are equal or ``er_score``
    separates them (the maximum-likelihood estimate does not exist).
    """
    spark = frame.sparkSession
    grouped = _training_rows(frame).groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")).cache()
    stats = grouped.agg(
        F.sum("w").alias("rows"),
        F.sum(F.col("w") * F.col("y")).alias("pos"),
        F.max(F.when(F.col("y") == 0, F.col("x"))).alias("max0"),
        F.min(F.when(F.col("y") == 0, F.col("x"))).alias("min0"),
        F.max(F.when(F.col("y") == 1, F.col("x"))).alias("max1"),
        F.min(F.when(F.col("y") == 1, F.col("x"))).alias("min1"),
    ).first()
    rows = int(stats["rows"] or 0)
    schema = "intercept double, slope double, rows bigint, log_loss double"
    if rows == 0:
        grouped.unpersist()
        return spark.createDataFrame([(None, None, 0, None)], schema)
    degenerate = (
        stats["pos"] in (0, rows)
        or stats["max0"] <= stats["min1"]
        or stats["max1"] <= stats["min0"]
    )
    if degenerate:
        intercept = slope = loss = None
    else:
        data = VectorAssembler(inputCols=["x"], outputCol="features").transform(grouped)
        glm = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="y", weightCol="w", maxIter=100, tol=1e-12, regParam=0.0
        )
        model = glm.fit(data)
        intercept, slope = float(model.intercept), float(model.coefficients[0])
        z = F.lit(intercept) + F.lit(slope) * F.col("x")
        # log(1 + exp(z)) - y * z, written to stay finite for large |z|.
        nll = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z
        loss = grouped.select((F.sum(F.col("w") * nll) / F.sum("w")).alias("l")).first()["l"]
    grouped.unpersist()
    return spark.createDataFrame([(intercept, slope, rows, loss)], schema)


def _features(frame: DataFrame) -> DataFrame:
    rows = classified(frame).where(F.col("error_matrix").isNotNull())
    cols: list[Column] = []
    names = []
    for c in SCORE_COLUMNS:
        v = F.col(f"{P}__{c}")
        cols.append(F.coalesce(v, F.lit(0.0)).alias(c))
        cols.append(v.isNull().cast("double").alias(f"{c}_missing"))
        names += [c, f"{c}_missing"]
    keys = [F.col(f"{P}__{k}") for k in CORRECTED.key_columns]
    split = F.abs(F.xxhash64(*[x for k in keys for x in (k.isNull(), k)])) % 5
    data = rows.select(
        *cols,
        F.col(f"{T}__{TRUTH_MATCHED}").cast("double").alias("label"),
        F.col(f"{P}__{PRED_MATCHED}").cast("double").alias("rule_prediction"),
        (split == 0).alias("held_out"),
    )
    return VectorAssembler(inputCols=names, outputCol="features").transform(data)


def _metrics(df: DataFrame, model_name: str, prediction: str) -> DataFrame:
    y, p = F.col("label"), F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    return agg.select(
        F.lit(model_name).alias("model"),
        "rows", "tp", "tn", "fp", "fn",
        F.when(F.col("rows") > 0, (tp + tn) / F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("f1"),
    )


def match_classifier_training(frame: DataFrame, max_iter: int = 100, reg_param: float = 1e-4) -> DataFrame:
    """Held-out quality of a learned classifier next to the threshold rule.

    Pairs whose key hashes to one of five buckets are held out; the rest
    train the model. Returns one row per model (``logistic_regression``,
    ``threshold_rule``) with held-out confusion counts, accuracy, precision,
    recall and F1.
    """
    data = _features(frame).cache()
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    spark = frame.sparkSession
    labels = train.agg(F.countDistinct("label").alias("k")).first()["k"]
    if labels < 2:
        data.unpersist()
        return spark.createDataFrame(
            [],
            "model string, rows bigint, tp bigint, tn bigint, fp bigint, fn bigint, accuracy double, "
            "precision double, recall double, f1 double",
        )
    model = LogisticRegression(maxIter=max_iter, regParam=reg_param, labelCol="label").fit(train)
    scored = model.transform(test)
    learned = _metrics(scored, "logistic_regression", "prediction")
    rule = _metrics(test, "threshold_rule", "rule_prediction")
    out = learned.unionByName(rule)
    # Two summary rows; materialised so the cached training data can be freed.
    result = spark.createDataFrame(out.collect(), out.schema)
    data.unpersist()
    return result
