"""Daily decision-outcome counts over a stream of predicted pairs.

Every arriving prediction row counts once per distinct truth row of its key
(once under NULL without truth), classified as TP / TN / FP / FN against the
labelled truth, and is added to the UTC calendar day of its ``scored_at``,
however late it arrives. The totals are a streaming aggregation over
``(day, class)``, whose state is small (days times five classes) and kept in
the checkpoint folder; no watermark is set, so late rows are never dropped.

Truth decisions are labelled once per run and stored with the stream's
checkpoint. After every micro-batch the complete totals overwrite the output
table, so a
micro-batch re-run after a failure rewrites the same totals and a restart
continues from the checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pairaudit.functions.rules import error_class, rule_matches
from pairaudit.functions.time import utc_day_sql
from pairaudit.operators.dedupe import PAIR, pair_key
from pairaudit.operators.labels import TRUTH_MATCHED
from pairaudit.operators.reconcile import labelled_truth
from pairaudit.spec import CORRECTED, AuditSpec
from pairaudit.streaming.sources import read_pairs_stream


def daily_counts(stream: DataFrame, truth_decisions: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Streaming (or batch) counts per scoring day and error class."""
    day = utc_day_sql("`scored_at`", stream.schema["scored_at"].dataType)
    rows = stream.select(pair_key(spec).alias(PAIR), F.expr(day).alias("score_day"), rule_matches(spec.rule).alias("_pm"))
    joined = rows.join(truth_decisions, PAIR, "left")
    cls = error_class(F.col("_pm"), F.col(TRUTH_MATCHED))
    return joined.groupBy("score_day", cls.alias("error_matrix")).agg(F.count(F.lit(1)).alias("pairs"))


def start_daily_counts_stream(
    spark: SparkSession,
    predictions_path: str,
    truth: DataFrame,
    exceptions: DataFrame | None,
    output: str,
    checkpoint: str,
    spec: AuditSpec = CORRECTED,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    schema: StructType | None = None,
) -> StreamingQuery:
    """Starts the stream that keeps the day totals in ``output`` current.

    Truth decisions are labelled once per run and stored under the checkpoint
    folder, so micro-batches join a small, already de-duplicated table instead
    of re-reading and re-labelling the truth table each time.
    """
    decisions_path = f"{checkpoint.rstrip('/')}/truth_decisions"
    labelled_truth(truth, exceptions, spec).select(PAIR, TRUTH_MATCHED).write.mode("overwrite").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    stream = read_pairs_stream(spark, predictions_path, max_files_per_trigger=max_files_per_trigger, schema=schema)
    counts = daily_counts(stream, decisions, spec)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_daily_error_counts(
    spark: SparkSession,
    predictions_path: str,
    truth: DataFrame,
    exceptions: DataFrame | None,
    output: str,
    checkpoint: str,
    spec: AuditSpec = CORRECTED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Runs the stream over everything available now and returns the day totals."""
    query = start_daily_counts_stream(
        spark, predictions_path, truth, exceptions, output, checkpoint, spec, max_files_per_trigger
    )
    query.awaitTermination()
    return spark.read.parquet(output)
