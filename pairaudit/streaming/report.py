"""Keeping the audit report current while predictions arrive as a stream.

Truth and exception pairs are fixed tables; predicted pairs arrive as a
stream, in any number of micro-batches, possibly days after they were scored.

The survivor of every pair key is kept in Structured Streaming's aggregation
state: a streaming ``max`` over the same preference struct as the batch
audit, in update mode. Each micro-batch therefore yields exactly the keys
whose survivor changed, with their new survivor. ``foreachBatch`` reconciles
those survivors with the (static) truth rows of their keys and writes the
resulting report rows into a log folder, partitioned by micro-batch id.

The current report is the newest rows of every key: the rows of the last
micro-batch that touched the key, or, for keys no prediction has reached
yet, the truth rows as missing records. Writing a micro-batch overwrites only
its own partition, so a micro-batch that is re-run after a failure replaces
its earlier attempt instead of adding to it, and Spark's checkpoint restarts
the stream after the last committed micro-batch: nothing is lost or counted
twice. Each micro-batch writes only the keys it touched, never the whole
report.

Micro-batch ids count from the start of a checkpoint, so every checkpoint has
a log of its own. The checkpoint folder remembers the log's name, and the
report folder remembers which log was started last: a resumed stream goes on
with its log, a stream with a new checkpoint begins an empty one. The batch id
is stamped when the report is read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pairaudit.functions.rules import rule_matches
from pairaudit.functions.sql import ident
from pairaudit.operators.dedupe import PAIR, PREDICTION_EXTRA, ROWS_FOR_KEY, best_row, pair_key
from pairaudit.operators.labels import PRED_MATCHED
from pairaudit.operators.reconcile import labelled_truth, pair_sides, prediction_side, side_ref, side_types, truth_side
from pairaudit.plans.audit import audit_result, new_batch_id
from pairaudit.spec import CORRECTED, AuditSpec
from pairaudit.streaming.sources import read_pairs_stream

VERSION = "version"


def _truth_table(folder: str) -> str:
    return f"{folder}/truth"


def _started_logs(folder: str) -> str:
    return f"{folder}/logs"


def _read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table, or no rows when its folder doesn't exist yet; other errors stay errors."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _last_log(spark: SparkSession, folder: str) -> str | None:
    """The folder of the log that was started or resumed last, from a list of started logs."""
    started = _read_if_there(spark, _started_logs(folder), "log string, started timestamp")
    return started.agg(F.max_by("log", "started")).first()[0]


def _log_of_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> str:
    """The checkpoint's log, new for a new checkpoint; it becomes the report's current log."""
    known = _last_log(spark, checkpoint)
    log = known or f"{output}/rows-{uuid.uuid4().hex[:12]}"
    entry = spark.range(1).select(F.lit(log).alias("log"), F.current_timestamp().alias("started"))
    for folder in [output] if known else [checkpoint, output]:
        entry.write.mode("append").parquet(_started_logs(folder))
    return log


BUCKET = "_bucket"
TRUTH_BUCKETS = 1024
BUCKET_SQL = f"pmod(xxhash64({PAIR}), {TRUTH_BUCKETS})"


def write_truth_side(truth: DataFrame, exceptions: DataFrame | None, folder: str, spec: AuditSpec = CORRECTED) -> None:
    """Labels distinct truth rows once and stores them beside the report.

    The table is partitioned by a hash bucket of the pair key. A micro-batch
    reads only the buckets of the keys it touched (at most ``TRUTH_BUCKETS``
    bucket ids are collected, a fixed bound), not the whole table.
    """
    side = truth_side(labelled_truth(truth, exceptions, spec), spec).withColumn(BUCKET, F.expr(BUCKET_SQL))
    side.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(_truth_table(folder))


def _survivor_updates(stream: DataFrame, spec: AuditSpec) -> DataFrame:
    payload = list(spec.carried(PREDICTION_EXTRA))
    agg = stream.groupBy(pair_key(spec).alias(PAIR)).agg(best_row(stream, payload, spec), F.expr(f"count(1) AS {ROWS_FOR_KEY}"))
    return agg.selectExpr(PAIR, *[f"{ident(c, '_best')} AS {ident(c)}" for c in payload], ROWS_FOR_KEY)


def _report_rows(frame: DataFrame, spec: AuditSpec, batch_id: str) -> DataFrame:
    result = audit_result(frame, spec, batch_id)
    return result.select(*spec.report_columns)


def start_report_stream(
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
    """Starts the stream that keeps the report in ``output`` current."""
    write_truth_side(truth, exceptions, output, spec)
    t_all = spark.read.parquet(_truth_table(output))
    log = _log_of_checkpoint(spark, output, checkpoint)
    updates = _survivor_updates(read_pairs_stream(spark, predictions_path, max_files_per_trigger=max_files_per_trigger, schema=schema), spec)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            p = prediction_side(batch.withColumn(PRED_MATCHED, rule_matches(spec.rule)))
            touched = p.select(PAIR).withColumn(BUCKET, F.expr(BUCKET_SQL))
            buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
            candidates = t_all.where(F.col(BUCKET).isin(buckets))
            t = candidates.join(touched, [BUCKET, PAIR], "left_semi").drop(BUCKET)
            rows = _report_rows(pair_sides(p, t), spec, "").withColumn(VERSION, F.lit(epoch).cast("long"))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(VERSION)
                .parquet(log)
            )
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_report(spark: SparkSession, output: str, batch_id: str, spec: AuditSpec = CORRECTED) -> DataFrame:
    """The report as of the last committed micro-batch."""
    t_all = spark.read.parquet(_truth_table(output)).drop(BUCKET)
    types = side_types(t_all, "t")
    absent = [f"CAST(NULL AS {types[c].simpleString()}) AS {side_ref('p', c)}" for c in spec.carried()]
    # Before any prediction arrives every truth row is a missing record.
    waiting = t_all.selectExpr(
        "*", "false AS _in_p", *absent, f"CAST(NULL AS BOOLEAN) AS {side_ref('p', PRED_MATCHED)}"
    )
    base = _report_rows(waiting, spec, batch_id).withColumn(VERSION, F.lit(-1).cast("long"))
    log = _last_log(spark, output)
    rows = base.unionByName(_read_if_there(spark, log, base.schema)) if log else base
    key = F.struct(*[F.col(k) for k in spec.key_columns])
    newest = F.max(VERSION).over(Window.partitionBy(key))
    current = rows.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest"))
    return current.withColumn("batch_id", F.lit(batch_id)).select(*spec.report_columns)


def stream_validate_predictions(
    spark: SparkSession,
    predictions_path: str,
    truth: DataFrame,
    exceptions: DataFrame | None,
    output: str,
    checkpoint: str,
    batch_id: str | None = None,
    spec: AuditSpec = CORRECTED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Runs the stream over everything available now and returns the report."""
    batch = batch_id if batch_id is not None else new_batch_id()
    query = start_report_stream(
        spark, predictions_path, truth, exceptions, output, checkpoint, spec, max_files_per_trigger
    )
    query.awaitTermination()
    return current_report(spark, output, batch, spec)
