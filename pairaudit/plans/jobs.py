"""Named audit jobs over a data folder.

Each job takes a session and the folder holding the audit tables
(``er_pairs``, ``reviewed_pairs``, ``exception_pairs``, ``match_rules``, one
Parquet file each) and returns a lazy ``DataFrame``. They are the units a
scheduler runs and the command line exposes; the work itself lives in
:mod:`pairaudit.operators` and :mod:`pairaudit.plans.audit`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairaudit.functions.codes import code_status, deviation, mismatch_columns, mismatch_type, zero_count
from pairaudit.functions.text import composite_key, row_fingerprint
from pairaudit.functions.tokens import name_tokens, names_agree
from pairaudit.operators import labels as L
from pairaudit.operators import reconcile as R
from pairaudit.operators.dedupe import dedupe_predictions as _dedupe
from pairaudit.operators import causes as K
from pairaudit.operators import clusters as C
from pairaudit.operators import columns as W
from pairaudit.operators import diagnose as D
from pairaudit.operators import evaluate as E
from pairaudit.operators import evidence as O
from pairaudit.operators import implied as I
from pairaudit.operators import models as M
from pairaudit.operators import history as H
from pairaudit.operators import profiles as Q
from pairaudit.operators import releases as X
from pairaudit.operators import repair as Z
from pairaudit.operators import reviews as V
from pairaudit.operators import sources as U
from pairaudit.operators import tuning as N
from pairaudit.operators.labels import PRED_MATCHED, TRUTH_MATCHED
from pairaudit.plans.audit import audit_result, report_view
from pairaudit.plans.parity import parity_keyed_diff, parity_result
from pairaudit.session import checkpoint_root, shared_folder
from pairaudit.sources.rules import load_rule_set, load_rule_sets
from pairaudit.sources.sinks import read_result, write_result
from pairaudit.sources.tables import PairTables
from pairaudit.spec import COMPARED_COLUMNS, CORRECTED, PARITY, SCORE_COLUMNS, AuditSpec
from pairaudit.streaming import daily as SD
from pairaudit.streaming import report as S

NAME_COLUMNS = ("source_first_name", "target_first_name", "source_last_name", "target_last_name")


def _frame(spark: SparkSession, data_dir: str, spec: AuditSpec = CORRECTED) -> DataFrame:
    t = PairTables(spark, data_dir)
    return R.audit_frame(t.predictions, t.truth, t.exceptions, spec)


def _difference_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame for jobs that compare values only; exceptions change decisions, not values."""
    t = PairTables(spark, data_dir)
    return R.audit_frame(t.predictions, t.truth, None)


def _decisions(spark: SparkSession, data_dir: str, *columns: str, truth_columns: tuple[str, ...] = ()) -> DataFrame:
    """The frame for jobs about decisions: besides them, only the named survivor and truth columns."""
    t = PairTables(spark, data_dir)
    return R.decision_frame(t.predictions, t.truth, t.exceptions, columns, truth_columns)


# -- labelling ---------------------------------------------------------------


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predicted pair with the rule's decision."""
    return L.label_predictions(PairTables(spark, data_dir).predictions)


def label_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every truth pair with the rule's decision, inverted for exception pairs."""
    t = PairTables(spark, data_dir)
    return L.label_truth(t.truth, t.exceptions)


def blank_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pairs with NULL or empty text written as 'null'."""
    return L.blank_fill(PairTables(spark, data_dir).predictions)


# -- keys, fingerprints, tokens ----------------------------------------------


def _keyed(spark: SparkSession, data_dir: str, unambiguous: bool) -> DataFrame:
    df = PairTables(spark, data_dir).predictions
    return df.select(
        "source_primary_key",
        "target_primary_key",
        composite_key(df.schema, CORRECTED.key_columns, unambiguous).alias("key_columns"),
    )


def composite_key_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair key string, NULL as empty, joined by a hyphen."""
    return _keyed(spark, data_dir, unambiguous=False)


def composite_key_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair key string that keeps NULL, '' and embedded hyphens apart."""
    return _keyed(spark, data_dir, unambiguous=True)


def _fingerprinted(spark: SparkSession, data_dir: str, unambiguous: bool) -> DataFrame:
    df = PairTables(spark, data_dir).predictions
    return df.select(
        "source_primary_key",
        "target_primary_key",
        row_fingerprint(df.schema, COMPARED_COLUMNS, unambiguous).alias("md5_hash_concat_column"),
    )


def row_fingerprint_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of the compared columns joined by hyphens, NULL as empty."""
    return _fingerprinted(spark, data_dir, unambiguous=False)


def row_fingerprint_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of the length-prefixed compared columns."""
    return _fingerprinted(spark, data_dir, unambiguous=True)


def _names(spark: SparkSession, data_dir: str, tokenizer: str) -> DataFrame:
    df = PairTables(spark, data_dir).predictions
    names = df.select(F.explode(F.array(*[F.col(c) for c in NAME_COLUMNS])).alias("name"))
    distinct = names.where(F.col("name").isNotNull()).distinct()
    return distinct.select("name", name_tokens("name", tokenizer).alias("tokens"))


def name_tokens_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased Unicode letter tokens of every distinct name."""
    return _names(spark, data_dir, "letters")


def name_tokens_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical ASCII tokens of every distinct name."""
    return _names(spark, data_dir, "ascii")


def _overlap(spark: SparkSession, data_dir: str, spec: AuditSpec) -> DataFrame:
    df = PairTables(spark, data_dir).predictions
    return df.select(
        "source_primary_key",
        "target_primary_key",
        *NAME_COLUMNS,
        names_agree("source_first_name", "target_first_name", spec.tokenizer, spec.null_names_agree).alias(
            "first_name_agree"
        ),
        names_agree("source_last_name", "target_last_name", spec.tokenizer, spec.null_names_agree).alias(
            "last_name_agree"
        ),
    )


def token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pair's first and last names agree, by shared tokens."""
    return _overlap(spark, data_dir, CORRECTED)


def token_overlap_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical name agreement: ASCII tokens, NULL names never agree."""
    return _overlap(spark, data_dir, PARITY)


# -- reconciliation ----------------------------------------------------------


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per pair key, with the number of rows of that key."""
    return _dedupe(PairTables(spark, data_dir).predictions)


def error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / TN / FP / FN per survivor and distinct truth row; NULL without truth."""
    return R.error_matrix(_decisions(spark, data_dir, truth_columns=("human_review",)))


def keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, fingerprint verdict and mismatch code per reconciled row."""
    return R.keyed_diff(_difference_frame(spark, data_dir))


def mismatch_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch code per paired survivor and truth row."""
    frame = _difference_frame(spark, data_dir)
    return R.keyed_diff(frame).where(F.col("in_prediction") & F.col("in_truth")).select(
        "source_primary_key", "target_primary_key", "mismatches_code"
    )


def matched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired survivors whose compared row equals the truth row."""
    return R.matched_records(_difference_frame(spark, data_dir))


def mismatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired survivors whose compared row differs from the truth row, with the mismatch code."""
    return R.mismatched_records(_difference_frame(spark, data_dir))


def extra_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors whose pair key has no truth row."""
    return R.extra_records(_difference_frame(spark, data_dir))


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct truth rows whose pair key has no prediction, with truth's values."""
    return R.missing_records(_frame(spark, data_dir))


# -- diagnosis ---------------------------------------------------------------


def _decode(codes: DataFrame, spec: AuditSpec) -> DataFrame:
    c = "mismatches_code"
    return codes.select(
        c,
        mismatch_columns(c, spec.code_labels).alias("mismatches_columns"),
        zero_count(c).alias("zero_count"),
        deviation(c, spec.label_count, spec.deviation).alias("mismatch_deviation"),
    )


def decode_mismatch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the differing columns and deviation per distinct code."""
    codes = R.keyed_diff(_difference_frame(spark, data_dir)).select("mismatches_code").distinct()
    return _decode(codes, CORRECTED)


def decode_mismatch_columns_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes decoded with the historical 24-entry labels and percentage."""
    codes = R.keyed_diff(_difference_frame(spark, data_dir)).select("mismatches_code")
    fixed = spark.range(1).select(F.lit("0" * 21).alias("mismatches_code"))
    return _decode(codes.unionByName(fixed).distinct(), PARITY)


def mismatch_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and category per distinct code and presence flag."""
    pairs = R.keyed_diff(_difference_frame(spark, data_dir)).select("mismatches_code", "extra_or_missing_flag").distinct()
    c = "mismatches_code"
    return pairs.select(
        c,
        "extra_or_missing_flag",
        code_status(c).alias("code_status"),
        mismatch_type(c, "extra_or_missing_flag", CORRECTED.entity_position).alias("mismatch_type"),
    )


# -- whole audit -------------------------------------------------------------


def _audit(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    return audit_result(_frame(spark, data_dir), CORRECTED, batch_id)


def er_validation_run(
    spark: SparkSession, data_dir: str, batch_id: str | None = None, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The whole audit, 41 columns, one batch id; written to ``output`` and read back.

    Without ``output`` it is written to a new folder under the checkpoint folder.
    """
    result = _audit(spark, data_dir, batch_id)
    out = output or shared_folder(spark, "audit-result")
    write_result(result, out, fmt)
    return read_result(spark, out, result.schema, fmt)


def validation_report(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """The 13-column report view of the whole audit."""
    return report_view(_audit(spark, data_dir, batch_id))


def custom_rule_validation(
    spark: SparkSession, data_dir: str, rule_set: str = "tight", batch_id: str | None = None
) -> DataFrame:
    """The report view with both decisions under a named rule set of the rule table."""
    t = PairTables(spark, data_dir)
    spec = CORRECTED.with_rule(load_rule_set(t.rules, rule_set))
    frame = R.audit_frame(t.predictions, t.truth, t.exceptions, spec)
    return report_view(audit_result(frame, spec, batch_id), spec)


def er_validation_run_parity(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """The whole audit as historical outputs were produced, quirks included."""
    t = PairTables(spark, data_dir)
    return parity_result(t.predictions, t.truth, t.exceptions, PARITY, batch_id)


def keyed_diff_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical reconciliation: plain key string, verdict, code and flag."""
    t = PairTables(spark, data_dir)
    return parity_keyed_diff(t.predictions, t.truth, t.exceptions, PARITY)


def validation_result_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    batch_id: str | None = None,
) -> DataFrame:
    """Writes the whole audit to ``output`` in ``fmt`` and returns it as read back."""
    return er_validation_run(spark, data_dir, batch_id, output, fmt)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: input rows, survivor keys, truth rows and the four outcome counts."""
    frame = _difference_frame(spark, data_dir)
    outcomes = ("matched", "mismatched", "extra", "missing")
    rows = frame.selectExpr(R.PAIR, f"{R.side_ref(R.P, R.ROWS_FOR_KEY)} AS rows", f"{R.outcome_sql(frame)} AS outcome")
    # A key has one survivor but can have several truth rows.
    keys = rows.groupBy(R.PAIR).agg(F.max("rows").alias("rows"), *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    truth_rows = PairTables(spark, data_dir).truth.select(F.count(F.lit(1))).scalar()
    return keys.agg(
        F.expr("coalesce(sum(rows), 0L) AS prediction_rows"),
        F.expr("count(rows) AS prediction_keys"),
        *[F.expr(f"coalesce(sum({o}), 0L) AS {o}") for o in outcomes],
    ).select("prediction_rows", "prediction_keys", truth_rows.alias("truth_rows"), *outcomes)


# -- decision quality --------------------------------------------------------


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the matcher's decisions."""
    return E.precision_recall_f1(_decisions(spark, data_dir))


def error_matrix_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and shares per matcher release."""
    return E.error_matrix_by(_decisions(spark, data_dir, "model_version"), "model_version", share=True)


def error_class_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per candidate rank."""
    return E.error_matrix_by(_decisions(spark, data_dir, "er_rank"), "er_rank").select("er_rank", "error_matrix", "pairs")


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of truth matches per tenth of the survivor's er_score."""
    return E.score_calibration_bins(_decisions(spark, data_dir, "er_score"))


def attribute_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean of each score per error class."""
    return E.attribute_score_profile(_decisions(spark, data_dir, *SCORE_COLUMNS))


def top_error_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 source records with the most false positives and negatives."""
    return E.top_error_sources(_decisions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and F1 under every rule set of the rule table."""
    t = PairTables(spark, data_dir)
    rules = list(load_rule_sets(t.rules).values())
    return E.threshold_sweep(_decisions(spark, data_dir, *CORRECTED.rule_columns, truth_columns=CORRECTED.rule_columns), rules)


def best_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single overall-score cut-off (rank 1 and er_score >= t) with the best F1 against truth decisions; smallest cut-off on ties."""
    return E.best_score_threshold(_decisions(spark, data_dir, "er_score", "er_rank"))


def sampled_error_rate_estimate(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Error-class shares estimated from a seeded 10 % Bernoulli sample of survivors."""
    return E.sampled_error_shares(_decisions(spark, data_dir), seed)


def logistic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the truth decision on er_score: intercept, slope and mean log loss."""
    return M.logistic_score_calibration(_decisions(spark, data_dir, "er_score"))


def match_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic-regression classifier on the nine scores, compared with the threshold rule on held-out pairs."""
    return M.match_classifier_training(_decisions(spark, data_dir, *SCORE_COLUMNS))


# -- differences -------------------------------------------------------------


def mismatch_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit result rows per fingerprint verdict and mismatch category."""
    result = _audit(spark, data_dir, batch_id="")
    return D.count_by(result, "validation_status", "mismatch_type")


def deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit result rows per deviation percentage and presence flag."""
    result = _audit(spark, data_dir, batch_id="")
    return D.count_by(result, "mismatch_deviation", "extra_or_missing_flag")


def mismatch_column_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each compared column disagrees between paired rows."""
    return D.mismatch_column_frequency(_difference_frame(spark, data_dir))


def column_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paired record and disagreeing column, with both values as text."""
    return D.column_value_diff(_difference_frame(spark, data_dir))


def entity_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against expected entity ids where paired records disagree on them."""
    return D.entity_id_crosswalk(_difference_frame(spark, data_dir))


def daily_validation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring day: compared, differing and unpaired survivors."""
    return D.daily_validation_trend(_difference_frame(spark, data_dir))


def normalised_mismatch_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column, disagreements that remain after Unicode, case and white-space normalisation."""
    return D.normalised_mismatch_residue(_difference_frame(spark, data_dir))


# -- input profiles ----------------------------------------------------------


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and compared column: NULL, empty and untrimmed values."""
    t = PairTables(spark, data_dir)
    return Q.column_null_profile("er_pairs", t.predictions, COMPARED_COLUMNS).unionByName(
        Q.column_null_profile("reviewed_pairs", t.truth, (*COMPARED_COLUMNS, "human_review"))
    )


def candidate_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source record: candidate rows, distinct targets, rank-1 rows and share of all rows."""
    return Q.candidate_fanout(PairTables(spark, data_dir).predictions)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair keys with two or more rows in either table, and whether their rows conflict."""
    t = PairTables(spark, data_dir)
    keys = CORRECTED.key_columns
    return Q.duplicate_keys("er_pairs", t.predictions, COMPARED_COLUMNS, keys).unionByName(
        Q.duplicate_keys("reviewed_pairs", t.truth, COMPARED_COLUMNS, keys)
    )


def multi_match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source records that the rule matches to two or more distinct targets."""
    return Q.multi_match_sources(PairTables(spark, data_dir).predictions)


def exception_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed exception pair: listings, prediction and truth rows, and truth rows the plain rule matches."""
    t = PairTables(spark, data_dir)
    return Q.exception_pair_audit(t.exceptions, t.predictions, t.truth)


def rescore_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For pairs scored at two or more times, the first and last scoring's decision."""
    return Q.rescore_changes(PairTables(spark, data_dir).predictions)


def human_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer flag (normalised) against the rule-based truth decision."""
    t = PairTables(spark, data_dir)
    return Q.human_review_agreement(t.truth, t.exceptions)


def decision_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pairs counted by the part of the rule that decided them."""
    return Q.decision_paths(PairTables(spark, data_dir).predictions)


def pair_key_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows whose key is NULL or blank, set aside.

    They are written to ``output``, and each table's remaining rows to
    ``<output>-<table>``. Without ``output``, all go to new folders under the
    checkpoint folder.
    """
    t = PairTables(spark, data_dir)
    quarantined, remaining = Q.quarantine({"er_pairs": t.predictions, "reviewed_pairs": t.truth})
    out = (output or shared_folder(spark, "incomplete-keys")).rstrip("/")
    write_result(quarantined, out)
    for name, rows in remaining.items():
        write_result(rows, f"{out}-{name}")
    return read_result(spark, out, quarantined.schema)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct source keys, target keys, entity ids and key pairs (HyperLogLog++, 1 % relative error), with exact non-NULL row counts."""
    return Q.approx_distinct_keys(PairTables(spark, data_dir).predictions)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of er_score per matcher release."""
    return Q.approx_score_quantiles(PairTables(spark, data_dir).predictions)


# -- clusters ----------------------------------------------------------------


def _matched_edges(surv: DataFrame) -> DataFrame:
    both = F.col("source_primary_key").isNotNull() & F.col("target_primary_key").isNotNull()
    return surv.where(F.col(PRED_MATCHED) & both).select(
        F.col("source_primary_key").alias("src"),
        F.col("target_primary_key").alias("dst"),
        F.col("target_entity_id").alias("entity"),
    )


def entity_cluster_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of records linked by Matched survivors, flagged when they span entity ids."""
    surv = R.decided_survivors(PairTables(spark, data_dir).predictions, ["target_entity_id"])
    return C.cluster_consistency(_matched_edges(surv))


def cluster_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise precision and recall of predicted match clusters against truth's."""
    t = PairTables(spark, data_dir)
    predicted = _matched_edges(R.decided_survivors(t.predictions, ["target_entity_id"]))
    tl = R.decided_truth(t.truth, t.exceptions, CORRECTED.key_columns)
    both = F.col("source_primary_key").isNotNull() & F.col("target_primary_key").isNotNull()
    truth_edges = tl.where(F.col(TRUTH_MATCHED) & both).select(
        F.col("source_primary_key").alias("src"), F.col("target_primary_key").alias("dst")
    )
    return C.pairwise_cluster_metrics(predicted.select("src", "dst"), truth_edges)


# -- streams -----------------------------------------------------------------


def stream_validate_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Streams the predictions through the audit and returns the current report."""
    t = PairTables(spark, data_dir)
    out = output or shared_folder(spark, "report-stream")
    ckpt = checkpoint or shared_folder(spark, "report-stream-checkpoint")
    return S.stream_validate_predictions(spark, t.path("er_pairs"), t.truth, t.exceptions, out, ckpt, batch_id)


def stream_daily_error_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streams the predictions into daily error-class totals and returns them."""
    t = PairTables(spark, data_dir)
    out = output or shared_folder(spark, "daily-counts")
    ckpt = checkpoint or shared_folder(spark, "daily-counts-checkpoint")
    return SD.stream_daily_error_counts(spark, t.path("er_pairs"), t.truth, t.exceptions, out, ckpt)


def error_matrix_by_decision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error classes per part of the rule that decided the survivor.

    Shows whether false positives come from the high tier or the attribute
    tier, and how many false negatives the rank and suffix gates cause.
    """
    from pairaudit.functions.rules import decision_path_sql

    frame = _decisions(spark, data_dir, *CORRECTED.rule_columns)
    path = decision_path_sql(CORRECTED.rule, ref=lambda n: R.side_ref(R.P, n))
    rows = frame.where(R.IN_P).selectExpr(f"{path} AS decision_path", f"{R.ERROR_CLASS_SQL} AS error_matrix")
    return rows.groupBy("decision_path", "error_matrix").agg(F.expr("count(1) AS pairs"))


def review_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a survivor's scoring and its truth reviews, per error class."""
    t = PairTables(spark, data_dir)
    spec = replace(CORRECTED, truth_extra_columns=("human_review", "reviewed_at"))
    return E.review_latency(R.decision_frame(t.predictions, t.truth, t.exceptions, ["scored_at"], ["reviewed_at"], spec))


def attribute_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matcher release and score: summary statistics and shift of the mean."""
    return Q.score_drift(PairTables(spark, data_dir).predictions)


def truth_entity_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth entities whose records fall into several predicted match clusters."""
    t = PairTables(spark, data_dir)
    predicted = _matched_edges(R.decided_survivors(t.predictions, ["target_entity_id"])).select("src", "dst")
    tl = R.decided_truth(t.truth, t.exceptions, [*CORRECTED.key_columns, "target_entity_id"])
    matched = tl.where(F.col(TRUTH_MATCHED) & F.col("target_entity_id").isNotNull())
    records = matched.where(F.col("source_primary_key").isNotNull()).selectExpr(
        "target_entity_id AS entity", "'s' AS kind", "source_primary_key AS node"
    ).unionByName(
        matched.where(F.col("target_primary_key").isNotNull()).selectExpr(
            "target_entity_id AS entity", "'t' AS kind", "target_primary_key AS node"
        )
    )
    return C.entity_fragmentation(predicted, records)


def exception_pair_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed exception pairs whose reviewers agree with the plain rule, so the listing can go."""
    t = PairTables(spark, data_dir)
    return Q.exception_expiry(t.exceptions, t.truth)


# -- reviews and releases ----------------------------------------------------


def monthly_error_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair keys compared, wrong, newly wrong, regressed and fixed as of every month's end."""
    t = PairTables(spark, data_dir)
    return H.monthly_error_turnover(t.predictions, t.truth, t.exceptions)


def hub_source_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source records by number of candidates, with the error classes and ranks of their pairs."""
    t = PairTables(spark, data_dir)
    return U.hub_source_error_profile(t.predictions, t.truth, t.exceptions)


def missed_match_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each match that truth expects was never predicted."""
    t = PairTables(spark, data_dir)
    return U.missed_match_causes(t.predictions, t.truth, t.exceptions)


def release_decision_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two matcher releases decide alike on the pairs that both scored."""
    t = PairTables(spark, data_dir)
    return X.release_decision_agreement(t.predictions, t.truth, t.exceptions)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed pairs, those first whose decision hangs on the smallest change of one score."""
    t = PairTables(spark, data_dir)
    return V.review_queue(t.predictions, t.truth)


def review_tuned_rule(spark: SparkSession, data_dir: str, rule_set: str = "default") -> DataFrame:
    """A rule set whose thresholds fit the reviewers' flags, found from a named one."""
    t = PairTables(spark, data_dir)
    return N.review_tuned_rule(t.predictions, t.truth, load_rule_set(t.rules, rule_set))


def curated_truth(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A truth table with one row per pair key, written to ``output``.

    The latest review settles a key with conflicting rows. The rows that can't be
    used are written to ``<output>-set-aside``, each with its reason. Without
    ``output``, both go to a new folder under the checkpoint folder.
    """
    truth = PairTables(spark, data_dir).truth
    out = (output or shared_folder(spark, "curated-truth")).rstrip("/")
    checkpoint_root(spark)
    keys = V.settled_truth(truth).checkpoint()
    curated = keys.where("settled").select(*COMPARED_COLUMNS, "human_review", V.REVIEWED_AT, "versions")
    write_result(curated, out)
    write_result(V.set_aside(truth, keys), f"{out}-set-aside")
    return read_result(spark, out, curated.schema)


def exchange_frames(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Both pair tables in the suffixed form that other tools exchange, as read back.

    Predictions are written to ``<output>/predictions`` with ``_eo`` after every
    column name, truth to ``<output>/truth`` with ``_tf``; each row has its plain
    key string and fingerprint. Without ``output`` they go to a new folder under
    the checkpoint folder. Returns the rows without suffixes, by ``side``.
    """
    t = PairTables(spark, data_dir)
    out = (output or shared_folder(spark, "exchange")).rstrip("/")
    sides = []
    for side, table, tag in (("predictions", t.predictions, W.PREDICTION_TAG), ("truth", t.truth, W.TRUTH_TAG)):
        keyed = table.select(
            *COMPARED_COLUMNS,
            composite_key(table.schema, CORRECTED.key_columns).alias("src_tgt_key_columns"),
            row_fingerprint(table.schema, COMPARED_COLUMNS, unambiguous=False).alias("src_tgt_md5_hash_column"),
        )
        tagged = W.tag_columns(keyed, tag)
        write_result(tagged, f"{out}/{side}")
        back = read_result(spark, f"{out}/{side}", tagged.schema)
        sides.append(W.strip_tags(back, [tag]).select(F.lit(side).alias("side"), "*"))
    return sides[0].unionByName(sides[1])


def wrong_decision_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per false positive and false negative, the score or rank whose difference from truth caused it."""
    t = PairTables(spark, data_dir)
    return K.wrong_decision_causes(t.predictions, t.truth, t.exceptions)


def entity_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source record is assigned to the entities that truth expects."""
    t = PairTables(spark, data_dir)
    return U.entity_assignment_audit(t.predictions, t.truth, t.exceptions)


def release_metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per matcher release, with standard errors."""
    return X.release_metric_confidence(_decisions(spark, data_dir, "model_version"))


def implied_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reviews of open pairs that follow from existing ones.

    They are written to ``output``, and the reviews that contradict a group of
    joined records to ``<output>-contradictions``. Without ``output``, both go to a
    new folder under the checkpoint folder.
    """
    t = PairTables(spark, data_dir)
    out = (output or shared_folder(spark, "implied-reviews")).rstrip("/")
    found = I.implied_reviews(t.predictions, t.truth)
    write_result(found.implied, out)
    write_result(found.contradictions, f"{out}-contradictions")
    return read_result(spark, out, found.implied.schema)


def missing_key_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows with incomplete keys, completed from other rows that show the same record.

    Each table's repaired rows are written with all their columns to
    ``<output>-<table>``, ready for the audit, and the others to
    ``<output>-<table>-quarantine``. Without ``output``, they go to new folders
    under the checkpoint folder.
    """
    t = PairTables(spark, data_dir)
    out = (output or shared_folder(spark, "repaired-keys")).rstrip("/")
    tables = {"er_pairs": t.predictions, "reviewed_pairs": t.truth}
    reports = []
    for name, rows in Z.repair_keys(tables).items():
        write_result(rows, f"{out}-{name}-all")
        done = read_result(spark, f"{out}-{name}-all", rows.schema)
        write_result(done.where("repaired").select(*tables[name].columns), f"{out}-{name}")
        write_result(done.where("NOT repaired").select(*tables[name].columns), f"{out}-{name}-quarantine")
        reports.append(done.select(
            F.lit(name).alias("table_name"), *CORRECTED.key_columns, "source_candidates", "target_candidates", "repaired"
        ))
    return reports[0].unionByName(reports[1])


def disputed_value_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value a record's other pairs support, where prediction and truth differ."""
    t = PairTables(spark, data_dir)
    return O.disputed_value_evidence(_difference_frame(spark, data_dir), [t.predictions, t.truth])


def unscored_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target records that look like one person but were never scored as a pair."""
    return O.unscored_lookalikes(PairTables(spark, data_dir).predictions)
