"""Reference SQL for the audit outputs, written for DuckDB.

Each constant states, independently of the Spark plans, what one audit output
contains, over views named after the tables (``er_pairs``, ``reviewed_pairs``,
``exception_pairs``, ``match_rules``). The test suite runs them in DuckDB and
compares the results with the Spark jobs. They use a full outer join and
window functions, a formulation deliberately different from the Spark plans.

Where predictions of one key tie in rank, score and scoring time, the row with
the smallest fingerprint survives here; the Spark jobs may keep another one.
"""

from __future__ import annotations

from pairaudit.spec import COMPARED_COLUMNS, DEFAULT_RULE, SCORE_COLUMNS, STRING_COLUMNS

_C29 = ", ".join(COMPARED_COLUMNS)


def _rule(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    th = DEFAULT_RULE.thresholds

    def test(col: str, name: str) -> str:
        t = th[name]
        return f"coalesce({a}{col} {t.comparison} {t.value!r}, false)"

    attrs = " AND ".join(test(n, n) for n in ("first_name_score", "last_name_score", "middle_name_score",
                                              "city_score", "address_line_score", "state_score",
                                              "postal_code_score"))
    return (
        f"(coalesce({a}er_rank = 1, false) AND coalesce({a}suffix_score > 0, false) AND "
        f"({test('er_score', 'er_score_threshold')} OR ({test('er_score', 'er_score_min')} AND {attrs})))"
    )


# Full Unicode lower-casing maps a word-final capital sigma to the final form;
# DuckDB's lower() does not, so that case is rewritten before lower-casing.
_LOWER = "lower(regexp_replace({x}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))"
_TOKENS = "regexp_extract_all(" + _LOWER + ", '\\p{{L}}+')"


def _agree(name: str) -> str:
    p, t = f"p.{name}", f"t.{name}"
    if name in ("source_first_name", "source_last_name"):
        return (
            f"(({p} IS NOT DISTINCT FROM {t}) OR ({p} IS NOT NULL AND {t} IS NOT NULL AND "
            f"len(list_intersect({_TOKENS.format(x=p)}, {_TOKENS.format(x=t)})) > 0))"
        )
    return f"({p} IS NOT DISTINCT FROM {t})"


_CODE = " || ".join(f"(CASE WHEN {_agree(c)} THEN '1' ELSE '0' END)" for c in COMPARED_COLUMNS)


def _enc(alias: str) -> str:
    parts = []
    for c in COMPARED_COLUMNS:
        v = f"CAST({alias}.{c} AS VARCHAR)"
        parts.append(f"coalesce(CAST(length({v}) AS VARCHAR) || ':' || {v}, '~')")
    return " || ".join(parts)


_ORDER = f"md5({_enc('er_pairs')}) ASC"

# The shared steps: survivors, distinct labelled truth, and the reconciled
# rows with presence, fingerprint verdict and mismatch code.
AUDIT_CTES = f"""
WITH survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_C29}, scored_at, model_version,
           count(*) OVER (PARTITION BY source_primary_key, target_primary_key) AS rows_for_key,
           row_number() OVER (PARTITION BY source_primary_key, target_primary_key
                              ORDER BY er_rank ASC NULLS LAST, er_score DESC NULLS LAST,
                                       scored_at DESC NULLS LAST, {_ORDER}, model_version DESC NULLS LAST) AS rn
    FROM er_pairs) WHERE rn = 1
),
pred AS (
  SELECT *, {_rule()} AS pred_matched, true AS present FROM survivors
),
listed AS (
  SELECT DISTINCT source_primary_key, target_primary_key FROM exception_pairs
  WHERE source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL
),
truth AS (
  SELECT d.*, {_rule('d')} AS rule_matched,
         ({_rule('d')} <> (l.source_primary_key IS NOT NULL)) AS truth_matched, true AS present
  FROM (SELECT DISTINCT {_C29}, human_review FROM reviewed_pairs) d
  LEFT JOIN listed l
    ON d.source_primary_key = l.source_primary_key AND d.target_primary_key = l.target_primary_key
),
joined AS (
  SELECT p, t FROM pred p FULL OUTER JOIN truth t
    ON p.source_primary_key IS NOT DISTINCT FROM t.source_primary_key
   AND p.target_primary_key IS NOT DISTINCT FROM t.target_primary_key
),
diff AS (
  SELECT p, t,
         p.present IS NOT NULL AS in_prediction,
         t.present IS NOT NULL AS in_truth,
         CASE WHEN p.present IS NOT NULL THEN p.source_primary_key ELSE t.source_primary_key END AS source_primary_key,
         CASE WHEN p.present IS NOT NULL THEN p.target_primary_key ELSE t.target_primary_key END AS target_primary_key,
         CASE WHEN p.present IS NOT NULL AND t.present IS NOT NULL THEN NULL
              ELSE t.present IS NOT NULL END AS extra_or_missing_flag,
         CASE WHEN p.present IS NOT NULL AND t.present IS NOT NULL
                   AND md5({_enc('p')}) = md5({_enc('t')}) THEN 'Match' ELSE 'Mismatch' END AS validation_status,
         CASE WHEN p.present IS NOT NULL AND t.present IS NOT NULL THEN {_CODE}
              ELSE '{"0" * 29}' END AS mismatches_code,
         CASE WHEN p.pred_matched AND t.truth_matched THEN 'TP'
              WHEN NOT p.pred_matched AND NOT t.truth_matched THEN 'TN'
              WHEN p.pred_matched AND NOT t.truth_matched THEN 'FP'
              WHEN NOT p.pred_matched AND t.truth_matched THEN 'FN' END AS error_matrix
  FROM joined
)
"""

_ZEROS = "(length(mismatches_code) - length(replace(mismatches_code, '0', '')))"
_NAMES = "concat_ws(',', " + ", ".join(
    f"CASE WHEN substr(mismatches_code, {i + 1}, 1) = '0' THEN '{c}' END" for i, c in enumerate(COMPARED_COLUMNS)
) + ")"
_ENTITY = "CASE WHEN length(mismatches_code) >= 19 THEN substr(mismatches_code, 19, 1) ELSE '1' END"
_TYPE = f"""CASE WHEN mismatches_code IS NULL THEN NULL
  WHEN extra_or_missing_flag IS NULL AND {_ZEROS} = 0 THEN 'NA'
  WHEN extra_or_missing_flag IS NULL AND {_ENTITY} = '0' AND {_ZEROS} = 1 THEN 'Only WE_PID mismatch'
  WHEN extra_or_missing_flag IS NULL AND {_ENTITY} = '0' AND {_ZEROS} > 1 THEN 'WE_PID and other column mismatch'
  WHEN extra_or_missing_flag IS NULL AND {_ZEROS} >= 1 THEN 'Other columns mismatch'
  WHEN NOT extra_or_missing_flag AND {_ZEROS} >= 1 THEN 'Extra Record in ER Output'
  WHEN extra_or_missing_flag AND {_ZEROS} >= 1 THEN 'Record Missing from ER Output'
  ELSE 'Unknown Error' END"""

_SHOWN = ", ".join(
    f"CASE WHEN in_prediction THEN p.{c} ELSE t.{c} END AS {c}" for c in COMPARED_COLUMNS
)

LABEL_PREDICTIONS_SQL = f"""
SELECT {_C29}, CASE WHEN {_rule()} THEN 'Matched' ELSE 'NOT Matched' END AS match_status_er FROM er_pairs
"""

LABEL_TRUTH_SQL = f"""
WITH listed AS (
  SELECT DISTINCT source_primary_key, target_primary_key FROM exception_pairs
)
SELECT {", ".join("r." + c for c in COMPARED_COLUMNS)}, r.human_review,
       CASE WHEN {_rule('r')} <> (l.source_primary_key IS NOT NULL) THEN 'Matched' ELSE 'NOT Matched' END
         AS match_status_manual
FROM reviewed_pairs r LEFT JOIN listed l
  ON r.source_primary_key = l.source_primary_key AND r.target_primary_key = l.target_primary_key
"""

DEDUPE_PREDICTIONS_SQL = AUDIT_CTES + f"SELECT {_C29}, scored_at, model_version, rows_for_key FROM survivors"

ERROR_MATRIX_SQL = AUDIT_CTES + """
SELECT source_primary_key, target_primary_key,
       CASE WHEN p.pred_matched THEN 'Matched' ELSE 'NOT Matched' END AS match_status_er,
       CASE WHEN in_truth THEN CASE WHEN t.truth_matched THEN 'Matched' ELSE 'NOT Matched' END END
         AS match_status_manual,
       t.human_review AS human_review, error_matrix
FROM diff WHERE in_prediction
"""

KEYED_DIFF_SQL = AUDIT_CTES + """
SELECT source_primary_key, target_primary_key, in_prediction, in_truth, extra_or_missing_flag,
       validation_status, mismatches_code
FROM diff
"""

MISMATCH_CODE_SQL = AUDIT_CTES + """
SELECT source_primary_key, target_primary_key, mismatches_code FROM diff WHERE in_prediction AND in_truth
"""

_P29 = ", ".join(f"p.{c} AS {c}" for c in COMPARED_COLUMNS)
_T29 = ", ".join(f"t.{c} AS {c}" for c in COMPARED_COLUMNS)

MATCHED_RECORDS_SQL = AUDIT_CTES + f"""
SELECT {_P29}, mismatches_code FROM diff WHERE validation_status = 'Match'
"""

MISMATCHED_RECORDS_SQL = AUDIT_CTES + f"""
SELECT {_P29}, mismatches_code FROM diff
WHERE in_prediction AND in_truth AND validation_status = 'Mismatch'
"""

EXTRA_RECORDS_SQL = AUDIT_CTES + f"""
SELECT {_P29}, CASE WHEN p.pred_matched THEN 'Matched' ELSE 'NOT Matched' END AS match_status_er,
       mismatches_code, extra_or_missing_flag, validation_status
FROM diff WHERE NOT in_truth
"""

MISSING_RECORDS_SQL = AUDIT_CTES + f"""
SELECT {_T29}, t.human_review AS human_review,
       CASE WHEN t.truth_matched THEN 'Matched' ELSE 'NOT Matched' END AS match_status_manual,
       mismatches_code, extra_or_missing_flag, validation_status
FROM diff WHERE NOT in_prediction
"""

_RESULT_SELECT = f"""
SELECT {_SHOWN},
       CASE WHEN in_prediction THEN CASE WHEN p.pred_matched THEN 'Matched' ELSE 'NOT Matched' END END
         AS match_status_er,
       error_matrix,
       md5({_enc('s')}) AS src_tgt_md5_hash_column,
       CASE WHEN in_truth THEN CASE WHEN t.truth_matched THEN 'Matched' ELSE 'NOT Matched' END END
         AS match_status_manual,
       t.human_review AS human_review,
       validation_status, mismatches_code, extra_or_missing_flag,
       {_NAMES} AS mismatches_columns,
       CAST((100 * {_ZEROS}) // 29 AS INTEGER) AS mismatch_deviation,
       {_TYPE} AS mismatch_type
"""

# The whole audit except the batch id, which a run stamps at its start.
AUDIT_RESULT_SQL = AUDIT_CTES + f"""
, shown AS (
  SELECT *, struct_pack({", ".join(f"{c} := CASE WHEN in_prediction THEN p.{c} ELSE t.{c} END" for c in COMPARED_COLUMNS)}) AS s
  FROM diff
)
{_RESULT_SELECT}
FROM shown
"""

DECODE_MISMATCH_COLUMNS_SQL = AUDIT_CTES + f"""
SELECT mismatches_code, {_NAMES} AS mismatches_columns, CAST({_ZEROS} AS INTEGER) AS zero_count,
       CAST((100 * {_ZEROS}) // 29 AS INTEGER) AS mismatch_deviation
FROM (SELECT DISTINCT mismatches_code FROM diff)
"""

MISMATCH_CATEGORY_SQL = AUDIT_CTES + f"""
SELECT mismatches_code, extra_or_missing_flag,
       CASE WHEN mismatches_code IS NULL THEN NULL WHEN {_ZEROS} > 0 THEN 'Mismatch' ELSE 'Match' END AS code_status,
       {_TYPE} AS mismatch_type
FROM (SELECT DISTINCT mismatches_code, extra_or_missing_flag FROM diff)
"""

_CLASS_COUNTS = """
SELECT count(*) FILTER (WHERE error_matrix = 'TP') AS tp,
       count(*) FILTER (WHERE error_matrix = 'TN') AS tn,
       count(*) FILTER (WHERE error_matrix = 'FP') AS fp,
       count(*) FILTER (WHERE error_matrix = 'FN') AS fn,
       count(*) FILTER (WHERE error_matrix IS NULL) AS no_truth
FROM diff WHERE in_prediction
"""

PRECISION_RECALL_F1_SQL = AUDIT_CTES + f"""
, c AS ({_CLASS_COUNTS})
SELECT tp, tn, fp, fn, no_truth,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM c
"""

RUN_COUNTS_SQL = AUDIT_CTES + """
SELECT (SELECT count(*) FROM er_pairs) AS prediction_rows,
       (SELECT count(*) FROM survivors) AS prediction_keys,
       (SELECT count(*) FROM reviewed_pairs) AS truth_rows,
       count(*) FILTER (WHERE validation_status = 'Match') AS matched,
       count(*) FILTER (WHERE in_prediction AND in_truth AND validation_status = 'Mismatch') AS mismatched,
       count(*) FILTER (WHERE NOT in_truth) AS extra,
       count(*) FILTER (WHERE NOT in_prediction) AS missing
FROM diff
"""

MISMATCH_TYPE_SUMMARY_SQL = AUDIT_CTES + f"""
SELECT validation_status, mismatch_type, count(*) AS rows
FROM (SELECT validation_status, {_TYPE} AS mismatch_type FROM diff)
GROUP BY ALL
"""

DEVIATION_HISTOGRAM_SQL = AUDIT_CTES + f"""
SELECT CAST((100 * {_ZEROS}) // 29 AS INTEGER) AS mismatch_deviation, extra_or_missing_flag, count(*) AS rows
FROM diff GROUP BY ALL
"""

ERROR_MATRIX_BY_MODEL_VERSION_SQL = AUDIT_CTES + """
, counted AS (
  SELECT p.model_version AS model_version, error_matrix, count(*) AS pairs
  FROM diff WHERE in_prediction GROUP BY 1, 2
)
SELECT model_version, error_matrix, pairs, pairs / sum(pairs) OVER (PARTITION BY model_version) AS share
FROM counted
"""

ERROR_CLASS_BY_RANK_SQL = AUDIT_CTES + """
SELECT p.er_rank AS er_rank, error_matrix, count(*) AS pairs FROM diff WHERE in_prediction GROUP BY ALL
"""

SCORE_CALIBRATION_BINS_SQL = AUDIT_CTES + """
SELECT CAST(CASE WHEN p.er_score IS NULL THEN NULL WHEN p.er_score >= 1.0 THEN 9
                 ELSE floor(p.er_score * 10) END AS INTEGER) AS score_bin,
       count(*) AS pairs,
       count(*) FILTER (WHERE t.truth_matched) AS truth_matched,
       count(*) FILTER (WHERE p.pred_matched) AS predicted_matched,
       count(*) FILTER (WHERE t.truth_matched) / count(*) AS truth_share
FROM diff WHERE in_prediction AND error_matrix IS NOT NULL GROUP BY ALL
"""

TOP_ERROR_SOURCES_SQL = AUDIT_CTES + """
, per AS (
  SELECT source_primary_key,
         count(*) FILTER (WHERE error_matrix = 'FP') AS false_positives,
         count(*) FILTER (WHERE error_matrix = 'FN') AS false_negatives,
         count(*) FILTER (WHERE error_matrix IN ('FP', 'FN')) AS errors,
         count(*) FILTER (WHERE error_matrix IS NOT NULL) AS compared
  FROM diff WHERE in_prediction AND source_primary_key IS NOT NULL GROUP BY source_primary_key
)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, source_primary_key ASC) AS INTEGER) AS error_rank,
       source_primary_key, false_positives, false_negatives, errors, compared
FROM per WHERE errors > 0 ORDER BY errors DESC, source_primary_key ASC LIMIT 20
"""

DAILY_VALIDATION_TREND_SQL = AUDIT_CTES + """
SELECT CAST(p.scored_at AS DATE) AS score_day,
       count(*) FILTER (WHERE in_truth) AS compared,
       count(*) FILTER (WHERE in_truth AND validation_status = 'Mismatch') AS mismatched,
       count(*) FILTER (WHERE NOT in_truth) AS extra,
       CASE WHEN count(*) FILTER (WHERE in_truth) > 0
            THEN count(*) FILTER (WHERE in_truth AND validation_status = 'Mismatch')
                 / count(*) FILTER (WHERE in_truth) END AS mismatch_share
FROM diff WHERE in_prediction GROUP BY ALL
"""

MISMATCH_COLUMN_FREQUENCY_SQL = AUDIT_CTES + """
, paired AS (SELECT mismatches_code FROM diff WHERE in_prediction AND in_truth),
cols AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(COMPARED_COLUMNS)) + """) v(column_name, position))
SELECT column_name, CAST(position AS INTEGER) AS position,
       count(paired.mismatches_code) FILTER (WHERE substr(paired.mismatches_code, position, 1) = '0') AS mismatches,
       CASE WHEN (SELECT count(*) FROM paired) = 0 THEN 0.0
            ELSE count(paired.mismatches_code) FILTER (WHERE substr(paired.mismatches_code, position, 1) = '0')
                 / (SELECT count(*) FROM paired) END AS mismatch_share
FROM cols LEFT JOIN paired ON true GROUP BY column_name, position
"""

ENTITY_ID_CROSSWALK_SQL = AUDIT_CTES + """
SELECT p.target_entity_id AS predicted_entity_id, t.target_entity_id AS truth_entity_id,
       count(*) AS pairs,
       count(*) FILTER (WHERE length(mismatches_code) - length(replace(mismatches_code, '0', '')) = 1) AS only_entity
FROM diff WHERE in_prediction AND in_truth AND substr(mismatches_code, 19, 1) = '0' GROUP BY ALL
"""

ATTRIBUTE_SCORE_PROFILE_SQL = AUDIT_CTES + """
SELECT error_matrix, score_name, count(score) AS non_null, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score
FROM (SELECT error_matrix, unnest([""" + ", ".join(f"'{c}'" for c in SCORE_COLUMNS) + """]) AS score_name,
             unnest([""" + ", ".join(f"p.{c}" for c in SCORE_COLUMNS) + """]) AS score
      FROM diff WHERE in_prediction)
GROUP BY ALL
"""

COMPOSITE_KEY_SQL = """
SELECT source_primary_key, target_primary_key,
       coalesce(source_primary_key, '') || '-' || coalesce(target_primary_key, '') AS key_columns
FROM er_pairs
"""

COMPOSITE_KEY_UNAMBIGUOUS_SQL = """
SELECT source_primary_key, target_primary_key,
       coalesce(CAST(length(source_primary_key) AS VARCHAR) || ':' || source_primary_key, '~')
       || coalesce(CAST(length(target_primary_key) AS VARCHAR) || ':' || target_primary_key, '~') AS key_columns
FROM er_pairs
"""

ROW_FINGERPRINT_SQL = "SELECT source_primary_key, target_primary_key, md5(" + " || '-' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in COMPARED_COLUMNS
) + ") AS md5_hash_concat_column FROM er_pairs"

ROW_FINGERPRINT_UNAMBIGUOUS_SQL = (
    "SELECT source_primary_key, target_primary_key, md5("
    + _enc("er_pairs")
    + ") AS md5_hash_concat_column FROM er_pairs"
)

BLANK_FILL_SQL = "SELECT " + ", ".join(
    (f"coalesce(nullif({c}, ''), 'null') AS {c}" if c in STRING_COLUMNS else c) for c in COMPARED_COLUMNS
) + " FROM er_pairs"

DECISION_PATH_COUNTS_SQL = f"""
SELECT decision_path, count(*) AS pairs FROM (
  SELECT CASE WHEN NOT coalesce(er_rank = 1, false) THEN 'rank_gate'
              WHEN NOT coalesce(suffix_score > 0, false) THEN 'suffix_gate'
              WHEN coalesce(er_score >= 0.8, false) THEN 'high_tier'
              WHEN {_rule()} THEN 'attribute_tier'
              ELSE 'no_tier' END AS decision_path
  FROM er_pairs) GROUP BY ALL
"""

CANDIDATE_FANOUT_PROFILE_SQL = """
SELECT source_primary_key, count(*) AS candidate_rows, count(DISTINCT target_primary_key) AS distinct_targets,
       count(*) FILTER (WHERE er_rank = 1) AS rank_one_rows,
       count(*) / (SELECT count(*) FROM er_pairs) AS share
FROM er_pairs GROUP BY source_primary_key
"""

MULTI_MATCH_SOURCES_SQL = f"""
SELECT source_primary_key, count(DISTINCT target_primary_key) AS matched_targets, count(*) AS matched_rows,
       count(DISTINCT target_entity_id) AS distinct_entities
FROM er_pairs
WHERE {_rule()} AND source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL
GROUP BY source_primary_key HAVING count(DISTINCT target_primary_key) >= 2
"""

EXCEPTION_PAIR_AUDIT_SQL = f"""
WITH listed AS (
  SELECT source_primary_key, target_primary_key, count(*) AS listings FROM exception_pairs GROUP BY ALL
),
pc AS (
  SELECT e.source_primary_key, e.target_primary_key, count(*) AS n FROM er_pairs e
  JOIN listed l ON e.source_primary_key = l.source_primary_key AND e.target_primary_key = l.target_primary_key
  GROUP BY ALL
),
tc AS (
  SELECT r.source_primary_key, r.target_primary_key, count(*) AS n,
         count(*) FILTER (WHERE {_rule('r')}) AS m
  FROM reviewed_pairs r
  JOIN listed l ON r.source_primary_key = l.source_primary_key AND r.target_primary_key = l.target_primary_key
  GROUP BY ALL
)
SELECT l.source_primary_key, l.target_primary_key, l.listings,
       coalesce(pc.n, 0) AS prediction_rows, coalesce(tc.n, 0) AS truth_rows, coalesce(tc.m, 0) AS truth_rule_matched
FROM listed l
LEFT JOIN pc ON l.source_primary_key IS NOT DISTINCT FROM pc.source_primary_key
            AND l.target_primary_key IS NOT DISTINCT FROM pc.target_primary_key
LEFT JOIN tc ON l.source_primary_key IS NOT DISTINCT FROM tc.source_primary_key
            AND l.target_primary_key IS NOT DISTINCT FROM tc.target_primary_key
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT 'er_pairs' AS table_name, source_primary_key, target_primary_key, count(*) AS rows,
       count(DISTINCT ({_C29})) AS distinct_rows, count(DISTINCT ({_C29})) > 1 AS conflicting
FROM er_pairs GROUP BY source_primary_key, target_primary_key HAVING count(*) >= 2
UNION ALL
SELECT 'reviewed_pairs', source_primary_key, target_primary_key, count(*),
       count(DISTINCT ({_C29})), count(DISTINCT ({_C29})) > 1
FROM reviewed_pairs GROUP BY source_primary_key, target_primary_key HAVING count(*) >= 2
"""

PAIR_KEY_QUARANTINE_SQL = """
SELECT 'er_pairs' AS table_name, source_primary_key, target_primary_key, er_score, er_rank,
       CASE WHEN source_primary_key IS NULL OR target_primary_key IS NULL THEN 'null_key' ELSE 'blank_key' END AS reason
FROM er_pairs
WHERE source_primary_key IS NULL OR target_primary_key IS NULL OR source_primary_key = '' OR target_primary_key = ''
UNION ALL
SELECT 'reviewed_pairs', source_primary_key, target_primary_key, er_score, er_rank,
       CASE WHEN source_primary_key IS NULL OR target_primary_key IS NULL THEN 'null_key' ELSE 'blank_key' END
FROM reviewed_pairs
WHERE source_primary_key IS NULL OR target_primary_key IS NULL OR source_primary_key = '' OR target_primary_key = ''
"""

APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT 'source_primary_key' AS key_name, CAST(count(DISTINCT source_primary_key) AS DOUBLE) AS approx_distinct,
       count(source_primary_key) AS exact_rows FROM er_pairs
UNION ALL SELECT 'target_primary_key', count(DISTINCT target_primary_key), count(target_primary_key) FROM er_pairs
UNION ALL SELECT 'target_entity_id', count(DISTINCT target_entity_id), count(target_entity_id) FROM er_pairs
UNION ALL SELECT 'pair', count(DISTINCT (source_primary_key, target_primary_key)),
       count(*) FILTER (WHERE source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL)
FROM er_pairs WHERE source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL
"""

HUMAN_REVIEW_AGREEMENT_SQL = f"""
WITH listed AS (SELECT DISTINCT source_primary_key, target_primary_key FROM exception_pairs)
SELECT review, match_status_manual, count(*) AS rows FROM (
  SELECT CASE WHEN human_review IS NULL THEN NULL
              WHEN upper(trim(human_review)) IN ('Y', 'YES') THEN 'Y'
              WHEN upper(trim(human_review)) IN ('N', 'NO') THEN 'N' ELSE 'OTHER' END AS review,
         CASE WHEN {_rule('r')} <> (l.source_primary_key IS NOT NULL) THEN 'Matched' ELSE 'NOT Matched' END
           AS match_status_manual
  FROM reviewed_pairs r LEFT JOIN listed l
    ON r.source_primary_key = l.source_primary_key AND r.target_primary_key = l.target_primary_key)
GROUP BY ALL
"""

ERROR_MATRIX_BY_DECISION_PATH_SQL = AUDIT_CTES + f"""
SELECT CASE WHEN NOT coalesce(p.er_rank = 1, false) THEN 'rank_gate'
            WHEN NOT coalesce(p.suffix_score > 0, false) THEN 'suffix_gate'
            WHEN coalesce(p.er_score >= 0.8, false) THEN 'high_tier'
            WHEN {_rule('p')} THEN 'attribute_tier'
            ELSE 'no_tier' END AS decision_path,
       error_matrix, count(*) AS pairs
FROM diff WHERE in_prediction GROUP BY ALL
"""


def _rule_from_table(alias: str) -> str:
    """The match rule with thresholds taken from a pivoted rule-set row ``r``."""

    def test(col: str, name: str) -> str:
        return (
            f"coalesce(CASE WHEN r.{name}_op = '>=' THEN {alias}.{col} >= r.{name} "
            f"ELSE {alias}.{col} > r.{name} END, false)"
        )

    attrs = " AND ".join(test(n, n) for n in ("first_name_score", "last_name_score", "middle_name_score",
                                              "city_score", "address_line_score", "state_score",
                                              "postal_code_score"))
    return (
        f"(coalesce({alias}.er_rank = 1, false) AND coalesce({alias}.suffix_score > 0, false) AND "
        f"({test('er_score', 'er_score_threshold')} OR ({test('er_score', 'er_score_min')} AND {attrs})))"
    )


_RULE_NAMES = ("er_score_threshold", "er_score_min", "first_name_score", "last_name_score", "middle_name_score",
               "city_score", "address_line_score", "state_score", "postal_code_score")

# Confusion counts and F1 under every rule set of the rule table.
THRESHOLD_SWEEP_SQL = AUDIT_CTES + """
, rules AS (
  SELECT rule_set, """ + ",\n         ".join(
    f"max(threshold) FILTER (WHERE rule_name = '{n}') AS {n}, max(comparison) FILTER (WHERE rule_name = '{n}') AS {n}_op"
    for n in _RULE_NAMES
) + f"""
  FROM match_rules GROUP BY rule_set
),
classes AS (
  SELECT r.rule_set,
         CASE WHEN NOT in_truth THEN NULL
              ELSE CASE WHEN {_rule_from_table('p')} AND ({_rule_from_table('t')} <> (t.rule_matched <> t.truth_matched)) THEN 'TP'
                        WHEN NOT {_rule_from_table('p')} AND NOT ({_rule_from_table('t')} <> (t.rule_matched <> t.truth_matched)) THEN 'TN'
                        WHEN {_rule_from_table('p')} THEN 'FP' ELSE 'FN' END END AS cls
  FROM diff, rules r WHERE in_prediction
)
SELECT rule_set,
       count(*) FILTER (WHERE cls = 'TP') AS tp, count(*) FILTER (WHERE cls = 'TN') AS tn,
       count(*) FILTER (WHERE cls = 'FP') AS fp, count(*) FILTER (WHERE cls = 'FN') AS fn,
       count(*) FILTER (WHERE cls IS NULL) AS no_truth,
       CASE WHEN 2 * count(*) FILTER (WHERE cls = 'TP') + count(*) FILTER (WHERE cls IN ('FP', 'FN')) > 0
            THEN 2 * count(*) FILTER (WHERE cls = 'TP')
                 / (2 * count(*) FILTER (WHERE cls = 'TP') + count(*) FILTER (WHERE cls IN ('FP', 'FN'))) END AS f1
FROM classes GROUP BY rule_set
"""

# The overall-score cut-off with the best F1, smallest on ties.
BEST_SCORE_THRESHOLD_SQL = AUDIT_CTES + """
, rows AS (
  SELECT p.er_score AS s, coalesce(p.er_rank = 1, false) AS r1, t.truth_matched AS m
  FROM diff WHERE in_prediction AND error_matrix IS NOT NULL
),
cands AS (SELECT DISTINCT s AS threshold FROM rows WHERE s IS NOT NULL),
scored AS (
  SELECT c.threshold,
         count(*) FILTER (WHERE r.r1 AND r.s >= c.threshold AND r.m) AS tp,
         count(*) FILTER (WHERE r.r1 AND r.s >= c.threshold AND NOT r.m) AS fp,
         count(*) FILTER (WHERE NOT coalesce(r.r1 AND r.s >= c.threshold, false) AND r.m) AS fn
  FROM cands c, rows r GROUP BY c.threshold
)
SELECT threshold, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM scored WHERE 2 * tp + fp + fn > 0
ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

_PARITY_LABELS = list(COMPARED_COLUMNS[:21]) + ["match_status_er", "match_status_manual", "error_matrix"] + list(
    COMPARED_COLUMNS[24:]
)

# Distinct codes decoded with the historical 24-entry labels and percentage.
DECODE_MISMATCH_COLUMNS_PARITY_SQL = AUDIT_CTES + """
SELECT mismatches_code,
       concat_ws(',', """ + ", ".join(
    f"CASE WHEN substr(mismatches_code, {i + 1}, 1) = '0' THEN '{c}' END" for i, c in enumerate(_PARITY_LABELS)
) + f"""
       ) AS mismatches_columns,
       CAST({_ZEROS} AS INTEGER) AS zero_count,
       CAST(trunc({_ZEROS} / 24.0 * 100) AS INTEGER) AS mismatch_deviation
FROM (SELECT mismatches_code FROM diff UNION SELECT '{"0" * 21}')
"""

_WS_CLASS = "[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _profile(table: str, columns) -> str:
    parts = []
    for c in columns:
        text = c in STRING_COLUMNS or c == "human_review"
        empty = f"count(*) FILTER (WHERE {c} = '')" if text else "0"
        untrimmed = (
            f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^{_WS_CLASS}|{_WS_CLASS}$'))" if text else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
            f"CAST({untrimmed} AS BIGINT) AS untrimmed_count FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


# NULL, empty and untrimmed values per table and compared column.
COLUMN_NULL_PROFILE_SQL = (
    _profile("er_pairs", COMPARED_COLUMNS) + "\nUNION ALL " + _profile("reviewed_pairs", (*COMPARED_COLUMNS, "human_review"))
)

_NAME_COLUMNS = ("source_first_name", "target_first_name", "source_last_name", "target_last_name")
_ALL_NAMES = " UNION ".join(f"SELECT {c} AS name FROM er_pairs WHERE {c} IS NOT NULL" for c in _NAME_COLUMNS)

# Lower-cased Unicode letter runs of every distinct name.
NAME_TOKENS_SQL = f"""
SELECT name, {_TOKENS.format(x="name")} AS tokens FROM ({_ALL_NAMES})
"""

# Historical tokens: non a-z characters to spaces, split at whitespace runs.
NAME_TOKENS_PARITY_SQL = f"""
SELECT name, string_split_regex(regexp_replace(name, '[^a-z]', ' ', 'g'), '\\s+') AS tokens FROM ({_ALL_NAMES})
"""


def _agree_sql(a: str, b: str, parity: bool) -> str:
    if parity:
        toks = "string_split_regex(regexp_replace({x}, '[^a-z]', ' ', 'g'), '\\s+')"
        return (
            f"coalesce({a} IS NOT NULL AND {b} IS NOT NULL AND "
            f"len(list_intersect({toks.format(x=a)}, {toks.format(x=b)})) > 0, false)"
        )
    return (
        f"(({a} IS NOT DISTINCT FROM {b}) OR coalesce({a} IS NOT NULL AND {b} IS NOT NULL AND "
        f"len(list_intersect({_TOKENS.format(x=a)}, {_TOKENS.format(x=b)})) > 0, false))"
    )


def _overlap_sql(parity: bool) -> str:
    return (
        "SELECT source_primary_key, target_primary_key, " + ", ".join(_NAME_COLUMNS) + ", "
        + _agree_sql("source_first_name", "target_first_name", parity) + " AS first_name_agree, "
        + _agree_sql("source_last_name", "target_last_name", parity) + " AS last_name_agree FROM er_pairs"
    )


# Per pair, whether first names and last names agree by shared letter tokens.
TOKEN_OVERLAP_SQL = _overlap_sql(parity=False)
# The historical agreement: ASCII tokens, NULL names never agree.
TOKEN_OVERLAP_PARITY_SQL = _overlap_sql(parity=True)

_STATUS = f"CASE WHEN {_rule()} THEN 'Matched' ELSE 'NOT Matched' END"

# Pairs scored at two or more times: first and last scoring's decision. Ties
# at the same time go to the lowest rank, then the highest score (NULL lowest),
# then the decision text, as in the Spark job.
RESCORE_DECISION_CHANGES_SQL = f"""
WITH labelled AS (SELECT *, {_STATUS} AS status FROM er_pairs),
g AS (
  SELECT source_primary_key, target_primary_key, count(DISTINCT scored_at) AS times,
         arg_min(struct_pack(at := scored_at, status := status, score := er_score),
                 struct_pack(a := scored_at, r := er_rank, ns := er_score IS NULL, neg := -er_score,
                             s := status, sc := er_score)) AS f,
         arg_max(struct_pack(at := scored_at, status := status, score := er_score),
                 struct_pack(a := scored_at, nr := -er_rank, hs := er_score IS NOT NULL, sc := er_score,
                             s := status)) AS l
  FROM labelled GROUP BY source_primary_key, target_primary_key
)
SELECT source_primary_key, target_primary_key, f.at AS first_scored_at, l.at AS last_scored_at,
       f.status AS first_status, l.status AS last_status, f.score AS first_er_score, l.score AS last_er_score,
       f.status <> l.status AS changed
FROM g WHERE times >= 2
"""


def _better(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return f"{a}er_rank, {a}er_score DESC NULLS LAST, {a}scored_at DESC NULLS LAST"


# Every month's audit on its own: all predictions scored before its end.
MONTHLY_ERROR_TURNOVER_SQL = AUDIT_CTES + f""",
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(scored_at)), date_trunc('month', max(scored_at)),
                                INTERVAL 1 MONTH)) AS m FROM er_pairs
),
as_of AS (
  SELECT m, source_primary_key AS s, target_primary_key AS t, {_rule('e')} AS matched,
         row_number() OVER (PARTITION BY m, s, t ORDER BY {_better('e')}) AS n
  FROM er_pairs e JOIN months ON scored_at < m + INTERVAL 1 MONTH
),
verdicts AS (
  SELECT m, a.s, a.t, bool_or(matched <> truth_matched) AS wrong
  FROM as_of a JOIN truth r
    ON a.s IS NOT DISTINCT FROM r.source_primary_key AND a.t IS NOT DISTINCT FROM r.target_primary_key
  WHERE n = 1 GROUP BY m, a.s, a.t
)
SELECT CAST(months.m AS DATE) AS run_month,
       count(v.m) AS compared_pairs,
       count(*) FILTER (WHERE v.wrong) AS wrong_pairs,
       count(*) FILTER (WHERE v.wrong AND b.wrong IS NULL) AS new_wrong,
       count(*) FILTER (WHERE v.wrong AND NOT b.wrong) AS regressed,
       count(*) FILTER (WHERE NOT v.wrong AND b.wrong) AS fixed
FROM months LEFT JOIN verdicts v ON v.m = months.m
LEFT JOIN verdicts b ON b.m = v.m - INTERVAL 1 MONTH AND b.s IS NOT DISTINCT FROM v.s AND b.t IS NOT DISTINCT FROM v.t
GROUP BY months.m
"""

HUB_SOURCE_ERROR_PROFILE_SQL = AUDIT_CTES + """,
pairs AS (
  SELECT source_primary_key, target_primary_key, any_value(p.er_rank) AS er_rank,
         bool_or(error_matrix = 'TP') AS tp, bool_or(error_matrix = 'TN') AS tn,
         bool_or(error_matrix = 'FP') AS fp, bool_or(error_matrix = 'FN') AS fn,
         bool_or(error_matrix IS NULL) AS no_truth
  FROM diff WHERE in_prediction AND source_primary_key <> '' AND target_primary_key <> '' GROUP BY ALL
),
sources AS (
  SELECT source_primary_key, count(*) AS candidates,
         count(*) FILTER (WHERE tp) AS tp, count(*) FILTER (WHERE tn) AS tn, count(*) FILTER (WHERE fp) AS fp,
         count(*) FILTER (WHERE fn) AS fn, count(*) FILTER (WHERE no_truth) AS no_truth,
         count(*) FILTER (WHERE er_rank = 1) AS rank_one, CAST(median(er_rank) AS DOUBLE) AS median_rank,
         max(er_rank) AS max_rank
  FROM pairs GROUP BY ALL
)
SELECT source_primary_key, rank() OVER (ORDER BY candidates DESC) AS hub_rank, candidates,
       tp, tn, fp, fn, no_truth, rank_one, median_rank, max_rank,
       sum(fp) OVER (ORDER BY candidates DESC) / nullif(sum(fp) OVER (), 0) AS fp_share_so_far
FROM sources
"""

MISSED_MATCH_CAUSES_SQL = AUDIT_CTES + """,
missed AS (
  SELECT t.source_primary_key AS s, t.target_primary_key AS t, t.target_entity_id AS e
  FROM diff WHERE NOT in_prediction AND t.truth_matched
),
counted AS (
  SELECT s, t, e,
         (SELECT count(*) FROM pred WHERE source_primary_key = s AND s <> '') AS candidates,
         (SELECT count(*) FROM pred WHERE source_primary_key = s AND s <> '' AND target_entity_id = e) AS entity_candidates,
         (SELECT count(*) FROM pred WHERE source_primary_key = s AND s <> '' AND target_entity_id = e AND pred_matched)
           AS entity_matched
  FROM missed
)
SELECT s AS source_primary_key, t AS target_primary_key, e AS target_entity_id,
       candidates, entity_candidates, entity_matched,
       CASE WHEN s IS NULL OR s = '' THEN 'no_source_key' WHEN candidates = 0 THEN 'source_unseen'
            WHEN entity_candidates = 0 THEN 'entity_unseen' WHEN entity_matched = 0 THEN 'entity_not_matched'
            ELSE 'entity_matched' END AS cause
FROM counted
"""

RELEASE_DECISION_AGREEMENT_SQL = AUDIT_CTES + f""",
releases AS (
  SELECT model_version AS name, row_number() OVER (ORDER BY min(scored_at), model_version) AS place
  FROM er_pairs GROUP BY model_version
),
decided AS (
  SELECT source_primary_key AS s, target_primary_key AS t, model_version AS name, {_rule('e')} AS matched,
         row_number() OVER (PARTITION BY s, t, name ORDER BY {_better('e')}) AS n
  FROM er_pairs e WHERE source_primary_key <> '' AND target_primary_key <> ''
),
placed AS (SELECT * FROM decided JOIN releases USING (name) WHERE n = 1),
classed AS (
  SELECT DISTINCT a.s, a.t, a.name AS earlier_release, b.name AS later_release, a.matched = b.matched AS agrees,
         CASE WHEN b.matched AND r.truth_matched THEN 'TP' WHEN b.matched AND NOT r.truth_matched THEN 'FP'
              WHEN r.truth_matched THEN 'FN' WHEN NOT r.truth_matched THEN 'TN' END AS error_matrix
  FROM placed a JOIN placed b ON a.s = b.s AND a.t = b.t AND a.place < b.place
  LEFT JOIN truth r ON r.source_primary_key = a.s AND r.target_primary_key = a.t
)
SELECT earlier_release, later_release, error_matrix, count(*) AS pairs,
       count(*) FILTER (WHERE agrees) AS agreeing, count(*) FILTER (WHERE agrees) / count(*) AS agreement
FROM classed GROUP BY ALL
"""

CURATED_TRUTH_SQL = f"""
WITH usable AS (
  SELECT {_C29}, human_review, reviewed_at FROM reviewed_pairs
  WHERE source_primary_key <> '' AND target_primary_key <> ''
),
keys AS (
  SELECT source_primary_key AS s, target_primary_key AS t, max(reviewed_at) AS last FROM usable GROUP BY ALL
),
versions AS (
  SELECT source_primary_key AS s, target_primary_key AS t, count(*) AS versions
  FROM (SELECT DISTINCT {_C29}, human_review FROM usable) GROUP BY ALL
),
latest AS (
  SELECT DISTINCT u.*, v.versions FROM usable u
  JOIN keys k ON u.source_primary_key = k.s AND u.target_primary_key = k.t AND u.reviewed_at IS NOT DISTINCT FROM k.last
  JOIN versions v ON u.source_primary_key = v.s AND u.target_primary_key = v.t
)
SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY source_primary_key, target_primary_key) = 1
"""
