"""pairaudit: auditing entity-resolution output against ground truth on Spark.

Given scored candidate pairs (predictions) and a reviewed truth table, the
library labels both with a configurable match rule, classifies every decision
as TP / TN / FP / FN, reconciles the two tables by pair key, fingerprints the
rows and reports which columns differ and how.
"""

from pairaudit.plans.audit import report_view, validate
from pairaudit.spec import CORRECTED, DEFAULT_RULE, PARITY, AuditSpec, MatchRule, Threshold, preset

__all__ = [
    "AuditSpec",
    "CORRECTED",
    "DEFAULT_RULE",
    "MatchRule",
    "PARITY",
    "Threshold",
    "preset",
    "report_view",
    "validate",
]
