"""Match rules from a rule table.

A rule table has one row per rule set and threshold: ``rule_set``,
``rule_name``, ``comparison`` (``>=`` or ``>``) and ``threshold``. It is
configuration: without its copies, which Spark removes first, it has nine rows
for each rule set. These are read to the driver and turned into literals that
Catalyst folds into the match predicate.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from pairaudit.spec import MatchRule


def load_rule_sets(rules: DataFrame) -> dict[str, MatchRule]:
    """Every rule set of the table, validated; an incomplete set is an error."""
    rows = rules.select("rule_set", "rule_name", "comparison", "threshold").distinct().collect()
    grouped: dict[str, list[tuple[str, str, float]]] = defaultdict(list)
    for r in rows:
        grouped[r["rule_set"]].append((r["rule_name"], r["comparison"], r["threshold"]))
    return {name: MatchRule.from_rows(name, items) for name, items in sorted(grouped.items())}


def load_rule_set(rules: DataFrame, rule_set: str) -> MatchRule:
    """One named rule set; an unknown or incomplete set is an error."""
    sets = load_rule_sets(rules.where(rules["rule_set"] == rule_set))
    if rule_set not in sets:
        raise ValueError(f"unknown rule set {rule_set!r}")
    return sets[rule_set]
