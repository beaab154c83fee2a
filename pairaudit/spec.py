"""What an audit compares, and how.

An :class:`AuditSpec` names the roles of the columns (pair key, compared
columns, name columns compared by tokens, entity column), the match rule and
the behaviour switches that distinguish the two presets:

* ``corrected`` (the default) does what the audit is documented to do:
  lower-cased Unicode letter tokens, NULL names agree with NULL names,
  an unambiguous length-prefixed encoding for keys and fingerprints, one zero
  per compared column for one-sided rows, and labels that are exactly the
  compared columns.
* ``parity`` reproduces the earlier, historical behaviour of the audit:
  ASCII-only tokens without lower-casing, NULL names never agreeing, the plain
  hyphen-joined encoding, a fixed 21-zero code for one-sided rows and a
  24-entry label list with three mislabelled positions.

Everything else in the library takes a spec and produces ``Column``
expressions or ``DataFrame`` transformations from it; a preset is only a set
of field values.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Mapping, Sequence

# The compared columns of a pair table, in the order the audit compares them.
# Position i of a mismatch code belongs to the i-th name.
COMPARED_COLUMNS: tuple[str, ...] = (
    "source_primary_key",
    "target_primary_key",
    "source_first_name",
    "target_first_name",
    "source_last_name",
    "target_last_name",
    "source_address_line",
    "target_address_line",
    "source_city",
    "target_city",
    "source_middle_name",
    "target_middle_name",
    "source_postal_code",
    "target_postal_code",
    "source_state",
    "target_state",
    "source_suffix",
    "target_suffix",
    "target_entity_id",
    "er_score",
    "er_rank",
    "first_name_score",
    "last_name_score",
    "middle_name_score",
    "city_score",
    "address_line_score",
    "state_score",
    "postal_code_score",
    "suffix_score",
)

STRING_COLUMNS: tuple[str, ...] = COMPARED_COLUMNS[:19]
SCORE_COLUMNS: tuple[str, ...] = (
    "er_score",
    "first_name_score",
    "last_name_score",
    "middle_name_score",
    "city_score",
    "address_line_score",
    "state_score",
    "postal_code_score",
    "suffix_score",
)
KEY_COLUMNS: tuple[str, str] = ("source_primary_key", "target_primary_key")
TOKEN_COLUMNS: tuple[str, ...] = ("source_first_name", "source_last_name")
ENTITY_COLUMN = "target_entity_id"

# The historical 24-entry label list of the audit: the first 21
# compared columns followed by three status columns that never appear in a
# code. Positions 22-24 of a 29-character code are therefore reported under
# these status names.
PARITY_LABELS: tuple[str, ...] = COMPARED_COLUMNS[:21] + (
    "match_status_er",
    "match_status_manual",
    "error_matrix",
)

# The 13 columns of the report view, in order.
REPORT_COLUMNS: tuple[str, ...] = (
    "source_primary_key",
    "target_primary_key",
    "target_entity_id",
    "human_review",
    "match_status_er",
    "match_status_manual",
    "error_matrix",
    "mismatches_code",
    "mismatches_columns",
    "mismatch_deviation",
    "mismatch_type",
    "validation_status",
    "batch_id",
)

# The columns the audit appends to the 29 compared columns, in order.
RESULT_EXTRA_COLUMNS: tuple[str, ...] = (
    "match_status_er",
    "error_matrix",
    "src_tgt_md5_hash_column",
    "match_status_manual",
    "human_review",
    "validation_status",
    "mismatches_code",
    "extra_or_missing_flag",
    "mismatches_columns",
    "mismatch_deviation",
    "mismatch_type",
    "batch_id",
)
RESULT_COLUMNS: tuple[str, ...] = COMPARED_COLUMNS + RESULT_EXTRA_COLUMNS

MATCHED = "Matched"
NOT_MATCHED = "NOT Matched"

# Names of the nine thresholds of a match rule: the overall-score tier
# threshold, the overall-score floor of the attribute tier, and the seven
# attribute-score thresholds, each named after the score it tests.
RULE_NAMES: tuple[str, ...] = (
    "er_score_threshold",
    "er_score_min",
    "first_name_score",
    "last_name_score",
    "middle_name_score",
    "city_score",
    "address_line_score",
    "state_score",
    "postal_code_score",
)
ATTRIBUTE_RULE_NAMES: tuple[str, ...] = RULE_NAMES[2:]
COMPARISONS = (">=", ">")


@dataclass(frozen=True)
class Threshold:
    comparison: str
    value: float

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(f"unsupported comparison {self.comparison!r}")


@dataclass(frozen=True)
class MatchRule:
    """Nine named thresholds; see :mod:`pairaudit.functions.rules`."""

    thresholds: Mapping[str, Threshold]
    name: str = "default"

    def __post_init__(self) -> None:
        missing = [n for n in RULE_NAMES if n not in self.thresholds]
        if missing:
            raise ValueError(f"rule set {self.name!r} lacks thresholds: {', '.join(missing)}")
        unknown = [n for n in self.thresholds if n not in RULE_NAMES]
        if unknown:
            raise ValueError(f"rule set {self.name!r} has unknown thresholds: {', '.join(unknown)}")

    @classmethod
    def from_rows(cls, name: str, rows: Sequence[tuple[str, str, float]]) -> "MatchRule":
        """Build a rule from ``(rule_name, comparison, threshold)`` rows."""
        found: dict[str, Threshold] = {}
        for rule_name, comparison, value in rows:
            t = Threshold(comparison, float(value))
            if rule_name in found and found[rule_name] != t:
                raise ValueError(f"rule set {name!r} gives {rule_name} twice with different values")
            found[rule_name] = t
        return cls(found, name)


# The default thresholds of the match rule and how each is tested.
DEFAULT_RULE = MatchRule(
    {
        "er_score_threshold": Threshold(">=", 0.8),
        "er_score_min": Threshold(">", 0.6),
        "first_name_score": Threshold(">=", 0.12),
        "last_name_score": Threshold(">=", 0.12),
        "middle_name_score": Threshold(">=", 0.02),
        "city_score": Threshold(">=", 0.08),
        "address_line_score": Threshold(">", 0.14),
        "state_score": Threshold(">=", 0.05),
        "postal_code_score": Threshold(">=", 0.11),
    }
)


@dataclass(frozen=True)
class AuditSpec:
    """Column roles, match rule and preset switches of one audit."""

    compared_columns: tuple[str, ...] = COMPARED_COLUMNS
    key_columns: tuple[str, ...] = KEY_COLUMNS
    token_columns: tuple[str, ...] = TOKEN_COLUMNS
    entity_column: str = ENTITY_COLUMN
    truth_extra_columns: tuple[str, ...] = ("human_review",)
    report_columns: tuple[str, ...] = REPORT_COLUMNS
    rule: MatchRule = DEFAULT_RULE
    # Tokeniser for the name columns: "letters" (lower-cased Unicode letter
    # runs) or "ascii" (historical: non a-z characters become spaces).
    tokenizer: str = "letters"
    # Whether two NULL names agree.
    null_names_agree: bool = True
    # Whether keys and fingerprints use the length-prefixed encoding.
    unambiguous_encoding: bool = True
    # Code of a one-sided row: None means one zero per compared column.
    one_sided_code: str | None = None
    # Labels for code positions; None means the compared columns themselves.
    labels: tuple[str, ...] | None = None
    # Deviation: "floor" is floor(100 * zeros / labels); "truncate" computes
    # zeros / labels * 100 in floating point and truncates.
    deviation: str = "floor"
    # What decides between predictions of one key that are equal in rank, score
    # and scoring time: "digest" (fast) or "fingerprint" (the smallest
    # unambiguous row fingerprint).
    tie_break: str = "digest"
    # Columns of the tables whose names differ from their roles, by role: for
    # example {"er_score": "similarity", "scored_at": "run_time"}.
    names: Mapping[str, str] = field(default_factory=dict)
    preset: str = "corrected"
    extra: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing = [k for k in self.key_columns if k not in self.compared_columns]
        if missing:
            raise ValueError(f"key columns not compared: {missing}")
        if self.tokenizer not in ("letters", "ascii"):
            raise ValueError(f"unknown tokenizer {self.tokenizer!r}")
        if self.deviation not in ("floor", "truncate"):
            raise ValueError(f"unknown deviation {self.deviation!r}")
        if self.tie_break not in ("digest", "fingerprint"):
            raise ValueError(f"unknown tie break {self.tie_break!r}")

    def name_of(self, role: str) -> str:
        """The tables' name for a column."""
        return self.names.get(role, role)

    @property
    def code_labels(self) -> tuple[str, ...]:
        """Label of each code position, one per compared column."""
        if self.labels is None:
            return self.compared_columns
        # Positions past the label list keep their column name.
        return tuple(self.labels) + self.compared_columns[len(self.labels):]

    @property
    def label_count(self) -> int:
        """Denominator of the deviation percentage."""
        return len(self.labels) if self.labels is not None else len(self.compared_columns)

    @property
    def entity_position(self) -> int | None:
        """0-based code position of the entity column, if labelled."""
        names = self.labels if self.labels is not None else self.compared_columns
        return names.index(self.entity_column) if self.entity_column in names else None

    @property
    def rule_columns(self) -> tuple[str, ...]:
        """Columns the match rule reads: rank, scores and suffix score."""
        return ("er_rank", "suffix_score", "er_score", *ATTRIBUTE_RULE_NAMES)

    def carried(self, *groups: Sequence[str]) -> tuple[str, ...]:
        """Compared columns, then the given groups and the rule's inputs, each once."""
        out: list[str] = list(self.compared_columns)
        for group in (*groups, self.rule_columns):
            out += [c for c in group if c not in out]
        return tuple(out)

    @property
    def unpaired_code(self) -> str:
        return self.one_sided_code if self.one_sided_code is not None else "0" * len(self.compared_columns)

    def with_rule(self, rule: MatchRule) -> "AuditSpec":
        return replace(self, rule=rule)


CORRECTED = AuditSpec()
PARITY = AuditSpec(
    tokenizer="ascii",
    null_names_agree=False,
    unambiguous_encoding=False,
    one_sided_code="0" * 21,
    labels=PARITY_LABELS,
    deviation="truncate",
    preset="parity",
)


def preset(name: str) -> AuditSpec:
    """The named preset, ``corrected`` or ``parity``."""
    if name == "corrected":
        return CORRECTED
    if name == "parity":
        return PARITY
    raise ValueError(f"unknown preset {name!r}")
