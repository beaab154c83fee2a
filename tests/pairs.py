"""Builders of small pair tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pairaudit.spec import COMPARED_COLUMNS

PAIR_SCHEMA = (
    "source_primary_key string, target_primary_key string, source_first_name string, target_first_name string, "
    "source_last_name string, target_last_name string, source_address_line string, target_address_line string, "
    "source_city string, target_city string, source_middle_name string, target_middle_name string, "
    "source_postal_code string, target_postal_code string, source_state string, target_state string, "
    "source_suffix string, target_suffix string, target_entity_id string, er_score double, er_rank int, "
    "first_name_score double, last_name_score double, middle_name_score double, city_score double, "
    "address_line_score double, state_score double, postal_code_score double, suffix_score double"
)
PRED_SCHEMA = PAIR_SCHEMA + ", scored_at timestamp, model_version string"
TRUTH_SCHEMA = PAIR_SCHEMA + ", human_review string, reviewed_at timestamp"
EXCEPTION_SCHEMA = "source_primary_key string, target_primary_key string, reason string, added_at timestamp"

# A made-up pair that passes the default rule through the high tier.
BASE = {
    "source_primary_key": "s1",
    "target_primary_key": "t1",
    "source_first_name": "Vorla",
    "target_first_name": "Vorla",
    "source_last_name": "Kestin",
    "target_last_name": "Kestin",
    "source_address_line": "1 Main St",
    "target_address_line": "1 Main St",
    "source_city": "Zenbrin",
    "target_city": "Zenbrin",
    "source_middle_name": "",
    "target_middle_name": None,
    "source_postal_code": "01234",
    "target_postal_code": "01234",
    "source_state": "NY",
    "target_state": "NY",
    "source_suffix": None,
    "target_suffix": None,
    "target_entity_id": "E1",
    "er_score": 0.9,
    "er_rank": 1,
    "first_name_score": 0.12,
    "last_name_score": 0.12,
    "middle_name_score": 0.02,
    "city_score": 0.08,
    "address_line_score": 0.15,
    "state_score": 0.05,
    "postal_code_score": 0.11,
    "suffix_score": 0.01,
}
WHEN = dt.datetime(2026, 3, 1, 12, 0, 0)


def row(**changes) -> dict:
    out = dict(BASE)
    out.update(changes)
    return out


def predictions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [
        tuple(r.get(c) for c in COMPARED_COLUMNS) + (r.get("scored_at", WHEN), r.get("model_version", "m1"))
        for r in rows
    ]
    return spark.createDataFrame(data, PRED_SCHEMA)


def truth(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [
        tuple(r.get(c) for c in COMPARED_COLUMNS) + (r.get("human_review", "Y"), r.get("reviewed_at", WHEN))
        for r in rows
    ]
    return spark.createDataFrame(data, TRUTH_SCHEMA)


def exceptions(spark: SparkSession, keys: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(s, t, "made up", WHEN) for s, t in keys], EXCEPTION_SCHEMA)
