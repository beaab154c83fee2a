"""Text forms, pair keys and fingerprints."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pairaudit.functions.text import composite_key, plain_number_text, row_fingerprint

SCHEMA = "source_primary_key string, target_primary_key string, first_name string, last_name string"
KEYS = ("source_primary_key", "target_primary_key")
COLS = ("source_primary_key", "target_primary_key", "first_name", "last_name")


def _md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_plain_texts_join_values_by_hyphens(spark):
    """NULL and '' look alike, and a hyphen inside a value looks like one between values."""
    rows = [("a-b", "c", "Zoë", ""), ("a", "b-c", "Zoë", None), (None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = df.select(composite_key(df.schema, KEYS), row_fingerprint(df.schema, COLS, unambiguous=False)).collect()
    assert [tuple(r) for r in out] == [("a-b-c", _md5("a-b-c-Zoë-"))] * 2 + [("-", _md5("---"))]


def test_documented_fingerprint_examples(spark):
    df = spark.createDataFrame([("k1", "k2", "Vorla", None)], SCHEMA)
    plain = df.select(row_fingerprint(df.schema, COLS, unambiguous=False)).first()[0]
    unamb = df.select(row_fingerprint(df.schema, COLS, unambiguous=True)).first()[0]
    assert plain == "15e9687f53d17dff308c8e2ddf332a59"
    assert unamb == "bc95af24318a5305d0fc0a19c5ea15fe" == _md5("2:k12:k25:Vorla~")


def test_unambiguous_key_separates_null_empty_and_hyphens(spark):
    rows = [("ab", None, "x", "y"), ("", "x", "x", "y"), ("a-b", "c", "x", "y"), ("a", "b-c", "x", "y"), (None, "", "x", "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = [r[0] for r in df.select(composite_key(df.schema, KEYS)).collect()]
    unamb = [r[0] for r in df.select(composite_key(df.schema, KEYS, unambiguous=True)).collect()]
    assert unamb[:2] == ["2:ab~", "0:1:x"]
    assert len(set(unamb)) == 5
    assert plain[2] == plain[3] == "a-b-c"
    assert plain[4] == "-"


def test_number_text_is_shortest_plain_decimal(spark):
    values = [0.0, 1.0, 0.8, 0.091, 1e7, 12345678.912, 1e-4, 2e-7, 1.2345678901234567e-5, 123.456, -3.5e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == [
        "0.0", "1.0", "0.8", "0.091", "10000000.0", "12345678.912", "0.0001", "0.0000002",
        "0.000012345678901234568", "123.456", "-0.0000000035",
    ]
    assert [float(g) for g in got] == values


def test_integers_and_unicode_lengths(spark):
    df = spark.createDataFrame([("Töss", 7)], "a string, b int")
    got = df.select(row_fingerprint(df.schema, ("a", "b"))).first()[0]
    assert got == _md5("4:Töss1:7")
    assert df.select(F.length("a")).first()[0] == 4
