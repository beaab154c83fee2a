"""Name tokens, name agreement, mismatch codes and their diagnosis."""

from __future__ import annotations

import pytest

from pairaudit.functions.codes import code_status, deviation, mismatch_columns, mismatch_type, zero_count
from pairaudit.functions.tokens import name_tokens, names_agree
from pairaudit.spec import COMPARED_COLUMNS, CORRECTED, PARITY


@pytest.mark.parametrize(
    "name, letters, ascii_",
    [
        ("Vorla-Kestin", ["vorla", "kestin"], ["", "orla", "estin"]),
        ("D'Amarel", ["d", "amarel"], ["", "marel"]),
        (" Töss ", ["töss"], ["", "ss", ""]),
        ("kestin", ["kestin"], ["kestin"]),
        ("", [], [""]),
        ("O'Brien-Smith Jr.", ["o", "brien", "smith", "jr"], ["", "rien", "mith", "r", ""]),
    ],
)
def test_tokenisers(spark, name, letters, ascii_):
    df = spark.createDataFrame([(name,)], "n string")
    got = df.select(name_tokens("n", "letters"), name_tokens("n", "ascii")).first()
    assert list(got[0]) == letters
    assert list(got[1]) == ascii_


@pytest.mark.parametrize(
    "a, b, corrected, parity",
    [
        ("kirby-jones", "jones", True, True),
        ("smith", "jones", False, False),
        ("Smith", "Jones", False, True),
        ("Jones", "jones", True, False),
        ("", "", True, True),
        (None, None, True, False),
        (None, "jones", False, False),
        ("Vorla-Kestin", "kestin", True, False),
        ("Vorla", "Kestin", False, True),
    ],
)
def test_name_agreement_both_presets(spark, a, b, corrected, parity):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(
        names_agree("a", "b", CORRECTED.tokenizer, CORRECTED.null_names_agree),
        names_agree("a", "b", PARITY.tokenizer, PARITY.null_names_agree),
        names_agree("b", "a", CORRECTED.tokenizer, CORRECTED.null_names_agree),
    ).first()
    assert (got[0], got[1]) == (corrected, parity)
    assert got[2] == got[0]


def test_decode_three_columns(spark):
    df = spark.createDataFrame([("011",), ("000",), ("1110",), (None,)], "c string")
    out = df.select(mismatch_columns("c", ["city", "state", "suffix"]), deviation("c", 3, "truncate"), zero_count("c")).collect()
    assert [tuple(r) for r in out] == [("city", 33, 1), ("city,state,suffix", 100, 3), ("bit_4", 33, 1), (None, None, None)]


@pytest.mark.parametrize(
    "code, flag, status, category",
    [
        ("11111111", None, "Match", "NA"),
        ("11111111", True, "Match", "Unknown Error"),
        ("11110111", None, "Mismatch", "Only WE_PID mismatch"),
        ("11110110", None, "Mismatch", "WE_PID and other column mismatch"),
        ("11111110", None, "Mismatch", "Other columns mismatch"),
        ("1101", None, "Mismatch", "Other columns mismatch"),
        ("00000000", False, "Mismatch", "Extra Record in ER Output"),
        ("00000000", True, "Mismatch", "Record Missing from ER Output"),
        (None, None, None, None),
    ],
)
def test_categories_with_the_entity_in_fifth_place(spark, code, flag, status, category):
    df = spark.createDataFrame([(code, flag)], "c string, f boolean")
    assert tuple(df.select(code_status("c"), mismatch_type("c", "f", 4)).first()) == (status, category)


def test_corrected_and_parity_deviation(spark):
    codes = ["1" * 29, "0" * 29, "1" * 18 + "0" + "1" * 10, "0" * 21, "0" * 14 + "1" * 15]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    out = df.select(
        deviation("c", CORRECTED.label_count, CORRECTED.deviation),
        deviation("c", PARITY.label_count, PARITY.deviation),
        mismatch_columns("c", CORRECTED.code_labels),
    ).collect()
    assert [r[0] for r in out] == [0, 100, 3, 72, 48]
    assert [r[1] for r in out] == [0, 120, 4, 87, 58]
    assert out[2][2] == "target_entity_id"
    assert out[1][2] == ",".join(COMPARED_COLUMNS)


def test_parity_labels_shift_score_positions(spark):
    code = "1" * 21 + "0" + "1" * 5 + "0" + "1"
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(mismatch_columns("c", PARITY.code_labels)).first()[0] == "match_status_er,postal_code_score"
    assert PARITY.entity_position == CORRECTED.entity_position == 18
