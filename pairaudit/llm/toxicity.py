"""Toxic texts, told by the words and word pairs of labelled ones.

Two Kneser-Ney models count in how many texts a term (a word or a pair of
neighbouring words) occurs: one of clean texts, and one of toxic texts that
falls back to the clean one. A toxic text is mostly ordinary words, so both are
compared as a mixture: how much better does a text fit when a small share of
its terms comes from the toxic model? Terms are counted by Spark, sharded by
term. What remains is one row per term that several toxic texts share; it is
bounded by the fitted sample and goes to every task that reads documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.words import ALPHANUMERIC, byte_slices, split_words, text_column, translate

#: Share of a toxic text's terms that come from the toxic model.
SHARE = 0.004
SLICE = 4 << 20


def _terms(text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct terms. Hashes of words are even, those of pairs odd."""
    words = split_words(translate(text, ALPHANUMERIC))
    if not len(words.row):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    word = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.code]
    together = words.row[1:] == words.row[:-1]
    pair = (word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:])[together]
    row = np.concatenate([words.row, words.row[1:][together]])
    term = np.concatenate([word & ~np.uint64(1), pair | np.uint64(1)]).view(np.int64)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    first = np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])
    return row[first], term[first]


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "_text", SLICE):
            row, term = _terms(text_column(part, "_text"))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(term)], names=["toxic", "term"])


def toxic_terms(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """The model of ``(toxic, _text)``: terms in order, evidence of each, and that of other words and pairs.

    Evidence is in bits. A term of a single toxic text counts as unseen there.
    """
    listed = texts.select("toxic", "_text").mapInArrow(_list_terms, "toxic boolean, term long")
    counts = listed.groupBy("term").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c")).checkpoint()
    kind = F.col("term").bitwiseAND(1)
    seen = [F.count_if(F.col("t") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    sums = counts.groupBy(kind.alias("kind")).agg(
        F.sum("t").alias("t"), F.sum("c").alias("c"), F.count(F.lit(1)).alias("terms"), F.count_if(F.col("t") > 2).alias("more"), *seen
    )
    evidence, others = F.lit(0.0), [0.0, 0.0]
    for s in sums.collect():
        if not s["t"] or not s["c"]:
            continue
        once, twice, thrice, four = (max(s[f"n{i}"], 1) for i in (1, 2, 3, 4))
        y = once / (once + 2 * twice)
        two, three = (min(max(i - (i + 1) * y * b / a, 0.1), 0.9 * i) for i, a, b in ((2, twice, thrice), (3, thrice, four)))
        rest = (s["n1"] + two * s["n2"] + three * s["more"]) / s["t"]
        clean = (F.col("c") + 0.5) / (s["c"] + s["terms"] / 2)
        ratio = (F.col("t") - F.when(F.col("t") == 2, two).otherwise(three)) / s["t"] / clean + rest
        evidence = F.when(kind == s["kind"], F.log2(1 - SHARE + SHARE * ratio)).otherwise(evidence)
        others[s["kind"]] = float(np.log2(1 - SHARE + SHARE * rest))
    model = counts.where("t > 1").select("term", evidence.alias("bits")).toPandas().sort_values("term")
    return model["term"].to_numpy(np.int64), model["bits"].to_numpy(np.float64), others


def with_toxic_bits(rows: DataFrame, model: tuple[np.ndarray, np.ndarray, list[float]]) -> DataFrame:
    """``rows`` with ``toxic_bits`` in place of ``_text``: how much better a partly toxic source fits each text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in rows.columns if c != "_text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, evidence, others = shared.value
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE):
                row, term = _terms(text_column(part, "_text"))
                bits = np.array(others)[term & 1]
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                    bits = np.where(terms[at] == term, evidence[at], bits)
                total = np.bincount(row, bits, minlength=part.num_rows).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(total)], names=[*kept, "toxic_bits"])

    schema = rows.select(*kept).schema.add("toxic_bits", "double")
    return rows.mapInArrow(score, schema)
