"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

The model predicts each character from the two before it. It is an interpolated
modified Kneser-Ney trigram model, built with joins of count tables that are
sharded by n-gram. Documents are reduced to counts of their distinct trigrams
inside the task that reads them; these are joined with the model's tables and
summed per document, so neither texts nor trigrams are shuffled. The model's
tables are bounded by the alphabet of 128 characters, which allows their
broadcast. A document is rejected when its perplexity lies outside the range
that trusted documents of its language span, or when its words fit labelled
toxic text clearly better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.toxicity import toxic_terms, with_toxic_bits
from pairaudit.llm.words import byte_slices, text_column
from pairaudit.session import checkpoint_root

#: About how many trusted and toxic documents of each language the models are fitted to.
TRUSTED = 5_000
TOXIC = 1_000
#: Bits by which a document must fit toxic text better to be rejected.
CLEARLY = 2.0
ALPHABET = 128
#: ASCII as it is; bytes of other characters share the codes of control characters.
CODES = np.where(np.arange(256) < 128, np.arange(256), np.arange(256) % 32).astype(np.int64)
#: Quantiles of the trusted documents' bits per character, and how far beyond them, in
#: multiples of the distance to the median, a document may lie.
QUANTILES = (0.01, 0.5, 0.99)
MARGIN = 1.5
#: Least distance in bits, for languages with very few trusted documents.
LEAST = 0.1
#: Characters of typical text added to each document, so that short ones are judged mildly.
PRIOR = 100
SLICE = 4 << 20


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct trigrams of each text with their counts; a text without any gives one row with count 0."""
    for batch in batches:
        for part in byte_slices(batch, "_text", SLICE):
            text = text_column(part, "_text")
            offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            data = text.buffers()[2]
            code = CODES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.empty(0, np.int64)
            row = np.repeat(np.arange(len(text)), np.diff(offsets))
            key = (row[:-2] << 21) | (code[:-2] << 14) | (code[1:-1] << 7) | code[2:]
            key = np.sort(key[row[:-2] == row[2:]])
            start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
            count = np.diff(np.append(start, len(key)))
            key = key[start]
            without = np.setdiff1d(np.arange(len(text)), key >> 21)
            rows = np.concatenate([key >> 21, without])
            grams = np.concatenate([key & ((1 << 21) - 1), np.zeros(len(without), np.int64)])
            counts = np.concatenate([count, np.zeros(len(without), np.int64)])
            arrays = [part.column(0).take(pa.array(rows)), pa.array(grams.astype(np.int32)), pa.array(counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, names=["_id", "gram", "n"])


def trigrams(docs: DataFrame, id_column: str, text_column_name: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(_count_trigrams, f"_id {id_type}, gram int, n int")


def _estimates(counts: DataFrame, context: Column, lower: DataFrame, suffix: Column, name: str) -> DataFrame:
    """Interpolated probabilities of the seen n-grams of one order.

    ``counts`` has ``(gram, n)``; ``lower`` gives the probability ``p`` of each
    n-gram's ``suffix``. Adds ``{name}_p`` and the context's weight of the
    lower order, ``{name}_rest``. The three discounts follow from the numbers
    of n-grams seen once to four times.
    """
    seen = counts.agg(*(F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
    once, *more = (max(seen[f"n{i}"], 1) for i in (1, 2, 3, 4))
    y = once / (once + 2 * more[0])
    discounts = [min(max(i - (i + 1) * y * b / a, 0.1), 0.9 * i) for i, a, b in zip((1, 2, 3), (once, *more), more)]
    taken = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
    joined = counts.withColumns({"context": context, "suffix": suffix}).join(contexts, "context")
    joined = joined.join(lower.select(F.col("gram").alias("suffix"), "p"), "suffix")
    rest = F.col("taken") / F.col("total")
    return joined.select(
        "gram", "context", ((F.col("n") - taken) / F.col("total") + rest * F.col("p")).alias(f"{name}_p"), rest.alias(f"{name}_rest")
    )


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The model of trigram counts ``(gram, n)`` as three tables of log2 values.

    ``(gram, log3)`` for seen trigrams, ``(pair, rest)`` with the lower order's
    weight after seen pairs, and ``(last, log2)`` for all pairs of characters.
    Lower orders count in how many contexts an n-gram occurs.
    """
    spark, size = counts.sparkSession, ALPHABET
    twos = counts.groupBy((F.col("gram") % size**2).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    ones = twos.groupBy((F.col("gram") % size).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    total = ones.agg(F.sum("n")).first()[0] or 0
    letters = spark.range(size).select(F.col("id").cast("int").alias("gram")).join(ones, "gram", "left")
    letters = letters.select("gram", ((F.coalesce("n", F.lit(0)) + 0.5) / (total + size / 2)).alias("p"))
    pairs = _estimates(twos, F.floor(F.col("gram") / size).cast("int"), letters, F.col("gram") % size, "two")
    first = pairs.groupBy("context").agg(F.first("two_rest").alias("weight"))
    every = (
        spark.range(size**2)
        .select(F.col("id").cast("int").alias("gram"), (F.col("id") % size).cast("int").alias("letter"))
        .join(letters.withColumnRenamed("gram", "letter"), "letter")
        .withColumn("context", F.floor(F.col("gram") / size).cast("int"))
        .join(first, "context", "left")
        .join(pairs.select("gram", "two_p"), "gram", "left")
        .select("gram", F.coalesce("two_p", F.coalesce("weight", F.lit(1.0)) * F.col("p")).alias("p"))
        .checkpoint()
    )
    threes = _estimates(counts, F.floor(F.col("gram") / size).cast("int"), every, F.col("gram") % size**2, "three").checkpoint()
    return (
        threes.select("gram", F.log2("three_p").alias("log3")),
        threes.groupBy(F.col("context").alias("pair")).agg(F.log2(F.first("three_rest")).alias("rest")),
        every.select(F.col("gram").alias("last"), F.log2("p").alias("log2")),
    )


def document_bits(grams: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Per id: scored characters ``n`` and their ``bits`` under the model."""
    threes, rests, twos = map(F.broadcast, model)
    joined = (
        grams.withColumns({"pair": F.shiftright("gram", 7), "last": F.col("gram").bitwiseAND(ALPHABET**2 - 1)})
        .join(threes, "gram", "left")
        .join(rests, "pair", "left")
        .join(twos, "last")
    )
    log = F.coalesce("log3", F.coalesce("rest", F.lit(0.0)) + F.col("log2"))
    return joined.groupBy("_id").agg(F.sum("n").alias("n"), F.sum(-log * F.col("n")).alias("bits"))


def fitting_sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents of each language, picked by a hash of their id; all where there are fewer."""
    language = F.coalesce("_lang", F.lit("")).alias("_lang")
    known = labelled.select("_id", language)
    sizes = known.groupBy("_lang").agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / (1 << 30)
    return known.join(sizes, "_lang").where(place * F.col("size") < most).select("_id").distinct()


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    language_column: str = "lang",
    trusted: int = TRUSTED,
) -> DataFrame:
    """Perplexity of every document and whether it is accepted.

    ``labels`` has ``(id, quality, toxic)``; without the last, none are toxic.
    Documents of quality 1 that aren't toxic are trusted. The model is fitted
    to about ``trusted`` of them per language, the ranges to all. Returns
    ``(id, language, n_chars, perplexity, low, high, toxic_bits, accepted)``,
    one row per input row, with perplexities per character and the bits by which
    toxic text fits better. A language without trusted documents
    takes the range of all. Texts under three bytes, NULL included, have no
    perplexity and are rejected. Without any trusted document, all others are
    accepted. Rows that repeat an id count as one document.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"), F.col(language_column).alias("_lang")
    )
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    known = labels.select(F.col(id_column).alias("_id"), "quality", toxic.alias("toxic"))
    known = known.groupBy("_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max("toxic").alias("toxic"))
    labelled = rows.select("_id", "_lang").join(known, "_id").checkpoint()
    good = known.where("good and not toxic").select("_id")
    picked = fitting_sample(labelled.where("good and not toxic"), trusted).withColumn("toxic", F.lit(False))
    picked = picked.union(fitting_sample(labelled.where("toxic"), TOXIC).withColumn("toxic", F.lit(True))).checkpoint()
    fitted = rows.join(F.broadcast(picked), "_id")
    words = toxic_terms(fitted)
    sample = trigrams(fitted.where("not toxic"), "_id", "_text")
    model = kneser_ney(sample.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    scores = document_bits(trigrams(rows, "_id", "_text"), model)
    scored = with_toxic_bits(rows, words).join(scores, "_id", "left").checkpoint()

    rate = F.try_divide("bits", "n")
    reference = scored.join(good, "_id", "left_semi").where("n > 0")
    quantiles = F.percentile_approx(rate, F.array(*map(F.lit, QUANTILES)), 1000)
    overall = reference.agg(quantiles).first()[0] or [None] * len(QUANTILES)
    by_language = reference.groupBy("_lang").agg(quantiles.alias("q")).where("_lang is not null")
    judged = scored.join(F.broadcast(by_language), "_lang", "left").withColumn(
        "q", F.coalesce("q", F.array(*(F.lit(x).cast("double") for x in overall)))
    )
    low, middle, high = (F.col("q")[i] for i in range(3))
    own = (F.col("bits") + PRIOR * F.coalesce(middle, rate)) / (F.col("n") + PRIOR)
    lowest = middle - F.greatest((middle - low) * MARGIN, F.lit(LEAST))
    highest = middle + F.greatest((high - middle) * MARGIN, F.lit(LEAST))
    return judged.select(
        F.col("_id").alias(id_column),
        F.col("_lang").alias(language_column),
        F.coalesce("n", F.lit(0)).alias("n_chars"),
        F.when(F.col("n") > 0, F.pow(F.lit(2.0), own)).alias("perplexity"),
        F.pow(F.lit(2.0), lowest).alias("low"),
        F.pow(F.lit(2.0), highest).alias("high"),
        "toxic_bits",
        ((F.col("n") > 0) & F.coalesce(own.between(lowest, highest), F.lit(True)) & (F.col("toxic_bits") <= CLEARLY)).alias("accepted"),
    )


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    judged = judge_quality(docs, labels)
    rejected = judged.where(~F.col("accepted")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(rejected, docs["doc_id"] == rejected["_dropped"], "left_anti")
