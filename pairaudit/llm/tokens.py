"""Token counts of documents, for sizing training data and finding long texts.

Only lengths leave the Arrow functions. The tokenizer drops white space, so a
text may be cut at any ASCII white space without changing its tokens. A batch
is therefore split into words, each distinct word is encoded once, and a
document's count is the sum over its words. That also cuts very long texts at
safe places. Batches are cut by bytes, not by rows, so one slice of work needs
the same memory whatever the lengths of the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.words import byte_slices, split_words, text_column

KEPT_WORDS = 500_000


class Encoded(NamedTuple):
    """Token ids of a list of words: word i has ids[start[i] : start[i] + length[i]]."""

    start: np.ndarray
    length: np.ndarray
    ids: np.ndarray


class WordTokenizer:
    """Encodes words with a tokenizer that drops white space, remembering them.

    At most ``KEPT_WORDS`` words are remembered; later words are encoded each
    time they occur, so memory stays bounded.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.seen: dict[str, int] = {}
        self.kept = Encoded(*(np.empty(0, dtype=np.int64) for _ in range(2)), np.empty(0, dtype=np.uint32))

    def encode(self, words: list[str]) -> Encoded:
        seen = self.seen
        at = np.fromiter((seen.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        new = np.flatnonzero(at < 0)
        if not len(new):
            return Encoded(self.kept.start[at], self.kept.length[at], self.kept.ids)
        fresh = [words[i] for i in new]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(length.sum()))
        start = len(self.kept.ids) + np.cumsum(length) - length
        known = len(self.kept.start)
        at[new] = known + np.arange(len(new))
        every = Encoded(*(np.concatenate(x) for x in zip(self.kept, (start, length, flat))))
        if known + len(new) <= KEPT_WORDS:
            seen.update(zip(fresh, range(known, known + len(new))))
            self.kept = every
        return Encoded(every.start[at], every.length[at], every.ids)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker and definition."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, which travels to the executors with the function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id", text_column_name: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    ``tokenizer_file`` is a JSON definition whose tokenizer drops white space.
    No begin, end or padding tokens are added, and nothing is truncated;
    strings of special tokens inside a text become those tokens. One row per
    input row, repeated rows and NULL ids included; a NULL text counts as
    empty (0 bytes, 0 tokens). An empty table gives an empty result.
    """
    definition = read_definition(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for part in byte_slices(batch, "_text"):
                text = text_column(part, "_text")
                words = split_words(text)
                length = tokenizer.encode(words.dictionary.to_pylist()).length
                total = np.concatenate([[0], np.cumsum(length[words.code])])
                tokens = np.diff(total[words.starts(len(text))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(text).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                    names=["_id", "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("_id", id_column)
