"""Predictions of the next word's group in running text."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from pairaudit.llm import context_mixing, running_words
from pairaudit.llm.expected_words import packed, running_text


def _block(texts: list[str], held: list[bool]) -> dict:
    words = sorted({w for text in texts for w in text.split()})
    codes = np.array([words.index(w) for text in texts for w in text.split()], np.int32)
    return {
        "lengths": np.array([len(text.split()) for text in texts], np.int32).tobytes(),
        "codes": pa.compress(codes.tobytes(), "zstd", asbytes=True),
        "hashes": [crc32(w.encode()) - (1 << 31) for w in words],
        "held": held,
    }


@pytest.fixture(scope="module")
def mixer(spark):
    """Learned from texts whose words are equally frequent: only their order tells what comes next."""
    trained = [_block(["red green blue grey " * 30, "blue red " * 40], [False, True]) for _ in range(3)]
    types = "lengths binary, codes binary, hashes array<int>, held array<boolean>"
    rows = [tuple(bytearray(v) if isinstance(v, bytes) else v for v in block.values()) for block in trained]
    return running_words.train_on_text(spark.createDataFrame(rows, types))


def _chances(mixer, text: str, place: int) -> np.ndarray:
    block = _block([text], [True])
    stored = pa.table({name: pa.array([value]) for name, value in block.items()})
    read = running_text({name: stored.column(name)[0] for name in stored.column_names})
    every = np.arange(running_words.GROUPS)
    return mixer.chances(read, np.full(len(every), place), every)


def _group(word: str) -> int:
    return int(running_words.group(np.array([crc32(word.encode()) ^ (1 << 31)], np.uint32))[0])


def test_groups_are_a_distribution(mixer):
    for text in ("red green blue", "blue red", "never seen before"):
        for place in range(2):
            assert _chances(mixer, text, place).sum() == pytest.approx(1, abs=1e-4)


def test_words_before_decide(mixer):
    """The held-out text, in which red follows blue, teaches nothing."""
    after_red, after_blue = _chances(mixer, "grey red grey", 2), _chances(mixer, "green blue grey", 2)
    assert after_red[_group("green")] > 0.5 > 0.1 > after_red[_group("grey")]
    assert after_blue[_group("grey")] > 0.5 > 0.1 > after_blue[_group("red")]


def test_words_of_a_block_are_passed_on_in_small_batches(monkeypatch):
    """A block's dictionary doesn't become one large row, and keeps places and counts."""
    monkeypatch.setattr(context_mixing, "REQUESTS", 2)
    words, train = ["", "the", "é", "then", "a"], np.arange(5 * context_mixing.LANGUAGES).reshape(-1, 5)
    text = "".join(f"{w} " for w in words).encode()
    stored = {"block": 7, "words": pa.compress(text, "zstd", asbytes=True), "letters": len(text), "train": packed(train)}
    batches = list(context_mixing._requests(iter([pa.RecordBatch.from_pylist([stored])])))
    assert [b.num_rows for b in batches] == [2, 2, 1]
    found = pa.Table.from_batches(batches)
    assert found.column("word").to_pylist() == words and found.column("place").to_pylist() == list(range(5))
    assert [found.column(n).to_pylist() for n in context_mixing.COUNTS] == train.tolist()
