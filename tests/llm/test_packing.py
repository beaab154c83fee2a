"""Packing keeps every token exactly once and wastes little room."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pairaudit.llm import packing, queries


def test_windows_are_near_equal():
    rng = random.Random(5)
    for n in (0, 1, 2, 30, 2000):
        sizes = [rng.choice((rng.randint(1, 4096), rng.randint(1, 300))) for _ in range(n)]
        windows = packing.balanced_windows(sizes)
        assert sorted(i for w in windows for i in w) == list(range(n))
        loads = [sum(sizes[i] for i in w) for w in windows]
        assert all(0 < load <= 4096 for load in loads)
        if n == 2000:
            assert sum(sizes) > 0.97 * 4096 * len(loads)
            assert max(loads) - min(loads) < 1024


def test_digests(spark, small_dir):
    got = queries.pack_tokens(spark, small_dir).orderBy("doc_id", "start").collect()
    docs = queries.read(spark, small_dir, "documents")
    packed = packing.pack_documents(docs, queries.tokenizer_file(), queries.END_ID).orderBy("doc_id", "start").collect()
    assert [r["ids_crc32"] for r in got] == [zlib.crc32(r["ids"]) for r in packed]
