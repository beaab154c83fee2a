"""Archives written and read back, against the pages they were made from."""

from __future__ import annotations

import hashlib
import io
import os

import pytest
import zstandard

from pairaudit.llm import queries
from pairaudit.llm.warc import read_archive, read_archives, train_dictionary, write_archives

LONG = "<p>" + "long page é " * 30000 + "</p>"
SAME = "<html><body>" + "the same page again " * 6 + "</body></html>"
PAGES = [
    (1, "http://a.example/", SAME), (2, "http://b.example/x", SAME), (2, "http://b.example/x", SAME), (0, None, SAME),
    (3, "http://c.example/\r\nWARC-Type: forged", "short"), (4, "http://c.example/", "short"), (5, "http://d.example/", None),
    (6, "http://e.example/", ""), (7, "http://f.example/", LONG), (None, "http://g.example/", SAME), (None, None, LONG[::-1]),
    (8, "http://h.example/", "x" * 99), (9, "http://h.example/", "x" * 99), (10, None, "y" * 100), (11, None, "y" * 100),
]


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if page_id is not None and len(data) >= 100:
            first[data] = min(page_id, first.get(data, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        original = first.get(data)
        refers = None if original == page_id else original
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers))
    return sorted(out, key=repr)


def described(df) -> list[tuple]:
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_round_trip_of_awkward_pages(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    index = write_archives(pages.repartition(3), str(tmp_path / "w"), archive_bytes=2000)
    records = read_archives(spark, str(tmp_path / "w"), batch_bytes=1000)
    assert index.count() == len(PAGES)
    assert described(records) == expected(PAGES)
    stored = {r.page_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert stored[7] == LONG and stored[5] == "" and stored[0] == SAME


def test_records_can_be_read_alone(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = write_archives(pages.coalesce(1), str(tmp_path / "w"))
    row = index.where("page_id = 7").first()
    with open(tmp_path / "w/archives" / row.file, "rb") as file:
        head = file.read(8)
        dictionary = file.read(int.from_bytes(head[4:], "little"))
        file.seek(row.offset)
        frame = file.read(row.length)
    record = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(LONG.encode() + b"\r\n\r\n")
    assert len(frame) < len(record) / 10
    [alone] = read_archive(io.BytesIO(head + dictionary + frame))
    assert alone["page_id"] == 7


def test_unfinished_archives_do_not_count(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    # What a task leaves that was stopped while writing, made up for the test.
    (tmp_path / "w/archives" / "stopped.warc.zst").write_bytes(b"half a frame")
    assert read_archives(spark, str(tmp_path / "w")).count() == len(PAGES)


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(none, str(tmp_path / "w")).count() == 0
    assert read_archives(spark, str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_pages_of_the_small_tables(spark, data_root, data):
    folder = os.path.join(data_root, data)
    rows = [tuple(r) for r in queries.read(spark, folder, "pages").select("page_id", "url", "html").collect()]
    assert described(queries.archive_pages(spark, folder)) == expected(rows)


def test_dictionary_of_few_samples():
    assert train_dictionary([]) == b"" and train_dictionary([b"abc", b""]) == b"abc"
