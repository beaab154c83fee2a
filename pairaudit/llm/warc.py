"""WARC archives of web pages, compressed record by record with a shared dictionary.

Web pages repeat the same markup, but each record must be readable on its own.
A Zstandard dictionary built from a bounded sample of the pages gives small
records the benefit of a large window. Every archive starts with it, in a frame
that decoders skip, and then holds one frame per record (the layout known as
``.warc.zst``), so each archive can be read without any other file.

Of pages with equal content only the first is stored. The others become revisit
records that refer to it and keep the HTTP headers, and with them the length.

Each Spark task writes its own archives under names no other attempt uses, and
reports every record it wrote. Only the records in the finished index count, so
tasks that run twice leave unused files but never double records.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairaudit.llm.words import byte_slices
from pairaudit.session import checkpoint_root

#: Pages with fewer bytes are stored even if they repeat.
REVISIT_BYTES = 100
#: At most this many pages, with at most this much of each, are used for the dictionary.
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 16384
DICTIONARY_BYTES = 65536
#: An archive is closed when it holds this many bytes.
ARCHIVE_BYTES = 1 << 30
LEVEL = 3

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset long, length long, page_id long, record_type string"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of the samples; of few or tiny ones, their plain text; empty without any."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) > 8 else b"".join(samples)[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def record_id(page_id: int | None, digest: str) -> str:
    """The identifier of a page's record; the same page and content always have the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record with its HTTP headers; a revisit has no body."""
    payload, digest, original = page["payload"], page["digest"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    # Control characters would end a header line early.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if original is not None:
        fields |= {"WARC-Refers-To": record_id(original, digest), "WARC-Profile": REVISIT_PROFILE, "Refers-To-Page-ID": original}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _writer(folder: str, dictionary: bytes, date: str, archive_bytes: int):
    """The function that writes one partition's pages and yields an index row per record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        system, path = fs.FileSystem.from_uri(folder)
        out, name, at = None, None, 0
        try:
            for batch in batches:
                written = []
                for page in (p for part in byte_slices(batch, "payload") for p in part.to_pylist()):
                    if out is None or at >= archive_bytes:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.zst"
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                        at = out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    frame = compressor.compress(_record(page, date))
                    written.append((name, at, len(frame), page["page_id"], "response" if page["refers_to"] is None else "revisit"))
                    at += out.write(frame)
                columns = list(zip(*written)) or [[]] * 5
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["file", "offset", "length", "page_id", "record_type"]
                )
        finally:
            if out is not None:
                out.close()

    return write


def _local_uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Writes one record per page to archives in ``folder`` and returns their index.

    ``folder`` must be new and shared by the cluster. NULL content is stored as
    an empty page, a missing address as ``about:blank``. Of equal pages of at
    least ``REVISIT_BYTES`` the one with the smallest id is the response that the
    others refer to. Rows that repeat the id of a response are responses too, and
    pages without an id refer to one that has one. An empty table gives an empty
    index.

    The dictionary is built from at most ``SAMPLE_PAGES`` pages, chosen by a hash
    of id and content. The index (``file``, ``offset``, ``length``, ``page_id``,
    ``record_type``) is stored beside the archives.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    stored = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    copies = stored.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    # Written as a table, the list of repeated content has a known size: Spark sends a
    # short one to all tasks, and the pages themselves needn't be shuffled to meet it.
    base = folder.rstrip("/")
    copies.where("n > 1 AND first IS NOT NULL").select("digest", "first").write.parquet(f"{base}/repeated")
    repeated = spark.read.parquet(f"{base}/repeated")
    # The places alone are sorted; hashing the id too keeps one page from filling the sample.
    placed = stored.select(F.xxhash64("page_id", "digest").alias("place"), F.substring("payload", 1, SAMPLE_BYTES).alias("sample"))
    places = placed.select("place").distinct().orderBy("place").limit(SAMPLE_PAGES)
    last = places.agg(F.max("place")).first()[0]
    chosen = placed.where(F.col("place") <= F.lit(last)).dropDuplicates(["place"]).select("sample")
    dictionary = train_dictionary(sorted({bytes(r["sample"]) for r in chosen.collect()}))
    records = stored.join(repeated, "digest", "left").select(
        "page_id", "url", "digest", "payload", F.expr("CASE WHEN NOT (page_id <=> first) THEN first END AS refers_to")
    )
    root = _local_uri(base)
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = fs.FileSystem.from_uri(f"{root}/archives")
    system.create_dir(path, recursive=True)
    index = records.mapInArrow(_writer(f"{root}/archives", dictionary, when, archive_bytes), INDEX_SCHEMA)
    index.write.parquet(f"{base}/index")
    return spark.read.parquet(f"{base}/index")


def _fields(reader: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty line, without the first."""
    lines = iter(reader.readline, b"\r\n")
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines if b": " in line)


def read_archive(file) -> Iterator[dict]:
    """The records of one open ``.warc.zst`` file, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary")
    dictionary = file.read(size)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True)
    reader = io.BufferedReader(frames, 1 << 20)
    while reader.peek(1):
        warc = _fields(reader)
        block = io.BytesIO(reader.read(int(warc["Content-Length"])))
        reader.read(4)
        http = _fields(block)
        body = block.read()
        revisit = warc["WARC-Type"] == "revisit"
        yield {
            "page_id": int(warc["Page-ID"]) if "Page-ID" in warc else None,
            "url": warc["WARC-Target-URI"],
            "record_type": warc["WARC-Type"],
            "refers_to": int(warc["Refers-To-Page-ID"]) if revisit else None,
            # A stored page is measured; a revisit has only its headers to go by.
            "payload_bytes": int(http["Content-Length"]) if revisit else len(body),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest(),
            "payload": None if revisit else body,
        }


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of all archives that ``write_archives`` finished in ``folder``.

    Digests and lengths of stored pages are computed from their content again.
    ``payload`` is NULL for revisits. Archives are read side by side, record by
    record.
    """
    root = _local_uri(folder.rstrip("/"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        system, path = fs.FileSystem.from_uri(f"{root}/archives")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for record in read_archive(file):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder.rstrip('/')}/index").select("file").distinct()
    # As many tasks as archives: given a number, Spark doesn't merge the small list into one task.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORD_SCHEMA)
