"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet``
and returns one row per document or page (per piece, for packing) with compact
columns: counts, ids and digests of the operators' results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairaudit.llm.context_mixing import score_documents
from pairaudit.llm.decontamination import benchmark_hits
from pairaudit.llm.exact_dedup import duplicate_groups
from pairaudit.llm.ngram_join import near_duplicate_groups
from pairaudit.llm.packing import pack_documents
from pairaudit.llm.personal_data import EXACT, personal_data_spans
from pairaudit.llm.quality import judge_quality
from pairaudit.llm.secrets import STRONG, secret_spans
from pairaudit.llm.spans import described
from pairaudit.llm.tokens import token_counts
from pairaudit.llm.url_reputation import judge_pages, with_host_and_path
from pairaudit.llm.warc import read_archives, write_archives
from pairaudit.session import shared_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PAGE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and which exceed 2,048 tokens."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file())


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of texts linked by similar word 5-grams."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 4,096 tokens, one row per piece."""
    packed = pack_documents(read(spark, folder, "documents"), tokenizer_file(), END_ID)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    return score_documents(read(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and the verdict."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the copy of its text that stays."""
    return duplicate_groups(read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which."""
    found = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its secrets by kind and place."""
    found = secret_spans(read(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select(
        "doc_id",
        *(_of_kind("spans", kind) for kind in STRONG),
        F.sha2(described(strong), 256).alias("base_sha256"),
        described(F.col("spans")).alias("spans"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its personal data by kind and place."""
    found = personal_data_spans(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(_of_kind("exact", kind) for kind in EXACT),
        F.sha2(described(F.col("exact")), 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(described(F.col("exact")), F.lit("")), F.nullif(described(F.col("added")), F.lit(""))).alias("spans"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether rules or its host's reputation allow it.

    A page's label is that of the document it shows, whose number ends the
    page's path; low quality or toxic text makes it a bad page.
    """
    pages, labels = read(spark, folder, "pages"), read(spark, folder, "labels")
    number = F.regexp_extract("path", r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")
    shown = with_host_and_path(pages.select("page_id", "url")).select("page_id", number.alias("doc_id"))
    bad = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    return judge_pages(pages, shown.join(labels, "doc_id").groupBy("page_id").agg(bad), PAGE_RULES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives, reads them back, and describes each record."""
    archives = shared_folder(spark, "warc")
    write_archives(read(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
