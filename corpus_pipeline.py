"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet to the
shared checkpoint folder and reads it back, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairaudit.llm.decontamination import without_contaminated
from pairaudit.llm.exact_dedup import without_copies
from pairaudit.llm.ngram_join import one_of_each_group
from pairaudit.llm.packing import pack_documents
from pairaudit.llm.quality import accepted_documents
from pairaudit.llm.queries import END_ID, read, tokenizer_file
from pairaudit.session import shared_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity lies in the range of trusted texts."""
    return accepted_documents(docs, read(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of similar texts."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining texts as pieces of training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = shared_folder(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
