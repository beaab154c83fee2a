"""Reading the audit's input tables.

A source is either a catalog table name or a path; paths are read with the
given format (Parquet by default). Nothing is selected or filtered here: the
operators select the configured columns by name, so Spark prunes the scan to
them and pushes their filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PREDICTIONS = "er_pairs"
TRUTH = "reviewed_pairs"
EXCEPTIONS = "exception_pairs"
RULES = "match_rules"


def read_source(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table by name, or files at a path."""
    if os.sep not in source and "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.format(fmt).load(source)


class PairTables:
    """The four audit tables of one data folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    @property
    def predictions(self) -> DataFrame:
        return self.read(PREDICTIONS)

    @property
    def truth(self) -> DataFrame:
        return self.read(TRUTH)

    @property
    def exceptions(self) -> DataFrame:
        return self.read(EXCEPTIONS)

    @property
    def rules(self) -> DataFrame:
        return self.read(RULES)
