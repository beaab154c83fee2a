"""Streaming sources of predicted pairs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The file source watches folders; a single local file is turned into a
    glob that matches exactly that file.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_pairs_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Predicted pairs at ``path`` as a stream.

    Without ``schema`` the schema is taken from the files already there; pass
    it when the folder may start empty.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))
