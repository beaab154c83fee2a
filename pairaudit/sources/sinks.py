"""Writing audit results so other tools can read them back unchanged.

Results are written with ``overwrite``, replacing whatever the folder held.
CSV is written with a header line, NULL as an empty field, ``''`` as a quoted
empty field (Spark's default), quotes doubled inside quoted text and line breaks allowed inside
quoted fields; it is read back with the result's own schema, so types are
restored exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from pairaudit.functions.sql import ident, string

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` to ``path`` in ``fmt``, replacing earlier output."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


# Spark's CSV reader reads a quoted empty field as its empty-value option and
# then turns text equal to the null value ('') into NULL. Reading quoted empty
# fields as this marker, and the marker back as '', keeps '' and NULL apart.
EMPTY_MARK = "\u0000empty\u0000"


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Reads a written result back with its schema."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt != "csv":
        return reader.load(path)
    df = reader.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).load(path)
    cols = []
    for f in schema.fields:
        c = ident(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(f"CASE WHEN {c} = {string(EMPTY_MARK)} THEN '' ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return df.selectExpr(*cols)
