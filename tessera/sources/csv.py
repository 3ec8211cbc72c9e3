"""CSV export and import that keep free text whole.

Quoted fields may hold commas, quotes (doubled, RFC 4180), tabs and line breaks; the
reader runs in multi-line mode with a declared schema (never inferred), and white space
at either end of a value is kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes `df` as CSV files with a header row, every field quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads CSV files written by write_csv with the given schema. An empty text field
    reads back as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
