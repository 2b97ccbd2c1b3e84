"""Header CSV exports read under a declared schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_typed_load(spark: SparkSession, path: str, schema: T.StructType | str, bad_rows: str | None = None) -> DataFrame:
    """Read header CSV files at ``path`` with ``schema``.

    Values that do not fit their type become NULL (permissive mode).  With
    ``bad_rows`` the raw text of such rows is kept in that extra column, so
    a load can quarantine them instead of losing them silently.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if bad_rows:
        schema = T.StructType([*schema.fields, T.StructField(bad_rows, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", bad_rows)
    return reader.schema(schema).csv(path)


CSV_FORM = {"header": True, "escape": '"', "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
ABSENT = "\ufdd0"  # what the reader puts in empty fields; Unicode keeps this code point out of texts


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Writes CSV files with a header line that :func:`read_csv_export` reads back unchanged.

    An empty field is NULL, a pair of quotes is empty text.  Quoted values may hold line breaks, so a file is read by
    one task; ``rows_per_file`` keeps files small.
    """
    df.write.options(**CSV_FORM, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads such files under a declared schema; a value that doesn't fit its type is an error."""
    return spark.read.options(**CSV_FORM, nullValue=ABSENT, emptyValue="", multiLine=True, mode="FAILFAST", maxCharsPerColumn=-1).schema(schema).csv(path)
