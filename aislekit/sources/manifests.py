"""File inventories of Parquet exports and the restore list between two of them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DRAFT_RE = r"(^|[/=_.-])draft([/_.-]|$)"


def file_inventory(spark: SparkSession, folder: str, value: str = "price_cents") -> DataFrame:
    """One row per exported file under ``folder``: relative name, bytes, SHA-256, rows and ``value`` total.

    Hashes come from the ``binaryFile`` source (one file per row, read in
    tasks); row counts and totals from the Parquet reader's ``_metadata``.
    A folder of Spark part files counts as one file; its hash covers the
    sorted hashes of its parts.
    """
    base = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
             .load(base).select(F.col("path"), F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256")))
    data = spark.read.option("recursiveFileLookup", "true").parquet(base).select(
        F.col("_metadata.file_path").alias("path"), F.col(value))
    stats = data.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(value), F.lit(0)).alias("total"))
    # both listings name files by URI, in slightly different spellings; key them by the path below ``folder``
    below = re.escape(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", base).rstrip("/"))

    def rel(c):
        return F.regexp_extract(c, r"^.*?" + below + r"/(.*)$", 1)

    files = files.withColumn("path", rel(F.col("path")))
    stats = stats.withColumn("path", rel(F.col("path")))
    per_file = files.join(stats, "path", "left")
    # a Spark export writes a logical file as a folder of part files: key by that folder
    name = F.regexp_replace("path", r"/?part-[^/]*$", "")
    return per_file.groupBy(name.alias("name")).agg(
        F.sum("bytes").alias("bytes"), F.sha2(F.array_join(F.array_sort(F.collect_list("sha256")), ","), 256).alias("sha256"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"))


def file_manifest_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two inventories by name, hash, rows and total; list what to restore, drafts left out.

    status: 'missing' (gone from ``after``), 'changed' (hash, rows or total
    differ), 'same', or 'new' (only in ``after``).  ``restore`` is true for
    missing and changed files that are not drafts.
    """
    b = before.select("name", *[F.col(c).alias(f"b_{c}") for c in ("sha256", "rows", "total")])
    a = after.select("name", *[F.col(c).alias(f"a_{c}") for c in ("sha256", "rows", "total")])
    j = b.join(a, "name", "full_outer")
    changed = ((F.col("b_sha256") != F.col("a_sha256")) | (F.col("b_rows") != F.col("a_rows"))
               | (F.col("b_total") != F.col("a_total")))
    status = (F.when(F.col("a_sha256").isNull(), "missing").when(F.col("b_sha256").isNull(), "new")
              .when(changed, "changed").otherwise("same"))
    draft = F.col("name").rlike(DRAFT_RE)
    return j.select("name", status.alias("status"), draft.alias("draft"),
                    (status.isin("missing", "changed") & ~draft).alias("restore"),
                    F.col("b_rows").alias("rows_before"), F.col("a_rows").alias("rows_after"),
                    F.col("b_total").alias("total_before"), F.col("a_total").alias("total_after"))
