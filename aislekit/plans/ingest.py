"""Ingest and table-maintenance jobs: typed loads, quarantine, XML notices, archives, copies and reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit.functions.columns import day_of
from aislekit.operators.cdc import replace_by_keys
from aislekit.session import job_dir
from aislekit.sources.csv_exports import read_csv_export, write_csv_export
from aislekit.sources.schemas import SCAN_LINES
from aislekit.sources.tables import read_table
from aislekit.sources.xml_notices import xml_rescued_ingest


def read_scan_export(spark: SparkSession, root: str) -> DataFrame:
    """The raw scan export read under its declared schema (no inference)."""
    return spark.read.schema(SCAN_LINES).parquet(f"{root.rstrip('/')}/scan_lines.parquet")


def quarantine_reason():
    return (F.when(F.col("sku").isNull(), "null_sku").when(F.col("qty").isNull(), "null_qty")
            .when(F.col("qty") == 0, "zero_qty"))


def scan_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw scan export: drop resent copies, quarantine unusable lines with a reason, and write the
    clean table partitioned by store and scan day.  A rerun overwrites its own output."""
    raw = read_scan_export(spark, root).withColumn("reason", quarantine_reason())
    base = job_dir(spark, "scan_export_load")
    # copies are identical, so each table drops only its own
    raw.where(F.col("reason").isNotNull()).dropDuplicates(["line_id"]).write.mode("overwrite").parquet(f"{base}/quarantine")
    clean = raw.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["line_id"]).withColumn("scan_day", day_of("scanned_at"))
    # cluster rows on the partition columns so each folder gets few files; AQE still splits a hot store-day
    clean.hint("rebalance", "store_id", "scan_day").write.mode("overwrite").partitionBy(
        "store_id", "scan_day").parquet(f"{base}/scans")
    schema = T.StructType([*SCAN_LINES.fields, T.StructField("scan_day", T.DateType())])
    return spark.read.schema(schema).parquet(f"{base}/scans").select(*[f.name for f in schema.fields])


SCAN_EXPORT_LOAD_SQL = """
SELECT *, CAST(scanned_at AS DATE) AS scan_day FROM (SELECT DISTINCT ON (line_id) * FROM scan_lines)
WHERE sku IS NOT NULL AND qty IS NOT NULL AND qty <> 0
"""


def asn_xml_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse supplier ship-notice XML files into typed line rows with a rescued column; empty or malformed
    files are written to a side table."""
    files = read_table(spark, root, "asn_files").select("file_name", "body")
    lines, bad = xml_rescued_ingest(files)
    base = job_dir(spark, "asn_xml")
    bad.write.mode("overwrite").parquet(f"{base}/malformed")
    return lines


def compressed_archive(spark: SparkSession, root: str, level: int = 3) -> DataFrame:
    """Archive each export file's rows as Zstandard Parquet, read every archive back and prove the round trip.

    Rows are hash-partitioned by source file, so each file's archive is
    written by one task as one file.  The archives are listed and read once;
    the round trip is an exact multiset comparison: rows written count +1 and
    rows read back -1, grouped on every column, and any non-zero group marks
    its file.  Sizes are the text size of the rows and the archive's file size.
    """
    raw = read_table(spark, root, "scan_lines")
    base = job_dir(spark, "scan_archive")
    (raw.repartition("source_file").write.mode("overwrite").option("compression", "zstd")
     .option("parquet.compression.codec.zstd.level", str(level)).partitionBy("source_file").parquet(base))
    stored = spark.read.schema(raw.schema).parquet(base).select(
        *raw.columns, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))
    sizes = stored.groupBy("source_file", "_path").agg(F.max("_size").alias("_size")).groupBy("source_file").agg(
        F.sum("_size").alias("archive_bytes"))
    signed = raw.withColumn("_w", F.lit(1)).unionByName(stored.select(*raw.columns).withColumn("_w", F.lit(-1)))
    diff = signed.groupBy(*raw.columns).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0).groupBy(
        "source_file").agg(F.count(F.lit(1)).alias("_diff"))
    text = F.octet_length(F.to_csv(F.struct(*[F.col(c).cast("string") for c in raw.columns])))
    per = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(text + 1).alias("raw_bytes"))
    j = per.join(sizes, "source_file", "left").join(diff, "source_file", "left")
    return j.select("source_file", "rows", F.col("_diff").isNull().alias("round_trip_ok"),
                    F.col("raw_bytes").cast("bigint").alias("raw_bytes"),
                    F.col("archive_bytes").cast("bigint").alias("archive_bytes"))


def row_fingerprint(df: DataFrame):
    """Order-free fingerprint of a group's rows: the sum of 64-bit row hashes (duplicates count)."""
    return F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))


def copy_and_verify(spark: SparkSession, root: str) -> DataFrame:
    """Copy the price feed, read the copy back and verify count, price total and fingerprint per feed and overall."""
    src = read_table(spark, root, "price_feed")
    path = job_dir(spark, "price_feed_copy")
    src.write.mode("overwrite").parquet(path)
    copy = spark.read.schema(src.schema).parquet(path)

    def summary(df, tag):
        return df.rollup("feed_id").agg(
            F.grouping_id("feed_id").alias("_g"), F.count(F.lit(1)).alias(f"{tag}rows"),
            F.coalesce(F.sum("price_cents"), F.lit(0)).alias(f"{tag}price_sum"), row_fingerprint(df).alias(f"{tag}fp"))

    a, b = summary(src, ""), summary(copy, "copy_").withColumnRenamed("feed_id", "_cf").withColumnRenamed("_g", "_cg")
    j = a.join(b, a["feed_id"].eqNullSafe(b["_cf"]) & (a["_g"] == b["_cg"]), "full_outer")
    return j.select(F.coalesce("feed_id", "_cf").alias("feed_id"), "rows", "copy_rows", "price_sum", "copy_price_sum",
                    F.coalesce(F.col("fp") == F.col("copy_fp"), F.lit(False)).alias("fingerprint_match"))


COPY_AND_VERIFY_SQL = """
SELECT feed_id, count(*) AS rows, count(*) AS copy_rows, coalesce(sum(price_cents), 0) AS price_sum,
       coalesce(sum(price_cents), 0) AS copy_price_sum, true AS fingerprint_match
FROM price_feed GROUP BY ROLLUP (feed_id)
"""

RELOAD_CUTOFF = dt.datetime(2026, 1, 1)


def idempotent_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload late store-days: delete every target row of a reloaded (store, day) and insert the reload.

    The target holds rows loaded before the cutoff; a store-day is reloaded
    when any of its rows arrived later.  Keys compare null-safely, so running
    the same replace again leaves the table unchanged.
    """
    raw = read_table(spark, root, "scan_lines").withColumn("scan_day", day_of("scanned_at")).select(
        "line_id", "store_id", "scan_day", "loaded_at", "sku", "amount_cents")
    cutoff = F.lit(RELOAD_CUTOFF).cast("timestamp_ntz")
    base = job_dir(spark, "reload")
    raw.where(F.col("loaded_at") < cutoff).write.mode("overwrite").parquet(f"{base}/v1")
    keys = ["store_id", "scan_day"]
    touched = raw.where(F.col("loaded_at") >= cutoff).select(*keys).distinct()
    same_key = raw["store_id"].eqNullSafe(touched["store_id"]) & raw["scan_day"].eqNullSafe(touched["scan_day"])
    batch = raw.join(touched, same_key, "left_semi")
    batch.write.mode("overwrite").parquet(f"{base}/batch")
    stored_batch = spark.read.parquet(f"{base}/batch")
    replace_by_keys(spark.read.parquet(f"{base}/v1"), stored_batch, keys).write.mode("overwrite").parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


IDEMPOTENT_RELOAD_SQL = """
SELECT line_id, store_id, CAST(scanned_at AS DATE) AS scan_day, loaded_at, sku, amount_cents FROM scan_lines
"""

MART_CUTOFF = dt.datetime(2026, 12, 1)
MART_KEYS = ["store_id", "scan_day", "sku"]


def _mart(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*MART_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"),
        F.count_if(F.col("qty") < 0).alias("returns"), F.sum("amount_cents").alias("amount_cents"),
        F.sum("discount_cents").alias("discount_cents"))


def nightly_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Nightly job: ingest raw scans, quarantine bad lines, and rebuild the store-day-sku mart for touched days.

    The first night builds the mart from lines loaded before the cutoff; the
    next night's lines touch some store-days.  Only those days' partitions
    are rebuilt: their new content (untouched stores kept, touched store-days
    recomputed from all lines) is staged first, then swapped in with dynamic
    partition overwrite, so the job never overwrites a path it is reading.
    Running the night again produces the same mart.
    """
    raw = read_scan_export(spark, root).withColumn("reason", quarantine_reason())
    base = job_dir(spark, "sales_mart")
    # copies are identical, so each table drops only its own
    raw.where(F.col("reason").isNotNull()).dropDuplicates(["line_id"]).write.mode("overwrite").parquet(f"{base}/quarantine")
    # every step below reads these lines, so they are cut to what the mart needs and freed of copies once
    raw.where(F.col("reason").isNull()).select(
        "line_id", "store_id", day_of("scanned_at").alias("scan_day"), "sku", "qty", "amount_cents", "discount_cents", "loaded_at",
    ).dropDuplicates(["line_id"]).drop("line_id").write.mode("overwrite").parquet(f"{base}/lines")
    good = spark.read.parquet(f"{base}/lines")
    cutoff = F.lit(MART_CUTOFF).cast("timestamp_ntz")
    mart = f"{base}/mart"
    _mart(good.where(F.col("loaded_at") < cutoff)).hint("rebalance", "scan_day").write.mode("overwrite").partitionBy(
        "scan_day").parquet(mart)
    # the second run replays the same night and must change nothing
    for night in (1, 2):
        touched = good.where(F.col("loaded_at") >= cutoff).select("store_id", "scan_day").distinct()
        days = touched.select("scan_day").distinct()
        old = spark.read.parquet(mart).join(days, "scan_day", "left_semi").join(touched, ["store_id", "scan_day"],
                                                                                 "left_anti")
        fresh = _mart(good.join(touched, ["store_id", "scan_day"], "left_semi"))
        stage = f"{base}/stage{night}"
        old.unionByName(fresh).hint("rebalance", "scan_day").write.mode("overwrite").partitionBy("scan_day").parquet(stage)
        (spark.read.parquet(stage).hint("rebalance", "scan_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("scan_day").parquet(mart))
    out = spark.read.parquet(mart)
    return out.select("store_id", F.col("scan_day").cast("date").alias("scan_day"), "sku", "lines", "units",
                      "returns", "amount_cents", "discount_cents")


NIGHTLY_SALES_MART_SQL = """
SELECT store_id, CAST(scanned_at AS DATE) AS scan_day, sku, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       count(*) FILTER (WHERE qty < 0) AS returns, sum(amount_cents) AS amount_cents, sum(discount_cents) AS discount_cents
FROM (SELECT DISTINCT ON (line_id) * FROM scan_lines) WHERE sku IS NOT NULL AND qty IS NOT NULL AND qty <> 0 GROUP BY ALL
"""

ROLLUP_CUTOFF = dt.datetime(2026, 7, 1)


def refresh_store_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a stored store-day rollup with late-loaded scans, beside what the stale rollup said.

    The stale rollup is stored first; only store-days touched by lines loaded
    after it are recomputed and replaced (a keyed replace), then the result
    is compared with the stale values.
    """
    from aislekit.sources.tables import scan_lines

    lines = scan_lines(spark, root, ["store_id", "scanned_at", "loaded_at", "amount_cents"]).withColumn(
        "scan_day", day_of("scanned_at"))
    cutoff = F.lit(ROLLUP_CUTOFF).cast("timestamp_ntz")

    def rollup(df):
        return df.groupBy("store_id", "scan_day").agg(F.count(F.lit(1)).alias("lines"),
                                                      F.sum("amount_cents").alias("amount_cents"))

    base = job_dir(spark, "store_day_rollup")
    rollup(lines.where(F.col("loaded_at") < cutoff)).write.mode("overwrite").parquet(f"{base}/v1")
    stale = spark.read.parquet(f"{base}/v1")
    touched = lines.where(F.col("loaded_at") >= cutoff).select("store_id", "scan_day").distinct()
    fresh = rollup(lines.join(touched, ["store_id", "scan_day"], "left_semi"))
    replace_by_keys(stale, fresh, ["store_id", "scan_day"]).write.mode("overwrite").parquet(f"{base}/v2")
    refreshed = spark.read.parquet(f"{base}/v2")
    s = stale.select("store_id", "scan_day", F.col("lines").alias("stale_lines"),
                     F.col("amount_cents").alias("stale_amount_cents"))
    j = refreshed.join(s, ["store_id", "scan_day"], "left")
    changed = (F.col("stale_lines").isNull() | (F.col("stale_lines") != F.col("lines"))
               | ~F.col("stale_amount_cents").eqNullSafe(F.col("amount_cents")))
    return j.select("store_id", "scan_day", "lines", "amount_cents", "stale_lines", "stale_amount_cents",
                    changed.alias("changed"))


REFRESH_STORE_DAY_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) *, CAST(scanned_at AS DATE) AS scan_day FROM scan_lines),
a AS (SELECT store_id, scan_day, count(*) AS lines, sum(amount_cents) AS amount_cents FROM l GROUP BY ALL),
s AS (SELECT store_id, scan_day, count(*) AS sl, sum(amount_cents) AS sa FROM l WHERE loaded_at < TIMESTAMP '2026-07-01' GROUP BY ALL)
SELECT a.*, s.sl AS stale_lines, s.sa AS stale_amount_cents,
       s.sl IS NULL OR s.sl <> a.lines OR s.sa IS DISTINCT FROM a.amount_cents AS changed
FROM a LEFT JOIN s USING (store_id, scan_day)
"""

CATALOG_EXPORT = ("sku string, barcode string, name string, category string, size_text string, ingredients string, health_score int, "
                  "organic boolean, price_cents bigint, launched_on date")


def catalog_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Exports the catalog as CSV with a header line and loads it again under its declared types."""
    path = job_dir(spark, "catalog_csv")
    columns = [field.split()[0] for field in CATALOG_EXPORT.split(", ")]
    write_csv_export(read_table(spark, root, "products").select(*columns), path)
    return read_csv_export(spark, path, CATALOG_EXPORT)


CATALOG_CSV_LOAD_SQL = """
SELECT sku, barcode, name, category, size_text, ingredients, health_score, organic, price_cents, launched_on FROM products
"""
