"""Structured Streaming jobs over arrival-ordered files, with checkpoints and versioned publishing.

Every job reads a folder of Parquet files as a stream (files are taken in
arrival order), keeps what it must remember in the checkpoint (line ids seen,
running totals) and publishes each micro-batch through a
``PartitionedTable``.  Stopping and restarting with the same checkpoint resumes
without loss or double counting.  ``trigger(availableNow=True)`` drains what
has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.operators.cdc import replace_by_keys
from aislekit.operators.joins import join_null_safe
from aislekit.streaming.publish import PartitionedTable, month_of

STORE_DAY_SCHEMA = "store_id string, scan_day date, lines bigint, units bigint, amount_cents bigint"


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def store_sales_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Store-day sales totals over a scan-line stream: a line_id counts the first time it arrives, late lines
    update the day they were scanned (no watermark drops them).  Returns the published table."""
    lines = _source(spark, source, schema, max_files).dropDuplicates(["line_id"])
    agg = lines.groupBy("store_id", F.to_date("scanned_at").alias("scan_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"),
        F.sum("amount_cents").alias("amount_cents"))
    table = PartitionedTable(spark, out, STORE_DAY_SCHEMA, month_of("scan_day"))
    publish = table.publisher(lambda stored, new: replace_by_keys(stored, new, ["store_id", "scan_day"]))
    _run(agg.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table.read()


TRIP_GAP = "INTERVAL 45 MINUTES"
DAY_TRIPS_SCHEMA = "customer_id string, day date, first_scan timestamp_ntz, last_scan timestamp_ntz, scans bigint"


def join_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins the spans (first_scan, last_scan, scans) of a key that lie no more than 45 minutes apart.

    The joined spans of a key are numbered from 1 by time, as ``trip_no``.
    """
    by_time = Window.partitionBy(*keys).orderBy("first_scan", "last_scan")
    reached = F.max("last_scan").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.col("first_scan") > reached + F.expr(TRIP_GAP))
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = spans.withColumn("_starts", F.when(starts, 1).otherwise(0)).withColumn(
        "trip_no", F.sum("_starts").over(upto).cast("int"))
    return numbered.groupBy(*keys, "trip_no").agg(
        F.min("first_scan").alias("first_scan"), F.max("last_scan").alias("last_scan"), F.sum("scans").alias("scans"))


def trip_sessions_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Shopping trips per loyalty card over a scan-line stream; late lines can merge earlier trips.

    What is stored are the trips within each card and day, so a card with very many scans is spread over its days and
    a late line rewrites its own month only.  Trips that go on past midnight are joined when the table is read.
    """
    lines = _source(spark, source, schema, max_files).where(F.col("customer_id").isNotNull()).dropDuplicates(["line_id"])
    scans = lines.select("customer_id", F.to_date("scanned_at").alias("day"), F.col("scanned_at").alias("first_scan"),
                         F.col("scanned_at").alias("last_scan"), F.lit(1).cast("bigint").alias("scans"))
    table = PartitionedTable(spark, out, DAY_TRIPS_SCHEMA, month_of("day"))
    publish = table.publisher(lambda stored, new: join_spans(stored.unionByName(new), ["customer_id", "day"]).drop("trip_no"))
    _run(scans.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return join_spans(table.read(), ["customer_id"])


PRICE_FILE_SCHEMA = ("store_id string, feed_id string, sku string, file_version int, price_cents bigint, "
                     "feed_batch bigint, entry_id bigint")
PRICE_FILE_PARTS = 64


def newest_versions(rows: DataFrame) -> DataFrame:
    """Of each file (store_id, feed_id) only its highest version, and there the latest statement of each sku.

    Both steps are plain aggregates that start where the rows are read, so a file may have any size.
    """
    newest = rows.groupBy("store_id", "feed_id").agg(F.max("file_version").alias("file_version"))
    kept = join_null_safe(rows, newest, ["store_id", "feed_id", "file_version"], "left_semi")
    said = F.struct("price_cents", "feed_batch", "entry_id")
    return kept.groupBy("store_id", "feed_id", "sku", "file_version").agg(
        F.max_by(said, F.struct("feed_batch", "entry_id")).alias("said")).select(
        "store_id", "feed_id", "sku", "file_version", "said.*")


def newest_file_wins_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Store price files where each file's newest version replaces all its earlier rows; skus missing from the
    winning version vanish and a late older version is ignored.

    The published rows are all the state there is: a batch is folded into the partitions that hold its files.
    """
    columns = [field.split()[0] for field in PRICE_FILE_SCHEMA.split(", ")]
    said = _source(spark, source, schema, max_files).where(F.col("scope") == "store").select(*columns)
    table = PartitionedTable(spark, out, PRICE_FILE_SCHEMA, F.pmod(F.hash("store_id", "feed_id"), F.lit(PRICE_FILE_PARTS)))
    publish = table.publisher(lambda stored, new: newest_versions(stored.unionByName(new)))
    _run(said.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return table.read().drop("feed_batch", "entry_id")


FEATURE_DIM = 64
FEATURE_SCHEMA = "sku string, features array<float>, arrival bigint"


def hashed_text_vectors(df: DataFrame, text: str, out: str = "features", dim: int = FEATURE_DIM) -> DataFrame:
    """Add ``out``: the L2-normalised hashed bag of lower-case words (a-z0-9 runs) of ``text`` as ``array<float>``.

    Spark ML's tokenizer, feature hashing and normaliser make one pass per
    row; rows without words get NULL.
    """
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    tok = RegexTokenizer(inputCol=text, outputCol="_tokens", pattern="[a-z0-9]+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    v = norm.transform(tf.transform(tok.transform(df.withColumn(text, F.coalesce(F.col(text), F.lit(""))))))
    vec = F.when(F.size("_tokens") > 0, vector_to_array("_vec", "float32"))
    return v.withColumn(out, vec).drop("_tokens", "_tf", "_vec")


def incremental_features_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                                max_files: int | None = None) -> DataFrame:
    """Fill a hashed text vector for catalog rows as they arrive.

    Each micro-batch writes its own rows and leaves the others alone; of a row that came again, the last vector counts.
    """
    rows = hashed_text_vectors(_source(spark, source, schema, max_files).select(
        "sku", F.concat_ws(" ", "name", "ingredients").alias("_text")), "_text").select("sku", "features")
    table = PartitionedTable(spark, out, FEATURE_SCHEMA, F.col("arrival"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, batch.withColumn("arrival", F.lit(batch_id)), lambda stored, new: new)

    _run(rows.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return table.read().groupBy("sku").agg(F.max_by("features", "arrival").alias("features"))
