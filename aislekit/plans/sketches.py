"""Sketch jobs: basket-total quantiles and threshold shares from stored KLL sketches, campaign reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.columns import week_start
from aislekit.operators.sketches import (
    kll_build, kll_merge, kll_quantile, kll_rank, theta_build, theta_merge, theta_overlap,
)
from aislekit.session import job_dir, lasting_dir
from aislekit.sources.tables import read_table, scan_lines, scan_lines_by
from aislekit.streaming.publish import PartitionedTable, month_of

DELIVERY_THRESHOLDS = [3500, 5000, 7500]


def store_day_basket_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store one KLL sketch of basket totals per store and day (the day of the basket's first scan)."""
    lines = scan_lines_by(spark, root, "basket_id", ["store_id", "scanned_at", "amount_cents"])
    baskets = lines.groupBy("basket_id").agg(
        F.sum("amount_cents").alias("total"), F.min_by("store_id", "scanned_at").alias("store_id"),
        F.to_date(F.min("scanned_at")).alias("day"))
    path = job_dir(spark, "basket_sketches")
    kll_build(baskets, ["store_id", "day"], "total").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _weekly(stored: DataFrame) -> DataFrame:
    s = stored.withColumn("week_start", week_start("day"))
    store = kll_merge(s, ["store_id", "week_start"]).withColumn("level", F.lit("store_week"))
    chain = kll_merge(s, ["week_start"]).withColumn("level", F.lit("chain_week")).withColumn(
        "store_id", F.lit(None).cast("string"))
    return store.unionByName(chain)


def basket_kll_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Weekly store and chain percentiles of basket totals, merged only from stored store-day sketches."""
    w = _weekly(store_day_basket_sketches(spark, root))
    return w.select("level", "store_id", "week_start", F.col("n").cast("bigint").alias("baskets"),
                    kll_quantile("sketch", 0.5).alias("p50"), kll_quantile("sketch", 0.9).alias("p90"),
                    kll_quantile("sketch", 0.99).alias("p99"))


def delivery_threshold_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of baskets at or under each free-delivery threshold per store-week and chain-week, read from
    merged stored sketches."""
    w = _weekly(store_day_basket_sketches(spark, root))
    # the rank function takes a constant value, so each threshold is its own column, then stacked
    shares = F.array(*[F.struct(F.lit(x).cast("bigint").alias("threshold"),
                                kll_rank("sketch", F.lit(x).cast("bigint")).alias("share"))
                       for x in DELIVERY_THRESHOLDS])
    t = w.select("level", "store_id", "week_start", "n", F.explode(shares).alias("t"))
    return t.select("level", "store_id", "week_start", F.col("t.threshold").alias("threshold"),
                    F.col("n").cast("bigint").alias("baskets"), F.col("t.share").alias("share_at_or_below"))


def coupon_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct loyalty buyers each campaign reached, missed or reached outside its audience, per store and chain.

    All counts are exact.  Lines are summed per customer and store first, so a
    card with very many lines is aggregated where its lines are read.
    """
    members = read_table(spark, root, "shoppers").select(
        "customer_id", F.col("home_store").alias("store_id"),
        F.explode(F.array_distinct(F.filter("campaigns", lambda x: x.isNotNull()))).alias("campaign"))
    spend = scan_lines(spark, root, ["customer_id", "store_id", "amount_cents"],
                       where=F.col("customer_id").isNotNull()).groupBy("customer_id", "store_id").agg(
        F.sum("amount_cents").alias("spend"))

    def reach(audience: DataFrame, bought: DataFrame, place: list[str]) -> DataFrame:
        """Counts per campaign and place; ``bought`` has one row per customer and place."""
        asked = audience.groupBy("campaign", *place).agg(F.count("*").alias("asked"))
        hit = audience.join(bought, ["customer_id", *place]).groupBy("campaign", *place).agg(
            F.count("*").alias("hit"), F.sum("spend").alias("hit_spend"))
        both = asked.join(bought.groupBy(*place).agg(F.count("*").alias("buyers")), place, "left") if place else (
            asked.withColumn("buyers", F.lit(bought.count())))
        reached = F.coalesce("hit", F.lit(0))
        return both.join(hit, ["campaign", *place], "left").select(
            "campaign", *(place or [F.lit(None).cast("string").alias("store_id")]), reached.alias("reached"),
            (F.col("asked") - reached).alias("missed"), (F.coalesce("buyers", F.lit(0)) - reached).alias("outside"),
            F.coalesce("hit_spend", F.lit(0)).cast("bigint").alias("reached_spend_cents"))

    everywhere = spend.groupBy("customer_id").agg(F.sum("spend").alias("spend"))
    return reach(members, spend, ["store_id"]).unionByName(reach(members.drop("store_id"), everywhere, []))


LAST_WEEK = dt.date(2026, 12, 28)
WINDOWS = [1, 4, 13, 52]
BUYERS_SCHEMA = "store_id string, week date, sketch binary, loaded_at timestamp_ntz"
AUDIENCE_SCHEMA = "campaign string, audience bigint, sketch binary"


def stored_buyers(lines: DataFrame, folder: str) -> DataFrame:
    """One set sketch of loyalty buyers per store and week, kept in ``folder`` and brought up to date.

    Only lines loaded since the last run are read.  They are merged into the sketches of their own weeks; a line that
    is merged again, as those of the very last moment are, changes nothing.
    """
    table = PartitionedTable(lines.sparkSession, folder, BUYERS_SCHEMA, month_of("week"))
    upto = table.read().agg(F.max("loaded_at")).first()[0]
    new = lines.where(F.col("customer_id").isNotNull()).withColumn("week", week_start("scanned_at"))
    if upto is not None:
        new = new.where(F.col("loaded_at") >= F.lit(upto).cast("timestamp_ntz"))
    keys = ["store_id", "week"]

    def with_newest(sketches: DataFrame, rows: DataFrame) -> DataFrame:
        return sketches.join(rows.groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at")), keys)

    def merge(stored: DataFrame, more: DataFrame) -> DataFrame:
        both = stored.unionByName(more)
        return with_newest(theta_merge(both, keys), both)

    table.replace(table.next_batch(), with_newest(theta_build(new, keys, "customer_id"), new), merge)
    return table.read()


def stored_audiences(shoppers: DataFrame, folder: str) -> DataFrame:
    """The exact size and a set sketch of each campaign's audience, written anew in each run since members may leave."""
    members = shoppers.select("customer_id", F.explode(F.array_distinct("campaigns")).alias("campaign")).where(
        F.col("campaign").isNotNull()).distinct()
    sizes = members.groupBy("campaign").agg(F.count("*").alias("audience"))
    table = PartitionedTable(shoppers.sparkSession, folder, AUDIENCE_SCHEMA, F.lit(0))
    table.replace(table.next_batch(), sizes.join(theta_build(members, ["campaign"], "customer_id"), "campaign"),
                  lambda stored, new: new)
    return table.read()


def window_reach(buyers: DataFrame, audiences: DataFrame, stores: DataFrame, last_week: dt.date = LAST_WEEK,
                 windows: list[int] = WINDOWS) -> DataFrame:
    """Reach of every campaign per region over the last weeks, from stored sketches alone."""
    age = F.datediff(F.lit(last_week), "week") / 7
    spans = F.array(*map(F.lit, windows))
    bought = buyers.join(stores.select("store_id", "region"), "store_id").withColumn("weeks", F.explode(spans)).where(
        (age >= 0) & (age < F.col("weeks")))
    asked = stores.select("region").distinct().withColumn("weeks", F.explode(spans))
    places = asked.join(theta_merge(bought, ["region", "weeks"]).withColumnRenamed("sketch", "bought"), ["region", "weeks"], "left")
    # every campaign is reported for every region and window, so this product is the report itself
    report = audiences.crossJoin(places)
    reached, missed, outside = theta_overlap("sketch", "bought")
    return report.select("campaign", "region", "weeks", "audience", F.coalesce(F.theta_sketch_estimate("bought"), F.lit(0)).alias("buyers"),
                         reached.alias("reached"), missed.alias("missed"), outside.alias("outside"))


def audience_reach_windows(spark: SparkSession, root: str) -> DataFrame:
    """Campaign reach per region over the last 1, 4, 13 and 52 weeks, from set sketches that last from run to run."""
    folder = lasting_dir(spark, "campaign_reach", root)
    lines = read_table(spark, root, "scan_lines").select("customer_id", "store_id", "scanned_at", "loaded_at")
    return window_reach(stored_buyers(lines, f"{folder}/buyers"), stored_audiences(read_table(spark, root, "shoppers"), f"{folder}/audiences"),
                        read_table(spark, root, "stores"))


AUDIENCE_REACH_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, c AS campaign FROM shoppers, unnest(campaigns) t(c) WHERE c IS NOT NULL),
w AS (SELECT unnest([1, 4, 13, 52]) AS weeks),
b AS (SELECT DISTINCT region, weeks, customer_id FROM scan_lines JOIN stores USING (store_id), w
      WHERE customer_id IS NOT NULL AND scanned_at < TIMESTAMP '2027-01-04'
        AND scanned_at >= TIMESTAMP '2027-01-04' - to_days(CAST(7 * weeks AS INTEGER))),
s AS (SELECT campaign, count(*) AS audience FROM a GROUP BY ALL),
n AS (SELECT region, weeks, count(*) AS buyers FROM b GROUP BY ALL),
h AS (SELECT campaign, region, weeks, count(*) AS reached FROM a JOIN b USING (customer_id) GROUP BY ALL)
SELECT campaign, region, weeks, audience, coalesce(buyers, 0) AS buyers, coalesce(reached, 0) AS reached,
       audience - coalesce(reached, 0) AS missed, coalesce(buyers, 0) - coalesce(reached, 0) AS outside
FROM s CROSS JOIN (SELECT DISTINCT region FROM stores) CROSS JOIN w
LEFT JOIN n USING (region, weeks) LEFT JOIN h USING (campaign, region, weeks)
"""
