"""Model jobs: new-item demand regression and a stockout classifier, trained with Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.columns import day_of
from aislekit.session import job_dir
from aislekit.sources.tables import distinct_by, read_table, scan_lines

SPAN = (dt.date(2025, 1, 6), dt.date(2027, 1, 3))
NEW_ITEM_FROM = dt.date(2026, 1, 1)


def item_demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Per sku: weekly units since launch (or the span start), promotion share and catalog attributes."""
    lines = scan_lines(spark, root, ["sku", "qty", "discount_cents"], where=F.col("sku").isNotNull())
    sales = lines.groupBy("sku").agg(F.sum("qty").alias("units"),
                                     (F.count_if(F.col("discount_cents") > 0) / F.count(F.lit(1))).alias("promo"))
    p = read_table(spark, root, "products").select("sku", "category", "price_cents", "shelf_level", "organic",
                                                    "launched_on")
    start = F.greatest(F.col("launched_on"), F.lit(SPAN[0]))
    weeks = (F.datediff(F.lit(SPAN[1]), start) + 1) / 7.0
    return p.join(sales, "sku", "left").select(
        "sku", "category", "launched_on", F.log(F.col("price_cents").cast("double")).alias("ln_price"),
        F.col("shelf_level").cast("double").alias("shelf_level"), F.coalesce("promo", F.lit(0.0)).alias("promo"),
        F.when(F.coalesce("organic", F.lit(False)), 1.0).otherwise(0.0).alias("organic"),
        (F.coalesce("units", F.lit(0)) / weeks).alias("weekly_units"))


def new_item_demand(spark: SparkSession, root: str) -> DataFrame:
    """Predict weekly units of items launched from 2026 with a log-linear least-squares fit on established items.

    Features: category indicators (the first category in text order is the
    base), log price, shelf level, promotion share and organic, plus an
    intercept; fitted by the normal equations in Spark ML.
    """
    path = job_dir(spark, "item_demand_features")
    item_demand_features(spark, root).write.mode("overwrite").parquet(path)
    f = spark.read.parquet(path)
    train = f.where((F.col("launched_on") < F.lit(NEW_ITEM_FROM)) & (F.col("weekly_units") > 0))
    # the category list is the model's schema: one row per category, not per item
    cats = sorted(r[0] for r in train.select("category").distinct().collect() if r[0] is not None)
    indicators = [F.when(F.col("category") == c, 1.0).otherwise(0.0).alias(f"cat_{i}") for i, c in enumerate(cats[1:])]
    names = [f"cat_{i}" for i in range(len(cats) - 1)] + ["ln_price", "shelf_level", "promo", "organic"]

    def design(df):
        return df.select("*", *indicators).na.fill(0.0, subset=["shelf_level", "ln_price"])

    assembler = VectorAssembler(inputCols=names, outputCol="features")
    tr = assembler.transform(design(train)).withColumn("label", F.log("weekly_units"))
    model = LinearRegression(solver="normal", regParam=0.0, standardization=False, fitIntercept=True).fit(tr)
    new = assembler.transform(design(f.where(F.col("launched_on") >= F.lit(NEW_ITEM_FROM))))
    return model.transform(new).select("sku", "category", F.exp("prediction").alias("predicted_weekly_units"),
                                       F.col("weekly_units").alias("actual_weekly_units"))


SNAPSHOT_KEY = ["snapshot_version", "store_id", "sku", "lot"]
LAST_VERSION = 52
TRAIN_UNTIL = 36


def stockout_examples(spark: SparkSession, root: str) -> DataFrame:
    """One example per (store, sku, version) with on-hand, demand of the 14 days before the count and the label.

    Demand sums whole days from daily totals; only the two partial days at the
    window's ends read raw lines, so a hot sku never pairs every scan with
    every count.
    """
    s = distinct_by(read_table(spark, root, "stock_snapshots"), SNAPSHOT_KEY)
    counts = s.groupBy("store_id", "sku", "snapshot_version").agg(
        F.sum(F.coalesce("on_hand", F.lit(0))).alias("on_hand"), F.max("taken_at").alias("taken_at"))
    nxt = counts.select("store_id", "sku", (F.col("snapshot_version") - 1).alias("snapshot_version"),
                        F.col("on_hand").alias("next_on_hand"))
    ex = counts.where(F.col("snapshot_version") < LAST_VERSION).join(nxt, ["store_id", "sku", "snapshot_version"], "left")
    ex = ex.withColumn("label", (F.col("next_on_hand").isNull() | (F.col("next_on_hand") == 0)).cast("double"))
    p = read_table(spark, root, "products").select("sku", "par_level", "case_pack", "shelf_level")
    ex = ex.join(p, "sku")
    lines = scan_lines(spark, root, ["store_id", "sku", "scanned_at", "qty"],
                       where=F.col("sku").isNotNull() & F.col("qty").isNotNull())
    lines = lines.withColumn("day", day_of("scanned_at"))
    daily = lines.groupBy("store_id", "sku", "day").agg(F.sum("qty").alias("units"))
    key = ["store_id", "sku", "snapshot_version"]
    t0 = F.col("taken_at") - F.expr("INTERVAL 14 DAYS")
    inner = (ex.select(*key, "taken_at", F.explode(F.sequence(F.date_add(day_of(t0), 1), F.date_sub(day_of("taken_at"), 1)))
                       .alias("day"))
             .join(daily, ["store_id", "sku", "day"]).groupBy(*key).agg(F.sum("units").alias("_mid")))
    edges = ex.select(*key, "taken_at", F.array(day_of(t0), day_of("taken_at")).alias("_days")).select(
        *key, "taken_at", F.explode(F.array_distinct("_days")).alias("day"))
    edge = (edges.join(lines.select("store_id", "sku", "day", "scanned_at", "qty"), ["store_id", "sku", "day"])
            .where((F.col("scanned_at") >= F.col("taken_at") - F.expr("INTERVAL 14 DAYS"))
                   & (F.col("scanned_at") < F.col("taken_at")))
            .groupBy(*key).agg(F.sum("qty").alias("_edge")))
    ex = ex.join(inner, key, "left").join(edge, key, "left").withColumn(
        "demand", (F.coalesce("_mid", F.lit(0)) + F.coalesce("_edge", F.lit(0))).cast("double"))
    return ex.select(*key, F.col("on_hand").cast("double").alias("on_hand"), "demand",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("par_level", "case_pack", "shelf_level")],
                     "label")


def stockout_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (40 rounds, depth 4, rate 0.3) predicting a stockout at the next count,
    against the rule on-hand below recent demand, scored on holdout versions.

    The example table is written once to the shared folder, so the boosting
    rounds read a materialised table instead of recomputing its joins.
    """
    path = job_dir(spark, "stockout_examples")
    stockout_examples(spark, root).write.mode("overwrite").parquet(path)
    ex = spark.read.parquet(path)
    assembler = VectorAssembler(inputCols=["on_hand", "demand", "par_level", "case_pack", "shelf_level"],
                                outputCol="features")
    data = assembler.transform(ex)
    train = data.where(F.col("snapshot_version") <= TRAIN_UNTIL)
    hold = data.where(F.col("snapshot_version") > TRAIN_UNTIL)
    gbt = GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.3, seed=7, labelCol="label", featuresCol="features")
    scored = gbt.fit(train).transform(hold)
    rule = (F.col("on_hand") < F.col("demand")).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"), F.count_if(F.col("label") == 1.0).alias("holdout_stockouts"),
        F.avg((rule == F.col("label")).cast("double")).alias("rule_accuracy"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("model_accuracy"))
