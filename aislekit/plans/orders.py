"""Web-order jobs: substitution decisions, nested tote manifests and delivery promises across clock changes."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit.functions.jsonish import as_double, flatten_arrays, parse_json, substitution_pairs
from aislekit.operators.joins import latest_by
from aislekit.session import job_dir
from aislekit.sources.tables import read_table

_PAIRS = T.ArrayType(T.StructType([T.StructField("sku", T.StringType()), T.StructField("sub", T.StringType())]))


@F.pandas_udf(_PAIRS)
def _manifest_pairs(texts: pd.Series) -> pd.Series:
    out = []
    for t in texts:
        ok, v = parse_json(t)
        out.append([{"sku": a, "sub": b} for a, b in substitution_pairs(v)] if ok else [])
    return pd.Series(out)


def _allergen_set(c):
    return F.array_distinct(F.filter(F.transform(F.coalesce(c, F.array().cast("array<string>")),
                                                 lambda x: F.lower(F.trim(x))), lambda x: x.isNotNull()))


def substitution_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Decide each substitution proposed in web orders: reject on a new allergen or another category,
    accept the same brand at no more than 1.2x the price, else ask the customer.

    Manifests are open-schema JSON nested to any depth, so pairs are read by
    an Arrow-batched UDF per manifest; the decision is a join to the catalog.
    """
    orders = read_table(spark, root, "web_orders").select("manifest")
    pairs = orders.select(F.explode(_manifest_pairs("manifest")).alias("p")).select("p.sku", "p.sub").distinct()
    p = read_table(spark, root, "products").select("sku", "category", "brand", "price_cents",
                                                   _allergen_set(F.col("allergens")).alias("al"))
    item = p.select(*[F.col(c).alias(f"i_{c}") for c in p.columns])
    sub = p.select(*[F.col(c).alias(f"s_{c}") for c in p.columns])
    j = pairs.join(item, pairs.sku == item.i_sku).join(sub, pairs.sub == sub.s_sku)
    new_allergen = F.size(F.array_except("s_al", "i_al")) > 0
    verdict = (F.when(new_allergen | (F.col("s_category") != F.col("i_category")), "reject")
               .when((F.col("s_brand") == F.col("i_brand")) & (F.col("s_price_cents") * 10 <= F.col("i_price_cents") * 12),
                     "accept").otherwise("ask_customer"))
    return j.select("sku", "sub", new_allergen.alias("new_allergen"), verdict.alias("verdict"))


_ITEMS = T.ArrayType(T.StructType([
    T.StructField("path", T.ArrayType(T.IntegerType())), T.StructField("is_object", T.BooleanType()),
    T.StructField("qty", T.DoubleType()), T.StructField("price_cents", T.DoubleType()),
]))


@F.pandas_udf(_ITEMS)
def _flatten_manifest(texts: pd.Series) -> pd.Series:
    out = []
    for t in texts:
        ok, v = parse_json(t)
        if not ok:
            out.append(None)
            continue
        items = []
        for path, x in flatten_arrays(v):
            obj = isinstance(x, dict)
            q = x.get("qty") if obj else None
            pc = x.get("price_cents") if obj else None
            items.append({"path": path, "is_object": obj, "qty": as_double(q),
                          "price_cents": as_double(pc)})
        out.append(items)
    return pd.Series(out)


def nested_basket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flatten tote manifests nested to any depth, in order, without entering objects; write one row per
    item with its position path, then total items, objects, units and value per order.

    Totals too large for a bigint are NULL.
    """
    orders = read_table(spark, root, "web_orders").select("order_id", "manifest")
    flat = orders.select("order_id", _flatten_manifest("manifest").alias("items"))
    base = job_dir(spark, "basket_lines")
    items = flat.select("order_id", F.col("items").isNull().alias("unparsed"),
                        F.explode_outer("items").alias("item")).select(
        "order_id", "unparsed", F.col("item.path").alias("path"), F.col("item.is_object").alias("is_object"),
        F.col("item.qty").alias("qty"), F.col("item.price_cents").alias("price_cents"))
    items.write.mode("overwrite").parquet(f"{base}/items")
    stored = spark.read.parquet(f"{base}/items")
    obj = F.coalesce(F.col("is_object"), F.lit(False))
    agg = stored.groupBy("order_id").agg(
        F.max("unparsed").alias("_bad"), F.count("path").cast("int").alias("items"),
        F.count_if(obj).cast("int").alias("objects"),
        F.sum(F.when(obj, F.col("qty"))).alias("units"),
        F.sum(F.when(obj, F.col("qty") * F.col("price_cents"))).alias("value_cents"))
    bad = F.col("_bad")
    return agg.select("order_id", F.when(~bad, F.col("items")).alias("items"),
                      F.when(~bad, F.col("objects")).alias("objects"),
                      F.when(~bad, F.col("units")).try_cast("bigint").alias("units"),
                      F.when(~bad, F.col("value_cents")).try_cast("bigint").alias("value_cents"))


def delivery_promises(spark: SparkSession, root: str) -> DataFrame:
    """Deliver-by times across daylight-saving changes, in elapsed hours, flagging where plain wall-clock
    addition disagrees.

    ``convert_timezone`` reads a wall-clock time in the order's zone, taking the
    earlier offset for a repeated hour and the offset before the change for a
    skipped one; the promise is added to the instant, then shown in the zone.
    """
    o = read_table(spark, root, "web_orders").select("order_id", "tz", "placed_local", "promised_hours")
    utc = F.convert_timezone(F.col("tz"), F.lit("UTC"), F.col("placed_local"))
    o = o.withColumn("_utc", utc).withColumn(
        "_due_utc", F.col("_utc") + F.make_dt_interval(hours=F.col("promised_hours")))
    due = F.convert_timezone(F.lit("UTC"), F.col("tz"), F.col("_due_utc"))
    o = o.withColumn("deliver_by", due).withColumn(
        "naive_deliver_by", F.col("placed_local") + F.make_dt_interval(hours=F.col("promised_hours")))

    def minutes(a, b):
        return F.expr(f"timestampdiff(MINUTE, {b}, {a})")

    change = minutes("deliver_by", "_due_utc") - minutes("placed_local", "_utc")
    return o.select(
        "order_id", "tz", "placed_local", "deliver_by", "naive_deliver_by",
        (F.date_trunc("minute", "deliver_by") != F.date_trunc("minute", "naive_deliver_by")).alias("late_if_naive"),
        F.datediff(F.to_date("deliver_by"), F.to_date("placed_local")).alias("calendar_days"),
        change.cast("int").alias("utc_offset_change_minutes"))


_QUOTED = T.ArrayType(T.StructType([T.StructField("sku", T.StringType()), T.StructField("qty", T.DecimalType(38, 0))]))


@F.pandas_udf(_QUOTED)
def _manifest_items(texts: pd.Series) -> pd.Series:
    """Objects with a text sku and a whole-number qty of up to 18 digits, reached through arrays only."""
    out = []
    for t in texts:
        ok, v = parse_json(t)
        out.append([{"sku": x["sku"], "qty": Decimal(x["qty"])} for _, x in flatten_arrays(v) if isinstance(x, dict) and isinstance(x.get("sku"), str)
                    and isinstance(x.get("qty"), int) and not isinstance(x["qty"], bool) and abs(x["qty"]) < 10**18] if ok else None)
    return pd.Series(out)


def store_books(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """(store_id, book, book_key) of the one price book each store uses: its own, its region's or the chain's.

    The book is chosen before any price is looked up, by which books have any row at all.
    """
    known = feed.select("scope", F.when(F.col("scope") == "store", F.col("store_id")).when(F.col("scope") == "region", F.col("region")).otherwise("").alias("book_key")).where(
        "book_key is not null").distinct()
    layers = stores.select("store_id", F.inline(F.array(
        *(F.struct(F.lit(i).alias("layer"), F.lit(scope).alias("scope"), key.alias("book_key"))
          for i, (scope, key) in enumerate((("store", F.col("store_id")), ("region", F.col("region")), ("chain", F.lit(""))))))))
    return layers.join(known, ["scope", "book_key"]).groupBy("store_id").agg(
        F.min_by(F.struct(F.col("scope").alias("book"), "book_key"), "layer").alias("b")).select("store_id", "b.*")


def web_order_requote(spark: SparkSession, root: str, as_of: str = "2026-12-31") -> DataFrame:
    """Every web order priced from the whole book of its store; an item that this book lacks has no price."""
    feed = read_table(spark, root, "price_feed").where(F.col("price_cents").isNotNull() & (F.col("effective_day") <= F.lit(as_of).cast("date")))
    orders = read_table(spark, root, "web_orders").select("order_id", "store_id", _manifest_items("manifest").alias("items"))
    stores = orders.select("store_id").distinct().join(read_table(spark, root, "stores").select("store_id", "region"), "store_id", "left")
    books = store_books(feed, stores)
    key = F.when(F.col("scope") == "store", F.col("store_id")).when(F.col("scope") == "region", F.col("region")).otherwise("")
    prices = latest_by(feed.select(F.col("scope").alias("book"), key.alias("book_key"), "sku", "price_cents", "effective_day", "feed_batch", "entry_id"),
                       ["book", "book_key", "sku"], ["effective_day", "feed_batch", "entry_id"], ["price_cents"])
    path = job_dir(spark, "quoted_orders")
    orders.join(books, "store_id", "left").write.parquet(path)  # manifests are parsed once
    held = spark.read.parquet(path)
    wanted = held.select("order_id", "book", "book_key", F.explode("items").alias("item")).groupBy("order_id", "book", "book_key", "item.sku").agg(
        F.count("*").alias("n"), F.sum("item.qty").alias("qty"))
    quoted = wanted.join(prices, ["book", "book_key", "sku"]).groupBy("order_id").agg(
        F.sum("n").alias("priced_items"), F.sum(F.col("qty") * F.col("price_cents")).alias("total_cents"))
    parsed = F.col("items").isNotNull()
    return held.join(quoted, "order_id", "left").select(
        "order_id", "book", F.when(parsed, F.size("items")).cast("bigint").alias("items"),
        F.when(parsed, F.coalesce("priced_items", F.lit(0))).alias("priced_items"),
        F.when(parsed, F.coalesce("total_cents", F.lit(0))).try_cast("bigint").alias("total_cents"))
