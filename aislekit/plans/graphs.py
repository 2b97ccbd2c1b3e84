"""Graph jobs: substitute walks in the catalog and stock transfer routes over the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators.graph import bounded_walks
from aislekit.plans.stock import latest_stock
from aislekit.session import job_dir
from aislekit.sources.tables import read_table


def substitute_paths(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """From every out-of-stock item, walk the substitution graph up to three hops and offer the in-stock
    end of the shortest acyclic walk (then closest price, then lowest sku).

    Every walk is written with its hops and acyclic and trail flags; the
    offer is read from that table.
    """
    products = read_table(spark, root, "products").select("sku", "price_cents", "substitutes")
    edges = products.select(F.col("sku").alias("src"), F.explode("substitutes").alias("dst")).where(
        F.col("dst").isNotNull()).distinct()
    stocked = latest_stock(spark, root).groupBy("sku").agg(F.sum("on_hand").alias("_oh")).where(
        F.col("_oh") > 0).select("sku", F.lit(True).alias("in_stock"))
    catalog = products.select("sku", "price_cents").join(stocked, "sku", "left").withColumn(
        "in_stock", F.coalesce("in_stock", F.lit(False)))
    starts = catalog.where(~F.col("in_stock")).select(F.col("sku").alias("node"))
    walks = bounded_walks(starts, edges, max_hops)
    pairs = F.arrays_zip(F.slice("path", 1, F.size("path") - 1), F.slice("path", 2, F.size("path") - 1))
    walks = walks.select(
        F.col("path")[0].alias("sku"), F.element_at("path", -1).alias("end_sku"), "hops", "path",
        (F.size(F.array_distinct("path")) == F.size("path")).alias("acyclic"),
        (F.size(F.array_distinct(pairs)) == F.size(pairs)).alias("trail"))
    path = job_dir(spark, "substitute_walks")
    walks.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    ends = catalog.where(F.col("in_stock")).select(F.col("sku").alias("end_sku"), F.col("price_cents").alias("end_price"))
    start_price = catalog.select("sku", F.col("price_cents").alias("start_price"))
    cand = stored.where("acyclic").join(ends, "end_sku").join(start_price, "sku").withColumn(
        "gap", F.abs(F.col("end_price") - F.col("start_price")))
    best = cand.groupBy("sku").agg(F.min(F.struct("hops", "gap", "end_sku")).alias("b"))
    out = catalog.where(~F.col("in_stock")).select("sku").join(best, "sku", "left")
    return out.select("sku", F.col("b.end_sku").alias("offer"), F.col("b.hops").cast("int").alias("hops"),
                      F.col("b.gap").cast("bigint").alias("price_gap_cents"))


SUBSTITUTE_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT sku AS src, s AS dst FROM (SELECT sku, unnest(substitutes) AS s FROM products) WHERE s IS NOT NULL),
st AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
ins AS (SELECT sku FROM st WHERE snapshot_version = (SELECT max(snapshot_version) FROM st) GROUP BY sku HAVING sum(on_hand) > 0),
c AS (SELECT p.sku, p.price_cents, p.sku IN (SELECT sku FROM ins) AS in_stock FROM products p),
w(path, hops) AS (SELECT [e.src, e.dst], 1 FROM e JOIN c ON e.src = c.sku WHERE NOT c.in_stock
  UNION ALL SELECT list_append(w.path, e.dst), w.hops + 1 FROM w JOIN e ON e.src = w.path[-1] WHERE w.hops < 3),
k AS (SELECT w.path[1] AS sku, w.path[-1] AS offer, w.hops, abs(b.price_cents - a.price_cents) AS gap
      FROM w JOIN c b ON b.sku = w.path[-1] AND b.in_stock JOIN c a ON a.sku = w.path[1]
      WHERE len(list_distinct(w.path)) = len(w.path)),
best AS (SELECT DISTINCT ON (sku) * FROM k ORDER BY sku, hops, gap, offer)
SELECT c.sku, best.offer, CAST(best.hops AS INTEGER) AS hops, best.gap AS price_gap_cents
FROM c LEFT JOIN best USING (sku) WHERE NOT c.in_stock
"""


def transfer_routes(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """Route stock from surplus stores to short stores over roads (both ways) within three hops.

    Routes are simple paths found by breadth-first joins from every surplus
    store; per short store the fewest hops win, then fewest minutes, then the
    lowest source and the smallest path.
    """
    stock = latest_stock(spark, root).join(
        read_table(spark, root, "products").select("sku", "par_level", "shelf_capacity"), "sku")
    per = stock.groupBy("store_id").agg(F.coalesce(F.sum("on_hand"), F.lit(0)).alias("on_hand"),
                                         F.sum("par_level").alias("par"), F.sum("shelf_capacity").alias("cap"))
    surplus = per.where(F.col("on_hand") > F.col("cap")).select(F.col("store_id").alias("node"))
    short = per.where(F.col("on_hand") < F.col("par")).select(F.col("store_id").alias("short_store"))
    roads = read_table(spark, root, "store_roads")
    edges = roads.select(F.col("from_store").alias("src"), F.col("to_store").alias("dst"), "minutes").unionByName(
        roads.select(F.col("to_store").alias("src"), F.col("from_store").alias("dst"), "minutes"))
    routes = bounded_walks(surplus, edges, max_hops, simple=True, extra={"total_minutes": "minutes"})
    routes = routes.select(F.element_at("path", -1).alias("short_store"), F.col("path")[0].alias("source_store"),
                           "hops", F.col("total_minutes").alias("minutes"), "path")
    best = routes.join(short, "short_store").groupBy("short_store").agg(
        F.min(F.struct("hops", "minutes", "source_store", "path")).alias("b"))
    return best.select("short_store", F.col("b.source_store").alias("source_store"),
                       F.col("b.hops").cast("int").alias("hops"), F.col("b.minutes").cast("bigint").alias("minutes"),
                       F.col("b.path").alias("path"))


TRANSFER_ROUTES_SQL = """
WITH RECURSIVE st AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
s AS (SELECT st.store_id, coalesce(sum(on_hand), 0) AS oh, sum(par_level) AS par, sum(shelf_capacity) AS cap
      FROM st JOIN products USING (sku) WHERE snapshot_version = (SELECT max(snapshot_version) FROM st) GROUP BY 1),
e AS (SELECT from_store AS a, to_store AS b, minutes FROM store_roads UNION ALL SELECT to_store, from_store, minutes FROM store_roads),
r(path, hops, mins) AS (SELECT [e.a, e.b], 1, e.minutes FROM e WHERE e.a IN (SELECT store_id FROM s WHERE oh > cap) AND e.a <> e.b
  UNION ALL SELECT list_append(r.path, e.b), r.hops + 1, r.mins + e.minutes FROM r JOIN e ON e.a = r.path[-1]
  WHERE r.hops < 3 AND NOT list_contains(r.path, e.b)),
k AS (SELECT path[-1] AS short_store, path[1] AS source_store, hops, mins, path FROM r
      WHERE path[-1] IN (SELECT store_id FROM s WHERE oh < par))
SELECT DISTINCT ON (short_store) short_store, source_store, CAST(hops AS INTEGER) AS hops, CAST(mins AS BIGINT) AS minutes, path
FROM k ORDER BY short_store, hops, mins, source_store, path
"""
