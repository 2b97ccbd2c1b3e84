"""Location jobs: delivery radius and flyer zones on the stores' flat metre grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators.spatial import boxes_containing, radius_join
from aislekit.sources.tables import read_table

DELIVERY_RADIUS_M = 2500.0


def delivery_radius(spark: SparkSession, root: str, radius_m: float = DELIVERY_RADIUS_M) -> DataFrame:
    """Every shopper home and store pair within the radius (inclusive), with the rounded distance."""
    homes = read_table(spark, root, "shoppers").where(
        F.col("home_x_m").isNotNull() & F.col("home_y_m").isNotNull()).select("customer_id", "home_x_m", "home_y_m")
    stores = read_table(spark, root, "stores").select("store_id", "x_m", "y_m")
    pairs = radius_join(homes, stores, radius_m, "home_x_m", "home_y_m", "x_m", "y_m")
    return pairs.select("customer_id", "store_id", F.round("distance").cast("int").alias("dist_m"))


DELIVERY_RADIUS_SQL = """
WITH p AS (SELECT h.customer_id, s.store_id, sqrt((h.home_x_m - s.x_m) ^ 2 + (h.home_y_m - s.y_m) ^ 2) AS d
           FROM shoppers h, stores s WHERE h.home_x_m IS NOT NULL AND h.home_y_m IS NOT NULL)
SELECT customer_id, store_id, CAST(round(d) AS INTEGER) AS dist_m FROM p WHERE d <= 2500
"""


def flyer_zone_homes(spark: SparkSession, root: str) -> DataFrame:
    """Shopper homes strictly inside each store's flyer zone, keeping empty and degenerate zones."""
    st = read_table(spark, root, "stores").where(
        F.col("zone_x1").isNotNull() & F.col("zone_y1").isNotNull() & F.col("zone_x2").isNotNull()
        & F.col("zone_y2").isNotNull())
    zones = st.select(F.col("store_id").alias("zone_store"),
                      F.least("zone_x1", "zone_x2").alias("min_x"), F.least("zone_y1", "zone_y2").alias("min_y"),
                      F.greatest("zone_x1", "zone_x2").alias("max_x"), F.greatest("zone_y1", "zone_y2").alias("max_y"))
    homes = read_table(spark, root, "shoppers").where(
        F.col("home_x_m").isNotNull() & F.col("home_y_m").isNotNull()).select(
        "customer_id", "home_store", "home_x_m", "home_y_m")
    inside = boxes_containing(homes, zones, "home_x_m", "home_y_m").groupBy("zone_store").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count_if(F.col("home_store") == F.col("zone_store")).alias("home_store_homes"))
    out = zones.join(inside, "zone_store", "left")
    return out.select(F.col("zone_store").alias("store_id"), "min_x", "min_y", "max_x", "max_y",
                      ((F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))).alias("area_m2"),
                      F.coalesce("homes", F.lit(0)).alias("homes"),
                      F.coalesce("home_store_homes", F.lit(0)).alias("home_store_homes"))


FLYER_ZONE_HOMES_SQL = """
WITH z AS (SELECT store_id, least(zone_x1, zone_x2) AS min_x, least(zone_y1, zone_y2) AS min_y,
                  greatest(zone_x1, zone_x2) AS max_x, greatest(zone_y1, zone_y2) AS max_y FROM stores
           WHERE zone_x1 IS NOT NULL AND zone_y1 IS NOT NULL AND zone_x2 IS NOT NULL AND zone_y2 IS NOT NULL)
SELECT z.store_id, min_x, min_y, max_x, max_y, (max_x - min_x) * (max_y - min_y) AS area_m2,
  count(h.customer_id) AS homes, count(h.customer_id) FILTER (WHERE h.home_store = z.store_id) AS home_store_homes
FROM z LEFT JOIN shoppers h ON min_x < h.home_x_m AND h.home_x_m < max_x AND min_y < h.home_y_m AND h.home_y_m < max_y
GROUP BY ALL
"""
