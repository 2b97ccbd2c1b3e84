"""Sales reporting jobs over till scan lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions.columns import day_of, round_half_away
from aislekit.operators.aggregates import grain_id, key_drivers, multi_grain, time_bucket_summary, union_tagged
from aislekit.session import job_dir
from aislekit.sources.tables import distinct_by, read_table, scan_lines, scan_lines_by


def _products(spark, root, *cols):
    return read_table(spark, root, "products").select("sku", *cols)


def scan_rush_hours(spark: SparkSession, root: str) -> DataFrame:
    """Scans per half-hour slot starting at :15 and :45, with mean health score and healthy share.

    Lines join the catalog on sku; unknown skus drop out.  The join strategy is
    left to Spark's size-checked planner (the catalog grows with the chain).
    """
    lines = scan_lines(spark, root, ["sku", "scanned_at"])
    joined = lines.join(_products(spark, root, "health_score"), "sku")
    score = F.col("health_score")
    out = time_bucket_summary(
        joined, "scanned_at", "30 minutes", "15 minutes",
        {
            "scans": F.count(F.lit(1)),
            "avg_health_score": round_half_away(F.avg(score), 1),
            "pct_healthy": round_half_away(F.count_if(score >= 70) * 100.0 / F.count(F.lit(1)), 1),
        },
        bucket_col="slot_start",
    )
    return out.select("slot_start", "scans", "avg_health_score", "pct_healthy")


SCAN_RUSH_HOURS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
j AS (SELECT l.scanned_at, p.health_score FROM l JOIN products p ON l.sku = p.sku),
s AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, scanned_at, TIMESTAMP '2000-01-01 00:15:00') AS slot_start,
         health_score FROM j)
SELECT slot_start, count(*) AS scans,
       round(avg(health_score), 1) AS avg_health_score,
       round(100.0 * count(*) FILTER (WHERE health_score >= 70) / count(*), 1) AS pct_healthy
FROM s GROUP BY slot_start
"""


def store_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per store, aggregates of aggregates at day, basket and sku grain.

    The three inner grains come from one GROUPING SETS aggregation (one scan,
    one shuffle); the outer per-store aggregation then reads a table whose
    size is bounded by days, baskets and skus rather than by lines.
    """
    lines = scan_lines(spark, root, ["store_id", "basket_id", "sku", "scanned_at", "qty",
                                     "amount_cents", "unit_price_cents"]).withColumn("day", day_of("scanned_at"))
    dims = ["store_id", "day", "basket_id", "sku"]
    inner = multi_grain(
        lines, [["store_id", "day"], ["store_id", "basket_id"], ["store_id", "sku"], ["store_id"]],
        {
            "rev": F.sum("amount_cents"),
            "items": F.coalesce(F.sum("qty"), F.lit(0)),
            "mean_price": F.avg("unit_price_cents"),
            "naive_price": F.avg(F.when(F.col("sku").isNotNull(), F.col("unit_price_cents"))),
        },
    )
    g = F.col("grain")
    is_day = g == grain_id(dims, ["store_id", "day"])
    is_basket = g == grain_id(dims, ["store_id", "basket_id"])
    is_sku = (g == grain_id(dims, ["store_id", "sku"])) & F.col("sku").isNotNull()
    is_store = g == grain_id(dims, ["store_id"])
    weekend = F.dayofweek("day").isin(1, 7)
    return inner.groupBy("store_id").agg(
        F.max(F.when(is_store, F.col("rev"))).alias("revenue"),
        F.avg(F.when(is_day, F.col("rev"))).alias("avg_daily_revenue"),
        F.max(F.when(is_day, F.col("rev"))).alias("best_day_revenue"),
        F.avg(F.when(is_day & weekend, F.col("rev"))).alias("avg_weekend_day_revenue"),
        F.avg(F.when(is_basket, F.col("rev"))).alias("avg_basket_value"),
        F.avg(F.when(is_basket, F.col("items"))).alias("avg_items_per_basket"),
        F.avg(F.when(is_sku, F.col("mean_price"))).alias("avg_shelf_price"),
        F.max(F.when(is_store, F.col("naive_price"))).alias("naive_avg_shelf_price"),
    )


STORE_DAY_KPIS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) *, CAST(scanned_at AS DATE) AS day FROM scan_lines),
d AS (SELECT store_id, day, sum(amount_cents) AS rev FROM l GROUP BY ALL),
b AS (SELECT store_id, basket_id, sum(amount_cents) AS rev, coalesce(sum(qty), 0) AS items FROM l GROUP BY ALL),
k AS (SELECT store_id, sku, avg(unit_price_cents) AS p FROM l WHERE sku IS NOT NULL GROUP BY ALL),
s AS (SELECT store_id, sum(amount_cents) AS revenue,
             avg(unit_price_cents) FILTER (WHERE sku IS NOT NULL) AS naive FROM l GROUP BY ALL)
SELECT s.store_id, s.revenue,
  (SELECT avg(rev) FROM d WHERE d.store_id = s.store_id) AS avg_daily_revenue,
  (SELECT max(rev) FROM d WHERE d.store_id = s.store_id) AS best_day_revenue,
  (SELECT avg(rev) FROM d WHERE d.store_id = s.store_id AND dayofweek(day) IN (0, 6)) AS avg_weekend_day_revenue,
  (SELECT avg(rev) FROM b WHERE b.store_id = s.store_id) AS avg_basket_value,
  (SELECT avg(items) FROM b WHERE b.store_id = s.store_id) AS avg_items_per_basket,
  (SELECT avg(p) FROM k WHERE k.store_id = s.store_id) AS avg_shelf_price,
  s.naive AS naive_avg_shelf_price
FROM s
"""


def _norm_allergens(c):
    return F.filter(F.transform(c, lambda x: F.lower(F.trim(x))), lambda x: x.isNotNull())


def basket_allergens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of allergen tags per basket and per category, size and nut-free flag.

    Baskets first reduce to distinct (basket, sku) pairs, so a basket's set is
    built from its products' normalised arrays rather than from every line.
    """
    products = read_table(spark, root, "products").select(
        "sku", "category", _norm_allergens(F.col("allergens")).alias("tags"))
    pairs = scan_lines_by(spark, root, "basket_id", ["sku"]).select("basket_id", "sku").distinct()
    baskets = (pairs.join(products.select("sku", "tags"), "sku")
               .select("basket_id", F.explode_outer("tags").alias("tag"))
               .groupBy("basket_id").agg(F.collect_set("tag").alias("set"))
               .select(F.lit("basket").alias("level"), F.col("basket_id").cast("string").alias("group_key"), "set"))
    cats = (products.select("category", F.explode_outer("tags").alias("tag"))
            .groupBy("category").agg(F.collect_set("tag").alias("set"))
            .select(F.lit("category").alias("level"), F.col("category").alias("group_key"), "set"))
    both = baskets.unionByName(cats)
    tags = F.array_sort("set")
    return both.select(
        "level", "group_key", tags.alias("allergens"), F.size("set").alias("n_allergens"),
        (~F.array_contains("set", "nuts") & ~F.array_contains("set", "peanuts")).alias("nut_free"),
    )


BASKET_ALLERGENS_SQL = """
WITH l AS (SELECT DISTINCT basket_id, sku FROM scan_lines WHERE sku IS NOT NULL),
p AS (SELECT sku, category, list_filter(list_transform(coalesce(allergens, []), lambda x: lower(trim(x))), lambda x: x IS NOT NULL) AS tags FROM products),
bt AS (SELECT l.basket_id, t.tag FROM l JOIN p ON l.sku = p.sku LEFT JOIN LATERAL (SELECT unnest(p.tags) AS tag) t ON true),
b AS (SELECT 'basket' AS level, CAST(basket_id AS VARCHAR) AS group_key,
        list_sort(coalesce(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL), [])) AS allergens FROM bt GROUP BY basket_id),
ct AS (SELECT p.category, t.tag FROM p LEFT JOIN LATERAL (SELECT unnest(p.tags) AS tag) t ON true),
c AS (SELECT 'category', category, list_sort(coalesce(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL), [])) FROM ct GROUP BY category),
u AS (SELECT * FROM b UNION ALL SELECT * FROM c)
SELECT level, group_key, allergens, CAST(len(allergens) AS INTEGER) AS n_allergens,
       NOT list_contains(allergens, 'nuts') AND NOT list_contains(allergens, 'peanuts') AS nut_free FROM u
"""


def sales_key_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Explain the sales change between two trading years over every (region, department, channel) cell."""
    interest = (dt.date(2026, 1, 5), dt.date(2027, 1, 3))
    reference = (dt.date(2025, 1, 6), dt.date(2026, 1, 4))
    lines = scan_lines(spark, root, ["sku", "store_id", "channel", "scanned_at", "amount_cents"])
    day = day_of("scanned_at")
    lines = lines.where(day.between(*reference) | day.between(*interest)).withColumn(
        "_interest", day.between(*interest))
    stores = F.broadcast(read_table(spark, root, "stores").select("store_id", "region"))  # fixed 48-row table
    joined = lines.join(_products(spark, root, "department"), "sku").join(stores, "store_id")
    out = key_drivers(joined, ["region", "department", "channel"], F.col("_interest"), F.col("amount_cents"))
    return out.select("region", "department", "channel", "interest_sales", "reference_sales", "difference",
                      "contribution", "support", "unexpected_difference")


SALES_KEY_DRIVERS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
j AS (SELECT s.region, p.department, l.channel, l.amount_cents,
             CAST(l.scanned_at AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2027-01-03' AS inter,
             CAST(l.scanned_at AS DATE) BETWEEN DATE '2025-01-06' AND DATE '2026-01-04' AS refr
      FROM l JOIN products p ON l.sku = p.sku JOIN stores s ON l.store_id = s.store_id),
c AS (SELECT region, department, channel, grouping(region, department, channel) AS g,
             coalesce(sum(amount_cents) FILTER (WHERE inter), 0) AS i,
             coalesce(sum(amount_cents) FILTER (WHERE refr), 0) AS r
      FROM j GROUP BY CUBE (region, department, channel)),
t AS (SELECT i AS ti, r AS tr FROM c WHERE g = 7)
SELECT region, department, channel, i AS interest_sales, r AS reference_sales, i - r AS difference,
       abs(i - r) AS contribution, greatest(i / ti, r / tr) AS support,
       CASE WHEN g = 7 THEN i - r WHEN tr = r THEN NULL ELSE i - r * (ti - i) / (tr - r) END AS unexpected_difference
FROM c, t WHERE i <> 0 OR r <> 0
"""


def markdown_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Sales, margin and lines below cost per department under 0-30% markdowns of one week's sales."""
    week = (dt.date(2026, 12, 28), dt.date(2027, 1, 3))
    at = F.col("scanned_at")
    in_week = (at >= F.lit(str(week[0])).cast("timestamp_ntz")) & (
        at < F.lit(str(week[1] + dt.timedelta(days=1))).cast("timestamp_ntz"))
    units = scan_lines(spark, root, ["sku", "qty"], where=in_week).groupBy("sku").agg(F.sum("qty").alias("units"))
    products = read_table(spark, root, "products").where(
        ~F.col("sold_by_weight") & F.col("cost_cents").isNotNull()).select(
        "sku", "department",
        (F.col("price_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("shelf"),
        (F.col("cost_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("cost"))
    markdowns = F.array(*[F.lit(v).cast("decimal(3,1)") for v in ("0.0", "0.1", "0.2", "0.3")])
    per_sku = (units.join(products, "sku")
               .withColumn("markdown", F.explode(markdowns))
               .withColumn("marked", F.round((F.lit(1) - F.col("markdown")) * F.col("shelf"), 2)))
    agg = per_sku.groupBy("department", "markdown").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("marked") * F.col("units")).cast("decimal(18,2)").alias("net_sales"),
        F.sum((F.col("marked") - F.col("cost")) * F.col("units")).cast("decimal(18,2)").alias("margin"),
        F.count_if(F.col("marked") < F.col("cost")).alias("lines_below_cost"),
    )
    dept = Window.partitionBy("department")
    deepest = F.max(F.when(F.col("lines_below_cost") == 0, F.col("markdown"))).over(dept)
    label = F.when(deepest.isNull(), F.lit("none")).otherwise(
        F.concat((deepest * 100).cast("int").cast("string"), F.lit("%")))
    return agg.withColumn("deepest_safe_markdown", label).select(
        "department", "markdown", F.col("units").cast("bigint").alias("units"), "net_sales", "margin",
        "lines_below_cost", "deepest_safe_markdown")


MARKDOWN_WHAT_IF_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
u AS (SELECT sku, sum(qty) AS units FROM l
      WHERE CAST(scanned_at AS DATE) BETWEEN DATE '2026-12-28' AND DATE '2027-01-03' GROUP BY sku),
p AS (SELECT sku, department, CAST(price_cents AS DECIMAL(20,2)) / 100 AS shelf,
             CAST(cost_cents AS DECIMAL(20,2)) / 100 AS cost
      FROM products WHERE NOT sold_by_weight AND cost_cents IS NOT NULL),
m AS (SELECT CAST(unnest([0.0, 0.1, 0.2, 0.3]) AS DECIMAL(3,1)) AS markdown),
x AS (SELECT p.department, m.markdown, u.units, p.cost,
             round((1 - m.markdown) * p.shelf, 2) AS marked FROM u JOIN p USING (sku), m),
a AS (SELECT department, markdown, sum(units) AS units, sum(marked * units) AS net_sales,
             sum((marked - cost) * units) AS margin, count(*) FILTER (WHERE marked < cost) AS lines_below_cost
      FROM x GROUP BY ALL)
SELECT *, coalesce(CAST(CAST(max(markdown) FILTER (WHERE lines_below_cost = 0) OVER (PARTITION BY department) * 100 AS INTEGER) AS VARCHAR) || '%', 'none') AS deepest_safe_markdown
FROM a
"""


def campaign_reach_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: members, buyers, baskets and spend counted once per entity, beside the naive sum.

    The all-campaigns row de-duplicates members and lines across campaigns,
    while its naive spend adds each line once per campaign of its shopper.
    """
    shoppers = read_table(spark, root, "shoppers").select(
        "customer_id", F.array_distinct(F.filter("campaigns", lambda x: x.isNotNull())).alias("c"))
    members = shoppers.select("customer_id", F.explode("c").alias("campaign"))
    # one row per basket, so that a card with very many lines is aggregated before it meets its campaigns
    baskets = scan_lines(spark, root, ["customer_id", "basket_id", "amount_cents"], where=F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "basket_id").agg(F.sum("amount_cents").alias("amount_cents"), F.count("*").alias("lines"))
    flat = members.join(baskets, "customer_id", "left")
    per_campaign = flat.groupBy("campaign").agg(
        F.countDistinct("customer_id").alias("members"),
        F.countDistinct(F.when(F.col("lines").isNotNull(), F.col("customer_id"))).alias("buyers"),
        F.countDistinct("basket_id").alias("baskets"),
        F.sum("amount_cents").alias("spend_cents"),
        F.sum("amount_cents").alias("naive_spend_cents"),
    )
    member_set = members.select("customer_id").distinct()
    overall = member_set.join(baskets, "customer_id", "left").agg(
        F.countDistinct("customer_id").alias("members"),
        F.countDistinct(F.when(F.col("lines").isNotNull(), F.col("customer_id"))).alias("buyers"),
        F.countDistinct("basket_id").alias("baskets"),
        F.sum("amount_cents").alias("spend_cents"),
    )
    naive_all = per_campaign.agg(F.sum("naive_spend_cents").alias("naive_spend_cents"))
    # two one-row aggregates side by side: stack them and take each column's only non-NULL value
    both = overall.unionByName(naive_all, allowMissingColumns=True)
    all_row = both.agg(*[F.max(c).alias(c) for c in ["members", "buyers", "baskets", "spend_cents", "naive_spend_cents"]])
    all_row = all_row.select(F.lit(None).cast("string").alias("campaign"), "*")
    return per_campaign.unionByName(all_row)


CAMPAIGN_REACH_MEASURES_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines WHERE customer_id IS NOT NULL),
m AS (SELECT DISTINCT customer_id, unnest(campaigns) AS campaign FROM shoppers),
m2 AS (SELECT * FROM m WHERE campaign IS NOT NULL),
f AS (SELECT m2.campaign, m2.customer_id, l.line_id, l.basket_id, l.amount_cents FROM m2 LEFT JOIN l USING (customer_id)),
pc AS (SELECT campaign, count(DISTINCT customer_id) AS members,
              count(DISTINCT customer_id) FILTER (WHERE line_id IS NOT NULL) AS buyers,
              count(DISTINCT basket_id) AS baskets, sum(amount_cents) AS spend_cents,
              sum(amount_cents) AS naive_spend_cents FROM f GROUP BY campaign),
ms AS (SELECT DISTINCT customer_id FROM m2),
fa AS (SELECT ms.customer_id, l.line_id, l.basket_id, l.amount_cents FROM ms LEFT JOIN l USING (customer_id))
SELECT * FROM pc
UNION ALL
SELECT NULL, count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (WHERE line_id IS NOT NULL),
       count(DISTINCT basket_id), sum(amount_cents), (SELECT sum(naive_spend_cents) FROM pc) FROM fa
"""


def basket_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store totals, category revenue and a basket-size histogram from one shared enriched input.

    The enriched lines are aggregated once with GROUPING SETS at store,
    category and basket grain; the basket rows then fold into the size
    histogram.  One scan, one join and one shuffle feed all three reports.
    """
    lines = scan_lines(spark, root, ["store_id", "basket_id", "sku", "amount_cents"])
    enriched = lines.join(_products(spark, root, "category"), "sku", "left")
    dims = ["store_id", "category", "basket_id"]
    grains = multi_grain(
        enriched, [["store_id"], ["category"], ["basket_id"]],
        {"lines": F.count(F.lit(1)), "baskets": F.countDistinct("basket_id"), "amount_cents": F.sum("amount_cents")},
    )
    g = F.col("grain")
    measures = ["lines", "baskets", "amount_cents"]
    store = grains.where(g == grain_id(dims, ["store_id"])).select(F.col("store_id").alias("group_key"), *measures)
    category = grains.where(g == grain_id(dims, ["category"])).select(F.col("category").alias("group_key"), *measures)
    sizes = (grains.where(g == grain_id(dims, ["basket_id"]))
             .groupBy("lines").agg(F.sum("lines").alias("l"), F.count(F.lit(1)).alias("baskets"),
                                   F.sum("amount_cents").alias("amount_cents"))
             .select(F.col("lines").cast("string").alias("group_key"), F.col("l").cast("bigint").alias("lines"),
                     "baskets", "amount_cents"))
    return union_tagged({"store": store, "category": category, "basket_size": sizes})


BASKET_REPORTS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
e AS (SELECT l.*, p.category FROM l LEFT JOIN products p ON l.sku = p.sku),
b AS (SELECT basket_id, count(*) AS n, sum(amount_cents) AS amt FROM e GROUP BY basket_id)
SELECT 'store' AS report, store_id AS group_key, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       sum(amount_cents) AS amount_cents FROM e GROUP BY store_id
UNION ALL SELECT 'category', category, count(*), count(DISTINCT basket_id), sum(amount_cents) FROM e GROUP BY category
UNION ALL SELECT 'basket_size', CAST(n AS VARCHAR), sum(n), count(*), sum(amt) FROM b GROUP BY n
"""


def tag_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Roll store sales up by each (key, value) pair of the stores' tag maps.

    Lines are pre-aggregated to one row per store before meeting the tag
    pairs, so the large table is shuffled once on a small key and never
    fanned out by the number of tags.
    """
    per_store = scan_lines(spark, root, ["store_id", "amount_cents"]).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_cents").alias("amount_cents"))
    tags = read_table(spark, root, "stores").select("store_id", F.explode("tags").alias("tag_key", "tag_value"))
    return (tags.join(per_store, "store_id", "left")
            .groupBy("tag_key", "tag_value")
            .agg(F.count(F.lit(1)).alias("stores"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
                 F.sum("amount_cents").alias("amount_cents")))


TAG_ATTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
ps AS (SELECT store_id, count(*) AS lines, sum(amount_cents) AS amt FROM l GROUP BY store_id),
t AS (SELECT store_id, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM stores)
SELECT t.k AS tag_key, t.v AS tag_value, count(*) AS stores, coalesce(sum(ps.lines), 0) AS lines,
       sum(ps.amt) AS amount_cents
FROM t LEFT JOIN ps USING (store_id) GROUP BY ALL
"""


def feed_freshness(spark: SparkSession, root: str, sla_minutes: int = 120) -> DataFrame:
    """Per store scan feed: rows, rows loaded later than the SLA, worst delay and late share."""
    lines = scan_lines(spark, root, ["store_id", "scanned_at", "loaded_at"])
    delay_us = F.expr("timestampdiff(MICROSECOND, scanned_at, loaded_at)")
    out = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > sla_minutes * 60_000_000).alias("late_rows"),
        F.floor(F.max(delay_us) / 60_000_000).cast("bigint").alias("worst_delay_minutes"),
    )
    return out.select(F.lit("scans").alias("feed"), "store_id", "rows", "late_rows", "worst_delay_minutes",
                      round_half_away(F.col("late_rows") * 100.0 / F.col("rows"), 2).alias("pct_late"))


FEED_FRESHNESS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) *, epoch_us(loaded_at) - epoch_us(scanned_at) AS d FROM scan_lines)
SELECT 'scans' AS feed, store_id, count(*) AS rows, count(*) FILTER (WHERE d > 7200000000) AS late_rows,
       CAST(floor(max(d) / 60000000) AS BIGINT) AS worst_delay_minutes,
       round(100.0 * count(*) FILTER (WHERE d > 7200000000) / count(*), 2) AS pct_late
FROM l GROUP BY store_id
"""


def store_daily(spark: SparkSession, root: str, store: str = "ST001", start: str = "2026-06-01") -> DataFrame:
    """Lines, units and sales per day for one store from a start date (both run-time parameters).

    The store and date filters are applied before de-duplication so they reach
    the Parquet scan as pushed filters.
    """
    cond = (F.col("store_id") == F.lit(store)) & (F.col("scanned_at") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    lines = scan_lines(spark, root, ["qty", "amount_cents", "scanned_at", "store_id"], where=cond)
    return lines.groupBy(day_of("scanned_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("amount_cents").alias("sales_cents"))


STORE_DAILY_SQL = """
SELECT CAST(scanned_at AS DATE) AS day, count(*) AS lines, sum(qty) AS units, sum(amount_cents) AS sales_cents
FROM (SELECT DISTINCT ON (line_id) * FROM scan_lines)
WHERE store_id = 'ST001' AND scanned_at >= TIMESTAMP '2026-06-01' GROUP BY ALL
"""


def top_sellers_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top selling skus by units per category, keeping ties at the boundary (competition rank)."""
    from aislekit.operators.windows import top_n_per_group

    per_sku = (scan_lines(spark, root, ["sku", "qty", "store_id"]).join(_products(spark, root, "category"), "sku")
               .groupBy("category", "sku").agg(F.sum("qty").alias("units"), F.countDistinct("store_id").alias("stores")))
    ranked = top_n_per_group(per_sku, ["category"], [F.col("units").desc()], n, ties=True)
    return ranked.select("category", "sku", "units", "stores", "rank")


TOP_SELLERS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
s AS (SELECT p.category, l.sku, sum(qty) AS units, count(DISTINCT store_id) AS stores
      FROM l JOIN products p ON l.sku = p.sku GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 3
"""


def sorted_sku_rollup(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Write the full per-sku rollup of the export sorted by sku, then list the top skus by units.

    The rollup is written range-partitioned and sorted on sku (a global order
    without a single-task sort); the top-k reads that written table.  Every
    stored row counts, repeats included.
    """
    raw = read_table(spark, root, "scan_lines").where(F.col("sku").isNotNull()).select("sku", "qty", "amount_cents")
    rollup = raw.groupBy("sku").agg(F.sum("qty").alias("units"), F.sum("amount_cents").alias("revenue_cents"),
                                    F.count(F.lit(1)).alias("lines"))
    path = job_dir(spark, "sorted_sku_rollup")
    rollup.repartitionByRange("sku").sortWithinPartitions("sku").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    w = Window.orderBy(F.col("units").desc_nulls_last(), F.col("sku"))
    top = stored.orderBy(F.col("units").desc_nulls_last(), F.col("sku")).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "sku", "units", "revenue_cents", "lines")


SORTED_SKU_ROLLUP_SQL = """
WITH r AS (SELECT sku, sum(qty) AS units, sum(amount_cents) AS revenue_cents, count(*) AS lines
           FROM scan_lines WHERE sku IS NOT NULL GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, sku) AS INTEGER) AS rank, * FROM r
ORDER BY units DESC NULLS LAST, sku LIMIT 5
"""


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    """Join every scan line to the catalog and compute the catalog line total beside the till amount.

    Weighed items cost ``price_cents * weight_g / 1000`` rounded half up;
    others ``price_cents * qty``.  The join keeps every line (left join).
    """
    lines = scan_lines(spark, root, ["basket_id", "store_id", "sku", "qty", "weight_g", "amount_cents",
                                     "discount_cents"])
    j = lines.join(_products(spark, root, "category", "price_cents", "sold_by_weight"), "sku", "left")
    weighed = F.round((F.col("price_cents") * F.col("weight_g")).cast("decimal(30,0)") / 1000, 0).cast("bigint")
    total = F.when(F.col("sold_by_weight"), weighed).when(~F.col("sold_by_weight"), F.col("price_cents") * F.col("qty"))
    return j.select("line_id", "basket_id", "store_id", "sku", "qty", "category", "price_cents", "amount_cents",
                    total.alias("catalog_total_cents"),
                    (F.col("amount_cents") + F.col("discount_cents") - total).alias("till_gap_cents"))


ENRICH_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
j AS (SELECT l.*, p.category, p.price_cents, p.sold_by_weight FROM l LEFT JOIN products p ON l.sku = p.sku),
t AS (SELECT *, CASE WHEN sold_by_weight THEN CAST(round(CAST(price_cents * weight_g AS DECIMAL(30,0)) / 1000) AS BIGINT)
                     WHEN NOT sold_by_weight THEN price_cents * qty END AS tot FROM j)
SELECT line_id, basket_id, store_id, sku, qty, category, price_cents, amount_cents, tot AS catalog_total_cents,
       amount_cents + discount_cents - tot AS till_gap_cents FROM t
"""


def price_sensitivity_cov(spark: SparkSession, root: str) -> DataFrame:
    """Per sku: covariances of daily price, units and promotion share, slope, correlation and a guarded 2-variable fit.

    Points are (sku, store, day); the hot sku therefore contributes at most
    stores x days points, and the per-sku moments are mergeable partial
    aggregates.
    """
    lines = scan_lines(spark, root, ["sku", "store_id", "scanned_at", "qty", "unit_price_cents", "discount_cents"],
                       where=F.col("sku").isNotNull() & F.col("qty").isNotNull())
    pts = lines.groupBy("sku", "store_id", day_of("scanned_at").alias("day")).agg(
        F.avg("unit_price_cents").alias("price"), F.sum("qty").cast("double").alias("units"),
        (F.count_if(F.col("discount_cents") > 0) / F.count(F.lit(1))).alias("promo"))
    m = pts.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("price").alias("var_price"), F.var_samp("promo").alias("var_promo"),
        F.var_samp("units").alias("var_units"),
        F.covar_samp("price", "units").alias("cov_price_units"), F.covar_samp("promo", "units").alias("cov_promo_units"),
        F.covar_samp("price", "promo").alias("cov_price_promo")).where(F.col("n") >= 3)
    vp, vq, vu = F.col("var_price"), F.col("var_promo"), F.col("var_units")
    cpu, cqu, cpq = F.col("cov_price_units"), F.col("cov_promo_units"), F.col("cov_price_promo")
    det = vp * vq - cpq * cpq
    ok = det > F.lit(1e-9) * vp * vq
    return m.select(
        "sku", "n", "var_price", "var_promo", "cov_price_units", "cov_promo_units", "cov_price_promo",
        F.when(vp != 0, cpu / vp).alias("slope"),
        F.when(vp * vu != 0, cpu / F.sqrt(vp * vu)).alias("corr"),
        F.when(ok, (vq * cpu - cpq * cqu) / det).alias("b_price"),
        F.when(ok, (vp * cqu - cpq * cpu) / det).alias("b_promo"))


PRICE_SENSITIVITY_COV_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines WHERE sku IS NOT NULL AND qty IS NOT NULL),
p AS (SELECT sku, store_id, CAST(scanned_at AS DATE) AS d, avg(unit_price_cents) AS price, CAST(sum(qty) AS DOUBLE) AS units,
             count(*) FILTER (WHERE discount_cents > 0) / count(*) AS promo FROM l GROUP BY ALL),
m AS (SELECT sku, count(*) AS n, var_samp(price) AS vp, var_samp(promo) AS vq, var_samp(units) AS vu,
             covar_samp(price, units) AS cpu, covar_samp(promo, units) AS cqu, covar_samp(price, promo) AS cpq
      FROM p GROUP BY sku HAVING count(*) >= 3)
SELECT sku, n, vp AS var_price, vq AS var_promo, cpu AS cov_price_units, cqu AS cov_promo_units, cpq AS cov_price_promo,
       CASE WHEN vp <> 0 THEN cpu / vp END AS slope,
       CASE WHEN vp * vu <> 0 THEN cpu / sqrt(vp * vu) END AS corr,
       CASE WHEN vp * vq - cpq * cpq > 1e-9 * vp * vq THEN (vq * cpu - cpq * cqu) / (vp * vq - cpq * cpq) END AS b_price,
       CASE WHEN vp * vq - cpq * cpq > 1e-9 * vp * vq THEN (vp * cqu - cpq * cpu) / (vp * vq - cpq * cpq) END AS b_promo
FROM m
"""


def basket_bands_describe(spark: SparkSession, root: str) -> DataFrame:
    """Describe basket totals per store with nearest-rank quartiles, and count bulk and coupon baskets.

    ``percentile_disc`` is the nearest-rank quantile (the value at position
    ``ceil(q * n)``); it aggregates value counts partially, so memory follows
    the number of distinct totals, not the number of baskets.
    """
    totals = scan_lines_by(spark, root, "basket_id", ["store_id", "amount_cents"]).groupBy("store_id", "basket_id").agg(
        F.sum("amount_cents").alias("v"))
    q = {k: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY v)").cast("bigint")
         for k, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))}
    desc = totals.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), *[c.alias(k) for k, c in q.items()], F.max("v").alias("max"))
    desc = desc.withColumn("fence", F.col("q75") + 1.5 * (F.col("q75") - F.col("q25")))
    bands = totals.join(desc.select("store_id", "q75", "fence"), "store_id").groupBy("store_id").agg(
        F.count_if(F.col("v") > F.col("fence")).alias("bulk_baskets"),
        F.count_if((F.col("v") >= F.col("q75")) & (F.col("v") <= F.col("fence"))).alias("coupon_baskets"))
    return desc.join(bands, "store_id").select(
        "store_id", "count", "mean", F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "q25", "q50",
        "q75", "max", "fence", "bulk_baskets", "coupon_baskets")


BASKET_BANDS_DESCRIBE_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
t AS (SELECT store_id, basket_id, sum(amount_cents) AS v FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY v) AS pos, count(*) OVER (PARTITION BY store_id) AS n FROM t),
d AS (SELECT store_id, count(*) AS count, avg(v) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS std,
             min(v) AS min,
             max(v) FILTER (WHERE pos = CAST(ceil(0.25 * n) AS BIGINT)) AS q25,
             max(v) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS q50,
             max(v) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) AS q75, max(v) AS max FROM r GROUP BY store_id)
SELECT d.*, q75 + 1.5 * (q75 - q25) AS fence,
  (SELECT count(*) FROM t WHERE t.store_id = d.store_id AND v > q75 + 1.5 * (q75 - q25)) AS bulk_baskets,
  (SELECT count(*) FROM t WHERE t.store_id = d.store_id AND v >= q75 AND v <= q75 + 1.5 * (q75 - q25)) AS coupon_baskets
FROM d
"""


def segment_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of store-day revenue with traffic, promo share and mean price.

    Spearman uses average ranks computed within each region; the overall
    Spearman row pools those within-region ranks.  Ranking windows are
    partitioned by region over store-day points, whose count grows with
    stores and days, not with scan volume.
    """
    from aislekit.operators.windows import average_rank

    lines = scan_lines(spark, root, ["store_id", "scanned_at", "basket_id", "amount_cents", "discount_cents",
                                     "unit_price_cents"])
    pts = lines.groupBy("store_id", day_of("scanned_at").alias("day")).agg(
        F.sum("amount_cents").cast("double").alias("revenue"), F.countDistinct("basket_id").cast("double").alias("traffic"),
        (F.count_if(F.col("discount_cents") > 0) / F.count(F.lit(1))).alias("promo_share"),
        F.avg("unit_price_cents").alias("mean_price"))
    stores = F.broadcast(read_table(spark, root, "stores").select("store_id", "region"))  # fixed 48-row table
    pts = pts.join(stores, "store_id")
    drivers = ["traffic", "promo_share", "mean_price"]
    for c in ["revenue", *drivers]:
        pts = pts.withColumn(f"rk_{c}", average_rank(F.col(c), ["region"]))

    def corr(x, y):
        vx, vy = F.var_samp(x), F.var_samp(y)
        return F.when((vx > 0) & (vy > 0), F.covar_samp(x, y) / F.sqrt(vx * vy))

    aggs = [F.count(F.lit(1)).alias("n")]
    for d in drivers:
        aggs += [corr(d, "revenue").alias(f"pearson_{d}"), corr(f"rk_{d}", "rk_revenue").alias(f"spearman_{d}")]
    regional = pts.groupBy("region").agg(*aggs)
    overall = pts.agg(*aggs).select(F.lit(None).cast("string").alias("region"), "*")
    both = regional.unionByName(overall)
    stack = ", ".join(f"'{d}', '{m}', {m}_{d}" for d in drivers for m in ("pearson", "spearman"))
    return both.select("region", "n", F.expr(f"stack({len(drivers) * 2}, {stack}) AS (driver, method, r)")).select(
        "region", "driver", "method", "n", "r")


SEGMENT_CORRELATION_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT s.region, l.store_id, CAST(scanned_at AS DATE) AS d, CAST(sum(amount_cents) AS DOUBLE) AS revenue,
             CAST(count(DISTINCT basket_id) AS DOUBLE) AS traffic,
             count(*) FILTER (WHERE discount_cents > 0) / count(*) AS promo_share, avg(unit_price_cents) AS mean_price
      FROM l JOIN stores s USING (store_id) GROUP BY ALL),
k AS (SELECT *,
  rank() OVER (PARTITION BY region ORDER BY revenue) + (count(*) OVER (PARTITION BY region, revenue) - 1) / 2.0 AS rr,
  rank() OVER (PARTITION BY region ORDER BY traffic) + (count(*) OVER (PARTITION BY region, traffic) - 1) / 2.0 AS rt,
  rank() OVER (PARTITION BY region ORDER BY promo_share) + (count(*) OVER (PARTITION BY region, promo_share) - 1) / 2.0 AS rp,
  rank() OVER (PARTITION BY region ORDER BY mean_price) + (count(*) OVER (PARTITION BY region, mean_price) - 1) / 2.0 AS rm
  FROM p),
u AS (
  SELECT region, 'traffic' AS driver, 'pearson' AS method, traffic AS x, revenue AS y FROM k
  UNION ALL SELECT region, 'traffic', 'spearman', rt, rr FROM k
  UNION ALL SELECT region, 'promo_share', 'pearson', promo_share, revenue FROM k
  UNION ALL SELECT region, 'promo_share', 'spearman', rp, rr FROM k
  UNION ALL SELECT region, 'mean_price', 'pearson', mean_price, revenue FROM k
  UNION ALL SELECT region, 'mean_price', 'spearman', rm, rr FROM k)
SELECT region, driver, method, count(*) AS n,
       CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r
FROM u GROUP BY GROUPING SETS ((region, driver, method), (driver, method))
"""


def lateness(feed: DataFrame, name: str, happened: Column, loaded: Column, allowed_minutes: int) -> DataFrame:
    """Rows, late rows and worst delay in whole minutes of one feed per store, by its own two times and allowance."""
    delay = F.timestamp_diff("MINUTE", happened, loaded)
    return feed.select("store_id", delay.alias("delay")).groupBy("store_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("delay") > allowed_minutes).alias("late_rows"),
        F.max("delay").alias("max_delay_min")).select(F.lit(name).alias("feed"), "*")


def feed_freshness_board(spark: SparkSession, root: str) -> DataFrame:
    """One freshness board for till scans (15 minutes allowed) and price tags (30 minutes from the day they hold)."""
    scans = scan_lines(spark, root, ["store_id", "scanned_at", "loaded_at"])
    tags = distinct_by(read_table(spark, root, "price_feed"), ["entry_id"], ["store_id", "effective_day", "sent_at"])
    return lateness(scans, "scans", F.col("scanned_at"), F.col("loaded_at"), 15).unionByName(
        lateness(tags, "price_tags", F.col("effective_day").cast("timestamp_ntz"), F.col("sent_at"), 30))


FEED_FRESHNESS_BOARD_SQL = """
WITH a AS (SELECT DISTINCT ON (line_id) 'scans' AS feed, store_id, epoch_us(loaded_at) - epoch_us(scanned_at) AS us, 15 AS allowed FROM scan_lines),
b AS (SELECT DISTINCT ON (entry_id) 'price_tags' AS feed, store_id, epoch_us(sent_at) - epoch_us(CAST(effective_day AS TIMESTAMP)) AS us, 30 AS allowed FROM price_feed)
SELECT feed, store_id, count(*) AS n_rows, count(*) FILTER (WHERE us // 60000000 > allowed AND us > 0) AS late_rows,
       max(CAST(trunc(us / 60000000.0) AS BIGINT)) AS max_delay_min FROM (FROM a UNION ALL FROM b) GROUP BY ALL
"""
