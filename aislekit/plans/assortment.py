"""Assortment jobs: exact nearest substitutes in the catalog, and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators.graph import linked_groups
from aislekit.operators.joins import nearest_by_band
from aislekit.session import job_dir
from aislekit.sources.tables import read_table, scan_lines

CATEGORY_GAP = 1000
ORGANIC_GAP = 50


def substitution_distance(q: str, t: str):
    """1000 across categories + price gap + case-pack gap div 10 + 50 when organic differs (NULL is false)."""
    def c(name, prefix):
        return F.col(f"{prefix}{name}")

    return (F.when(c("category", q) != c("category", t), F.lit(CATEGORY_GAP)).otherwise(F.lit(0))
            + F.abs(c("price_cents", q) - c("price_cents", t))
            + F.floor(F.abs(c("case_pack", q) - c("case_pack", t)) / 10)
            + F.when(c("organic", q) != c("organic", t), F.lit(ORGANIC_GAP)).otherwise(F.lit(0)))


def nearest_substitutes(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """For every catalog item, the two closest other items by substitution distance, exactly; ties to the lower sku."""
    items = read_table(spark, root, "products").select(
        "sku", "category", "price_cents", "case_pack", F.coalesce("organic", F.lit(False)).alias("organic"))
    return nearest_by_band(items, "sku", "price_cents", "category", substitution_distance, k, CATEGORY_GAP)


NEAREST_SUBSTITUTES_SQL = """
WITH p AS (SELECT sku, category, price_cents, case_pack, coalesce(organic, false) AS organic FROM products),
d AS (SELECT q.sku, t.sku AS sub_sku,
        CASE WHEN q.category <> t.category THEN 1000 ELSE 0 END + abs(q.price_cents - t.price_cents)
        + abs(q.case_pack - t.case_pack) // 10 + CASE WHEN q.organic <> t.organic THEN 50 ELSE 0 END AS distance
      FROM p q JOIN p t ON q.sku <> t.sku),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sku ORDER BY distance, sub_sku) AS INTEGER) AS rank FROM d)
SELECT sku, rank, sub_sku, CAST(distance AS BIGINT) AS distance FROM r WHERE rank <= 2
"""


def basket_affinity(spark: SparkSession, root: str, per_mille: int = 1) -> DataFrame:
    """Items bought together: support, confidence and lift of every ordered pair in at least ``per_mille`` of 1000 baskets.

    A pair can't be more common than its rarer item, so rare items go first; what is left is a few thousand skus at
    most, however large the catalog.  Each remaining item of a basket becomes a row of its own with the items after
    it, so the pairs of a very large basket are dealt out over tasks and counted there before they are shuffled.
    """
    lines = read_table(spark, root, "scan_lines").where(F.col("sku").isNotNull() & (F.col("qty") > 0))
    path = job_dir(spark, "basket_items")
    lines.select("basket_id", "sku").distinct().write.parquet(path)
    items = spark.read.parquet(path)
    n = items.select("basket_id").distinct().count()
    sold = items.groupBy("sku").agg(F.count("*").alias("baskets")).where(F.col("baskets") * 1000 >= n * per_mille)
    baskets = items.join(sold.select("sku"), "sku").groupBy("basket_id").agg(F.array_sort(F.collect_list("sku")).alias("skus"))
    heads = baskets.select(F.posexplode("skus").alias("at", "first"), "skus").select(
        "first", F.slice("skus", F.col("at") + 2, F.size("skus")).alias("rest")).where(F.size("rest") > 0)
    pairs = heads.repartition(F.xxhash64("first", "rest")).select("first", F.explode("rest").alias("second")).groupBy("first", "second").agg(
        F.count("*").alias("baskets_together")).where(F.col("baskets_together") * 1000 >= n * per_mille)
    both = pairs.select("baskets_together", F.inline(F.array(
        F.struct(F.col("first").alias("if_sku"), F.col("second").alias("then_sku")),
        F.struct(F.col("second").alias("if_sku"), F.col("first").alias("then_sku")))))
    counted = both.join(sold.withColumnRenamed("sku", "if_sku").withColumnRenamed("baskets", "with_if"), "if_sku").join(
        sold.withColumnRenamed("sku", "then_sku").withColumnRenamed("baskets", "with_then"), "then_sku")
    together, total = F.col("baskets_together").cast("double"), F.lit(float(n))
    return counted.select("if_sku", "then_sku", "baskets_together", (together / total).alias("support"),
                          (together / F.col("with_if")).alias("confidence"),
                          (together / F.col("with_if") / (F.col("with_then") / total)).alias("lift"))


BASKET_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT basket_id, sku FROM scan_lines WHERE sku IS NOT NULL AND qty > 0),
n AS (SELECT count(DISTINCT basket_id) AS n FROM i), c AS (SELECT sku, count(*) AS k FROM i GROUP BY sku),
p AS (SELECT a.sku AS if_sku, b.sku AS then_sku, count(*) AS t FROM i a JOIN i b ON a.basket_id = b.basket_id AND a.sku <> b.sku GROUP BY ALL)
SELECT if_sku, then_sku, t AS baskets_together, t / n.n AS support, t / a.k AS confidence, (t / a.k) / (b.k / n.n) AS lift
FROM p JOIN c a ON a.sku = if_sku JOIN c b ON b.sku = then_sku CROSS JOIN n WHERE t * 1000 >= n.n
"""


def catalog_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Items probably entered more than once, by barcode or by brand, name and size, and the best seller to keep."""
    def plain(name: str):
        """One space for each run of white space, none outside; NULL where nothing is left."""
        return F.nullif(F.trim(F.regexp_replace(name, r"[\s\p{Z}]+", " ")), F.lit(""))

    products = read_table(spark, root, "products")
    barcode = F.nullif(F.regexp_replace("barcode", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""), F.lit(""))
    named = [F.lower(plain(c)) for c in ("brand", "name", "size_text")]
    links = F.array(F.array(barcode), F.array(*named))
    members = products.select(F.col("sku").alias("node"), F.explode(links).alias("link")).where(~F.exists("link", lambda part: part.isNull()))
    groups = linked_groups(members).withColumnRenamed("node", "sku")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("items")).where("items > 1")
    sales = scan_lines(spark, root, ["sku", "amount_cents"]).groupBy("sku").agg(F.sum("amount_cents").alias("sales_cents"))
    rows = groups.join(sizes, "group_id").join(sales, "sku", "left").fillna(0, ["sales_cents"])
    best = rows.groupBy("group_id").agg(F.min_by("sku", F.struct(-F.col("sales_cents"), "sku")).alias("best"))
    return rows.join(best, "group_id").select("sku", "group_id", "items", "sales_cents", (F.col("sku") == F.col("best")).alias("keep"))


CATALOG_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE n AS (SELECT sku, nullif(trim(barcode), '') AS b, nullif(lower(trim(regexp_replace(brand, '\s+', ' ', 'g'))), '') AS br,
    nullif(lower(trim(regexp_replace(name, '\s+', ' ', 'g'))), '') AS nm, nullif(lower(trim(regexp_replace(size_text, '\s+', ' ', 'g'))), '') AS sz FROM products),
e AS (SELECT x.sku AS a, y.sku AS z FROM n x JOIN n y ON x.b = y.b
      UNION SELECT x.sku, y.sku FROM n x JOIN n y ON x.br = y.br AND x.nm = y.nm AND x.sz = y.sz),
r AS (SELECT a, z FROM e UNION SELECT r.a, e.z FROM r JOIN e ON r.z = e.a),
g AS (SELECT a AS sku, min(z) AS group_id, count(DISTINCT z) AS items FROM r GROUP BY ALL HAVING count(DISTINCT z) > 1),
s AS (SELECT sku, sum(amount_cents) AS cents FROM (SELECT DISTINCT ON (line_id) * FROM scan_lines) GROUP BY ALL)
SELECT sku, group_id, items, CAST(coalesce(cents, 0) AS BIGINT) AS sales_cents,
  row_number() OVER (PARTITION BY group_id ORDER BY coalesce(cents, 0) DESC, sku) = 1 AS keep FROM g LEFT JOIN s USING (sku)
"""
