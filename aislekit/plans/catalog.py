"""Catalog jobs: scorecards, policies, backfills, labels, pack sizes and payload hygiene."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit.functions.columns import round_half_away
from aislekit.functions.jsonish import compact, parse_json, strip_nulls
from aislekit.operators.aggregates import filtered_scorecard
from aislekit.session import job_dir
from aislekit.sources.tables import read_table


def category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per category, several filtered counts and averages in one aggregation pass."""
    p = read_table(spark, root, "products")
    score, organic = F.col("health_score"), F.col("organic")
    return filtered_scorecard(p, ["category"], {
        "products": F.count(F.lit(1)),
        "organic_products": F.count_if(organic),
        "with_allergens": F.count_if(F.exists("allergens", lambda x: x.isNotNull())),
        "healthy": F.count_if(score >= 70),
        "avg_score": round_half_away(F.avg(score), 1),
        "avg_score_organic": round_half_away(F.avg(F.when(organic, score)), 1),
        "avg_score_conventional": round_half_away(F.avg(F.when(~organic, score)), 1),
    })


CATEGORY_SCORECARD_SQL = """
SELECT category, count(*) AS products, count(*) FILTER (WHERE organic) AS organic_products,
       count(*) FILTER (WHERE len(list_filter(allergens, lambda x: x IS NOT NULL)) > 0) AS with_allergens,
       count(*) FILTER (WHERE health_score >= 70) AS healthy, round(avg(health_score), 1) AS avg_score,
       round(avg(health_score) FILTER (WHERE organic), 1) AS avg_score_organic,
       round(avg(health_score) FILTER (WHERE NOT organic), 1) AS avg_score_conventional
FROM products GROUP BY category
"""

# Row-access policies of the catalog: name and the predicate that opens a row.
ROW_POLICIES = {
    "produce_team": "department = 'produce'",
    "fresh_team": "department IN ('dairy', 'bakery', 'meat_fish')",
    "organic_buyer": "organic = true",
    "premium": "price_cents >= 1000",
}


def row_policy_audit(spark: SparkSession, root: str, policies: dict[str, str] | None = None) -> DataFrame:
    """Rows each row-access policy opens, their union ('any') and rows no policy covers ('none').

    One scan with a ``count_if`` per predicate; a NULL predicate opens nothing.
    """
    policies = policies or ROW_POLICIES
    p = read_table(spark, root, "products")
    opens = {name: F.coalesce(F.expr(pred), F.lit(False)) for name, pred in policies.items()}
    any_open = F.lit(False)
    for c in opens.values():
        any_open = any_open | c
    counts = p.agg(*[F.count_if(c).alias(n) for n, c in opens.items()],
                   F.count_if(any_open).alias("any"), F.count_if(~any_open).alias("none"))
    names = [*opens, "any", "none"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {stack}) AS (policy, rows)"))


ROW_POLICY_AUDIT_SQL = """
WITH f AS (SELECT coalesce(department = 'produce', false) AS a,
                  coalesce(department IN ('dairy', 'bakery', 'meat_fish'), false) AS b,
                  coalesce(organic, false) AS c, coalesce(price_cents >= 1000, false) AS d FROM products)
SELECT 'produce_team' AS policy, count(*) FILTER (WHERE a) AS rows FROM f
UNION ALL SELECT 'fresh_team', count(*) FILTER (WHERE b) FROM f
UNION ALL SELECT 'organic_buyer', count(*) FILTER (WHERE c) FROM f
UNION ALL SELECT 'premium', count(*) FILTER (WHERE d) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE a OR b OR c OR d) FROM f
UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT (a OR b OR c OR d)) FROM f
"""

# Tree nuts and peanuts looked for in ingredient text.
NUT_WORDS = ["almond", "cashew", "hazelnut", "peanut", "pecan", "walnut"]


def catalog_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill ingredient count and nut warning, writing the catalog as a new version."""
    p = read_table(spark, root, "products")
    ing = F.col("ingredients")
    low = F.lower(ing)
    nut = F.lit(False)
    for w in NUT_WORDS:
        nut = nut | low.contains(w)
    v2 = p.withColumns({
        "ingredient_count": F.when(ing.isNotNull(), F.size(F.split(ing, ",", -1))),
        "nut_warning": F.when(ing.isNotNull(), nut),
    })
    path = job_dir(spark, "catalog_backfill") + "/catalog_v2"
    v2.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("sku", "ingredient_count", "nut_warning")


CATALOG_BACKFILL_SQL = """
SELECT sku, CAST(len(string_split(ingredients, ',')) AS INTEGER) AS ingredient_count,
  CASE WHEN ingredients IS NOT NULL THEN
    lower(ingredients) LIKE '%almond%' OR lower(ingredients) LIKE '%cashew%' OR lower(ingredients) LIKE '%hazelnut%'
    OR lower(ingredients) LIKE '%peanut%' OR lower(ingredients) LIKE '%pecan%' OR lower(ingredients) LIKE '%walnut%' END
  AS nut_warning
FROM products
"""

# Column documentation of the cost table, kept across reloads.
COST_TABLE_COMMENTS = {
    "sku": "Catalog stock-keeping unit",
    "cost_cents": "Supplier unit cost in cents",
    "case_pack": "Units per supplier case",
}


def reload_keep_comments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Carry column comments of same-named columns from ``old`` onto ``new``."""
    comments = {f.name: f.metadata.get("comment") for f in old.schema.fields if f.metadata.get("comment")}
    cols = []
    for f in new.schema.fields:
        c = F.col(f.name)
        if f.name in comments:
            c = c.alias(f.name, metadata={**f.metadata, "comment": comments[f.name]})
        cols.append(c)
    return new.select(*cols)


def cost_table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored cost table with one carrying a derived case cost; comments carry over by name."""
    p = read_table(spark, root, "products")
    base = job_dir(spark, "cost_table")
    old = p.select(*[F.col(c).alias(c, metadata={"comment": t}) for c, t in COST_TABLE_COMMENTS.items()])
    old.write.mode("overwrite").parquet(f"{base}/v1")
    stored_old = spark.read.parquet(f"{base}/v1")
    new = p.select("sku", "cost_cents", "case_pack",
                   (F.col("cost_cents") * F.col("case_pack")).alias("case_cost_cents"))
    reload_keep_comments(stored_old, new).write.mode("overwrite").parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


COST_TABLE_RELOAD_SQL = """
SELECT sku, cost_cents, case_pack, cost_cents * case_pack AS case_cost_cents FROM products
"""


def translation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check second-language labels: digit groups kept, brand present, text changed."""
    p = read_table(spark, root, "products").where(F.col("name_alt").isNotNull())

    def digits(c):
        return F.array_sort(F.regexp_extract_all(c, F.lit("([0-9]+)"), 1))

    numbers = digits(F.col("name")) == digits(F.col("name_alt"))
    brand = F.lower("name_alt").contains(F.lower("brand"))
    changed = F.lower(F.trim("name_alt")) != F.lower(F.trim("name"))
    return p.select("sku", numbers.alias("numbers_kept"), brand.alias("brand_kept"), changed.alias("changed"),
                    (numbers & brand & changed).alias("ok"))


TRANSLATION_AUDIT_SQL = """
WITH t AS (SELECT sku,
  list_sort(regexp_extract_all(name, '([0-9]+)', 1)) = list_sort(regexp_extract_all(name_alt, '([0-9]+)', 1)) AS numbers_kept,
  contains(lower(name_alt), lower(brand)) AS brand_kept,
  lower(trim(name_alt)) <> lower(trim(name)) AS changed FROM products WHERE name_alt IS NOT NULL)
SELECT *, numbers_kept AND brand_kept AND changed AS ok FROM t
"""


def _cents_to_decimal(c):
    return (c.cast("decimal(12,0)") / 100).cast("decimal(12,2)")


def unit_price_labels(spark: SparkSession, root: str) -> DataFrame:
    """Unit prices per g or ml cut toward zero at 2 decimals beside the rounded value, and the cost gap label.

    All arithmetic is on integers: cut = ``(x * 100) div size`` (truncating),
    rounded = ``(2 * x * 100 + size) div (2 * size)`` for non-negative x.
    """
    p = read_table(spark, root, "products")
    m = F.regexp_extract("size_text", r"^([0-9]+) ?(g|G|ml|ML)\z", 1)
    u = F.regexp_extract("size_text", r"^([0-9]+) ?(g|G|ml|ML)\z", 2)
    sized = p.where(F.col("size_text").rlike(r"^[0-9]+ ?(g|G|ml|ML)\z")).select(
        "sku", "price_cents", "cost_cents", m.try_cast("int").alias("size"), F.lower(u).alias("unit")).where(
        F.col("size") > 0)
    price, size = F.col("price_cents"), F.col("size")
    cut = F.expr("(price_cents * 100) div size")
    rounded = F.when(price >= 0, F.expr("(2 * price_cents * 100 + size) div (2 * size)")).otherwise(
        -F.expr("(-2 * price_cents * 100 + size) div (2 * size)"))
    gap = F.expr("((cost_cents - price_cents) * 100) div size")
    return sized.select("sku", "size", "unit", _cents_to_decimal(cut).alias("unit_label"),
                        _cents_to_decimal(rounded).alias("unit_rounded"), _cents_to_decimal(gap).alias("gap_label"))


UNIT_PRICE_LABELS_SQL = """
WITH s AS (SELECT sku, price_cents, cost_cents,
             CAST(regexp_extract(size_text, '^([0-9]+) ?(g|G|ml|ML)$', 1) AS INTEGER) AS size,
             lower(regexp_extract(size_text, '^([0-9]+) ?(g|G|ml|ML)$', 2)) AS unit
           FROM products WHERE regexp_full_match(size_text, '[0-9]+ ?(g|G|ml|ML)'))
SELECT sku, size, unit,
  CAST(trunc(CAST(price_cents AS DECIMAL(30,6)) / size * 100) / 100 AS DECIMAL(12,2)) AS unit_label,
  CAST(CAST((2 * price_cents * 100 + size) // (2 * size) AS DECIMAL(20,2)) / 100 AS DECIMAL(12,2)) AS unit_rounded,
  CAST(trunc(CAST(cost_cents - price_cents AS DECIMAL(30,6)) / size * 100) / 100 AS DECIMAL(12,2)) AS gap_label
FROM s WHERE size > 0
"""

# Pack-size grammar: an amount with a unit, or a pack count.
AMOUNT_RE = r"(\d+(?:\.\d+)?)\s*(fl\.?\s*oz|kg|mg|g|oz|lbs|lb|ml|l|qt|gal)(?![a-z])"
COUNT_RE = r"(\d+)\s*(?:x|pk|pack|ct|count)(?![a-z])"
# Unit conversions to grams or millilitres.
UNIT_FACTORS = {
    "mg": ("g", 0.001), "g": ("g", 1.0), "kg": ("g", 1000.0), "oz": ("g", 28.349523125),
    "lb": ("g", 453.59237), "lbs": ("g", 453.59237),
    "ml": ("ml", 1.0), "l": ("ml", 1000.0), "floz": ("ml", 29.5735295625), "qt": ("ml", 946.352946),
    "gal": ("ml", 3785.411784),
}


def pack_size_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Normalise free-text pack sizes to g, ml or a count; rank by price per 100 g, 100 ml or item per category."""
    p = read_table(spark, root, "products").select("sku", "category", "price_cents", "size_text")
    s = F.replace(F.lower("size_text"), F.lit("×"), F.lit("x"))
    amounts = F.regexp_extract_all(s, F.lit(AMOUNT_RE), 0)
    last_amount = F.try_element_at(amounts, F.lit(-1))
    first_count = F.try_element_at(F.regexp_extract_all(s, F.lit(COUNT_RE), 1), F.lit(1))
    x = p.select("sku", "category", "price_cents", s.alias("s"), last_amount.alias("amt"),
                 first_count.alias("first_count"))
    # everything up to the end of the last amount, less that amount
    upto = F.array_join(F.regexp_extract_all("s", F.lit("(?s).*?" + AMOUNT_RE), 0), "")
    prefix = upto.substr(F.lit(1), F.length(upto) - F.length("amt"))
    x = x.withColumn("cnt_before", F.try_element_at(F.regexp_extract_all(prefix, F.lit(COUNT_RE), 1), F.lit(1)))
    num = F.regexp_extract("amt", AMOUNT_RE, 1).cast("double")
    unit_raw = F.regexp_replace(F.regexp_extract("amt", AMOUNT_RE, 2), r"[.\s]", "")
    unit_map = F.create_map(*[F.lit(v) for k, (u, _) in UNIT_FACTORS.items() for v in (k, u)])
    factor_map = F.create_map(*[F.lit(v) for k, (_, f) in UNIT_FACTORS.items() for v in (k, f)])
    total = num * factor_map[unit_raw] * F.coalesce(F.col("cnt_before").cast("double"), F.lit(1.0))
    y = x.select(
        "sku", "category", "price_cents",
        F.when(F.col("amt").isNotNull(), F.floor(total + 0.5)).when(
            F.col("first_count").isNotNull(), F.col("first_count").try_cast("bigint")).alias("base_qty"),
        F.when(F.col("amt").isNotNull(), unit_map[unit_raw]).when(
            F.col("first_count").isNotNull(), F.lit("ct")).alias("unit"))
    q = F.col("base_qty")
    price_per = F.when(q != 0, F.when(F.col("unit") == "ct", F.col("price_cents") / q).otherwise(
        F.col("price_cents") * 100.0 / q))
    y = y.withColumn("price_per", price_per)
    w = Window.partitionBy("category", "unit").orderBy(F.col("price_per").asc_nulls_last(), F.col("sku"))
    return y.select("sku", "category", F.col("base_qty").cast("bigint").alias("base_qty"), "unit", "price_per",
                    F.when(F.col("unit").isNotNull(), F.row_number().over(w)).cast("int").alias("rank"))


# Token estimate pieces: a run of ASCII letters, one digit, or one other non-space mark.
TOKEN_PIECE_RE = r"(?U)[A-Za-z]+|\d|[^\sA-Za-z\d]"


def token_estimate(text):
    """Estimated prompt tokens: ceil(len/4) per letter run, 1 per digit or other mark."""
    pieces = F.regexp_extract_all(text, F.lit(TOKEN_PIECE_RE), 0)
    return F.aggregate(pieces, F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(
        x.rlike("^[A-Za-z]+$"), F.ceil(F.length(x) / 4)).otherwise(F.lit(1)).cast("bigint"))


def token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Estimated prompt tokens per shelf-blurb template over the whole catalog, and the short template's saving."""
    p = read_table(spark, root, "products")
    def e(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    short = F.concat(e("name"), F.lit(": "), e("size_text"))
    verbose = F.concat(F.lit("Write a friendly shelf blurb for "), e("name"), F.lit(" by "), e("brand"),
                       F.lit(", size "), e("size_text"), F.lit(", in the "), e("category"), F.lit(" aisle, priced "),
                       e("price_cents"), F.lit(" cents."))
    per = p.select(token_estimate(short).alias("s"), token_estimate(verbose).alias("v"))
    t = per.agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("ts"), F.max("s").alias("ms"),
                F.sum("v").alias("tv"), F.max("v").alias("mv"))
    saving = round_half_away(100 * (1 - F.col("ts") / F.col("tv")), 1)
    return t.select(F.expr("stack(2, 'short', n, ts, ms, 'verbose', n, tv, mv) AS (template, prompts, tokens, max_tokens)"),
                    saving.alias("_saving")).select(
        "template", "prompts", F.col("tokens").cast("bigint").alias("tokens"),
        F.col("max_tokens").cast("bigint").alias("max_tokens"),
        F.when(F.col("template") == "short", F.col("_saving")).alias("saving_pct"))


_SLIM_SCHEMA = T.StructType([
    T.StructField("slim", T.StringType()), T.StructField("null_members", T.IntegerType()),
    T.StructField("null_items", T.IntegerType()), T.StructField("bytes_after", T.IntegerType()),
])


@F.pandas_udf(_SLIM_SCHEMA)
def _slim_payloads(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for t in texts:
        ok, v = parse_json(t)
        if not ok:
            rows.append((None, None, None, None))
            continue
        slim, members, items = strip_nulls(v)
        text = compact(slim)
        rows.append((text, members, items, len(text.encode("utf-8"))))
    return pd.DataFrame(rows, columns=["slim", "null_members", "null_items", "bytes_after"])


def payload_slimming(spark: SparkSession, root: str) -> DataFrame:
    """Strip JSON nulls recursively from catalog attribute payloads and report what was removed.

    Open-schema JSON has no column type to parse into, so the walk runs in an
    Arrow-batched pandas UDF, one payload at a time, inside Spark tasks.
    """
    p = read_table(spark, root, "products").select("sku", "attrs")
    r = p.select("sku", "attrs", _slim_payloads("attrs").alias("r"))
    ok = F.col("r.slim").isNotNull()
    return r.select(
        "sku", F.col("r.slim").alias("slim"), F.col("r.null_members").alias("null_members"),
        F.col("r.null_items").alias("null_items"),
        F.when(ok, (F.col("r.null_members") + F.col("r.null_items")) == 0).alias("complete"),
        F.when(ok, F.octet_length("attrs")).cast("int").alias("bytes_before"),
        F.col("r.bytes_after").alias("bytes_after"))


# Badge lexicon: a badge is predicted when the lower-cased ingredients contain (or lack) these words.
BADGE_CONTAINS = {"organic": ["organic"], "high_protein": ["protein"]}
BADGE_LACKS = {"vegan": ["milk", "egg", "cream", "fish", "honey"], "gluten_free": ["wheat", "barley", "oats", "rye"]}


def predicted_badges(ingredients):
    """Badges predicted from ingredient text by the lexicon; NULL text predicts none."""
    low = F.lower(ingredients)
    picks = []
    for badge, words_ in BADGE_CONTAINS.items():
        cond = F.lit(False)
        for w in words_:
            cond = cond | low.contains(w)
        picks.append(F.when(cond, F.lit(badge)))
    for badge, words_ in BADGE_LACKS.items():
        cond = F.lit(True)
        for w in words_:
            cond = cond & ~low.contains(w)
        picks.append(F.when(cond, F.lit(badge)))
    return F.when(ingredients.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*picks), lambda x: x.isNotNull()))


def badge_multilabel_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Predict shelf badges from ingredients with a lexicon and score them against staff badges (micro averages)."""
    from aislekit.operators.metrics import multilabel_metrics

    p = read_table(spark, root, "products").where(F.col("badges").isNotNull()).select(
        predicted_badges(F.col("ingredients")).alias("pred"), F.col("badges").alias("actual"))
    return multilabel_metrics(p, "pred", "actual")


BADGE_MULTILABEL_METRICS_SQL = """
WITH p AS (SELECT list_distinct(badges) AS a, CASE WHEN ingredients IS NULL THEN [] ELSE list_filter([
    CASE WHEN contains(lower(ingredients), 'organic') THEN 'organic' END,
    CASE WHEN contains(lower(ingredients), 'protein') THEN 'high_protein' END,
    CASE WHEN NOT (contains(lower(ingredients), 'milk') OR contains(lower(ingredients), 'egg') OR contains(lower(ingredients), 'cream')
              OR contains(lower(ingredients), 'fish') OR contains(lower(ingredients), 'honey')) THEN 'vegan' END,
    CASE WHEN NOT (contains(lower(ingredients), 'wheat') OR contains(lower(ingredients), 'barley') OR contains(lower(ingredients), 'oats')
              OR contains(lower(ingredients), 'rye')) THEN 'gluten_free' END], lambda x: x IS NOT NULL) END AS p
           FROM products WHERE badges IS NOT NULL),
m AS (SELECT count(*) AS items, sum(len(list_intersect(p, a))) AS tp,
             sum(len(list_filter(p, lambda x: NOT list_contains(a, x)))) AS fp,
             sum(len(list_filter(a, lambda x: NOT list_contains(p, x)))) AS fn,
             count(*) FILTER (WHERE list_sort(p) = list_sort(a)) AS exact_matches FROM p),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM m)
SELECT items, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1, exact_matches FROM r
"""
