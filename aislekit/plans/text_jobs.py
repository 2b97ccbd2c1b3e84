"""Text jobs: till-text parsing and matching, catalog search, review tagging and feedback digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions.columns import round_half_away
from aislekit.functions.text import trigrams, words
from aislekit.operators.search import cosine_top_k, shared_term_ranking, trigram_cosine_best
from aislekit.sources.tables import read_table, scan_lines


def receipt_line_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Match each distinct printed till line to its closest catalog name by character-trigram cosine.

    Returns the best sku, its score and its margin over the runner-up (which
    may be any zero-score sku); texts sharing no trigram get the lowest sku
    with score 0.
    """
    texts = read_table(spark, root, "scan_lines").select("till_text").where(
        F.col("till_text").isNotNull() & (F.col("till_text") != "")).distinct()
    names = read_table(spark, root, "products").select("sku", "name")
    best = trigram_cosine_best(texts, "till_text", "till_text", names, "sku", "name")
    cat = names.agg(F.min("sku").alias("_lowest"), F.count(F.lit(1)).alias("_n")).first()
    j = texts.join(best, "till_text", "left").withColumn("_lowest", F.lit(cat["_lowest"])).withColumn(
        "_n", F.lit(cat["_n"]))
    second = F.when(F.col("matched") >= 2, F.col("second")).when(F.col("_n") >= 2, F.lit(0.0))
    margin = F.when(second.isNull(), F.col("score")).otherwise(F.col("score") - second)
    return j.select("till_text", F.coalesce("best", "_lowest").alias("sku"),
                    round_half_away(F.coalesce("score", F.lit(0.0)), 4).alias("score"),
                    round_half_away(F.coalesce(margin, F.lit(0.0)), 4).alias("margin"))


WEIGHED_RE = r"^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})\z"
MULTI_RE = r"^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})\z"
SINGLE_RE = r"^(.+?) (\d+\.\d{2})\z"


def receipt_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Turn printed till text into packed, weighed or unparsed items; weighed amounts round half up.

    A printed number too long for its column is NULL.
    """
    lines = scan_lines(spark, root, ["till_text"])
    t = F.col("till_text")

    def g(rx, i):
        return F.regexp_extract(t, rx, i)

    weighed, multi, single = t.rlike(WEIGHED_RE), t.rlike(MULTI_RE), t.rlike(SINGLE_RE)
    def cents(c):
        return (c.try_cast("decimal(12,2)") * 100).try_cast("bigint")

    kg = g(WEIGHED_RE, 2).try_cast("decimal(9,3)")
    wprice = g(WEIGHED_RE, 3).try_cast("decimal(10,2)")
    out = lines.select(
        "line_id",
        F.when(weighed, "weighed").when(multi | single, "packed").otherwise("unparsed").alias("kind"),
        F.when(weighed, g(WEIGHED_RE, 1)).when(multi, g(MULTI_RE, 1)).when(single, g(SINGLE_RE, 1)).alias("name"),
        F.when(weighed, F.lit(1)).when(multi, g(MULTI_RE, 2).try_cast("int")).when(single, F.lit(1)).alias("qty"),
        F.when(weighed, kg).alias("kg"),
        F.when(weighed, wprice).when(multi, g(MULTI_RE, 3).try_cast("decimal(10,2)")).when(
            single, g(SINGLE_RE, 2).try_cast("decimal(10,2)")).alias("unit_price"),
        F.when(weighed, (F.round(kg * wprice, 2) * 100).try_cast("bigint"))
        .when(multi, (g(MULTI_RE, 2).try_cast("decimal(20,0)") * g(MULTI_RE, 3).try_cast("decimal(10,2)") * 100).try_cast("bigint"))
        .when(single, cents(g(SINGLE_RE, 2))).alias("amount_cents"),
        F.when(weighed, cents(g(WEIGHED_RE, 4))).when(multi, cents(g(MULTI_RE, 4))).when(
            single, cents(g(SINGLE_RE, 2))).alias("printed_cents"),
    )
    return out


RECEIPT_LINE_ITEMS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (line_id) line_id, till_text AS t FROM scan_lines),
m AS (SELECT line_id, t,
  regexp_full_match(t, '(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})') AS w,
  regexp_full_match(t, '(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})') AS mu,
  regexp_full_match(t, '(.+?) (\d+\.\d{2})') AS si FROM l)
SELECT line_id,
  CASE WHEN w THEN 'weighed' WHEN mu OR si THEN 'packed' ELSE 'unparsed' END AS kind,
  CASE WHEN w THEN regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 1)
       WHEN mu THEN regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 1)
       WHEN si THEN regexp_extract(t, '^(.+?) (\d+\.\d{2})$', 1) END AS name,
  CASE WHEN w THEN 1 WHEN mu THEN CAST(regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 2) AS INTEGER)
       WHEN si THEN 1 END AS qty,
  CASE WHEN w THEN CAST(regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 2) AS DECIMAL(9,3)) END AS kg,
  CASE WHEN w THEN CAST(regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 3) AS DECIMAL(10,2))
       WHEN mu THEN CAST(regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 3) AS DECIMAL(10,2))
       WHEN si THEN CAST(regexp_extract(t, '^(.+?) (\d+\.\d{2})$', 2) AS DECIMAL(10,2)) END AS unit_price,
  CASE WHEN w THEN CAST(round(CAST(regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 2) AS DECIMAL(9,3))
                  * CAST(regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 3) AS DECIMAL(10,2)), 2) * 100 AS BIGINT)
       WHEN mu THEN CAST(CAST(regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 2) AS BIGINT)
                  * CAST(regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 3) AS DECIMAL(10,2)) * 100 AS BIGINT)
       WHEN si THEN CAST(CAST(regexp_extract(t, '^(.+?) (\d+\.\d{2})$', 2) AS DECIMAL(12,2)) * 100 AS BIGINT) END AS amount_cents,
  CASE WHEN w THEN CAST(CAST(regexp_extract(t, '^(.+?) (\d+\.\d{3}) kg @ (\d+\.\d{2})/kg (\d+\.\d{2})$', 4) AS DECIMAL(12,2)) * 100 AS BIGINT)
       WHEN mu THEN CAST(CAST(regexp_extract(t, '^(.+?) (\d+) @ (\d+\.\d{2}) (\d+\.\d{2})$', 4) AS DECIMAL(12,2)) * 100 AS BIGINT)
       WHEN si THEN CAST(CAST(regexp_extract(t, '^(.+?) (\d+\.\d{2})$', 2) AS DECIMAL(12,2)) * 100 AS BIGINT) END AS printed_cents
FROM m
"""

# Words dropped from shopper searches and catalog text before matching.
STOP_WORDS = ["a", "an", "for", "the", "my", "to", "of", "in", "on", "and", "after", "one", "each", "from", "that"]
SEARCH_WORD = r"[a-z0-9'\-]+"


def _search_words(c):
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.array_except(words(c, SEARCH_WORD), stop)


def keyword_search(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Rank catalog items for each shopper search by distinct shared words after stop words (top 3)."""
    queries = read_table(spark, root, "web_orders").select(F.explode("searches").alias("query")).where(
        F.col("query").isNotNull()).distinct()
    docs = read_table(spark, root, "products").select(
        "sku", F.concat(F.col("name"), F.lit(" "), F.coalesce("ingredients", F.lit(""))).alias("doc"))
    ranked = shared_term_ranking(queries, "query", _search_words(F.col("query")), docs, "sku",
                                 _search_words(F.col("doc")), k)
    return ranked.select("query", "rank", "sku", "score")


KEYWORD_SEARCH_SQL = r"""
WITH q AS (SELECT DISTINCT unnest(searches) AS query FROM web_orders),
qw AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[a-z0-9''\-]+')) AS w FROM q WHERE query IS NOT NULL),
d AS (SELECT sku, name || ' ' || coalesce(ingredients, '') AS doc FROM products),
dw AS (SELECT DISTINCT sku, unnest(regexp_extract_all(lower(doc), '[a-z0-9''\-]+')) AS w FROM d),
s AS (SELECT query, sku, CAST(count(*) AS INTEGER) AS score FROM qw JOIN dw USING (w)
      WHERE w NOT IN ('a','an','for','the','my','to','of','in','on','and','after','one','each','from','that') GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, sku) AS INTEGER) AS rank FROM s)
SELECT query, rank, sku, score FROM r WHERE rank <= 3
"""

# Problem keywords for shopper comments; keywords over 3 letters also match as word prefixes.
PROBLEM_KEYWORDS = ["bad", "broken", "damage", "spoil", "rotten", "expire", "mold", "leak", "wrong", "missing",
                    "stale", "late", "rude", "refund", "pricey", "smell"]


def keywords_hit(text: F.Column, keywords=PROBLEM_KEYWORDS) -> F.Column:
    """Sorted distinct keywords that some word of ``text`` equals, or starts with when the keyword has over 3 letters."""
    ws = words(text, "[a-z]+")
    kws = F.array(*[F.lit(k) for k in sorted(set(keywords))])
    return F.filter(kws, lambda k: F.exists(ws, lambda w: (w == k) | ((F.length(k) > 3) & w.startswith(k))))


def review_keyword_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Flag shopper comments that report a problem by keyword, and list the keywords hit."""
    fb = read_table(spark, root, "feedback").select("comment_id", "text")
    hits = keywords_hit(F.col("text"))
    return fb.select("comment_id", (F.size(hits) > 0).alias("flagged"),
                     F.coalesce(hits, F.array().cast("array<string>")).alias("keywords"))


REVIEW_KEYWORD_TAGGING_SQL = """
WITH k AS (SELECT ['bad','broken','damage','expire','late','leak','missing','mold','pricey','refund','rotten','rude',
                   'smell','spoil','stale','wrong'] AS kws),
t AS (SELECT comment_id, regexp_extract_all(lower(text), '[a-z]+') AS ws FROM feedback),
h AS (SELECT comment_id, list_filter(kws, lambda kw: len(list_filter(ws, lambda w: w = kw OR (length(kw) > 3 AND starts_with(w, kw)))) > 0) AS hit
      FROM t, k)
SELECT comment_id, len(hit) > 0 AS flagged, hit AS keywords FROM h
"""


def review_triage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, accuracy and F1 of the keyword flag against staff problem labels, per department and overall."""
    from aislekit.operators.metrics import binary_metrics

    fb = read_table(spark, root, "feedback").select(
        "department", "problem", F.coalesce(F.size(keywords_hit(F.col("text"))) > 0, F.lit(False)).alias("flagged"))
    return binary_metrics(fb, "flagged", "problem", ["department"])


REVIEW_TRIAGE_METRICS_SQL = """
WITH k AS (SELECT ['bad','broken','damage','expire','late','leak','missing','mold','pricey','refund','rotten','rude',
                   'smell','spoil','stale','wrong'] AS kws),
t AS (SELECT department, problem, regexp_extract_all(lower(text), '[a-z]+') AS ws FROM feedback),
f AS (SELECT department, problem, len(list_filter(kws, lambda kw: len(list_filter(ws, lambda w: w = kw OR (length(kw) > 3 AND starts_with(w, kw)))) > 0)) > 0 AS p FROM t, k),
c AS (SELECT department, count(*) AS n, count(*) FILTER (WHERE p AND problem) AS tp, count(*) FILTER (WHERE p AND NOT problem) AS fp,
             count(*) FILTER (WHERE NOT p AND problem) AS fn, count(*) FILTER (WHERE NOT p AND NOT problem) AS tn
      FROM f GROUP BY GROUPING SETS ((department), ())),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy FROM c)
SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def feedback_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per department: comments, top issue (if mentioned at least twice), most common sentiment,
    any out-of-stock report and mean rating.  Label counts are a small second-level aggregate."""
    fb = read_table(spark, root, "feedback")
    base = fb.groupBy("department").agg(
        F.count(F.lit(1)).alias("comments"), F.bool_or("out_of_stock").alias("any_out_of_stock"),
        round_half_away(F.avg("rating"), 2).alias("avg_rating"))

    def top(label):
        c = fb.where(F.col(label).isNotNull()).groupBy("department", label).agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("department").orderBy(F.col("n").desc(), F.col(label))
        return c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")

    issue = top("issue").withColumnRenamed("n", "issue_n")
    sent = top("sentiment").select("department", "sentiment")
    j = base.join(issue, "department", "left").join(sent, "department", "left")
    has = F.coalesce(F.col("issue_n"), F.lit(0)) >= 2
    return j.select("department", "comments", F.when(has, F.col("issue")).otherwise("none").alias("top_issue"),
                    F.when(has, F.col("issue_n")).otherwise(F.lit(0)).cast("bigint").alias("top_issue_comments"),
                    "sentiment", "any_out_of_stock", "avg_rating")


FEEDBACK_DIGEST_SQL = """
WITH i AS (SELECT DISTINCT ON (department) department, issue, count(*) AS n FROM feedback WHERE issue IS NOT NULL
           GROUP BY ALL ORDER BY department, n DESC, issue),
s AS (SELECT DISTINCT ON (department) department, sentiment FROM feedback WHERE sentiment IS NOT NULL
      GROUP BY department, sentiment ORDER BY department, count(*) DESC, sentiment),
b AS (SELECT department, count(*) AS comments, bool_or(out_of_stock) AS any_out_of_stock, round(avg(rating), 2) AS avg_rating
      FROM feedback GROUP BY 1)
SELECT b.department, comments, CASE WHEN coalesce(i.n, 0) >= 2 THEN i.issue ELSE 'none' END AS top_issue,
       CASE WHEN coalesce(i.n, 0) >= 2 THEN i.n ELSE 0 END AS top_issue_comments, s.sentiment, any_out_of_stock, avg_rating
FROM b LEFT JOIN i USING (department) LEFT JOIN s USING (department)
"""


def catalog_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Count shopper comments that contain each catalog brand literally, ignoring case.

    Substring search without a cross product: a brand is indexed by its first
    ``k = min(3, len)`` characters and each comment by all its ``k``-grams, so
    the equi-join only pairs a comment with brands that could occur in it;
    ``contains`` then confirms.
    """
    brands = read_table(spark, root, "products").select("brand").distinct().where(F.length("brand") > 0)
    brands = brands.withColumn("_low", F.lower("brand")).withColumn("_k", F.least(F.length("_low"), F.lit(3)))
    brands = brands.withColumn("_key", F.col("_low").substr(F.lit(1), F.col("_k")))
    fb = read_table(spark, root, "feedback").select("comment_id", "store_id", F.lower("text").alias("_t"))
    lengths = sorted(r[0] for r in brands.select("_k").distinct().collect())
    grams = (fb.withColumn("_k", F.explode(F.array(*[F.lit(k) for k in lengths])))
             .where(F.length("_t") >= F.col("_k"))
             .select("comment_id", "store_id", "_t", "_k",
                     F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("_t") - F.col("_k") + 1),
                                                            lambda i: F.col("_t").substr(i, F.col("_k"))))).alias("_key")))
    hits = grams.join(brands, ["_k", "_key"]).where(F.col("_t").contains(F.col("_low"))).select(
        "brand", "comment_id", "store_id").distinct()
    counts = hits.groupBy("brand").agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("store_id").alias("stores"))
    return brands.select("brand").join(counts, "brand", "left").select(
        "brand", F.coalesce("comments", F.lit(0)).alias("comments"), F.coalesce("stores", F.lit(0)).alias("stores"))


CATALOG_MENTIONS_SQL = """
WITH b AS (SELECT DISTINCT brand FROM products WHERE length(brand) > 0)
SELECT b.brand, count(f.comment_id) AS comments, count(DISTINCT f.store_id) AS stores
FROM b LEFT JOIN feedback f ON contains(lower(f.text), lower(b.brand)) GROUP BY 1
"""


def vector_search_rerank(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Retrieve the top five catalog items per shopper search by vector similarity, then rerank them.

    Vectors are sparse character-trigram counts of the search and of the
    item's name and ingredients (robust to case, spacing and typos); the
    retrieval is an exact cosine top-k over an inverted-index join.  The
    second score is the number of distinct shared words after stop words;
    the rerank orders by it, then by similarity, then sku.
    """
    queries = read_table(spark, root, "web_orders").select(F.explode("searches").alias("query")).where(
        F.col("query").isNotNull()).distinct()
    docs = read_table(spark, root, "products").select(
        "sku", F.concat(F.col("name"), F.lit(" "), F.coalesce("ingredients", F.lit(""))).alias("doc"))
    top = cosine_top_k(queries, "query", trigrams(F.col("query")), docs, "sku", trigrams(F.col("doc")), k)
    words_q = queries.select("query", F.array_distinct(_search_words(F.col("query"))).alias("qw"))
    words_d = docs.select("sku", F.array_distinct(_search_words(F.col("doc"))).alias("dw"))
    j = top.join(words_q, "query").join(words_d, "sku").withColumn(
        "rerank_score", F.size(F.array_intersect("qw", "dw")).cast("int"))
    w = Window.partitionBy("query").orderBy(F.col("rerank_score").desc(), F.col("similarity").desc(), F.col("sku"))
    return j.select("query", "retrieve_rank", F.row_number().over(w).cast("int").alias("rerank"), "sku",
                    "similarity", "rerank_score")
