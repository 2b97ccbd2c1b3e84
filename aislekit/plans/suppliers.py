"""Supplier jobs: deliveries against trading terms, recalls, and new costs from price sheets."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit.plans.stock import booking_decisions
from aislekit.session import job_dir, lasting_dir
from aislekit.sources.tables import distinct_by, read_table, scan_lines
from aislekit.streaming.publish import PartitionedTable

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
SPACE = r"[\s\p{Z}]+"
DELIVERY_TIMES = SPACE.join([rf"(?i)({'|'.join(WEEKDAYS)})", "and", f"({'|'.join(WEEKDAYS)})", "before", "(1[01]|[1-9]):00", "AM"])


def delivery_terms_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check every delivery against the delivery days and hour in its supplier's terms in force that day.

    The few dated statements of a supplier travel as one array, so each delivery finds its own without a range join.
    """
    found = [F.regexp_extract("text", DELIVERY_TIMES, i) for i in (1, 2, 3)]
    days = F.array(*map(F.lit, WEEKDAYS))
    pages = read_table(spark, root, "supplier_terms").select(
        "supplier_id", "valid_from", "terms_page_id", *(c.alias(n) for c, n in zip(found, ("one", "other", "hour"))))
    terms = pages.where("hour != '' AND valid_from IS NOT NULL").groupBy("supplier_id").agg(
        F.collect_set(F.struct("valid_from", "terms_page_id", "one", "other", "hour")).alias("terms"))
    deliveries = read_table(spark, root, "receipt_lines").groupBy("delivery_id", "supplier_id").agg(F.min("received_at").alias("received_at"))
    day = F.to_date("received_at")
    judged = deliveries.join(terms, "supplier_id", "left").withColumn(
        "t", F.array_max(F.filter("terms", lambda t: t.valid_from <= day)))
    weekday = F.element_at(days, F.weekday("received_at") + 1)
    verdict = (F.when(F.col("t").isNull(), "no_terms")
               .when(~weekday.isin(F.lower("t.one"), F.lower("t.other")), "wrong_day")
               .when(F.hour("received_at") >= F.col("t.hour").cast("int"), "late").otherwise("ok"))
    return judged.select("delivery_id", "supplier_id", "received_at", F.col("t.terms_page_id").alias("terms_page_id"), verdict.alias("verdict"))


DELIVERY_TERMS_AUDIT_SQL = r"""
WITH p AS (SELECT supplier_id, valid_from, terms_page_id, regexp_extract(text,
    '(?i)((?:mon|tues|wednes|thurs|fri|satur|sun)day)\s+and\s+((?:mon|tues|wednes|thurs|fri|satur|sun)day)\s+before\s+(1[01]|[1-9]):00\s+AM',
    ['one', 'other', 'hour']) AS t FROM supplier_terms),
d AS (SELECT delivery_id, supplier_id, min(received_at) AS received_at FROM receipt_lines GROUP BY ALL),
j AS (SELECT d.*, terms_page_id, t, row_number() OVER (PARTITION BY delivery_id, d.supplier_id ORDER BY valid_from DESC NULLS LAST, terms_page_id DESC) AS r
      FROM d LEFT JOIN p ON p.supplier_id = d.supplier_id AND t.hour <> '' AND valid_from <= CAST(received_at AS DATE))
SELECT delivery_id, supplier_id, received_at, terms_page_id,
  CASE WHEN terms_page_id IS NULL THEN 'no_terms'
       WHEN lower(dayname(received_at)) NOT IN (lower(t.one), lower(t.other)) THEN 'wrong_day'
       WHEN hour(received_at) >= CAST(t.hour AS INTEGER) THEN 'late' ELSE 'ok' END AS verdict FROM j WHERE r = 1
"""


def recall_trace(spark: SparkSession, root: str) -> DataFrame:
    """For every delivered batch: units sold while it was on sale, members to warn and baskets without a member.

    A sale belongs to the latest arrival of its item at its store.  The arrival times of an item at a store travel as
    one array, so sales are joined once by store and item.  The members to warn are written as a list of their own.
    """
    lines = distinct_by(read_table(spark, root, "receipt_lines"), ["delivery_id", "attempt", "line_no"])
    booked = booking_decisions(lines, read_table(spark, root, "products").select("sku"), None).where("status = 'booked'")
    item = ["store_id", "sku"]
    batches = lines.join(booked.select("delivery_id", "attempt"), ["delivery_id", "attempt"]).groupBy("delivery_id", *item).agg(
        F.min("received_at").alias("received_at"), F.sum("qty").cast("bigint").alias("units"))
    arrivals = batches.groupBy(*item).agg(F.collect_set("received_at").alias("arrivals"))
    sales = scan_lines(spark, root, [*item, "scanned_at", "customer_id", "basket_id", "qty"], where=F.col("qty") > 0)
    placed = sales.join(arrivals, item).withColumn(
        "received_at", F.array_max(F.filter("arrivals", lambda t: t <= F.col("scanned_at")))).where("received_at IS NOT NULL")
    # one row per member, or per basket without one
    path = job_dir(spark, "recall_buyers")
    placed.groupBy(*item, "received_at", "customer_id", F.when(F.col("customer_id").isNull(), F.col("basket_id")).alias("basket_id")).agg(
        F.sum("qty").alias("bought")).write.parquet(f"{path}/buyers")
    buyers = spark.read.parquet(f"{path}/buyers")
    batches.join(buyers.where("customer_id IS NOT NULL"), [*item, "received_at"]).select(
        "delivery_id", *item, "customer_id", "bought").write.parquet(f"{path}/warnings")
    sold = buyers.groupBy(*item, "received_at").agg(
        F.sum("bought").alias("sold_units"), F.count("customer_id").alias("members"), F.count("basket_id").alias("anonymous_baskets"))
    return batches.join(sold, [*item, "received_at"], "left").fillna(0, ["sold_units", "members", "anonymous_baskets"]).select(
        "delivery_id", *item, "received_at", "units", "sold_units", "members", "anonymous_baskets")


RECALL_TRACE_SQL = """
WITH l AS (SELECT DISTINCT ON (delivery_id, attempt, line_no) * FROM receipt_lines),
a AS (SELECT delivery_id, min(attempt) AS attempt FROM (
        SELECT delivery_id, attempt FROM l GROUP BY ALL
        HAVING bool_and(coalesce(qty > 0, false) AND sku IN (SELECT sku FROM products))) GROUP BY ALL),
b AS (SELECT delivery_id, store_id, sku, min(received_at) AS received_at, CAST(sum(qty) AS BIGINT) AS units
      FROM l JOIN a USING (delivery_id, attempt) GROUP BY ALL),
u AS (SELECT *, (SELECT min(received_at) FROM b x WHERE x.store_id = b.store_id AND x.sku = b.sku AND x.received_at > b.received_at) AS gone FROM b),
s AS (SELECT DISTINCT ON (line_id) * FROM scan_lines WHERE qty > 0)
SELECT delivery_id, u.store_id, u.sku, received_at, units, CAST(coalesce(sum(qty), 0) AS BIGINT) AS sold_units,
  count(DISTINCT customer_id) AS members, count(DISTINCT basket_id) FILTER (WHERE customer_id IS NULL) AS anonymous_baskets
FROM u LEFT JOIN s ON s.store_id = u.store_id AND s.sku = u.sku AND scanned_at >= received_at AND (gone IS NULL OR scanned_at < gone)
GROUP BY ALL
"""


@F.pandas_udf(T.ArrayType(T.StringType()))
def sheet_words(markup: pd.Series) -> pd.Series:
    """The words of a row of markup: tags are gaps, character references are decoded."""
    return markup.map(lambda m: html.unescape(re.sub("<[^>]*>", " ", m or "")).split())


def sheet_offers(sheets: DataFrame, known_skus: DataFrame) -> DataFrame:
    """(row_id, supplier_id, sheet_date, sku, cost_cents) of price sheet rows that name a known item.

    The item is the first word that is a known sku.  The last word is the price of a case, and the word before the
    last ``x`` the units in it; where either is missing, ``cost_cents`` is NULL.
    """
    rows = sheets.select("row_id", "supplier_id", "sheet_date", sheet_words("html").alias("words"))
    last = F.try_element_at("words", F.lit(-1))
    case = F.when(last.rlike(r"^\$?[0-9]{1,4}\.[0-9]{2}\z"), F.regexp_replace(last, "[^0-9]", "").cast("bigint"))
    x = F.array_position(F.reverse("words"), F.lit("x"))
    word = F.when((x > 0) & (x < F.size("words")), F.element_at("words", (-x - 1).cast("int")))
    units = F.when(word.rlike(r"^0*[1-9][0-9]{0,3}\z"), word.try_cast("bigint"))
    priced = rows.withColumns({"case": case, "units": units}).withColumn("cost_cents", F.expr("(2 * case + units) div (2 * units)"))
    named = priced.select("row_id", "supplier_id", "sheet_date", "cost_cents", F.posexplode("words").alias("at", "sku")).join(known_skus, "sku")
    return named.groupBy("row_id").agg(F.min_by(F.struct("supplier_id", "sheet_date", "sku", "cost_cents"), "at").alias("o")).select("row_id", "o.*")


def supplier_cost_update(spark: SparkSession, root: str) -> DataFrame:
    """Put the newest price sheets into effect, and tell which items then miss the target margin of a quarter.

    Writes the whole new cost table, which a rerun replaces, and a side table of rows with an item but no usable price.
    """
    products = read_table(spark, root, "products").select("sku", "cost_cents", "price_cents")
    path = job_dir(spark, "sheet_offers")
    sheet_offers(read_table(spark, root, "supplier_sheets"), products.select("sku")).write.parquet(f"{path}/rows")
    offers = spark.read.parquet(f"{path}/rows")
    offers.where("cost_cents IS NULL").write.parquet(f"{path}/unpriced")
    newest = offers.where("cost_cents IS NOT NULL").groupBy("sku").agg(
        F.max_by(F.struct("supplier_id", "sheet_date", F.col("cost_cents").alias("new_cost_cents")), F.struct("sheet_date", "row_id")).alias("o")).select("sku", "o.*")
    costs = PartitionedTable(spark, lasting_dir(spark, "item_costs", root), "sku string, cost_cents bigint", F.lit(0))
    costs.replace(costs.next_batch(), products.join(newest, "sku", "left").select("sku", F.coalesce("new_cost_cents", "cost_cents").alias("cost_cents")),
                  lambda stored, new: new)
    return newest.join(products, "sku").select(
        "sku", "supplier_id", "sheet_date", F.col("cost_cents").alias("old_cost_cents"), "new_cost_cents",
        ((F.col("price_cents") - F.col("new_cost_cents")) * 4 < F.col("price_cents")).alias("below_target"))
