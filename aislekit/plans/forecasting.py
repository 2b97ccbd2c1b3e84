"""Forecasting and anomaly jobs over every store-department (or store-sku) daily series."""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions.columns import day_of, iso_weekday
from aislekit.operators.joins import as_of_latest, join_null_safe
from aislekit.operators.timeseries import best_mean_shift, centred_mean, dense_days, erfc
from aislekit.sources.tables import distinct_by, read_table, scan_lines

SPAN = (dt.date(2025, 1, 6), dt.date(2027, 1, 3))
HOLDOUT = (dt.date(2026, 12, 7), dt.date(2027, 1, 3))
LAST_WEEK = (dt.date(2026, 11, 30), dt.date(2026, 12, 6))
LAST_4_WEEKS = (dt.date(2026, 11, 9), dt.date(2026, 12, 6))
IDS = ["store_id", "department"]


def department_points(spark: SparkSession, root: str, *spans: tuple[dt.date, dt.date]) -> DataFrame:
    """(store_id, department, day, value): units of a department's lines per store and day.

    Lines are de-duplicated, joined to the catalog and aggregated to one point
    per series and day before any window touches them.  With ``spans``, only
    lines of those days (ends included) are read.
    """
    at = F.col("scanned_at")
    inside = [(at >= F.lit(first).cast("timestamp_ntz")) & (at < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
              for first, last in spans]
    lines = scan_lines(spark, root, ["sku", "store_id", "scanned_at", "qty"],
                       where=reduce(operator.or_, inside) if inside else None)
    dept = read_table(spark, root, "products").select("sku", "department")
    return lines.join(dept, "sku").groupBy("store_id", "department", day_of("scanned_at").alias("day")).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("value"))


def department_series(spark: SparkSession, root: str) -> DataFrame:
    """Every (store_id, department) that ever sold something; copies of lines don't matter here."""
    sold = read_table(spark, root, "scan_lines").select("store_id", "sku").distinct()
    return sold.join(read_table(spark, root, "products").select("sku", "department"), "sku").select(*IDS).distinct()


def _between(c, span):
    return F.col(c).between(F.lit(span[0]), F.lit(span[1]))


def change_points(spark: SparkSession, root: str) -> DataFrame:
    """Best single mean shift in every store-department series, kept when at least 3 sigma."""
    best = best_mean_shift(department_points(spark, root), IDS).where(F.col("n") >= 14)
    sigma = F.sqrt(F.col("sse") / (F.col("n") - 2))
    shift = F.col("mean_after") - F.col("mean_before")
    return best.select(*IDS, "n", "change_day", "mean_before", "mean_after", shift.alias("shift"), sigma.alias("sigma"),
                       F.when(F.col("mean_before") != 0, 100 * shift / F.col("mean_before")).alias("shift_pct"),
                       (F.abs(shift) >= 3 * sigma).alias("is_change"))


CHANGE_POINTS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS y
      FROM l JOIN products USING (sku) GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS k, lead(day) OVER w AS nd,
        sum(y) OVER (w ROWS UNBOUNDED PRECEDING) AS sb, sum(y * y) OVER (w ROWS UNBOUNDED PRECEDING) AS qb,
        count(*) OVER (PARTITION BY store_id, department) AS n, sum(y) OVER (PARTITION BY store_id, department) AS s,
        sum(y * y) OVER (PARTITION BY store_id, department) AS q
      FROM p WINDOW w AS (PARTITION BY store_id, department ORDER BY day)),
c AS (SELECT *, (qb - sb * sb / k) + ((q - qb) - (s - sb) * (s - sb) / (n - k)) AS sse FROM r WHERE k >= 7 AND n - k >= 7 AND n >= 14),
b AS (SELECT DISTINCT ON (store_id, department) * FROM c ORDER BY store_id, department, round(sse, 6), k)
SELECT store_id, department, n, nd AS change_day, sb / k AS mean_before, (s - sb) / (n - k) AS mean_after,
       (s - sb) / (n - k) - sb / k AS shift, sqrt(sse / (n - 2)) AS sigma,
       CASE WHEN sb <> 0 THEN 100 * ((s - sb) / (n - k) - sb / k) / (sb / k) END AS shift_pct,
       abs((s - sb) / (n - k) - sb / k) >= 3 * sqrt(sse / (n - 2)) AS is_change FROM b
"""


def weekly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekday profile of every series: mean detrended value per weekday, centred to sum to zero."""
    p = department_points(spark, root).withColumn("trend", centred_mean(IDS, "value"))
    d = p.where(F.col("trend").isNotNull()).withColumn("detrended", F.col("value") - F.col("trend"))
    raw = d.groupBy(*IDS, iso_weekday("day").alias("weekday")).agg(F.avg("detrended").alias("raw"))
    s = Window.partitionBy(*IDS)
    e = raw.withColumn("effect", F.col("raw") - F.avg("raw").over(s))
    hi = Window.partitionBy(*IDS).orderBy(F.col("effect").desc(), F.col("weekday"))
    lo = Window.partitionBy(*IDS).orderBy(F.col("effect").asc(), F.col("weekday"))
    return e.select(*IDS, F.col("weekday").cast("int").alias("weekday"), "effect",
                    (F.row_number().over(hi) == 1).alias("is_peak"), (F.row_number().over(lo) == 1).alias("is_trough"),
                    (F.max("effect").over(s) - F.min("effect").over(s)).alias("amplitude"))


WEEKLY_SEASONALITY_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS y
      FROM l JOIN products USING (sku) GROUP BY ALL),
t AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(y) OVER w END AS tr
      FROM p WINDOW w AS (PARTITION BY store_id, department ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
r AS (SELECT store_id, department, isodow(day) AS weekday, avg(y - tr) AS raw FROM t WHERE tr IS NOT NULL GROUP BY ALL),
e AS (SELECT *, raw - avg(raw) OVER (PARTITION BY store_id, department) AS effect FROM r)
SELECT store_id, department, CAST(weekday AS INTEGER) AS weekday, effect,
  row_number() OVER (PARTITION BY store_id, department ORDER BY effect DESC, weekday) = 1 AS is_peak,
  row_number() OVER (PARTITION BY store_id, department ORDER BY effect, weekday) = 1 AS is_trough,
  max(effect) OVER (PARTITION BY store_id, department) - min(effect) OVER (PARTITION BY store_id, department) AS amplitude
FROM e
"""


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Growing, declining or flat by the weekly least-squares slope of each series' centred 7-day average."""
    p = department_points(spark, root)
    n = p.groupBy(*IDS).agg(F.count(F.lit(1)).alias("n"))
    c = p.withColumn("ca", centred_mean(IDS, "value")).where(F.col("ca").isNotNull())
    first = Window.partitionBy(*IDS).orderBy("day")
    last = Window.partitionBy(*IDS).orderBy(F.col("day").desc())
    c = c.withColumn("_f", F.row_number().over(first)).withColumn("_l", F.row_number().over(last))
    agg = c.groupBy(*IDS).agg(
        (F.regr_slope("ca", F.unix_date("day").cast("double")) * 7).alias("slope_per_week"),
        F.avg(F.when(F.col("_f") <= 7, F.col("ca"))).alias("first_week_avg"),
        F.avg(F.when(F.col("_l") <= 7, F.col("ca"))).alias("last_week_avg"))
    out = n.where(F.col("n") >= 9).join(agg, IDS, "left")
    s = F.col("slope_per_week")
    cls = F.when(s >= 1.5, "growing").when(s <= -1.5, "declining").otherwise("flat")
    return out.select(*IDS, "slope_per_week", cls.alias("class"), "first_week_avg", "last_week_avg")


SALES_TREND_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS y
      FROM l JOIN products USING (sku) GROUP BY ALL),
n AS (SELECT store_id, department, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(y) OVER w END AS ca
      FROM p WINDOW w AS (PARTITION BY store_id, department ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
c AS (SELECT *, row_number() OVER (PARTITION BY store_id, department ORDER BY day) AS f,
             row_number() OVER (PARTITION BY store_id, department ORDER BY day DESC) AS b FROM t WHERE ca IS NOT NULL),
a AS (SELECT store_id, department, regr_slope(ca, CAST(date_diff('day', DATE '1970-01-01', day) AS DOUBLE)) * 7 AS s,
             avg(ca) FILTER (WHERE f <= 7) AS fw, avg(ca) FILTER (WHERE b <= 7) AS lw FROM c GROUP BY ALL)
SELECT n.store_id, n.department, a.s AS slope_per_week,
       CASE WHEN a.s >= 1.5 THEN 'growing' WHEN a.s <= -1.5 THEN 'declining' ELSE 'flat' END AS class,
       a.fw AS first_week_avg, a.lw AS last_week_avg
FROM n LEFT JOIN a USING (store_id, department) WHERE n.n >= 9
"""

PRE = (dt.date(2026, 3, 9), dt.date(2026, 5, 31))
POST = (dt.date(2026, 6, 1), dt.date(2026, 6, 28))


def endcap_effect(spark: SparkSession, root: str) -> DataFrame:
    """Effect of a display change on every series against a pre-period weekday-mean counterfactual,
    with a two-tailed z test."""
    p = department_points(spark, root, PRE, POST).withColumn("weekday", iso_weekday("day"))
    pre = p.where(_between("day", PRE))
    means = pre.groupBy(*IDS, "weekday").agg(F.avg("value").alias("wmean"))
    sigma = pre.join(means, [*IDS, "weekday"]).groupBy(*IDS).agg(
        F.stddev_samp(F.col("value") - F.col("wmean")).alias("sigma"))
    post = p.where(_between("day", POST)).join(means, [*IDS, "weekday"], "left")
    agg = post.groupBy(*IDS).agg(
        F.count(F.lit(1)).alias("post_days"), F.sum("wmean").alias("expected"),
        F.count_if(F.col("wmean").isNull()).alias("_missing"), F.sum("value").alias("_actual"))
    j = agg.where(F.col("_missing") == 0).join(sigma, IDS)
    eff = F.col("_actual") - F.col("expected")
    j = j.withColumn("absolute_effect", eff).withColumn(
        "_z", eff / (F.col("sigma") * F.sqrt(F.col("post_days")))).where(
        (F.col("sigma") > 0) & (F.col("expected") > 0))
    j = j.withColumn("p_value", erfc(F.abs(F.col("_z")) / F.sqrt(F.lit(2.0))))
    rel = F.col("absolute_effect") / F.col("expected")
    cls = F.when(F.col("p_value") >= 0.05, "no effect").when(rel > 0, "lift").otherwise("drop")
    return j.select(*IDS, "post_days", "expected", F.col("absolute_effect").cast("double").alias("absolute_effect"),
                    rel.alias("relative_effect"), "p_value", cls.alias("class"))


def promo_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holdout forecast of every priced store-sku: non-promo weekday mean of the last 28 history days
    times the historical promotion lift.

    Series are dense (0 on days without lines), so the day 7 before and after
    a promotion day are plain row offsets; the promotion flag of each day is
    an as-of running maximum over the store's statements.
    """
    st = distinct_by(read_table(spark, root, "price_feed"), ["entry_id"], where=F.col("scope") == "store")
    series = st.select("store_id", "sku").distinct()
    lines = scan_lines(spark, root, ["store_id", "sku", "scanned_at", "qty"], where=F.col("sku").isNotNull())
    pts = lines.groupBy("store_id", "sku", day_of("scanned_at").alias("day")).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"))
    keys = ["store_id", "sku"]
    grid = dense_days(series, pts, keys, *SPAN, value="units")
    flagged = as_of_latest(grid, st, keys, "day", F.col("effective_day"), ["effective_day", "feed_batch", "entry_id"],
                           ["promo_type"])
    d = flagged.withColumn("on_promo", F.coalesce(F.col("winner.promo_type").isNotNull(), F.lit(False))).drop("winner")
    hist = F.col("day") < F.lit(HOLDOUT[0])
    w = Window.partitionBy(*keys).orderBy("day")
    nb = []
    for off in (-7, 7):
        other = F.lag if off < 0 else F.lead
        ok = F.coalesce(~other("on_promo", 7).over(w) & (other("day", 7).over(w) < F.lit(HOLDOUT[0])), F.lit(False))
        nb.append(F.when(ok, other("units", 7).over(w).cast("double")))
    d = d.withColumn("_nb_mean", F.when(nb[0].isNotNull() & nb[1].isNotNull(), (nb[0] + nb[1]) / 2)
                     .otherwise(F.coalesce(nb[0], nb[1])))
    ratios = d.where(hist & F.col("on_promo") & F.col("_nb_mean").isNotNull() & (F.col("_nb_mean") != 0)).groupBy(
        *keys).agg(F.avg(F.col("units") / F.col("_nb_mean")).alias("lift"))
    base = d.where(_between("day", LAST_4_WEEKS) & ~F.col("on_promo")).groupBy(
        *keys, iso_weekday("day").alias("weekday")).agg(F.avg("units").alias("base"))
    hold = d.where(_between("day", HOLDOUT)).withColumn("weekday", iso_weekday("day"))
    j = join_null_safe(join_null_safe(hold, base, [*keys, "weekday"], "left"), ratios, keys, "left")
    lift = F.coalesce("lift", F.lit(1.0))
    fc = F.col("base") * F.when(F.col("on_promo"), lift).otherwise(F.lit(1.0))
    return j.select("store_id", "sku", "day", "on_promo", F.col("units").alias("actual"), fc.alias("forecast"))


def scan_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Holdout days deviating more than 30% from the weekday median of the last four history weeks."""
    p = department_points(spark, root, LAST_4_WEEKS, HOLDOUT).withColumn("weekday", iso_weekday("day"))
    exp = p.where(_between("day", LAST_4_WEEKS)).groupBy(*IDS, "weekday").agg(F.median("value").alias("expected"))
    h = p.where(_between("day", HOLDOUT)).join(exp, [*IDS, "weekday"]).where(F.col("expected") > 0)
    dev = F.col("value") / F.col("expected") - 1
    return h.select(*IDS, "day", "value", "expected", dev.alias("deviation"), (F.abs(dev) > 0.3).alias("is_anomaly"))


SCAN_ANOMALIES_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS value
      FROM l JOIN products USING (sku) GROUP BY ALL),
e AS (SELECT store_id, department, isodow(day) AS wd, median(value) AS expected FROM p
      WHERE day BETWEEN DATE '2026-11-09' AND DATE '2026-12-06' GROUP BY ALL)
SELECT p.store_id, p.department, p.day, p.value, e.expected, p.value / e.expected - 1 AS deviation,
       abs(p.value / e.expected - 1) > 0.3 AS is_anomaly
FROM p JOIN e ON p.store_id = e.store_id AND p.department = e.department AND isodow(p.day) = e.wd
WHERE p.day BETWEEN DATE '2026-12-07' AND DATE '2027-01-03' AND e.expected > 0
"""


def _naive_pairs(spark, root):
    """Dense holdout actuals with the seasonal-naive forecast (same weekday of the last history week)."""
    days = (LAST_WEEK[0], HOLDOUT[1])
    window = dense_days(department_series(spark, root), department_points(spark, root, days), IDS, *days)
    window = window.withColumn("weekday", iso_weekday("day"))
    naive = window.where(_between("day", LAST_WEEK)).select(*IDS, "weekday", F.col("value").alias("forecast"))
    hold = window.where(_between("day", HOLDOUT)).withColumnRenamed("value", "actual")
    return hold.join(naive, [*IDS, "weekday"])


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive holdout forecast of every series scored by MAE, RMSE, MAPE and WAPE."""
    j = _naive_pairs(spark, root)
    e = F.col("actual") - F.col("forecast")
    return j.groupBy(*IDS).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("actual") > 0, F.abs(e) / F.col("actual")))).alias("mape"),
        F.when(F.sum("actual") != 0, F.sum(F.abs(e)) / F.sum("actual")).alias("wape"),
        F.avg("actual").alias("mean_actual"))


FORECAST_BACKTEST_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS value
      FROM l JOIN products USING (sku) GROUP BY ALL),
s AS (SELECT DISTINCT store_id, department FROM p),
g AS (SELECT s.*, CAST(d AS DATE) AS day FROM s, generate_series(DATE '2026-11-30', DATE '2027-01-03', INTERVAL 1 DAY) t(d)),
v AS (SELECT g.*, coalesce(p.value, 0) AS value FROM g LEFT JOIN p USING (store_id, department, day)),
j AS (SELECT h.store_id, h.department, h.value AS a, n.value AS f FROM v h JOIN v n
      ON h.store_id = n.store_id AND h.department = n.department AND isodow(h.day) = isodow(n.day)
      WHERE h.day >= DATE '2026-12-07' AND n.day BETWEEN DATE '2026-11-30' AND DATE '2026-12-06')
SELECT store_id, department, count(*) AS days, avg(abs(a - f)) AS mae, sqrt(avg((a - f) ^ 2)) AS rmse,
       100 * avg(abs(a - f) / a) FILTER (WHERE a > 0) AS mape,
       CASE WHEN sum(a) <> 0 THEN sum(abs(a - f)) / sum(a) END AS wape, avg(a) AS mean_actual FROM j GROUP BY ALL
"""


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of the seasonal-naive holdout forecast pooled per department."""
    from aislekit.operators.metrics import regression_metrics

    return regression_metrics(_naive_pairs(spark, root), "forecast", "actual", ["department"])


FORECAST_ERROR_METRICS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS value
      FROM l JOIN products USING (sku) GROUP BY ALL),
s AS (SELECT DISTINCT store_id, department FROM p),
g AS (SELECT s.*, CAST(d AS DATE) AS day FROM s, generate_series(DATE '2026-11-30', DATE '2027-01-03', INTERVAL 1 DAY) t(d)),
v AS (SELECT g.*, coalesce(p.value, 0) AS value FROM g LEFT JOIN p USING (store_id, department, day)),
j AS (SELECT h.department, CAST(h.value AS DOUBLE) AS a, CAST(n.value AS DOUBLE) AS f FROM v h JOIN v n
      ON h.store_id = n.store_id AND h.department = n.department AND isodow(h.day) = isodow(n.day)
      WHERE h.day >= DATE '2026-12-07' AND n.day BETWEEN DATE '2026-11-30' AND DATE '2026-12-06')
SELECT department, count(*) AS pairs, avg(abs(a - f)) AS mae, avg((a - f) ^ 2) AS mse,
  CASE WHEN min(least(a, f)) >= 0 THEN avg((ln(1 + a) - ln(1 + f)) ^ 2) END AS msle, median(abs(a - f)) AS median_ae,
  CASE WHEN sum((a - (SELECT avg(a) FROM j x WHERE x.department = j.department)) ^ 2) <> 0 THEN
    1 - sum((a - f) ^ 2) / sum((a - (SELECT avg(a) FROM j x WHERE x.department = j.department)) ^ 2) END AS r2,
  CASE WHEN var_pop(a) <> 0 THEN 1 - var_pop(a - f) / var_pop(a) END AS explained_variance
FROM j GROUP BY department
"""

HOLIDAY_SHIFT = 364
RECENT = (dt.date(2026, 10, 22), dt.date(2026, 11, 18))
HOLIDAY_DAYS = (dt.date(2026, 11, 19), dt.date(2026, 12, 4))


def holiday_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the holiday weeks from last year's value at the same offset from the holiday (364 days
    earlier), scaled by the ratio of aligned 28-day totals (1 when last year's total is 0)."""
    series = department_series(spark, root)
    shift = dt.timedelta(days=HOLIDAY_SHIFT)
    need = department_points(spark, root, (RECENT[0], HOLIDAY_DAYS[1]), (RECENT[0] - shift, HOLIDAY_DAYS[1] - shift))
    recent = need.where(_between("day", RECENT)).groupBy(*IDS).agg(F.sum("value").alias("recent"))
    before = need.where(_between("day", (RECENT[0] - shift, RECENT[1] - shift))).groupBy(*IDS).agg(
        F.sum("value").alias("before"))
    scale = series.join(recent, IDS, "left").join(before, IDS, "left").select(
        *IDS, F.when(F.coalesce("before", F.lit(0)) == 0, F.lit(1.0)).otherwise(
            F.coalesce("recent", F.lit(0)) / F.col("before")).alias("scale"))
    days = dense_days(series, need.where(_between("day", HOLIDAY_DAYS)), IDS, *HOLIDAY_DAYS).withColumnRenamed(
        "value", "actual")
    last_year = need.where(_between("day", (HOLIDAY_DAYS[0] - shift, HOLIDAY_DAYS[1] - shift))).select(
        *IDS, F.date_add("day", HOLIDAY_SHIFT).alias("day"), F.col("value").alias("ly"))
    j = days.join(last_year, [*IDS, "day"], "left").join(scale, IDS)
    return j.select(*IDS, "day", (F.coalesce("ly", F.lit(0)) * F.col("scale")).alias("forecast"),
                    F.col("actual").cast("bigint").alias("actual"), "scale")


HOLIDAY_FORECAST_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS value
      FROM l JOIN products USING (sku) GROUP BY ALL),
s AS (SELECT DISTINCT store_id, department FROM p),
sc AS (SELECT s.*, coalesce((SELECT sum(value) FROM p WHERE p.store_id = s.store_id AND p.department = s.department
                              AND day BETWEEN DATE '2026-10-22' AND DATE '2026-11-18'), 0) AS r,
                   coalesce((SELECT sum(value) FROM p WHERE p.store_id = s.store_id AND p.department = s.department
                              AND day BETWEEN DATE '2026-10-22' - 364 AND DATE '2026-11-18' - 364), 0) AS b FROM s),
g AS (SELECT sc.*, CAST(d AS DATE) AS day FROM sc, generate_series(DATE '2026-11-19', DATE '2026-12-04', INTERVAL 1 DAY) t(d))
SELECT g.store_id, g.department, g.day,
  coalesce((SELECT value FROM p WHERE p.store_id = g.store_id AND p.department = g.department AND p.day = g.day - 364), 0)
    * CASE WHEN b = 0 THEN 1.0 ELSE r / b END AS forecast,
  coalesce((SELECT value FROM p WHERE p.store_id = g.store_id AND p.department = g.department AND p.day = g.day), 0) AS actual,
  CASE WHEN b = 0 THEN 1.0 ELSE r / b END AS scale FROM g
"""

TARGETS = ["dairy", "bakery", "produce"]


def multi_target_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the dairy, bakery and produce units of every store over the holdout at once, by seasonal
    naive and by the four-week weekday mean."""
    days = (LAST_4_WEEKS[0], HOLDOUT[1])
    p = department_points(spark, root, days).where(F.col("department").isin(TARGETS))
    stores = read_table(spark, root, "scan_lines").select("store_id").distinct()
    series = stores.select("store_id", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("department"))
    window = dense_days(series, p, IDS, *days).withColumn("weekday", iso_weekday("day"))
    naive = window.where(_between("day", LAST_WEEK)).select(*IDS, "weekday", F.col("value").alias("naive"))
    mean = window.where(_between("day", LAST_4_WEEKS)).groupBy(*IDS, "weekday").agg(F.avg("value").alias("weekday_mean"))
    hold = window.where(_between("day", HOLDOUT))
    j = hold.join(naive, [*IDS, "weekday"], "left").join(mean, [*IDS, "weekday"], "left")
    return j.select("store_id", "day", F.col("department").alias("target"), F.col("value").cast("bigint").alias("actual"),
                    F.col("naive").cast("bigint").alias("naive"), "weekday_mean")


MULTI_TARGET_FORECAST_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines),
p AS (SELECT store_id, department, CAST(scanned_at AS DATE) AS day, coalesce(sum(qty), 0) AS value
      FROM l JOIN products USING (sku) WHERE department IN ('dairy', 'bakery', 'produce') GROUP BY ALL),
s AS (SELECT DISTINCT store_id, t AS department FROM scan_lines, (SELECT unnest(['dairy', 'bakery', 'produce']) AS t)),
g AS (SELECT s.*, CAST(d AS DATE) AS day FROM s, generate_series(DATE '2026-11-09', DATE '2027-01-03', INTERVAL 1 DAY) x(d)),
v AS (SELECT g.*, coalesce(p.value, 0) AS value FROM g LEFT JOIN p USING (store_id, department, day))
SELECT h.store_id, h.day, h.department AS target, h.value AS actual,
  (SELECT value FROM v n WHERE n.store_id = h.store_id AND n.department = h.department AND isodow(n.day) = isodow(h.day)
     AND n.day BETWEEN DATE '2026-11-30' AND DATE '2026-12-06') AS naive,
  (SELECT avg(value) FROM v n WHERE n.store_id = h.store_id AND n.department = h.department AND isodow(n.day) = isodow(h.day)
     AND n.day BETWEEN DATE '2026-11-09' AND DATE '2026-12-06') AS weekday_mean
FROM v h WHERE h.day >= DATE '2026-12-07'
"""
