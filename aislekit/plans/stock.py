"""Stock and replenishment jobs: pick lists, markdowns, restocking, margins, deliveries and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions.columns import day_of, round_half_away
from aislekit.operators.cdc import scd2_apply
from aislekit.operators.joins import latest_by
from aislekit.session import job_dir, lasting_dir
from aislekit.sources.tables import distinct_by, read_table, scan_lines
from aislekit.streaming.publish import PartitionedTable

SNAPSHOT_KEY = ["snapshot_version", "store_id", "sku", "lot"]


def stock_rows(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Stock count rows, one per (version, store, sku, lot) (repeated rows are identical)."""
    return distinct_by(read_table(spark, root, "stock_snapshots"), SNAPSHOT_KEY, where=where)


def latest_stock(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame:
    """Rows of the highest snapshot version (optionally among snapshots taken before a date).

    The version is looked up first, so that its filter reaches the scan and
    only the rows of that one count are shuffled to remove copies.
    """
    taken = F.lit(True) if before is None else F.col("taken_at") < F.lit(before).cast("timestamp_ntz")
    top = read_table(spark, root, "stock_snapshots").where(taken).agg(F.max("snapshot_version")).first()[0]
    return stock_rows(spark, root, where=taken & (F.col("snapshot_version") == F.lit(top)))


def case_pick_list(spark: SparkSession, root: str) -> DataFrame:
    """One pick row per case needed to bring each store's stock of a sku back to par, from the latest count.

    Only positive case counts are expanded, so ``sequence`` never counts down.
    """
    s = latest_stock(spark, root).groupBy("store_id", "sku").agg(
        F.sum(F.coalesce("on_hand", F.lit(0))).alias("on_hand"))
    p = read_table(spark, root, "products").select("sku", "par_level", "case_pack")
    j = s.join(p, "sku")
    cases = F.greatest(F.lit(0), F.ceil((F.col("par_level") - F.col("on_hand")) / F.col("case_pack")))
    j = j.withColumn("_cases", F.when(F.col("case_pack") > 0, cases)).where(F.col("_cases") > 0)
    return j.select("store_id", "sku", F.explode(F.sequence(F.lit(1), F.col("_cases").cast("int"))).alias("case_no"),
                    F.col("on_hand").cast("bigint").alias("on_hand"), "par_level", "case_pack")


CASE_PICK_LIST_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
l AS (SELECT store_id, sku, sum(coalesce(on_hand, 0)) AS on_hand FROM s
      WHERE snapshot_version = (SELECT max(snapshot_version) FROM s) GROUP BY ALL),
j AS (SELECT l.*, p.par_level, p.case_pack, CAST(greatest(0, ceil((p.par_level - l.on_hand) / p.case_pack)) AS INTEGER) AS cases
      FROM l JOIN products p USING (sku) WHERE p.case_pack > 0)
SELECT store_id, sku, CAST(unnest(range(1, cases + 1)) AS INTEGER) AS case_no, CAST(on_hand AS BIGINT) AS on_hand,
       par_level, case_pack FROM j WHERE cases > 0
"""


def markdown_plan(spark: SparkSession, root: str, run_date: str = "2026-06-15", cutoff_days: int = 3) -> DataFrame:
    """Markdown plan for lots near their sell-by date: pull, keep, 50% off or 25% off from recent velocity."""
    run = dt.date.fromisoformat(run_date)
    lots = latest_stock(spark, root, before=run).where(
        F.col("on_hand").isNotNull() & (F.col("sell_by") <= F.lit(run + dt.timedelta(days=cutoff_days))))
    sales = scan_lines(spark, root, ["store_id", "sku", "qty", "scanned_at"],
                       where=(F.col("scanned_at") >= F.lit(run - dt.timedelta(days=7)).cast("timestamp_ntz"))
                       & (F.col("scanned_at") < F.lit(run).cast("timestamp_ntz")))
    velocity = sales.groupBy("store_id", "sku").agg((F.coalesce(F.sum("qty"), F.lit(0)) / 7.0).alias("per_day"))
    j = lots.join(velocity, ["store_id", "sku"], "left").withColumn("per_day", F.coalesce("per_day", F.lit(0.0)))
    days_left = F.datediff(F.col("sell_by"), F.lit(run))
    j = j.withColumn("days_left", days_left)
    action = (F.when(F.col("days_left") < 0, "pull")
              .when(F.col("on_hand") <= F.floor(F.col("per_day") * F.col("days_left")), "keep")
              .when(F.col("days_left") <= 1, "50% off").otherwise("25% off"))
    return j.select("store_id", "sku", "lot", "sell_by", "on_hand", "days_left",
                    round_half_away("per_day", 2).alias("per_day"),
                    F.floor(F.col("per_day") * F.greatest("days_left", F.lit(0))).cast("int").alias("expected_to_sell"),
                    action.alias("action"))


MARKDOWN_PLAN_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots WHERE taken_at < TIMESTAMP '2026-06-15'),
lots AS (SELECT * FROM s WHERE snapshot_version = (SELECT max(snapshot_version) FROM s)
         AND on_hand IS NOT NULL AND sell_by <= DATE '2026-06-18'),
l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines WHERE scanned_at >= TIMESTAMP '2026-06-08' AND scanned_at < TIMESTAMP '2026-06-15'),
v AS (SELECT store_id, sku, coalesce(sum(qty), 0) / 7.0 AS per_day FROM l GROUP BY ALL),
j AS (SELECT lots.*, coalesce(v.per_day, 0) AS pd, CAST(date_diff('day', DATE '2026-06-15', sell_by) AS INTEGER) AS days_left
      FROM lots LEFT JOIN v USING (store_id, sku))
SELECT store_id, sku, lot, sell_by, on_hand, days_left, round(pd, 2) AS per_day,
       CAST(floor(pd * greatest(days_left, 0)) AS INTEGER) AS expected_to_sell,
       CASE WHEN days_left < 0 THEN 'pull' WHEN on_hand <= floor(pd * days_left) THEN 'keep'
            WHEN days_left <= 1 THEN '50% off' ELSE '25% off' END AS action FROM j
"""


def restock_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Split each day's received units per store and sku between free shelf capacity and the backroom.

    The shelf level comes from the latest stock count taken before the
    receiving day: each count version is expanded to the days it serves (a
    calendar-sized table, one row per day) and joined to receipts on the day.
    """
    rl = distinct_by(read_table(spark, root, "receipt_lines"), ["delivery_id", "attempt", "line_no"],
                     ["store_id", "sku", "qty", "received_at"], where=F.col("qty") > 0)
    recv = rl.groupBy("store_id", "sku", day_of("received_at").alias("day")).agg(F.sum("qty").alias("received"))
    stock = stock_rows(spark, root)
    # each version serves the days after its count up to the next count: expanded to days, then an equi-join
    versions = stock.groupBy("snapshot_version").agg(F.to_date(F.max("taken_at")).alias("taken_day"))
    last_day = recv.agg(F.max("day")).first()[0]
    nxt = F.lead("taken_day").over(Window.orderBy("snapshot_version"))
    spans = versions.withColumn("_until", F.coalesce(nxt, F.lit(last_day))).where(
        F.col("_until") > F.col("taken_day"))  # an empty span must not reach sequence(), which would count down
    day_version = spans.select("snapshot_version", F.explode(F.sequence(F.date_add("taken_day", 1), F.col(
        "_until"))).alias("day")).groupBy("day").agg(
        F.max("snapshot_version").alias("snapshot_version"))
    levels = stock.groupBy("snapshot_version", "store_id", "sku").agg(F.sum("on_hand").alias("on_shelf"))
    caps = read_table(spark, root, "products").select("sku", "shelf_capacity")
    j = (recv.join(caps, "sku").join(day_version, "day", "left")
         .join(levels, ["snapshot_version", "store_id", "sku"], "left"))
    on_shelf = F.coalesce("on_shelf", F.lit(0)).cast("bigint")
    room = F.greatest(F.col("shelf_capacity") - on_shelf, F.lit(0))
    to_shelf = F.least(room, F.col("received"))
    return j.select("store_id", "sku", "day", F.col("received").cast("bigint").alias("received"),
                    on_shelf.alias("on_shelf"), to_shelf.cast("bigint").alias("to_shelf"),
                    (F.col("received") - to_shelf).cast("bigint").alias("to_backroom"))


RESTOCK_ALLOCATION_SQL = """
WITH r AS (SELECT DISTINCT ON (delivery_id, attempt, line_no) * FROM receipt_lines WHERE qty > 0),
rc AS (SELECT store_id, sku, CAST(received_at AS DATE) AS day, sum(qty) AS received FROM r GROUP BY ALL),
s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
v AS (SELECT snapshot_version, CAST(max(taken_at) AS DATE) AS taken_day FROM s GROUP BY 1),
j AS (SELECT rc.*, p.shelf_capacity,
        (SELECT max(snapshot_version) FROM v WHERE v.taken_day < rc.day) AS ver FROM rc JOIN products p USING (sku)),
k AS (SELECT j.*, coalesce((SELECT sum(on_hand) FROM s WHERE s.snapshot_version = j.ver AND s.store_id = j.store_id
                             AND s.sku = j.sku), 0) AS on_shelf FROM j)
SELECT store_id, sku, day, CAST(received AS BIGINT) AS received, CAST(on_shelf AS BIGINT) AS on_shelf,
       CAST(least(greatest(shelf_capacity - on_shelf, 0), received) AS BIGINT) AS to_shelf,
       CAST(received - least(greatest(shelf_capacity - on_shelf, 0), received) AS BIGINT) AS to_backroom FROM k
"""


def margin_check(spark: SparkSession, root: str) -> DataFrame:
    """Against each sku's newest delivered cost, flag prices under a 25% margin and suggest the lowest
    price ending in 9 that meets it (integer arithmetic)."""
    r = read_table(spark, root, "receipt_lines").where(F.col("unit_cost_cents").isNotNull())
    newest = latest_by(r, ["sku"], ["received_at", "delivery_id", "attempt", "line_no"], ["unit_cost_cents"])
    p = read_table(spark, root, "products").select("sku", "category", "price_cents")
    j = p.join(newest.withColumnRenamed("unit_cost_cents", "cost_cents"), "sku")
    below = (F.col("price_cents") - F.col("cost_cents")) * 4 < F.col("price_cents")
    x = F.ceil(F.col("cost_cents").cast("decimal(38,0)") * 4 / 3)
    suggested = x + 9 - F.pmod(x, F.lit(10))
    return j.select("sku", "category", "price_cents", "cost_cents", below.alias("below_target"),
                    F.when(below, suggested).cast("bigint").alias("suggested_cents"))


MARGIN_CHECK_SQL = """
WITH n AS (SELECT DISTINCT ON (sku) sku, unit_cost_cents AS cost_cents FROM receipt_lines WHERE unit_cost_cents IS NOT NULL
           ORDER BY sku, received_at DESC, delivery_id DESC, attempt DESC, line_no DESC),
j AS (SELECT p.sku, p.category, p.price_cents, n.cost_cents, CAST(ceil(n.cost_cents * 4 / 3) AS BIGINT) AS x
      FROM products p JOIN n USING (sku))
SELECT sku, category, price_cents, cost_cents, (price_cents - cost_cents) * 4 < price_cents AS below_target,
       CASE WHEN (price_cents - cost_cents) * 4 < price_cents THEN x + 9 - (x % 10) END AS suggested_cents FROM j
"""


def booking_decisions(lines: DataFrame, known_skus: DataFrame, booked: DataFrame | None) -> DataFrame:
    """Decide each delivery attempt all-or-nothing.

    An attempt is rejected as 'already_booked' when an earlier attempt of the
    delivery (or any attempt in ``booked``, the ledger of earlier runs) was
    booked; else 'bad_qty' when a quantity is NULL or <= 0; else
    'unknown_sku' when a sku is not known.  The first valid attempt books.
    """
    chk = lines.join(known_skus.select("sku", F.lit(True).alias("_known")), "sku", "left")
    att = chk.groupBy("delivery_id", "attempt").agg(
        F.bool_or(F.col("qty").isNull() | (F.col("qty") <= 0)).alias("_bad_qty"),
        F.bool_or(F.col("_known").isNull()).alias("_unknown"),
        F.countDistinct("line_no").alias("lines"), F.sum("qty").alias("_units"))
    valid = ~F.col("_bad_qty") & ~F.col("_unknown")
    first_valid = F.min(F.when(valid, F.col("attempt"))).over(Window.partitionBy("delivery_id"))
    att = att.withColumn("_first", first_valid)
    if booked is not None:
        att = att.join(booked.select("delivery_id", F.lit(True).alias("_ledger")).distinct(), "delivery_id", "left")
        prior = F.col("_ledger").isNotNull()
    else:
        prior = F.lit(False)
    reason = (F.when(prior | (F.col("attempt") > F.col("_first")), "already_booked")
              .when(F.col("_bad_qty"), "bad_qty").when(F.col("_unknown"), "unknown_sku"))
    status = F.when(reason.isNull(), "booked").otherwise("rejected")
    return att.select("delivery_id", "attempt", status.alias("status"), reason.alias("reason"), "lines",
                      F.when(reason.isNull(), F.col("_units")).otherwise(F.lit(0)).cast("bigint").alias("units"))


LEDGER_SCHEMA = "delivery_id string, attempt int, status string, reason string, lines bigint, units bigint, run bigint"
STOCK_SCHEMA = "store_id string, sku string, on_hand bigint"
STOCK_PARTS = 64


def booked_stock(spark: SparkSession, folder: str) -> tuple[PartitionedTable, PartitionedTable]:
    """The ledger of decided delivery attempts and the stock table, both kept in ``folder``."""
    ledger = PartitionedTable(spark, f"{folder}/ledger", LEDGER_SCHEMA, F.col("run"))
    return ledger, PartitionedTable(spark, f"{folder}/stock", STOCK_SCHEMA, F.pmod(F.hash("store_id", "sku"), F.lit(STOCK_PARTS)))


def book_new_deliveries(lines: DataFrame, known_skus: DataFrame, folder: str) -> DataFrame:
    """Decides the delivery attempts that the ledger in ``folder`` lacks, adds what they bring to stock, and returns
    the ledger.

    The stock of a run is written before its ledger entries.  A run that fails in between leaves no trace: the next
    one takes the same number, starts from the stock before it and writes over the unfinished part.  Only one run may
    book at a time.
    """
    spark = lines.sparkSession
    ledger, stock = booked_stock(spark, folder)
    run, decided = ledger.next_batch(), ledger.read()
    new = lines.join(decided, ["delivery_id", "attempt"], "left_anti")
    path = job_dir(spark, "delivery_decisions")  # both tables must follow from the same decisions
    booking_decisions(new, known_skus, decided.where("status = 'booked'")).withColumn("run", F.lit(run)).write.parquet(path)
    decisions = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    added = new.join(decisions.where("status = 'booked'").select("delivery_id", "attempt"), ["delivery_id", "attempt"]).groupBy(
        "store_id", "sku").agg(F.sum("qty").cast("bigint").alias("on_hand"))
    stock.replace(run, added, lambda stored, more: stored.unionByName(more).groupBy("store_id", "sku").agg(
        F.sum("on_hand").alias("on_hand")))
    ledger.replace(run, decisions, lambda stored, more: more)
    return ledger.read()


def book_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Book goods receipts all-or-nothing per delivery attempt and add booked units to stock.

    The ledger and the stock table last from run to run: attempts decided earlier keep their decision and are not
    booked again, new ones are added.
    """
    lines = distinct_by(read_table(spark, root, "receipt_lines"), ["delivery_id", "attempt", "line_no"])
    decided = book_new_deliveries(lines, read_table(spark, root, "products").select("sku"), lasting_dir(spark, "deliveries", root))
    asked = read_table(spark, root, "receipt_lines").select("delivery_id", "attempt").distinct()
    return decided.drop("run").join(asked, ["delivery_id", "attempt"], "left_semi")


BOOK_DELIVERIES_SQL = """
WITH l AS (SELECT DISTINCT ON (delivery_id, attempt, line_no) * FROM receipt_lines),
a AS (SELECT delivery_id, attempt, bool_or(qty IS NULL OR qty <= 0) AS bad_qty,
             bool_or(sku NOT IN (SELECT sku FROM products)) AS unknown, count(DISTINCT line_no) AS lines, sum(qty) AS u
      FROM l GROUP BY ALL),
f AS (SELECT *, min(attempt) FILTER (WHERE NOT bad_qty AND NOT unknown) OVER (PARTITION BY delivery_id) AS fv FROM a)
SELECT delivery_id, attempt,
  CASE WHEN attempt = fv THEN 'booked' ELSE 'rejected' END AS status,
  CASE WHEN attempt > fv THEN 'already_booked' WHEN attempt = fv THEN NULL WHEN bad_qty THEN 'bad_qty' ELSE 'unknown_sku' END AS reason,
  lines, CAST(CASE WHEN attempt = fv THEN u ELSE 0 END AS BIGINT) AS units FROM f
"""


def scd2_stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of stock per store, sku and lot from full snapshots applied in version order.

    Snapshots are applied incrementally: the first half of the versions, then
    the rest on top of the stored history; applying the last batch again is
    a no-op because only versions above the last applied one are taken.
    """
    snaps = stock_rows(spark, root).select("store_id", "sku", "lot", "on_hand", "snapshot_version")
    keys = ["store_id", "sku", "lot"]
    base = job_dir(spark, "scd2_stock")
    bounds = snaps.agg(F.min("snapshot_version").alias("lo"), F.max("snapshot_version").alias("hi")).first()
    if bounds["lo"] is None:
        return scd2_apply(None, snaps, keys, "on_hand", "snapshot_version", None)
    mid = (bounds["lo"] + bounds["hi"]) // 2
    first = scd2_apply(None, snaps.where(F.col("snapshot_version") <= mid), keys, "on_hand", "snapshot_version", None)
    first.write.mode("overwrite").parquet(f"{base}/h1")
    second = scd2_apply(spark.read.parquet(f"{base}/h1"), snaps, keys, "on_hand", "snapshot_version", mid)
    second.write.mode("overwrite").parquet(f"{base}/h2")
    replay = scd2_apply(spark.read.parquet(f"{base}/h2"), snaps, keys, "on_hand", "snapshot_version", bounds["hi"])
    replay.write.mode("overwrite").parquet(f"{base}/h3")
    return spark.read.parquet(f"{base}/h3").select("store_id", "sku", "lot", "on_hand", "start_version", "end_version")


SCD2_STOCK_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
v AS (SELECT snapshot_version AS ver, row_number() OVER (ORDER BY snapshot_version) AS i,
             lead(snapshot_version) OVER (ORDER BY snapshot_version) AS nxt FROM (SELECT DISTINCT snapshot_version FROM s)),
r AS (SELECT s.*, v.i FROM s JOIN v ON s.snapshot_version = v.ver),
g AS (SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1 OR lag(on_hand) OVER w IS DISTINCT FROM on_hand
                     THEN 1 ELSE 0 END AS st FROM r WINDOW w AS (PARTITION BY store_id, sku, lot ORDER BY i)),
h AS (SELECT *, sum(st) OVER (PARTITION BY store_id, sku, lot ORDER BY i ROWS UNBOUNDED PRECEDING) AS isl FROM g),
x AS (SELECT store_id, sku, lot, isl, min(snapshot_version) AS start_version, max(i) AS li, first(on_hand) AS on_hand FROM h GROUP BY ALL)
SELECT store_id, sku, lot, on_hand, start_version, v.nxt AS end_version FROM x JOIN v ON v.i = x.li
"""


def append_with_cast(spark: SparkSession, root: str, split_version: int = 26) -> DataFrame:
    """Append stock batches that arrive with narrower types to the stock table without changing its schema.

    The batch is reconciled to the target schema by name with ``DataFrame.to``
    (safe up-casts only) before the append.
    """
    s = read_table(spark, root, "stock_snapshots")
    path = job_dir(spark, "stock_table") + "/stock"
    s.where(F.col("snapshot_version") <= split_version).write.mode("overwrite").parquet(path)
    target = spark.read.parquet(path)
    batch = s.where(F.col("snapshot_version") > split_version).select(
        F.col("snapshot_version").cast("int"), "store_id", "sku", "lot", "sell_by",
        F.col("on_hand").cast("smallint"), "taken_at")
    batch.to(target.schema).write.mode("append").parquet(path)
    out = spark.read.parquet(path)
    if out.schema != target.schema:
        raise ValueError("append changed the stock table schema")
    return out


APPEND_WITH_CAST_SQL = "SELECT * FROM stock_snapshots"


def accepted_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Lines of goods that really came in: of each delivery the lowest attempt with good quantities and known skus only."""
    lines = distinct_by(read_table(spark, root, "receipt_lines"), ["delivery_id", "attempt", "line_no"])
    decided = booking_decisions(lines, read_table(spark, root, "products").select("sku"), None)
    return lines.join(decided.where("status = 'booked'").select("delivery_id", "attempt"), ["delivery_id", "attempt"])


def flows_between_counts(counts: DataFrame, events: DataFrame, keys: list[str], number: str, at: str, amounts: list[str]) -> DataFrame:
    """Adds to each count the sums of ``amounts`` over its key's events after the count before it, up to its own time.

    ``counts`` are numbered by ``number``, and both tables have their time in ``at``; sums are NULL for the first count of a key.  Events are first
    summed by day.  On days with a count they are summed by how many counts of that day came before them, so that an
    event at the very time of a count belongs to it.  One ordered pass per key then takes running totals over these
    sums; it never sees single events.
    """
    day = F.to_date(at)
    count_days = counts.select(day.alias("day")).distinct()
    by_day = events.withColumn("day", day)
    busy = by_day.join(F.broadcast(count_days), "day", "left_semi")
    calm = by_day.join(F.broadcast(count_days), "day", "left_anti")
    times = counts.groupBy(*keys, day.alias("day")).agg(F.array_sort(F.collect_set(at)).alias("times"))
    earlier = F.coalesce(F.size(F.filter("times", lambda t: t < F.col(at))), F.lit(0))
    slotted = busy.join(times, [*keys, "day"], "left").withColumn("slot", F.when(F.col("times").isNull(), 0).otherwise(earlier))
    sums = [F.sum(a).alias(a) for a in amounts]
    flows = slotted.groupBy(*keys, "day", "slot").agg(*sums).unionByName(
        calm.groupBy(*keys, "day").agg(*sums).withColumn("slot", F.lit(0)))
    placed = counts.withColumn("day", day).join(times, [*keys, "day"])
    placed = placed.withColumn("slot", F.array_position("times", F.col(at)).cast("int") - 1).drop("times")
    both = placed.withColumn("is_count", F.lit(1)).unionByName(flows.withColumn("is_count", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("day", "slot", "is_count")
    running = both.withColumns({a: F.coalesce(F.sum(a).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)) for a in amounts})
    before = Window.partitionBy(*keys).orderBy(number)
    return running.where("is_count = 1").withColumns({a: F.col(a) - F.lag(a).over(before) for a in amounts}).drop("day", "slot", "is_count")


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every stock count beside what the count before it, goods received and units sold since lead to expect."""
    keys = ["store_id", "sku"]
    counts = stock_rows(spark, root).groupBy(*keys, "snapshot_version").agg(
        F.coalesce(F.sum("on_hand"), F.lit(0)).cast("bigint").alias("counted"), F.max("taken_at").alias("at"))
    came = accepted_receipts(spark, root).select(*keys, F.col("received_at").alias("at"), F.col("qty").cast("bigint").alias("received"), F.lit(0).cast("bigint").alias("sold"))
    went = scan_lines(spark, root, [*keys, "scanned_at", "qty"], where=F.col("sku").isNotNull() & F.col("qty").isNotNull()).select(
        *keys, F.col("scanned_at").alias("at"), F.lit(0).cast("bigint").alias("received"), F.col("qty").cast("bigint").alias("sold"))
    flows = flows_between_counts(counts, came.unionByName(went), keys, "snapshot_version", "at", ["received", "sold"])
    previous = F.lag("counted").over(Window.partitionBy(*keys).orderBy("snapshot_version"))
    j = flows.withColumn("previous_units", previous).where("previous_units is not null").join(
        read_table(spark, root, "products").select("sku", "cost_cents"), "sku", "left")
    expected = F.col("previous_units") + F.col("received") - F.col("sold")
    gap = F.col("counted") - expected
    return j.select(*keys, "snapshot_version", "previous_units", "received", "sold", expected.alias("expected"), "counted",
                    gap.alias("gap"), (gap * F.col("cost_cents")).alias("gap_value_cents"))


STOCK_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
c AS (SELECT store_id, sku, snapshot_version, CAST(coalesce(sum(on_hand), 0) AS BIGINT) AS counted, max(taken_at) AS t FROM s GROUP BY ALL),
w AS (SELECT *, lag(counted) OVER o AS previous_units, lag(t) OVER o AS since FROM c WINDOW o AS (PARTITION BY store_id, sku ORDER BY snapshot_version)),
r AS (SELECT DISTINCT ON (delivery_id, attempt, line_no) * FROM receipt_lines),
a AS (SELECT delivery_id, attempt FROM r GROUP BY ALL HAVING bool_and(coalesce(qty > 0, false) AND sku IN (SELECT sku FROM products))),
f AS (SELECT delivery_id, min(attempt) AS attempt FROM a GROUP BY ALL),
g AS (SELECT r.* FROM r JOIN f USING (delivery_id, attempt)),
l AS (SELECT DISTINCT ON (line_id) store_id, sku, scanned_at, qty FROM scan_lines),
i AS (SELECT w.store_id, w.sku, snapshot_version, sum(qty) AS q FROM w JOIN g ON g.store_id = w.store_id AND g.sku = w.sku AND received_at > since AND received_at <= t GROUP BY ALL),
o AS (SELECT w.store_id, w.sku, snapshot_version, sum(qty) AS q FROM w JOIN l ON l.store_id = w.store_id AND l.sku = w.sku AND scanned_at > since AND scanned_at <= t GROUP BY ALL),
j AS (SELECT w.*, CAST(coalesce(i.q, 0) AS BIGINT) AS received, CAST(coalesce(o.q, 0) AS BIGINT) AS sold FROM w
      LEFT JOIN i USING (store_id, sku, snapshot_version) LEFT JOIN o USING (store_id, sku, snapshot_version) WHERE previous_units IS NOT NULL)
SELECT j.store_id, j.sku, snapshot_version, previous_units, received, sold, previous_units + received - sold AS expected, counted,
       counted - (previous_units + received - sold) AS gap, (counted - (previous_units + received - sold)) * p.cost_cents AS gap_value_cents
FROM j LEFT JOIN products p ON p.sku = j.sku
"""
