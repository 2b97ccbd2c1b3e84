"""Laws the jobs promise: idempotent reruns, error bounds of sketches, exact parts of model jobs."""

import math
import xml.etree.ElementTree as ET

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislekit.operators.cdc import merge_values, replace_by_keys, scd2_apply
from aislekit.plans import ingest, models, sketches
from tests.oracle import assert_same


def test_merge_twice_is_unchanged(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "sku string, price_cents bigint")
    feed = spark.createDataFrame([("a", 5), ("b", None), ("d", 7), ("e", None)], "sku string, price_cents bigint")
    once = merge_values(target, feed, ["sku"], "price_cents")
    got = {r.sku: (r.price_cents, r.action) for r in once.collect()}
    assert got == {"a": (5, "updated"), "c": (None, "unchanged"), "d": (7, "inserted")}
    twice = merge_values(once.select("sku", "price_cents"), feed, ["sku"], "price_cents")
    assert {r.action for r in twice.collect()} == {"unchanged"}


def test_replace_by_keys_null_safe_is_idempotent(spark):
    # a NULL store key loaded twice must not pile up
    target = spark.createDataFrame([(None, 1, 10), ("s1", 1, 20)], "store string, day int, v int")
    batch = spark.createDataFrame([(None, 1, 11)], "store string, day int, v int")
    once = replace_by_keys(target, batch, ["store", "day"])
    twice = replace_by_keys(once, batch, ["store", "day"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    plain = replace_by_keys(replace_by_keys(target, batch, ["store", "day"], False), batch, ["store", "day"], False)
    assert plain.count() == 4


def test_scd2_incremental_equals_one_pass_and_replay_is_noop(spark):
    rows = [("k", 1, 5), ("k", 2, 5), ("k", 3, 6), ("k", 5, 6), ("j", 2, None), ("j", 3, None), ("j", 4, 1)]
    snaps = spark.createDataFrame([(a, v, o) for a, v, o in rows] + [("x", 5, 0)], "key string, version bigint, on_hand int")
    all_v = scd2_apply(None, snaps, ["key"], "on_hand", "version", None)
    first = scd2_apply(None, snaps.where("version <= 3"), ["key"], "on_hand", "version", None)
    second = scd2_apply(first, snaps, ["key"], "on_hand", "version", 3)
    replay = scd2_apply(second, snaps, ["key"], "on_hand", "version", 5)
    def norm(df):
        return sorted(map(tuple, df.select("key", "on_hand", "start_version", "end_version").collect()), key=str)

    assert norm(all_v) == norm(second) == norm(replay)
    assert ("k", 5, 1, 3) in norm(all_v) and ("k", 6, 3, 4) in norm(all_v) and ("k", 6, 5, None) in norm(all_v)


STOCKOUT_EXACT_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_version, store_id, sku, lot) * FROM stock_snapshots),
c AS (SELECT store_id, sku, snapshot_version AS v, sum(coalesce(on_hand, 0)) AS oh, max(taken_at) AS t FROM s GROUP BY ALL),
l AS (SELECT DISTINCT ON (line_id) * FROM scan_lines WHERE sku IS NOT NULL AND qty IS NOT NULL),
e AS (SELECT c.*, n.oh AS next_oh,
        (SELECT coalesce(sum(qty), 0) FROM l WHERE l.store_id = c.store_id AND l.sku = c.sku
         AND l.scanned_at >= c.t - INTERVAL 14 DAY AND l.scanned_at < c.t) AS demand
      FROM c JOIN products p USING (sku) LEFT JOIN c n ON n.store_id = c.store_id AND n.sku = c.sku AND n.v = c.v + 1
      WHERE c.v < 52 AND c.v > 36)
SELECT count(*) AS holdout_rows, count(*) FILTER (WHERE next_oh IS NULL OR next_oh = 0) AS holdout_stockouts,
       avg(CASE WHEN (oh < demand) = (next_oh IS NULL OR next_oh = 0) THEN 1.0 ELSE 0.0 END) AS rule_accuracy
FROM e
"""


def test_stockout_exact_parts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = models.stockout_classifier(spark, root)
    assert_same(out.select("holdout_rows", "holdout_stockouts", "rule_accuracy"), root, STOCKOUT_EXACT_SQL)
    acc = out.first().model_accuracy
    assert 0.0 <= acc <= 1.0


def test_new_item_demand_matches_least_squares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    feats = {r.sku: r for r in models.item_demand_features(spark, root).collect()}
    import datetime as dt
    train = [r for r in feats.values() if r.launched_on < dt.date(2026, 1, 1) and r.weekly_units > 0]
    cats = sorted({r.category for r in train})

    def x(r):
        return [1.0] + [1.0 if r.category == c else 0.0 for c in cats[1:]] + [r.ln_price, r.shelf_level or 0.0, r.promo,
                                                                                r.organic]

    beta, *_ = np.linalg.lstsq(np.array([x(r) for r in train]), np.log([r.weekly_units for r in train]), rcond=None)
    got = {r.sku: r.predicted_weekly_units for r in models.new_item_demand(spark, root).collect()}
    assert got
    for sku, pred in got.items():
        assert math.isclose(pred, math.exp(float(np.dot(x(feats[sku]), beta))), rel_tol=1e-6)


def test_scan_export_load_quarantines_with_reasons(spark, data_dir):
    root = f"{data_dir}/odd"
    out = ingest.scan_export_load(spark, root)
    assert out.groupBy("line_id").count().where("count > 1").count() == 0
    assert out.where(F.col("sku").isNull() | F.col("qty").isNull() | (F.col("qty") == 0)).count() == 0
