"""Operators on small hand-built rows, including the edge cases the jobs rely on."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aislekit.operators.graph import bounded_walks
from aislekit.operators.joins import as_of_latest, join_null_safe, nearest_by_band
from aislekit.operators.spatial import boxes_containing, radius_join


def test_as_of_latest_against_brute_force(spark):
    rnd = random.Random(3)
    events = [("k%d" % rnd.randint(0, 3), rnd.randint(0, 30), rnd.randint(0, 50), i, rnd.choice([None, 1, 2]))
              for i in range(200)]
    probes = sorted({("k%d" % rnd.randint(0, 4), rnd.randint(0, 40)) for _ in range(100)})
    ev = spark.createDataFrame(events, "key string, t int, rank1 int, rank2 int, val int")
    pr = spark.createDataFrame(probes, "key string, pt int")
    got = {(r.key, r.pt): (None if r.winner is None else r.winner.val)
           for r in as_of_latest(pr, ev, ["key"], "pt", F.col("t"), ["rank1", "rank2"], ["val"]).collect()}
    for k, pt in probes:
        cands = [e for e in events if e[0] == k and e[1] <= pt]
        want = max(cands, key=lambda e: (e[2], e[3]))[4] if cands else None
        assert got[(k, pt)] == want


def test_radius_join_matches_brute_force_including_boundary(spark):
    rnd = random.Random(5)
    pts = [("p%d" % i, rnd.uniform(0, 10000), rnd.uniform(0, 10000)) for i in range(300)]
    pts.append(("edge", 2500.0, 0.0))  # exactly on the radius of the centre at the origin
    centres = [("s%d" % i, rnd.uniform(0, 10000), rnd.uniform(0, 10000)) for i in range(10)] + [("origin", 0.0, 0.0)]
    p = spark.createDataFrame(pts, "pid string, px double, py double")
    c = spark.createDataFrame(centres, "cid string, cx double, cy double")
    got = {(r.pid, r.cid) for r in radius_join(p, c, 2500.0, "px", "py", "cx", "cy").collect()}
    want = {(a, b) for a, x, y in pts for b, u, v in centres if math.sqrt((x - u) ** 2 + (y - v) ** 2) <= 2500.0}
    assert got == want and ("edge", "origin") in got


def test_boxes_strict_and_degenerate(spark):
    boxes = spark.createDataFrame([("z1", 0.0, 0.0, 10.0, 10.0), ("flat", 0.0, 5.0, 10.0, 5.0)],
                                  "zone string, min_x double, min_y double, max_x double, max_y double")
    pts = spark.createDataFrame([("in", 5.0, 5.0), ("edge", 10.0, 5.0), ("out", 11.0, 5.0)], "pid string, x double, y double")
    got = {(r.zone, r.pid) for r in boxes_containing(pts, boxes, "x", "y", cell=3.0).collect()}
    assert got == {("z1", "in")}


def test_nearest_by_band_matches_brute_force(spark):
    rnd = random.Random(11)
    items = [("s%03d" % i, rnd.choice(["a", "b", "c"]), rnd.choice([100, 100, 250, rnd.randint(0, 5000)]),
              rnd.randint(1, 40), rnd.random() < 0.5) for i in range(120)]
    items.append(("lonely", "zzz", 99999, 1, False))
    df = spark.createDataFrame(items, "sku string, category string, price_cents bigint, case_pack int, organic boolean")

    def dist(q, t):
        return (F.when(F.col(q + "category") != F.col(t + "category"), 1000).otherwise(0)
                + F.abs(F.col(q + "price_cents") - F.col(t + "price_cents"))
                + F.floor(F.abs(F.col(q + "case_pack") - F.col(t + "case_pack")) / 10)
                + F.when(F.col(q + "organic") != F.col(t + "organic"), 50).otherwise(0))

    got = {(r.sku, r.rank): (r.sub_sku, r.distance)
           for r in nearest_by_band(df, "sku", "price_cents", "category", dist, 2, 1000, first_radius=8).collect()}

    def d(a, b):
        return (1000 if a[1] != b[1] else 0) + abs(a[2] - b[2]) + abs(a[3] - b[3]) // 10 + (50 if a[4] != b[4] else 0)

    for q in items:
        ranked = sorted((d(q, t), t[0]) for t in items if t[0] != q[0])[:2]
        for i, (dd, s) in enumerate(ranked, 1):
            assert got[(q[0], i)] == (s, dd)


def test_bounded_walks_counts_and_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    starts = spark.createDataFrame([("a",)], "node string")
    walks = {tuple(r.path) for r in bounded_walks(starts, edges, 3).collect()}
    assert walks == {("a", "b"), ("a", "b", "a"), ("a", "b", "c"), ("a", "b", "a", "b")}
    simple = {tuple(r.path) for r in bounded_walks(starts, edges, 3, simple=True).collect()}
    assert simple == {("a", "b"), ("a", "b", "c")}


def test_join_null_safe_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "k string, w int")
    assert {(r.k, r.v, r.w) for r in join_null_safe(a, b, ["k"]).collect()} == {(None, 1, 10)}
    assert join_null_safe(a, b, ["k"], "left_anti").count() == 1
