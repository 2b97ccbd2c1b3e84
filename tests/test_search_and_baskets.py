"""Vector search, routing, requotes, baskets and stock flows against brute force; all rows are made up for the tests."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislekit.operators import joins, search
from aislekit.operators.metrics import label_metrics
from aislekit.plans import assortment, orders, routing, stock
from aislekit.sources.csv_exports import read_csv_export, write_csv_export


def brute_neighbours(rows, k):
    for key, vector in rows:
        scored = []
        for other, theirs in rows:
            if other != key and len(theirs) == len(vector):
                sizes = np.linalg.norm(vector) * np.linalg.norm(theirs)
                scored.append((-round(float(np.dot(vector, theirs) / sizes), 6) if sizes else 0.0, other))
        yield from ((key, other, rank, 0.0 - score) for rank, (score, other) in enumerate(sorted(scored)[:k], 1))


def test_label_metrics_by_hand(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "truth string, guess string")
    labels = spark.createDataFrame([("a",), ("b",), ("c",), ("unused",)], "issue string")
    got = {r.issue: tuple(r)[1:] for r in label_metrics(df, "guess", "truth", labels).collect()}
    assert got["a"] == (2, 1, 1, 1.0, 0.5, 0.75, 2 / 3) and got["b"] == (1, 3, 1, 1 / 3, 1.0, 0.5, 0.5)
    assert got["c"] == (1, 0, 0, 0.0, 0.0, 0.75, 0.0) and got["unused"] == (0, 0, 0, 0.0, 0.0, 1.0, 0.0)
    assert got[None] == pytest.approx((4, 4, 2, 4 / 9, 0.5, 2 / 3, (2 / 3 + 0.5) / 3))


def test_later_comments_are_routed(spark, data_dir):
    rows = {r.issue: r for r in routing.issue_router(spark, f"{data_dir}/sf0.1").collect()}
    assert rows[None].actual == rows[None].predicted >= 200
    assert rows[None].correct > 0.8 * rows[None].actual > max(r.actual for k, r in rows.items() if k)


def test_the_holdout_teaches_nothing(spark, tmp_path):
    rows = [("the bread was mouldy", "quality", dt.datetime(2026, 1, 1)), ("staff were rude", "staff", dt.datetime(2026, 1, 2)),
            ("rude rude rude", "new issue", dt.datetime(2026, 7, 1)), ("", "staff", dt.datetime(2026, 8, 1)), ("x", None, dt.datetime(2026, 8, 1))]
    spark.createDataFrame(rows, "text string, issue string, posted_at timestamp_ntz").write.parquet(f"{tmp_path}/feedback.parquet")
    got = {r.issue: (r.actual, r.predicted) for r in routing.issue_router(spark, str(tmp_path)).collect()}
    assert got["new issue"] == (1, 0) and got[None] == (2, 2) and set(got) == {"quality", "staff", "new issue", None}


def test_a_missing_item_is_not_priced_from_another_book(spark, tmp_path):
    day = dt.date(2026, 1, 1)
    feed = [(1, "store", "s1", None, "A", 1, day, 100), (2, "chain", None, None, "B", 1, day, 70), (3, "region", None, "north", "A", 1, day, 90)]
    spark.createDataFrame(feed, "entry_id bigint, scope string, store_id string, region string, sku string, feed_batch bigint, effective_day date, price_cents bigint").write.parquet(f"{tmp_path}/price_feed.parquet")
    spark.createDataFrame([("s1", "north"), ("s2", "north"), ("s3", "south")], "store_id string, region string").write.parquet(f"{tmp_path}/stores.parquet")
    items = json.dumps([[{"sku": "A", "qty": 2}], {"sku": "B", "qty": 1}, {"sku": "B", "qty": 10**400}, {"sku": 5, "qty": 1}])
    spark.createDataFrame([(f"o{i}", s, items) for i, s in enumerate(("s1", "s2", "s3", "s9"))] + [("bad", "s1", "[")], "order_id string, store_id string, manifest string").write.parquet(f"{tmp_path}/web_orders.parquet")
    got = {r[0]: tuple(r)[1:] for r in orders.web_order_requote(spark, str(tmp_path)).collect()}
    assert got == {"o0": ("store", 2, 1, 200), "o1": ("region", 2, 1, 180), "o2": ("chain", 2, 1, 70), "o3": ("chain", 2, 1, 70), "bad": ("store", None, None, None)}


def test_events_at_the_time_of_a_count_belong_to_it(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    counts = spark.createDataFrame([("k", 1, at(1, 9)), ("k", 2, at(5, 9)), ("k", 3, at(5, 12)), ("k", 4, at(9, 9)), ("j", 1, at(1, 9))], "key string, number int, at timestamp_ntz")
    events = spark.createDataFrame([("k", t, n) for t, n in ((at(1, 9), 1), (at(1, 10), 2), (at(3, 1), 4), (at(5, 9), 8), (at(5, 10), 16), (at(5, 13), 32), (at(9, 10), 64))], "key string, at timestamp_ntz, units bigint")
    got = {(r.key, r.number): r.units for r in stock.flows_between_counts(counts, events, ["key"], "number", "at", ["units"]).collect()}
    assert got == {("k", 1): None, ("k", 2): 14, ("k", 3): 16, ("k", 4): 32, ("j", 1): None}


def test_a_very_large_basket_keeps_all_its_pairs(spark, tmp_path):
    rows = [(1, f"s{i:03}", 1) for i in range(150)] + [(2, "s000", 1), (2, "s001", 1), (2, "s001", 1), (3, "s000", 1), (3, None, 1), (3, "s001", 0)]
    spark.createDataFrame(rows, "basket_id bigint, sku string, qty int").write.parquet(f"{tmp_path}/scan_lines.parquet")
    got = {(r.if_sku, r.then_sku): r for r in assortment.basket_affinity(spark, str(tmp_path)).collect()}
    assert len(got) == 150 * 149 and got["s000", "s001"].baskets_together == 2
    assert got["s000", "s001"].confidence == pytest.approx(2 / 3) and got["s001", "s000"].lift == pytest.approx(1.0)


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", " ", "  two  ", "a,b", 'say "hi"', '"', "line\nbreak", "cr\rlf\r\nend", "\\", '\\"', "null", "#x", "007", "Ünï ✓ 😀", ",", "x" * 300_000]
    rows = [(i, t, None if i % 2 else dt.date(2026, 1, 1)) for i, t in enumerate(texts)]
    form = "n int, t string, d date"
    write_csv_export(spark.createDataFrame(rows, form), f"{tmp_path}/csv", rows_per_file=3)
    assert sorted(map(tuple, read_csv_export(spark, f"{tmp_path}/csv", form).collect())) == rows


def test_till_texts_that_differ_in_their_price_share_one_search(spark):
    texts = spark.createDataFrame([("MILK 1.20",), ("milk 13.99",), ("MILKS 1.20",)], "line string")
    terms = spark.createDataFrame([(t,) for t in (" mi", "mil", "ilk", "lk ", " bu")], "term string")
    got = {r.line: (r.q2, r.sought) for r in search.known_trigrams(texts, "line", "line", terms).collect()}
    assert got == {"MILK 1.20": (9, " miilklk mil"), "milk 13.99": (10, " miilklk mil"), "MILKS 1.20": (10, " miilkmil")}


def test_till_text_matches_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["rye", "bread", "milk", "oat", "rye-rye", "MILK", "aaaa", "a", "ham"]
    docs = [(f"s{i:03d}", " ".join(rng.choices(words, k=rng.randint(1, 3)))) for i in range(60)] + [("s900", "!!")]
    lines = {f"{' '.join(rng.choices(words, k=rng.randint(1, 3)))} {rng.randint(1, 9)}.{rng.randint(10, 99)}" for _ in range(150)}

    def counts(text):
        text = f" {re.sub('[^a-z0-9]+', ' ', text.lower()).strip()} "
        return Counter(text[i:i + 3] for i in range(len(text) - 2))

    vectors = {sku: counts(name) for sku, name in docs}
    found = search.trigram_cosine_best(spark.createDataFrame([(t,) for t in lines], "line string"), "line", "line", spark.createDataFrame(docs, "sku string, name string"), "sku", "name")
    got = {r.line: r for r in found.collect()}
    for line in lines:
        q = counts(line)
        dots = {sku: sum(n * d[t] for t, n in q.items()) for sku, d in vectors.items()}
        ranked = sorted((-Fraction(dot * dot, sum(m * m for m in vectors[sku].values())), sku) for sku, dot in dots.items() if dot)[:2]
        scores = [math.sqrt(-share / sum(n * n for n in q.values())) for share, _ in ranked]
        assert (got[line].best, got[line].matched) == (ranked[0][1], len(ranked))
        assert [got[line].score, got[line].second] == pytest.approx(scores)


def test_alike_items_meet_others_once(spark):
    items = spark.createDataFrame([(f"s{i:03d}", "c", 100) for i in range(400)] + [("t", "c", 130)], "sku string, category string, price bigint")
    pairs = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(gap):
        pairs.add(1)
        return gap

    found = joins.nearest_by_band(items, "sku", "price", "category", lambda q, t: counted(F.abs(F.col(f"{q}price") - F.col(f"{t}price"))), 2, 1000)
    got = {(r.sku, r.rank): (r.sub_sku, r.distance) for r in found.collect()}
    assert len(got) == 802 and got["s000", 1] == ("s001", 0) and got["s001", 2] == ("s002", 0) and got["s300", 2] == ("s001", 0) and got["t", 1] == ("s000", 30)
    assert pairs.value < 100  # of 160,400 pairs of items
