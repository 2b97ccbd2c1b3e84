"""Tables that go on from run to run: partitions replaced one by one, deliveries booked once, stored set sketches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aislekit.plans import sketches
from aislekit.plans.stock import book_new_deliveries, booked_stock
from aislekit.streaming.jobs import PRICE_FILE_SCHEMA, newest_versions
from aislekit.streaming.publish import PartitionedTable
from tests.oracle import duck


def test_only_touched_partitions_are_written(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/t", "k bigint, v string", F.col("k"))
    rows = lambda *r: spark.createDataFrame(list(r), "k bigint, v string")
    content = lambda **at: sorted((r.k, r.v) for r in table.read(**at).collect() if r.v)
    keep = lambda stored, new: stored.unionByName(new)
    table.replace(0, rows((1, "a"), (2, "b"), (3, "c")), keep)
    table.replace(1, rows((2, "d")), keep)
    assert [name for name in os.listdir(tmp_path / "t/v1") if name.startswith("part=")] == ["part=2"]
    assert content() == [(1, "a"), (2, "b"), (2, "d"), (3, "c")]
    table.replace(1, rows((2, "d")), keep)  # a batch replayed after a restart
    assert content() == [(1, "a"), (2, "b"), (2, "d"), (3, "c")]
    table.replace(2, rows((1, "x")), lambda stored, new: new.where("false"))  # an emptied partition
    assert content() == [(2, "b"), (2, "d"), (3, "c")] and content(before=1) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.next_batch() == 3


def test_a_late_old_price_file_is_ignored(spark):
    rows = lambda *r: spark.createDataFrame(list(r), PRICE_FILE_SCHEMA)
    first = newest_versions(rows((None, "f", "A", 2, 10, 1, 1), (None, "f", "A", 2, 12, 1, 2), ("s", "f", "A", 1, 5, 1, 3)))
    late = rows((None, "f", "A", 1, 99, 9, 9), (None, "f", "B", 1, 99, 9, 8), ("s", "f", "B", 2, None, 1, 4))
    got = {(r.store_id, r.sku, r.file_version, r.price_cents) for r in newest_versions(first.unionByName(late.select(*first.columns))).collect()}
    assert got == {(None, "A", 2, 12), ("s", "B", 2, None)}


def test_deliveries_are_booked_once(spark, tmp_path):
    columns = "delivery_id string, attempt int, line_no int, store_id string, sku string, qty int"
    skus = spark.createDataFrame([("A",), ("B",)], "sku string")
    first = [("d1", 1, 1, "s", "A", 5), ("d1", 1, 2, "s", "B", None), ("d2", 1, 1, "s", "A", 3)]
    more = [("d1", 2, 1, "s", "A", 5), ("d2", 2, 1, "s", "A", 3), ("d3", 1, 1, "t", "C", 1)]

    def run(rows):
        got = book_new_deliveries(spark.createDataFrame(rows, columns), skus, str(tmp_path)).collect()
        stock = booked_stock(spark, str(tmp_path))[1].read().collect()
        return {(r.delivery_id, r.attempt): r.reason for r in got}, {(r.store_id, r.sku): r.on_hand for r in stock}

    start = {("d1", 1): "bad_qty", ("d2", 1): None}, {("s", "A"): 3}
    assert run(first) == start and run(first) == start
    after = {**start[0], ("d1", 2): None, ("d2", 2): "already_booked", ("d3", 1): "unknown_sku"}, {("s", "A"): 8}
    assert run(first + more) == after and run(more) == after


def test_reach_from_stored_sketches(spark, sf001, odd):
    for root in (sf001, odd):
        want = {r[:3]: r[3:] for r in duck(root).execute(sketches.AUDIENCE_REACH_WINDOWS_SQL).fetchall()}
        for _ in range(2):  # the second run starts from what the first has stored
            got = {tuple(r)[:3]: tuple(r)[3:] for r in sketches.audience_reach_windows(spark, root).collect()}
            assert got.keys() == want.keys()
            for key, (audience, buyers, reached, _, outside) in want.items():
                allowed = max(3, 0.05 * (audience + outside))
                assert got[key][0] == audience and all(abs(a - b) <= allowed for a, b in zip(got[key], want[key]))


def test_a_new_week_leaves_older_sketches_alone(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 12, day, 12)
    lines = lambda *r: spark.createDataFrame(list(r), "customer_id string, store_id string, scanned_at timestamp_ntz, loaded_at timestamp_ntz")
    old = [("a", "s", at(1), at(2)), ("b", "s", at(1), at(2)), (None, "s", at(1), at(2))]
    sketches.stored_buyers(lines(*old), str(tmp_path))
    # the first line is gone from the input by now, yet its buyer stays in the stored week
    rows = sketches.stored_buyers(lines(old[1], ("b", "s", at(8), at(9))), str(tmp_path))
    got = {r.week.day: r.n for r in rows.select("week", F.theta_sketch_estimate("sketch").alias("n")).collect()}
    assert got == {30: 2, 7: 1}
