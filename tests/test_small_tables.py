"""Jobs on small tables made up for the tests, with answers worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aislekit.functions.jsonish import compact, flatten_arrays, parse_json, strip_nulls
from aislekit.operators.aggregates import key_drivers
from aislekit.plans import catalog, forecasting, ingest, orders, text_jobs
from aislekit.streaming.publish import PartitionedTable


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """Writes rows, given as dicts, under the schema of a table; columns left out are NULL."""
    def write(name, rows):
        schema = spark.read.parquet(f"{sf0001}/{name}.parquet").schema
        full = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_pack_sizes(spark, tables):
    sizes = {"A": (330, "6 x 330 ml"), "B": (300, "1.5L"), "C": (120, "12 ct"), "D": (100, "family size"), "E": (1, "9" * 30 + " ct")}
    root = tables("products", [dict(sku=k, category="c", price_cents=p, size_text=t) for k, (p, t) in sizes.items()])
    got = {r.sku: (r.base_qty, r.unit, r.rank) for r in catalog.pack_size_ranking(spark, root).collect()}
    assert (got["A"], got["B"], got["C"]) == ((1980, "ml", 1), (1500, "ml", 2), (12, "ct", 1)) and got["D"] == (None, None, None)
    assert got["E"][0] is None


def test_token_budget(spark, tables):
    root = tables("products", [dict(sku="A", name="Oat milk", brand="Bo", category="dairy", size_text="1 l", price_cents=99)])
    got = {r.template: (r.prompts, r.tokens, r.saving_pct) for r in catalog.token_budget(spark, root).collect()}
    assert got == {"short": (1, 5, 84.8), "verbose": (1, 33, None)}


def scans(quantities, first, sku="A"):
    return [dict(line_id=i, store_id="s1", sku=sku, qty=q, scanned_at=dt.datetime.combine(first, dt.time(12)) + dt.timedelta(days=i)) for i, q in enumerate(quantities)]


def test_forecast_of_steady_sales(spark, tables):
    tables("scan_lines", scans([4] * 28, forecasting.LAST_4_WEEKS[0]))
    root = tables("price_feed", [dict(entry_id=i, scope="store", store_id=s, sku="A", effective_day=dt.date(2025, 1, 6), feed_batch=1, price_cents=5) for i, s in enumerate(("s1", None))])
    got = forecasting.promo_forecast(spark, root).collect()
    assert len(got) == 56 and all(r.forecast == (4.0 if r.store_id else 0.0) for r in got)


def test_display_effect_of_a_clear_lift(spark, tables):
    # weeks of 10 and 12 units in turn, then four weeks of 13: 28 days * (13 - 11) = 56 more than expected
    tables("scan_lines", scans([10 + 2 * (d // 7 % 2) for d in range(84)] + [13] * 28, forecasting.PRE[0]))
    got = forecasting.endcap_effect(spark, tables("products", [dict(sku="A", department="d")])).collect()
    assert [(r.post_days, r.expected, r.absolute_effect, r["class"]) for r in got] == [(28, 308.0, 56.0, "lift")]
    assert got[0].p_value < 1e-9 and abs(got[0].relative_effect - 56 / 308) < 1e-12


def test_till_lines_without_a_letter_match_nothing(spark, tables):
    tables("scan_lines", [dict(line_id=i, till_text=t) for i, t in enumerate(("MILK", "***"))])
    root = tables("products", [dict(sku="A", name="Bread"), dict(sku="B", name=" milk "), dict(sku="C", name="!!")])
    got = {r.till_text: (r.sku, r.score, r.margin) for r in text_jobs.receipt_line_matcher(spark, root).collect()}
    assert got == {"MILK": ("B", 1.0, 1.0), "***": ("A", 0.0, 0.0)}


def test_the_sales_mart_keeps_narrow_lines_without_copies(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "job_dir", lambda spark, job: f"{tmp_path}/{job}")
    line = dict(store_id="s", sku="A", amount_cents=5, discount_cents=0, till_text="t", scanned_at=dt.datetime(2026, 12, 2), loaded_at=dt.datetime(2026, 12, 3))
    early = dict(line, line_id=9, qty=1, loaded_at=dt.datetime(2026, 11, 30))
    root = tables("scan_lines", [early, *(dict(line, line_id=i, qty=q) for i, q in enumerate((-1, 0, None, 4)))] * 3)
    assert [(r.lines, r.units, r.returns, r.amount_cents) for r in ingest.nightly_sales_mart(spark, root).collect()] == [(3, 4, 1, 15)]
    lines = spark.read.parquet(f"{tmp_path}/sales_mart/lines")
    assert lines.count() == 3 and "till_text" not in lines.columns
    assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/sales_mart/quarantine").collect()) == ["null_qty", "zero_qty"]


def test_json_of_any_depth():
    deep = json.loads("[" * 5000 + "1,null" + "]" * 5000)
    assert [item for _, item in flatten_arrays(deep)] == [1, None]
    assert strip_nulls(deep)[1:] == (0, 1) and [item for _, item in flatten_arrays(deep)] == [1]
    assert strip_nulls({"a": None, "b": [None, {"c": None}]}) == ({"b": [{}]}, 2, 1)
    assert compact(json.loads('{"a":"\\ud83d"}')).encode() == b'{"a":"\\ud83d"}'


def test_an_unreadable_commit_log_is_an_error(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/t", "k bigint", F.col("k"))
    assert table.read().count() == 0
    table.replace(1, spark.range(3).toDF("k"), lambda stored, new: new)
    assert table.read().count() == 3
    (tmp_path / "t/_commits/part-broken.parquet").write_bytes(b"made-up text that is no parquet file")
    with pytest.raises(Exception):
        table.read()


def test_key_drivers_of_very_large_sales(spark):
    big = 10**13
    rows = [("a", True, 3 * big), ("a", False, big), ("b", True, 2 * big), ("b", False, 2 * big)]
    df = spark.createDataFrame(rows, "d string, now boolean, amount bigint")
    got = {r.d: r.unexpected_difference for r in key_drivers(df, ["d"], F.col("now"), F.col("amount")).collect()}
    assert got == {"a": 2.0 * big, "b": -4.0 * big, None: 2.0 * big}


def test_endless_numbers_in_orders(spark, tables):
    texts = ['[{"qty":1e999,"price_cents":1}]', '[{"qty":%s}]' % ("9" * 401), '[{"qty":NaN}]', '[{"qty":2,"price_cents":3}]', '[{"qty":%s}]' % ("9" * 5000)]
    root = tables("web_orders", [dict(order_id=str(i), manifest=t) for i, t in enumerate(texts)])
    got = {r.order_id: (r["items"], r.units, r.value_cents) for r in orders.nested_basket_lines(spark, root).collect()}
    assert got == {"0": (1, None, None), "1": (1, None, None), "2": (None, None, None), "3": (1, 2, 6), "4": (1, None, None)}
    assert parse_json("[NaN]") == (False, None) and compact(parse_json('{"a":[-1e999,"Infinity"]}')[1]) == '{"a":[-1e999,"Infinity"]}'
