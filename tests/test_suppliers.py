"""New costs from price sheets, against plain Python; and groups of linked nodes."""

import datetime as dt
import html
import re

from aislekit.operators.graph import linked_groups
from aislekit.plans import suppliers
from tests.oracle import duck


def offer(markup, skus):
    words = html.unescape(re.sub("<[^>]*>", " ", markup or "")).split()
    sku = next((w for w in words if w in skus), None)
    if sku is None or not re.fullmatch(r"\$?[0-9]{1,4}\.[0-9]{2}", words[-1]) or "x" not in words:
        return sku, None
    at = len(words) - 1 - words[::-1].index("x")
    units = int(words[at - 1]) if at and re.fullmatch("[0-9]+", words[at - 1]) else 0
    cents = int(re.sub("[^0-9]", "", words[-1]))
    return sku, (2 * cents + units) // (2 * units) if 1 <= units <= 9999 else None


def test_new_costs_equal_a_plain_reading_of_the_sheets(spark, sf001, odd):
    for root in (sf001, odd):
        con = duck(root)
        products = {r[0]: r[1:] for r in con.execute("SELECT sku, cost_cents, price_cents FROM products").fetchall()}
        want = {}
        for row_id, supplier, day, markup in con.execute("SELECT row_id, supplier_id, sheet_date, html FROM supplier_sheets ORDER BY sheet_date, row_id").fetchall():
            sku, cost = offer(markup, products)
            if cost is not None:
                old, price = products[sku]
                want[sku] = (supplier, day, old, cost, None if price is None else (price - cost) * 4 < price)
        for _ in range(2):
            got = {r.sku: tuple(r)[1:] for r in suppliers.supplier_cost_update(spark, root).collect()}
            assert got == want and got


def test_odd_sheet_rows(spark):
    texts = [  # made up for the test
        "<td>A</td><td>4&nbsp;x&nbsp;1</td><td>$1.30</td>", "B A 3 x 2 x 9 1.00", "A 0 x 1 1.00", "A x 1.00", "A 99999999999999999999 x 1.00",
        "A 2 x 1.00\n", "A 2 x 1.005", "", None, "a 2 x 1.00", "A 00002 x 10000.00"]
    rows = spark.createDataFrame([(i, "s", dt.date(2026, 1, 1), t) for i, t in enumerate(texts)], "row_id bigint, supplier_id string, sheet_date date, html string")
    got = {r.row_id: (r.sku, r.cost_cents) for r in suppliers.sheet_offers(rows, spark.createDataFrame([("A",), ("B",)], "sku string")).collect()}
    assert got == {i: o for i, o in enumerate(offer(t, {"A", "B"}) for t in texts) if o[0]}
    assert got[0] == ("A", 33) and got[1] == ("B", 50)


def test_groups_of_long_chains(spark):
    chain = [(f"{i:03d}", link) for i in range(60) for link in (i, i + 1)]
    members = spark.createDataFrame([*chain, *chain, ("x", 900), ("y", 900), ("z", 901)], "node string, link int")
    got = {r.node: r.group_id for r in linked_groups(members).collect()}
    assert got == {**{node: "000" for node, _ in chain}, "x": "x", "y": "x", "z": "z"}
    assert linked_groups(members.where("false")).count() == 0
