"""Readers: typed CSV with bad rows kept aside."""

from aislekit.sources.csv_exports import csv_typed_load


def test_csv_typed_load_keeps_bad_rows(spark, tmp_path):
    # made-up export rows for the test; the second has a non-numeric quantity
    path = tmp_path / "scans.csv"
    path.write_text("store,sku,qty\nST001,P1,2\nST002,P2,two\n,P3,\n")
    df = csv_typed_load(spark, str(path), "store string, sku string, qty int", bad_rows="_bad")
    rows = {r.sku: r for r in df.collect()}
    assert rows["P1"].qty == 2 and rows["P1"]._bad is None
    assert rows["P2"].qty is None and rows["P2"]._bad == "ST002,P2,two"
    assert rows["P3"].store is None and rows["P3"].qty is None and rows["P3"]._bad is None
