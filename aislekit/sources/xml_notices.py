"""Ship-notice XML: one typed row per line element, failed casts and unknown fields kept as rescued text."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KNOWN_CHILDREN = ("sku", "qty", "unit_cost")

_LINES = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("root_id", T.StringType()),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("no", T.StringType()), T.StructField("sku", T.StringType()),
        T.StructField("qty", T.StringType()), T.StructField("unit_cost", T.StringType()),
        T.StructField("other", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def parse_notice(body):
    """``(ok, root id, [line fields])`` of one XML document; text is kept exactly as written."""
    if body is None or not body.strip():
        return False, None, None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, None, None
    lines = []
    for el in root.findall("line"):
        row = {"no": el.get("no"), "sku": None, "qty": None, "unit_cost": None, "other": {}}
        for child in el:
            text = child.text if child.text is not None else ""
            if child.tag in KNOWN_CHILDREN:
                row[child.tag] = text
            else:
                row["other"][child.tag] = text
        lines.append(row)
    return True, root.get("id"), lines


@F.pandas_udf(_LINES)
def _parse_notices(bodies: pd.Series) -> pd.DataFrame:
    rows = [parse_notice(b) for b in bodies]
    return pd.DataFrame(rows, columns=["ok", "root_id", "lines"])


def xml_rescued_ingest(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Parse XML documents into one row per ``line`` element, and list the unparseable files.

    Each document is parsed inside a task; the typed columns are then cast
    with ``try_cast``: a value that fails becomes NULL and its text goes into
    ``rescued`` under the field name, as does any unknown child element.
    Returns ``(lines, malformed)``.
    """
    parsed = files.select(name_col, _parse_notices(body_col).alias("p"))
    bad = parsed.where(~F.col("p.ok")).select(F.col(name_col).alias("file_name"))
    rows = parsed.where(F.col("p.ok")).select(
        F.col(name_col).alias("file_name"), F.col("p.root_id").alias("asn_id"),
        F.posexplode("p.lines").alias("pos", "l"))
    no, qty, cost = F.col("l.no"), F.col("l.qty"), F.col("l.unit_cost")
    no_i, qty_i, cost_d = no.try_cast("int"), qty.try_cast("int"), cost.try_cast("decimal(8,2)")

    def failed(name, raw, typed):
        return F.when(raw.isNotNull() & typed.isNull(), F.map_from_arrays(F.array(F.lit(name)), F.array(raw)))

    empty = F.create_map().cast("map<string,string>")
    rescued = F.map_concat(F.coalesce(failed("_no", no, no_i), empty), F.coalesce(failed("qty", qty, qty_i), empty),
                           F.coalesce(failed("unit_cost", cost, cost_d), empty), F.coalesce(F.col("l.other"), empty))
    lines = rows.select("file_name", (F.col("pos") + 1).cast("int").alias("line_pos"), "asn_id",
                        no_i.alias("_no"), F.col("l.sku").alias("sku"), qty_i.alias("qty"), cost_d.alias("unit_cost"),
                        F.when(F.size(rescued) > 0, rescued).alias("rescued"))
    return lines, bad
