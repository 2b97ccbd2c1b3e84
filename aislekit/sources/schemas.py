"""Declared schemas of the chain's exports; readers use them instead of inference."""

from pyspark.sql import types as T

SCAN_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("basket_id", T.LongType()),
    T.StructField("store_id", T.StringType()), T.StructField("lane", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("scanned_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("barcode", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("qty", T.IntegerType()),
    T.StructField("weight_g", T.IntegerType()), T.StructField("unit_price_cents", T.LongType()),
    T.StructField("discount_cents", T.LongType()), T.StructField("amount_cents", T.LongType()),
    T.StructField("customer_id", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("till_text", T.StringType()), T.StructField("payload", T.StringType()),
])
