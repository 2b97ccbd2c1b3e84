"""Parquet tables of the chain, one file per table under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """Keep one row per ``keys`` for tables whose repeated rows are identical copies.

    The filter and projection are applied *before* the de-duplication: for
    identical copies that is exact, and it lets the filter reach the Parquet
    scan and keeps the shuffle narrow.  The shuffle is on the table's own
    row key, which has no hot values.
    """
    if where is not None:
        df = df.where(where)
    if columns is not None:
        cols = list(dict.fromkeys([*keys, *columns]))
        df = df.select(*cols)
    return df.dropDuplicates(list(keys))


def scan_lines(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Till scan lines, one row per ``line_id`` (resent copies removed)."""
    return distinct_by(read_table(spark, root, "scan_lines"), ["line_id"], columns, where)


def scan_lines_by(spark: SparkSession, root: str, key: str, columns: Sequence[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Scan lines hash-partitioned on ``key``, with copies removed in that same shuffle.

    Copies of a line share every column, so they share ``key``: removing them
    within each ``key`` partition is exact, and a later grouping or window on
    ``key`` reuses the partitioning instead of shuffling the lines again.
    Only for keys without hot values (a basket, a loyalty card), never for
    stores or skus.
    """
    df = read_table(spark, root, "scan_lines")
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*dict.fromkeys(["line_id", key, *columns]))
    return df.repartition(key).dropDuplicates([key, "line_id"])
