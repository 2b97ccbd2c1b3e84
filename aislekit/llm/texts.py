"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from aislekit.session import storage_root

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """A stable fold number 0..4 of a document; NULL ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def sample_at_most(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all of them where there are no more than that.

    The choice is the same in every run.  Only models are fitted on such samples, never counts of the corpus.
    """
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * most / n))


def in_ranges(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows dealt out by (group, order) with the number of their range, ``part``, and kept in the shared folder.

    A group of any size is spread over as many ranges as it needs.
    """
    storage_root(rows.sparkSession)
    return rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()).checkpoint()


def running_totals(ranged: DataFrame, group: str, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Adds the running sum of each column within its group, for rows from :func:`in_ranges`.

    Each range sums its own rows; what the earlier ranges of a group hold is added on top.  Only groups that reach
    over several ranges need that, so the table of those sums has no more rows than there are ranges.
    """
    valued = ranged.withColumns({f"_{name}": value for name, value in totals.items()})
    sums = valued.groupBy(group, "part").agg(*(F.sum(f"_{name}").alias(name) for name in totals))
    earlier = W.partitionBy(group).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = sums.select(F.col(group).alias("_group"), F.col("part").alias("_part"), *(F.sum(name).over(earlier).alias(f"_before_{name}") for name in totals))
    before = before.where(F.col(f"_before_{next(iter(totals))}").isNotNull())
    inside = W.partitionBy("part", group).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    joined = valued.withColumns({name: F.sum(f"_{name}").over(inside) for name in totals}).join(
        F.broadcast(before), F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")), "left")
    return joined.select(*ranged.columns, *((F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in totals))


def sized(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """Narrow rows, kept in the shared folder; joins broadcast them if there are no more than ``most``."""
    storage_root(rows.sparkSession)
    kept = rows.checkpoint()
    return F.broadcast(kept) if kept.count() <= most else kept
