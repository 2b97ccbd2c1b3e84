"""Time-series operators over many series at once, each window partitioned by series id.

Series are long tables ``(ids..., day, value)``.  Every window holds one
series, one row per day, so the work per task is bounded by the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dense_days(series: DataFrame, points: DataFrame, ids: Sequence[str], start, end, value: str = "value") -> DataFrame:
    """Every day from ``start`` to ``end`` for each series, with ``value`` 0 where ``points`` has none."""
    grid = series.select(*ids).distinct().select(*ids, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return grid.join(points.select(*ids, "day", value), [*ids, "day"], "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0)))


def centred_mean(ids: Sequence[str], value: str, half: int = 3) -> Column:
    """Mean of the ``2*half+1`` points around each point (by position); NULL unless all exist."""
    w = Window.partitionBy(*ids).orderBy("day").rowsBetween(-half, half)
    return F.when(F.count(F.lit(1)).over(w) == 2 * half + 1, F.avg(value).over(w))


def best_mean_shift(points: DataFrame, ids: Sequence[str], value: str = "value", min_side: int = 7) -> DataFrame:
    """Best single least-squares split of each series (at least ``min_side`` points a side).

    SSE of split k is computed from running integer sums as the exact
    rational ``N_k / (k (n - k))`` in decimal, so tied splits compare equal
    and the earliest wins.  Returns per series: n, k, change_day, mean_before,
    mean_after and sse.
    """
    w = Window.partitionBy(*ids).orderBy("day")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*ids)
    y = F.col(value).cast("decimal(20,0)")
    p = points.select(
        *ids, "day", F.row_number().over(w).alias("k"), F.lead("day").over(w).alias("next_day"),
        F.sum(y).over(run).alias("sb"), F.sum(y * y).over(run).alias("qb"),
        F.count(F.lit(1)).over(whole).alias("n"), F.sum(y).over(whole).alias("s"), F.sum(y * y).over(whole).alias("q"))
    k, n = F.col("k").cast("decimal(20,0)"), F.col("n").cast("decimal(20,0)")
    sa, qa = F.col("s") - F.col("sb"), F.col("q") - F.col("qb")
    num = (n - k) * (k * F.col("qb") - F.col("sb") * F.col("sb")) + k * ((n - k) * qa - sa * sa)
    sse = (num.cast("decimal(38,0)") / (k * (n - k)).cast("decimal(20,0)")).alias("sse")
    cand = p.where((F.col("k") >= min_side) & (F.col("n") - F.col("k") >= min_side)).select(
        *ids, "n", "k", "next_day", sse, (F.col("sb") / k).cast("double").alias("mean_before"),
        (sa / (n - k)).cast("double").alias("mean_after"))
    best = cand.groupBy(*ids, "n").agg(F.min(F.struct("sse", "k", "next_day", "mean_before", "mean_after")).alias("b"))
    return best.select(*ids, "n", F.col("b.k").alias("k"), F.col("b.next_day").alias("change_day"),
                       F.col("b.mean_before").alias("mean_before"), F.col("b.mean_after").alias("mean_after"),
                       F.col("b.sse").cast("double").alias("sse"))


@F.pandas_udf(T.DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function (vectorised over an Arrow batch)."""
    return x.map(lambda v: math.erfc(v) if v is not None and not pd.isna(v) else None).astype("float64")
