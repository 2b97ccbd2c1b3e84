"""Mergeable sketches, stored as binary columns: KLL for quantiles, theta for sets of people.

Sketches are built once at a fine grain and merged upward; no job needs the
raw values again, and merged sketch sizes do not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KLL_K = 200


def kll_build(df: DataFrame, group: Sequence[str], value: str, k: int = KLL_K) -> DataFrame:
    """One KLL sketch of ``value`` per group, with the exact count."""
    return df.groupBy(*group).agg(F.kll_sketch_agg_bigint(value, k).alias("sketch"), F.count(F.lit(1)).alias("n"))


def kll_merge(sketches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge stored sketches to a coarser grain; counts add exactly."""
    return sketches.groupBy(*group).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"), F.sum("n").alias("n"))


def kll_quantile(sketch: str, q: float) -> Column:
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(q))


def kll_rank(sketch: str, v: Column) -> Column:
    return F.kll_sketch_get_rank_bigint(sketch, v)


THETA_LOG_K = 14  # at most 2^14 hashes a set: counts are off by about 0.8% of the larger set, and stay exact below that size


def theta_build(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """One set sketch of the distinct ``member`` values per group; NULL is no member."""
    return df.groupBy(*group).agg(F.theta_sketch_agg(member, THETA_LOG_K).alias("sketch"))


def theta_merge(sketches: DataFrame, group: Sequence[str]) -> DataFrame:
    """The union of stored set sketches; a set merged twice changes nothing."""
    return sketches.groupBy(*group).agg(F.theta_union_agg("sketch", THETA_LOG_K).alias("sketch"))


def theta_overlap(left: str, right: str) -> tuple[Column, Column, Column]:
    """Sizes of: both sets, only the left one, only the right one.  A NULL sketch is an empty set."""
    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    a, b = F.col(left), F.col(right)
    return (F.coalesce(size(F.theta_intersection(a, b)), F.lit(0)),
            F.coalesce(size(F.theta_difference(a, b)), size(a), F.lit(0)),
            F.coalesce(size(F.theta_difference(b, a)), size(b), F.lit(0)))
