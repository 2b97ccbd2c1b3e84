"""Grouped aggregations: time buckets, filtered scorecards, multi-level KPIs, cubes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket_summary(
    df: DataFrame,
    ts: str,
    width: str,
    origin: str,
    measures: Mapping[str, Column],
    bucket_col: str = "bucket_start",
) -> DataFrame:
    """Aggregate rows into fixed-width time buckets aligned to ``origin``.

    ``width`` and ``origin`` are interval strings such as ``"30 minutes"`` and
    ``"15 minutes"`` (buckets start at :15 and :45).  A tumbling ``window`` is a
    pure projection, so the only shuffle is the partial/final aggregation on
    the bucket.
    """
    return (
        df.groupBy(F.window(ts, width, startTime=origin).start.alias(bucket_col))
        .agg(*[m.alias(name) for name, m in measures.items()])
    )


def filtered_scorecard(df: DataFrame, group: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Several aggregates in one pass over ``df``, each carrying its own filter.

    ``measures`` maps an output name to an aggregate such as
    ``F.count_if(cond)`` or ``F.avg(F.when(cond, x))``; they all share one
    hash aggregation, so the input is read and shuffled once.
    """
    return df.groupBy(*group).agg(*[m.alias(name) for name, m in measures.items()])


def multi_grain(df: DataFrame, sets: Sequence[Sequence[str]], measures: Mapping[str, Column],
                grain_col: str = "grain") -> DataFrame:
    """Aggregate ``df`` at several groupings in one pass (GROUPING SETS).

    The result carries ``grain_col``, the ``grouping_id`` bitmask, so rows of
    different grains stay apart even when a grouping column is NULL in the
    data.  One scan and one shuffle serve every grain.
    """
    cols = list(dict.fromkeys(c for s in sets for c in s))
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in cols]).agg(
        F.grouping_id(*[F.col(c) for c in cols]).alias(grain_col),
        *[m.alias(name) for name, m in measures.items()],
    )


def grain_id(all_cols: Sequence[str], kept: Sequence[str]) -> int:
    """The ``grouping_id`` value of the grouping set ``kept`` over ``all_cols``."""
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in kept)


def key_drivers(df: DataFrame, dims: Sequence[str], interest: Column, metric: Column) -> DataFrame:
    """Cube every combination of ``dims`` and explain the change from reference to interest.

    Per segment with sums ``i`` (interest rows) and ``r`` (reference rows), and
    totals ``I`` and ``R``: difference ``i - r``, contribution ``|i - r|``,
    support ``max(i/I, r/R)`` and unexpected difference ``i - r(I - i)/(R - r)``
    (NULL when ``R = r``); the all-segment reports ``i - r``.  ``grouping_id``
    keeps real NULL values apart from the "all" marker.  The totals come from
    the all-segment through a window over the cube output, whose size is the
    product of the dimension cardinalities, not of the data.
    """
    from pyspark.sql import Window

    cube = df.cube(*dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        F.coalesce(F.sum(F.when(interest, metric)), F.lit(0)).alias("interest_sales"),
        F.coalesce(F.sum(F.when(~interest, metric)), F.lit(0)).alias("reference_sales"),
    )
    everything = Window.partitionBy()
    all_gid = (1 << len(dims)) - 1
    tot_i = F.max(F.when(F.col("_gid") == all_gid, F.col("interest_sales"))).over(everything)
    tot_r = F.max(F.when(F.col("_gid") == all_gid, F.col("reference_sales"))).over(everything)
    i, r = F.col("interest_sales"), F.col("reference_sales")
    out = (
        cube.withColumn("_I", tot_i).withColumn("_R", tot_r)
        .withColumn("difference", i - r)
        .withColumn("contribution", F.abs(i - r))
        .withColumn("support", F.greatest(
            F.when(F.col("_I") != 0, i / F.col("_I")), F.when(F.col("_R") != 0, r / F.col("_R"))))
        .withColumn("unexpected_difference", F.when(
            F.col("_gid") == all_gid, (i - r).cast("double")).otherwise(
            F.when(F.col("_R") != r, i - r.cast("double") * (F.col("_I") - i) / (F.col("_R") - r))))
    )
    return out.where((i != 0) | (r != 0)).drop("_I", "_R")


def union_tagged(named: Mapping[str, DataFrame], label: str = "report") -> DataFrame:
    """Stack same-shaped reports by column name, each row labelled with its report's name."""
    out = None
    for name, df in named.items():
        tagged = df.select(F.lit(name).alias(label), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def run_log_report(entities: DataFrame, timeline: DataFrame, since=None) -> DataFrame:
    """Merge split run timeline rows into runs and report per entity.

    ``entities``: entity_id, updated_at, name (NULL names are skipped, the
    latest non-NULL one is attached).  ``timeline``: entity_id, run_id,
    started_at, ended_at, state, result; one run may be split over several
    rows.  A run failed when any of its rows failed, else completed when any
    completed, else it is still running; its result is that of its latest row
    with a result.  Per entity, over runs starting at or after ``since``:
    runs, completed, failed, running, mean and longest duration in seconds,
    and the outcome and result of the latest run.
    """
    runs = timeline.groupBy("entity_id", "run_id").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.bool_or(F.col("state") == "failed").alias("_failed"),
        F.bool_or(F.col("state") == "completed").alias("_completed"),
        F.max_by("result", F.when(F.col("result").isNotNull(), F.col("ended_at"))).alias("result"))
    outcome = F.when(F.col("_failed"), "failed").when(F.col("_completed"), "completed").otherwise("running")
    runs = runs.withColumn("outcome", outcome).withColumn(
        "duration_s", F.expr("timestampdiff(SECOND, started_at, ended_at)"))
    if since is not None:
        runs = runs.where(F.col("started_at") >= F.lit(since))
    names = entities.where(F.col("name").isNotNull()).groupBy("entity_id").agg(
        F.max_by("name", "updated_at").alias("name"))
    last = F.struct("started_at", "run_id")
    per = runs.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outcome") == "completed").alias("completed"),
        F.count_if(F.col("outcome") == "failed").alias("failed"), F.count_if(F.col("outcome") == "running").alias("running"),
        F.avg("duration_s").alias("avg_duration_s"), F.max("duration_s").alias("max_duration_s"),
        F.max_by("outcome", last).alias("last_outcome"), F.max_by("result", last).alias("last_result"))
    return per.join(names, "entity_id", "left").select(
        "entity_id", "name", "runs", "completed", "failed", "running", "avg_duration_s", "max_duration_s",
        "last_outcome", "last_result")
