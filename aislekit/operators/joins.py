"""Join operators: as-of lookups, layered overrides, key and relationship audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_latest(probes: DataFrame, events: DataFrame, keys: Sequence[str], probe_time: str, event_time: Column,
                 rank_cols: Sequence[str], value_cols: Sequence[str], out: str = "winner") -> DataFrame:
    """For each probe, the event of the same key with the greatest ``rank_cols`` among events available by then.

    An event is available to a probe when ``event_time <= probe_time``.  When
    the set of available events only grows with time, the winner is a running
    maximum: probes and events are unioned and scanned once per key in time
    order (events before probes at equal times), with no probe x event pairs.
    The result is ``probes`` plus a struct column ``out`` holding the winning
    event's ``rank_cols`` and ``value_cols`` (NULL when none is available).
    Callers should reduce probes to distinct (key, time) first.
    """
    payload = F.struct(*[F.col(c) for c in [*rank_cols, *value_cols]])
    ev = events.select(*keys, event_time.alias("_t"), F.lit(0).alias("_kind"), payload.alias("_s"))
    pr = probes.withColumn("_t", F.col(probe_time)).withColumn("_kind", F.lit(1))
    both = pr.unionByName(ev, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(out, F.max("_s").over(w)).where(F.col("_kind") == 1)
            .drop("_t", "_kind", "_s"))


def latest_by(df: DataFrame, keys: Sequence[str], rank_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``rank_cols`` (a mergeable ``max_by``)."""
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in rank_cols]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def nearest_by_band(items: DataFrame, key: str, price: str, block: str, distance, k: int,
                    floor_gap: int, first_radius: int = 64, growth: int = 4) -> DataFrame:
    """Exact ``k`` nearest other items per item, for a distance that is at least the price gap and
    at least ``floor_gap`` across blocks.

    The distance sees every column but the key, so items that agree in all of
    them are one kind: it searches once, and only the ``k + 1`` lowest keys of
    a kind can be among the nearest of anything.  Kinds meet through an
    equi-join on price buckets of width r (each looks at the 2-3 buckets
    covering ``[p - r, p + r]``), joined on the block too while
    ``r < floor_gap``.  A kind is settled once it has ``k + 1`` keys at
    distance <= r, one of which may be the asking item: nothing outside the
    band can be that close.  Unsettled kinds retry with a wider radius until
    the band covers every price, so the result is exact.  ``distance(q, t)``
    is a function of two column prefixes returning a Column.  Ties go to the
    lower key.
    """
    from aislekit.session import storage_root

    storage_root(items.sparkSession)
    stats = items.agg(F.min(price).alias("lo"), F.max(price).alias("hi")).first()
    if stats["lo"] is None:
        return items.sparkSession.createDataFrame([], f"{key} string, rank int, sub_{key} string, distance bigint")
    spread = int(stats["hi"] - stats["lo"])
    cols = [c for c in items.columns if c != key]
    members = items.select(F.col(key), F.struct(*cols).alias("kind"))
    lowest = F.dense_rank().over(Window.partitionBy("kind").orderBy(key))
    t_all = members.withColumn("_r", lowest).where(F.col("_r") <= k + 1).groupBy("kind").agg(F.collect_list(key).alias("t_keys")).select(
        *[F.col(f"kind.{c}").alias(f"t_{c}") for c in cols], "t_keys").checkpoint()
    pending = t_all.select(*[F.col(f"t_{c}").alias(f"q_{c}") for c in cols], F.struct(*[F.col(f"t_{c}").alias(c) for c in cols]).alias("kind"))
    r = first_radius
    results = []
    while True:
        last = r > spread + floor_gap * 4
        w = float(r)
        q = pending.withColumn("_b", F.explode(F.sequence(F.floor((F.col(f"q_{price}") - r) / w),
                                                          F.floor((F.col(f"q_{price}") + r) / w))))
        t = t_all.withColumn("_b", F.floor(F.col(f"t_{price}") / w))
        on = ["_b"] if r >= floor_gap else ["_b", "_blk"]
        if r < floor_gap:
            q = q.withColumn("_blk", F.col(f"q_{block}"))
            t = t.withColumn("_blk", F.col(f"t_{block}"))
        pairs = q.join(t, on).where(F.abs(F.col(f"q_{price}") - F.col(f"t_{price}")) <= r)
        pairs = pairs.withColumn("distance", distance("q_", "t_").cast("bigint"))
        if not last:
            pairs = pairs.where(F.col("distance") <= r)
        found = pairs.select("kind", "distance", F.explode("t_keys").alias("match"))
        ranked = found.withColumn("_r", F.dense_rank().over(Window.partitionBy("kind").orderBy("distance", "match"))).where(F.col("_r") <= k + 1)
        near = ranked.groupBy("kind").agg(F.collect_list(F.struct("distance", "match")).alias("near"), F.max("_r").alias("_found")).checkpoint()
        done = near if last else near.where(F.col("_found") > k)
        results.append(done.select("kind", "near"))
        if last:
            break
        pending = pending.join(done.select("kind"), "kind", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        r *= growth
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    others = members.join(out, "kind").select(key, F.inline("near")).where(F.col(key) != F.col("match"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", "match")).cast("int")
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(key, "rank", F.col("match").alias(f"sub_{key}"), "distance")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (``<=>``), keeping one copy of each key column.

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return j
    for k in keys:
        j = j.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")) if how in ("full_outer", "outer", "full") else
                         (F.col(f"_r_{k}") if how in ("right", "right_outer") else left[k])).drop(f"_r_{k}")
    return j
