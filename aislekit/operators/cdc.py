"""Change-data operators: keyed replace, conditional merge and change feeds.

Each is a pure ``(current, input) -> next`` transform; jobs write the result
to a new snapshot folder, so a failed run never leaves a half-written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]) for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def replace_by_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Delete target rows whose key occurs in ``batch``, then insert ``batch``.

    With ``null_safe`` keys compare with ``<=>`` and the load is idempotent;
    with plain ``=`` NULL-key rows are never deleted and pile up on reruns.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, _key_cond(target, batch_keys, keys, null_safe), "left_anti")
    return kept.unionByName(batch)


def merge_values(target: DataFrame, feed: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Merge ``feed`` into ``target`` on ``keys``: NULL feed value deletes, a different value updates,
    an unseen key with a value inserts; other rows stay.  Adds ``action``."""
    t = target.select(*keys, F.col(value).alias("_old"))
    f = feed.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_in_feed"))
    j = t.withColumn("_in_t", F.lit(True)).join(f, list(keys), "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_f = F.col("_in_feed").isNotNull()
    new = F.col("_new")
    action = (F.when(in_t & in_f & new.isNull(), F.lit("deleted"))
              .when(in_t & in_f & ~F.col("_old").eqNullSafe(new), F.lit("updated"))
              .when(in_t, F.lit("unchanged"))
              .when(in_f & new.isNotNull(), F.lit("inserted")))
    price = F.when(action.isin("updated", "inserted"), new).otherwise(F.col("_old"))
    return (j.select(*keys, price.alias(value), action.alias("action"))
            .where(F.col("action").isNotNull() & (F.col("action") != "deleted")))


def change_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Change rows between two keyed images: insert, delete, update_preimage and update_postimage.

    ``old`` and ``new`` hold ``keys`` and ``value``; presence is by row, and
    keys and values compare null-safely.  Unchanged keys give no row.
    """
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(value).alias("_o"), F.lit(True).alias("_ho"))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], F.col(value).alias("_n"), F.lit(True).alias("_hn"))
    cond = None
    for k in keys:
        c = F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}"))
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer").select(
        *[F.when(F.col("_hn").isNotNull(), F.col(f"_n_{k}")).otherwise(F.col(f"_o_{k}")).alias(k) for k in keys],
        "_o", "_ho", "_n", "_hn")
    ho, hn = F.col("_ho").isNotNull(), F.col("_hn").isNotNull()
    rows = F.when(hn & ~ho, F.array(F.struct(F.lit("insert").alias("change_type"), F.col("_n").alias(value)))).when(
        ho & ~hn, F.array(F.struct(F.lit("delete").alias("change_type"), F.col("_o").alias(value)))).when(
        ~F.col("_o").eqNullSafe(F.col("_n")),
        F.array(F.struct(F.lit("update_preimage").alias("change_type"), F.col("_o").alias(value)),
                F.struct(F.lit("update_postimage").alias("change_type"), F.col("_n").alias(value))))
    return j.select(*keys, F.inline(rows))


def scd2_apply(history: DataFrame | None, snapshots: DataFrame, keys: Sequence[str], value: str, version: str,
               last_version: int | None) -> DataFrame:
    """Apply full snapshots, in version order, to a type 2 history.

    ``history`` holds ``keys``, ``value``, ``start_version`` and
    ``end_version`` (NULL while open).  Only snapshot versions above
    ``last_version`` are applied, so replaying an applied snapshot changes
    nothing.  Walking the global version list: a key's first appearance
    opens a row, an equal value (null-safe) extends it, a different value or
    an absence closes it at that version, a reappearance opens a new row.

    The walk is gaps-and-islands over a dense version index: the open rows
    of ``history`` enter as present at ``last_version``, so islands continue
    across batches.  Windows are per key and hold at most one row per version.
    """
    from pyspark.sql import Window

    snaps = snapshots if last_version is None else snapshots.where(F.col(version) > last_version)
    snaps = snaps.select(*keys, value, F.col(version).alias("_v"), F.lit(None).cast("bigint").alias("_start"))
    if history is not None and last_version is not None:
        open_rows = history.where(F.col("end_version").isNull()).select(
            *keys, value, F.lit(last_version).cast("bigint").alias("_v"), F.col("start_version").alias("_start"))
        closed = history.where(F.col("end_version").isNotNull())
        rows = open_rows.unionByName(snaps)
    else:
        closed = None
        rows = snaps
    versions = rows.select("_v").distinct()
    # the version list is tiny (one row per snapshot), so a global index over it is cheap
    vidx = versions.withColumn("_i", F.row_number().over(Window.orderBy("_v")))
    nxt = vidx.withColumn("_next_v", F.lead("_v").over(Window.orderBy("_v"))).select("_i", "_next_v")
    rows = rows.join(F.broadcast(vidx), "_v")
    w = Window.partitionBy(*keys).orderBy("_i")
    start = ((F.lag("_i").over(w) != F.col("_i") - 1) | F.lag("_i").over(w).isNull()
             | ~F.lag(value).over(w).eqNullSafe(F.col(value)))
    rows = rows.withColumn("_new", start.cast("int"))
    rows = rows.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    isl = rows.groupBy(*keys, "_island").agg(
        F.min_by(F.coalesce("_start", "_v"), "_i").alias("start_version"), F.max("_i").alias("_last_i"),
        F.first(value).alias(value))
    isl = isl.join(F.broadcast(nxt.withColumnRenamed("_i", "_last_i")), "_last_i").select(
        *keys, value, F.col("start_version").cast("bigint").alias("start_version"),
        F.col("_next_v").cast("bigint").alias("end_version"))
    return isl if closed is None else closed.unionByName(isl)


def bitemporal_apply(history: DataFrame | None, statements: DataFrame, keys: Sequence[str], last_batch: int | None,
                     upto_batch: int | None = None) -> DataFrame:
    """Apply statement batches above ``last_batch`` (up to ``upto_batch``) to a bitemporal history.

    ``statements`` hold ``keys``, ``effective_day``, ``feed_batch``, ``entry_id``
    and ``price_cents``.  For every key touched by a new batch b, the belief
    after b uses the key's statements with ``feed_batch <= b``: per effective
    day the latest statement (by batch, then entry) wins, each price holds until
    the next effective day, and adjacent equal prices (null-safe) merge.  Rows
    carry ``valid_from``/``valid_to`` (business, half-open, NULL = open) and
    ``sys_from = b``/``sys_to`` (the key's next batch).  Open rows of touched
    keys are closed at the key's first new batch, never deleted; untouched keys
    are not recomputed.
    """
    from pyspark.sql import Window

    from aislekit.operators.joins import join_null_safe

    s = statements
    if upto_batch is not None:
        s = s.where(F.col("feed_batch") <= upto_batch)
    new = s if last_batch is None else s.where(F.col("feed_batch") > last_batch)
    key_batches = new.select(*keys, F.col("feed_batch").alias("b")).distinct()
    touched = key_batches.select(*keys).distinct()
    key_stmts = join_null_safe(s, touched, keys, "left_semi")
    kb_all = key_stmts.select(*keys, F.col("feed_batch").alias("b")).distinct()
    kb_all = kb_all.withColumn("sys_to", F.lead("b").over(Window.partitionBy(*keys).orderBy("b")))
    kb = join_null_safe(kb_all, key_batches, [*keys, "b"], "left_semi")
    belief = join_null_safe(kb, key_stmts, keys).where(F.col("feed_batch") <= F.col("b"))
    winner = belief.groupBy(*keys, "b", "sys_to", "effective_day").agg(
        F.max_by("price_cents", F.struct("feed_batch", "entry_id")).alias("price_cents"))
    w = Window.partitionBy(*keys, "b").orderBy("effective_day")
    starts = winner.withColumn("_new", F.when(
        F.lag("price_cents").over(w).eqNullSafe(F.col("price_cents")) & F.lag("effective_day").over(w).isNotNull(),
        0).otherwise(1))
    isl = starts.where(F.col("_new") == 1).withColumn("valid_to", F.lead("effective_day").over(w))
    rows = isl.select(*keys, "price_cents", F.col("effective_day").alias("valid_from"), "valid_to",
                      F.col("b").cast("bigint").alias("sys_from"), F.col("sys_to").cast("bigint").alias("sys_to"))
    if history is None:
        return rows
    first_new = key_batches.groupBy(*keys).agg(F.min("b").alias("_first"))
    h = join_null_safe(history, first_new, keys, "left")
    closed = h.select(*keys, "price_cents", "valid_from", "valid_to", "sys_from",
                      F.when(F.col("sys_to").isNull(), F.col("_first")).otherwise(F.col("sys_to")).cast("bigint").alias(
                          "sys_to"))
    return closed.unionByName(rows)
