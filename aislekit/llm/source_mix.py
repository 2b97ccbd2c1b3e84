"""Mixing sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, taken modulo one, fall evenly on the line of cumulative target weights, so every
stretch of the schedule holds the sources in about their target shares.  The slots of a source are numbered; each
takes the next of equally long blocks from the source's shuffled stream of words, which starts over at its end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from aislekit.llm.texts import in_ranges, running_totals
from aislekit.session import storage_root
from aislekit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
MOST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN, PERIOD = 1_327_217_885, 1 << 31  # the golden ratio as an odd share of the period


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of code points, NULL last, get the weights in turn and share the sum of all sizes.  No target
    exceeds ``repeats`` times the size; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, free, found = float(sum(sizes.values())), list(names), {}
    while free:
        unit = left / sum(weight[n] for n in free)
        full = [n for n in free if weight[n] * unit > repeats * sizes[n]]
        if not full:
            return found | {n: weight[n] * unit for n in free}
        found |= {n: float(repeats * sizes[n]) for n in full}
        left -= sum(found[n] for n in full)
        free = [n for n in free if n not in found]
    return found


def content_mark() -> Column:
    """Tells documents apart that share an id; equal in every read, however the files are split."""
    return F.xxhash64("text", "source")


def measured(docs: DataFrame) -> DataFrame:
    """(row, doc_id, mark, source, size) of every document, kept in the shared folder; a NULL text has size 0.

    ``row`` is unique, but holds for this table only.
    """
    storage_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", content_mark().alias("mark"), "source", size.alias("size")).checkpoint()


def schedule(sized: DataFrame, block_words: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces (slot, row, first_word, n_words), and the sources with size and target.

    ``slot`` orders the mix.  Pieces of a slot follow each other by ``place``.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources to weigh")
    sizes = {r["source"]: r["size"] for r in totals}
    target = targets(sizes)
    names = list(target)
    table = spark.createDataFrame([(i, n, sizes[n], float(target[n]), round(target[n])) for i, n in enumerate(names)],
                                  "number int, source string, source_size bigint, target double, words bigint")
    used = [i for i, n in enumerate(names) if round(target[n])]
    ends = np.cumsum([target[names[i]] for i in used]) / max(1.0, sum(target[names[i]] for i in used))

    def source_at(points: pd.Series) -> pd.Series:
        return pd.Series(np.array(used)[np.minimum(np.searchsorted(ends, points, side="right"), len(used) - 1)], dtype="int32")

    # one slot for each source first, so that the smallest has its place too
    opening = spark.createDataFrame([(k - len(used), i) for k, i in enumerate(used)], "slot bigint, number int")
    point = (F.col("id") % PERIOD * GOLDEN % PERIOD) / PERIOD
    drawn = spark.range(sum(sizes.values()) // block_words if used else 0).select(F.col("id").alias("slot"), F.pandas_udf(source_at, "int")(point).alias("number"))
    slots = running_totals(in_ranges(opening.unionByName(drawn), "number", ["slot"]), "number", ["slot"], {"rank": F.lit(1).cast("bigint")})
    known = table.join(slots.groupBy("number").agg(F.max("rank").alias("slots")), "number")
    cell = F.greatest(F.lit(1), F.col("words").cast("double") / F.col("slots")).alias("cell")
    edge = lambda rank: F.floor(rank * F.col("words").cast("decimal(38,0)") / F.col("slots")).cast("bigint")
    blocks = slots.join(F.broadcast(known), "number").select("number", "slot", cell, edge(F.col("rank") - 1).alias("low"), edge(F.col("rank")).alias("high"))

    order = ["draw", "doc_id", "mark", "row"]  # only equal documents ever reach the last of these
    shuffled = in_ranges(sized.where("size > 0").withColumn("draw", F.xxhash64(F.lit("mix"), "doc_id", "mark")), "source", order)
    stream = running_totals(shuffled, "source", order, {"end": F.col("size")})
    passes = stream.join(F.broadcast(known.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "number", "words", cell, F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("turn"),
        (F.col("end") - F.col("size") + F.col("turn") * F.col("source_size")).alias("start")).where("start < words")
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / F.col("cell")), F.floor((high - 1) / F.col("cell")))).alias("at")
    left = blocks.where("high > low").select("number", "slot", "low", "high", cells(F.col("low"), F.col("high")))
    right = passes.select("number", "row", "size", "start", "cell", cells(F.col("start"), F.least(F.col("start") + F.col("size"), "words")))
    low, high = F.greatest("low", "start"), F.least("high", F.col("start") + F.col("size"))
    pieces = left.join(right, ["number", "at"]).where((low < high) & (F.floor(low / F.col("cell")) == F.col("at")))
    return pieces.select("slot", "row", low.alias("place"), (low - F.col("start")).alias("first_word"), (high - low).alias("n_words")), table


def mix_texts(docs: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix itself: the columns of ``docs`` with the words that each piece takes, ordered by ``mix_slot`` and
    ``mix_place``.

    White space between words stays as it is.  Columns of those two names that ``docs`` has already are replaced.  Equal
    documents lend each other their texts, so pieces find their words again however ``docs`` is read the second time.
    """
    docs = docs.drop("mix_slot", "mix_place")
    sized = measured(docs)
    pieces, _ = schedule(sized, block_words)
    own = pieces.join(sized.select("row", F.col("doc_id").alias("id"), F.col("mark").alias("own_mark")), "row").groupBy("id", "own_mark").agg(
        F.collect_list(F.struct("slot", "place", "first_word", "n_words")).alias("pieces"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = lambda held: F.transform("pieces", lambda p: F.struct(
        p["slot"].alias("slot"), p["place"].alias("place"), F.array_join(F.slice(held, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))
    # the words are bound to a variable, so they are split once for all pieces
    parts = F.explode(F.get(F.transform(F.array(words), cut), F.lit(0))).alias("part")
    kept = docs.select("doc_id", content_mark().alias("mark"), "text", F.struct("*").alias("document"))
    first = F.row_number().over(W.partitionBy("doc_id", "mark").orderBy("doc_id"))
    rows = kept.withColumn("copy", first).where("copy = 1").join(own, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("own_mark")))
    return rows.select("document", parts).select(
        *((F.col("part.text") if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns), F.col("part.slot").alias("mix_slot"), F.col("part.place").alias("mix_place"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and how many of its words the mix takes."""
    sized = measured(docs)
    pieces, table = schedule(sized)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    sources = F.broadcast(table.select(F.col("source").alias("name"), "source_size", "target"))
    return sized.join(taken, "row", "left").join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How the mix of all documents draws on each of them."""
    return mixed_documents(read_table(spark, root, "documents"))
