"""Near-duplicate groups by SimHash, with pigeonring filtering of candidate pairs.

Two fingerprints within ``distance`` bits, cut into 2 * distance + 1 segments on a ring, must have a chain of
consecutive segments in which no prefix holds more than its share of the differing bits.  The first two segments of
such a chain are equal, so pairs meet on them; longer prefixes prune what is left before the full comparison.
Where very many fingerprints share two segments, pairs are not formed: each such fingerprint is sent to the points
half-way to its possible partners, and the few that meet in a point are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.llm.texts import sized
from aislekit.session import storage_root
from aislekit.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprint(text: str | None, width: int = 3) -> int:
    """64 bits, as a signed integer; a bit is set if it is set in over half the hashes of the word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint", width: int = 3) -> DataFrame:
    """Adds the fingerprint of a text; NULL and texts without a word get 0."""

    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn(to, F.pandas_udf(prints, "bigint")(F.col(text)))


def _masks(parts: int) -> list[int]:
    """The bits of each segment, as signed integers."""
    cuts = [round(i * BITS / parts) for i in range(parts + 1)]
    return [((1 << high) - (1 << low)) - (1 << BITS if high == BITS else 0) for low, high in zip(cuts, cuts[1:])]


def _differing(a: Column, b: Column, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def near_links(prints: DataFrame, distance: int = 2, crowded: int = 100) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct fingerprints within an even ``distance``.

    ``prints`` has one column, ``fingerprint``, without repeats.  Pairs that meet in an uncrowded bucket are all
    linked.  Those of a bucket with over ``crowded`` members are connected through links to a common partner, so
    the number of links stays in proportion to the members.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    parts = 2 * distance + 1
    masks = _masks(parts)
    chain = [[masks[(i + j) % parts] for j in range(parts)] for i in range(parts)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(reduce(int.__or__, chain[i][:2], 0))).alias("shared")) for i in range(parts))))
    placed = prints.select("fingerprint", keys.alias("k")).select("fingerprint", "k.*")
    sizes = placed.groupBy("start", "shared").agg(F.count("*").alias("members")).where("members > 1")
    met = placed.join(sizes, ["start", "shared"])
    few = met.where(F.col("members") <= crowded)
    a, b = F.col("a"), F.col("b")
    within = F.lit(False)
    for i in range(parts):
        budget = F.lit(True)
        for length in range(3, parts + 1):
            budget &= _differing(a, b, reduce(int.__or__, chain[i][:length])) <= length * distance // parts
        within |= (F.col("start") == i) & budget
    pairs = (
        few.select("start", "shared", F.col("fingerprint").alias("a"))
        .join(few.select("start", "shared", F.col("fingerprint").alias("b")), ["start", "shared"])
        .where((a < b) & within & (_differing(a, b) <= distance)).select("a", "b")
    )
    points = met.where(F.col("members") > crowded).select("fingerprint", F.col("fingerprint").alias("point")).distinct()
    flips = F.array(F.lit(0), *(F.lit((1 << i) - (1 << BITS if i == BITS - 1 else 0)) for i in range(BITS)))
    for _ in range(distance // 2):
        points = points.select("fingerprint", F.explode(flips).alias("flip"), "point").select("fingerprint", F.col("point").bitwiseXOR(F.col("flip")).alias("point")).distinct()
    least = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    crowd = points.join(least, "point").where(F.col("a") < F.col("fingerprint")).select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(crowd).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links; root is the smallest node that it is connected to.

    Each round ties the larger neighbours of a node to the smallest one, then does so for the smaller neighbours,
    until nothing changes.  Rounds are written to the shared checkpoint folder.
    """
    storage_root(links.sparkSession)
    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u")
        edges = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now


def near_duplicate_groups(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that a document is connected to by fingerprints within ``distance``
    bits.  Texts without a word share the fingerprint 0.  Rows without a doc_id take part but never name a group.
    """
    storage_root(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), width=width).select("doc_id", "fingerprint").checkpoint()
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(near_links(own.select("fingerprint"), distance))
    grouped = own.join(roots, own["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: the one with the smallest doc_id of each group stays.

    Rows that repeat an id and its text count as one document; rows without an id are all kept.
    """
    groups = near_duplicate_groups(docs, width, distance)
    rest = docs.join(sized(groups.where("doc_id <> component_id").select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    again = rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(again)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents; the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
