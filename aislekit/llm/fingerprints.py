"""Document fingerprints by SimHash, and the search for fingerprints within a Hamming radius.

Every word votes on 64 bits with its hash, weighed by its length: long words tell texts apart, short ones are
common to all.  Texts that share most of their words get fingerprints that differ in few bits.  Block tables hold
each fingerprint under every choice of blocks that may be left unchanged, so all fingerprints within the radius meet
in at least one table.  Everything here is built-in column functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from aislekit.session import storage_root
from aislekit.sources.tables import read_table

BITS = 64
SPACE = r"[\x20\x09-\x0D]+"


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(BITS)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint) for the texts; a text without a word gets 0.

    The keys name a text: rows that share them count as parts of one.  Two bits are counted in one long.  The
    weights of a text sum to no more than its length, which is below 2^31, so the halves never run into each other.
    """
    pair = 1 << 32 | 1
    words = texts.select(*keys, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE)).alias("word"))
    hashed = words.select(*keys, F.xxhash64("word").alias("h"), F.length("word").cast("bigint").alias("w"))
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(pair)) * F.col("w")).alias(f"v{i}") for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("w").alias("w"), *votes)
    value = F.lit(0).cast("bigint")
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{i}", 32)
        value = value.bitwiseOR(F.when(low * 2 > F.col("w"), F.lit(1 << i)).otherwise(F.lit(0)))
        value = value.bitwiseOR(F.when(high * 2 > F.col("w"), F.lit((1 << i + 32) - (1 << BITS if i == 31 else 0))).otherwise(F.lit(0)))
    return counted.select(*keys, value.alias("fingerprint"))


def block_tables(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Each fingerprint once per table: a table keeps all blocks but ``radius``, and is keyed by what it keeps."""
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    entries = F.array(*(F.struct(F.lit(i).alias("block_table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block_key")) for i, m in enumerate(signed)))
    return prints.select("fingerprint", F.explode(entries).alias("e")).select("fingerprint", "e.*")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """(query, fingerprint, distance) for all fingerprints within ``radius`` bits of a query.

    Both inputs have one column, ``fingerprint``, without repeats.
    """
    asked = block_tables(queries, radius, blocks).withColumnRenamed("fingerprint", "query")
    met = asked.join(block_tables(prints, radius, blocks), ["block_table", "block_key"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return met.select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def next_lower(rows: DataFrame) -> DataFrame:
    """For (doc_id, n_chars) rows, ``taker`` and ``taker_chars``: the document whose next lower id this one is.

    The lowest id follows on the highest.  Ids are ranked within ranges, and only the first row of each range goes
    to the range before it, so no task sees all of them.
    """
    storage_root(rows.sparkSession)
    ranged = rows.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    own = W.partitionBy("part").orderBy("doc_id")
    me = F.struct("doc_id", "n_chars")
    firsts = ranged.groupBy("part").agg(F.min(me).alias("first"))
    after = F.coalesce(F.lead("first").over(W.orderBy("part")), F.first("first").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    edges = firsts.select("part", after.alias("edge"))
    return (
        ranged.withColumn("inner", F.lead(me).over(own)).join(F.broadcast(edges), "part")
        .select("doc_id", F.coalesce("inner", "edge").alias("taker"))
        .select("doc_id", F.col("taker.doc_id").alias("taker"), F.col("taker.n_chars").alias("taker_chars"))
    )


def with_edited(docs: DataFrame) -> DataFrame:
    """(doc_id, text, edited, next_id): the last third of each text replaced by the start of the next document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    takers = next_lower(texts.select("doc_id", F.length("text").alias("n_chars")))
    third = F.floor(F.col("taker_chars") / 3).cast("int")
    given = texts.join(takers, "doc_id").select(F.col("taker").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), third).alias("start"))
    kept = F.length("text") - F.floor(F.length("text") / 3).cast("int")
    return texts.join(given, "doc_id").select("doc_id", "text", F.concat(F.substring("text", F.lit(1), kept), "start").alias("edited"), "next_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and how near they are.

    For every fiftieth document, ``near_documents`` counts the documents within three bits, itself included.
    """
    both = with_edited(read_table(spark, root, "documents").where("doc_id is not null"))
    facts = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    versions = F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    texts = both.select(
        "doc_id", "next_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), versions.alias("v"),
    ).select(*facts, "v.*")
    votes = fingerprints(texts, [*facts, "version"])
    own, edited = (F.max(F.when(F.col("version") == i, F.col("fingerprint"))) for i in (0, 1))
    found = votes.groupBy(*facts).agg(own.alias("own"), edited.alias("edited")).checkpoint()

    copies = found.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("copies"))
    asked = found.where(F.col("doc_id") % 50 == 0)
    near = (
        within_radius(asked.select(F.col("own").alias("fingerprint")).distinct(), copies.select("fingerprint"))
        .join(copies, "fingerprint").groupBy(F.col("query").alias("own")).agg(F.sum("copies").alias("near"))
    )
    counted = asked.select("doc_id", "own").join(near, "own").select("doc_id", F.col("near").alias("near_documents"))
    after = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own"))
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return found.join(after, "next_id").join(counted, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", digits("own").alias("fingerprint"), digits("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"), "near_documents",
    )
