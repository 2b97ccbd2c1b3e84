"""Benchmark decontamination: short test items found inside documents of any length.

An item is held to be in a document if the document has at least ``contained`` of the item's distinct word shingles.
Items are partitioned by their number of shingles.  Each keeps a MinHash sketch, its smallest shingle hashes, just
long enough for its partition that a document with enough of the item must have one of them.  The length of the
document plays no part, so an item is found in a long text as surely as in a short one.  Candidates are then verified
on the words themselves.  Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.llm.texts import sized
from aislekit.sources.tables import read_table

WIDTH = 5
CONTAINED = 0.8


# scripts written without spaces between words
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def words(text: str = "text") -> Column:
    """Lower-case words of letters and digits; case and punctuation don't hide a copy.

    Where a script has no spaces between words, each character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"([{UNSPACED}])", " $1 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, width: int, text: bool = False) -> Column:
    """Runs of ``width`` words as hashes, or as text; none if there are fewer words."""
    def runs(held: Column) -> Column:
        run = lambda i: F.slice(held, i, width)
        starts = F.sequence(F.lit(1), F.greatest(F.size(held) - width + 1, F.lit(1)))
        made = F.transform(starts, lambda i: F.array_join(run(i), " ") if text else F.xxhash64(run(i)))
        return F.when(F.size(held) >= width, made).otherwise(F.array().cast("array<string>" if text else "array<bigint>"))

    # the words are bound to a variable: in a plain column they would be split anew for every run
    return F.get(F.transform(F.array(tokens), runs), F.lit(0))


def sketches(items: DataFrame, width: int = WIDTH, contained: float = CONTAINED) -> DataFrame:
    """(item_id, shingle) rows: the smallest hashes of each item, as many as its size partition needs.

    Partition p holds items of 2^p to 2^(p+1) - 1 shingles.  A document that has the share ``contained`` of an item
    lacks at most floor((1 - contained) * size) of its shingles, so one more than that can't all be missing.
    """
    hashed = items.select("item_id", F.array_sort(F.array_distinct(shingles(F.col("tokens"), width))).alias("h")).where(F.size("h") > 0)
    most = F.pow(F.lit(2), F.floor(F.log2(F.size("h"))) + 1) - 1
    length = F.floor(most * F.lit(1 - contained) + 1e-9).cast("int") + 1
    return hashed.select("item_id", F.explode(F.slice("h", F.lit(1), length)).alias("shingle"))


def find_items(docs: DataFrame, items: DataFrame, width: int = WIDTH, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) for each item found in a document.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).  Items of fewer than ``width`` words say too little to
    be told from ordinary prose and are never found; neither is anything in rows without an id.
    """
    tokens = items.where("item_id is not null").select("item_id", words().alias("tokens")).dropDuplicates()
    keys = sized(sketches(tokens, width, contained))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    parts = texts.select("doc_id", F.explode(shingles(words(), width)).alias("shingle"))
    candidates = parts.join(keys, "shingle").select("doc_id", "item_id").distinct()
    candidates = sized(candidates)
    whole = tokens.select("item_id", F.array_distinct(shingles(F.col("tokens"), width, text=True)).alias("wanted"))
    checked = candidates.join(texts.select("doc_id", "text"), "doc_id").join(whole, "item_id")
    shared = checked.select(
        "doc_id", "item_id", F.size("wanted").cast("bigint").alias("n_shingles"),
        F.size(F.array_intersect("wanted", shingles(words(), width, text=True))).cast("bigint").alias("n_shared"))
    found = shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= contained)
    # ids may repeat with other texts: the best match of a pair is reported, with its own counts
    best = F.max(F.struct("containment", "n_shingles", "n_shared")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items."""
    return docs.join(sized(find_items(docs, items).select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that the documents hold."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
