"""Text matching operators built on inverted-index joins.

Documents and queries are exploded into terms and meet on the term with an
equi-join, so only pairs sharing a term are ever formed; scores are then
aggregated per pair and ranked per query with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.text import trigram_text, trigrams
from aislekit.session import storage_root


def term_counts(df: DataFrame, key: str, terms: Column) -> DataFrame:
    """(key, term, n) with the number of occurrences of each term."""
    return df.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def known_trigrams(queries: DataFrame, qkey: str, qtext: str, terms: DataFrame) -> DataFrame:
    """(qkey, q2, sought): the square of a query's norm, and those of its trigrams that are among ``terms``, sorted, as one string."""
    # trigrams are made of 37 characters, so there are at most 50,653 of them
    known = F.broadcast(terms.select("term", F.col("term").alias("_known")).distinct())
    counts = term_counts(queries, qkey, trigrams(F.col(qtext))).join(known, "term", "left")
    sought = F.array_join(F.sort_array(F.collect_list(F.expr("repeat(_known, int(n))"))), "")
    return counts.groupBy(qkey).agg(F.sum(F.col("n") * F.col("n")).alias("q2"), sought.alias("sought"))


def trigram_cosine_best(queries: DataFrame, qkey: str, qtext: str, docs: DataFrame, dkey: str, dtext: str) -> DataFrame:
    """For each query, the best document by cosine of character-trigram counts, and the runner-up score.

    Returns (qkey, best, score, second, matched) over pairs sharing at least one
    trigram; queries sharing none are absent (callers add them with score 0).
    Ties go to the lower document key.

    Trigrams that no document has, such as those of a printed price, scale all
    scores of a query alike.  Queries that differ in nothing else therefore
    share one search, and so do documents of the same text.
    """
    storage_root(queries.sparkSession)
    # short rows make for much work each, so they are dealt out to all tasks
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the runner-up of a text can be the same text again, so two keys of each are enough
    place = F.row_number().over(Window.partitionBy("text").orderBy(dkey))
    keys = docs.select(dkey, trigram_text(F.col(dtext)).alias("text")).distinct().withColumn("_place", place).where("_place <= 2")
    d = term_counts(keys.select("text").distinct(), "text", trigrams(F.col("text"))).withColumnRenamed("n", "m").checkpoint()
    squares = d.groupBy("text").agg(F.sum(F.col("m") * F.col("m")).alias("d2"))
    asked = known_trigrams(queries.repartition(tasks, qkey), qkey, qtext, d.select("term")).where("sought != ''").checkpoint()
    searches = asked.select("sought").distinct().repartition(tasks, "sought")
    thirds = F.transform(F.sequence(F.lit(1), F.length("sought"), F.lit(3)), lambda i: F.col("sought").substr(i, F.lit(3)))
    dots = term_counts(searches, "sought", thirds).join(d, "term").groupBy("sought", "text").agg(F.sum(F.col("n") * F.col("m")).alias("dot"))
    scored = dots.join(squares, "text").join(keys.select("text", dkey), "text")
    w = Window.partitionBy("sought").orderBy((F.col("dot") * F.col("dot") / F.col("d2")).desc(), F.col(dkey))
    top = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2).groupBy("sought").agg(
        F.min_by(F.struct(dkey, "dot", "d2"), "_r").alias("first"), F.max_by(F.struct("dot", "d2"), "_r").alias("last"),
        F.count(F.lit(1)).alias("matched"))

    def score(of: str) -> Column:
        return F.col(f"{of}.dot") / (F.sqrt("q2") * F.sqrt(f"{of}.d2"))

    return asked.join(top, "sought").select(
        qkey, F.col(f"first.{dkey}").alias("best"), score("first").alias("score"),
        F.when(F.col("matched") == 2, score("last")).alias("second"), "matched")


def shared_term_ranking(queries: DataFrame, qkey: str, qterms: Column, docs: DataFrame, dkey: str, dterms: Column,
                        k: int) -> DataFrame:
    """Rank documents per query by the number of distinct shared terms; top ``k``, ties to the lower key."""
    q = queries.select(qkey, F.explode(F.array_distinct(qterms)).alias("term")).distinct()
    d = docs.select(dkey, F.explode(F.array_distinct(dterms)).alias("term")).distinct()
    scores = q.join(d, "term").groupBy(qkey, dkey).agg(F.count(F.lit(1)).cast("int").alias("score"))
    w = Window.partitionBy(qkey).orderBy(F.col("score").desc(), F.col(dkey))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def cosine_top_k(queries: DataFrame, qkey: str, qterms: Column, docs: DataFrame, dkey: str, dterms: Column,
                 k: int) -> DataFrame:
    """Top ``k`` documents per query by cosine similarity of sparse term-count vectors.

    Only pairs sharing a term meet (inverted-index join), which is exact for
    cosine: pairs sharing nothing score 0.  Ties go to the lower key.
    """
    q = term_counts(queries, qkey, qterms)
    d = term_counts(docs, dkey, dterms).withColumnRenamed("n", "m")
    qn = q.groupBy(qkey).agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("qn"))
    dn = d.groupBy(dkey).agg(F.sqrt(F.sum(F.col("m") * F.col("m"))).alias("dn"))
    dots = q.join(d, "term").groupBy(qkey, dkey).agg(F.sum(F.col("n") * F.col("m")).alias("dot"))
    scored = dots.join(qn, qkey).join(dn, dkey).withColumn("similarity", F.col("dot") / (F.col("qn") * F.col("dn")))
    w = Window.partitionBy(qkey).orderBy(F.col("similarity").desc(), F.col(dkey))
    return scored.withColumn("retrieve_rank", F.row_number().over(w).cast("int")).where(
        F.col("retrieve_rank") <= k).drop("dot", "qn", "dn")
