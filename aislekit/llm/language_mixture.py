"""Language identification by multilingual mixture inference.

A document may hold several languages.  Each language is a distribution over letter trigrams; a document is a
mixture of them, and expectation-maximisation finds the proportions.  The set of languages is the one with the
best penalised likelihood, so a language enters only where the text it explains pays for the extra parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from aislekit.llm.texts import fold
from aislekit.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"
RESULT = "lang_pred string, score double, mixture map<string, double>"
# letters of the basic plane; every code point above it counts as a letter
_LETTER = np.array([chr(i).isalpha() for i in range(BUCKETS)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a text and how often each occurs; a run of other characters is one boundary."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[np.minimum(codes, BUCKETS - 1)] | (codes >= BUCKETS)
    starts = letter.copy()
    starts[1:] |= letter[:-1]
    kept = np.zeros(int(starts.sum()) + 2, np.uint32)
    kept[1:-1] = np.where(letter, codes, 0)[starts]
    mixed = (kept[:-2] * np.uint32(0x9E3779B1) + kept[1:-1]) * np.uint32(0x85EBCA6B) + kept[2:]
    grams = np.sort(((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.uint16), kind="stable")
    if not len(grams):
        return grams, np.zeros(0, np.float32)
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams))).astype(np.float32)


def train(labelled: DataFrame, most: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Trigram probabilities of each language from (doc_id, text, lang) rows.

    Fits on at most about ``most`` documents of each language, so rare ones are learned too.  Returns the
    languages in order and an array of shape (BUCKETS, languages).
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    rows = usable.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * most / F.col("size"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams, n = gram_counts(text)
                seen.setdefault(lang, np.zeros(BUCKETS))[grams] += n
        for lang, n in seen.items():
            some = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": some, "n": n[some]})

    found = (
        rows.select("text", "lang").mapInPandas(count, "lang string, gram int, n double")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    langs = sorted(found["lang"].unique())
    n = np.full((BUCKETS, len(langs)), 0.05)
    n[found["gram"], found["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] += found["n"]
    return langs, (n / n.sum(axis=0)).astype(np.float32)


def _fit(p: np.ndarray, n: np.ndarray, starts: np.ndarray, doc: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once; languages with share 0 stay out."""
    total = np.add.reduceat(n, starts)[:, None]
    for _ in range(steps):
        part = p * share[doc]
        part *= (n / part.sum(axis=1))[:, None]
        share = np.add.reduceat(part, starts) / total
    return share, np.add.reduceat(n * np.log((p * share[doc]).sum(axis=1)), starts)


def mixtures(texts: list[str], prob: np.ndarray, penalty: float = 3.0, steps: int = 8) -> np.ndarray:
    """Language shares of texts that each hold a letter, one row a text.

    Each language beyond the first must raise the log-likelihood by ``penalty`` times the log of the number of
    trigrams.
    """
    counted = [gram_counts(t) for t in texts]
    sizes = np.array([len(g) for g, _ in counted])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    grams, n = np.concatenate([g for g, _ in counted]), np.concatenate([c for _, c in counted])
    p, doc = prob[grams], np.repeat(np.arange(len(texts)), sizes)
    cost = penalty * np.log(np.add.reduceat(n, starts) + 1)
    single = np.add.reduceat(n[:, None] * np.log(p), starts)
    share = np.eye(prob.shape[1], dtype=np.float32)[single.argmax(axis=1)]
    best = single.max(axis=1)
    if prob.shape[1] == 1:
        return share
    full, reach = _fit(p, n, starts, doc, np.full_like(share, 1 / share.shape[1]), steps)
    # no set can do better than all languages together: most texts are settled here
    open_docs = np.flatnonzero(reach - cost > best)
    for size in range(2, prob.shape[1] + 1):
        if not len(open_docs):
            break
        rows = np.isin(doc, open_docs)
        own = np.searchsorted(open_docs, doc[rows])
        first = np.concatenate(([0], np.cumsum(sizes[open_docs])[:-1]))
        floor = np.sort(full[open_docs], axis=1)[:, -size][:, None]
        begin = np.where(full[open_docs] >= floor, np.maximum(full[open_docs], 1e-3), 0).astype(np.float32)
        fitted, reached = _fit(p[rows], n[rows], first, own, begin / begin.sum(axis=1, keepdims=True), steps)
        gained = reached - cost[open_docs] * (size - 1)
        better = gained > best[open_docs]
        share[open_docs[better]], best[open_docs[better]] = fitted[better], gained[better]
        open_docs = open_docs[reach[open_docs] - cost[open_docs] * size > best[open_docs]]
    return share


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", chunk: int = 1_000_000) -> DataFrame:
    """Adds ``language``, a struct of the main language, its share of the text and all shares, to every row.

    A text that is NULL or has no letter gets ``und``, 0 and an empty map, and so does every text if the model
    saw no language.
    """
    langs, _ = model
    shared = docs.sparkSession.sparkContext.broadcast(model[1])

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple] = [(UNKNOWN, 0.0, {})] * len(batch)
            known = [i for i, t in enumerate(batch) if t and langs and any(map(str.isalpha, t))]
            while known:
                size, upto = 0, 0
                while upto < len(known) and size < chunk:
                    size, upto = size + len(batch.iat[known[upto]]), upto + 1
                now, known = known[:upto], known[upto:]
                for i, row in zip(now, mixtures([batch.iat[i] for i in now], shared.value)):
                    top = int(row.argmax())
                    found[i] = langs[top], min(1.0, float(row[top])), {langs[k]: float(row[k]) for k in np.flatnonzero(row > 0)}
            yield pd.DataFrame(found, columns=["lang_pred", "score", "mixture"])

    return docs.withColumn("language", F.pandas_udf(predict, RESULT)(F.col(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(fold() != 0))
    return identify(docs.select("doc_id", (fold() == 0).alias("held_out"), "text"), model).select("doc_id", "held_out", "language.*")
