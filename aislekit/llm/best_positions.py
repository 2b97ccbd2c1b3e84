"""Ranked lexical search by the best position algorithm.

Every query term has a list of documents, highest impact first.  The lists of a query are read side by side; each new
document is looked up in all of them at once, which also marks the places where it stands.  The best position of a list
is the end of its unbroken run of marked places.  A document that no list has shown yet can't score more than what
stands right behind the best positions, so the search stops once that is strictly below the last of the best results.

The corpus is searched in shards, since scores need only counts of the whole corpus.  A task goes through its shards
one after the other and takes its best results along, so most of the later lists are never read far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from aislekit.session import storage_root
from aislekit.sources.tables import read_table

# terms are the runs of digits, letters a to z of either case, and characters beyond ASCII
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX = "doc_id bigint, n bigint, terms array<int>, times array<bigint>"
FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A to Z are lower-cased."""
    return (text or b"").translate(_SPACED).split()


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per document with any term: how many terms it has, and which of ``vocabulary`` occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            ids, sizes, found, times = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_buffer().to_pybytes() if text.is_valid else None)
                if words:
                    counted = Counter(filter(number.__contains__, words))
                    ids.append(doc)
                    sizes.append(len(words))
                    found.append([number[word] for word in counted])
                    times.append(list(counted.values()))
            columns = pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns), names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(indexed, INDEX)


@dataclass
class ImpactList:
    """The documents of a shard that hold one term, highest impact first, and the place of each for direct access."""

    docs: np.ndarray
    impacts: np.ndarray
    known: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, impacts: np.ndarray) -> ImpactList:
        """From documents in ascending order."""
        order = np.argsort(-impacts, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return cls(docs[order], impacts[order], docs, place)

    def places(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` are in the list, and the places of those."""
        at = np.minimum(np.searchsorted(self.known, docs), len(self.known) - 1)
        held = self.known[at] == docs
        return held, self.place[at[held]]


def best_documents(lists: list[ImpactList], repeats: list[int], n_docs: int, floor: int, most: int, step: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best documents with a score of ``floor`` or more, all ties for the last place, and their scores."""
    seen = np.zeros(n_docs, bool)
    unmarked = [np.ones(len(one.docs) + 1, bool) for one in lists]
    best, depth = [0] * len(lists), 0
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        bound = sum(n * int(one.impacts[at]) for one, n, at in zip(lists, repeats, best) if at < len(one.docs))
        if bound < floor:
            return docs, scores
        fresh = np.unique(np.concatenate([one.docs[depth:depth + step] for one in lists]))
        fresh = fresh[~seen[fresh]]
        seen[fresh] = True
        score = np.zeros(len(fresh), np.int64)
        for i, (one, n) in enumerate(zip(lists, repeats)):
            held, places = one.places(fresh)
            score[held] += n * one.impacts[places]
            unmarked[i][places] = False
            best[i] += int(np.argmax(unmarked[i][best[i]:]))
        docs, scores = np.concatenate((docs, fresh)), np.concatenate((scores, score))
        if len(scores) >= most:
            floor = max(floor, int(np.partition(scores, -most)[-most]))
        docs, scores = docs[scores >= floor], scores[scores >= floor]
        depth, step = depth + step, step * 2


def search_index(index: DataFrame, items: dict[int, Counter], weights: np.ndarray, n_docs: int, n_terms: int, most: int, shard: int = 2_000_000) -> DataFrame:
    """The ``most`` best documents of each item from an index, with ties at the end, as (item_id, doc_id, score).

    A task holds about ``shard`` entries of its part of the index at a time.
    """
    shared = index.sparkSession.sparkContext.broadcast((items, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        kept = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in asked}

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            owner = np.repeat(np.arange(len(n)), table["terms"].combine_chunks().value_lengths().to_numpy())
            term, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
            length = 25 + 75 * n * n_docs // n_terms
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[owner]))
            order = np.argsort(term, kind="stable")
            owner, impact = owner[order], impact[order]
            number, first = np.unique(term[order], return_index=True)
            lists = {t: ImpactList.of(owner[a:b], impact[a:b]) for t, a, b in zip(number.tolist(), first, np.append(first[1:], len(term)))}
            for item, wanted in asked.items():
                own = [(lists[t], times) for t, times in wanted.items() if t in lists]
                if own:
                    docs, scores = kept[item]
                    floor = int(np.sort(scores)[-most]) if len(scores) >= most else 1
                    more, score = best_documents([one for one, _ in own], [n for _, n in own], len(n), floor, most)
                    docs, scores = np.concatenate((docs, ids[more])), np.concatenate((scores, score))
                    top = np.lexsort((docs, -scores))[:most]
                    kept[item] = docs[top], scores[top]

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column("terms").flatten())
            if size >= shard:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        for item, (docs, scores) in kept.items():
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), item)), pa.array(docs), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(searched, FOUND)


def item_blocks(items: DataFrame, block: int) -> Iterator[dict[int, Counter]]:
    """The term counts of items by id, in blocks of about ``block`` bytes of text."""
    held: dict[int, Counter] = {}
    size = 0
    rows = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    for row in rows.distinct().orderBy("item_id").toLocalIterator():
        if size >= block and row.item_id not in held:
            yield held
            held, size = {}, 0
        held.setdefault(row.item_id, Counter()).update(terms(bytes(row.text)))
        size += len(row.text)
    yield held


def search(docs: DataFrame, items: DataFrame, most: int = 10, block: int = 1 << 24) -> DataFrame:
    """The ``most`` best documents of every item: (item_id, rank, doc_id, score), equal scores by ascending doc_id.

    Tasks hold the items in blocks of about ``block`` bytes; each block reads the documents once.  Repeated rows of an
    item count once, other rows with its id add their terms.  Repeated rows of documents are documents of their own.
    Texts without a term match nothing.  Documents without an id count in the statistics but aren't found.
    """
    storage_root(docs.sparkSession)
    found = []
    for asked in item_blocks(items, block):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        index = index_documents(docs, vocabulary).checkpoint()
        n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms")).groupBy("col").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        numbered = {item: Counter({vocabulary[term]: n for term, n in wanted.items()}) for item, wanted in asked.items()}
        best = search_index(index.where("doc_id is not null"), numbered, weights, n_docs, n_terms, most)
        rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        found.append(best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= most))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
