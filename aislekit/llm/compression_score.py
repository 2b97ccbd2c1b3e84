"""Language-model scoring by partial matching, beside a plain word model.

A trie of byte contexts, trained on the corpus, predicts each byte of a text from the five before it.  A byte that
was never seen in a context escapes to the next shorter one, where the bytes that the longer context knows are
excluded.  The sum over the text is its code length; a text that the corpus makes likely needs few digits.

Both models count the whole training part.  Frequent words and byte grams are looked up in tables of bounded size that
every task holds.  The other words meet their counts in a join; the other grams meet the part of the trie that starts
with the same closest bytes, so rare wording is scored by all that the corpus says of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aislekit.llm.texts import fold
from aislekit.session import storage_root
from aislekit.sources.tables import read_table

ORDER = 5
NEAR = 3  # the trie is dealt out by so many bytes before the next one; shorter contexts are few, and every task holds them
END = b" "  # no word holds a space, so the end of a text can be counted among the words
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mask(width: int) -> np.uint64:
    return np.uint64((1 << 8 * width) - 1)


def gram_codes(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts and one end byte a text, the byte with the ORDER bytes before it."""
    joined = np.frombuffer(b"".join(bytes(ORDER) + t + b"\0" for t in texts), np.uint8).astype(np.uint64)
    n = len(joined) - ORDER
    codes = joined[:n].copy()
    for step in range(1, ORDER + 1):
        codes <<= np.uint64(8)
        codes |= joined[step:n + step]
    if len(texts) > 1:  # drop what ends in the padding before the next text
        starts = np.cumsum([len(t) + ORDER + 1 for t in texts])[:-1]
        keep = np.ones(n, bool)
        keep[(starts[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
        codes = codes[keep]
    return codes


class Lookup:
    """Numbers by 64-bit key, for arrays of keys: one probe for most, a sorted list for keys that share a slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(np.ceil(np.log2(len(keys) * 3 + 1)))))
        slots = (keys * _GOLDEN) >> self.shift
        self.keys = np.full(1 << (64 - int(self.shift)), ~np.uint64(0))
        self.values = np.zeros(len(self.keys), np.float32)
        self.keys[slots] = keys
        first = self.keys[slots] == keys
        self.values[slots[first]] = values[first]
        rest = np.flatnonzero(~first)
        rest = rest[np.argsort(keys[rest])]
        self.more, self.more_values = np.append(keys[rest], ~np.uint64(0)), np.append(values[rest], 0).astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and which keys are known."""
        slots = ((keys * _GOLDEN) >> self.shift).astype(np.intp)
        known, found = self.keys.take(slots) == keys, self.values.take(slots)
        missed = np.flatnonzero(~known)
        at = np.searchsorted(self.more, keys[missed])
        known[missed] = self.more[at] == keys[missed]
        found[missed] = self.more_values[at]
        return found, known


class ContextTrie:
    """Probabilities of the next byte in every context of up to ``order`` bytes.

    With ``shorter``, a trie of all shorter contexts, it only holds the longer ones; the grams can then be those of some
    contexts of that length, as long as they are complete.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: ContextTrie | None = None):
        keys, values = [], []
        self.order, self.shorter = order, shorter
        self.codes, self.seen = (shorter.codes, shorter.seen) if shorter else (None, None)
        by_code = np.argsort(grams)
        grams, counts = grams[by_code].astype(np.uint64), counts[by_code].astype(float)
        for length in self._lengths():
            codes, own = np.unique(grams & _mask(length + 1), return_inverse=True)
            n = np.bincount(own, counts, len(codes))
            contexts, at = np.unique(codes >> np.uint64(8), return_inverse=True)
            total, distinct = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            seen = (n - 0.5) / total[at]
            below = np.full(len(codes), 1 / 256) if self.codes is None else self.seen[np.searchsorted(self.codes, codes & _mask(length))]
            free = np.maximum(1 - np.bincount(at, below, len(contexts)), 1e-6)
            keys += [codes | self._mark(length), contexts | self._mark(length + 8)]
            values += [np.log10(seen), np.log10(0.5 * distinct / total / free)]
            self.codes, self.seen = codes, seen
        self.lookup = Lookup(np.concatenate(keys), np.concatenate(values))

    def _lengths(self) -> range:
        return range(self.shorter.order + 1 if self.shorter else 0, self.order + 1)

    @staticmethod
    def _mark(kind: int) -> np.uint64:
        return np.uint64((kind + 1) << 56)

    def score(self, text: bytes, piece: int = 1 << 20) -> float:
        """Log10 probability of the text and its end."""
        return sum(self._sum(codes) for codes in text_codes(text, piece))

    def _sum(self, codes: np.ndarray) -> float:
        return float(self.each(codes).sum())

    def each(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        total, rest = np.zeros(len(codes)), np.arange(len(codes))
        for length in reversed(self._lengths()):
            codes = codes & _mask(length + 1)
            found, known = self.lookup.find(codes | self._mark(length))
            total[rest[known]] += found[known]
            codes, rest = codes[~known], rest[~known]
            if not len(codes):
                return total
            escape, known = self.lookup.find((codes >> np.uint64(8)) | self._mark(length + 8))
            total[rest[known]] += escape[known]
        total[rest] += self.shorter.each(codes) if self.shorter else np.log10(1 / 256)
        return total


def text_codes(text: bytes, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """The grams of a text and its end; long texts are read piece by piece."""
    for start in range(0, len(text) + 1, piece):
        before = text[max(0, start - ORDER):start]
        codes = gram_codes([before + text[start:start + piece]])[len(before):]
        yield codes if start + piece > len(text) else codes[:-1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and byte grams of a task's texts with their counts; passed on whenever many have gathered."""
    words: Counter[bytes] = Counter()
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        names = ["word", "gram", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64())], names=names)
        for at in range(0, len(grams), 1 << 17):
            part = slice(at, at + (1 << 17))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(grams[part]), pa.binary()), pa.array(grams[part].astype(np.int64)), pa.array(counts[part])], names=names)

    def merged(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(gram_codes(texts), return_counts=True)
        keys, own = np.unique(np.concatenate((grams, new)), return_inverse=True)
        return keys, np.bincount(own, np.concatenate((counts, n)), len(keys)).astype(np.int64)

    waiting, size = [], 0
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            text = (text or b"").lower()
            words.update(text.split())
            words[END] += 1
            waiting.append(text)
            size += len(text)
            if size > 1 << 23:
                grams, counts = merged(waiting)
                waiting, size = [], 0
            if len(words) > 1_000_000 or len(grams) > 4_000_000:
                yield from rows()
                words, grams, counts = Counter(), grams[:0], counts[:0]
    if waiting:
        grams, counts = merged(waiting)
    yield from rows()


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``most``; rows with about the same count stay or go together."""
    level = F.ceil(F.log2("n") * 16)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held, floor = 0, None
    for row in levels:
        held += row["count"]
        if held > most:
            break
        floor = row["level"]
    return counts.where(level >= floor) if floor is not None else counts.limit(0)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Counts over all texts: rows of (word, NULL, n) and of (NULL, gram, n), kept in the shared folder."""
    storage_root(texts.sparkSession)
    found = texts.select("text").mapInArrow(_counted, "word binary, gram bigint, n bigint")
    return found.groupBy("word", "gram").agg(F.sum("n").alias("n")).checkpoint()


def rare_scores(asked: DataFrame, grams: DataFrame, hold: int = 1 << 20) -> DataFrame:
    """(row, score) for (row, gram) rows: sums of the log probabilities that the trie of all ``grams`` gives them.

    A row can come back in several parts.  Grams meet by the NEAR bytes before their last one, where all longer contexts
    that matter to them are complete.
    """
    last = F.col("gram").bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
    few = grams.groupBy(last.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shared = asked.sparkSession.sparkContext.broadcast(ContextTrie(few["gram"].to_numpy(), few["n"].to_numpy(), NEAR - 1))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a context's counts come before what is asked of it, so all that has gathered can be answered at any time
        def answer() -> pa.RecordBatch:
            nonlocal waiting, size
            row, gram, n = (np.concatenate(x) for x in zip(*waiting))
            learn = n > 0
            trie = ContextTrie(gram[learn], n[learn], shorter=shared.value)
            rows, own = np.unique(row[~learn], return_inverse=True)
            score = np.bincount(own, trie.each(gram[~learn]), len(rows))
            near = (gram >> np.uint64(8)) & _mask(NEAR)
            keep = learn & (near == near[-1])
            waiting, size = [(row[keep], gram[keep], n[keep])], 0
            return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(score)], names=["row", "score"])

        waiting, size = [], 0
        for batch in batches:
            if len(batch):
                waiting.append((batch.column("row").to_numpy(), batch.column("gram").to_numpy().astype(np.uint64), batch.column("n").to_numpy()))
                size += len(batch)
            if size > hold:
                yield answer()
        if size:
            yield answer()

    near = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
    both = grams.select(F.lit(-1).cast("bigint").alias("row"), "gram", "n").unionByName(asked.select("row", "gram", F.lit(0).cast("bigint").alias("n")))
    return both.repartition(near).sortWithinPartitions(near, F.desc("n")).mapInArrow(answered, "row bigint, score double")


def score_documents(docs: DataFrame, counts: DataFrame, frequent: int = 150_000, nodes: int = 1_000_000) -> DataFrame:
    """Scores (doc_id, text) rows by both models; a NULL text counts as empty, rows that share an id stay apart.

    ``frequent`` bounds the words that every task holds, ``nodes`` the byte grams.  They have no effect on the scores:
    what is less frequent is looked up in the counts of the whole corpus.
    """
    spark = docs.sparkSession
    words, grams = counts.where("word is not null").select("word", "n"), counts.where("gram is not null").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    context = F.shiftrightunsigned("gram", 8).alias("context")
    contexts = grams.groupBy(context).agg(F.sum("n").alias("total"))
    known = most_frequent(grams, nodes).select("gram", "n", context).join(contexts, "context").select("gram", F.log10((F.col("n") - 0.5) / F.col("total")).alias("p")).toArrow()
    table = most_frequent(words, frequent).toArrow()
    shared = spark.sparkContext.broadcast((Lookup(known["gram"].to_numpy().astype(np.uint64), known["p"].to_numpy()), dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))))
    del table, known
    types = {"doc_id": pa.int64(), "row": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(),
             "words": pa.map_(pa.binary(), pa.int64()), "grams": pa.list_(pa.int64())}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, often = shared.value
        for batch in batches:
            out: list[tuple] = []
            for doc, row, text in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                text = (text or b"").lower()
                tokens = [*text.split(), END]
                hits = [n for n in map(often.get, tokens) if n]
                rest = Counter(w for w in tokens if w not in often) if len(hits) < len(tokens) else {}
                settled = len(tokens), len(hits), float(np.log10(np.array(hits) + 0.5).sum())
                for codes in text_codes(text):
                    found, known = likely.find(codes)
                    out.append((doc, row, *settled, float(found[known].sum(dtype=float)), list(rest.items()), codes[~known].astype(np.int64)))
                    settled, rest = (0, 0, 0.0), {}
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(zip(*out), types.values())] if out else [pa.array([], t) for t in types.values()], names=list(types))

    rows = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        scored, "doc_id bigint, row bigint, n_tokens bigint, n_known bigint, base double, score double, words map<binary,bigint>, grams array<bigint>").checkpoint()
    n = F.coalesce("n", F.lit(0))
    rare_words = rows.select("row", F.explode("words").alias("word", "times")).join(words, "word", "left").select(
        "row", F.when(n > 0, F.col("times")).otherwise(0).alias("n_known"), (F.col("times") * F.log10(n + 0.5)).alias("base"))
    parts = rows.drop("words", "grams").unionByName(rare_words, True).unionByName(rare_scores(rows.select("row", F.explode("grams").alias("gram")), grams), True)
    return parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))).alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("row")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Word-model and byte-model scores of every document, learned from the documents outside one fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = score_documents(docs, corpus_counts(docs.where(fold() != 1)))
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
