"""Toxicity scoring with a subsequence string kernel.

Two texts are alike where they share subsequences of four letters, each weighed down by the characters it skips.
An insult with dots, stars or other letters put between its own still shares most of them.  A support vector
machine on sentences works in the space that a set of landmark words spans (the Nyström method).  Its decision is
linear in the subsequences of a text, so a trained model is one table of weights, and scoring a text is a lookup
per character and gap pattern.  A document scores as its worst sentences do.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from aislekit.llm.texts import fold, sample_at_most
from aislekit.sources.tables import read_table

DECAY = 0.4
# offsets of the second to fourth letter: up to two skipped characters, or one after every letter
GAPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)] + [(2, 4, 6)]
# a word spelled out with one character after every letter counts as one gap, not as three
WEIGHT = np.array([DECAY ** (gap[-1] - 3 if gap[-1] < 6 else 1) for gap in GAPS], np.float32)
SPAN = 6
CODES = 1 << 20
SENTENCE = 48  # a sentence without an end is cut after so many characters


def _letter(i: int) -> int:
    """1 to 26 for a letter with or without accents, 31 for white space, 0 for what is neither.

    The letters of other scripts are dealt over 1 to 30 in their own order, which keeps nearly all of a script apart.
    """
    if chr(i).isspace():
        return 31
    base = unicodedata.normalize("NFKD", chr(i))[0].lower()
    return ord(base) - 96 if "a" <= base <= "z" else 1 + ord(base) % 30 if chr(i).isalpha() else 0


_LETTERS = np.array([_letter(i) if not 0xD800 <= i < 0xE000 else 0 for i in range(1 << 16)], np.int32)


def _characters(text: str) -> np.ndarray:
    """Code points of a text with a space on either side, as words have inside a sentence."""
    return np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)


def _subsequences(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each gap pattern, the code of the subsequence that starts at each position."""
    n = len(letters)
    padded = np.zeros(n + SPAN + 2, np.intp)
    padded[:n] = letters
    pairs = {step: padded[:n + SPAN - 1] << 5 | padded[step:n + SPAN - 1 + step] for step in (1, 2, 3)}
    starts = {step: pair[:n] << 10 for step, pair in pairs.items()}
    for a, b, c in GAPS:
        yield starts[a] | pairs[c - b][b:n + b]


def sentence_starts(chars: np.ndarray) -> np.ndarray:
    """Where sentences start: after a line end, and after a stop and white space.

    Every SENTENCE characters a long one is cut, counted from its own start, so its verdict doesn't depend on where in
    the text it stands.  The space put before a text is a piece of its own for the same reason.
    """
    start = np.zeros(len(chars), bool)
    start[:2] = True
    start[1:] |= chars[:-1] == 10
    stop = (chars[:-2] == 46) | (chars[:-2] == 33) | (chars[:-2] == 63)
    start[2:] |= stop & (chars[1:-1] == 32)
    at = np.arange(len(chars))
    return np.flatnonzero((at - np.maximum.accumulate(np.where(start, at, 0))) % SENTENCE == 0)


@dataclass
class ToxicityModel:
    """Weights by subsequence code, the sentence bias, and the logistic curve from sentence scores to 0..1."""

    weights: np.ndarray
    bias: float
    curve: tuple[float, float, float]

    def worst(self, text: str) -> tuple[float, float]:
        """Decision values of the worst and the second worst sentence; -1 where there is none."""
        chars = _characters(text)
        if len(chars) < 6:
            return -1.0, -1.0
        value = np.zeros(len(chars), np.float32)
        for codes, weight in zip(_subsequences(_LETTERS[np.minimum(chars, 0xFFFF)]), WEIGHT):
            value += weight * self.weights.take(codes, mode="clip")
        found = np.add.reduceat(value, sentence_starts(chars)) + self.bias
        if len(found) > 2:
            found = np.partition(found, -2)[-2:]
        low, high = (found[0], found[-1]) if len(found) > 1 else (-1.0, found[0])
        return float(max(low, high)), float(min(low, high))

    def score(self, text: str | None) -> float:
        first, second = np.clip(self.worst(text or ""), -3, 5)
        return float(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * first + self.curve[2] * second))))


def _codes(text: str) -> np.ndarray:
    """Codes of the unbroken four-letter sequences of a text."""
    codes = next(_subsequences(_LETTERS[np.minimum(_characters(text), 0xFFFF)]))
    return codes[(codes & 31 > 0) & (codes >> 5 & 31 > 0) & (codes >> 10 & 31 > 0) & (codes >> 15 > 0)]


def _landmarks(texts: list[str], toxic: np.ndarray, most: int) -> list[str]:
    """Words that tell toxic texts from others, and as many that are common everywhere.

    A four-letter sequence is telling by how many more toxic documents hold it than its share in the others would
    make expected.  Words are taken by their most telling sequences, and each must bring one that no earlier has.
    """
    held = np.zeros((2, CODES))
    for text, label in zip(texts, toxic):
        held[int(label), np.unique(_codes(text))] += 1
    n = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    usual = (held[0] + 0.5) / (n[0] + 1) * n[1]
    tells = (held[1] - usual) / np.sqrt(usual + 1)
    words: dict[str, int] = {}
    for text, label in zip(texts, toxic):
        if label:
            for word in set(re.findall(r"[^\W\d_]{4,24}", text.lower())):
                words[word] = words.get(word, 0) + 1
    codes = {word: _codes(word) for word in words}
    ranked = sorted((w for w in words if len(codes[w])), key=lambda w: (-np.sort(tells[codes[w]])[-2:].mean(), -words[w], w))
    chosen, seen = [], np.zeros(CODES, bool)
    for word in ranked:
        own = codes[word]
        if len(chosen) < most // 2 and not seen[own[tells[own].argmax()]]:
            chosen.append(word)
            seen[own] = True
    common = sorted((w for w in words if len(codes[w])), key=lambda w: (-words[w], w))
    return list(dict.fromkeys([*chosen, *common[: most - len(chosen)]]))


def _kernel(texts: list[np.ndarray], features: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kernel of every sentence with every landmark, and the number of the text that each sentence is from.

    ``features`` maps a subsequence code to a row of ``table``, which holds its weight in each landmark.
    """
    rows, owner = [], []
    for number, chars in enumerate(texts):
        starts = sentence_starts(chars)
        sentence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(chars))))
        out = np.zeros((len(starts), table.shape[1]), np.float32)
        for codes, weight in zip(_subsequences(_LETTERS[np.minimum(chars, 0xFFFF)]), WEIGHT):
            found = features[codes]
            hits = np.flatnonzero(found >= 0)
            if len(hits):
                first = np.flatnonzero(np.diff(sentence[hits], prepend=-1))
                out[sentence[hits][first]] += weight * np.add.reduceat(table[found[hits]], first)
        rows.append(out)
        owner.append(np.full(len(starts), number))
    return np.concatenate(rows), np.concatenate(owner)


def _margin_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4, steps: int = 12) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last coefficient is the bias."""
    x = np.column_stack((x, np.ones(len(x), x.dtype))).astype(np.float64)
    keep = ridge * weight.sum() * np.eye(x.shape[1])
    keep[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        own = x[inside] * weight[inside][:, None]
        w = np.linalg.solve(own.T @ x[inside] + keep, own.T @ y[inside])
    return w


def _logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    x = np.column_stack((np.ones(len(x)), np.clip(x, -3, 5)))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1]), x.T @ (y - p) - 0.05 * w)
    return w


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 128, sentences: int = 40_000, rounds: int = 3) -> ToxicityModel:
    """Fit a model to labelled texts.

    A toxic document has clean sentences too.  At first each of its sentences counts as toxic; later rounds keep
    only those that the model of the round before finds worst.  ``sentences`` bounds the sentences fitted on.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(CODES, np.float32), 0.0, (4.0 if len(toxic) and toxic.all() else -4.0, 0.0, 0.0))
    words = _landmarks(texts, toxic, landmarks)
    features, table = np.full(CODES, -1, np.int32), []
    for column, word in enumerate(words):
        for codes, weight in zip(_subsequences(_LETTERS[np.minimum(_characters(word), 0xFFFF)]), WEIGHT):
            for code in codes.tolist():
                if code & 31 and code >> 5 & 31 and code >> 10 & 31 and code >> 15:
                    if features[code] < 0:
                        features[code] = len(table)
                        table.append(np.zeros(len(words), np.float32))
                    table[features[code]][column] += weight
    table = np.array(table)
    gram = table.T @ table
    size = np.sqrt(np.maximum(np.diag(gram), 1e-9))
    table, gram = table / size, gram / np.outer(size, size)
    values, vectors = np.linalg.eigh(gram + 1e-3 * np.eye(len(words)))
    root = (vectors / np.sqrt(values)) @ vectors.T

    order = np.random.default_rng(7).permutation(len(texts))
    chosen, held = [], 0
    for wanted in (True, False):  # the same number of sentences from either side at most
        held = 0
        for i in order[toxic[order] == wanted]:
            chars = _characters(texts[i])
            held += len(sentence_starts(chars)) if len(chars) > 5 else 0
            if len(chars) > 5 and held <= sentences // 2:
                chosen.append((chars, wanted))
    kernel, owner = _kernel([c for c, _ in chosen], features, table.astype(np.float32))
    x, bad = kernel @ root.astype(np.float32), np.array([label for _, label in chosen])[owner]
    use, w = np.ones(len(x), bool), np.zeros(0)
    for _ in range(rounds):
        y = np.where(bad, 1.0, -1.0)
        share = np.where(bad, 0.5 / max(1, (bad & use).sum()), 0.5 / max(1, (~bad & use).sum())) * use.sum()
        w = _margin_fit(x[use], y[use], share[use])
        value = x @ w[:-1] + w[-1]
        worst = np.full(len(chosen), -np.inf)
        np.maximum.at(worst, owner, value)
        use = ~bad | (value >= np.minimum(0.5 * worst[owner], 1.0)) & (value > 0) | (value == worst[owner])
    weights = np.zeros(CODES, np.float32)
    known = features >= 0
    weights[known] = (table @ (root @ w[:-1]))[features[known]]
    model = ToxicityModel(weights, float(w[-1]), (0.0, 0.0, 0.0))
    model.curve = tuple(_logistic_fit(np.array([model.worst(t) for t in texts]), toxic.astype(float)))
    return model


def train(labelled: DataFrame, most: int = 3_000, longest: int = 20_000) -> ToxicityModel:
    """A model from (doc_id, text, toxic) rows: at most about ``most`` of either label, texts up to ``longest``."""
    usable = labelled.where(F.length("text") <= longest)
    rows = [sample_at_most(usable.where(F.col("toxic") == label), "doc_id", most) for label in (0, 1)]
    found = rows[0].unionByName(rows[1]).orderBy("doc_id").select("text", "toxic").toPandas()
    return fit(found["text"].tolist(), found["toxic"].to_numpy() == 1)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the toxicity of a text, 0 to 1; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return docs.withColumn(to, F.pandas_udf(score, "double")(F.col(text)))


def labelled_documents(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents outside the held-out fold with their toxicity label.

    The labels are few beside the texts: they are sampled first, so that only a bounded table meets the documents.
    """
    docs = read_table(spark, root, "documents") if docs is None else docs
    labels = read_table(spark, root, "labels").where((fold() != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    some = [sample_at_most(labels.where(F.col("toxic") == x), "doc_id", 4_000) for x in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_texts(rows, model).where(F.col("score") < limit).select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", (fold() == 0).alias("held_out"), "text")
    scored = score_texts(docs, train(labelled_documents(spark, root)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
