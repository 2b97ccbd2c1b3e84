"""Byte-level BPE: texts to token ids and back, in time linear in the text.

An encoder that follows the merges one by one needs many passes over a long word.  Here an Aho-Corasick automaton,
built over the tokens with every byte written as one Latin-1 character, finds the longest token at each place.  The
encoder takes these from left to right.  Two neighbours may stand side by side only if the merges would leave the
border between them alone; where they wouldn't, it tries the next shorter token, and steps back if there is none.  The
answers for pairs are remembered.  What comes out is exactly what the merges give.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits that Unicode has gained since version 16, in hexadecimal.  Vocabularies of this kind are split by
# that version, where these characters are still unassigned.
NEWER = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 10ec5-10ec7
10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6
187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81
1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
2cea2-2cead 323b0-33479 3d000-3fc3f
"""
UNASSIGNED = "\uffff"
BEYOND = re.compile("[\ud800-\udfff\U00010000-\U0010ffff]")
SHORT = 40  # pieces up to this many characters are remembered with their ids


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank; one a line), each at the place of its rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    if not {bytes([i]) for i in range(256)} <= set(ranks.values()):
        raise ValueError(f"{path} lacks tokens of a single byte")
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def _ranges(kind: str) -> str:
    """The characters of one kind up to U+FFFF, as ranges of a character class; those of NEWER belong to no kind."""
    newer = re.compile("[" + "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in NEWER.split()) + "]")
    every = newer.sub(UNASSIGNED, "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000)))))
    runs = (match.span() for match in regex.finditer(f"{kind}+", every))
    place = lambda i: i if i < 0xD800 else i + 0x800  # surrogates are left out of ``every``
    return "".join(f"\\u{place(start):04x}-\\u{place(end - 1):04x}" for start, end in runs)


@lru_cache(maxsize=8)
def splitter(pattern: str) -> tuple[re.Pattern, regex.Pattern, re.Pattern]:
    """The split pattern for texts up to U+FFFF and for all others, and the pattern of the characters in NEWER.

    The first has its kinds of characters written out, which Python's own engine matches several times as fast.
    """
    plain = pattern
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        ranges = _ranges(kind)
        plain = re.sub(r"(\[\^?(?:[^\]\\]|\\.)*?)" + re.escape(kind), lambda found: found[1] + ranges, plain)
        plain = plain.replace(kind, f"[{ranges}]")
    plain = plain.replace(r"\S", f"[^{_ranges(chr(92) + 's')}]")
    newer = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in NEWER.split())
    return re.compile(plain), regex.compile(pattern), re.compile(f"[{newer}]")


def pieces(text: str, pattern: str = PATTERN) -> list[str]:
    """The matches of the split pattern, in order."""
    plain, full, newer = splitter(pattern)
    if text.isascii() or not BEYOND.search(text):
        return plain.findall(text)
    return [text[slice(*match.span())] for match in full.finditer(newer.sub(UNASSIGNED, text))]


class Memo(dict):
    """Remembers what a function gave for its keys.

    When it holds ``most`` of them it starts anew, but keys asked again soon come back from the last filling, so
    common ones are never lost.
    """

    def __init__(self, function: Callable, most: int = 1 << 17) -> None:
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if not isinstance(key, str) or len(key) <= SHORT:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Encodes and decodes by one vocabulary; tokens are given in the order of their ranks."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens) if token}
        self.size = [len(token) for token in tokens]
        # the longest token that a token starts with, or -1
        self.shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1) for t in tokens]
        self.merged: dict[tuple[int, int], int] = {}
        self.halves = [(i, i) for i in range(len(tokens))]
        for i, token in enumerate(tokens):
            left = self.shorter[i]
            while left >= 0:
                right = self.ids.get(token[self.size[left]:], i)
                if left < i and right < i and self._fit(left, right):
                    self.merged[left, right], self.halves[i] = i, (left, right)
                    break
                left = self.shorter[left]
        self.most = max(self.size)
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matches.add_word(token.decode("latin-1"), i)
        self.matches.make_automaton()
        self.beside = Memo(lambda pair: self._beside(*pair))
        self.known = Memo(lambda piece: array("i", self.encode_piece(piece)).tobytes())

    def _fit(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two tokens alone.

        Takes the merges inside both tokens back, latest first.  At each stage, the parts beside the border must not
        have a merge of their own that would have come earlier.
        """
        limit = len(self.tokens)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            # equal ranks are merged from the left, so a merge on the right is the later one
            if left > right:
                limit, left = left, self.halves[left][1]
                if left == limit:
                    limit, right = right + 1, self.halves[right][0]
                    if right + 1 == limit:
                        return True
            else:
                limit, right = right + 1, self.halves[right][0]
                if right + 1 == limit:
                    limit, left = left, self.halves[left][1]
                    if left == limit:
                        return True

    def _beside(self, left: int, token: int) -> int:
        """The longest start of ``token`` that is a token and may follow ``left``, or -1."""
        while token >= 0 and not self._fit(left, token):
            token = self.shorter[token]
        return token

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        greedy = list(self.matches.iter_long(data))
        size, beside, end = self.size, self.beside, len(data)
        left = -1
        for _, token in greedy:  # mostly, the longest tokens may all stand side by side; a single one always may
            if left >= 0 and beside[left, token] != token:
                break
            left = token
        else:
            return tuple([token for _, token in greedy])
        longest = {upto + 1 - size[token]: token for upto, token in greedy}
        found = [greedy[0][1]]
        at, closed = size[found[0]], set()
        while at < end:
            token = longest.get(at, -1)
            if token < 0:
                token = longest[at] = next(self.matches.iter_long(data[at:at + self.most]))[1]
            token = beside[found[-1], token] if found else token
            while token >= 0 and at + size[token] in closed:
                token = self.shorter[token]
                token = beside[found[-1], token] if found and token >= 0 else token
            if token >= 0:
                found.append(token)
                at += size[token]
            else:
                closed.add(at)
                at -= size[found.pop()]
        return tuple(found)

    def packed(self, text: str, pattern: str = PATTERN) -> np.ndarray:
        """Token ids of a text as 32-bit integers."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces(text, pattern))), np.int32)

    def encode(self, text: str, pattern: str = PATTERN) -> list[int]:
        """Token ids of a text."""
        return self.packed(text, pattern).tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=4)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def shared_tokens(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary of a rank file, sent to every executor once; it has some ten thousand short tokens."""
    return spark.sparkContext.broadcast(tuple(read_ranks(path)))


def encode(text: Column, tokens: Broadcast, pattern: str = PATTERN) -> Column:
    """Token ids of a text column as array<int>; a NULL text counts as empty."""
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokens.value)
        for batch in batches:
            yield pd.Series([encoder.packed(t or "", pattern) for t in batch], dtype=object)

    return F.pandas_udf(encoded, "array<int>")(text)


def decode(ids: Column, tokens: Broadcast) -> Column:
    """The bytes behind a column of token ids; NULL counts as no ids."""
    def decoded(ids: pd.Series) -> pd.Series:
        token = tokens.value.__getitem__  # needs no encoder, which would take far more memory
        return pd.Series([b"" if i is None else b"".join(map(token, i.tolist())) for i in ids], dtype=object)

    return F.pandas_udf(decoded, "binary")(ids)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text that they decode to.

    ``vocabulary`` is a rank file, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.  A NULL
    text counts as empty, repeated rows stay.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")  # a batch holds its texts and all their ids
    tokens = shared_tokens(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, root, "documents").select("doc_id", encode(F.col("text"), tokens).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )
