"""Sanitising personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A term of the same text can be as telling
as the number itself: how telling is estimated from the corpus, as the pointwise mutual information of the term and
the value in relation to the information that the value carries.  At 1, the term is only ever seen with that value.
Terms over one threshold are generalised, terms over a higher one removed, wherever they stand in a text with that value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.llm.texts import sized
from aislekit.session import storage_root
from aislekit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term", "removed")
BASE = KINDS[:4]
TERMS_TO_BROADCAST = 500_000
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# a match can only start at the first digit of a run, so later digits need not be tried
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
TERM = r"\p{L}+"
_TERM = regex.compile(TERM)
SPANS = "array<struct<start:int,kind:int,end:int>>"
FOUND = f"spans {SPANS}, held array<bigint>"


def text_key() -> Column:
    """Stands for a text, so that copies count once."""
    return F.xxhash64("text", F.length("text"))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every personal value, in order; kinds count through BASE, ends are exclusive."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def term_spans(text: str, personal: list[tuple[int, int, int]], kinds: dict[str, int]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every place of the terms in ``kinds``, except inside personal values."""
    mails = [(a, b) for a, kind, b in personal if BASE[kind] == "email"]  # the only values with letters
    found, at = [], 0
    for m in _TERM.finditer(text) if kinds else ():
        while at < len(mails) and mails[at][1] <= m.start():
            at += 1
        kind = kinds.get(m[0].lower())
        if kind is not None and (at == len(mails) or m.end() <= mails[at][0]):
            found.append((m.start(), kind, m.end()))
    return found


def find_personal(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``found``: the personal spans of a text and a hash of each different value in them."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [personal_spans(t or "") for t in batch]
            yield pd.DataFrame({
                "spans": [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans],
                "held": [sorted({xxhash.xxh64_intdigest(t[a:b].lower()) >> 1 for a, _, b in s}) for t, s in zip(batch, spans)],
            })

    return docs.withColumn("found", F.pandas_udf(search, FOUND)(F.col(text)))


def terms_of(text: str) -> Column:
    """The different terms of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def telling_terms(held: DataFrame, docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, texts: int = 3) -> DataFrame:
    """(id, term, kind) for terms that disclose a value of a text; kind is the place of ``term`` or ``removed`` in KINDS.

    ``held`` has (id, value), ``docs`` has (id, text); an id stands for a text, so copies count once.  Probabilities
    are shares of all different texts.  A pair must occur in at least ``texts`` different texts, since a word
    seen once with a number says nothing of the corpus.
    """
    total = docs.select("id").distinct().count()

    def share(with_term: Column) -> Column:
        """Mutual information of term and value in relation to the information of the value."""
        information = -F.log(F.col("with_value") / total)
        mutual = F.log(F.col("both") * total / (F.col("with_value") * F.greatest(with_term, "both")))
        return F.when(information > 0, mutual / information).otherwise(0.0)

    # values of the same texts have the same terms, so a list of values that is repeated counts as one value
    pairs = held.distinct()
    values = pairs.groupBy("value").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("id")).alias("texts")).where(F.col("with_value") >= texts)
    groups = sized(pairs.join(values, "value").select("id", "with_value", "texts").distinct())
    together = docs.join(groups, "id").select("id", "with_value", "texts", F.explode(terms_of("text")).alias("term"))
    both = sized(together.groupBy("with_value", "texts", "term").agg(F.countDistinct("id").alias("both")).where(F.col("both") >= texts))
    # a term is in at least as many texts as a part of them holds: that alone rules out common words before all are counted
    part = docs.where(F.pmod("id", F.lit(32)) == 0).select("id", F.explode(terms_of("text")).alias("term"))
    least = part.join(sized(both.select("term").distinct()), "term").groupBy("term").agg(F.countDistinct("id").alias("least"))
    open_pairs = sized(both.join(least, "term", "left").where(share(F.coalesce("least", F.lit(0))) >= generalise))
    everywhere = docs.select("id", F.explode(terms_of("text")).alias("term")).join(sized(open_pairs.select("term").distinct()), "term")
    terms = everywhere.groupBy("term").agg(F.countDistinct("id").alias("with_term"))
    rated = terms.join(open_pairs, "term").withColumn("share", share(F.col("with_term"))).where(F.col("share") >= generalise)
    kinds = rated.select("with_value", "texts", "term", F.when(F.col("share") >= remove, 5).otherwise(4).alias("kind"))
    return groups.join(kinds, ["with_value", "texts"]).groupBy("id", "term").agg(F.max("kind").alias("kind"))


def disclosing_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key, spans) for every document, and (key, terms) for texts with telling terms.

    ``key`` stands for the text itself, so copies share their terms and rows need no unique id.
    """
    storage_root(docs.sparkSession)
    keyed = docs.select("doc_id", "text", text_key().alias("key"))
    found = find_personal(keyed).select("doc_id", "key", "found.spans", "found.held").checkpoint()
    telling = telling_terms(found.select(F.col("key").alias("id"), F.explode("held").alias("value")), keyed.select(F.col("key").alias("id"), "text")).checkpoint()
    terms = telling.groupBy(F.col("id").alias("key")).agg(F.collect_list(F.struct("term", "kind")).alias("terms"))
    return found.drop("held"), F.broadcast(terms) if telling.count() <= TERMS_TO_BROADCAST else terms


def _kinds(terms: Iterable[dict] | None) -> dict[str, int]:
    return {} if terms is None else {t["term"]: t["kind"] for t in terms}


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind in brackets; removed terms leave nothing, overlaps go as one."""
    if text is None or not spans:
        return text
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], "" if KINDS[kind] == "removed" else f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal values and the terms that disclose them taken out of ``text``."""
    _, terms = disclosing_terms(docs)

    def clean(texts: pd.Series, terms: pd.Series) -> pd.Series:
        spans = (personal_spans(t or "") for t in texts)
        return pd.Series([redact(t, s + term_spans(t or "", s, _kinds(k))) for t, s, k in zip(texts, spans, terms)], dtype=object)

    joined = docs.select(F.struct("*").alias("row"), text_key().alias("key")).join(terms, "key", "left")
    text = F.pandas_udf(clean, "string")(F.col("row.text"), F.col("terms"))
    return joined.withColumn("clean", text).select(*(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms of every document, as counts, positions and a digest of the base spans."""
    docs = read_table(spark, root, "documents")
    found, terms = disclosing_terms(docs)

    def places(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in term_spans(t, personal_spans(t), _kinds(of))] for t, of in zip(texts, terms)], dtype=object)

    # only texts with telling terms are searched for them, and copies have them in the same places
    extra = docs.select("text", text_key().alias("key")).join(terms, "key").select("key", F.pandas_udf(places, SPANS)("text", "terms").alias("extra")).dropDuplicates(["key"])
    names = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{BASE[kind]}")
    return found.join(extra, "key", "left").select(
        "doc_id", *(count(k) for k in range(4)), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", F.coalesce("extra", F.array().cast(SPANS)))).alias("spans"),
    )
