"""Text normalisation expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigram_text(c: Column) -> Column:
    """Lower-case, collapse every run of characters other than a-z and 0-9 to one space, trim, pad with a space."""
    core = F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))
    return F.concat(F.lit(" "), core, F.lit(" "))


def trigrams(c: Column) -> Column:
    """All 3-character substrings of ``trigram_text(c)`` (with repeats), as an array."""
    def cut(t: Column) -> Column:
        return F.when(F.length(t) >= 3, F.transform(F.sequence(F.lit(1), F.length(t) - 2), lambda i: t.substr(i, F.lit(3)))).otherwise(
            F.array().cast("array<string>"))

    # as the item of an array, the text is normalised once and not again for each of its trigrams
    return F.flatten(F.transform(F.array(trigram_text(c)), cut))


def words(c: Column, pattern: str) -> Column:
    """Maximal runs matching ``pattern`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(c), F.lit(f"({pattern})"), 1)
