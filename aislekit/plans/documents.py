"""Document jobs: recover (sku, cost) pairs from table rows extracted from supplier price sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKU_RE = r"P[0-9]{11}"
MONEY_RE = r"([0-9]+(?:[.,][0-9]{1,2})?)"


def _money_cents(text):
    """Cents of the first amount such as ``1.25``, ``1,25`` or ``12`` in ``text``; NULL if none."""
    raw = F.regexp_extract(text, MONEY_RE, 1)
    norm = F.regexp_replace(raw, ",", ".")
    return F.when(raw != "", F.round(norm.try_cast("decimal(12,2)") * 100).cast("bigint"))


def document_table_rows(docs: DataFrame, id_col: str = "doc_id", html_col: str = "html") -> DataFrame:
    """One row per table row holding a sku: (doc, row number, sku, cost_cents, source).

    Cells come from ``<td>``/``<th>`` elements with inner tags removed.  The cost
    is the first amount in the cells after the sku cell (``source = 'cell'``);
    when those cells hold none, the first amount in the row's text after the
    sku is used (``source = 'text'``).
    """
    rows = docs.select(id_col, F.posexplode(F.regexp_extract_all(html_col, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1))
                       .alias("pos", "tr"))
    cells = F.transform(F.regexp_extract_all("tr", F.lit(r"(?is)<t[dh][^>]*>(.*?)</t[dh]>"), 1),
                        lambda c: F.trim(F.regexp_replace(c, r"<[^>]+>", "")))
    text = F.trim(F.regexp_replace(F.regexp_replace("tr", r"<[^>]+>", " "), r"\s+", " "))
    r = rows.select(id_col, (F.col("pos") + 1).alias("row_no"), cells.alias("cells"), text.alias("text"))
    sku_at = F.array_position(F.transform("cells", lambda c: c.rlike(f"^{SKU_RE}$")), F.lit(True))
    r = r.withColumn("_at", sku_at).withColumn("sku", F.regexp_extract("text", f"({SKU_RE})", 1))
    r = r.where(F.col("sku") != "")
    after_cells = F.when(F.col("_at") > 0, F.slice("cells", F.col("_at") + 1, F.size("cells")))
    from_cells = F.try_element_at(F.filter(F.transform(after_cells, lambda c: _money_cents(c)), lambda v: v.isNotNull()),
                                  F.lit(1))
    after_sku = F.expr("substring(text, instr(text, sku) + length(sku))")
    from_text = _money_cents(after_sku)
    return r.select(id_col, "row_no", "sku", F.coalesce(from_cells, from_text).alias("cost_cents"),
                    F.when(from_cells.isNotNull(), "cell").when(from_text.isNotNull(), "text").alias("source"))


def document_chunks(pages: DataFrame, keys: list[str], text_col: str = "text", max_words: int = 60,
                    overlap: int = 10) -> DataFrame:
    """Split page text into chunks of at most ``max_words`` words, consecutive chunks sharing ``overlap`` words.

    With the overlap, any phrase of up to ``overlap + 1`` words lies whole in
    at least one chunk of its page.  Returns ``keys``, ``chunk_no``,
    ``first_word`` (0-based), ``words`` and ``chunk``.
    """
    step = max_words - overlap
    ws = F.split(F.trim(F.regexp_replace(text_col, r"\s+", " ")), " ")
    n = F.when(F.col("_w")[0] == "", F.lit(0)).otherwise(F.size("_w"))
    p = pages.select(*keys, ws.alias("_w")).withColumn("_n", n)
    starts = F.sequence(F.lit(0), F.greatest(F.col("_n") - overlap - 1, F.lit(0)), F.lit(step))
    c = p.where(F.col("_n") > 0).select(*keys, "_w", F.posexplode(starts).alias("chunk_no", "first_word"))
    body = F.slice("_w", F.col("first_word") + 1, max_words)
    return c.select(*keys, (F.col("chunk_no") + 1).alias("chunk_no"), "first_word",
                    F.size(body).alias("words"), F.array_join(body, " ").alias("chunk"))


def term_placement(chunks: DataFrame, pages: DataFrame, terms: DataFrame, keys: list[str],
                   text_col: str = "text") -> DataFrame:
    """For each required (page, term): 'whole' when some chunk of the page holds it, 'split' when the page
    holds it but no chunk does, 'missing' when the page does not.  Case and spacing are ignored."""
    def norm(c):
        return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))

    t = terms.select(*keys, "term", norm(F.col("term")).alias("_t"))
    pg = pages.select(*keys, norm(F.col(text_col)).alias("_p"))
    ch = chunks.select(*keys, "chunk_no", norm(F.col("chunk")).alias("_c"))
    on_page = t.join(pg, keys, "left").withColumn("_on", F.coalesce(F.col("_p").contains(F.col("_t")), F.lit(False)))
    hits = t.join(ch, keys).where(F.col("_c").contains(F.col("_t"))).groupBy(*keys, "term").agg(
        F.min("chunk_no").alias("chunk_no"), F.count(F.lit(1)).alias("chunks"))
    j = on_page.join(hits, [*keys, "term"], "left")
    status = F.when(F.col("chunk_no").isNotNull(), "whole").when(F.col("_on"), "split").otherwise("missing")
    return j.select(*keys, "term", status.alias("status"), "chunk_no",
                    F.coalesce("chunks", F.lit(0)).alias("chunks"))
