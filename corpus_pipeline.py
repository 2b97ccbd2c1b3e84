"""From raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is written as Parquet and read again as the
documents of the next.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from aislekit.llm import contamination, disclosure, simhash_groups, source_mix, toxicity
from aislekit.session import storage_root
from aislekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that a model of the labelled ones finds toxic."""
    return toxicity.without_toxic(docs, toxicity.train(toxicity.labelled_documents(spark, root, docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash_groups.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return contamination.without_items(docs, read_table(spark, root, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes personal data and what discloses it out of the texts."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Interleaves the sources by their target weights."""
    return source_mix.mix_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", sanitise),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents; each writes below the shared folder."""
    docs, folder = read_table(spark, root, "documents"), f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
