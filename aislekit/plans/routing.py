"""Routing shopper comments to the team that can act on them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.text import words
from aislekit.operators.metrics import label_metrics
from aislekit.session import job_dir
from aislekit.sources.tables import read_table

HOLDOUT_FROM = dt.datetime(2026, 7, 1)
LEAD_WORDS = 12


def comment_terms(text: str) -> Column:
    """Words and word pairs of a comment; those of its opening count a second time as terms of their own.

    Shoppers tend to open with what matters most to them, whatever else they mention.
    """
    held = words(F.coalesce(F.col(text), F.lit("")), r"[\p{L}0-9']+")
    pairs = F.zip_with(F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(0))), F.slice(held, 2, F.greatest(F.size(held), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    opening = F.transform(F.slice(held, 1, LEAD_WORDS), lambda w: F.concat(F.lit("first: "), w))
    return F.concat(held, pairs, opening)


def train_router(examples: DataFrame, text: str, label: str, features: int = 1 << 14) -> PipelineModel:
    """A multinomial logistic regression from the terms of a comment to its label."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="alphabetAsc", handleInvalid="keep"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(labelCol="label_index", regParam=0.01, maxIter=60),
    ]).fit(examples.withColumn("terms", comment_terms(text)))


def route(comments: DataFrame, model: PipelineModel, text: str) -> DataFrame:
    """Adds ``routed_to``, the predicted label of each comment; only its text is looked at."""
    indexer, hashing, regression = model.stages
    scored = regression.transform(hashing.transform(comments.withColumn("terms", comment_terms(text))))
    named = IndexToString(inputCol="prediction", outputCol="routed_to", labels=[*indexer.labels, indexer.labels[0]])
    return named.transform(scored).drop("terms", "features", *(regression.getOrDefault(c) for c in ("rawPredictionCol", "probabilityCol", "predictionCol")))


def issue_router(spark: SparkSession, root: str) -> DataFrame:
    """How well a router trained on the earlier comments sends the later ones to their issue, per issue and overall."""
    path = job_dir(spark, "labelled_comments")
    read_table(spark, root, "feedback").where("issue is not null").select("text", "issue", "posted_at").write.parquet(path)
    comments = spark.read.parquet(path)
    later = F.col("posted_at") >= F.lit(HOLDOUT_FROM).cast("timestamp_ntz")
    earlier, holdout = comments.where(~later), comments.where(later)
    if earlier.isEmpty():  # nothing to learn from: every comment stays with the first issue that came in
        routed = holdout.withColumn("routed_to", F.lit(holdout.agg(F.min("issue")).first()[0]))
    else:
        routed = route(holdout.select("text", "issue"), train_router(earlier, "text", "issue"), "text")
    return label_metrics(routed.select("issue", "routed_to"), "routed_to", "issue", comments.select("issue").distinct())
