"""Classification and regression quality metrics as single-pass aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _div(a, b):
    return F.when(b != 0, a / b)


def binary_metrics(df: DataFrame, pred: str, actual: str, group: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, precision, recall, accuracy and F1 of the positive class, per group and overall.

    Groups come from one ROLLUP; the overall row has NULL group columns.
    """
    p, a = F.col(pred), F.col(actual)
    cols = list(group)
    agg = (df.rollup(*cols) if cols else df.groupBy()).agg(
        *([F.grouping_id(*cols).alias("_g")] if cols else []),
        F.count(F.lit(1)).alias("n"), F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"), F.count_if(~p & ~a).alias("tn"))
    if cols:
        agg = agg.where((F.col("_g") == 0) | (F.col("_g") == (1 << len(cols)) - 1)).drop("_g")
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    out = agg.withColumns({"precision": precision, "recall": recall, "accuracy": _div(tp + tn, n)})
    out = out.withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.select(*cols, "n", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy", "f1")


def regression_metrics(df: DataFrame, pred: str, actual: str, group: Sequence[str] = ()) -> DataFrame:
    """MAE, MSE, mean squared log error, median absolute error, R squared and explained variance per group.

    ``msle`` is NULL when any value is negative; R squared and explained
    variance are NULL when their divisor is 0.  The mean of ``actual`` for the
    R squared divisor comes from ``var_pop`` (``SS_tot = n * var_pop``).
    """
    a, f = F.col(actual).cast("double"), F.col(pred).cast("double")
    e = a - f
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.min(F.least(a, f)).alias("_min"), F.avg((F.log1p(a) - F.log1p(f)) ** 2).alias("_msle"),
        F.median(F.abs(e)).alias("median_ae"), F.sum(e * e).alias("_ssr"), F.var_pop(a).alias("_va"),
        F.var_pop(e).alias("_ve"))
    sst = F.col("_va") * F.col("pairs")
    return agg.select(*group, "pairs", "mae", "mse", F.when(F.col("_min") >= 0, F.col("_msle")).alias("msle"),
                      "median_ae", F.when(sst != 0, 1 - F.col("_ssr") / sst).alias("r2"),
                      F.when(F.col("_va") != 0, 1 - F.col("_ve") / F.col("_va")).alias("explained_variance"))


def multilabel_metrics(df: DataFrame, pred: str, actual: str) -> DataFrame:
    """Micro precision, recall and F1 of label sets, exact matches, missed (fn) and extra (fp) labels.

    A NULL prediction counts as the empty set; sets are distinct labels.
    """
    p = F.array_distinct(F.coalesce(F.col(pred), F.array().cast("array<string>")))
    a = F.array_distinct(F.coalesce(F.col(actual), F.array().cast("array<string>")))
    per = df.select(F.size(F.array_intersect(p, a)).alias("tp"), F.size(F.array_except(p, a)).alias("fp"),
                    F.size(F.array_except(a, p)).alias("fn"), (F.array_sort(p) == F.array_sort(a)).alias("exact"))
    agg = per.agg(F.count(F.lit(1)).alias("items"), F.sum("tp").cast("bigint").alias("tp"),
                  F.sum("fp").cast("bigint").alias("fp"), F.sum("fn").cast("bigint").alias("fn"),
                  F.count_if("exact").alias("exact_matches"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    out = agg.withColumn("precision", _div(tp, tp + fp)).withColumn("recall", _div(tp, tp + fn))
    out = out.withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.select("items", "tp", "fp", "fn", "precision", "recall", "f1", "exact_matches")


def label_metrics(df: DataFrame, pred: str, actual: str, labels: DataFrame) -> DataFrame:
    """One-vs-rest metrics of many labels, and one row with a NULL label for all of them.

    ``labels`` holds the labels to report in its only column.  Precision, recall and F1 are 0 where their divisor is 0.
    In the last row, counts are sums and metrics are unweighted means over the labels that occur in ``df``, as
    prediction or as truth.
    """
    name = labels.columns[0]
    votes = df.select(F.inline(F.array(
        F.struct(F.col(actual).alias(name), F.lit(1).alias("a"), F.lit(0).alias("p"), F.lit(0).alias("c")),
        F.struct(F.col(pred).alias(name), F.lit(0).alias("a"), F.lit(1).alias("p"), (F.col(pred) == F.col(actual)).cast("int").alias("c")))))
    counted = votes.groupBy(name).agg(*(F.sum(short).alias(long) for short, long in (("a", "actual"), ("p", "predicted"), ("c", "correct"))))
    counts = ["actual", "predicted", "correct"]
    each = labels.join(counted, name, "left").fillna(0, counts)
    n = df.count()

    def share(a, b):
        return F.coalesce(_div(a.cast("double"), b), F.lit(0.0))

    a, p, c = (F.col(x) for x in counts)
    each = each.withColumns({"precision": share(c, p), "recall": share(c, a), "accuracy": share(n - a - p + 2 * c, F.lit(n))})
    each = each.withColumn("f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    metrics = ["precision", "recall", "accuracy", "f1"]
    seen = F.col("actual") + F.col("predicted") > 0
    overall = each.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in counts),
                       *(F.coalesce(F.avg(F.when(seen, F.col(x))), F.lit(0.0)).alias(x) for x in metrics))
    return each.select(name, *counts, *metrics).unionByName(overall.withColumn(name, F.lit(None).cast("string")))
