"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X, spread over the cluster.  Each step multiplies it by a short
vector v and its transpose by the long result u, which yields one more column of a small bidiagonal matrix.  The
singular values of that matrix are those of X, and its singular vectors give the components.  New vectors are made
orthogonal to all earlier ones.

The long vectors are never stored: each is X times some short vector, so every task finds its own part of them anew.
One step is one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aislekit.session import storage_root
from aislekit.sources.tables import read_table

SCALE, SHIFT, LARGEST = 1024, 100_000, 1 << 40
RESULT = "deviation bigint, whitened array<double>"


@dataclass
class Whitening:
    """A fitted transformation of ``n`` vectors.

    ``components`` holds one unit vector a row, ``variances`` the variance along each, ``total`` that of all
    directions.  ``error`` is how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float = 0.0
    error: float = 0.0

    def away(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distance from the mean in whole steps, and the fraction of a step, in parts of n, to take off that."""
        return steps - self.sums // max(1, self.n), self.sums % max(1, self.n)

    def centred(self, steps: np.ndarray) -> np.ndarray:
        whole, part = self.away(steps)
        return whole - part / max(1, self.n)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components.T / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(False))


def comparable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with a usable vector of the commonest length, or of the longest among equally common ones."""
    usable_rows = rows.where(usable(vector) & (F.size(vector) > 0))
    top = usable_rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable_rows.where(F.size(vector) == (top["size"] if top else 0))


def to_steps(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole steps of 1/1024, shifted; entries beyond 2**40 steps count as that."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return steps.reshape(len(vectors), -1)


def summed(rows: DataFrame, value: str, add) -> np.ndarray:
    """The sum over all rows' batches of the arrays that ``add`` makes of each; added up in the cluster."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + add(batch.column(value))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    kind = "bigint" if value != "block" else "double"
    sums = rows.select(value).mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def bidiagonalise(product, size: int, wanted: int, exact: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a matrix with ``size`` columns, and their right singular vectors as rows.

    ``product(known, v)`` gives three things for u = X v: its products with the columns of X ``known``, its own square,
    and Xᵀu.  Stops when the ``wanted`` largest values are exact, or at the full size.
    """
    rng = np.random.default_rng(1)
    right = np.zeros((0, size))  # orthonormal short vectors
    left = np.zeros((size, 0))  # the short vectors behind the orthonormal long ones
    back = np.zeros((size, 0))  # Xᵀ times the long ones
    upper = np.zeros((0, 0))  # the bidiagonal matrix

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    following, beta, largest = rng.standard_normal(size), 0.0, 0.0
    while len(right) < size:
        v = orthogonal(following)
        if beta <= exact * largest or np.linalg.norm(v) <= exact * max(1.0, np.linalg.norm(following)):
            v, beta = orthogonal(rng.standard_normal(size)), 0.0  # all that this start can reach is known
        v = orthogonal(v / np.linalg.norm(v))
        v /= np.linalg.norm(v)
        along, square, transposed = product(left, v)
        right = np.vstack([right, v])
        alpha = np.sqrt(max(0.0, square - along @ along))
        largest = max(largest, alpha, np.sqrt(square))
        column = along[:, None]
        if alpha > exact * largest:
            u = (v - left @ along) / alpha
            pulled = (transposed - back @ along) / alpha
            left, back = np.column_stack([left, u]), np.column_stack([back, pulled])
            upper = np.block([[upper, column], [np.zeros((1, upper.shape[1])), np.array([[alpha]])]])
            following = orthogonal(pulled)
            beta = np.linalg.norm(following)
        else:
            upper = np.hstack([upper, column])
            beta = 0.0
        if upper.shape[0] >= wanted and upper.shape[1] < size:
            rest = beta * np.abs(np.linalg.svd(upper)[0][-1, :wanted])
            if beta > exact * largest and rest.max() <= exact * largest:
                break
    if not len(upper):
        return np.zeros(0), np.zeros((0, size))
    _, values, turned = np.linalg.svd(upper)
    return values ** 2, turned[:len(values)] @ right


def fit(rows: DataFrame, vector: str = "embedding", wanted: int = 8) -> Whitening:
    """The ``wanted`` strongest components of the usable vectors of ``rows``, which all have one length.

    There are fewer where the vectors vary in fewer directions, and none for equal vectors or an empty table.
    """
    storage_root(rows.sparkSession)
    totals = summed(rows, vector, lambda column: (lambda steps: np.append(steps.sum(axis=0), len(steps)))(to_steps(column)))
    size = max(0, len(totals) - 1)
    model = Whitening(int(totals[-1]) if size else 0, totals[:-1].astype(np.int64), np.zeros((0, size)), np.zeros(0))
    if not size:
        return model

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([model.centred(to_steps(batch.column(vector))).tobytes()], pa.binary())], names=["block"])

    blocks = rows.select(vector).mapInArrow(stored, "block binary").checkpoint()

    def matrices(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(block.as_buffer(), np.float64).reshape(-1, size) for block in column)

    def product(known: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        def add(column: pa.Array) -> np.ndarray:
            total = np.zeros(known.shape[1] + 1 + size)
            for x in matrices(column):
                u = x @ v
                total += np.concatenate([(x @ known).T @ u, [u @ u], x.T @ u])
            return total

        found = summed(blocks, "block", add)
        return found[:known.shape[1]], found[known.shape[1]], found[known.shape[1] + 1:]

    total = float(summed(blocks, "block", lambda column: np.array([sum(float((x * x).sum()) for x in matrices(column))]))[0])
    squares, components = bidiagonalise(product, size, wanted)
    strong = squares[:wanted] > 1e-20 * total
    model.components, model.variances, model.total = components[:wanted][strong], squares[:wanted][strong] / model.n, total / model.n
    if strong.any():
        def moments(column: pa.Array) -> np.ndarray:
            white = [model.whiten(x) for x in matrices(column)]
            return np.concatenate([sum(w.T @ w for w in white).ravel(), sum(w.sum(axis=0) for w in white)])

        found = summed(blocks, "block", moments) / model.n
        k = len(model.variances)
        covariance = found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:])
        model.error = float(np.abs(covariance - np.eye(k)).max())
    return model


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Adds ``whitening`` to every row: the squared deviation from the mean times n, exact, and the whitened vector.

    A deviation that no bigint can hold is NULL.
    """
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        steps = to_steps(pa.array(vectors)) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        whole, part = model.away(steps)
        fits = ((whole.astype(float) * model.n - part) ** 2).sum(axis=1) < 2.0 ** 63 - 2.0 ** 20
        deviation = pd.Series(((whole * model.n - part) ** 2).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list(model.whiten(model.centred(steps)))})

    return rows.withColumn("whitening", F.pandas_udf(whitened, RESULT)(F.col(vector)))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the eight strongest components of all of them, one row each."""
    rows = comparable(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    model = fit(rows)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    return whiten(rows, model).select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error"))
