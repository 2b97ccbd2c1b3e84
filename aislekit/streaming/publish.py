"""Publishing micro-batch results as a table whose partitions are replaced one by one.

Each micro-batch writes the new content of the partitions that it touches to a
folder named by its batch id, and only then enters them in a commit log.
Readers take every partition from its latest committed batch, so a half-written
batch is never visible, and replaying a batch after a restart writes the same
folder again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def month_of(day: str) -> Column:
    """The partition of a dated row: its year and month as one number, such as 202701."""
    return F.year(day) * 100 + F.month(day)


class PartitionedTable:
    """A table below ``root``, cut up by ``part``, a whole number that its rows give; NULL is a partition too."""

    def __init__(self, spark: SparkSession, root: str, schema: str, part: Column):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.part = F.coalesce(part.cast("bigint"), F.lit(-1))

    def _log(self) -> DataFrame | None:
        """The commit log, or None before the first commit; any other failure to read it is an error."""
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def next_batch(self) -> int:
        """A batch id above all committed ones, for jobs that don't get one from a stream."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("batch_id")).first()[0] + 1

    def _folders(self, before: int | None, parts: Sequence[int] | None) -> list[str]:
        """Where the asked partitions stand now, or stood before a batch; one entry for each partition."""
        log = self._log()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        latest = log.groupBy("part").agg(F.max(F.struct("batch_id", "filled")).alias("at")).where("at.filled")
        wanted = None if parts is None else set(parts)
        return [f"{self.root}/v{row.batch_id}/part={row.part}" for row in latest.select("part", "at.batch_id").collect()
                if wanted is None or row.part in wanted]

    def read(self, before: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """All committed rows, or those of some partitions, now or as they were before batch ``before``."""
        folders = self._folders(before, parts)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, batch_id: int, rows: DataFrame, merge: Merge) -> None:
        """Rewrites the partitions that ``rows`` fall in as ``merge(stored rows, rows)``; all others stay untouched."""
        rows = rows.persist()  # read twice: for its partitions and for its content
        try:
            touched = [row.part for row in rows.select(self.part.alias("part")).distinct().collect()]
            if not touched:
                return
            merged = merge(self.read(batch_id, touched), rows).withColumn("part", self.part)
            folder = f"{self.root}/v{batch_id}"
            merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
            filled = self.spark.read.schema(f"{self.schema}, part bigint").parquet(folder).select("part").distinct()
            present = {row.part for row in filled.collect()}
            entries = [(batch_id, part, part in present) for part in touched]
            self.spark.createDataFrame(entries, "batch_id bigint, part bigint, filled boolean").coalesce(1).write.mode(
                "append").parquet(f"{self.root}/_commits")
        finally:
            rows.unpersist()

    def publisher(self, merge: Merge) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that folds each micro-batch into the table."""
        return lambda batch, batch_id: self.replace(batch_id, batch, merge)
