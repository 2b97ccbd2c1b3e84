"""Planar spatial joins on a metre grid: radius pairs and strict box containment.

Spark has no spatial join, so both are equi-joins on grid cells followed by
an exact filter.  Cell sizes follow the query's own scale (the radius, or a
fixed cell for boxes), so each point meets only the few cells around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def radius_join(points: DataFrame, centres: DataFrame, r: float, px: str, py: str, cx: str, cy: str) -> DataFrame:
    """Pairs of ``points`` and ``centres`` at planar distance <= ``r`` (inclusive), with ``distance``.

    Centres are copied into the 3 x 3 block of cells of side ``r`` around
    their own, so every qualifying pair shares a cell key exactly once.
    """
    cell = float(r)
    p = points.withColumn("_cx", F.floor(F.col(px) / cell)).withColumn("_cy", F.floor(F.col(py) / cell))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    c = (centres.withColumn("_o", F.explode(offsets))
         .withColumn("_cx", F.floor(F.col(cx) / cell) + F.col("_o.dx"))
         .withColumn("_cy", F.floor(F.col(cy) / cell) + F.col("_o.dy")).drop("_o"))
    j = p.join(c, ["_cx", "_cy"]).drop("_cx", "_cy")
    d = F.sqrt((F.col(px) - F.col(cx)) ** 2 + (F.col(py) - F.col(cy)) ** 2)
    return j.withColumn("distance", d).where(F.col("distance") <= r)


def boxes_containing(points: DataFrame, boxes: DataFrame, px: str, py: str, cell: float = 1000.0) -> DataFrame:
    """Pairs (point, box) where the point lies strictly inside the box ``(min_x, min_y, max_x, max_y)``.

    Each box is copied to every grid cell it overlaps (a cost set by box
    sizes, not by the number of points); points look up their one cell.
    Points on an edge are outside, so zero-width or zero-height boxes hold none.
    """
    b = boxes.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))))
    b = b.withColumn("_cy", F.explode(F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell))))
    p = points.withColumn("_cx", F.floor(F.col(px) / cell)).withColumn("_cy", F.floor(F.col(py) / cell))
    j = p.join(b, ["_cx", "_cy"]).drop("_cx", "_cy")
    inside = ((F.col("min_x") < F.col(px)) & (F.col(px) < F.col("max_x"))
              & (F.col("min_y") < F.col(py)) & (F.col(py) < F.col("max_y")))
    return j.where(inside)
