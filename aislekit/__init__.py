"""aislekit: retail analytics on Apache Spark.

Composable DataFrame and Structured Streaming jobs for grocery data: sales
and pricing metrics, rolling windows and row patterns, nearest-neighbour,
spatial and fuzzy joins, mergeable sketches, data-quality audits, change
capture with type 2 and bitemporal history, forecasting, anomaly detection
and bounded graph queries.

Layout:
  sources/    readers and writers for the tables and file exports
  functions/  column expressions shared by many jobs
  operators/  reusable DataFrame -> DataFrame operators
  plans/      named jobs over the chain's tables, each ``fn(spark, root)``
  streaming/  Structured Streaming versions of incremental jobs
"""

__version__ = "0.1.0"
