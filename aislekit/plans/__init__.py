"""Named jobs over the chain's tables.

Each job is ``fn(spark, root) -> DataFrame`` where ``root`` is the folder
holding one Parquet file per table.  Jobs whose result can be stated in SQL
carry that SQL as a module constant beside the code, used by the tests as an
independent DuckDB check.
"""
