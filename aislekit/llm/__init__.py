"""Operators that prepare a text corpus for training language models.

Each module holds one operator (a DataFrame in, a DataFrame out) and the job that applies it to the corpus
tables, ``fn(spark, root) -> DataFrame``.  Nothing outside this package imports it.
"""
