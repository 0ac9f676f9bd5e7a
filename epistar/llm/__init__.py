"""Operators for preparing language-model training data on Spark.

Each module holds one operator: a general function over DataFrames with its
own parameters, and a ``<name>_at(spark, root)`` function that applies it to
the tables stored as Parquet under ``root`` (``documents``, ``embeddings``,
``labels``).
"""
