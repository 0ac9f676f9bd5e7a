"""Access to the four raw feeds stored as Parquet under one root folder.

Each feed lives at ``<root>/<name>.parquet``.  Reads are lazy: Catalyst prunes
the columns a query does not use and pushes its filters into the scan, so
there is no benefit in selecting columns here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("boletim", "caso", "caso_full", "obito_cartorio")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw feed, read whole (lazily) from ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table, ``[db.]table``."""
    return spark.table(name)


class RawTables:
    """The raw feeds under ``root``; each attribute is a lazily read DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, name)

    @cached_property
    def boletim(self) -> DataFrame:
        return self["boletim"]

    @cached_property
    def caso(self) -> DataFrame:
        return self["caso"]

    @cached_property
    def caso_full(self) -> DataFrame:
        return self["caso_full"]

    @cached_property
    def obito_cartorio(self) -> DataFrame:
        return self["obito_cartorio"]


def register_views(spark: SparkSession, root: str, include_star: bool = True) -> list[str]:
    """Expose the raw feeds (and the star-schema models) as temporary views for SQL.

    After ``register_views(spark, root)`` an analyst can write, for example,
    ``spark.sql("SELECT state, sum(total_confirmed) FROM fact_covid_cases GROUP BY state")``.
    The views are lazy plans over the Parquet files; nothing is materialised.
    Returns the view names.
    """
    raw = RawTables(spark, root)
    views = {name: raw[name] for name in RAW_TABLES}
    if include_star:
        from epistar.plans.star import clean_bulletins, star_models

        views["clean_bulletins"] = clean_bulletins(views["boletim"])
        views.update(star_models(views["boletim"], views["caso"], views["obito_cartorio"]))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
