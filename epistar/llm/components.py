"""Connected components of links kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed


def connected(links: DataFrame, parts: int | None = None) -> DataFrame:
    """The smallest identifier that each linked one can reach: ``id``, ``component``.

    ``links`` has columns ``a`` and ``b``.  Each round points every node's larger, then its
    smaller neighbours at the smallest one it knows, which halves the depth of long
    chains (Kiveris et al. 2014).  Only sums over neighbours are grouped, so a node with very many is no problem.
    Few links can be held in few ``parts``, which saves many small files.
    """
    def held(df: DataFrame) -> DataFrame:
        return df.coalesce(parts) if parts else df

    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours of each node that are larger (or not) than it to the smallest of them all."""
        if larger:
            sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            sides = edges
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = held(sides.join(least, "a"))
        moved = joined.where("b > a") if larger else joined
        moved = moved.select(F.col("b").alias("x"), "least")
        if not larger:
            moved = moved.unionByName(least.select(F.col("a").alias("x"), "least"))
        return held(moved.where("x != least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct())

    # Edges run from the larger to the smaller identifier.
    edges = checkpointed(held(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()))
    before = None
    while True:
        edges = checkpointed(stars(stars(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
