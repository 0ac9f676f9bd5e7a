"""Mergeable sketches for approximate distinct counts.

Distinct counting uses the DataSketches HyperLogLog aggregate built into
Spark.  Its sketches merge map-side, so a hot key costs one small sketch per
map task; below a few thousand values the sketch keeps exact coupons, so
small counts come out exact.  Values are fed as 64-bit hashes: the sketch
skips empty strings, and hashing makes every non-NULL value of any type
count (collisions among 64-bit hashes are negligible at any realistic size).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Approximate number of distinct non-NULL values of a column (an aggregate)."""
    value = F.col(c) if isinstance(c, str) else c
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k))
