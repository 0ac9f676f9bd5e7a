"""Finding the rows in which a replica differs from its source table.

Both tables are summarised by a hash tree: rows fall into ranges by their key,
and each range into parts by their content.  Only where the digests of a range differ are
its parts compared, and only the rows of differing parts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistar.session import cut_lineage

RANGES, PARTS = 1024, 64  # ranges of the key, and parts of each range; their digests always fit in a broadcast
LOW_BITS = 0xFFFFFFFF


def _placed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each row's range, its part and its hash, in which NULL differs from every value."""
    hashed = lambda columns: F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return df.select("*", F.pmod(hashed(key), F.lit(RANGES)).alias("_range"), hashed(df.columns).alias("_hash")).withColumn(
        "_part", F.pmod(F.col("_hash"), F.lit(PARTS)))


def table_digests(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The leaves of a table's hash tree: number of rows and sums of their hashes for each part of each range."""
    return _placed(df, key).groupBy("_range", "_part").agg(
        F.count("*").alias("rows"), F.sum(F.col("_hash").bitwiseAND(F.lit(LOW_BITS))).alias("low"),
        F.sum(F.shiftrightunsigned("_hash", 32)).alias("high"))


def _unequal(left: DataFrame, right: DataFrame, node: Sequence[str]) -> DataFrame:
    """The nodes whose digests differ or that only one tree has."""
    digest = F.struct(*[c for c in left.columns if c not in node])
    left, right = (df.select(*node, digest.alias(name)) for df, name in ((left, "left"), (right, "right")))
    return left.join(right, list(node), "full").where(~F.col("left").eqNullSafe(F.col("right"))).select(*node)


def differing_parts(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Go down two hash trees from their ranges, only where these differ; return the differing parts."""
    ranges = lambda leaves: leaves.groupBy("_range").agg(F.bit_xor(F.xxhash64("_part", "rows", "low", "high")).alias("digest"))
    open_ranges = _unequal(ranges(source), ranges(replica), ["_range"])
    return _unequal(*(leaves.join(F.broadcast(open_ranges), "_range", "left_semi") for leaves in (source, replica)), ["_range", "_part"])


def rows_to_compare(df: DataFrame, key: Sequence[str], parts: DataFrame) -> DataFrame:
    """The rows of ``df`` that lie in the given parts; at most ``RANGES * PARTS`` parts are broadcast, so the table stays where it is."""
    return _placed(df, key).join(F.broadcast(parts), ["_range", "_part"], "left_semi").select(*df.columns)


def replica_differences(source: DataFrame, replica: DataFrame, key: Sequence[str], output: str) -> DataFrame:
    """Store every row that ``source`` and ``replica`` do not hold equally often; return the stored rows.

    All columns of ``source`` count; NULLs are equal, text is compared exactly and the order of rows does not matter.  A row found
    more often in the source is ``missing`` so many times, one found more often in the replica is ``surplus``; a changed row is
    thus there twice.  ``key`` says which rows lie together: differences that share few key values cost little.  ``output`` is a new
    Parquet folder with the columns of ``source``, ``missing`` and ``surplus``.
    """
    replica = replica.select(*source.columns)
    parts = cut_lineage(differing_parts(*(cut_lineage(table_digests(df, key)) for df in (source, replica))))
    sides = [rows_to_compare(df, key, parts).withColumn("_more", F.lit(sign)) for df, sign in ((source, 1), (replica, -1))]
    more = F.sum("_more")
    counted = reduce(DataFrame.unionByName, sides).groupBy(*source.columns).agg(
        F.greatest(more, F.lit(0)).alias("missing"), F.greatest(-more, F.lit(0)).alias("surplus"))
    counted.where("missing + surplus > 0").write.parquet(output)
    return source.sparkSession.read.parquet(output)


def differences_by_day(differences: DataFrame, table: str, day: Column) -> DataFrame:
    """How many rows are missing and surplus for each text of ``day``."""
    return differences.groupBy(F.lit(table).alias("table_name"), day.cast("string").alias("date")).agg(
        F.sum("missing").alias("missing"), F.sum("surplus").alias("surplus"))
