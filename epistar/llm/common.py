"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.session import checkpoint_dir, shared_work_dir

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE_BYTES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def _require_shared_folder(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only a local session may fall back to its own folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = checkpoint_dir(spark)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="epistar-checkpoint-")
    context.setCheckpointDir(folder)


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where lost executors cannot take it.

    The shuffle files behind it go at once.  They would else fill the disks until the driver next collects its garbage.
    """
    spark = df.sparkSession
    _require_shared_folder(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a frame heeds the setting of the moment when it was made
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared checkpoint folder."""
    _require_shared_folder(spark)
    if checkpoint_dir(spark):
        return shared_work_dir(spark, purpose)
    raise RuntimeError("no shared folder")


def documents_at(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def numbered(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int, int | None]:
    """Every row with a number of its own, how many there are, and the largest identifier if numbers and identifiers differ.

    The rows have ``doc_id`` (the number), ``own_id`` (the identifier) and ``text``.  Where each row has an identifier of its
    own, that is its number.  Otherwise the rows are stored with new numbers, so that these never change, and rows without an
    identifier get an ``own_id`` above all others.
    """
    own = F.col(id_column).cast("long")
    rows = docs.select(own.alias("doc_id"), own.alias("own_id"), F.col(text_column).alias("text"))
    sizes = rows.groupBy("doc_id").agg(F.count("*").alias("size"))
    count, different, top = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("doc_id"), F.max("doc_id")).first()
    if different == count:
        return rows, count, None
    top = -1 if top is None else top
    stored = checkpointed(rows.select(F.monotonically_increasing_id().alias("doc_id"), "own_id", "text"))
    return stored.withColumn("own_id", F.coalesce("own_id", F.col("doc_id") + F.lit(top + 1))), count, top


def without_numbers(result: DataFrame, top: int | None) -> DataFrame:
    """Take back the identifiers that ``numbered`` gave to rows without one."""
    return result if top is None else result.withColumn("doc_id", F.when(F.col("doc_id") <= top, F.col("doc_id")))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the ``n + 1`` offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int):
    """Cut rows into consecutive slices ``(first, end)`` of at most ``limit`` bytes, or of one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end
        first = end


_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.multiply.accumulate(factors))
    return _POWERS[0], _POWERS[1]


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Sums:
    """Running sums over a sequence that give the hash of any stretch of it in one step."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(scrambled(values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=self._sums[1:])

    def grams(self, k: int) -> np.ndarray:
        """The hash of every ``k`` consecutive values."""
        return scrambled((self._sums[k:] - self._sums[:-k]) * self._inverse[:len(self._sums) - k])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_in(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without white space) of many texts laid end to end.

    Returns each word's start, end and hash, and the number of the first word of every text plus the total.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE_BYTES[data]
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = Sums(_LOWER[data] if lower else data).hashes(starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)
