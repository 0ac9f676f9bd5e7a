"""Exact top-k search over vectors by the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE_VECTORS, TILE_QUERIES = 8192, 1024


def _highest(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query among ``(query, id, score)``; the smaller identifier wins a tie."""
    query, ids, scores = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return query[place < k], ids[order], scores[order]


def best_by_threshold(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, k: int,
                      step: int = 16) -> tuple[tuple[np.ndarray, ...], int]:
    """The ``k`` best inner products of each query, read from one sorted list per dimension.

    All lists are read from both ends at once, as a query needs the high end of some and the low end of others, so what
    is met serves every query and is scored in one product.  What no list has shown yet scores at most the sum of the last components read; a query
    is done once its k-th result is above that.  Returns query numbers, identifiers and scores, and how many vectors were met.
    """
    lists, each = np.argsort(vectors, axis=0), np.arange(vectors.shape[1])
    seen, depth, open_queries = np.zeros(len(ids), bool), 0, np.arange(len(queries))
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype))
    lowest = -np.inf if vectors.dtype == np.float64 else np.iinfo(np.int64).min
    while len(open_queries) and not seen.all():
        end = min(depth + step, len(ids)) if len(each) else len(ids)
        met = np.zeros(len(ids), bool)
        met[lists[depth:end]] = met[lists[len(ids) - end:len(ids) - depth]] = True
        new = np.flatnonzero(~seen & (met if len(each) else True))
        seen[new], depth, step = True, end, 2 * step
        found = [best]
        for some in np.array_split(open_queries, -(-len(open_queries) // 256)) if len(new) else ():
            scores = queries[some] @ vectors[new].T
            scores[own_ids[some][:, None] == ids[new]] = lowest
            least = np.partition(scores, -k, axis=1)[:, -k] if len(new) > k else np.full(len(some), lowest)
            row, column = np.nonzero((scores >= least[:, None]) & (scores > lowest))
            found.append((some[row], ids[new][column], scores[row, column]))
        best = _highest(found, k)
        if len(each):
            asked = queries[open_queries]
            bound = np.maximum(asked, 0) @ vectors[lists[len(ids) - end, each], each] + np.minimum(asked, 0) @ vectors[lists[end - 1, each], each]
            first = np.searchsorted(best[0], open_queries)
            full = np.searchsorted(best[0], open_queries, "right") - first == k
            kth = best[2][np.minimum(first + k - 1, max(0, len(best[2]) - 1))] if len(best[2]) else np.full(len(open_queries), lowest)
            open_queries = open_queries[~(full & (kth > bound))]
    return best, int(seen.sum())


def _search_tile(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if candidates.num_rows and queries.num_rows:
            ids, own_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            matrix, asked = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (candidates, queries))
            if float(np.abs(matrix).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, matrix.shape[1]) < 2 ** 53:
                matrix, asked = matrix.astype(np.float64), asked.astype(np.float64)  # whole numbers stay exact
            (query, found, scores), _ = best_by_threshold(matrix, ids, asked, own_ids, k)
            columns = [own_ids[query], found, scores.astype(np.int64)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                vector_column: str = "embedding", scale: float = 256.0) -> DataFrame:
    """For each query vector, the ``k`` rows of ``vectors`` with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers and ties
    are real; the smaller identifier wins a tie, and a query never finds its own
    row.  Vectors and queries are dealt to tiles of bounded size by a hash of their
    identifier; each pair of tiles runs the threshold algorithm and passes on at
    most ``k`` rows for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Rows without an identifier and vectors that are
    null, or hold a null or a component that is not finite, take no part, neither as query nor
    as result; only vectors of equal length are compared.
    """
    def whole(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        usable = F.col(id_column).isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
            ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
        return df.where(usable).select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))

    candidates, asked = whole(vectors), whole(queries)
    tiles = max(1, -(-candidates.count() // TILE_VECTORS))
    query_tiles = max(1, -(-asked.count() // TILE_QUERIES))
    tile = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("*", F.size("vector").alias("length"), tile(tiles, 1).alias("tile"), every(query_tiles).alias("asked"))
    right = asked.select("*", F.size("vector").alias("length"), tile(query_tiles, 2).alias("asked"), every(tiles).alias("tile"))
    keys = ["length", "tile", "asked"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search_tile(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
