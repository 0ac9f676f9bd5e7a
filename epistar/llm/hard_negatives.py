"""Hard negatives for contrastive training, found with packed R-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed

TREE_VECTORS = 16384  # vectors of one tree, which is one partition
PAGE = 64  # vectors in one box
ASKED_BYTES = 32 << 20  # query vectors that all executors hold at once

TREE = pa.schema([("length", pa.int32()), ("labels", pa.binary()), ("ids", pa.binary()), ("vectors", pa.binary())])
FOUND = pa.schema([("query_id", pa.int64()), ("window", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
FOUND_SQL = "query_id long, window long, vec_id long, score long"


def tile_order(vectors: np.ndarray, page: int = PAGE) -> np.ndarray:
    """Sort-tile-recursive packing: an order in which every ``page`` neighbours lie close together.

    Vectors are sorted along one axis and cut into slabs of whole pages; each slab goes on with the next axis.
    With many axes a cut has two slabs at least, so the axes with the widest spread are used.
    """
    def tiled(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        pages = -(-len(rows) // page)
        if pages <= 1 or not len(axes):
            return [rows]
        slabs = max(2, round(pages ** (1 / len(axes))))
        rows, size = rows[np.argsort(vectors[rows, axes[0]], kind="stable")], -(-pages // slabs) * page
        return [part for i in range(0, len(rows), size) for part in tiled(rows[i:i + size], axes[1:])]

    depth = max(1, int(np.ceil(np.log2(max(2, len(vectors) / page)))))
    return np.concatenate(tiled(np.arange(len(vectors)), np.argsort(-vectors.std(0), kind="stable")[:depth]))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of each length in a partition, ordered by label and then by tiles."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, labels, lengths = (table[name].to_numpy() for name in ("vec_id", "label", "length"))
    values = table["vector"].combine_chunks()
    values, ends = values.flatten().to_numpy(), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = values[(ends[rows] - length)[:, None] + np.arange(length)]
        order = []
        for label in np.unique(labels[rows]):
            own = np.flatnonzero(labels[rows] == label)
            order.append(own[tile_order(vectors[own])] if length else own)
        order = np.concatenate(order)
        columns = [[int(length)], *([x.tobytes()] for x in (labels[rows][order], ids[rows][order], vectors[order]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TREE.types)], schema=TREE)


class BoxTree:
    """Vectors in pages of one label each, with the box around every page."""

    def __init__(self, labels: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.labels, self.ids, self.vectors = labels, ids, vectors
        runs = np.append(np.flatnonzero(np.append(True, labels[1:] != labels[:-1])), len(labels))
        self.starts = np.concatenate([np.arange(a, b, PAGE) for a, b in zip(runs, runs[1:])])
        self.ends = np.append(self.starts[1:], len(labels))
        self.low, self.high = np.minimum.reduceat(vectors, self.starts), np.maximum.reduceat(vectors, self.starts)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that a vector in each box can have with each query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, query: np.ndarray, own_id: int, allowed: np.ndarray, least: np.ndarray, most: np.ndarray,
             windows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` highest in it: window number, identifiers and scores.

        Boxes wait in a queue, the greatest possible score first, and are opened one, two, four ... at a time.  The search ends when
        what is left lies below every window, or strictly below the k-th score of those that are not missed.
        """
        queue = np.flatnonzero(allowed & (most >= windows[:, 0].min()) & (least <= windows[:, 1].max()))
        queue = queue[np.argsort(-most[queue], kind="stable")]
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        done, step = 0, 1
        while done < len(queue):
            rest = most[queue[done]]
            if all(rest < low or len(ids) == k and min(rest, high) < scores[-1] for (low, high), (ids, scores) in zip(windows, found)):
                break
            opened = queue[done:done + step]
            done, step = done + step, 2 * step
            sizes = self.ends[opened] - self.starts[opened]
            rows = np.repeat(self.starts[opened] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = self.vectors[rows] @ query
            near = np.flatnonzero((scores >= windows[:, 0].min()) & (scores <= windows[:, 1].max()) & (self.ids[rows] != own_id))
            ids, scores = self.ids[rows[near]], scores[near]
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    all_ids, all_scores = np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside])
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    found[w] = all_ids[order], all_scores[order]
        for w, (ids, scores) in enumerate(found):
            if len(ids):
                yield w, ids, scores


def _searcher(asked, same_label: bool, k: int):
    """Search a partition's trees for every query: ``asked`` holds identifier, label, vector and windows of each."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                labels, ids, vectors = (np.frombuffer(x, np.int64) for x in packed)
                queries = asked.value.get(length, [])
                if not queries:
                    continue
                vectors = vectors.reshape(len(ids), length)
                top = max(float(np.abs(x).max(initial=0)) for x in (vectors, *(q[2] for q in queries)))
                kind = np.float64 if top * top * max(1, length) < 2 ** 53 else np.int64  # whole numbers stay exact
                tree, out = BoxTree(labels, ids, vectors.astype(kind)), []
                for first in range(0, len(queries), 1024):
                    some = queries[first:first + 1024]
                    least, most = tree.bounds(np.array([q[2] for q in some], kind).reshape(len(some), length))
                    for (query_id, label, vector, windows), low, high in zip(some, least, most):
                        allowed = (tree.labels[tree.starts] == label) == same_label
                        for w, found, scores in tree.best(vector.astype(kind), query_id, allowed, low, high, windows, k):
                            out.append((np.full(len(found), query_id), np.full(len(found), w), found, scores.astype(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=FOUND)

    return search


def _ask(trees: DataFrame, queries: list[tuple], same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every query and window over all trees, with their ``rank``."""
    by_length: dict[int, list[tuple]] = {}
    for query in queries:
        by_length.setdefault(len(query[2]), []).append(query)
    found = trees.mapInArrow(_searcher(trees.sparkSession.sparkContext.broadcast(by_length), same_label, k), FOUND_SQL)
    rank = F.row_number().over(Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score clearly less.

    Scores are inner products with the anchor, of components taken as ``floor(scale * x)``; ties go to the smaller identifier, and an
    anchor never finds its own.  Its ``positives`` best rows of the same label are its positives.  A negative's score lies
    between ``least_percent`` and ``most_percent`` of a positive's, so that it is hard, but not a positive with a wrong label.

    Vectors are dealt to partitions by label and first component, and each partition is packed as an R-tree.  Anchors
    are sent to all trees in blocks of bounded size, first for their positives, then for the negatives; vectors never move again.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.  Rows without an
    identifier or a label take no part, nor do vectors that are null or hold a null or a component that is not finite; only vectors
    of equal length are compared.  Rows repeated in full count once; of several anchors with one identifier, the least by label and vector asks.
    """
    def whole(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & F.forall(
            vector, lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
        return df.where(usable).select(
            F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), F.size(vector).alias("length"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))

    spark = vectors.sparkSession
    rows, asked = whole(vectors), whole(anchors)
    parts = max(1, -(-rows.count() // TREE_VECTORS))
    dealt = rows.distinct().repartitionByRange(parts, "length", "label", F.try_element_at("vector", F.lit(1)), "vec_id")
    trees = checkpointed(dealt.mapInArrow(_pack, "length int, labels binary, ids binary, vectors binary"))

    amount = asked.agg(F.sum(F.col("length") * 8 + 64)).first()[0] or 0
    blocks, mined = max(1, -(-amount // ASKED_BYTES)), []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        own = own.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*").toArrow()
        everything = np.array([[-np.inf, np.inf]])
        queries = {i: (i, label, np.array(vector, np.int64), everything) for i, label, vector in zip(*(c.to_pylist() for c in own.columns))}
        near = _ask(trees, list(queries.values()), True, positives).toArrow()
        scores: dict[int, list[int]] = {}
        places = []
        for query_id, score in zip(near["query_id"].to_pylist(), near["score"].to_pylist()):
            known = scores.setdefault(query_id, [])
            places.append(len(known))
            known.append(score)
        windows = {i: np.array([[-(-least_percent * s // 100), most_percent * s // 100] for s in known], float) for i, known in scores.items()}
        hard = _ask(trees, [(*queries[i][:3], windows[i]) for i in scores], False, negatives)
        partners = spark.createDataFrame(pa.table(
            [near["query_id"], pa.array(places, pa.int64()), near["vec_id"], near["score"]], ["query_id", "window", "positive_id", "positive_score"]))
        mined.append(checkpointed(hard.join(partners, ["query_id", "window"]).select(
            F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))))
    return reduce(DataFrame.unionByName, mined)


def hard_negatives_at(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; a seventh of the labels is moved on by one, as wrong labels would be."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", moved)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
