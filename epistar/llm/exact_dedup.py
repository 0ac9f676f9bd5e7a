"""Exact deduplication by content sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed, documents_at

WHITE_SPACE = r"[\x20\x09-\x0D]+"
RUNS = "doc_id long, row_key long, text_sha256 string, part int, first_id long, run_size long, at_edge boolean, leads boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with its neighbour and number the runs of equal ones.

    Only the identifiers of the run in progress are held back, never its texts.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    previous, held, sha, runs = None, [], None, 0

    def emit(ids: pa.Array, keys: pa.Array, shas: pa.Array, starts: np.ndarray, at_edge: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        leads = np.zeros(len(ids), bool)
        leads[starts] = True
        columns = [
            ids, keys, shas, pa.array(np.full(len(ids), part, np.int32)),
            ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
            pa.array(np.full(len(ids), at_edge)), pa.array(leads),
        ]
        return pa.RecordBatch.from_arrays(
            columns, ["doc_id", "row_key", "text_sha256", "part", "first_id", "run_size", "at_edge", "leads"])

    def held_run(at_edge: bool) -> pa.RecordBatch:
        ids, keys = map(pa.concat_arrays, zip(*held))
        return emit(ids, keys, pa.array([sha] * len(ids), pa.string()), np.zeros(1, np.int64), at_edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        body, ids, keys, shas = (batch.column(name) for name in ("body", "doc_id", "row_key", "text_sha256"))
        copied = lambda first, end: [column.take(pa.array(np.arange(first, end))) for column in (ids, keys)]
        fresh = np.ones(len(ids), bool)
        fresh[0] = previous is None or previous != body[0].as_py()
        if len(ids) > 1:
            fresh[1:] = pc.not_equal(body.slice(1), body.slice(0, len(body) - 1)).to_numpy(zero_copy_only=False)
        previous = body[-1].as_py()
        starts = np.flatnonzero(fresh)
        if not len(starts):
            held.append(copied(0, len(ids)))
            continue
        if starts[0]:
            held.append(copied(0, starts[0]))
        if held:
            yield held_run(at_edge=runs == 0)
            runs += 1
        first, last = starts[0], starts[-1]
        if runs == 0 and len(starts) > 1:
            yield emit(*(c.slice(first, starts[1] - first) for c in (ids, keys, shas)), np.zeros(1, np.int64), True)
            runs, starts = 1, starts[1:]
            first = starts[0]
        if last > first:
            yield emit(*(c.slice(first, last - first) for c in (ids, keys, shas)), starts[:-1] - first, False)
            runs += len(starts) - 1
        held, sha = [copied(last, len(ids))], shas[int(last)].as_py()
    if held:
        yield held_run(at_edge=True)


def exact_dedup(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", key_column: str | None = None) -> DataFrame:
    """Find texts that are equal once all white space is deleted.

    The normalised texts are sorted by content: sampled splitters deal them to
    range partitions, each partition is sorted externally, and every text is
    compared in full with its neighbour.  The order ends in length and
    identifier, so a group of copies of any size is spread over partitions; the
    at most two runs per partition that can continue next door are joined up at
    the end.  Of equal texts, the longest original stays, then the smallest
    identifier; a row without one comes last.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  A null text counts as
    empty, and all empty texts are copies of each other.  Exactly one row of each
    group is ``kept``, also where rows repeat an identifier or have none; to tell such rows
    apart, name a column of unique numbers as ``key_column``, which is then returned
    too.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.char_length(text).alias("points"),
                    F.regexp_replace(text, WHITE_SPACE, "").alias("body"),
                    (F.col(key_column) if key_column else F.lit(None)).cast("long").alias("row_key"))
        .withColumn("text_sha256", F.sha2("body", 256))
        .withColumn("start", F.substring("body", 1, 32))
    )
    order = [F.col("start"), F.col("text_sha256"), F.desc("points"), F.asc_nulls_last("doc_id"), *([F.col("row_key")] if key_column else [])]
    runs = checkpointed(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("doc_id", "row_key", "text_sha256", "body").mapInArrow(_runs, RUNS)
    )
    # At most two rows for each partition, so this side stays small whatever the input.
    edges = (
        runs.where("at_edge").select("text_sha256", "part", "first_id", "run_size").distinct()
        .groupBy("text_sha256").agg(F.min("part").alias("edge_part"), F.min_by("first_id", "part").alias("edge_id"), F.sum("run_size").alias("edge_size"))
    )
    keep = F.when(F.col("edge_part").isNull(), F.col("first_id")).otherwise(F.col("edge_id"))
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("edge_size", "run_size").alias("group_size"),
        (F.col("leads") & (F.col("part") == F.coalesce("edge_part", "part"))).alias("kept"), "text_sha256",
        *([F.col("row_key").alias(key_column)] if key_column else []))


def exact_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup(documents_at(spark, root))
