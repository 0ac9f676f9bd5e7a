"""Finding text that repeats across a corpus without comparing documents.

A *window* is ``length`` consecutive units (bytes or words).  Each window is marked by the
lowest hash among its ``gram`` consecutive units, so equal windows carry equal marks.  Neighbouring
windows with the same mark make a *stretch*, which is what travels: its mark, a
hash of all its units, and its place.  Stretches that are equal as a whole settle all their windows at
once; only where different stretches share a mark do single windows have to be compared.

What belongs to one batch of documents and one part of the hashes travels as one row of packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistar.llm.common import Sums, checkpointed

DEALT = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("ids", pa.binary()), ("places", pa.binary()), ("data", pa.binary())])
DEALT_SQL = "part int, batch long, ids binary, places binary, data binary"
FOUND = pa.schema([("batch", pa.int64()), ("ids", pa.binary()), ("places", pa.binary())])
FOUND_SQL = "batch long, ids binary, places binary"


def stretches_in(units: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[Sums, np.ndarray]:
    """All stretches of texts laid end to end: rows of text number, first window, number of windows, mark, hash, place of the mark."""
    sums = Sums(units)
    sizes = np.diff(bounds)
    steps = np.zeros(len(units) + 1, np.int64)
    fits = sizes >= length
    np.add.at(steps, bounds[:-1][fits], 1)
    np.add.at(steps, bounds[:-1][fits] + sizes[fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(steps))
    if not len(starts):
        return sums, np.zeros((0, 6), np.int64)
    # The place in the low half makes the first of equal hashes the lowest.
    low = np.uint64(0xFFFFFFFF)
    lowest = sums.grams(gram)
    lowest = (lowest & ~low) | np.arange(len(lowest), dtype=np.uint64)
    reach, span = length - gram + 1, 1
    while 2 * span <= reach:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    at = (np.minimum(lowest[starts], lowest[starts + reach - span]) & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    begin, at, n = starts[first], at[first], np.diff(np.append(first, len(starts)))
    text = np.searchsorted(bounds, begin, "right") - 1
    return sums, np.column_stack([text, begin - bounds[text], n, sums.hashes(at, at + gram).view(np.int64),
                                  sums.hashes(begin, begin + n - 1 + length).view(np.int64), at - begin])


def deal(batch: int, ids: np.ndarray, places: np.ndarray, keys: np.ndarray, data: list, parts: int) -> Iterator[tuple]:
    """One packed row for each part of the keys; ``data`` holds arrays with a row for each key, or bytes."""
    part = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[p]:cuts[p + 1]]
        packed = data[own].tobytes() if isinstance(data, np.ndarray) else b"".join(data[i] for i in own)
        yield int(p), batch, ids[own].astype(np.int64).tobytes(), places[own].astype(np.int64).tobytes(), packed


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def unpack(table: pa.Table, name: str, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A packed column end to end, and for each item the number of the row that it came from."""
    arrays = [np.frombuffer(x.as_py(), np.int64).reshape(-1, width) for x in table[name]]
    return np.concatenate(arrays), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])


def found(table: pa.Table, row: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.Table:
    """Pack what was found for each batch; ``row`` is ascending."""
    batches = table["batch"].to_numpy()
    cuts = np.searchsorted(row, np.arange(len(batches) + 1))
    rows = [(int(batches[r]), ids[cuts[r]:cuts[r + 1]].tobytes(), places[cuts[r]:cuts[r + 1]].astype(np.int64).tobytes())
            for r in np.flatnonzero(np.diff(cuts))]
    return pa.Table.from_batches([to_batch(rows, FOUND)])


def _by_document(width: int) -> Callable[[pa.Table], pa.Table]:
    def gather(table: pa.Table) -> pa.Table:
        ids, _ = unpack(table, "ids")
        places, _ = unpack(table, "places", width)
        order = np.argsort(ids[:, 0], kind="stable")
        docs, first = np.unique(ids[order, 0], return_index=True)
        pieces = np.split(places[order], first[1:])
        return pa.table([pa.array(docs), pa.array([p.tobytes() for p in pieces], pa.binary())], ["doc_id", "places"])

    return gather


def by_document(packed: DataFrame, width: int) -> DataFrame:
    """Turn what was found for batches into ``doc_id`` and its packed ``places`` (``width`` numbers each)."""
    return checkpointed(packed.groupBy("batch").applyInArrow(_by_document(width), "doc_id long, places binary"))


def merged_spans(packed: list[bytes], size: int) -> np.ndarray:
    """Which of a text's units lie in any of the spans (pairs of start and end)."""
    edges = np.zeros(size + 1, np.int64)
    for spans in packed:
        spans = np.minimum(np.frombuffer(spans, np.int64).reshape(-1, 2), size)
        np.add.at(edges, spans[:, 0], 1)
        np.add.at(edges, spans[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def with_spans(docs: DataFrame, *spans: DataFrame) -> DataFrame:
    """Attach to each document the packed spans found for it, as an array."""
    every = spans[0]
    for more in spans[1:]:
        every = every.unionByName(more)
    return docs.join(every.groupBy("doc_id").agg(F.collect_list("places").alias("spans")), "doc_id", "left")
