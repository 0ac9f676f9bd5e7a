"""Removing passages that earlier documents hold, by relative Lempel-Ziv parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import Sums, checkpointed, documents_at, numbered, row_slices, text_bytes, without_numbers, words_in
from epistar.llm.stretches import merged_spans, stretches_in, to_batch, unpack, with_spans

GRAM = 10
CHUNK_BYTES = 2 << 20
PART_DOCS = 4000
PARSE_SQL = "part int, batch long, first long, docs binary, places binary, keys binary"
PARSE = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("first", pa.int64()),
                   ("docs", pa.binary()), ("places", pa.binary()), ("keys", pa.binary())])


def _ask(ids: np.ndarray, own_ids: np.ndarray, places: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """What one batch of documents wants to know about its blocks: which is the earliest document that holds each?

    Every different key travels once, to the part that its first number names, with the smallest identifier in this
    batch.  So text that all documents share costs a part one entry for each batch.  The ``places`` (document, start,
    size) travel apart and meet the answers later.  Keys are numbered in the order in which they are sent.
    """
    part = (keys[:, 0].view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((*keys.T[::-1], part))
    fresh = np.append(True, (keys[order][1:] != keys[order][:-1]).any(1))
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(fresh) - 1
    earliest = np.minimum.reduceat(own_ids[places[:, 0]][order], np.flatnonzero(fresh))
    asked, part = np.column_stack([keys[order][fresh], earliest]), part[order][fresh]
    cuts, batch = np.searchsorted(part, np.arange(parts + 1)), int(ids[0])
    rows = [(int(p), batch, int(cuts[p]), None, None, asked[cuts[p]:cuts[p + 1]].tobytes()) for p in np.flatnonzero(np.diff(cuts))]
    rows.append((parts + batch % parts, batch, None, np.column_stack([ids, own_ids]).astype(np.int64).tobytes(),
                 np.column_stack([places, number]).astype(np.int32).tobytes(), None))
    return to_batch(rows, PARSE)


def _answer(parts: int, width: int):
    def find(table: pa.Table) -> pa.Table:
        """The earliest holder of each key, and whether other blocks have the same mark; silent where the batch knows as much."""
        if table["part"][0].as_py() >= parts:
            return table
        asked, row = unpack(table, "keys", width + 1)
        keys, known = asked[:, :width], asked[:, width]
        order = np.lexsort((known, *keys.T[::-1]))
        fresh = np.append(True, (keys[order][1:] != keys[order][:-1]).any(1))
        new_mark = np.append(True, keys[order][1:, 0] != keys[order][:-1, 0])
        earliest, mark = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        earliest[order] = known[order][fresh][np.cumsum(fresh) - 1]
        mark[order] = np.cumsum(new_mark) - 1
        several = np.bincount(mark[order], fresh)[mark] > 1
        cuts = np.searchsorted(row, np.arange(len(table) + 1))
        number = np.arange(len(keys)) - cuts[row] + table["first"].to_numpy()[row]
        use = (earliest < known) | several
        answers, row = np.column_stack([number, earliest, several])[use], row[use]
        cuts, batches = np.searchsorted(row, np.arange(len(table) + 1)), table["batch"].to_numpy()
        return pa.Table.from_batches([to_batch([(0, int(batches[r]), None, None, None, answers[cuts[r]:cuts[r + 1]].tobytes())
                                                for r in np.flatnonzero(np.diff(cuts))], PARSE)])

    return find


def _factors(table: pa.Table) -> pa.Table:
    """The blocks of each document that count.

    A block that an earlier document holds is a factor (its last number is 0).  Where other blocks have the
    same mark, factors may begin or end inside it, and its windows need a look (1).
    """
    own = table.filter(pc.is_valid(table["docs"]))
    docs = np.frombuffer(own["docs"][0].as_py(), np.int64).reshape(-1, 2)
    doc, start, size, number = np.frombuffer(own["places"][0].as_py(), np.int32).reshape(-1, 4).astype(np.int64).T
    earliest, several = np.full(number.max() + 1, np.iinfo(np.int64).max), np.zeros(number.max() + 1, bool)
    np.minimum.at(earliest, number, docs[doc, 1])
    answered = table.filter(pc.is_valid(table["keys"]))
    if len(answered):
        answers, _ = unpack(answered, "keys", 3)
        earliest[answers[:, 0]], several[answers[:, 0]] = answers[:, 1], answers[:, 2] == 1
    factor = earliest[number] < docs[doc, 1]
    use = np.flatnonzero(factor | several[number])
    places = np.column_stack([start, size, ~factor])[use]
    found, first = np.unique(doc[use], return_index=True)
    pieces = np.split(places, first[1:]) if len(found) else []
    return pa.table([pa.array(docs[found, 0]), pa.array([p.tobytes() for p in pieces], pa.binary())], ["doc_id", "places"])


def _parse(asked: DataFrame, parts: int, width: int) -> DataFrame:
    """Per document the packed blocks (start, number of windows, 0 for a factor or 1 for a look)."""
    answered = asked.groupBy("part").applyInArrow(_answer(parts, width), PARSE_SQL)
    return checkpointed(answered.groupBy("batch").applyInArrow(_factors, "doc_id long, places binary"))


def _blocks(length: int, parts: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut every document into reference blocks."""
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = [np.zeros((0, 6), np.int64)]
            for first, end in row_slices(offsets, CHUNK_BYTES):
                _, _, words, bounds = words_in(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
                _, blocks = stretches_in(words, bounds, length, GRAM)
                blocks[:, 0] += first
                rows.append(blocks)
            rows = np.concatenate(rows)
            if len(rows):
                yield _ask(batch.column("doc_id").to_numpy(), batch.column("own_id").to_numpy(), rows[:, :3], rows[:, 3:5], parts)

    return index


def _windows(length: int, parts: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the single windows of the blocks in which a factor may begin or end."""
        for batch in batches:
            places, keys = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
            data, offsets = text_bytes(batch.column("text"))
            for i in range(len(batch)):
                blocks = np.frombuffer(batch.column("places")[i].as_py(), np.int64).reshape(-1, 3)
                blocks = blocks[blocks[:, 2] == 1]
                if not len(blocks):
                    continue
                own = data[offsets[i]:offsets[i + 1]]
                _, _, words, _ = words_in(own, np.array([0, len(own)]))
                ends = np.cumsum(blocks[:, 1])
                at = np.repeat(blocks[:, 0] - ends + blocks[:, 1], blocks[:, 1]) + np.arange(ends[-1])
                places.append(np.column_stack([np.full(len(at), i), at, np.ones(len(at), np.int64)]))
                keys.append(Sums(words).hashes(at, at + length).view(np.int64))
            places, keys = np.concatenate(places), np.concatenate(keys)
            if len(keys):
                yield _ask(batch.column("doc_id").to_numpy(), batch.column("own_id").to_numpy(), places, keys[:, None], parts)

    return look


def _spans(length: int):
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words that factors cover, as pairs of start and end."""
        for batch in batches:
            blocks = [np.frombuffer(x.as_py(), np.int64).reshape(-1, 3) for x in batch.column("places")]
            spans = [np.column_stack([b[:, 0], b[:, 0] + b[:, 1] + length - 1])[b[:, 2] == 0].tobytes() for b in blocks]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.binary())], ["doc_id", "places"])

    return cover


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the factors' words from each document."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        out = []
        for i, spans in enumerate(batch.column("spans")):
            own = data[offsets[i]:offsets[i + 1]]
            starts, ends, _, _ = words_in(own, np.array([0, len(own)]))
            gone = merged_spans(spans.as_py() or [], len(starts))
            text = own.tobytes()
            kept = b" ".join([text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
            out.append((len(starts), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
        columns = list(zip(*out)) if out else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                         ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove passages of ``length`` words or more that a document with a smaller identifier holds.

    All documents are cut into overlapping reference blocks at places that depend on their words alone, and
    every block is indexed.  A document is parsed against this index: a block that an earlier document holds
    is a factor of the parse.  Where only part of a block can match, factors begin or end in it, and its
    windows of ``length`` words are looked up one by one.  Every factor thus has at least ``length`` words, and
    all words in any factor go.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``, the remaining words joined by one
    space.  Words are runs without white space, compared as they are.  A null text has no words.
    Rows that share an identifier are documents of their own; neither loses words for the other's sake.
    Rows without one come after all others.
    """
    rows, count, top = numbered(docs, id_column, text_column)
    parts = max(8, -(-count // PART_DOCS))
    matched = _parse(rows.mapInArrow(_blocks(length, parts), PARSE_SQL), parts, 2)
    partial = _parse(rows.join(matched, "doc_id").mapInArrow(_windows(length, parts), PARSE_SQL), parts, 1)
    spans = with_spans(rows, *[found.mapInArrow(_spans(length), "doc_id long, places binary") for found in (matched, partial)])
    return without_numbers(spans.select(F.col("own_id").alias("doc_id"), "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"), top)


def repeated_passages_at(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return remove_repeated_passages(documents_at(spark, root)).drop("kept_text")
