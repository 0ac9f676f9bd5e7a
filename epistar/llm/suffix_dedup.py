"""Removing repeated byte strings with suffix arrays built by linear grouping."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import Sums, documents_at, numbered, row_slices, text_bytes, without_numbers
from epistar.llm.stretches import (
    DEALT, DEALT_SQL, FOUND_SQL, by_document, deal, found, merged_spans, stretches_in, to_batch, unpack, with_spans)

GRAM = 24
CHUNK_BYTES = 2 << 20
PART_DOCS = 4000
ARRAY_BYTES = 256 << 10  # stretches are sorted together up to this size; one mark's are never separated
MARK_STRETCHES = 1000  # a mark with more different stretches has its windows spread over all parts


def suffix_order(text: bytes) -> np.ndarray:
    """The suffix array of ``text`` in linear grouping steps (Baier 2016).

    Suffixes are grouped by their first byte, then the groups are taken from the highest down.
    Each suffix of a group points to the nearest one before it in a lower group; what is pointed
    at starts with a longer Lyndon word than the rest of its own group and moves to a new group above
    it, the higher the more pointers it has.  In the end a group's suffixes share their
    longest Lyndon prefix, and one pass from the lowest suffix on places each chain of pointers.
    """
    n = len(text)
    top = 256  # stands above all groups and stays empty
    members = [{} for _ in range(top + 1)]
    for i, byte in enumerate(text):
        members[byte][i] = None
    group = list(text)
    lower = list(range(-1, top))
    upper = list(range(1, top + 2))
    smaller, done = [-1] * n, bytearray(n)
    current = top - 1
    while current >= 0:
        targets, counts, last = [], [], -1
        for i in members[current]:
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            done[i] = 1
            if p >= 0:
                if p == last:
                    counts[-1] += 1
                else:
                    targets.append(p)
                    counts.append(1)
                    last = p
        if targets:
            if max(counts) > 1:
                order = sorted(range(len(targets)), key=counts.__getitem__)
                targets, counts = [targets[j] for j in order], [counts[j] for j in order]
            tops, fresh, times = {}, {}, 0
            for p, count in zip(targets, counts):
                if count != times:
                    fresh, times = {}, count
                old = group[p]
                new = fresh.get(old)
                if new is None:
                    new = fresh[old] = len(members)
                    members.append({})
                    below = tops.get(old, old)
                    above = upper[below]
                    lower.append(below)
                    upper.append(above)
                    upper[below] = lower[above] = tops[old] = new
                del members[old][p]
                members[new][p] = None
                group[p] = new
        current = lower[current]
    # The groups from the lowest up, and where each one starts in the result.
    starts, at, current = [0] * len(members), 0, 0
    while current != top:
        starts[current] = at
        at += len(members[current])
        current = upper[current]
    out = [0] * n
    placed = bytearray(n)
    for rank in range(-1, n):
        i = out[rank] - 1 if rank >= 0 else n - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            out[starts[g]] = i
            starts[g] += 1
            placed[i] = 1
            i = smaller[i]
    return np.array(out, np.int64)


def _stretches(length: int, parts: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for first, end in row_slices(offsets, CHUNK_BYTES):
                _, own = stretches_in(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first], length, GRAM)
                own[:, 0] += first
                rows.append(own)
            if rows:
                rows = np.concatenate(rows)
                rows[:, 2] |= rows[:, 5] << 32  # the mark's place shares a number with the count of windows
                yield to_batch(list(deal(int(ids[0]), ids[rows[:, 0]], rows[:, 1:3], rows[:, 3], rows[:, 3:5], parts)), DEALT)

    return index


REPEATED, SINGLE, SAMPLE = 0, 1, 2
SPREAD = 4  # added to the state of a stretch whose mark is too common for one task
COUNT = 0xFFFFFFFF


def _worth_sorting(sums: Sums, begins: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of each stretch, from first to end, that can match another stretch.

    Equal windows lie alike around their mark.  So on each side of it, a window can't reach further than the
    text that the stretch shares with any other; how far that is, is asked byte by byte.
    """
    count, at, mark = places[:, 1] & COUNT, places[:, 1] >> 32, places[:, 3].view(np.uint64)
    begin = begins + at

    def shared(room: np.ndarray, left: bool) -> np.ndarray:
        most = np.minimum(room, length - GRAM)
        going = np.arange(len(mark))
        for far in range(1, length - GRAM + 1):
            going = going[room[going] >= far]
            start = begin[going] - far if left else begin[going] + GRAM
            _, place, times = np.unique(sums.hashes(start, start + far) + mark[going], return_inverse=True, return_counts=True)
            alone = times[place] == 1
            most[going[alone]] = far - 1
            going = going[~alone]
        return most

    first = np.maximum(0, at - shared(at, True))
    end = np.minimum(count, at + GRAM + shared(count + length - 1 - at - GRAM, False) - length + 1)
    return first, np.maximum(first, end)


def _sort_out(table: pa.Table) -> pa.Table:
    """Tell stretches that are repeated as a whole from those that only share their mark with others.

    Of the latter, and of each repeated stretch among them one, the text has to be sorted, or spread if the mark is very common.
    """
    ids, row = unpack(table, "ids")
    places, _ = unpack(table, "places", 2)
    keys, _ = unpack(table, "data", 2)
    order = np.lexsort((places[:, 0], ids[:, 0], keys[:, 1], keys[:, 0]))
    key = keys[order]
    new_text = np.append(True, (key[1:] != key[:-1]).any(1))
    new_mark = np.append(True, key[1:, 0] != key[:-1, 0])
    text, mark = np.cumsum(new_text) - 1, np.cumsum(new_mark) - 1
    different = np.bincount(mark, new_text)[mark]
    repeated, open_mark = np.bincount(text)[text] > 1, different > 1
    state = np.empty(len(ids), np.int64)
    state[order] = np.where(repeated, np.where(open_mark & new_text, SAMPLE, REPEATED), np.where(open_mark, SINGLE, -1))
    state[order] += np.where((different > MARK_STRETCHES) & (state[order] > REPEATED), SPREAD, 0)
    use = state >= 0
    return found(table, row[use], ids[use], np.column_stack([places, state, keys[:, 0]])[use])


def _texts(length: int, parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of every stretch that has to be sorted, dealt by its mark.

        Of a stretch with a very common mark, each window's hash goes to a second set of parts instead.
        """
        for batch in batches:
            ids, rows, texts, windows = batch.column("doc_id").to_numpy(), [], [], []
            data, offsets = text_bytes(batch.column("text"))
            for i, doc_id in enumerate(ids):
                own = data[offsets[i]:offsets[i + 1]].tobytes()
                asked = np.frombuffer(batch.column("places")[i].as_py(), np.int64).reshape(-1, 4)
                asked = asked[(asked[:, 2] != REPEATED) & (asked[:, 0] + (asked[:, 1] & COUNT) + length - 1 <= len(own))]
                if len(spread := asked[asked[:, 2] > SPREAD]):
                    n = spread[:, 1] & COUNT
                    at = np.repeat(spread[:, 0] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    hashes = Sums(data[offsets[i]:offsets[i + 1]]).hashes(at, at + length).view(np.int64)
                    windows.append((np.full(len(at), doc_id), at, hashes))
                    asked = asked[asked[:, 2] < SPREAD]
                rows.append(np.column_stack([np.full(len(asked), doc_id), asked]))
                texts += [own[a:a + (n & COUNT) + length - 1] for a, n in asked[:, :2].tolist()]
            if texts:
                rows = np.concatenate(rows)
                yield to_batch(list(deal(int(ids[0]), rows[:, 0], rows[:, 1:], rows[:, 4], texts, parts)), DEALT)
            if windows:
                docs, at, keys = map(np.concatenate, zip(*windows))
                yield to_batch([(part + parts, *packed) for part, *packed in deal(int(ids[0]), docs, at, keys, keys, parts)], DEALT)

    return send


def _equal_windows(table: pa.Table, length: int) -> pa.Table:
    """Single windows whose hash is found at two or more places."""
    (ids, row), (at, _), (keys, _) = (unpack(table, name) for name in ("ids", "places", "data"))
    _, place, times = np.unique(keys[:, 0], return_inverse=True, return_counts=True)
    use = times[place] > 1
    return found(table, row[use], ids[use], np.column_stack([at, at + length])[use])


def _suffix_arrays(length: int, parts: int):
    def repeats(key: tuple, table: pa.Table) -> pa.Table:
        """Windows whose text starts at two or more places: neighbours in a suffix array that agree for ``length`` bytes."""
        if key[0].as_py() >= parts:
            return _equal_windows(table, length)
        ids, row = unpack(table, "ids")
        places, _ = unpack(table, "places", 4)
        data = np.frombuffer(b"".join(x.as_py() for x in table["data"]), np.uint8)
        sizes = (places[:, 1] & COUNT) + length - 1
        begins = np.cumsum(sizes) - sizes
        sums = Sums(data)
        opening, end = _worth_sorting(sums, begins, places, length)
        windows = end - opening
        begins = begins + opening
        # Where what is left of some stretches is the same text, all of it is repeated, and one of them is sorted with the others.
        order = np.flatnonzero(windows)
        keys = sums.hashes(begins[order], begins[order] + windows[order] + length - 1)
        _, sample, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        whole, order = order[times[place] > 1], order[sample]
        order = order[np.argsort(places[order, 3], kind="stable")]
        marks, sizes = places[order, 3], windows[order] + length - 1
        cuts = np.append(np.flatnonzero(np.append(True, marks[1:] != marks[:-1])), len(order)) if len(order) else np.zeros(1, np.int64)
        filled = np.append(0, np.cumsum(sizes))
        hits, first = [np.zeros((0, 2), np.int64)], 0
        while first < len(cuts) - 1:
            end = max(first + 1, int(np.searchsorted(filled[cuts], filled[cuts[first]] + ARRAY_BYTES, "right")) - 1)
            items = order[cuts[first]:cuts[end]]
            text = b"".join(data[begins[i]:begins[i] + windows[i] + length - 1].tobytes() for i in items)
            # For each byte that starts a window: its stretch, and its place there.
            own = windows[items]
            item = np.repeat(np.arange(len(items)), own)
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            at = (np.cumsum(own + length - 1) - own - length + 1)[item] + step
            window = np.full(len(text), -1)
            window[at] = np.arange(len(at))
            ranked = window[suffix_order(text)]
            ranked = ranked[ranked >= 0]
            start = begins[items[item]] + step
            hashes = sums.hashes(start, start + length)[ranked]
            same = hashes[1:] == hashes[:-1]
            use = np.sort(ranked[np.append(same, False) | np.append(False, same)])
            hits.append(np.column_stack([items[item[use]], step[use]]))
            first = end
        hits = np.concatenate(hits)
        hits = hits[np.argsort(hits[:, 0], kind="stable")]
        # Windows in a row become one span.
        fresh = np.append(True, (np.diff(hits[:, 0]) != 0) | (np.diff(hits[:, 1]) != 1))[:len(hits)]
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(hits))[:len(heads)] - 1
        item = np.append(hits[heads, 0], whole)
        first, last = np.append(hits[heads, 1], 0 * whole), np.append(hits[tails, 1], windows[whole] - 1)
        start = places[item, 0] + opening[item]
        spans = np.column_stack([start + first, start + last + length])
        order = np.argsort(row[item], kind="stable")
        return found(table, row[item][order], ids[item][order], spans[order])

    return repeats


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        out = []
        for i, spans in enumerate(batch.column("spans")):
            own = data[offsets[i]:offsets[i + 1]]
            gone = merged_spans(spans.as_py() or [], len(own))
            kept = own[~gone].tobytes()
            out.append((len(own), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) if out else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes starting at two or more places of the corpus.

    The places may be in one document and may overlap; matches never cross documents.  Stretches of text that are repeated
    as a whole are settled by their hash.  Where a repeat begins or ends, the stretches around it are
    gathered by their mark and sorted in suffix arrays, in which repeated strings are neighbours.  A mark in very many
    different surroundings, such as that of a short footer, would fill one task; there, strings are compared
    by their hashes, which are spread over all tasks.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs of removed bytes), ``kept_sha256`` and
    ``kept`` (the remaining bytes, which need not be valid UTF-8).  A null text is empty.  Every row
    counts as a document of its own, also where rows share an identifier or have none.
    """
    rows, count, top = numbered(docs, id_column, text_column)
    parts = max(8, -(-count // PART_DOCS))
    sorted_out = by_document(rows.mapInArrow(_stretches(length, parts), DEALT_SQL).groupBy("part").applyInArrow(_sort_out, FOUND_SQL), 4)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.frombuffer(x.as_py(), np.int64).reshape(-1, 4) for x in batch.column("places")]
            spans = [np.column_stack([p[:, 0], p[:, 0] + (p[:, 1] & COUNT) + length - 1])[p[:, 2] % SPREAD != SINGLE].tobytes() for p in places]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.binary())], ["doc_id", "places"])

    texts = rows.join(sorted_out, "doc_id").mapInArrow(_texts(length, parts), DEALT_SQL)
    partial = by_document(texts.groupBy("part").applyInArrow(_suffix_arrays(length, parts), FOUND_SQL), 2)
    spans = with_spans(rows, sorted_out.mapInArrow(whole, "doc_id long, places binary"), partial)
    return without_numbers(spans.select(F.col("own_id").alias("doc_id"), "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"), top)


def repeated_bytes_at(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat others, and a digest of the rest."""
    return remove_repeated_bytes(documents_at(spark, root)).drop("kept")
