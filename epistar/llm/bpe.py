"""Byte-level BPE encoding and decoding.

The merges of the most frequent words are folded by Spark's array functions, once for the whole corpus.  Their ids go
to all executors as a table of bounded size; what it lacks is merged where it occurs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed, documents_at, row_slices, text_bytes
from epistar.llm.token_counts import SPLIT_PATTERN, read_ranks

SAMPLE_DOCS = 20_000  # about so many documents choose the frequent words
FREQUENT_WORDS = 50_000  # words in the table that all executors hold
FOLDED_BYTES = 32  # longer words are never in it, as the fold's cost grows with the square of their length
HELD_WORDS = 200_000  # words whose ids a task remembers
SLICE_BYTES = 4 << 20  # text whose results are passed on together
RANK_SLOTS = 16384


def rank_lookup(ranks: dict[bytes, int]) -> Column:
    """The rank map as one literal: an array of small maps, found by the key's CRC-32.

    Bytes are written as the characters U+0000 to U+00FF, so that a piece is an ordinary string.
    """
    slots: list[dict[str, int]] = [{} for _ in range(RANK_SLOTS)]
    for token, rank in ranks.items():
        key = token.decode("latin-1")
        slots[zlib.crc32(key.encode()) % RANK_SLOTS][key] = rank
    return F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")


def merged_ids(word: Column, lookup: Column) -> Column:
    """The token ids of one word: its bytes, with the neighbours of lowest rank merged until none has a rank."""
    rank = lambda piece: F.try_element_at(F.get(lookup, F.crc32(piece.cast("binary")) % RANK_SLOTS), piece)

    def merge(pieces: Column, _: Column) -> Column:
        pairs = F.transform(pieces, lambda x, i: F.concat(x, F.get(pieces, i + 1)))
        # One-element folds name a value that is used more than once.
        return F.aggregate(F.array(F.transform(pairs, rank)), pieces, lambda kept, ranked: F.aggregate(
            F.array(F.array_position(ranked, F.array_min(ranked)).cast("int")), kept, lambda p, i: F.when(i.isNull(), p).otherwise(
                F.concat(F.slice(p, F.lit(1), i - 1), F.array(F.concat(F.get(p, i - 1), F.get(p, i))),
                         F.slice(p, i + 2, F.size(p))))))

    steps = F.split(F.substring(word, 2, 2 ** 31 - 1), "")
    return F.when(rank(word).isNotNull(), F.array(rank(word))).otherwise(  # a whole token needs no merge
        F.transform(F.aggregate(steps, F.split(word, ""), merge), rank))


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same token ids as ``merged_ids`` gives, in near-linear time, also for very long words.

    A heap holds the neighbours that have a rank, the lowest first and of equals the leftmost; an entry whose
    neighbours have changed since is passed over.
    """
    n = len(word)
    if word in ranks:
        return [ranks[word]]
    # Each piece is known by its start; its end is the start of the next one.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pairs = (ranks.get(word[i:i + 2]) for i in range(n - 1))
    heap = [(rank, i, i + 2) for i, rank in enumerate(pairs) if rank is not None]
    heapq.heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if gone[start] or middle >= end or after[middle] != end:
            continue
        gone[middle] = 1
        after[start], before[end] = end, start
        if end < n and (rank := ranks.get(word[start:after[end]])) is not None:
            heapq.heappush(heap, (rank, start, after[end]))
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heapq.heappush(heap, (rank, before[start], end))
    out, start = [], 0
    while start < n:
        out.append(ranks[word[start:after[start]]])
        start = after[start]
    return out


def frequent_words(texts: DataFrame, lookup: Column) -> dict[str, list[int]]:
    """The token ids of the words that are most frequent in a sample of ``texts``, folded by Spark.

    Which words the sample brings up decides nothing but the time that encoding takes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            words = Counter(w for text in batch.column("text") for w in split(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    sample = texts.sample(min(1.0, SAMPLE_DOCS / max(1, texts.count())), seed=1)
    words = sample.mapInArrow(count, "word string, n long").where(F.octet_length("word") <= FOLDED_BYTES).groupBy("word").agg(F.sum("n").alias("n"))
    words = words.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).repartition(texts.sparkSession.sparkContext.defaultParallelism)
    # Bytes become the characters U+0000 to U+00FF.  The fold over one element keeps the rank map in the plan once.
    ids = F.aggregate(F.array(lookup), F.lit(None).cast("array<int>"), lambda _, ranks: merged_ids(F.decode(F.encode("word", "UTF-8"), "ISO-8859-1"), ranks))
    folded = checkpointed(words).select("word", ids.alias("ids")).toArrow()
    return dict(zip(folded["word"].to_pylist(), folded["ids"].to_pylist()))


class WordIds(dict):
    """The place of each word in the lists ``sizes``, ``ids`` (as text) and ``decoded``; a new word is merged when it is first asked for."""

    def __init__(self, frequent: dict[str, list[int]], ranks: dict[bytes, int]):
        self.ranks, self.pieces = ranks, {rank: piece for piece, rank in ranks.items()}
        self.sizes: list[int] = []
        self.ids: list[str] = []
        self.decoded: list[bytes] = []
        for word, ids in frequent.items():
            self.add(word, ids)
        self.frequent = len(self)

    def add(self, word: str, ids: list[int]) -> int:
        self[word] = place = len(self.sizes)
        self.sizes.append(len(ids))
        self.ids.append(",".join(map(str, ids)))
        self.decoded.append(b"".join(map(self.pieces.__getitem__, ids)))
        return place

    def __missing__(self, word: str) -> int:
        return self.add(word, merge_long(word.encode(), self.ranks))

    def forget(self) -> None:
        """Keep the frequent words only."""
        for word in list(self)[self.frequent:]:
            del self[word]
        for values in (self.sizes, self.ids, self.decoded):
            del values[self.frequent:]


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every whole text with a byte-level BPE vocabulary, and decode it again.

    Texts are split by the vocabulary's pattern, and each distinct word is merged on its own.  For the ``FREQUENT_WORDS`` most frequent
    ones a fold of Spark's array functions does this once; a task merges the others when it meets them, with a heap.  No text is shuffled.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the bytes that the ids decode to) and, if asked for, ``ids``.
    A null or empty text has no tokens.  Special tokens are ordinary text.  Repeated rows are encoded each time.
    """
    ranks = read_ranks(rank_file)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast((frequent_words(rows.select("text"), rank_lookup(ranks)), ranks))
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), *[pa.list_(pa.int32())] * with_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, places = regex.compile(SPLIT_PATTERN).findall, WordIds(*known.value)
        for batch in batches:
            text = batch.column("text")
            for first, end in row_slices(text_bytes(text)[1], SLICE_BYTES):
                out = []
                for doc_id, value in zip(batch.column("doc_id").slice(first, end - first).to_pylist(), text.slice(first, end - first)):
                    own = list(map(places.__getitem__, split(value.as_py() or "")))
                    ids = ",".join(map(places.ids.__getitem__, own))
                    decoded = b"".join(map(places.decoded.__getitem__, own))
                    out.append((doc_id, sum(map(places.sizes.__getitem__, own)), hashlib.sha256(ids.encode()).hexdigest(),
                                hashlib.sha256(decoded).hexdigest(), *([np.fromstring(ids, np.int32, sep=",") if ids else []] if with_ids else [])))
                    if len(places) > HELD_WORDS:
                        places.forget()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


def encoded_documents_at(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(documents_at(spark, root), rank_file, with_ids=False)
