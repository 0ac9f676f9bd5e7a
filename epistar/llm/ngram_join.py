"""Similarity join of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed, documents_at, numbered, row_slices, scrambled, text_bytes, without_numbers, words_in
from epistar.llm.components import connected

CHUNK_BYTES = 2 << 20
PART_DOCS = 4000  # documents for each part of the n-gram counts
COMMON, COMMON_KEPT = 16, 500_000  # n-grams in so many sets are put last in the order; the most frequent of them, at most
BLOCK = 256  # documents on each side of a tile
SIGNATURE_BITS = 512


def ngram_sets(text: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams; a text with fewer words counts as one."""
    data, offsets = text_bytes(text)
    for first, end in row_slices(offsets, CHUNK_BYTES):
        own = offsets[first:end + 1] - offsets[first]
        _, _, words, bounds = words_in(data[offsets[first]:offsets[end]], own, lower=True)
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for i in range(n):
            grams += words[i:i + len(grams)] * np.uint64(2 * i + 3) ** np.uint64(9)
        grams = scrambled(grams)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                yield scrambled(np.array([sum(int(w) * (2 * i + 3) ** 11 for i, w in enumerate(words[a:b])) % 2 ** 64], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _short(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts an n-gram, and 32 more of its bits: enough to count, as a chance match only keeps a set for longer."""
    return (grams % np.uint64(parts)).astype(np.int64) << 32 | (grams >> np.uint64(32)).astype(np.int64)


# A batch of documents is known by its first identifier.
DEALT = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("data", pa.binary())])
COUNTED = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("ids", pa.binary()), ("data", pa.binary()), ("gram", pa.int64()), ("sets", pa.int64())])


def _dealer(n: int, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of n-grams for each part, and one of facts about the documents (part -1)."""
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = list(ngram_sets(batch.column("text"), n))
            ids, sizes = batch.column("doc_id").to_numpy(), np.array([len(s) for s in sets])
            keys, docs = _short(np.concatenate(sets), parts), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(keys >> 32, kind="stable")
            keys, docs = keys[order], docs[order]
            cuts = np.searchsorted(keys >> 32, np.arange(parts + 1))
            sums = np.array([[int(s.sum()), int(scrambled(s).sum())] for s in sets], np.uint64).view(np.int64)
            rows = [(-1, ids[0], ids.tobytes(), b"", np.column_stack([sizes, sums]).astype(np.int64).tobytes())]
            for part in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[part], cuts[part + 1])
                inside, counts = np.unique(docs[own], return_counts=True)
                rows.append((int(part), ids[0], ids[inside].tobytes(), counts.astype(np.int32).tobytes(), keys[own].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), DEALT.types)], schema=DEALT)

    return deal


def _count(key: tuple, table: pa.Table) -> pa.Table:
    """How many n-grams of each document are in other documents too, packed by batch, and which n-grams are common."""
    part = key[0].as_py()
    if part < 0:
        return pa.table([table["part"], table["batch"], table["ids"], table["data"], *[pa.nulls(table.num_rows, pa.int64())] * 2], schema=COUNTED)
    counts = [np.frombuffer(x.as_py(), np.int32) for x in table["counts"]]
    grams, place, times = np.unique(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["data"]]),
                                    return_inverse=True, return_counts=True)
    sizes = np.concatenate(counts)
    shared = np.add.reduceat((times[place] > 1).astype(np.int64), np.cumsum(sizes) - sizes)
    packed = [x.tobytes() for x in np.split(shared, np.cumsum([len(c) for c in counts])[:-1])]
    common = np.flatnonzero(times >= COMMON)
    none = lambda kind: pa.nulls(len(common), kind)
    by_batch = pa.table([table["part"], table["batch"], table["ids"], pa.array(packed, pa.binary()), *[pa.nulls(len(packed), pa.int64())] * 2], schema=COUNTED)
    frequent = pa.table([none(pa.int32()), none(pa.int64()), none(pa.binary()), none(pa.binary()),
                         pa.array(grams[common].astype(np.int64) | part << 32), pa.array(times[common])], schema=COUNTED)
    return pa.concat_tables([by_batch, frequent])


def _facts(table: pa.Table) -> pa.Table:
    """One row for each document of a batch: the size and two sums of its set, and how much of it is shared."""
    parts = table["part"].to_numpy()
    ids, data = ([np.frombuffer(x.as_py(), np.int64) for x in table[name]] for name in ("ids", "data"))
    whole = np.flatnonzero(parts < 0)
    docs, facts = np.concatenate([ids[i] for i in whole]), np.concatenate([data[i] for i in whole]).reshape(-1, 3)
    docs, first = np.unique(docs, return_index=True)
    shared = np.zeros(len(docs), np.int64)
    for i in np.flatnonzero(parts >= 0):
        np.add.at(shared, np.searchsorted(docs, ids[i]), data[i])
    return pa.table([docs, *facts[first].T, shared], ["doc_id", "size", "sum1", "sum2", "shared"])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One bitmap for each set: a bit for every hashed n-gram."""
    bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
    for row, grams in zip(bits, sets):
        row[(grams % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _linker(n: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Links between the two sides of a tile that join what was not joined before."""
        ids, sizes, side = (table[name].to_numpy() for name in ("doc_id", "size", "side"))
        order = np.lexsort((ids, side))
        ids, sizes, side = ids[order], sizes[order], side[order]
        sets = list(ngram_sets(table["text"].take(order).combine_chunks(), n))
        marks = _signatures(sets)
        held = np.bitwise_count(marks).sum(1).astype(np.int64)
        root, found = np.arange(len(ids)), []
        last = len(ids) if side[-1] == 0 else int(np.searchsorted(side, 1))
        for i in range(last):
            others = np.arange(max(i + 1, 0 if side[-1] == 0 else last), len(ids))
            others = others[root[others] != root[i]]
            # Set bits that only one side has stand for at least as many n-grams that only that side has.
            both = np.bitwise_count(marks[others] & marks[i]).sum(1).astype(np.int64)
            most = np.minimum(sizes[i] - (held[i] - both), sizes[others] - (held[others] - both))
            for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
                if root[j] != root[i]:
                    overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                        found.append((ids[i], ids[j]))
                        root[root == root[j]] = root[i]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), ()))], ["a", "b"])

    return link


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Every link counts; none is estimated.

    1. N-grams are counted.  A set of which more than the tolerated share is found nowhere else has no partner and is done.
    2. Each remaining set gives its rarest n-grams, enough for any partner to share one.  Sets
       that share one, at sizes that allow a link, come into one cluster.
    3. A cluster's sets, in order of size, are cut into blocks.  Pairs of blocks whose sizes allow a link are tiles.
       In a tile, bitmaps bound each overlap from above; where the bound allows a link, the sorted sets are intersected.

    Equal sets are compared once.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest identifier that links
    reach.  A text without words, or null, has no n-grams and stays alone; one with fewer words than ``n`` has
    one n-gram, all its words.  Letters A-Z count as lower case.  Rows that share an identifier or have none are compared like
    any others; a group of rows without one is named by a number above all identifiers.
    """
    rows, count, top = numbered(docs, id_column, text_column)
    parts = max(8, -(-count // PART_DOCS))
    dealt = rows.mapInArrow(_dealer(n, parts), "part int, batch long, ids binary, counts binary, data binary")
    counted = checkpointed(dealt.groupBy("part").applyInArrow(
        _count, "part int, batch long, ids binary, data binary, gram long, sets long"))
    facts = checkpointed(
        counted.where("gram IS NULL").groupBy("batch").applyInArrow(_facts, "doc_id long, size long, sum1 long, sum2 long, shared long")
        .groupBy("doc_id").agg(F.max_by(F.struct("size", "sum1", "sum2", "shared"), "size").alias("facts")).select("doc_id", "facts.*")
    )
    same_set = ["size", "sum1", "sum2"]
    firsts = facts.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.max("shared").alias("shared"))
    firsts = checkpointed(firsts)
    # The bounded list of common n-grams only sets an order, so what it leaves out costs time but no link.
    common = counted.where("gram IS NOT NULL").orderBy(F.desc("sets"), "gram").limit(COMMON_KEPT).select("gram", "sets").toPandas().sort_values("gram")
    frequent = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(), common["sets"].to_numpy()))

    def rare_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        for batch in batches:
            sets, rarest = list(ngram_sets(batch.column("text"), n)), []
            for grams in sets:
                short = _short(grams, parts)
                at = np.minimum(np.searchsorted(known, short), max(0, len(known) - 1))
                often = np.where(known[at] == short, times[at], 0) if len(known) else np.zeros(len(grams))
                enough = len(grams) - -(-percent * len(grams) // 100) + 1
                rarest.append(grams[np.lexsort((grams, often))[:enough]].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "size", "rarest"])

    open_sets = firsts.where(F.col("shared") * 100 >= F.col("size") * percent).select(F.col("first_id").alias("doc_id"))
    sets = checkpointed(rows.join(open_sets, "doc_id").mapInArrow(rare_first, "doc_id long, size long, rarest array<long>"))
    by_size = Window.partitionBy("gram").orderBy("size", "doc_id")
    chains = (
        sets.select("doc_id", "size", F.explode("rarest").alias("gram"))
        .select("doc_id", "size", F.lag("doc_id").over(by_size).alias("b"), F.lag("size").over(by_size).alias("smaller"))
        .where(F.col("smaller") * 100 >= F.col("size") * percent).select(F.col("doc_id").alias("a"), "b")
    )
    clusters = connected(chains)
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())
    members = sets.select("doc_id", "size").join(clusters.withColumnRenamed("id", "doc_id"), "doc_id")
    place = F.row_number().over(Window.partitionBy("component").orderBy("size", "doc_id"))
    members = checkpointed(members.withColumn("block", F.floor((place - 1) / BLOCK).cast("int")))
    blocks = members.groupBy("component", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    right = blocks.select("component", F.col("block").alias("other"), F.col("least").alias("least2"))
    tiles = blocks.join(right, "component").where((F.col("other") >= F.col("block")) & (F.col("most") * 100 >= F.col("least2") * percent))
    sides = F.when(F.col("block") == F.col("other"), F.array(F.struct(F.col("block").alias("block"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("block").alias("block"), F.lit(0).alias("side")), F.struct(F.col("other").alias("block"), F.lit(1).alias("side"))))
    tiles = tiles.select("component", F.struct("component", "block", "other").alias("tile"), F.inline(sides))
    # Texts take less room than their hashed n-grams, so the tiles get those.
    work = members.join(tiles, ["component", "block"]).select("doc_id", "size", "tile", "side").join(rows.select("doc_id", "text"), "doc_id")
    groups = connected(work.groupBy("tile").applyInArrow(_linker(n, percent), "a long, b long"))

    named = firsts.select(*same_set, "first_id").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    if top is not None:
        # The numbers of the rows have done their work; a group is named by its smallest identifier.
        facts = facts.join(rows.select("doc_id", "own_id"), "doc_id").withColumn("doc_id", F.col("own_id"))
        least = facts.where("size > 0").groupBy(*same_set).agg(F.min("own_id").alias("own_id"))
        named = named.join(least, same_set)
        named = named.join(named.groupBy("component_id").agg(F.min("own_id").alias("least")), "component_id").select(
            *same_set, F.col("least").alias("component_id"))
    return without_numbers(facts.join(named, same_set, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), top)


def similar_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return similar_documents(documents_at(spark, root))
