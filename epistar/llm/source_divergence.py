"""How much the vocabulary of a language differs between the sources of its documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.llm.common import checkpointed, documents_at

HELD_TERMS = 400_000  # different terms that a task counts before it passes them on
BLOCK_TERMS = 4096  # terms whose counts are run-length encoded together

# Bytes of a term: ASCII letters and all bytes of other characters.  A-Z become a-z, everything else separates.
_IN_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
COUNTED_SQL = "lang string, source string, term string, n long, docs long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in the groups of a partition; the empty term stands for the group itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms, pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=COUNTED)
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (lang, source) not in counts:
                counts[lang, source] = Counter({b"": 0}), Counter()
            n, docs = counts[lang, source]
            own, before = Counter(text.encode().translate(_IN_TERMS).split()), len(n)
            n.update(own)
            docs.update(own.keys())
            held += len(n) - before
            if held > HELD_TERMS:
                yield from passed_on()
                held = 0
    yield from passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 (count + 2) / (total + 2 terms))``, exact: three decimal digits at a time, as in long division."""
    whole = total + 2 * terms
    rest, digits = count + 2, F.lit(0).cast("long")
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + F.call_function("div", rest, whole), rest % whole
    return digits + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


RUNS = pa.schema([("lang", pa.string()), ("block", pa.string()), ("source", pa.string()), ("ends", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
RUNS_SQL = "lang string, block string, source string, ends array<long>, counts array<long>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a partition's terms, already in order, into blocks, and run-length encode the counts of every source that a block has.

    A source of null stands for the block as a whole, which is one run of zeros for all other sources.
    """
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        cuts = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]] + [len(langs)]
        for first, end in zip(cuts, cuts[1:]):
            for start in range(first, end, BLOCK_TERMS):
                counts = batch.column("counts").slice(start, min(BLOCK_TERMS, end - start))
                size, name = len(counts), batch.column("term")[start].as_py()
                rows = np.repeat(np.arange(size), np.diff(counts.offsets.to_numpy()))
                held = counts.flatten()
                sources, n = held.field("source").dictionary_encode(), held.field("n").to_numpy()
                codes, out = sources.indices.to_numpy(), [(langs[first], name, None, [size], [0])]
                for code, source in enumerate(sources.dictionary.to_pylist()):
                    column = np.zeros(size, np.int64)
                    column[rows[codes == code]] = n[codes == code]
                    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, size)
                    out.append((langs[first], name, source, ends, column[ends - 1]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), RUNS.types)], schema=RUNS)


def run_divergence(ends: np.ndarray, p: np.ndarray, other_ends: np.ndarray, q: np.ndarray) -> int:
    """The summed divergence of two run-length encoded columns: between two borders it is the same for every term."""
    cuts = np.union1d(ends, other_ends)
    p, q = p[np.searchsorted(ends, cuts)], q[np.searchsorted(other_ends, cuts)]
    return int(((p - q) ** 2 // (p + q) * np.diff(cuts, prepend=0)).sum())


def _pairs(table: pa.Table) -> pa.Table:
    """What one block of terms adds to the divergence of each pair of sources, the later name first in every block."""
    table = table.sort_by("source")
    sources = table["source"].to_pylist()
    ends, shares = ([np.array(x.values) for x in table[name]] for name in ("ends", "shares"))
    out = [(sources[i], sources[j], run_divergence(ends[i], shares[i], ends[j], shares[j])) for i in range(len(sources)) for j in range(i)]
    a, b, value = zip(*out) if out else ((), (), ())
    return pa.table([pa.repeat(table["lang"][0], len(a)), pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(value, pa.int64())],
                    ["lang", "source", "other", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text_column: str = "text") -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` of its documents contain.

    Terms are runs of letters and non-ASCII characters; A-Z count as a-z.  A group is a language and a source.  Its share ``p`` of a term is
    smoothed by two occurrences and scaled to 10^9, and two shares diverge by ``floor((p - q)^2 / (p + q))``.  All numbers are whole and exact.

    1. Terms are counted, first within tasks, then for each language, source and term.
    2. The kept terms are put in an order that brings equal counts together, and every source's counts become runs.
    3. For two sources the borders of their runs are merged; one divergence times the length serves all terms in between.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Rows of part ``pair`` compare a source with every ``item``, another
    source of the language; those of part ``term`` list the ``top_terms`` terms that a source uses more than its language, by their divergence.
    Higher values come first, ties in order of the item.  Null texts, languages and sources count as empty; repeated rows count each time.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in (("lang", "lang"), ("source", "source"), (text_column, "text"))])
    counted = rows.mapInArrow(_count, COUNTED_SQL).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = checkpointed(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"),
    ).where((F.col("docs") >= least_docs) | (F.col("term") == "")))
    kept = by_term.where("term != ''")
    single = kept.select("lang", "term", "total", F.inline("counts"))

    # Every group has a row with the empty term, so groups without any kept term are there too.
    language = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    sums = single.groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = checkpointed(
        by_term.where("term = ''").select("lang", F.inline("counts")).select("lang", "source")
        .join(language, "lang", "left").join(sums, ["lang", "source"], "left").na.fill(0, ["terms", "lang_n", "group_n"]))

    runs = checkpointed(kept.repartitionByRange("lang", "counts", "term").sortWithinPartitions("lang", "counts", "term").select(
        "lang", "term", "counts").mapInArrow(_runs, RUNS_SQL))
    blocks = runs.where("source IS NULL").select("lang", "block", F.col("ends").alias("whole"), F.col("counts").alias("none"))
    columns = groups.join(blocks, "lang").join(runs, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", F.coalesce("ends", "whole").alias("ends"),
        F.transform(F.coalesce("counts", "none"), lambda n: _share(n, F.col("group_n"), F.col("terms"))).alias("shares"))
    half = columns.groupBy("lang", "block").applyInArrow(_pairs, "lang string, source string, other string, value long")
    half = half.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = half.unionByName(half.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    others = groups.select("lang", F.col("source").alias("other"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != other").join(both, ["lang", "source", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    p, q = _share(F.col("n"), F.col("group_n"), F.col("terms")), _share(F.col("total"), F.col("lang_n"), F.col("terms"))
    terms = single.where("n > 0").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_at(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(documents_at(spark, root))
