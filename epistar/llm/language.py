"""Language identification with labelled spans for mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import documents_at, held_out, row_slices, text_bytes

LETTERS_END = 0x34000  # no letter lies above; the last code point below is none either
BINS = 1 << 17  # hashed three-letter sequences
PATH_BYTES = 6 << 20  # text whose words are labelled together
SWITCH_PENALTY = 12.0  # in log probability; a word or two of another language do not make a span

# First code point of each script's block, and the script that starts there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x34000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_AT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def _letters() -> np.ndarray:
    """For each code point below ``LETTERS_END`` its lower-case form if it is a letter, else 0."""
    table = np.zeros(LETTERS_END, np.uint32)
    for point in range(LETTERS_END):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def words_of(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions where words start, the letters' bins in order, and the first of them in each word.

    A word is a run of letters; a bin stands for a letter with its two neighbours.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = letters[np.minimum(points, LETTERS_END - 1)]
    at = np.flatnonzero(padded)
    if not len(at):
        return at, at, at
    mixed = padded[at - 1] * np.uint32(0x9E3779B1) + padded[at] * np.uint32(0x85EBCA77) + padded[at + 1] * np.uint32(0xC2B2AE3D)
    first = np.flatnonzero(padded[at - 1] == 0)
    return at[first] - 1, (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(15), first


def _word_scripts(text: str, starts: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)[starts]
    return _SCRIPT_AT[np.searchsorted(_STARTS, points, "right") - 1]


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict:
    """Letter-sequence counts and scripts of each language, from all rows with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = _letters(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                starts, bins, _ = words_of(text, letters)
                total = sums.setdefault(lang, np.zeros(BINS + len(SCRIPT_NAMES), np.int64))
                np.add.at(total, bins, 1)
                total[BINS:] += np.bincount(_word_scripts(text, starts), minlength=len(SCRIPT_NAMES))
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bin", "n"])

    rows = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    # At most BINS rows for each language, whatever the corpus.
    counts = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BINS + len(SCRIPT_NAMES), len(langs)))
    table[counts["bin"], np.searchsorted(langs, counts["lang"])] = counts["n"]
    seen, scripts = table[:BINS], table[BINS:]
    scores = np.log(seen + 0.5) - np.log(seen.sum(0) + 0.5 * BINS) if langs else seen
    return {"langs": langs, "scores": scores.astype(np.float32), "writes": scripts > 0.01 * scripts.sum(0)}


def best_path(scores: np.ndarray, ends: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over the word scores of many texts at once: the language of every word.

    ``ends`` closes each text's words.  Texts advance together, longest first, so a step costs one operation for all.
    """
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    back = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    stay = np.arange(scores.shape[1])
    path = np.zeros(len(scores), np.int64)
    state = np.zeros((int(np.count_nonzero(sizes)), scores.shape[1]), np.float32)
    alive = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    for step, n in enumerate(alive):
        at = starts[:n] + step
        if step:
            now = state[:n]
            top = now.argmax(1)
            moved = (now[np.arange(n), top] - penalty)[:, None]
            switch = now < moved
            back[at] = np.where(switch, top[:, None], stay)
            state[:n] = np.where(switch, moved, now) + scores[at]
        else:
            state[:n] = scores[at]
    for step in range(len(alive) - 1, -1, -1):
        n, longer = alive[step], alive[step + 1] if step + 1 < len(alive) else 0
        at = starts[:n] + step
        path[at[longer:]] = state[longer:n].argmax(1)
        path[at[:longer]] = back[at[:longer] + 1, path[at[:longer] + 1]]
    return path


def identify_languages(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text",
                       penalty: float = SWITCH_PENALTY, id_type: str = "long") -> DataFrame:
    """Label each whole text with its main language, and each stretch of it with its own.

    A word's script leaves only the languages that use it; letter sequences score those, and
    a Viterbi path with a penalty for each change of language joins the words into spans.

    Returns ``doc_id``, ``lang_pred`` (the language with the most letters, the first by name of
    equals), ``score`` (its share of all letters) and ``spans``: ``start`` (position of the span's first character) and ``lang``.
    A text that is null or has no letter is ``und`` with score 0 and no spans, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label_texts(text: pa.Array, letters: np.ndarray) -> Iterator[tuple]:
        langs, table, writes = (shared.value[k] for k in ("langs", "scores", "writes"))
        scores, starts, sizes, ends = [], [], [], []
        for value in text:
            value = value.as_py() or ""
            at, bins, heads = words_of(value, letters)
            ends.append(len(at) if langs else 0)
            if ends[-1]:
                allowed = writes[_word_scripts(value, at)]
                word = np.add.reduceat(table[bins], heads, axis=0)
                word[~allowed & allowed.any(1)[:, None]] -= 1000
                scores.append(word)
                starts.append(at.astype(np.int32))
                sizes.append(np.diff(np.append(heads, len(bins))).astype(np.int32))
        ends = np.cumsum(ends)
        if scores:
            path = best_path(np.concatenate(scores), ends, penalty)
            starts, sizes = np.concatenate(starts), np.concatenate(sizes)
        begin = 0
        for end in ends:
            if end == begin:
                yield "und", 0.0, []
                continue
            own = path[begin:end]
            share = np.bincount(own, sizes[begin:end], len(langs))
            turns = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            yield langs[share.argmax()], float(share.max() / share.sum()), [
                {"start": int(starts[begin + t]), "lang": langs[own[t]]} for t in turns]
            begin = end

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        kinds = [pa.string(), pa.float64(), pa.list_(pa.struct([("start", pa.int64()), ("lang", pa.string())]))]
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, end in row_slices(offsets, PATH_BYTES):
                part = batch.slice(first, end - first)
                columns = zip(*label_texts(part.column("text"), letters))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                    ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_column).cast(id_type).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(label, f"doc_id {id_type}, lang_pred string, score double, spans array<struct<start: long, lang: string>>")


def document_languages_at(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from all documents but the held-out quarter."""
    docs = documents_at(spark, root)
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
