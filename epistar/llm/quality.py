"""Text quality by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import documents_at, held_out, text_bytes

CHUNK, WIDTH, FILTERS, HIDDEN = 256, 6, 16, 16
SAMPLE_DOCS, CUTS = 8000, 4  # labelled documents to learn from at most, and pieces taken from each
SPAN = CHUNK + WIDTH - 1


def pooled(data: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in every row of ``data``, and where it was."""
    n = data.shape[1] - WIDTH + 1
    response = filters[0][data[:, :n]]
    for tap in range(1, WIDTH):
        response += filters[tap][data[:, tap:tap + n]]
    where = response.argmax(1)
    return np.take_along_axis(response, where[:, None], 1)[:, 0], where


def chunks_of(data: np.ndarray) -> np.ndarray:
    """A whole text as rows of bytes that overlap by the filters' reach; its end is filled with zeros."""
    n = max(1, -(-(len(data) - WIDTH + 1) // CHUNK))
    full = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
    full[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(full, SPAN)[::CHUNK]


def logits(features: np.ndarray, model: dict) -> np.ndarray:
    return np.tanh(features @ model["inner"] + model["inner_bias"]) @ model["outer"] + model["outer_bias"]


def train(data: np.ndarray, labels: np.ndarray, steps: int = 4000, batch: int = 64, seed: int = 5) -> dict:
    """Fit filters and the two dense layers to labelled rows of ``SPAN`` bytes with Adam."""
    rng = np.random.default_rng(seed)
    model = {
        "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "inner": rng.normal(0, 0.3, (FILTERS, HIDDEN)),
        "inner_bias": np.zeros(HIDDEN), "outer": rng.normal(0, 0.3, HIDDEN), "outer_bias": np.zeros(()),
    }
    model = {k: np.asarray(v, np.float32) for k, v in model.items()}
    if not len(data) or labels.min() == labels.max():
        model["outer"] *= 0
        share = float(labels.mean()) if len(data) else 0.5
        model["outer_bias"] = np.float32(np.log((share + 0.01) / (1.01 - share)))
        return model
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    groups = [np.flatnonzero(labels == x) for x in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(g, batch // 2) for g in groups])  # both labels alike often
        x, y = data[rows], labels[rows]
        features, where = pooled(x, model["filters"])
        hidden = np.tanh(features @ model["inner"] + model["inner_bias"])
        error = (1 / (1 + np.exp(-(hidden @ model["outer"] + model["outer_bias"]))) - y).astype(np.float32) / batch
        inner = error[:, None] * model["outer"] * (1 - hidden ** 2)
        back = inner @ model["inner"].T
        grads = {"outer": hidden.T @ error, "outer_bias": error.sum(), "inner": features.T @ inner, "inner_bias": inner.sum(0),
                 "filters": np.zeros_like(model["filters"])}
        each = np.arange(FILTERS)
        for tap in range(WIDTH):
            np.add.at(grads["filters"][tap], (np.take_along_axis(x, where + tap, 1), each), back)
        rate = 0.01 * min(1.0, 2 - 2 * step / steps + 0.02)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model[k] = (model[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample_docs: int = SAMPLE_DOCS) -> dict:
    """Train on ``sample_docs`` labelled documents at most, chosen by a hash of their identifier."""
    chosen = (
        labels.where("quality IN (0, 1)").select(id_column, "quality")
        .orderBy(F.xxhash64(id_column), id_column).limit(sample_docs)
    )
    text = F.coalesce(F.col(text_column), F.lit(""))
    room = F.greatest(F.char_length(text) - SPAN, F.lit(0)) + 1
    cuts = F.transform(F.sequence(F.lit(1), F.lit(CUTS)), lambda i: F.substring(
        text, (F.pmod(F.xxhash64(F.col(id_column), i), room) + 1).cast("int"), F.lit(SPAN)))
    rows = docs.select(id_column, text_column).join(chosen, id_column).select(F.col(id_column).alias("id"), "quality", F.explode(F.array_distinct(cuts)).alias("cut")).toPandas()
    rows = rows.sort_values(["id", "cut"])
    data = np.zeros((len(rows), SPAN), np.uint8)
    for row, cut in zip(data, rows["cut"]):
        part = np.frombuffer(cut.encode(), np.uint8)[:SPAN]
        row[:len(part)] = part
    return train(data, rows["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that a text is good: ``doc_id`` and ``score``.

    Every chunk of the whole text is read by all filters, whose strongest responses give the
    chunk a log-odds; their mean over the text becomes the probability.  A null or empty text is scored as one blank chunk.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = np.zeros(batch.num_rows)
            for row in range(batch.num_rows):
                rows = chunks_of(data[offsets[row]:offsets[row + 1]])
                odds = [logits(pooled(rows[i:i + 64], model["filters"])[0], model) for i in range(0, len(rows), 64)]
                scores[row] = 1 / (1 + np.exp(-np.concatenate(odds).mean()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def document_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out quarter."""
    docs, labels = documents_at(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    scores = score_quality(docs, learn_quality(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
