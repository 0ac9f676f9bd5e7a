"""Token totals kept up to date by signed changes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.common import documents_at, work_folder
from epistar.sinks.files import path_exists

# How the published rank files expect text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
COUNTS_SQL = "source string, lang string, tokenizer string, documents long, tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens``.

    A null text has no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            tokens = np.fromiter((len(encoding.encode_ordinary(x.as_py() or "")) for x in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(tokens)], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.col(text_column).alias("text"))
    name = os.path.basename(rank_file).rpartition(".")[0]
    return rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "tokens")


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """The change of the totals when the rows ``before`` give way to the rows ``after``.

    New documents come in ``after`` alone, deleted ones in ``before`` alone, and revised
    ones in both.  Old rows count with the sign -1, so the change is a plain sum and needs no join.
    """
    signed = [df.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    if not signed:
        raise ValueError("give the rows before the change, after it, or both")
    both = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return both.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))


def commit(ledger: str, batch_id: str, delta: DataFrame) -> None:
    """Store the change of one batch.  Committing a batch again replaces it, so nothing counts twice.

    Each attempt is one new file that appears when it is complete, and only a batch's latest attempt counts.  If one fails, the one before it stays.
    """
    if not batch_id or not all(c.isalnum() or c in "-_." for c in batch_id):
        raise ValueError(f"a batch id has letters, digits, '-', '_' and '.' only: {batch_id!r}")
    spark, attempt = delta.sparkSession, 1
    if path_exists(spark, ledger):
        attempt += _attempts(spark, ledger).where(F.col("batch") == f"b{batch_id}").agg(F.coalesce(F.max("attempt"), F.lit(0))).first()[0]
    # The row without any documents shows an attempt that changes nothing.
    nothing = spark.createDataFrame([(None, None, None, 0, 0)], COUNTS_SQL)
    delta.select(*nothing.columns).unionByName(nothing).coalesce(1).write.mode("append").parquet(f"{ledger}/batch=b{batch_id}/attempt={attempt}")


def _attempts(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(f"{COUNTS_SQL}, batch string, attempt int").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches.

    Groups whose documents have all been deleted do not appear.
    """
    rows = _attempts(spark, ledger)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (
        rows.join(latest, ["batch", "attempt"], "left_semi")
        .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 OR tokens != 0")
    )


def token_counts_at(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Load all documents into a new ledger as one batch and return its totals."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = work_folder(spark, "token-counts")
    commit(ledger, "initial-load", changes(None, count_tokens(documents_at(spark, root), rank_file)))
    return totals(spark, ledger)
