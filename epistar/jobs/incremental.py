"""Incremental maintenance of stored tables: in-place dedupe, additive upserts, latest-revision merges.

None of these needs a table format with transactions.  Each step is either
a staged replacement of a folder: old contents survive any failure, and
each is safe to repeat after a stop.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.plans.registry import latest_revision
from epistar.plans.star import CASE_MEASURES, fact_covid_cases
from epistar.session import shared_work_dir
from epistar.sinks.files import path_exists, replace_parquet_folder, restore_parquet_folder

log = logging.getLogger(__name__)

FACT_KEYS = ("date_key", "state", "city", "place_type")
BATCHES_COLUMN = "merged_batches"
SERIES_KEY = ("state", "city_ibge_code", "date")


def dedupe_parquet_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a Parquet folder with its distinct rows; return the folder read back.

    Rows equal in every column (NULLs equal, text compared exactly) keep one
    copy.  The rewrite is staged, so the folder holds its complete old
    contents if anything fails.
    """
    restore_parquet_folder(spark, folder)
    rows = replace_parquet_folder(spark.read.parquet(folder).distinct(), folder)
    log.info("%s now holds %s distinct rows", folder, rows)
    return spark.read.parquet(folder)


def merge_case_batch(spark: SparkSession, table_path: str, batch_id: str, reports: DataFrame) -> bool:
    """Merge one batch of case reports into the stored case fact table.

    The table holds one row per key: a stored key's sums grow by the batch's
    sums and new keys appear.  Each row also lists the batches that went into
    it, so facts and record of merged ids change together in one staged
    replacement: a batch interrupted at any point is either merged or not, and
    one already merged is skipped.  The table is bounded by places times report
    dates, however many reports arrive, so rewriting it stays affordable; give
    large batches rather than many small ones.
    Returns True when the batch was merged, False when it was already there.
    """
    batch_id = str(batch_id)
    restore_parquet_folder(spark, table_path)
    facts = fact_covid_cases(reports).withColumn(BATCHES_COLUMN, F.array(F.lit(batch_id)))
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path)
        if not stored.where(F.array_contains(BATCHES_COLUMN, batch_id)).isEmpty():
            log.info("batch %s already merged into %s", batch_id, table_path)
            return False
        facts = stored.unionByName(facts).groupBy(*FACT_KEYS).agg(
            *[F.sum(c).alias(c) for c in CASE_MEASURES],
            F.array_sort(F.flatten(F.collect_list(BATCHES_COLUMN))).alias(BATCHES_COLUMN),
        )
    replace_parquet_folder(facts, table_path)
    return True


def read_case_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored case fact table, one row per key, without its record of merged batches."""
    return spark.read.parquet(table_path).drop(BATCHES_COLUMN)


def merge_latest_revisions(spark: SparkSession, target: str, batch: DataFrame,
                           key: Sequence[str] = ("date", "state")) -> int:
    """Upsert registry extractions so ``target`` keeps only the latest per (date, state).

    A batch row replaces the stored row of its cell when its extraction is
    later (ties to the larger 2020 total); stored rows are never deleted.
    The merge is a max over the union of stored and new rows, so merging the
    same batch twice changes nothing.  The target holds one row per cell,
    bounded by the calendar, so rewriting it per batch stays cheap.  Returns
    the number of stored rows.
    """
    rows = batch.select(*batch.columns)
    restore_parquet_folder(spark, target)
    if path_exists(spark, target):
        rows = spark.read.parquet(target).select(*batch.columns).unionByName(rows)
    return replace_parquet_folder(latest_revision(rows), target)


def edition_changes(stored: DataFrame, edition: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Rows that differ between two editions of a table in which ``key`` names each row once.

    Returns the key, ``change`` (``added``, ``removed`` or ``changed``) and, for
    changed rows, ``changed_columns``: the differing columns in alphabetical
    order.  NULLs are equal, in the key too, and text is compared exactly.
    """
    old = stored.select(F.struct(*edition.columns).alias("old"))
    new = edition.select(F.struct(*edition.columns).alias("new"))
    same_row = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key])
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
        for c in sorted(set(edition.columns) - set(key))
    ]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return old.join(new, same_row, "full").select(
        *[F.coalesce(F.col("new"), F.col("old"))[c].alias(c) for c in key],
        change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"),
    ).where("change IS NOT NULL")


def apply_edition(spark: SparkSession, folder: str, edition: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Bring a stored series up to a newly published edition; return what changed.

    The change feed (see :func:`edition_changes`) is written to the shared
    work folder first, as the stored rows it compares are about to go.  If it
    is empty, the stored files stay untouched; otherwise one staged replacement
    brings in the new edition, so a failure leaves the old one complete.
    """
    restore_parquet_folder(spark, folder)
    feed = shared_work_dir(spark, "edition-changes")
    edition_changes(spark.read.parquet(folder), edition, key).write.parquet(feed)
    changes = spark.read.parquet(feed)
    if changes.isEmpty():
        log.info("%s already holds this edition", folder)
    else:
        replace_parquet_folder(edition, folder)
    return changes
