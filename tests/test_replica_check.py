"""Differences between a table and its replica, on rows made up for the test."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epistar.jobs.replica_check import differing_parts, replica_differences, rows_to_compare, table_digests

SCHEMA = "day string, place string, n int, missing_since date"


@pytest.fixture(scope="module")
def table(spark):
    rows = [(f"2020-03-{i % 28 + 1:02d}" if i % 50 else None, "ab"[i % 2] if i % 7 else None, i // 3, None) for i in range(6000)]
    return spark.createDataFrame(rows + rows[:100], SCHEMA)


def test_finds_exactly_the_changes(spark, scratch, table):
    rows = [tuple(r) for r in table.collect()]
    changed = list(rows)
    changed[10] = (changed[10][0], None, changed[10][2], None)
    changed[11] = (None, *changed[11][1:])
    del changed[500:503]
    changed += [rows[40]] * 2 + [("new", "", None, None)]
    found = replica_differences(table, spark.createDataFrame(changed, SCHEMA).repartition(5), ["day"], f"{scratch}/{uuid.uuid4().hex}")
    before, after = Counter(rows), Counter(changed)
    want = {r: (max(before[r] - after[r], 0), max(after[r] - before[r], 0)) for r in before | after if before[r] != after[r]}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == want


def test_equal_tables_and_empty_ones(spark, scratch, table):
    assert replica_differences(table, table.repartition(7), ["day"], f"{scratch}/same").count() == 0
    assert replica_differences(table, table.where("false"), ["day"], f"{scratch}/none").agg(F.sum("missing")).first()[0] == 6100


def test_only_rows_of_differing_parts_are_compared(table):
    replica = table.withColumn("n", F.when((F.col("n") == 77) & (F.col("day") == "2020-03-09"), -1).otherwise(F.col("n")))
    changed = table.exceptAll(replica).count()
    parts = differing_parts(table_digests(table, ["day"]), table_digests(replica, ["day"]))
    assert 0 < parts.count() <= 2 * changed
    assert rows_to_compare(table, ["day"], parts).count() < 6100 / 28 / 10
