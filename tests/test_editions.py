"""A stored series follows a newly published edition and reports what changed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epistar.jobs.incremental import apply_edition

SCHEMA = "state string, city_ibge_code bigint, date string, deaths bigint, city string"
STORED = [("SP", 1, "d1", 5, "A"), ("SP", None, "d1", None, "B"), ("SP", None, "d2", 1, "B"), ("RJ", 2, "d1", 1, "C")]
EDITION = [("SP", 1, "d1", 6, "a"), ("SP", None, "d1", None, "B"), ("SP", None, "d2", None, "B"), ("RJ", 2, "d2", 1, "C")]


def test_differences_are_applied_once(spark, scratch):
    folder = os.path.join(scratch, "series")
    spark.createDataFrame(STORED, SCHEMA).write.parquet(folder)
    edition = spark.createDataFrame(EDITION, SCHEMA)
    changes = apply_edition(spark, folder, edition)
    assert sorted(map(tuple, changes.collect()), key=repr) == [
        ("RJ", 2, "d1", "removed", None),
        ("RJ", 2, "d2", "added", None),
        ("SP", 1, "d1", "changed", ["city", "deaths"]),
        ("SP", None, "d2", "changed", ["deaths"]),
    ]
    assert sorted(map(tuple, spark.read.parquet(folder).collect()), key=repr) == sorted(EDITION, key=repr)
    assert apply_edition(spark, folder, edition).isEmpty()


def test_failure_keeps_the_stored_edition(spark, scratch):
    folder = os.path.join(scratch, "series")
    spark.createDataFrame(STORED, SCHEMA).write.parquet(folder)
    broken = spark.createDataFrame(EDITION, SCHEMA).withColumn("deaths", F.raise_error(F.lit("unreadable")).cast("bigint"))
    with pytest.raises(Exception, match="unreadable"):
        apply_edition(spark, folder, broken)
    assert sorted(map(tuple, spark.read.parquet(folder).collect()), key=repr) == sorted(STORED, key=repr)
