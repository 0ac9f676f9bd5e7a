"""Exports and reports whose tasks must stay small when tables are large."""

from __future__ import annotations

import os

from epistar.plans.quality import duplicate_rows_report
from epistar.sinks.files import list_data_files
from epistar.sources import catalog


def test_exports_get_more_files_with_more_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_A_FILE", 100)
    folder = os.path.join(scratch, "csv")
    catalog.write_delimited(spark.range(1000), folder, True, 2)
    sizes = [spark.read.csv(f, header=True).count() for f in list_data_files(spark, folder)]
    assert sum(sizes) == 1000 and max(sizes) <= 100


def test_rows_are_counted_by_short_keys(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "", float("nan")), ("a", "", float("nan")), ("", "a", None), (None, None, None)]
    report = duplicate_rows_report({"t": spark.createDataFrame(rows, "a string, `b.c` string, d double")})
    assert [tuple(r) for r in report.collect()] == [("t", 7, 5, 2)]
    assert "hashpartitioning(_a" in report._jdf.queryExecution().executedPlan().toString()
