"""Integrity checks of the daily series on made-up rows with known holes."""

from __future__ import annotations

import datetime as dt

from epistar.plans import registry, series


def test_gap_check_finds_holes(spark):
    d = dt.date
    # Made-up series: place 1 misses 3-4 March, the NULL-code bucket misses 2 March, place 2 is complete.
    rows = [
        ("SP", 1, d(2020, 3, 1)), ("SP", 1, d(2020, 3, 2)), ("SP", 1, d(2020, 3, 5)),
        ("SP", None, d(2020, 3, 1)), ("SP", None, d(2020, 3, 3)),
        ("SP", 2, d(2020, 3, 1)), ("SP", 2, d(2020, 3, 2)), ("SP", 2, d(2020, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "state string, city_ibge_code bigint, date date")
    got = {tuple(r) for r in series.caso_full_gap_free_check(df).collect()}
    assert got == {
        ("SP", 1, d(2020, 3, 3), d(2020, 3, 4), 2),
        ("SP", None, d(2020, 3, 2), d(2020, 3, 2), 1),
    }


def test_corrections_are_spread_back(spark):
    d = dt.date
    # Made-up series: 9 cases were reported on 2 March and corrected to 6 on 4 March.
    rows = [("SP", 1, d(2020, 3, 1), 4, 0), ("SP", 1, d(2020, 3, 2), 9, 1), ("SP", 1, d(2020, 3, 4), 6, 1), ("SP", None, d(2020, 3, 1), 2, 0)]
    df = spark.createDataFrame(
        rows, "state string, city_ibge_code bigint, date date, last_available_confirmed bigint, last_available_deaths bigint")
    assert {tuple(r) for r in series.corrected_daily_series(df).collect()} == {
        ("SP", 1, d(2020, 3, 1), 4, 0, 4, 0, False), ("SP", 1, d(2020, 3, 2), 6, 1, 2, 1, True),
        ("SP", 1, d(2020, 3, 4), 6, 1, 0, 0, False), ("SP", None, d(2020, 3, 1), 2, 0, 2, 0, False),
    }


def test_reporting_triangle_carries_counts_forward(spark):
    ts = dt.datetime
    # Made-up registry: one day extracted in May and July, another only in June.
    rows = [("2020-04-01", "SP", 10, ts(2020, 5, 3)), ("2020-04-01", "SP", 12, ts(2020, 5, 31, 23, 59)),
            ("2020-04-01", "SP", 15, ts(2020, 7, 1)), ("2020-04-02", "SP", 5, ts(2020, 6, 9)), ("2020-06-30", "RJ", 0, ts(2020, 7, 9))]
    df = spark.createDataFrame(rows, "date string, state string, deaths_total_2020 bigint, extracted_at timestamp_ntz")
    assert {tuple(r) for r in registry.registry_reporting_triangle(df).collect()} == {
        ("SP", "2020-04", "2020-05", 1, 12, 0.6), ("SP", "2020-04", "2020-06", 2, 17, 0.85),
        ("SP", "2020-04", "2020-07", 2, 20, 1.0), ("RJ", "2020-06", "2020-07", 1, 0, None),
    }
