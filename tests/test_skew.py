"""A key holding most rows: results stay exact and partial aggregation precedes every shuffle."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from epistar.plans import cases, registry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_place_is_collapsed_before_its_window(spark):
    # Made-up reports: one place repeats the same few days thousands of times; others report once a day.
    rows = [("2020-03-0%d" % (i % 5 + 1), "SP", "Hot", "city", 1, 10 * (i % 5) + 1, 0) for i in range(6000)]
    rows += [("2020-03-0%d" % d, "RJ", f"C{p}", "city", 100 + p, d * p, None) for p in range(20) for d in range(1, 6)]
    df = spark.createDataFrame(
        rows, "date string, state string, city string, place_type string, city_ibge_code bigint, confirmed bigint, deaths bigint"
    ).repartition(8)
    out = cases.daily_new_cases_by_place(df)
    text = plan(out)
    assert text.index("partial_max") > text.index("Exchange hashpartitioning(state")
    hot = {r.date: (r.confirmed, r.new_confirmed) for r in out.where("city_ibge_code = 1").collect()}
    assert hot == {dt.date(2020, 3, d): (10 * (d - 1) + 1, 1 if d == 1 else 10) for d in range(1, 6)}
    assert out.count() == 5 + 20 * 5


def test_hot_registry_cell_keeps_only_its_latest_row(spark):
    # Made-up extractions: one cell receives thousands of them, with growing totals.
    t0 = dt.datetime(2020, 5, 2)
    rows = [("2020-05-01", "SP", 1, i, t0 + dt.timedelta(hours=i)) for i in range(5000)]
    rows += [("2020-05-0%d" % d, "RJ", 2, d, t0) for d in range(1, 9)]
    df = spark.createDataFrame(rows, "date string, state string, deaths_covid19 bigint, deaths_total_2020 bigint, extracted_at timestamp_ntz")
    out = registry.latest_revision(df.repartition(8))
    assert "partial_max" in plan(out)
    got = Counter((r.date, r.state, r.deaths_total_2020) for r in out.collect())
    assert got[("2020-05-01", "SP", 4999)] == 1 and sum(got.values()) == 9
