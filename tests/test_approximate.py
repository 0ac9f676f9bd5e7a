"""Approximate answers stay within their promised bounds of the exact ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistar.plans import cases, quality, registry, series
from epistar.sources.tables import RawTables
from tests.support import data_root


def within(approx, exact, share=0.05):
    if exact in (0, 1):
        return approx == exact
    return abs(approx - exact) <= share * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_places_by_state(spark, scale):
    caso = RawTables(spark, data_root(scale)).caso
    got = {r.state: (r.rows, r.approx_places) for r in cases.approx_distinct_places_by_state(caso).collect()}
    exact = {r.state: (r.n, r.d) for r in caso.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("city_ibge_code").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for state, (n, d) in exact.items():
        assert got[state][0] == n
        assert within(got[state][1], d), (state, got[state], d)


def test_column_profile(spark):
    raw = quality.raw_tables(spark, data_root("sf0.01"))
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(raw).collect()}
    for name, df in raw.items():
        exact = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in df.columns],
            *[F.count_distinct(c).alias(f"d_{c}") for c in df.columns],
        ).first()
        for c in df.columns:
            r = got[(name, c)]
            assert r.rows == exact["_rows"] and r.nulls == exact[f"n_{c}"]
            assert within(r.approx_distinct, exact[f"d_{c}"]), (name, c, r.approx_distinct, exact[f"d_{c}"])


def check_quantile(values, v, q):
    values = np.asarray(values)
    n = len(values)
    assert (values <= v).sum() / n >= q - 0.01
    assert (values < v).sum() / n <= q + 0.01
    assert v in values


def test_approx_new_case_quantiles(spark):
    full = RawTables(spark, data_root("sf0.01")).caso_full
    daily = full.where("place_type = 'city'").groupBy("state", "date").agg(F.sum("new_confirmed").alias("x"))
    samples = {}
    for r in daily.collect():
        samples.setdefault(r.state, []).append(r.x)
    for r in series.approx_new_case_quantiles(full).collect():
        s = samples[r.state]
        assert r.days == len(s) and r.max_new_confirmed == max(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            check_quantile(s, v, q)


def test_registry_delay_quantiles(spark):
    obito = RawTables(spark, data_root("sf0.01")).obito_cartorio
    pdf = obito.select("state", "date", "extracted_at").toPandas()
    import pandas as pd

    pdf["delay"] = (pd.to_datetime(pdf["extracted_at"]) - pd.to_datetime(pdf["date"])).dt.total_seconds() / 86400
    for r in registry.registry_delay_quantiles(obito).collect():
        s = pdf.loc[pdf.state == r.state, "delay"].to_numpy()
        assert r.rows == len(s) and r.late_rows == int((s > 60).sum())
        assert abs(r.max_delay - s.max()) < 1e-9
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            values = np.round(s, 9)
            check_quantile(values, round(v, 9), q)


def test_registry_extraction_cadence(spark):
    import pandas as pd

    obito = RawTables(spark, data_root("sf0.01")).obito_cartorio
    pdf = obito.select("state", "date", "extracted_at", "deaths_total_2020").toPandas()
    per = pdf.groupby(["state", "date", "extracted_at"], as_index=False)["deaths_total_2020"].max()
    per = per.sort_values(["state", "date", "extracted_at"])
    grp = per.groupby(["state", "date"])
    per["gap"] = grp["extracted_at"].diff().dt.total_seconds() / 86400
    per["changed"] = grp["deaths_total_2020"].diff().fillna(0) != 0
    per["delay"] = (pd.to_datetime(per["extracted_at"]).dt.normalize() - pd.to_datetime(per["date"])).dt.days
    got = {r.state: r for r in registry.registry_extraction_cadence(obito).collect()}
    for state, g in per.groupby("state"):
        r = got[state]
        cells = g.groupby("date")
        assert r.cells == cells.ngroups and r.extractions == len(g)
        assert r.mean_days_between == pytest.approx(g["gap"].mean(), rel=1e-9)
        late30 = (g["changed"] & (g["delay"] > 30)).groupby(g["date"]).any().mean()
        late60 = (g["changed"] & (g["delay"] > 60)).groupby(g["date"]).any().mean()
        assert r.revised_after_30 == pytest.approx(late30) and r.revised_after_60 == pytest.approx(late60)
        check_quantile(np.round(g["gap"].dropna().to_numpy(), 6), round(r.median_days_between, 6), 0.5)
