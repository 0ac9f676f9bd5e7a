"""Model queries against brute-force NumPy/pandas versions, held-out replays and synthetic truths."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epistar.plans import models
from epistar.sources.tables import RawTables
from tests.support import data_root


@pytest.fixture(scope="module")
def caso_full(spark):
    return RawTables(spark, data_root("sf0.01")).caso_full


@pytest.fixture(scope="module")
def daily(caso_full):
    pdf = models.state_daily_series(caso_full).toPandas()
    pdf["date"] = pd.to_datetime(pdf["date"])
    return pdf.sort_values(["state", "date"])


def test_daily_series_is_gap_free(daily):
    for _, g in daily.groupby("state"):
        assert (g["date"].diff().dropna() == pd.Timedelta(days=1)).all()


def test_forecast_matches_numpy(caso_full, daily):
    got = models.forecast_state_new_cases(caso_full).toPandas()
    assert (got.groupby("state").size() == models.FORECAST_HORIZON_DAYS).all()
    for state, g in daily.groupby("state"):
        y = g["new_confirmed"].to_numpy(float)
        age = (g["date"].max() - g["date"]).dt.days.to_numpy(float)
        wd = g["date"].dt.day_name().str[:3].to_numpy()
        slow = 0.5 ** (age / models.WEEKDAY_HALF_LIFE)
        mean = np.average(y, weights=slow)
        factor = {w: (max(np.average(y[wd == w], weights=slow[wd == w]) / mean, 0.0) if mean > 0 else 1.0) for w in set(wd)}
        fast = 0.5 ** (age / models.LEVEL_HALF_LIFE)
        level = max((fast * y).sum() / (fast * [factor[w] for w in wd]).sum(), 0.0)
        for _, r in got[got.state == state].iterrows():
            expect = level * factor.get(pd.Timestamp(r.forecast_date).day_name()[:3], 1.0)
            assert r.forecast == pytest.approx(expect, rel=1e-6, abs=1e-6)
            assert r.lower <= r.forecast <= r.upper


def test_forecast_beats_the_four_week_mean_on_held_out_days(spark):
    series = RawTables(spark, data_root("sf0.1")).caso_full
    truth = models.state_daily_series(series).select("state", "date", "new_confirmed").toPandas()
    truth["date"] = pd.to_datetime(truth["date"])
    last = truth["date"].max()
    covered = []
    for held_back in (14, 60, 120, 200, 300):
        cut = last - pd.Timedelta(days=held_back)
        got = models.forecast_state_new_cases(series.where(F.col("date") <= F.lit(cut.date()))).toPandas()
        got["date"] = pd.to_datetime(got["forecast_date"])
        recent = truth[(truth["date"] <= cut) & (truth["date"] > cut - pd.Timedelta(days=28))]
        both = got.merge(truth, on=["state", "date"]).merge(
            recent.groupby("state")["new_confirmed"].mean().rename("mean").reset_index(), on="state")
        actual = both["new_confirmed"]
        assert (both["forecast"] - actual).abs().mean() < (both["mean"] - actual).abs().mean()
        covered.append(actual.between(both["lower"], both["upper"]).mean())
    assert np.mean(covered) > 0.9


def test_waves_split_at_the_trough(spark):
    # Made-up state with peaks on days 60 and 200.
    start = dt.date(2020, 3, 1)
    rows = [("SP", start + dt.timedelta(days=d), "city",
             int(1000 * np.exp(-((d - 60) / 25) ** 2) + 2000 * np.exp(-((d - 200) / 30) ** 2)), 1) for d in range(280)]
    df = spark.createDataFrame(rows, "state string, date date, place_type string, new_confirmed bigint, new_deaths bigint")
    first, second = models.epidemic_waves_by_state(df).orderBy("wave").collect()
    day = lambda d: (d - start).days
    assert (day(first.start_date), day(second.end_date)) == (0, 279)
    assert abs(day(first.peak_date) - 60) <= 1 and abs(day(second.peak_date) - 200) <= 1
    assert day(second.start_date) == day(first.end_date) + 1 and 110 < day(second.start_date) < 140
    assert first.cases + second.cases == sum(r[3] for r in rows) and first.deaths + second.deaths == 280


def test_rt_matches_numpy(caso_full, daily):
    got = models.estimate_rt_by_state(caso_full).toPandas()
    w = np.array(models.serial_interval_weights())
    assert w.sum() == pytest.approx(1.0)
    for state, g in daily.groupby("state"):
        inc = np.maximum(g["new_confirmed"].to_numpy(float), 0)
        lam = np.array([sum(w[k - 1] * inc[i - k] for k in range(1, len(w) + 1) if i - k >= 0) for i in range(len(inc))])
        rows = got[got.state == state].set_index("date")
        for i, day in enumerate(g["date"]):
            si, sl = inc[max(0, i - 6): i + 1].sum(), lam[max(0, i - 6): i + 1].sum()
            present = day.date() in rows.index
            assert present == (i >= 7 and sl > 0)
            if present:
                expect = (1 + si) / (1 / 5 + sl)
                assert rows.loc[day.date(), "rt"] == pytest.approx(expect, rel=1e-9)


def test_anomaly_flags_match_pandas(caso_full):
    got = models.reporting_anomaly_flags(caso_full).toPandas()
    pdf = caso_full.select("state", "city_ibge_code", "date", "new_confirmed", "new_deaths").toPandas()
    expect = set()
    for metric in ("new_confirmed", "new_deaths"):
        for _, g in pdf.groupby(["state", "city_ibge_code"], dropna=False):
            g = g.sort_values("date")
            v = g[metric].astype(float)
            prev = v.shift(1).rolling(28, min_periods=1)
            mean, std, hist = prev.mean(), prev.std(ddof=0), v.shift(1).rolling(28, min_periods=0).count()
            score = (v - mean) / np.maximum(std.fillna(0), 1.0)
            spike = (score >= 4) & (v >= 10)
            neg = (v < 0) & (score <= -4)
            mask = (hist >= 14) & (spike | neg)
            for d in g.loc[mask, "date"]:
                expect.add((g["state"].iloc[0], d, metric))
    assert {(r.state, r.date, r.metric) for r in got.itertuples()} == expect


def test_nowcast_beats_raw_counts_on_a_replay(spark):
    obito = RawTables(spark, data_root("sf0.1")).obito_cartorio
    # Truth: final totals of cells that are complete in the full registry.
    final = models.nowcast_registry_deaths(obito).where("is_mature").select(
        "date", "state", F.col("reported_deaths").alias("final"))
    as_of = "2020-09-01 00:00:00"
    replay = models.nowcast_registry_deaths(obito, as_of=as_of).join(final, ["date", "state"])
    pdf = replay.where(~F.col("is_mature")).toPandas()
    assert len(pdf) > 0
    raw_error = (pdf["final"] - pdf["reported_deaths"]).abs().sum()
    nowcast_error = (pdf["final"] - pdf["nowcast_deaths"]).abs().sum()
    assert nowcast_error < raw_error
    mature = replay.where("is_mature").toPandas()
    assert (mature["nowcast_deaths"] == mature["reported_deaths"]).all()


def test_curve_clusters_recover_synthetic_groups(spark):
    # Made-up places: three groups peaking early, in the middle and late.
    rows = []
    start = dt.date(2020, 3, 1)
    for group, peak in enumerate((1, 6, 11)):
        for place in range(6):
            code = 1000 * (group + 1) + place
            for day in range(0, 360, 3):
                month = day // 30
                cases = int(100 * np.exp(-((month - peak) ** 2) / 2.0)) + place % 2
                rows.append(("SP", f"c{code}", code, start + dt.timedelta(days=day), "city", 10000 + place, cases))
    df = spark.createDataFrame(rows, "state string, city string, city_ibge_code bigint, date date, place_type string, "
                                     "estimated_population bigint, new_confirmed bigint")
    out = models.place_curve_clusters(df, k=3).toPandas()
    out["group"] = out["city_ibge_code"] // 1000
    assert out.groupby("group")["cluster"].nunique().max() == 1
    assert out.groupby("cluster")["group"].nunique().max() == 1
    again = models.place_curve_clusters(df.repartition(7, "date"), k=3).toPandas()
    assert dict(zip(again["city_ibge_code"], again["cluster"])) == dict(zip(out["city_ibge_code"], out["cluster"]))
