"""Fitted deaths meet all their totals and keep the structure of the first guess."""

from __future__ import annotations

import numpy as np
import pytest

from epistar.plans.fitting import death_rate_model_at, fitted_factors, place_month_deaths_at
from epistar.plans.series import corrected_daily_series_at

from tests.support import data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_month_deaths(spark, scale):
    root = data_root(scale)
    got = place_month_deaths_at(spark, root).toPandas()
    con = duck_for(root)
    con.register("series", corrected_daily_series_at(spark, root).toPandas())
    places = con.execute("SELECT count(*) FROM (SELECT DISTINCT state, city_ibge_code FROM caso_full WHERE place_type = 'city' AND year(date) = 2020)").fetchone()[0]
    assert len(got) == 12 * places == len(got.drop_duplicates(["state", "city_ibge_code", "month"]))
    in_series = con.execute("""SELECT sum(new_deaths) FROM series WHERE year(date) = 2020 AND (state, coalesce(city_ibge_code, -1)) IN
        (SELECT (state, coalesce(city_ibge_code, -1)) FROM caso_full WHERE place_type = 'city')""").fetchone()[0]
    assert got["series_deaths"].sum() == in_series
    registry = dict((tuple(r[:2]), r[2]) for r in con.execute("""SELECT state, month(CAST(date AS DATE)), sum(d) FROM
        (SELECT state, date, max(deaths_covid19) AS d FROM obito_cartorio o WHERE extracted_at = (SELECT max(extracted_at) FROM obito_cartorio i
         WHERE i.state = o.state AND i.date = o.date) GROUP BY ALL) GROUP BY ALL""").fetchall())
    for state, rows in got.groupby("state"):
        months = rows.groupby("month")["series_deaths"].sum()
        total = sum(registry.get((state, m)) or 0 for m in range(1, 13))
        if months.sum() == 0:
            assert rows["ratio"].isna().all() and rows["deaths"].isna().all()
            continue
        assert rows["ratio"].to_numpy() == pytest.approx(total / months.sum())
        for m, deaths in rows.groupby("month")["deaths"].sum().items():
            assert deaths == pytest.approx(registry.get((state, m)) or 0, rel=1e-6)
        table = rows.assign(place=rows["city_ibge_code"].fillna(-1)).pivot(index="place", columns="month", values=["deaths", "series_deaths"])
        assert table["deaths"].sum(axis=1).to_numpy() == pytest.approx(table["series_deaths"].sum(axis=1) * total / months.sum(), rel=1e-6)
        factor = (table["deaths"] / (1 + table["series_deaths"])).to_numpy()
        assert np.linalg.matrix_rank(factor, tol=1e-6 * max(1, factor.max())) <= 1  # a place's factor times a month's


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_death_rate_model(spark, scale):
    got = death_rate_model_at(spark, data_root(scale)).toPandas()
    assert (got["expected"].isna() == (got["deaths_2019"] == 0)).all() and len(got) > 1000
    used = got[got["deaths_2019"] > 0]
    for column in ("state", "week", "cause"):
        sums = used.groupby(column)[["expected", "deaths_2020"]].sum()
        assert sums["expected"].to_numpy() == pytest.approx(sums["deaths_2020"].to_numpy(), rel=1e-6)


def test_factors_are_recovered():
    rng = np.random.default_rng(3)
    groups = [g.ravel() for g in np.indices((5, 7, 3))]
    guess, effects = rng.integers(1, 50, 105), [rng.uniform(0.5, 2, n) for n in (5, 7, 3)]
    wanted = guess * effects[0][groups[0]] * effects[1][groups[1]] * effects[2][groups[2]]
    assert fitted_factors(guess, wanted, groups) == pytest.approx(wanted, rel=1e-6)
