"""Star-schema models on small hand-made feeds, including odd rows.

The rows are made up for the test: a repeated header, NULL and impossible
dates, a leap day, repeated reports, an apostrophe and rows without codes.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from epistar.plans import star

D = dt.date


@pytest.fixture(scope="module")
def feeds(spark):
    boletim = spark.createDataFrame(
        [
            ("date", "notes", "state", "url"),
            ("2020-02-29", "first, revised", "SP", "https://example.org/1"),
            ("2020-03-01", None, "PB", "https://example.org/2"),
            ("date", "notes", "state", "url"),
            (None, "no date", "SP", "https://example.org/3"),
            ("2020-02-30", "bad date", "SP", "https://example.org/4"),
            ("DATE", "upper-case header", "SP", "https://example.org/5"),
            (" 2020-03-03 ", "padded", "sp", "https://example.org/6"),
        ],
        "col0 string, col1 string, col2 string, col3 string",
    )
    caso = spark.createDataFrame(
        [
            ("2020-03-01", "SP", "São Paulo", "city", 3501, 2, 0, 1000, 1100, 0.25),
            ("2020-03-01", "SP", "São Paulo", "city", 3501, 3, None, 1000, 1100, 0.5),
            ("2020-03-01", "SP", None, "state", 35, 5, 0, 4000, 4400, 0.125),
            ("2020-03-03", "PB", "Olho d'Água", "city", 2501, 1, 1, 60, 66, 1.5),
            ("2020-03-03", "PB", "Unassigned", "city", None, None, None, None, None, None),
        ],
        "date string, state string, city string, place_type string, city_ibge_code bigint, "
        "confirmed bigint, deaths bigint, estimated_population_2019 bigint, estimated_population bigint, "
        "confirmed_per_100k_inhabitants double",
    )
    cols = ", ".join(f"{c} bigint" for c in (*star.CAUSE_COLUMNS_2019, "deaths_covid19", "deaths_total_2019", "deaths_total_2020"))
    obito = spark.createDataFrame(
        [
            ("2020-03-01", "SP", 1, 2, 3, 4, 5, 6, 7, 21, 30),
            ("2020-03-01", "SP", 1, 2, 3, 4, 5, 6, 7, 21, 30),
            ("2020-03-01", "PB", 0, 1, 0, 1, 0, 1, 7, 3, 12),
            ("2020-01-01", "PB", None, None, None, None, None, None, None, None, 2),
        ],
        f"date string, state string, {cols}",
    )
    return boletim, caso, obito


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_bulletins(feeds):
    boletim, _, _ = feeds
    out = star.clean_bulletins(boletim)
    assert out.columns == ["date", "notes", "state", "url"]
    assert rows(out) == Counter([
        (D(2020, 2, 29), "first, revised", "SP", "https://example.org/1"),
        (D(2020, 3, 1), None, "PB", "https://example.org/2"),
        (None, "bad date", "SP", "https://example.org/4"),
        (None, "upper-case header", "SP", "https://example.org/5"),
        (D(2020, 3, 3), "padded", "sp", "https://example.org/6"),
    ])


def test_dim_date(feeds):
    boletim, caso, _ = feeds
    out = star.dim_date(star.clean_bulletins(boletim), caso)
    assert out.columns == ["date", "date_key", "year", "month", "day", "weekday"]
    assert rows(out) == Counter([
        (D(2020, 2, 29), D(2020, 2, 29), 2020, 2, 29, "Sat"),
        (D(2020, 3, 1), D(2020, 3, 1), 2020, 3, 1, "Sun"),
        (D(2020, 3, 3), D(2020, 3, 3), 2020, 3, 3, "Tue"),
        (None, None, None, None, None, None),
    ])


def test_dim_location(feeds):
    _, caso, _ = feeds
    assert rows(star.dim_location(caso)) == Counter([
        ("SP", "São Paulo", 3501, "city"),
        ("SP", None, 35, "state"),
        ("PB", "Olho d'Água", 2501, "city"),
        ("PB", "Unassigned", None, "city"),
    ])


def test_dim_cause(feeds):
    _, _, obito = feeds
    out = star.dim_cause(obito)
    assert out.columns[-2:] == ["cause_name", "cause_key"]
    assert rows(out) == Counter([
        (1, 2, 3, 4, 5, 6, 7, 7),
        (0, 1, 0, 1, 0, 1, 7, 7),
        (None,) * 8,
    ])


def test_fact_covid_cases(feeds):
    _, caso, _ = feeds
    out = star.fact_covid_cases(caso)
    assert "location_key" not in out.columns
    assert rows(out) == Counter([
        ("2020-03-01", "SP", "São Paulo", "city", 5, 0, 2000, 2200, 0.75),
        ("2020-03-01", "SP", None, "state", 5, 0, 4000, 4400, 0.125),
        ("2020-03-03", "PB", "Olho d'Água", "city", 1, 1, 60, 66, 1.5),
        ("2020-03-03", "PB", "Unassigned", "city", None, None, None, None, None),
    ])


def test_fact_covid_deaths(feeds):
    _, _, obito = feeds
    out = star.fact_covid_deaths(obito)
    assert out.columns == ["date_key", "location_key", "covid19_deaths", "deaths_total_2019", "deaths_total_2020"]
    assert rows(out) == Counter([
        ("2020-03-01", "SP", 7, 21, 30),
        ("2020-03-01", "SP", 7, 21, 30),
        ("2020-03-01", "PB", 7, 3, 12),
        ("2020-01-01", "PB", None, None, 2),
    ])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_models_do_not_depend_on_ansi_mode(spark, feeds, ansi):
    boletim, caso, obito = feeds
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert star.dim_date(star.clean_bulletins(boletim), caso).count() == 4
        assert star.fact_covid_cases(caso).count() == 4
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_invariants_on_real_tables(spark):
    from pyspark.sql import functions as F

    from epistar.sources.tables import RawTables
    from tests.support import data_root

    raw = RawTables(spark, data_root("sf0.01"))
    facts = star.fact_covid_cases(raw.caso)
    assert facts.agg(F.sum("total_confirmed")).first()[0] == raw.caso.agg(F.sum("confirmed")).first()[0]
    assert star.fact_covid_deaths(raw.obito_cartorio).count() == raw.obito_cartorio.count()
    dd = star.dim_date(star.clean_bulletins(raw.boletim), raw.caso)
    assert dd.count() == dd.select("date_key").distinct().count()
    repartitioned = star.fact_covid_cases(raw.caso.repartition(7))
    assert rows(repartitioned.select("date_key", "state", "city", "place_type", "total_confirmed")) == rows(
        facts.select("date_key", "state", "city", "place_type", "total_confirmed"))
