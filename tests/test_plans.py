"""Physical-plan checks: shuffles where expected, filters pushed into scans, no Python in the hot path."""

from __future__ import annotations

import pytest

import epistar.plans.bulletins as bulletins
import epistar.plans.cases as cases
import epistar.plans.registry as registry
import epistar.plans.series as series
import epistar.plans.star as star
from tests.support import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.mark.parametrize("fn, exchanges", [
    (star.clean_bulletins_at, 0),
    (star.fact_covid_deaths_at, 0),
    (star.dim_date_at, 1),
    (star.dim_location_at, 1),
    (star.dim_cause_at, 1),
    (star.fact_covid_cases_at, 1),
])
def test_star_model_shuffles(spark, root, fn, exchanges):
    assert plan(fn(spark, root)).count("Exchange hashpartitioning") == exchanges


@pytest.mark.parametrize("fn", [
    star.dim_date_at, cases.daily_new_cases_by_place_at, series.rolling_7day_new_cases_by_state_at,
    registry.registry_latest_revision_at, bulletins.bulletin_note_terms_at, cases.rebuild_full_series_at,
    series.case_death_lag_correlation_at,
])
def test_no_python_workers(spark, root, fn):
    text = plan(fn(spark, root))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_city_filter_reaches_the_scan(spark, root):
    text = plan(series.state_daily_totals_at(spark, root))
    assert "PushedFilters: [IsNotNull(place_type), EqualTo(place_type,city)]" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan(series.state_daily_totals_at(spark, root))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "epidemiological_week" not in read_schema and "city_ibge_code" not in read_schema


def test_latest_revision_pre_aggregates_before_shuffle(spark, root):
    text = plan(registry.registry_latest_revision_at(spark, root))
    assert "partial_max" in text and "Window" not in text


def test_top_places_limit_before_shuffle(spark, root):
    text = plan(series.top10_cities_by_confirmed_at(spark, root))
    assert "WindowGroupLimit" in text
