"""A refreshed star schema equals a full build, and a failure at any step leaves the stored one as it was."""

from __future__ import annotations

import pytest

from epistar.jobs import linked_star, refresh_star
from tests.test_linked_star import CASES, CASES_SCHEMA, registry, schema_name

# Made-up feeds.  The late rows correct a middle day, bring a newer and an older extraction, a new place, a bad date,
# and the first report of a whole state, which replaces the place made up for its registry deaths.
BULLETINS = [("2020-03-05", "n", "SP", "u")]
LATE_BULLETINS = [("2020-04-03", "n", "SP", "v"), ("date", "notes", "state", "url")]
LATE_CASES = [("2020-03-02", "SP", "city", 1, 9, 0), ("2020-02-28", None, "city", 5, 1, None), ("2020-03-03", "SP", "state", 35, 4, 4), ("n/a", "RJ", "city", 2, 1, 1)]
DEATHS = [("2020-03-01", "SP", 5, 4, 1), ("2020-03-02", "SP", 5, 7, 7), ("2020-03-01", "RJ", 5, 1, 1)]
LATE_DEATHS = [("2020-03-01", "SP", 6, None, 3), ("2020-03-02", "SP", 4, 99, 99), ("2020-03-07", "RJ", 4, 2, 2), ("", "RJ", 4, 2, 2)]


def feeds(spark, bulletins, cases, deaths):
    return (spark.createDataFrame(bulletins, "col0 string, col1 string, col2 string, col3 string"),
            spark.createDataFrame(cases, CASES_SCHEMA), registry(spark, deaths))


def contents(spark, schema, tables=tuple(refresh_star.TABLES)):
    return {t: sorted(map(repr, spark.table(f"{schema}.{t}").collect())) for t in tables}


@pytest.fixture()
def stored(spark):
    schema = schema_name()
    linked_star.build_linked_star_schema(spark, *feeds(spark, BULLETINS, CASES, DEATHS), schema)
    return schema


def test_equals_a_full_build_and_repeats_change_nothing(spark, stored):
    late = feeds(spark, LATE_BULLETINS, LATE_CASES, LATE_DEATHS)
    full = schema_name()
    linked_star.build_linked_star_schema(
        spark, *feeds(spark, BULLETINS + LATE_BULLETINS, CASES + LATE_CASES, DEATHS + LATE_DEATHS), full)
    every = (*refresh_star.TABLES, "quarantine_caso", "quarantine_obito_cartorio")
    report = refresh_star.refresh_linked_star_schema(spark, stored, *late)
    assert contents(spark, stored, every) == contents(spark, full, every)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "dim_date": (36, 4, 0, 0),
        "dim_location": (5, 2, 0, 1),
        "dim_cause": (7, 0, 0, 0),
        "fact_covid_cases": (6, 2, 2, 0),
        "fact_covid_deaths": (28, 21, 0, 14),
    }
    again = refresh_star.refresh_linked_star_schema(spark, stored, *late)
    assert all(tuple(r)[2:] == (0, 0, 0) for r in again.collect())
    assert contents(spark, stored, every) == contents(spark, full, every)


@pytest.mark.parametrize("crash", [False, True])
def test_a_stop_at_any_rename_leaves_all_tables_as_they_were(spark, stored, monkeypatch, crash):
    """With ``crash`` nothing is undone at once, and undoing stops once more before it succeeds."""
    before, rename, undo = contents(spark, stored), refresh_star._rename, refresh_star.undo_interrupted_refresh
    late = feeds(spark, LATE_BULLETINS, LATE_CASES, LATE_DEATHS)

    def stop_after(steps):
        def limited(*args):
            nonlocal steps
            if steps == 0:
                steps = -1
                raise OSError("stopped")
            steps -= 1
            rename(*args)
        monkeypatch.setattr(refresh_star, "_rename", limited)

    for step in (1, 5, 14) if crash else (0, 8):
        stop_after(step)
        if crash:
            monkeypatch.setattr(refresh_star, "undo_interrupted_refresh", lambda *_: False)
        with pytest.raises(OSError, match="stopped"):
            refresh_star.refresh_linked_star_schema(spark, stored, *late)
        if crash:
            stop_after(1)
            try:
                undo(spark, stored)
            except OSError:
                pass
            monkeypatch.setattr(refresh_star, "_rename", rename)
            undo(spark, stored)
        assert contents(spark, stored) == before
