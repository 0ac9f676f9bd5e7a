"""Analyses of the daily case series (``caso_full``) per state.

Most start from a state's *daily total*: the sum over its rows with
place_type 'city' (the unassigned bucket included, state-level rows excluded
so nothing is counted twice) on one date.  That reduction is a partial
aggregate, so a hot state costs one row per map task and day before the
shuffle, and every window below orders at most one row per state and day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import month_text, weekday_name
from epistar.operators.series import complete_daily_series, day_number, state_daily_city_totals
from epistar.sources.tables import RawTables

MAX_LAG_DAYS = 28
TOP_PLACES = 10
# Accuracy of the percentile sketches: rank error at most 1/1000 of the sample,
# inside the 1% tolerance the reports promise.
PERCENTILE_ACCURACY = 1000


def city_rows(caso_full: DataFrame) -> DataFrame:
    return caso_full.where(F.col("place_type") == "city")


def rolling_7day_new_cases_by_state(caso_full: DataFrame) -> DataFrame:
    """Daily new cases per state and their trailing seven-calendar-day mean."""
    daily = state_daily_city_totals(caso_full, "new_confirmed").withColumn("_day", day_number("date"))
    w = Window.partitionBy("state").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "state", "date", "new_confirmed", (F.sum("new_confirmed").over(w) / 7.0).alias("avg_7day")
    )


def state_daily_totals(caso_full: DataFrame) -> DataFrame:
    """New and cumulative counts per state and day, with stale places counted."""
    return city_rows(caso_full).groupBy("state", "date").agg(
        F.sum("new_confirmed").alias("new_confirmed"),
        F.sum("new_deaths").alias("new_deaths"),
        F.sum("last_available_confirmed").alias("confirmed"),
        F.sum("last_available_deaths").alias("deaths"),
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.col("is_repeated")).alias("stale_places"),
    )


def state_incidence_latest(caso_full: DataFrame) -> DataFrame:
    """Latest cumulative counts per state, per 100,000 inhabitants, and fatality."""
    sums = city_rows(caso_full).where(F.col("is_last")).groupBy("state").agg(
        F.sum("last_available_confirmed").alias("confirmed"),
        F.sum("last_available_deaths").alias("deaths"),
        F.sum("estimated_population").alias("population"),
    )
    has_pop = F.col("population").isNotNull() & (F.col("population") != 0)
    return sums.select(
        "state",
        "confirmed",
        "deaths",
        "population",
        F.when(has_pop, F.col("confirmed").cast("double") * 100000 / F.col("population")).alias("confirmed_per_100k"),
        F.when(has_pop, F.col("deaths").cast("double") * 100000 / F.col("population")).alias("deaths_per_100k"),
        F.when(F.col("confirmed") != 0, F.col("deaths").cast("double") / F.col("confirmed")).alias("case_fatality"),
    )


def top10_cities_by_confirmed(caso_full: DataFrame, top: int = TOP_PLACES) -> DataFrame:
    """The places with most cumulative confirmed cases in each state, ranked.

    The ``rank <= top`` filter over ``row_number`` lets Spark insert a partial
    per-partition group limit before the shuffle, so a state with very many
    places still sends only ``top`` rows per map task.
    """
    candidates = city_rows(caso_full).where(F.col("is_last") & F.col("city_ibge_code").isNotNull())
    w = Window.partitionBy("state").orderBy(F.desc("last_available_confirmed"), F.asc("city_ibge_code"))
    ranked = candidates.select(
        "state",
        F.row_number().over(w).alias("rank"),
        "city_ibge_code",
        "city",
        F.col("last_available_confirmed").alias("confirmed"),
        F.col("last_available_confirmed_per_100k_inhabitants").alias("confirmed_per_100k"),
    )
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def epi_week_state_totals(caso_full: DataFrame) -> DataFrame:
    """New cases and deaths per state and epidemiological week."""
    per_day = city_rows(caso_full).groupBy("state", "epidemiological_week", "date").agg(
        F.sum("new_confirmed").alias("c"), F.sum("new_deaths").alias("d")
    )
    return per_day.groupBy("state", "epidemiological_week").agg(
        F.sum("c").alias("new_confirmed"),
        F.sum("d").alias("new_deaths"),
        F.count(F.lit(1)).alias("days"),
    )


def monthly_state_rollup(caso_full: DataFrame) -> DataFrame:
    """New cases and deaths per state and month, state subtotals and a grand total."""
    rows = city_rows(caso_full).select("state", month_text("date").alias("month"), "new_confirmed", "new_deaths")
    return rows.rollup("state", "month").agg(
        (F.grouping("state") + F.grouping("month")).cast("int").alias("level"),
        F.sum("new_confirmed").alias("new_confirmed"),
        F.sum("new_deaths").alias("new_deaths"),
    ).select("level", "state", "month", "new_confirmed", "new_deaths")


def peak_day_per_state(caso_full: DataFrame) -> DataFrame:
    """The day with most new cases per state (earliest on ties) and how many days tie."""
    daily = state_daily_city_totals(caso_full, "new_confirmed")
    w = Window.partitionBy("state")
    at_peak = daily.withColumn("_peak", F.max("new_confirmed").over(w)).where(
        F.col("new_confirmed") == F.col("_peak")
    )
    return at_peak.groupBy("state").agg(
        F.min("date").alias("peak_date"),
        F.max("_peak").alias("peak_new_confirmed"),
        F.count(F.lit(1)).alias("days_at_peak"),
    )


def week_over_week_growth_by_state(caso_full: DataFrame) -> DataFrame:
    """Weekly new cases per state and growth against the previous week present."""
    weekly = city_rows(caso_full).groupBy("state", "epidemiological_week").agg(
        F.sum("new_confirmed").alias("new_confirmed")
    )
    w = Window.partitionBy("state").orderBy("epidemiological_week")
    prev = F.lag("new_confirmed").over(w)
    return weekly.select(
        "state",
        "epidemiological_week",
        "new_confirmed",
        F.lag("epidemiological_week").over(w).alias("previous_week"),
        prev.alias("previous_confirmed"),
        F.when(prev > 0, F.col("new_confirmed") / prev - 1).alias("growth"),
    )


def daily_state_rank(caso_full: DataFrame) -> DataFrame:
    """Dense rank of states by new cases on every day."""
    daily = state_daily_city_totals(caso_full, "new_confirmed")
    w = Window.partitionBy("date").orderBy(F.desc("new_confirmed"))
    return daily.select(
        "date",
        "state",
        "new_confirmed",
        F.dense_rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("date")).cast("int").alias("states"),
    )


def cumulative_deaths_by_state(caso_full: DataFrame) -> DataFrame:
    """Running total of new deaths per state."""
    daily = state_daily_city_totals(caso_full, "new_deaths")
    w = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("state", "date", "new_deaths", F.sum("new_deaths").over(w).alias("cumulative_deaths"))


def weekday_reporting_effect(caso_full: DataFrame) -> DataFrame:
    """Mean daily new cases per state and weekday, relative to the state's weekday means."""
    daily = state_daily_city_totals(caso_full, "new_confirmed")
    by_weekday = daily.groupBy("state", weekday_name("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("new_confirmed").alias("avg_new_confirmed")
    )
    mean = F.avg("avg_new_confirmed").over(Window.partitionBy("state"))
    return by_weekday.select(
        "state", "weekday", "days", "avg_new_confirmed",
        F.when(mean != 0, F.col("avg_new_confirmed") / mean).alias("share"),
    )


def _half_date_sweep():
    """The per-state sweep, built as a closure so workers receive it by value."""

    def _half_dates(pdf: pd.DataFrame) -> pd.DataFrame:
        """For each day, the latest earlier day whose cumulative is at most half.

        Offline sweep in O(n log n): days are visited in date order; a Fenwick
        tree over the ranks of ``2 * cumulative`` keeps the latest day index seen
        for each rank, so the latest earlier day with ``2 * c_e <= c_d`` is a
        prefix-maximum query.  One call handles one state's daily series, which is
        bounded by the calendar.
        """
        pdf = pdf.sort_values("date").reset_index(drop=True)
        cum = pdf["cumulative"].to_numpy(dtype=np.int64)
        doubled = cum * 2
        order = np.sort(np.unique(doubled))
        size = len(order)
        tree = np.full(size + 1, -1, dtype=np.int64)
        half_idx = np.full(len(cum), -1, dtype=np.int64)
        for i, c in enumerate(cum):
            if c > 0:
                r = int(np.searchsorted(order, c, side="right"))
                best = -1
                while r > 0:
                    best = max(best, tree[r])
                    r -= r & -r
                half_idx[i] = best
            r = int(np.searchsorted(order, doubled[i], side="left")) + 1
            while r <= size:
                tree[r] = max(tree[r], i)
                r += r & -r
        dates = pdf["date"].to_numpy()
        found = half_idx >= 0
        half = pd.Series([dates[j] if j >= 0 else None for j in half_idx], dtype="object")
        days = pd.Series(
            [(dates[i] - dates[j]).days if j >= 0 else None for i, j in enumerate(half_idx)], dtype="object"
        )
        return pd.DataFrame({
            "state": pdf["state"],
            "date": pdf["date"],
            "cumulative": cum,
            "half_date": half.where(found, None),
            "doubling_days": pd.array(days, dtype="Int32"),
        })

    return _half_dates

def state_doubling_time(caso_full: DataFrame) -> DataFrame:
    """Days each state's cumulative confirmed cases took to double, per day.

    Cumulative totals may fall after corrections, so the "latest earlier day
    at or below half" is not monotone and is found per state by an
    ``applyInPandas`` sweep over the state's daily series (bounded by the
    calendar, not by the number of reports).
    """
    daily = state_daily_city_totals(caso_full, "new_confirmed")
    w = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select("state", "date", F.sum("new_confirmed").over(w).alias("cumulative"))
    return cumulative.groupBy("state").applyInPandas(
        _half_date_sweep(),
        "state string, date date, cumulative bigint, half_date date, doubling_days int",
    )


def case_death_lag_correlation(caso_full: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Pearson correlation of daily cases with deaths ``k`` days later, k = 0..max_lag.

    Each state's series is completed with zero days over its span, so the
    deaths ``k`` days later are ``lead(deaths, k)`` in one window; a single
    wide aggregate per state then collects the pair moments of every lag --
    no self-join and no fan-out of the series.  Moments are exact integers,
    multiplied as DECIMAL, so a flat series is detected exactly and no
    division by zero can occur.
    """
    exact = "decimal(38,0)"
    series = complete_daily_series(
        state_daily_city_totals(caso_full, "new_confirmed", "new_deaths"), ["state"], ["new_confirmed", "new_deaths"]
    )
    w = Window.partitionBy("state").orderBy("date")
    shifted = series.select(
        "state", F.col("new_confirmed").alias("c"),
        *[F.lead("new_deaths", k).over(w).alias(f"m{k}") for k in range(max_lag + 1)],
    )
    moments = []
    for k in range(max_lag + 1):
        m = F.col(f"m{k}")
        paired_c = F.when(m.isNotNull(), F.col("c"))
        moments += [
            F.count(m).alias(f"n{k}"), F.sum(paired_c).alias(f"sx{k}"), F.sum(m).alias(f"sy{k}"),
            F.sum(paired_c * paired_c).alias(f"sxx{k}"), F.sum(m * m).alias(f"syy{k}"),
            F.sum(paired_c * m).alias(f"sxy{k}"),
        ]
    sums = shifted.groupBy("state").agg(*moments)
    per_lag = F.explode(F.array(*[
        F.struct(
            F.lit(k).alias("lag"), F.col(f"n{k}").alias("n"),
            *[F.col(f"{s}{k}").cast(exact).alias(s) for s in ("sx", "sy", "sxx", "syy", "sxy")],
        )
        for k in range(max_lag + 1)
    ])).alias("l")
    stats = sums.select("state", per_lag).select("state", "l.*")
    n = F.col("n").cast(exact)
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    var_c = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_m = n * F.col("syy") - F.col("sy") * F.col("sy")
    correlation = F.when(
        (F.col("n") >= 2) & (var_c > 0) & (var_m > 0),
        cov.cast("double") / F.sqrt(var_c.cast("double") * var_m.cast("double")),
    )
    scored = stats.select(
        "state", F.col("lag").cast("int").alias("lag"), F.col("n").alias("pairs"), correlation.alias("correlation")
    )
    best = Window.partitionBy("state").orderBy(F.desc_nulls_last("correlation"), F.asc("lag"))
    return scored.select(
        "state", "lag", "pairs", "correlation",
        ((F.row_number().over(best) == 1) & F.col("correlation").isNotNull()).alias("best"),
    )


def corrected_daily_series(caso_full: DataFrame) -> DataFrame:
    """The daily series with downward corrections spread back over earlier days.

    A cumulative count that later falls was too high before, so each day takes
    the smallest count reported on it or later.  New cases and deaths are then
    never negative after a place's first row, and every final total stays as
    reported.  ``restated`` marks rows whose cumulative counts changed.  Rows
    are read from the newest back, in one window per place.
    """
    newest_first = Window.partitionBy("state", "city_ibge_code").orderBy(F.desc("date"))
    reported = {"confirmed": F.col("last_available_confirmed"), "deaths": F.col("last_available_deaths")}
    corrected = caso_full.select(
        "state", "city_ibge_code", "date",
        *[F.min(count).over(newest_first).alias(name) for name, count in reported.items()],
        *[count.alias(f"_{name}") for name, count in reported.items()],
    )
    return corrected.select(
        "state", "city_ibge_code", "date", "confirmed", "deaths",
        *[(F.col(c) - F.coalesce(F.lead(c).over(newest_first), F.lit(0))).alias(f"new_{c}") for c in reported],
        ((F.col("confirmed") != F.col("_confirmed")) | (F.col("deaths") != F.col("_deaths"))).alias("restated"),
    )


def caso_full_consistency_check(caso_full: DataFrame) -> DataFrame:
    """Series rows whose new_confirmed disagrees with the day-on-day change."""
    w = Window.partitionBy("state", "city_ibge_code").orderBy("date")
    prev_day = F.lag("date").over(w)
    expected = F.when(
        prev_day == F.date_sub("date", 1),
        F.col("last_available_confirmed") - F.lag("last_available_confirmed").over(w),
    ).otherwise(F.col("last_available_confirmed"))
    checked = caso_full.select("state", "city_ibge_code", "date", "new_confirmed", expected.alias("expected"))
    return checked.where(F.col("new_confirmed") != F.col("expected")).withColumn(
        "difference", F.col("new_confirmed") - F.col("expected")
    )


def caso_full_gap_free_check(caso_full: DataFrame) -> DataFrame:
    """Holes in each place's daily series: runs of days with no row between two rows.

    The series should hold one row per place and day from its first report
    on.  A place is ``(state, city_ibge_code)`` with NULL codes equal.  One
    output row per hole: its first and last missing day and its length.
    """
    days = caso_full.select("state", "city_ibge_code", "date").distinct()
    w = Window.partitionBy("state", "city_ibge_code").orderBy("date")
    prev = F.lag("date").over(w)
    gaps = days.select("state", "city_ibge_code", "date", prev.alias("prev")).where(
        F.datediff("date", "prev") > 1
    )
    return gaps.select(
        "state", "city_ibge_code",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("bigint").alias("missing_days"),
    )


def approx_new_case_quantiles(caso_full: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per state."""
    daily = state_daily_city_totals(caso_full, "new_confirmed")
    q = F.percentile_approx("new_confirmed", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return daily.groupBy("state").agg(
        F.count(F.lit(1)).alias("days"), q.alias("q"), F.max("new_confirmed").alias("max_new_confirmed")
    ).select(
        "state", "days",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_new_confirmed",
    )


def _over_table(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(RawTables(spark, root).caso_full)
    run.__name__ = f"{fn.__name__}_at"
    run.__doc__ = f"{fn.__name__} over the daily case series stored under ``root``."
    return run


rolling_7day_new_cases_by_state_at = _over_table(rolling_7day_new_cases_by_state)
state_daily_totals_at = _over_table(state_daily_totals)
state_incidence_latest_at = _over_table(state_incidence_latest)
top10_cities_by_confirmed_at = _over_table(top10_cities_by_confirmed)
epi_week_state_totals_at = _over_table(epi_week_state_totals)
monthly_state_rollup_at = _over_table(monthly_state_rollup)
peak_day_per_state_at = _over_table(peak_day_per_state)
week_over_week_growth_by_state_at = _over_table(week_over_week_growth_by_state)
daily_state_rank_at = _over_table(daily_state_rank)
cumulative_deaths_by_state_at = _over_table(cumulative_deaths_by_state)
weekday_reporting_effect_at = _over_table(weekday_reporting_effect)
state_doubling_time_at = _over_table(state_doubling_time)
case_death_lag_correlation_at = _over_table(case_death_lag_correlation)
corrected_daily_series_at = _over_table(corrected_daily_series)
caso_full_consistency_check_at = _over_table(caso_full_consistency_check)
approx_new_case_quantiles_at = _over_table(approx_new_case_quantiles)
caso_full_gap_free_check_at = _over_table(caso_full_gap_free_check)
