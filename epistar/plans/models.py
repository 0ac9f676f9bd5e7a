"""Statistical models over the case series and the registry.

All of them work on small per-key series (a state's or a place's days, a
registry cell's extractions) built with aggregates, so each model is a
handful of grouped sums and windows; the only library model is MLlib's
distributed k-means for the curve clusters.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date, month_text, weekday_name
from epistar.operators.series import complete_daily_series, state_daily_city_totals
from epistar.session import cut_lineage
from epistar.sources.tables import RawTables

# Forecast settings: days ahead, and after how many days an observation counts half
# for the current level, the weekday pattern and the expected error.
FORECAST_HORIZON_DAYS = 14
LEVEL_HALF_LIFE = 5
WEEKDAY_HALF_LIFE = 200
ERROR_HALF_LIFE = 28
# Errors are judged on forecasts made this many days before, the middle of the horizon.
ERROR_LEAD_DAYS = 7
Z_95 = 1.959963984540054

# Serial interval of COVID-19 as a gamma distribution (mean 4.7 days, sd 2.9
# days; Nishiura, Linton & Akhmetzhanov 2020), discretised over 1..21 days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_DAYS = 21
# Cori et al. (2013): gamma prior on R (shape 1, scale 5) and a 7-day window.
RT_PRIOR_SHAPE = 1.0
RT_PRIOR_SCALE = 5.0
RT_WINDOW_DAYS = 7

# Registry cells are taken as complete this many days after the day they describe.
NOWCAST_MATURITY_DAYS = 60

# Anomaly flags: trailing baseline length, minimum history and z-score threshold.
ANOMALY_BASELINE_DAYS = 28
ANOMALY_MIN_HISTORY = 14
ANOMALY_Z = 4.0
ANOMALY_MIN_SPIKE = 10

# A trough between two waves is the lowest day within this reach, and this much below both sides.
WAVE_REACH_DAYS = 35
WAVE_DEPTH = 0.7

CLUSTER_COUNT = 4
CLUSTER_SEED = 20200226
CURVE_PARTITIONS = 16


def state_daily_series(caso_full: DataFrame) -> DataFrame:
    """Per state, every day of its span with city-row sums of new cases and deaths (0 when absent)."""
    daily = state_daily_city_totals(caso_full, "new_confirmed", "new_deaths")
    return complete_daily_series(daily, ["state"], ["new_confirmed", "new_deaths"])


# --- forecast ---------------------------------------------------------------

def forecast_state_new_cases(caso_full: DataFrame, horizon: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Daily new cases per state for the next ``horizon`` days.

    The whole series is used, older days with exponentially smaller weight.
    Weekday factors (weekday mean over overall mean, at least 0) describe the
    reporting cycle; the level is the weighted mean of the cases with that
    cycle removed, and a forecast is the level times its weekday's factor.
    The 95% band comes from replaying the model: every past day is compared
    with what the level of a week before would have forecast.
    """
    by_state = Window.partitionBy("state")
    age = F.datediff(F.max("date").over(by_state), "date").cast("double")
    series = state_daily_series(caso_full).select(
        "state", "date", weekday_name("date").alias("weekday"), F.col("new_confirmed").cast("double").alias("y"), age.alias("age")
    )

    def weight(half_life: int) -> F.Column:
        return F.pow(F.lit(0.5), F.col("age") / half_life)

    def mean_over(window) -> F.Column:
        w = weight(WEEKDAY_HALF_LIFE)
        return F.try_divide(F.sum(w * F.col("y")).over(window), F.sum(w).over(window))

    overall, on_weekday = mean_over(by_state), mean_over(Window.partitionBy("state", "weekday"))
    factor = F.when(overall > 0, F.greatest(on_weekday / overall, F.lit(0.0))).otherwise(F.lit(1.0))
    days = series.select("*", factor.alias("factor"))

    past = by_state.orderBy("date")
    w = weight(LEVEL_HALF_LIFE)
    level = F.try_divide(F.sum(w * F.col("y")).over(past), F.sum(w * F.col("factor")).over(past))
    days = days.select("*", F.greatest(F.coalesce(level, F.lit(0.0)), F.lit(0.0)).alias("level"))
    error = F.col("y") - F.lag("level", ERROR_LEAD_DAYS).over(past) * F.col("factor")
    w = F.when(F.col("error").isNotNull(), weight(ERROR_HALF_LIFE))
    fit = days.select("*", error.alias("error")).groupBy("state").agg(
        F.count(F.lit(1)).alias("trained_days"), F.max("date").alias("last_observed_date"),
        F.max_by("level", "date").alias("level"),
        F.coalesce(F.sqrt(F.try_divide(F.sum(w * F.col("error") * F.col("error")), F.sum(w))), F.lit(0.0)).alias("sigma"),
        F.map_from_entries(F.collect_set(F.struct("weekday", "factor"))).alias("factors"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).withColumn(
        "forecast_date", F.date_add("last_observed_date", F.col("horizon"))
    )
    point = F.col("level") * F.coalesce(F.try_element_at("factors", weekday_name("forecast_date")), F.lit(1.0))
    band = Z_95 * F.col("sigma")
    return ahead.select(
        "state", "forecast_date", F.col("horizon").cast("int").alias("horizon"),
        point.alias("forecast"), F.greatest(point - band, F.lit(0.0)).alias("lower"), (point + band).alias("upper"),
        "last_observed_date", "trained_days",
    )


# --- effective reproduction number -------------------------------------------

def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD,
                            days: int = SERIAL_INTERVAL_DAYS) -> list[float]:
    """Discretised gamma serial interval: weight of 1..days days, summing to 1."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean

    def pdf(x: float) -> float:
        if x <= 0:
            return 0.0
        return math.exp((shape - 1) * math.log(x) - x / scale - math.lgamma(shape) - shape * math.log(scale))

    steps = 200
    weights = []
    for k in range(1, days + 1):
        lo, hi = k - 0.5, k + 0.5
        h = (hi - lo) / steps
        area = sum(pdf(lo + (i + 0.5) * h) for i in range(steps)) * h
        weights.append(area)
    total = sum(weights)
    return [w / total for w in weights]


def _gamma_quantile(shape: F.Column, scale: F.Column, z: float) -> F.Column:
    """Wilson-Hilferty approximation of a gamma quantile at standard-normal ``z``."""
    c = 1.0 / (9.0 * shape)
    return shape * scale * F.pow(F.greatest(1.0 - c + z * F.sqrt(c), F.lit(0.0)), 3)


def estimate_rt_by_state(caso_full: DataFrame, window: int = RT_WINDOW_DAYS) -> DataFrame:
    """Effective reproduction number per state and day (Cori et al. 2013).

    Incidence is the state's daily new cases (negative corrections count as
    0).  The infection pressure of a day is past incidence weighted by the
    serial interval: the state's series has no gaps, so it is a sum of 21
    ``lag`` terms in the same window that frames the estimate -- no join and
    no extra shuffle.  Over a trailing
    ``window`` days the gamma posterior of R has shape ``1 + sum(incidence)``
    and scale ``1 / (1/5 + sum(pressure))``; its mean and 95% band are
    returned once the window is full and the pressure is positive.
    """
    weights = serial_interval_weights()
    series = state_daily_series(caso_full).select(
        "state", "date", F.greatest(F.col("new_confirmed"), F.lit(0)).cast("double").alias("incidence")
    )
    w = Window.partitionBy("state").orderBy("date")
    pressure = sum(
        (F.coalesce(F.lag("incidence", k).over(w), F.lit(0.0)) * weight for k, weight in enumerate(weights, start=1)),
        F.lit(0.0),
    )
    joined = series.select("state", "date", "incidence", pressure.alias("infectiousness"))
    framed = w.rowsBetween(-(window - 1), 0)
    stats = joined.select(
        "state", "date", "incidence", "infectiousness",
        F.sum("incidence").over(framed).alias("si"),
        F.sum("infectiousness").over(framed).alias("sl"),
        F.row_number().over(w).alias("day_no"),
    )
    shape = RT_PRIOR_SHAPE + F.col("si")
    scale = 1.0 / (1.0 / RT_PRIOR_SCALE + F.col("sl"))
    ready = (F.col("day_no") > window) & (F.col("sl") > 0)
    return stats.where(ready).select(
        "state", "date",
        F.col("incidence").cast("bigint").alias("new_confirmed"),
        "infectiousness",
        (shape * scale).alias("rt"),
        _gamma_quantile(shape, scale, -Z_95).alias("rt_lower"),
        _gamma_quantile(shape, scale, Z_95).alias("rt_upper"),
    )


# --- epidemic waves -------------------------------------------------------------

def epidemic_waves_by_state(caso_full: DataFrame, reach: int = WAVE_REACH_DAYS, depth: float = WAVE_DEPTH) -> DataFrame:
    """Each state's successive waves: start, peak, end, cases and deaths.

    Daily cases are smoothed by a centred 21-day mean, with 0 for days outside the
    series, so a large first report is no peak of its own.  A new wave starts in a
    trough: a day that is the lowest within ``reach`` days on both sides (the first
    one of equal days) and lies below ``depth`` times the highest level on either
    side.  Waves follow each other without gaps, so their cases and deaths
    add up to the state's totals; the last one may still be going on.
    """
    by_day = Window.partitionBy("state").orderBy("date")
    smoothed = state_daily_series(caso_full).select(
        "*", (F.sum("new_confirmed").over(by_day.rowsBetween(-10, 10)) / 21).alias("level"), F.row_number().over(by_day).alias("day"),
    )
    before, after = by_day.rowsBetween(-reach, -1), by_day.rowsBetween(1, reach)
    level = F.col("level")
    trough = (
        (F.count("level").over(before) == reach) & (F.count("level").over(after) == reach)
        & (level < F.min("level").over(before)) & (level <= F.min("level").over(after))
        & (level < depth * F.max("level").over(before)) & (level < depth * F.max("level").over(after))
    )
    numbered = smoothed.select("*", trough.cast("int").alias("trough")).select(
        "*", (F.sum("trough").over(by_day) + 1).cast("int").alias("wave"))
    peak = F.max(F.struct("level", (-F.col("day")).alias("day"), "date"))
    return numbered.groupBy("state", "wave").agg(
        F.min("date").alias("start_date"), peak.alias("peak"), F.max("date").alias("end_date"),
        F.sum("new_confirmed").alias("cases"), F.sum("new_deaths").alias("deaths"),
    ).select("state", "wave", "start_date", F.col("peak.date").alias("peak_date"), "end_date",
             F.col("peak.level").alias("peak_daily_cases"), "cases", "deaths")


# --- registry nowcast ---------------------------------------------------------

def nowcast_registry_deaths(obito_cartorio: DataFrame, as_of: str | None = None,
                            maturity: int = NOWCAST_MATURITY_DAYS) -> DataFrame:
    """Estimate final 2020 death totals of registry cells still filling up.

    A cell's delay is the number of days between the day it describes and
    its latest extraction.  Over mature cells (extracted at least
    ``maturity`` days after their day), the completeness of a state at delay
    ``d`` is ``sum(total extracted d days after the day) / sum(final total)``
    -- a chain-ladder ratio of sums over the extractions taken exactly ``d``
    days late, falling back to all states together where a state has none.
    An immature cell's nowcast is its latest total divided by the
    completeness at its delay.  The per-cell, per-delay table (bounded by
    cells times delays) feeds every branch, so it is checkpointed once
    instead of re-scanning the registry for each.  ``as_of`` restricts the input to extractions taken by then, to
    replay the nowcast as it would have been.  One row per cell.
    """
    rows = obito_cartorio.select(
        "state", "date", iso_date("date").alias("day"), "extracted_at", "deaths_total_2020"
    ).where(F.col("day").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("extracted_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    rows = rows.withColumn("lag", F.greatest(F.datediff(F.to_date("extracted_at"), "day"), F.lit(0)))
    # Per cell and delay, the latest extraction of that delay (ties to the larger total).
    per_lag = cut_lineage(rows.groupBy("state", "date", "day", "lag").agg(
        F.max(F.struct("extracted_at", "deaths_total_2020")).alias("r")
    ))
    cells = per_lag.groupBy("state", "date", "day").agg(
        F.max(F.struct("r.extracted_at", "r.deaths_total_2020", "lag")).alias("latest")
    ).select(
        "state", "date", "day",
        F.col("latest.extracted_at").alias("last_extracted"),
        F.col("latest.deaths_total_2020").alias("reported_deaths"),
        F.col("latest.lag").alias("lag_days"),
    )
    mature = cells.where(F.col("lag_days") >= maturity).select("state", "date", F.col("reported_deaths").alias("final"))
    samples = (
        per_lag.where(F.col("lag") <= maturity)
        .select("state", "date", "lag", F.col("r.deaths_total_2020").alias("v"))
        .join(mature, ["state", "date"])
    )
    by_state = samples.groupBy("state", "lag").agg(F.sum("v").alias("v"), F.sum("final").alias("final"))
    overall = samples.groupBy("lag").agg(F.sum("v").alias("v_all"), F.sum("final").alias("final_all"))
    ratio = F.when(F.col("final") > 0, F.col("v") / F.col("final"))
    ratio_all = F.when(F.col("final_all") > 0, F.col("v_all") / F.col("final_all"))
    state_curve = by_state.select("state", F.col("lag").alias("lag_days"), ratio.alias("c_state"))
    all_curve = overall.select(F.col("lag").alias("lag_days"), ratio_all.alias("c_all"))
    curve = cells.select("state", "lag_days").distinct().join(state_curve, ["state", "lag_days"], "left").join(
        all_curve, "lag_days", "left"
    ).select("state", "lag_days", F.least(F.coalesce("c_state", "c_all"), F.lit(1.0)).alias("completeness"))
    out = cells.join(curve, ["state", "lag_days"], "left")
    is_mature = F.col("lag_days") >= maturity
    completeness = F.when(is_mature, F.lit(1.0)).otherwise(F.col("completeness"))
    nowcast = F.when(
        is_mature | completeness.isNull() | (completeness <= 0), F.col("reported_deaths").cast("double")
    ).otherwise(F.col("reported_deaths") / completeness)
    return out.select(
        "date", "state", "last_extracted", "lag_days", "reported_deaths",
        completeness.alias("completeness"),
        F.greatest(nowcast, F.col("reported_deaths").cast("double")).alias("nowcast_deaths"),
        is_mature.alias("is_mature"),
    )


# --- anomaly flags ------------------------------------------------------------

def reporting_anomaly_flags(caso_full: DataFrame, baseline: int = ANOMALY_BASELINE_DAYS,
                            z: float = ANOMALY_Z) -> DataFrame:
    """Places and days whose new cases or deaths break sharply from their own history.

    The baseline is the mean and spread of the place's previous ``baseline``
    days of the same measure.  ``spike`` marks a value at least ``z`` spreads
    above it (and at least 10), typical of a backlog dump; ``negative`` marks
    a negative count at least ``z`` spreads below it, a suspicious
    correction.  A place needs 14 days of history before it can be flagged.
    """
    w = Window.partitionBy("state", "city_ibge_code").orderBy("date").rowsBetween(-baseline, -1)
    metrics = ("new_confirmed", "new_deaths")
    stats = caso_full.select("state", "city_ibge_code", "date", *metrics).select("*", *[
        measure(m).over(w).alias(f"{m}_{name}")
        for m in metrics for name, measure in (("mean", F.avg), ("std", F.stddev_pop), ("history", F.count))
    ])

    def judged(metric: str) -> F.Column:
        value, mean, std = F.col(metric), F.col(f"{metric}_mean"), F.col(f"{metric}_std")
        score = (value - mean) / F.greatest(std, F.lit(1.0))
        kind = (
            F.when((score >= z) & (value >= ANOMALY_MIN_SPIKE), F.lit("spike"))
            .when((value < 0) & (score <= -z), F.lit("negative"))
        )
        return F.struct(
            F.lit(metric).alias("metric"), value.alias("value"), mean.alias("baseline_mean"), std.alias("baseline_std"),
            score.alias("zscore"), F.when(F.col(f"{metric}_history") >= ANOMALY_MIN_HISTORY, kind).alias("kind"),
        )

    flagged = F.filter(F.array(*map(judged, metrics)), lambda m: m["kind"].isNotNull())
    return stats.select("state", "city_ibge_code", "date", F.inline(flagged))


# --- curve clusters -------------------------------------------------------------

def place_curve_clusters(caso_full: DataFrame, k: int = CLUSTER_COUNT, seed: int = CLUSTER_SEED) -> DataFrame:
    """Group places by the shape of their per-capita epidemic curves.

    A place's curve is its monthly share of all its new cases (negative
    corrections count as 0), so places of any size compare by timing alone.
    MLlib's distributed k-means groups the curves.  Places without a code or
    any cases are left out; without a population, ``cases_per_100k`` is NULL.
    The curves are stored once, each at a place that depends on its key
    alone, so the clusters do not depend on how the input is partitioned.
    """
    rows = caso_full.where((F.col("place_type") == "city") & F.col("city_ibge_code").isNotNull()).select(
        "state", "city_ibge_code", "city", "estimated_population",
        month_text("date").alias("month"), F.greatest(F.col("new_confirmed"), F.lit(0)).alias("cases"),
    )
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    names = [f"m{i}" for i in range(len(months))]
    places = rows.groupBy("state", "city_ibge_code").agg(
        F.min("city").alias("city"), F.max("estimated_population").alias("population"), F.sum("cases").alias("total"),
        *[F.sum(F.when(F.col("month") == m, F.col("cases")).otherwise(0)).alias(name) for m, name in zip(months, names)],
    ).where(F.col("total") > 0)
    shares = places.select("state", "city_ibge_code", "city", "population", "total",
                           *[(F.col(name) / F.col("total")).alias(name) for name in names])
    shares = cut_lineage(shares.repartition(CURVE_PARTITIONS, "state", "city_ibge_code")
                         .sortWithinPartitions("state", "city_ibge_code"))
    features = VectorAssembler(inputCols=names, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    curve = F.array(*names)
    return model.transform(features).select(
        "state", "city_ibge_code", "city",
        F.col("cluster").cast("int").alias("cluster"),
        F.element_at(F.array(*map(F.lit, months)), F.array_position(curve, F.array_max(curve)).cast("int")).alias("peak_month"),
        F.when(F.col("population") > 0, F.col("total") * 100000.0 / F.col("population")).alias("cases_per_100k"),
    )


def _over_series(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(RawTables(spark, root).caso_full)
    run.__name__ = f"{fn.__name__}_at"
    run.__doc__ = f"{fn.__name__} over the daily case series stored under ``root``."
    return run


forecast_state_new_cases_at = _over_series(forecast_state_new_cases)
epidemic_waves_by_state_at = _over_series(epidemic_waves_by_state)
estimate_rt_by_state_at = _over_series(estimate_rt_by_state)
reporting_anomaly_flags_at = _over_series(reporting_anomaly_flags)
place_curve_clusters_at = _over_series(place_curve_clusters)


def nowcast_registry_deaths_at(spark: SparkSession, root: str) -> DataFrame:
    return nowcast_registry_deaths(RawTables(spark, root).obito_cartorio)
