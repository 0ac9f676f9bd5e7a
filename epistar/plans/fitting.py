"""Deaths that fit several known totals at once, by iterative proportional fitting.

Starting from a first guess for every cell, the cells of each row and each column are scaled to
their totals in turn until all totals hold (Deming and Stephan 1940).  The result keeps the guess's structure:
it is the guess times a factor for each total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.plans.registry import CAUSES
from epistar.plans.series import city_rows, corrected_daily_series
from epistar.session import cut_lineage
from epistar.sources.tables import RawTables

YEAR = 2020
TOLERANCE = 1e-8  # relative difference to the totals at which fitting ends
MOST_ROUNDS = 2000


def last_known(obito_cartorio: DataFrame, *columns: str) -> DataFrame:
    """Per date and state the given columns at the latest extraction; the largest value if several share its time."""
    taken = obito_cartorio.groupBy("date", "state", "extracted_at").agg(*[F.max(c).alias(c) for c in columns])
    return taken.groupBy("date", "state").agg(F.max(F.struct("extracted_at", *columns)).alias("r")).select(
        "date", "state", *[f"r.{c}" for c in columns])


def place_month_deaths(caso_full: DataFrame, obito_cartorio: DataFrame) -> DataFrame:
    """COVID-19 deaths per place and month of 2020 that fit the registry's monthly totals and the places' shares of deaths.

    The case series says where people died, the registry how many died in a state and month.  ``deaths`` agrees with both: a state's places add up
    to its registry total in every month, and a place's months to its ``series_deaths`` times the state's ``ratio`` between both sources.
    The guess is one death more than the series has, so no month is ruled out.  A state without deaths in the series has no ratio and no estimate.

    Only one factor for each state and month passes through the driver; in each round the places send sums of their months.
    """
    series = corrected_daily_series(city_rows(caso_full)).where(F.year("date") == YEAR)
    per_month = [F.coalesce(F.sum(F.when(F.month("date") == m, F.col("new_deaths"))), F.lit(0)) for m in range(1, 13)]
    places = series.groupBy("state", "city_ibge_code").agg(F.array(*per_month).alias("series"))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    places = cut_lineage(places.select("*", F.transform("series", lambda n: 1.0 + n).alias("guess"), total("series").alias("place_total")))

    day = iso_date("date")
    registered = last_known(obito_cartorio, "deaths_covid19").where(F.year(day) == YEAR).groupBy("state", F.month(day).alias("month")).agg(
        F.coalesce(F.sum("deaths_covid19"), F.lit(0)).alias("deaths")).collect()
    in_series = {r.state: r.deaths for r in places.groupBy("state").agg(F.sum("place_total").alias("deaths")).collect()}
    wanted = {state: np.zeros(12) for state in in_series}
    for r in registered:
        if r.state in wanted:
            wanted[r.state][r.month - 1] = r.deaths
    ratios = {state: float(wanted[state].sum() / n) if n else None for state, n in in_series.items()}
    factors = {state: (totals > 0).astype(float) for state, totals in wanted.items()}

    def fitted() -> DataFrame:
        """Each place's months times the states' current factors, scaled to the place's own total."""
        known = [(state, ratios[state], f.tolist()) for state, f in factors.items()]
        known = places.sparkSession.createDataFrame(known, "of_state string, ratio double, factors array<double>")
        cells = places.join(F.broadcast(known), F.col("state").eqNullSafe(F.col("of_state"))).withColumn(
            "cells", F.zip_with("guess", "factors", lambda g, f: g * f))
        scale = F.when(F.col("place_total") * F.col("ratio") == 0, 0.0).otherwise(F.col("place_total") * F.col("ratio") / total("cells"))
        return cells.withColumn("deaths", F.transform(F.col("cells"), lambda x: x * scale))

    for _ in range(MOST_ROUNDS if any(ratios.values()) else 0):
        sums = fitted().where("ratio > 0").groupBy("state").agg(F.array(*[F.sum(F.col("deaths")[m]) for m in range(12)]).alias("sums")).collect()
        off = 0.0
        for r in sums:
            change = np.divide(wanted[r.state], r.sums, out=np.zeros(12), where=wanted[r.state] > 0)
            factors[r.state] *= change
            off = max(off, np.abs(change[wanted[r.state] > 0] - 1).max())
        if off <= TOLERANCE:
            break
    month = F.explode(F.arrays_zip("series", F.sequence(F.lit(1), F.lit(12)).alias("month"), "deaths")).alias("m")
    return fitted().select("state", "city_ibge_code", "ratio", month).select(
        "state", "city_ibge_code", "m.month", F.col("m.series").alias("series_deaths"), "ratio", F.when(F.col("ratio").isNotNull(), F.col("m.deaths")).alias("deaths"))


def fitted_factors(guess: np.ndarray, wanted: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """Scale ``guess`` by a factor for each group of every grouping until its sums equal those of ``wanted``."""
    cells = guess.astype(float)
    for _ in range(MOST_ROUNDS):
        off = 0.0
        for group in groups:
            have, want = np.bincount(group, cells), np.bincount(group, wanted)
            change = np.divide(want, have, out=np.zeros(len(have)), where=have > 0)
            cells = cells * change[group]
            off = max([off, *np.abs(change[want > 0] - 1)])
        if off <= TOLERANCE:
            break
    return cells


def death_rate_model(obito_cartorio: DataFrame) -> DataFrame:
    """Deaths of 2020 by state, week and cause against what the general pattern lets expect.

    ``expected`` is the count of 2019 times an effect of the state, one of the week and one of the cause, fitted as a Poisson model: its sums
    equal the deaths of 2020 for every state, week and cause.  Where both differ widely, a state's week or cause left the pattern.
    Days count if both years have a number.  The cells, whose number the calendar bounds, are fitted together.
    """
    years = ("2019", "2020")
    known = last_known(obito_cartorio, "epidemiological_week_2020", *[f"deaths_{c}_{y}" for c in CAUSES for y in years])
    causes = F.inline(F.array(*[F.struct(F.lit(c).alias("cause"), *[F.col(f"deaths_{c}_{y}").alias(f"deaths_{y}") for y in years]) for c in CAUSES]))
    cells = known.select("state", F.col("epidemiological_week_2020").alias("week"), causes).where("deaths_2019 IS NOT NULL AND deaths_2020 IS NOT NULL").groupBy(
        "state", "week", "cause").agg(F.sum("deaths_2019").alias("deaths_2019"), F.sum("deaths_2020").alias("deaths_2020")).toPandas()
    used = cells["deaths_2019"] > 0
    some = cells[used]
    groups = [some[c].factorize(use_na_sentinel=False)[0] for c in ("state", "week", "cause")]
    expected = np.full(len(cells), np.nan)
    expected[used] = fitted_factors(some["deaths_2019"].to_numpy(), some["deaths_2020"].to_numpy(), groups) if len(some) else []
    rows = [(s, None if w != w else int(w), c, int(a), int(b), None if x != x else float(x)) for (s, w, c, a, b), x in zip(cells.itertuples(index=False), expected)]
    return obito_cartorio.sparkSession.createDataFrame(rows, "state string, week int, cause string, deaths_2019 long, deaths_2020 long, expected double")


def place_month_deaths_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return place_month_deaths(raw.caso_full, raw.obito_cartorio)


def death_rate_model_at(spark: SparkSession, root: str) -> DataFrame:
    return death_rate_model(RawTables(spark, root).obito_cartorio)
