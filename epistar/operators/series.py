"""Building blocks for per-key date series: gaps, running sums, daily totals.

Every helper first reduces its input to at most one row per key and day with
a partial (map-side) aggregate, and only then orders rows within a key.  A
key's ordered work is therefore bounded by the calendar, however many
repeated rows or reports a single hot key receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_summary(dates: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Span, covered days, missing days and the longest silence per key.

    ``dates`` holds one row per key and distinct non-NULL date.  Output:
    ``keys, first_date, last_date, days, missing_days, longest_gap``.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    with_gap = dates.withColumn(
        "_gap", F.datediff(F.col(date_col), F.lag(date_col).over(w)) - 1
    )
    return with_gap.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    ).withColumn(
        "missing_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint"),
    )


def distinct_key_dates(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """One row per key and non-NULL date."""
    return df.where(F.col(date_col).isNotNull()).select(*keys, date_col).distinct()


def state_daily_city_totals(caso_full: DataFrame, *measures: str) -> DataFrame:
    """Per state and date, sums of ``measures`` over rows with place_type 'city'.

    The unassigned bucket counts as a city; state-level rows are excluded so
    places are not counted twice.
    """
    cols = measures or ("new_confirmed",)
    return (
        caso_full.where(F.col("place_type") == "city")
        .groupBy("state", "date")
        .agg(*[F.sum(m).alias(m) for m in cols])
    )


def day_number(c: str) -> F.Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(F.col(c))


def complete_daily_series(daily: DataFrame, keys: Sequence[str], measures: Sequence[str],
                          date_col: str = "date") -> DataFrame:
    """Fill each key's span from its first to its last date, missing days as 0.

    Each present day is expanded, with ``sequence``, to itself and the absent
    days before the key's next present day (those get 0), so one window over
    the input does it: no calendar join, no second scan of the source.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    until = F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), F.col(date_col))
    spans = daily.select(*keys, F.col(date_col).alias("_from"), *measures, until.alias("_until"))
    days = spans.select("*", F.explode(F.sequence("_from", "_until")).alias(date_col))
    types = dict(daily.dtypes)
    zero = {m: F.lit(0).cast(types[m]) for m in measures}
    return days.select(
        *keys, date_col,
        *[F.when(F.col(date_col) == F.col("_from"), F.coalesce(F.col(m), zero[m])).otherwise(zero[m]).alias(m)
          for m in measures],
    )
