"""How places report: days on which their rhythm changed for good, and which places report in which months."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date, month_text
from epistar.sources.tables import RawTables

CHANGE_COST = 5.0  # what a further segment has to gain
EQUAL_COST = 1e-9
SKETCH_SIZE = 16  # log2 of the hashes that a monthly summary keeps: exact up to 65,536 places, within about 0.4% above


def change_points(reports: np.ndarray) -> list[int]:
    """Where to cut a series of 0s and 1s so that the total cost is smallest.

    A segment of ``n`` days with ``r`` reports costs ``r - r^2 / n``, little if it has nearly all or nearly none; each cut costs ``CHANGE_COST``.
    The best cuts of every rest of the series are found from its end backwards.  Of equal costs the earliest cuts win.
    """
    n, sums = len(reports), np.append(0, np.cumsum(reports)).astype(float)
    best, following = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    after = np.append(np.full(n, CHANGE_COST), 0.0)  # no cut follows the last segment
    for start in range(n - 1, -1, -1):
        held = sums[start + 1:] - sums[start]
        cost = held - held ** 2 / np.arange(1, n - start + 1) + after[start + 1:] + best[start + 1:]
        first = int(np.argmax(cost <= cost.min() + EQUAL_COST))
        best[start], following[start] = cost[first], start + 1 + first
    cuts, at = [], int(following[0]) if n else 0
    while at < n:
        cuts.append(at)
        at = int(following[at])
    return cuts


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, days in enumerate(batch.column("days")):
            reports = days.values.field("reported").to_numpy(zero_copy_only=False)
            cuts = change_points(reports)
            shares = [part.mean() for part in np.split(reports, cuts)] if cuts else []
            out += [(row, days.values.field("date")[cut].as_py(), a, b) for cut, a, b in zip(cuts, shares, shares[1:])]
        rows, dates, before, after = zip(*out) if out else ((),) * 4
        of_place = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("state", "city_ibge_code")]
        yield pa.RecordBatch.from_arrays([*of_place, pa.array(dates, pa.date32()), pa.array(before, pa.float64()), pa.array(after, pa.float64())],
                                         ["state", "city_ibge_code", "change_date", "share_before", "share_after"])


def reporting_change_points(caso_full: DataFrame) -> DataFrame:
    """Days on which a place began to report more or less often for good, with the share of days with a report before and after.

    A day has a report unless its values are carried forward.  Each place's days are one row, whose length the calendar bounds.
    """
    days = F.array_sort(F.collect_list(F.struct("date", (~F.col("is_repeated")).cast("int").alias("reported"))))
    return caso_full.groupBy("state", "city_ibge_code").agg(days.alias("days")).mapInArrow(
        _changes, "state string, city_ibge_code long, change_date date, share_before double, share_after double")


def store_monthly_places(caso: DataFrame, folder: str) -> None:
    """Store one small summary of the reporting places for each month with reports, as a theta sketch of their codes."""
    month = month_text(iso_date("date"))
    places = caso.where(F.col("city_ibge_code").isNotNull()).groupBy(month.alias("month")).agg(
        F.theta_sketch_agg("city_ibge_code", F.lit(SKETCH_SIZE)).alias("places"))
    places.where("month IS NOT NULL").write.parquet(folder)


def place_overlap_between_months(summaries: DataFrame) -> DataFrame:
    """For every two months, about how many places reported in both, only in the earlier or only in the later one.

    Only the stored summaries are read (see :func:`store_monthly_places`), one for each month.
    """
    earlier, later = summaries.select("month", F.col("places").alias("a")), summaries.select(F.col("month").alias("later_month"), F.col("places").alias("b"))
    size = F.theta_sketch_estimate
    return earlier.join(later, F.col("month") < F.col("later_month")).select(
        "month", "later_month", size(F.theta_intersection("a", "b")).alias("approx_both"),
        size(F.theta_difference("a", "b")).alias("approx_stopped"), size(F.theta_difference("b", "a")).alias("approx_started"))
