"""Analyses of the case reports (``caso``): per-place series and reconciliations.

A *place* is ``(state, city_ibge_code)`` with NULL codes equal (the per-state
bucket of unassigned cases has no code); city text is ignored because one
place may be spelled several ways.  Only rows whose date text reads as a real
``yyyy-mm-dd`` day take part.  Reports are first reduced to one row per place
and day with map-side partial aggregation -- repeated rows and second reports
collapse before any shuffle -- and only then ordered per place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.operators.series import gap_summary
from epistar.operators.sketches import approx_distinct
from epistar.plans.star import dim_location, fact_covid_cases
from epistar.sources.tables import RawTables

PLACE = ("state", "city_ibge_code")


def valid_reports(caso: DataFrame) -> DataFrame:
    """Case rows whose date text is a real day, with ``date`` as DATE."""
    return caso.withColumn("date", iso_date("date")).where(F.col("date").isNotNull())


def place_day_counts(caso: DataFrame) -> DataFrame:
    """Per place and valid day: the largest reported confirmed and deaths."""
    return (
        valid_reports(caso)
        .groupBy(*PLACE, "date")
        .agg(F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"))
    )


def _change(value: str, first: Column, w: Window) -> Column:
    return F.when(first, F.col(value)).otherwise(F.col(value) - F.lag(value).over(w))


def daily_new_cases_by_place(caso: DataFrame) -> DataFrame:
    """Cumulative reports turned into daily changes per place and report date."""
    w = Window.partitionBy(*PLACE).orderBy("date")
    first = F.lag("date").over(w).isNull()
    return place_day_counts(caso).select(
        *PLACE,
        "date",
        "confirmed",
        "deaths",
        _change("confirmed", first, w).alias("new_confirmed"),
        _change("deaths", first, w).alias("new_deaths"),
    )


def latest_counts_per_place(caso: DataFrame) -> DataFrame:
    """Counts of each place's most recent valid report date."""
    per_day = valid_reports(caso).groupBy(*PLACE, "date").agg(
        F.max("confirmed").alias("confirmed"),
        F.max("deaths").alias("deaths"),
        F.min("city").alias("city"),
        F.count(F.lit(1)).alias("report_rows"),
    )
    latest = per_day.groupBy(*PLACE).agg(
        F.max(F.struct("date", "confirmed", "deaths", "city", "report_rows")).alias("r")
    )
    return latest.select(
        *PLACE,
        F.col("r.city").alias("city"),
        F.col("r.date").alias("last_date"),
        F.col("r.confirmed").alias("confirmed"),
        F.col("r.deaths").alias("deaths"),
        F.col("r.report_rows").alias("report_rows"),
    )


def first_case_date_per_place(caso: DataFrame) -> DataFrame:
    """First day with a confirmed case and first day with a death, per place."""
    firsts = valid_reports(caso).groupBy(*PLACE).agg(
        F.min(F.when(F.col("confirmed") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("deaths") > 0, F.col("date"))).alias("first_death_date"),
    )
    return firsts.where(F.col("first_case_date").isNotNull()).select(
        *PLACE,
        "first_case_date",
        "first_death_date",
        F.datediff("first_death_date", "first_case_date").alias("days_to_first_death"),
    )


def place_report_gaps(caso: DataFrame) -> DataFrame:
    """Span, reported days, missing days and the longest silence per place."""
    dates = valid_reports(caso).select(*PLACE, "date").distinct()
    return gap_summary(dates, list(PLACE)).select(
        *PLACE,
        "first_date",
        "last_date",
        F.col("days").alias("report_days"),
        "missing_days",
        "longest_gap",
    )


def city_state_reconciliation(caso: DataFrame) -> DataFrame:
    """State-level reports against the sum of their places' reports that day."""
    typed = valid_reports(caso).where(F.col("place_type").isin("city", "state"))
    per_place = typed.groupBy("state", "date", "place_type", "city_ibge_code").agg(
        F.max("confirmed").alias("confirmed")
    )
    is_state = F.col("place_type") == "state"
    is_city = F.col("place_type") == "city"
    per_day = per_place.groupBy("state", "date").agg(
        F.max(is_state).alias("has_state"),
        F.max(F.when(is_state, F.col("confirmed"))).alias("state_confirmed"),
        F.sum(F.when(is_city, F.col("confirmed"))).alias("cities_confirmed"),
        F.count(F.when(is_city, F.col("confirmed"))).alias("cities_reporting"),
    )
    return per_day.where("has_state").select(
        "state",
        "date",
        "state_confirmed",
        "cities_confirmed",
        "cities_reporting",
        (F.col("state_confirmed") - F.col("cities_confirmed")).alias("difference"),
    )


def place_type_pivot(caso: DataFrame) -> DataFrame:
    """Confirmed totals per state and day, one column per place type.

    Written as conditional sums rather than ``pivot`` so the column set is
    fixed and no extra pass is needed to discover the place types.
    """
    return (
        valid_reports(caso)
        .groupBy("date", "state")
        .agg(
            F.sum(F.when(F.col("place_type") == "city", F.col("confirmed"))).alias("city_confirmed"),
            F.sum(F.when(F.col("place_type") == "state", F.col("confirmed"))).alias("state_confirmed"),
        )
    )


def rebuild_full_series(caso: DataFrame) -> DataFrame:
    """Gap-free daily series per place, carrying the latest report forward.

    Each report (place and day with a non-NULL confirmed) is expanded to the
    days up to the next report, or to the last valid date of all case reports
    for a place's final report, so carrying values forward needs no join with
    a calendar.  The end date is a scalar subquery planned with the rest.
    """
    valid = valid_reports(caso)
    last_day = valid.select(F.max("date")).scalar()
    reports = (
        valid.where(F.col("confirmed").isNotNull())
        .groupBy(*PLACE, "date")
        .agg(F.max("confirmed").alias("c"), F.max("deaths").alias("d"))
    )
    w = Window.partitionBy(*PLACE).orderBy("date")
    spans = reports.select(
        *PLACE,
        "date",
        "c",
        "d",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("c").over(w).alias("prev_c"),
        F.lag("d").over(w).alias("prev_d"),
        F.min("date").over(w).alias("first_date"),
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), last_day).alias("until"),
    )
    days = spans.select("*", F.explode(F.sequence("date", "until")).alias("day"))
    on_report = F.col("day") == F.col("date")
    first = F.col("prev_date").isNull()
    return days.select(
        *PLACE,
        F.col("day").alias("date"),
        F.col("date").alias("last_available_date"),
        F.col("c").alias("last_available_confirmed"),
        F.col("d").alias("last_available_deaths"),
        (~on_report).alias("is_repeated"),
        (F.datediff("day", "first_date") + 1).alias("order_for_place"),
        F.when(on_report & first, F.col("c"))
        .when(on_report, F.col("c") - F.col("prev_c"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("new_confirmed"),
        F.when(on_report & first, F.col("d"))
        .when(on_report, F.col("d") - F.col("prev_d"))
        .otherwise(F.col("d") - F.col("d"))
        .alias("new_deaths"),
    )


def case_facts_with_location_key(caso: DataFrame) -> DataFrame:
    """Case facts with the location dimension's key attached.

    The dimension is first reduced to one row per (state, city, place_type)
    with its smallest place code and how many codes it has, so the join --
    NULLs equal, as in the dimension -- never repeats a fact.
    """
    place = ("state", "city", "place_type")
    keys = dim_location(caso).groupBy(*[F.col(c).alias(f"_{c}") for c in place]).agg(
        F.min("location_key").alias("location_key"), F.count("location_key").alias("keys")
    )
    facts = fact_covid_cases(caso)
    same_place = [facts[c].eqNullSafe(keys[f"_{c}"]) for c in place]
    return facts.join(keys, same_place, "left").select(*facts.columns, "location_key", "keys")


def location_key_conflicts(caso: DataFrame) -> DataFrame:
    """Place codes that appear in more than one location-dimension row."""
    return (
        dim_location(caso)
        .where(F.col("location_key").isNotNull())
        .groupBy("location_key")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .where(F.col("variants") > 1)
    )


def approx_distinct_places_by_state(caso: DataFrame) -> DataFrame:
    """Rows and an approximate count of distinct place codes per state."""
    return caso.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct("city_ibge_code").alias("approx_places"),
    )


def caso_vs_full_reconciliation(caso: DataFrame, caso_full: DataFrame) -> DataFrame:
    """Each place's latest report against its last day in the daily series.

    Both sides are tagged and unioned, then reduced with one aggregate per
    place: ``max(struct(date, confirmed))`` yields the latest date and the
    largest count on it.  The union plus a single shuffle replaces a full
    outer join, and NULL place codes group together on their own.
    """
    empty = F.lit(None).cast("struct<date:date,confirmed:bigint>")
    report = valid_reports(caso).select(
        *PLACE, F.struct("date", "confirmed").alias("r"), empty.alias("s")
    )
    series = caso_full.select(
        *PLACE, empty.alias("r"),
        F.struct("date", F.col("last_available_confirmed").alias("confirmed")).alias("s"),
    )
    latest = report.unionByName(series).groupBy(*PLACE).agg(F.max("r").alias("r"), F.max("s").alias("s"))
    return latest.select(
        *PLACE,
        F.col("r.date").alias("report_date"),
        F.col("r.confirmed").alias("report_confirmed"),
        F.col("s.date").alias("series_date"),
        F.col("s.confirmed").alias("series_confirmed"),
        F.coalesce(F.col("r.confirmed") == F.col("s.confirmed"), F.lit(False)).alias("matches"),
    )


def daily_new_cases_by_place_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_new_cases_by_place(RawTables(spark, root).caso)


def latest_counts_per_place_at(spark: SparkSession, root: str) -> DataFrame:
    return latest_counts_per_place(RawTables(spark, root).caso)


def first_case_date_per_place_at(spark: SparkSession, root: str) -> DataFrame:
    return first_case_date_per_place(RawTables(spark, root).caso)


def place_report_gaps_at(spark: SparkSession, root: str) -> DataFrame:
    return place_report_gaps(RawTables(spark, root).caso)


def city_state_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    return city_state_reconciliation(RawTables(spark, root).caso)


def place_type_pivot_at(spark: SparkSession, root: str) -> DataFrame:
    return place_type_pivot(RawTables(spark, root).caso)


def rebuild_full_series_at(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_full_series(RawTables(spark, root).caso)


def case_facts_with_location_key_at(spark: SparkSession, root: str) -> DataFrame:
    return case_facts_with_location_key(RawTables(spark, root).caso)


def location_key_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return location_key_conflicts(RawTables(spark, root).caso)


def approx_distinct_places_by_state_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_places_by_state(RawTables(spark, root).caso)


def caso_vs_full_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return caso_vs_full_reconciliation(raw.caso, raw.caso_full)
