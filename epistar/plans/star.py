"""The star schema: cleaned bulletins, three dimensions and two fact tables.

Each model is a pure function from input DataFrames to one DataFrame; the
``*_at(spark, root)`` variants read the raw feeds stored under ``root``.

The models reproduce the warehouse layout as it has always been loaded,
including its quirks, because downstream reports depend on it:

* ``fact_covid_cases`` has no location key and keeps ``date_key`` as the
  report's date text; it sums every input row, so repeated reports inflate
  every measure, populations and the rate included.
* ``fact_covid_deaths`` keeps every registry row and every extraction; its
  ``location_key`` is the state code, not the place code used by
  ``dim_location``, so the two do not join.
* ``dim_cause`` reuses the COVID-19 death count as ``cause_name`` and
  ``cause_key``; both are counts and need not be unique.
* ``dim_date`` covers dates seen in bulletins and case reports only, does not
  fill gaps and holds one all-NULL row when any of those dates is unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date, weekday_name
from epistar.operators.relational import drop_header_rows, grouped_sum, union_distinct
from epistar.sources.tables import RawTables

BULLETIN_COLUMNS = ("date", "notes", "state", "url")
HEADER_TOKEN = "date"

CAUSE_COLUMNS_2019 = (
    "deaths_indeterminate_2019",
    "deaths_respiratory_failure_2019",
    "deaths_others_2019",
    "deaths_pneumonia_2019",
    "deaths_septicemia_2019",
    "deaths_sars_2019",
)

CASE_MEASURES = {
    "total_confirmed": "confirmed",
    "total_deaths": "deaths",
    "estimated_population_2019": "estimated_population_2019",
    "estimated_population": "estimated_population",
    "confirmed_per_100k_inhabitants": "confirmed_per_100k_inhabitants",
}


def clean_bulletins(boletim: DataFrame) -> DataFrame:
    """Headerless bulletin listing to ``date DATE, notes, state, url``.

    Rows whose first column is NULL or exactly ``date`` (a header line that
    arrived as data) are dropped; an upper-case header stays and its date is
    NULL.  The date is read strictly (see :func:`iso_date`); the other three
    columns are passed through unchanged.  No shuffle.
    """
    kept = drop_header_rows(boletim, "col0", HEADER_TOKEN)
    return kept.select(
        iso_date("col0").alias("date"),
        F.col("col1").alias("notes"),
        F.col("col2").alias("state"),
        F.col("col3").alias("url"),
    )


def dim_date(bulletins: DataFrame, caso: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct date in cleaned bulletins or cases.

    ``bulletins`` is the output of :func:`clean_bulletins`.  Deduplication
    happens once, over the union, with a map-side partial aggregate, so the
    shuffle carries at most one row per date and map task.
    """
    dates = union_distinct(
        bulletins.select("date"),
        caso.select(iso_date("date").alias("date")),
    )
    return dates.select(
        F.col("date"),
        F.col("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_name("date").alias("weekday"),
    )


def dim_location(caso: DataFrame) -> DataFrame:
    """Distinct ``(state, city, location_key, place_type)`` with the place code as key.

    Text is compared exactly as stored, so spelling variants of one place
    are separate rows and the key may repeat or be NULL.
    """
    return caso.select(
        "state", "city", F.col("city_ibge_code").alias("location_key"), "place_type"
    ).distinct()


def dim_cause(obito_cartorio: DataFrame) -> DataFrame:
    """Distinct combinations of the six 2019 cause counts and the COVID-19 count."""
    return (
        obito_cartorio.select(*CAUSE_COLUMNS_2019, "deaths_covid19")
        .distinct()
        .select(
            *CAUSE_COLUMNS_2019,
            F.col("deaths_covid19").alias("cause_name"),
            F.col("deaths_covid19").alias("cause_key"),
        )
    )


def fact_covid_cases(caso: DataFrame) -> DataFrame:
    """Sums of the case measures per ``(date text, state, city, place_type)``."""
    sums = grouped_sum(caso, ["date", "state", "city", "place_type"], CASE_MEASURES)
    return sums.withColumnRenamed("date", "date_key")


def fact_covid_deaths(obito_cartorio: DataFrame) -> DataFrame:
    """Registry deaths row for row, keyed by date text and state.  No shuffle."""
    return obito_cartorio.select(
        F.col("date").alias("date_key"),
        F.col("state").alias("location_key"),
        F.col("deaths_covid19").alias("covid19_deaths"),
        "deaths_total_2019",
        "deaths_total_2020",
    )


def star_models(boletim: DataFrame, caso: DataFrame, obito_cartorio: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables, in load order."""
    return {
        "dim_date": dim_date(clean_bulletins(boletim), caso),
        "dim_location": dim_location(caso),
        "dim_cause": dim_cause(obito_cartorio),
        "fact_covid_cases": fact_covid_cases(caso),
        "fact_covid_deaths": fact_covid_deaths(obito_cartorio),
    }


def clean_bulletins_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_bulletins(RawTables(spark, root).boletim)


def dim_date_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dim_date(clean_bulletins(raw.boletim), raw.caso)


def dim_location_at(spark: SparkSession, root: str) -> DataFrame:
    return dim_location(RawTables(spark, root).caso)


def dim_cause_at(spark: SparkSession, root: str) -> DataFrame:
    return dim_cause(RawTables(spark, root).obito_cartorio)


def fact_covid_cases_at(spark: SparkSession, root: str) -> DataFrame:
    return fact_covid_cases(RawTables(spark, root).caso)


def fact_covid_deaths_at(spark: SparkSession, root: str) -> DataFrame:
    return fact_covid_deaths(RawTables(spark, root).obito_cartorio)
