"""A star schema whose facts join to their dimensions.

The historical layout (:mod:`epistar.plans.star`) has facts without usable keys.
Here each key is made from what it identifies, so facts get theirs without a
lookup: the day, the cause's name, and the place's state, type and code.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.functions.text import normalise_state
from epistar.plans.quality import calendar_fill_dim_date

# Each cause's name and the registry column with its 2020 count.
CAUSES = {
    "covid19": "deaths_covid19",
    "indeterminate": "deaths_indeterminate_2020",
    "respiratory_failure": "deaths_respiratory_failure_2020",
    "others": "deaths_others_2020",
    "pneumonia": "deaths_pneumonia_2020",
    "septicemia": "deaths_septicemia_2020",
    "sars": "deaths_sars_2020",
}
# Reference SQL for the summary, over the raw feeds.
SUMMARY_SQL = resources.files(__package__).joinpath("linked_star.sql").read_text(encoding="utf-8")
PLACE = ("state", "place_type", "city_ibge_code")


def place_key() -> Column:
    """Text that names a place; absent parts are left out, so NULLs are equal and the key is never NULL."""
    return F.to_json(F.struct(*PLACE))


def dim_location(caso: DataFrame, obito_cartorio: DataFrame) -> DataFrame:
    """Every reported place, and a place of type ``state`` for registry states that have none."""
    places = caso.select(*PLACE).distinct()
    states = places.where("place_type = 'state'").select(F.col("state").alias("known"))
    missing = obito_cartorio.select("state").distinct().join(states, F.col("state").eqNullSafe(F.col("known")), "left_anti")
    extra = missing.select("state", F.lit("state").alias("place_type"), F.lit(None).cast("bigint").alias("city_ibge_code"))
    return places.unionByName(extra).select(place_key().alias("location_key"), *PLACE)


def fact_covid_cases(caso: DataFrame) -> DataFrame:
    """Per place and day the largest counts, and their change since the place's previous known ones."""
    daily = caso.groupBy(*PLACE, F.col("date").alias("date_key")).agg(
        F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"))
    before = Window.partitionBy(*PLACE).orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    change = lambda c: F.col(c) - F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0))
    return daily.select("date_key", place_key().alias("location_key"), "confirmed", "deaths",
                        change("confirmed").alias("new_confirmed"), change("deaths").alias("new_deaths"))


def registry_counts(obito_cartorio: DataFrame) -> DataFrame:
    """Per state, day and cause the count of the latest extraction, the largest if it has several."""
    latest = obito_cartorio.groupBy("state", F.col("date").alias("date_key")).agg(
        *[F.max(F.struct("extracted_at", F.col(column).alias("deaths"))).alias(cause) for cause, column in CAUSES.items()])
    return latest.unpivot(["state", "date_key"], list(CAUSES), "cause_key", "latest").select("state", "date_key", "cause_key", "latest.*")


def fact_covid_deaths(counts: DataFrame, locations: DataFrame) -> DataFrame:
    """The registry's counts with the key of the state's place; ``extracted_at`` tells later loads which count is newer."""
    states = locations.where("place_type = 'state'").groupBy(F.col("state").alias("known")).agg(
        F.min("location_key").alias("location_key"))
    placed = counts.join(states, F.col("state").eqNullSafe(F.col("known")), "left")
    return placed.select("date_key", "location_key", "cause_key", "deaths", "extracted_at")


def with_known_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The same facts; a key that its dimension lacks is an error when the rows are written."""
    for key, dimension in dimensions.items():
        found = dimension.select(F.col(key).alias("known"))
        missing = F.raise_error(F.concat(F.lit(f"no dimension row for {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
        facts = facts.join(found, F.col(key) == F.col("known"), "left").withColumn(
            key, F.when(F.col("known").isNotNull(), F.col(key)).otherwise(missing)).drop("known")
    return facts


def monthly_summary(cases: DataFrame, deaths: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """New cases and deaths per state, place type and month, with registry deaths on the rows of whole states."""
    none = F.lit(None).cast("bigint")
    covid = F.col("cause_key") == "covid19"
    facts = cases.select("date_key", "location_key", "new_confirmed", "new_deaths",
                         none.alias("covid19_deaths"), none.alias("other_deaths")).unionByName(
        deaths.select("date_key", "location_key", none.alias("new_confirmed"), none.alias("new_deaths"),
                      F.when(covid, F.col("deaths")).alias("covid19_deaths"),
                      F.when(~covid, F.col("deaths")).alias("other_deaths")))
    return facts.join(dates, "date_key").join(locations, "location_key").groupBy("state", "place_type", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("new_confirmed", "new_deaths", "covid19_deaths", "other_deaths")])


def build_linked_star_schema(spark: SparkSession, boletim: DataFrame, caso: DataFrame,
                             obito_cartorio: DataFrame, target_schema: str) -> DataFrame:
    """Load three dimensions and two fact tables that join, replacing earlier contents.

    States are trimmed and upper-cased.  Case and registry rows whose date is
    not a real day go unchanged to ``quarantine_caso`` and
    ``quarantine_obito_cartorio``.  A fact whose key its dimension lacks stops
    the load.  Returns :func:`monthly_summary` of the stored tables.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{target_schema}`")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.mode("overwrite").saveAsTable(f"`{target_schema}`.`{name}`")
        return spark.table(f"`{target_schema}`.`{name}`")

    def dated(name: str, frame: DataFrame) -> DataFrame:
        stored(f"quarantine_{name}", frame.where(iso_date("date").isNull()))
        return frame.withColumns({"date": iso_date("date"), "state": normalise_state("state")}).where("date IS NOT NULL")

    dates = stored("dim_date", calendar_fill_dim_date(boletim, caso, obito_cartorio))
    reports, registry = dated("caso", caso), dated("obito_cartorio", obito_cartorio)
    locations = stored("dim_location", dim_location(reports, registry))
    causes = stored("dim_cause", spark.createDataFrame([(c,) for c in CAUSES], "cause_key string"))
    keys = {"date_key": dates, "location_key": locations}
    cases = stored("fact_covid_cases", with_known_keys(fact_covid_cases(reports), keys))
    deaths = stored("fact_covid_deaths", with_known_keys(fact_covid_deaths(registry_counts(registry), locations), keys | {"cause_key": causes}))
    return monthly_summary(cases, deaths, dates, locations)
