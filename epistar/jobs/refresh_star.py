"""Bringing a stored linked star schema up to date with newly arrived rows.

The stored facts hold all that later rows can change: the largest counts of a place and day, and the latest
extraction of a registry cell.  So arriving rows are merged with the stored facts, and the raw history is not read again.
Keys are made from what they identify (see :mod:`epistar.jobs.linked_star`), hence existing ones stay valid.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.functions.text import normalise_state
from epistar.jobs import linked_star
from epistar.plans.quality import calendar_fill_dim_date

# The tables, and the columns that name a row in each.
TABLES = {
    "dim_date": ("date_key",),
    "dim_location": ("location_key",),
    "dim_cause": ("cause_key",),
    "fact_covid_cases": ("date_key", "location_key"),
    "fact_covid_deaths": ("date_key", "location_key", "cause_key"),
}
COUNTS = ("confirmed", "deaths", "new_confirmed", "new_deaths")
SWITCH = "star_refresh"


def _switch_in_progress(spark: SparkSession, schema: str) -> str:
    """The refresh whose tables were being switched in when it stopped, or an empty text."""
    described = dict(map(tuple, spark.sql(f"DESCRIBE SCHEMA EXTENDED `{schema}`").collect()))
    found = re.search(rf"\({SWITCH},(\w*)\)", described.get("Properties") or "")
    return found[1] if found else ""


def _mark_switch(spark: SparkSession, schema: str, refresh: str) -> None:
    spark.sql(f"ALTER SCHEMA `{schema}` SET DBPROPERTIES ('{SWITCH}' = '{refresh}')")


def _rename(spark: SparkSession, schema: str, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE `{schema}`.`{old}` RENAME TO `{schema}`.`{new}`")


def _belongs_to(spark: SparkSession, schema: str, table: str, refresh: str) -> bool:
    properties = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES `{schema}`.`{table}`").collect()))
    return properties.get(SWITCH) == refresh


def undo_interrupted_refresh(spark: SparkSession, schema: str) -> bool:
    """Put all five tables back as they were if a refresh stopped while switching them; readers may call this first."""
    refresh = _switch_in_progress(spark, schema)
    if not refresh:
        return False
    exists = lambda table: spark.catalog.tableExists(f"`{schema}`.`{table}`")
    for name in TABLES:
        leaving, standby = f"{name}_leaving", f"{name}_standby"
        if exists(name) and _belongs_to(spark, schema, name, refresh):
            _rename(spark, schema, name, leaving if exists(standby) else standby)
        if not exists(name):
            former = next(t for t in (leaving, standby) if exists(t) and not _belongs_to(spark, schema, t, refresh))
            _rename(spark, schema, former, name)
        if exists(leaving):
            _rename(spark, schema, leaving, standby)
    _mark_switch(spark, schema, "")
    return True


def _switch(spark: SparkSession, schema: str, refresh: str) -> None:
    """Exchange every table with its standby, or none of them."""
    _mark_switch(spark, schema, refresh)
    try:
        for name in TABLES:
            _rename(spark, schema, name, f"{name}_leaving")
            _rename(spark, schema, f"{name}_standby", name)
            _rename(spark, schema, f"{name}_leaving", f"{name}_standby")
    except Exception:
        undo_interrupted_refresh(spark, schema)
        raise
    _mark_switch(spark, schema, "")


def _differences(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows ``after`` has, and how many were added, changed and removed."""
    counts = [c for c in after.columns if c in COUNTS]
    key = TABLES[name]
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in key], F.struct(*after.columns).alias("old"))
    joined = old.join(after.select(*key, F.struct(*after.columns).alias("new")),
                      reduce(Column.__and__, [F.col(f"old_{c}") == F.col(c) for c in key]), "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    recounted = reduce(Column.__or__, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in counts], F.lit(False))
    return joined.select(
        F.lit(name).alias("table_name"), F.count("new").alias("rows"), F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(both & recounted).alias("changed"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("different"))


def refresh_linked_star_schema(spark: SparkSession, target_schema: str, boletim: DataFrame, caso: DataFrame,
                               obito_cartorio: DataFrame) -> DataFrame:
    """Merge newly arrived rows of the three feeds, late ones included, into a stored linked star schema.

    Afterwards the tables equal a full build over all rows so far.  Arriving rows whose date is not a real day are
    added to the quarantine tables, unless they are there already.  All five tables are first written to standby
    tables and then exchanged with them, so a failure leaves the schema as it was (after a crash,
    :func:`undo_interrupted_refresh` or the next refresh sees to that); the standby tables keep the former contents.
    The same rows arriving again change nothing.

    Returns per table ``table_name``, its ``rows``, and how many were ``added``, ``changed`` (other counts; 0 for dimensions) and ``removed``.
    """
    undo_interrupted_refresh(spark, target_schema)
    table = lambda name: spark.table(f"`{target_schema}`.`{name}`")
    refresh = uuid.uuid4().hex

    def standby(name: str, frame: DataFrame) -> DataFrame:
        full_name = f"`{target_schema}`.`{name}_standby`"
        frame.write.mode("overwrite").saveAsTable(full_name)
        spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES ('{SWITCH}' = '{refresh}')")
        return spark.table(full_name)

    def dated(name: str, frame: DataFrame) -> DataFrame:
        quarantine = table(f"quarantine_{name}")
        undated = frame.where(iso_date("date").isNull()).select(*quarantine.columns)
        undated.exceptAll(quarantine).write.mode("append").saveAsTable(f"`{target_schema}`.`quarantine_{name}`")
        return frame.withColumns({"date": iso_date("date"), "state": normalise_state("state")}).where("date IS NOT NULL")

    reports, registry = dated("caso", caso), dated("obito_cartorio", obito_cartorio)
    places = table("dim_location")
    known_days = table("dim_date").where("has_data").select("date")
    dates = standby("dim_date", calendar_fill_dim_date(boletim, reports.select("date").unionByName(known_days), registry))

    measures = (*linked_star.PLACE, "date", "confirmed", "deaths")
    reports = reports.select(*measures).unionByName(
        table("fact_covid_cases").withColumnRenamed("date_key", "date").join(places, "location_key").select(*measures))
    cell = ("state", "date_key", "cause_key")
    stored_counts = table("fact_covid_deaths").join(places, "location_key").select(*cell, "extracted_at", "deaths")
    counts = linked_star.registry_counts(registry).unionByName(stored_counts).groupBy(*cell).agg(
        F.max(F.struct("extracted_at", "deaths")).alias("latest")).select(*cell, "latest.*")

    locations = standby("dim_location", linked_star.dim_location(reports, counts))
    causes = standby("dim_cause", table("dim_cause"))
    keys = {"date_key": dates, "location_key": locations}
    standby("fact_covid_cases", linked_star.with_known_keys(linked_star.fact_covid_cases(reports), keys))
    standby("fact_covid_deaths", linked_star.with_known_keys(
        linked_star.fact_covid_deaths(counts, locations), keys | {"cause_key": causes}))

    # One row per table, so this is all that reaches the driver.
    found = reduce(DataFrame.unionByName, [_differences(name, table(name), table(f"{name}_standby")) for name in TABLES]).collect()
    if any(row["different"] for row in found):
        _switch(spark, target_schema, refresh)
    return spark.createDataFrame([tuple(row)[:-1] for row in found],
                                 "table_name string, rows bigint, added bigint, changed bigint, removed bigint")
