"""Build the star schema from the raw feeds and load it into warehouse tables."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from epistar.plans.star import CASE_MEASURES, CAUSE_COLUMNS_2019, star_models
from epistar.sinks.files import write_counted

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite")


# The columns the five tables read from each source.
NEEDED_COLUMNS = {
    "boletim": ("col0", "col1", "col2", "col3"),
    "caso": ("date", "state", "city", "place_type", "city_ibge_code", *CASE_MEASURES.values()),
    "obito_cartorio": ("date", "state", *CAUSE_COLUMNS_2019, "deaths_covid19", "deaths_total_2019", "deaths_total_2020"),
}


def build_star_schema(spark: SparkSession, boletim: DataFrame, caso: DataFrame,
                      obito_cartorio: DataFrame, target_schema: str, mode: str,
                      persist_sources: bool = False) -> DataFrame:
    """Load dim_date, dim_location, dim_cause, fact_covid_cases and fact_covid_deaths.

    ``mode`` is ``append`` (every run adds its rows again, as the warehouse
    has always been loaded) or ``overwrite`` (each target then holds exactly
    this run's rows, so a rerun is harmless).  All five plans are analysed
    before the first write, so a schema problem fails the job before any
    table is touched; a failure during loading stops the job and leaves the
    tables already written as they are.  Returns ``table_name, rows`` with
    the rows this run wrote into each table.

    ``caso`` feeds three tables and ``obito_cartorio`` two.  Parquet sources
    are simply scanned again (pruned to the needed columns); for sources that
    are costly to read twice -- JDBC tables, delimited files -- pass
    ``persist_sources=True`` to keep only the needed columns in memory and on
    local disk for the five writes and release them afterwards.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    sources = {"boletim": boletim, "caso": caso, "obito_cartorio": obito_cartorio}
    if persist_sources:
        sources = {
            name: df.select(*NEEDED_COLUMNS[name]).persist(StorageLevel.MEMORY_AND_DISK)
            for name, df in sources.items()
        }
    try:
        models = star_models(sources["boletim"], sources["caso"], sources["obito_cartorio"])
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{target_schema}`")
        written = []
        for table, frame in models.items():
            name = f"`{target_schema}`.`{table}`"
            rows = write_counted(frame, lambda d: d.write.mode(mode).saveAsTable(name))
            log.info("loaded %s rows into %s", rows, name)
            written.append((table, rows))
    finally:
        if persist_sources:
            for df in sources.values():
                df.unpersist()
    return spark.createDataFrame(written, "table_name string, rows bigint")

