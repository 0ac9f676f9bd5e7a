"""Fully refresh warehouse tables from SQL over the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date, strip_edges, strict_timestamp_ntz
from epistar.sinks.files import write_counted
from epistar.sinks.warehouse import truncate_reload

log = logging.getLogger(__name__)

DEFAULT_QUERIES = {
    "boletim": "SELECT * FROM boletim",
    "caso": "SELECT * FROM caso",
    "caso_full": "SELECT * FROM caso_full",
    "obito_cartorio": "SELECT * FROM obito_cartorio",
}


MALFORMED_DATE_MODES = ("fail", "quarantine")


def has_malformed_date() -> Column:
    """True for rows whose ``date`` holds text that is not a real ``yyyy-mm-dd`` day; blank and NULL are no text."""
    text = strip_edges("date")
    return F.coalesce((text != "") & iso_date("date").isNull(), F.lit(False))


def caso_date_as_timestamp(df: DataFrame) -> DataFrame:
    """``caso.date`` as a zoneless timestamp at midnight; blank or NULL give NULL.

    Any other text that is not a real ``yyyy-mm-dd`` day is an error, raised
    here by a check that runs before anything is loaded.
    """
    bad = df.where(has_malformed_date()).select("date").limit(1).collect()
    if bad:
        raise ValueError(f"caso.date holds text that is not a date: {bad[0]['date']!r}")
    return df.withColumn("date", strict_timestamp_ntz("date", "caso.date"))


def set_malformed_dates_aside(df: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Store the rows with a malformed ``date`` unchanged in ``table``; return the other rows and the number stored."""
    stored = write_counted(df.where(has_malformed_date()), lambda d: d.write.mode("overwrite").saveAsTable(table))
    return df.where(~has_malformed_date()), stored


def replicate_tables(spark: SparkSession, target_schema: str,
                     queries: Mapping[str, str] = DEFAULT_QUERIES,
                     source_database: str | None = None, malformed_dates: str = "fail") -> DataFrame:
    """Empty and reload each existing ``target_schema.<table>`` from its SQL, in order.

    Unqualified names in the SQL resolve in ``source_database`` (default: the
    current database).  Columns are matched by name and converted to the
    target's types.  The first error stops the job; tables refreshed before it
    stay refreshed.

    ``caso.date`` becomes a timestamp.  Text there that is no date is an error
    raised before the target is emptied, or, with ``malformed_dates="quarantine"``,
    its rows go unchanged to ``target_schema.caso_quarantine`` and the others load.
    Returns ``table_name, rows, quarantined``.
    """
    if malformed_dates not in MALFORMED_DATE_MODES:
        raise ValueError(f"malformed_dates must be one of {MALFORMED_DATE_MODES}, not {malformed_dates!r}")
    previous = spark.catalog.currentDatabase()
    results = []
    try:
        if source_database:
            spark.catalog.setCurrentDatabase(source_database)
        for table, query in queries.items():
            target = f"`{target_schema}`.`{table}`"
            if not spark.catalog.tableExists(f"{target_schema}.{table}"):
                raise ValueError(f"target table {target_schema}.{table} does not exist")
            frame = spark.sql(query)
            quarantined = 0
            if table == "caso":
                if malformed_dates == "quarantine":
                    frame, quarantined = set_malformed_dates_aside(frame, f"`{target_schema}`.`caso_quarantine`")
                frame = caso_date_as_timestamp(frame)
            rows = truncate_reload(frame, target)
            log.info("refreshed %s with %s rows", target, rows)
            results.append((table, rows, quarantined))
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.createDataFrame(results, "table_name string, rows bigint, quarantined bigint")
