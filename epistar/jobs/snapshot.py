"""Copy raw tables to Parquet snapshots, one folder per table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from epistar.sinks.files import replace_parquet_folder

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = ("boletim", "caso", "caso_full", "obito_cartorio")


def snapshot_tables(spark: SparkSession, output_root: str,
                    tables: Iterable[str] = SNAPSHOT_TABLES,
                    read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Replace ``<output_root>/<table>/`` with a full Parquet copy of each table.

    ``read`` maps a table name to its DataFrame (default: the session
    catalog).  A table that cannot be read or written is reported as
    ``failed`` -- its folder keeps its previous contents -- and the remaining
    tables are still copied.  Returns ``table_name, status, rows, error``.
    """
    reader = read or spark.table
    results = []
    for table in tables:
        try:
            rows = replace_parquet_folder(reader(table), f"{output_root.rstrip('/')}/{table}")
            results.append((table, "ok", rows, None))
        except Exception as exc:
            log.warning("snapshot of %s failed: %s", table, exc)
            results.append((table, "failed", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(results, "table_name string, status string, rows bigint, error string")
