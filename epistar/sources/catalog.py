"""Registering folders of delimited files as catalog tables, and re-scanning them.

Each raw feed arrives as a folder of comma-separated files with double-quote
quoting (quotes inside values doubled).  Registration infers column names
from the header line -- or names them ``col0, col1, ...`` when the files
carry none -- and types from the values, then creates an external table over
the files in place.  ``enforceSchema`` is off, so a file whose header lists
the columns in another order is an error instead of silently swapped values;
registration reads every file once to surface that error immediately.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from epistar.sinks.files import list_data_files

log = logging.getLogger(__name__)

HEADER_PROPERTY = "epistar.header"
DEPRECATED_PROPERTY = "epistar.deprecated"
ROWS_A_FILE = 250_000


def _csv_options(header: bool) -> dict[str, str]:
    return {
        "header": str(header).lower(),
        "escape": '"',
        "quote": '"',
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_delimited(df: DataFrame, folder: str, header: bool, files: int | None = None) -> None:
    """Export ``df`` as comma-separated files the registration reads back unchanged.

    Quotes inside values are doubled, and surrounding white space is kept
    (Spark's CSV writer trims it by default).  Values may hold line breaks, so
    one task has to read a file whole: large tables get more than ``files``
    files, of about ``ROWS_A_FILE`` rows each.
    """
    out = df.repartition(max(files, -(-df.count() // ROWS_A_FILE))) if files else df
    (out.write.mode("overwrite")
     .options(header=str(header).lower(), quote='"', escape='"',
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", maxRecordsPerFile=ROWS_A_FILE)
     .csv(folder))


def infer_folder_schema(spark: SparkSession, folder: str, header: bool) -> StructType:
    """Column names and types of a delimited folder; positional names are ``colN``.

    Types are inferred from all values.
    """
    schema = spark.read.options(**_csv_options(header), inferSchema="true").csv(folder).schema
    if header:
        return schema
    return StructType([StructField(f"col{i}", f.dataType, True) for i, f in enumerate(schema.fields)])


def read_delimited(spark: SparkSession, folder: str, schema: StructType, header: bool) -> DataFrame:
    return spark.read.options(**_csv_options(header)).schema(schema).csv(folder)


def validate_layout(spark: SparkSession, folder: str, schema: StructType, header: bool) -> None:
    """Read every file once; raises if any file's header disagrees with ``schema``."""
    read_delimited(spark, folder, schema, header).write.format("noop").mode("overwrite").save()


def _is_registered_folder(spark: SparkSession, database: str, table: str) -> bool:
    """True for an external table that this module registered over a folder."""
    t = spark.catalog.getTable(f"{database}.{table}")
    return t.tableType == "EXTERNAL" and _table_property(spark, f"`{database}`.`{table}`", HEADER_PROPERTY) is not None


def _create_external_table(spark: SparkSession, name: str, folder: str, schema: StructType, header: bool) -> None:
    spark.catalog.createTable(name, path=folder, source="csv", schema=schema, **_csv_options(header))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{HEADER_PROPERTY}' = '{str(header).lower()}')")


def register_raw_tables(spark: SparkSession, database: str, folders: dict[str, str],
                        headers: dict[str, bool]) -> DataFrame:
    """Register each folder as ``database.<table>``; return its columns and types.

    Output: one row per table and column -- ``table_name, position, column_name,
    data_type`` (Spark's type name).  An existing table of the same name is
    replaced; the files are never touched.  Every file is read once to check
    its header against the inferred layout (with ``enforceSchema`` off Spark
    checks each file's header as it opens it).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for table, folder in folders.items():
        header = headers.get(table, True)
        schema = infer_folder_schema(spark, folder, header)
        validate_layout(spark, folder, schema, header)
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(f"{database}.{table}"):
            if not _is_registered_folder(spark, database, table):
                raise ValueError(f"{database}.{table} exists and is not a registered folder; not replacing it")
            spark.sql(f"DROP TABLE {name}")  # external: the files stay
        _create_external_table(spark, name, folder, schema, header)
        for pos, field in enumerate(spark.table(name).schema.fields):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def _table_location(spark: SparkSession, name: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{name} has no location")


def _table_property(spark: SparkSession, name: str, key: str) -> str | None:
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row["key"] == key:
            return row["value"]
    return None


def rescan_schema_drift(spark: SparkSession, database: str) -> DataFrame:
    """Re-scan every registered folder of ``database`` and follow schema changes.

    * files changed their columns: the table takes the new schema -- existing
      columns keep their name and position, new ones are appended
      (``updated``);
    * the folder holds no files: the table and its schema stay, and it is
      marked deprecated in its properties (``deprecated``);
    * files of conflicting layouts, or whose columns were removed, reordered or
      added in the middle: the old definition is kept (``failed``);
    * otherwise ``unchanged``.

    Only external tables registered by :func:`register_raw_tables` are
    considered; other tables of the database are left alone.  Returns
    ``table_name, action, columns`` (the column count after the scan).
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary or t.tableType in ("VIEW", "TEMPORARY"):
            continue
        if not _is_registered_folder(spark, database, t.name):
            continue
        name = f"`{database}`.`{t.name}`"
        old = spark.table(name).schema
        folder = _table_location(spark, name)
        header = (_table_property(spark, name, HEADER_PROPERTY) or "true") == "true"
        if not list_data_files(spark, folder):
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{DEPRECATED_PROPERTY}' = 'true')")
            rows.append((t.name, "deprecated", len(old.fields)))
            continue
        if _table_property(spark, name, DEPRECATED_PROPERTY) is not None:
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{DEPRECATED_PROPERTY}')")
        try:
            new = infer_folder_schema(spark, folder, header)
            validate_layout(spark, folder, new, header)
        except Exception as exc:
            log.warning("rescan of %s failed: %s", t.name, exc)
            rows.append((t.name, "failed", len(old.fields)))
            continue
        if [(f.name, f.dataType) for f in new.fields] == [(f.name, f.dataType) for f in old.fields]:
            rows.append((t.name, "unchanged", len(old.fields)))
            continue
        new_by_name = {f.name: f for f in new.fields}
        kept = [new_by_name.get(f.name, f) for f in old.fields]
        added = [f for f in new.fields if f.name not in {o.name for o in old.fields}]
        merged = StructType(kept + added)
        try:
            if merged != new:  # the files were just checked against ``new``
                validate_layout(spark, folder, merged, header)
        except Exception as exc:
            log.warning("the files of %s do not fit its columns: %s", t.name, exc)
            rows.append((t.name, "failed", len(old.fields)))
            continue
        spark.sql(f"DROP TABLE {name}")
        _create_external_table(spark, name, folder, merged, header)
        rows.append((t.name, "updated", len(merged.fields)))
    return spark.createDataFrame(rows, "table_name string, action string, columns int")
