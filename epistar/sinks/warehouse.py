"""Loading warehouse tables: bulk append and truncate-and-reload.

A warehouse table is a table in the session catalog (``schema.table``) or,
through the ``*_jdbc`` variants, a table of any JDBC database.  Columns are
always matched by name (:func:`conform_to_target`), never by position, and
values are converted to the target's types by Spark, so NULLs stay NULL and
text with apostrophes or accents is stored unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from epistar.operators.relational import conform_to_target
from epistar.session import cut_lineage
from epistar.sinks.files import write_counted


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def append_to_table(df: DataFrame, schema: str, table: str) -> int:
    """Append ``df`` to ``schema.table``; create the schema and table when missing.

    Nothing is ever removed, so n runs leave n copies of every input row.
    Returns the number of rows appended.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    name = f"{schema}.{table}"
    if spark.catalog.tableExists(name):
        conformed = conform_to_target(df, spark.table(name).schema)
        return write_counted(conformed, lambda d: d.write.insertInto(name, overwrite=False))
    return write_counted(df, lambda d: d.write.mode("append").saveAsTable(name))


def converted_first(df: DataFrame) -> DataFrame:
    """Convert all rows now, so that a bad value stops the load while the target is still full."""
    staged = cut_lineage(df)
    if staged is df:
        df.write.format("noop").mode("overwrite").save()
    return staged


def truncate_reload(df: DataFrame, table: str) -> int:
    """Replace all rows of the existing ``table`` with ``df``, keeping its definition.

    A missing table, an input column the table does not have, or a value that
    cannot be converted is an error raised before the table is touched.  Returns the number of rows loaded.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"target table {table} does not exist")
    conformed = converted_first(conform_to_target(df, spark.table(table).schema))
    return write_counted(conformed, lambda d: d.write.insertInto(table, overwrite=True))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000, num_partitions: int | None = None) -> int:
    """Bulk-append ``df`` to a JDBC table, creating it when missing."""
    spark = df.sparkSession
    props = dict(properties or {})
    out = df
    try:
        target = spark.read.jdbc(url, table, properties=props).schema
    except Exception:
        target = None
    if target is not None:
        out = conform_to_target(df, target)
    if num_partitions:
        out = out.coalesce(num_partitions)
    props.setdefault("batchsize", str(batch_size))
    return write_counted(out, lambda d: d.write.mode("append").jdbc(url, table, properties=props))


def truncate_reload_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                         batch_size: int = 10000) -> int:
    """Empty an existing JDBC table and load ``df`` into it, keeping its definition."""
    spark = df.sparkSession
    props = dict(properties or {})
    target = spark.read.jdbc(url, table, properties=props).schema
    conformed = converted_first(conform_to_target(df, target))
    props.update({"truncate": "true", "batchsize": str(batch_size)})
    return write_counted(conformed, lambda d: d.write.mode("overwrite").jdbc(url, table, properties=props))

