"""Replacing Parquet folders without ever losing their old contents.

Spark's own ``mode("overwrite")`` clears the target before the query runs,
so a query that reads its own target -- directly or inside a subquery -- or
that fails half-way destroys the old data.  Here every result is first
written completely to a sibling folder.  Then the old folder is renamed
aside and the new one renamed in; if that fails, the old one is renamed back.
Folders set aside are numbered, so the latest is known whatever their times say.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly in ``folder`` (names starting with ``_`` or ``.`` skipped)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(target: str) -> str:
    return _sibling(target, f"_staging-{{name}}-{uuid.uuid4().hex[:12]}")


def _sibling(target: str, pattern: str) -> str:
    parent, slash, name = target.rstrip("/").rpartition("/")
    return f"{parent}{slash}{pattern.format(name=name)}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs_path(spark, source)
    if not fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def _set_aside(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """Former contents of ``target`` that replacements have set aside: number and path, the latest last."""
    parent, _, name = target.rstrip("/").rpartition("/")
    fs, folder = _fs_path(spark, parent or ".")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    found = [(int(m[1]), _sibling(target, m[0])) for m in (re.fullmatch(rf"_previous-(\d+)-{re.escape(name)}", n) for n in names) if m]
    return sorted(found)


def restore_parquet_folder(spark: SparkSession, target: str) -> bool:
    """Bring back the contents of ``target`` if a stop in the middle of a replacement left them aside.

    Readers that must not take a missing folder for an empty one call this first.
    """
    aside = [] if path_exists(spark, target) else _set_aside(spark, target)
    if not aside:
        return False
    _rename(spark, aside[-1][1], target)
    return True


def _give_up(spark: SparkSession, target: str) -> None:
    """Remove what was set aside, now that ``target`` is complete.

    Each folder first gets a name that is never brought back, so a stop at any point leaves nothing that could be taken for contents.
    """
    for _, previous in reversed(_set_aside(spark, target)):
        replaced = _sibling(target, f"_replaced-{{name}}-{uuid.uuid4().hex[:12]}")
        _rename(spark, previous, replaced)
        # Spark's overwrite gives up the replaced data; only the empty copy is left to remove.
        spark.createDataFrame([], "nothing int").write.mode("overwrite").parquet(replaced)
        _remove_own_folder(spark, replaced)


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(frame)`` on ``df`` and return the number of rows it wrote.

    The count is an observed metric of the same job, not a second pass.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def replace_parquet_folder(df: DataFrame, target: str) -> int:
    """Replace ``target`` with an unpartitioned Parquet copy of ``df``; return its rows.

    The result is first written completely to a staging folder, so it may
    read ``target`` itself.  ``target`` then holds its complete old or its
    complete new contents, whatever step fails; after a stop between the two renames,
    :func:`restore_parquet_folder` or the next replacement brings the old contents back.
    """
    spark = df.sparkSession
    if not restore_parquet_folder(spark, target) and path_exists(spark, target):
        _give_up(spark, target)
    staging = staging_path(target)
    rows = write_counted(df, lambda d: d.write.mode("errorifexists").parquet(staging))
    if not path_exists(spark, target):
        _rename(spark, staging, target)
        return rows
    aside = _set_aside(spark, target)
    previous = _sibling(target, f"_previous-{aside[-1][0] + 1 if aside else 1}-{{name}}")
    _rename(spark, target, previous)
    try:
        _rename(spark, staging, target)
    except Exception:
        _rename(spark, previous, target)
        raise
    _give_up(spark, target)
    return rows


def sql_to_parquet(spark: SparkSession, query: str, database: str, output: str) -> int:
    """Run ``query`` with ``database`` as the default and store the result at ``output``.

    Unqualified names resolve in ``database``; the session's current
    database is restored afterwards, also when the query fails.  Returns the
    number of rows written.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return replace_parquet_folder(spark.sql(query), output)
    finally:
        spark.catalog.setCurrentDatabase(previous)
