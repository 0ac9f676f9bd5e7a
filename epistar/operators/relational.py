"""Generic projections, predicates, aggregations and set operations.

These are the small operators the table models are composed of.  Each is a
thin, named use of a built-in DataFrame operation so the composed plan stays
inside whole-stage code generation; where a single built-in does the job the
models call it directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def drop_header_rows(df: DataFrame, column: str, token: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``token`` (case-sensitive) or is NULL.

    Delimited exports read without a header keep each file's header line as a
    data row; this removes them.  NULL fails the comparison, so NULL rows go too.
    """
    return df.where(F.col(column) != F.lit(token))


def name_positional_columns(df: DataFrame, names: Iterable[str], prefix: str = "col") -> DataFrame:
    """Rename ``col0, col1, ...`` to real names; extra columns are kept."""
    mapping = {f"{prefix}{i}": name for i, name in enumerate(names)}
    return df.withColumnsRenamed(mapping)


def project_alias(df: DataFrame, columns: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Select columns in order under new names (``{source: alias}``); keeps duplicates."""
    pairs = columns.items() if isinstance(columns, Mapping) else columns
    return df.select([F.col(src).alias(alias) for src, alias in pairs])


def derive_keys(df: DataFrame, renames: Mapping[str, str] | None = None,
                copies: Mapping[str, str] | None = None) -> DataFrame:
    """Natural keys by renaming (absent columns ignored) or copying ``{key: source}``."""
    out = df.withColumnsRenamed(dict(renames or {}))
    if copies:
        out = out.withColumns({key: F.col(src) for key, src in copies.items()})
    return out


def conform_to_target(df: DataFrame, target: StructType) -> DataFrame:
    """Match ``df`` to a target schema by column name.

    Each target column takes the same-named input column converted to the
    target type; a target column missing from the input becomes a typed NULL.
    An input column unknown to the target is an error, raised before any data
    is touched.  The result has the target's column order, so it can be
    inserted by position.
    """
    target_names = {f.name.lower() for f in target.fields}
    unknown = [c for c in df.columns if c.lower() not in target_names]
    if unknown:
        raise ValueError(f"columns not in the target table: {', '.join(unknown)}")
    by_name = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in target.fields:
        src = by_name.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicates over all columns; NULLs compare equal."""
    return df.distinct()


def grouped_sum(df: DataFrame, keys: Iterable[str], sums: Mapping[str, str]) -> DataFrame:
    """``GROUP BY keys`` with ``sum(source) AS alias`` for each ``{alias: source}``.

    NULL keys form a group, NULL values are skipped and an all-NULL group sums
    to NULL.  Spark plans a partial aggregate before the shuffle, so only one
    row per key and map task crosses the network.
    """
    return df.groupBy(*keys).agg(*[F.sum(src).alias(alias) for alias, src in sums.items()])


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``UNION``: both inputs, by column name, without duplicates."""
    return left.unionByName(right).distinct()


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    """Equality on ``keys`` where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
