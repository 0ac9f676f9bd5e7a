"""Data-quality reports and star-schema integrity checks over the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date, weekday_name
from epistar.operators.sketches import approx_distinct
from epistar.plans.star import clean_bulletins, dim_date, fact_covid_deaths
from epistar.session import cut_lineage
from epistar.sources.tables import RAW_TABLES, RawTables


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and surplus repeats for each named table.

    The distinct count is a two-level aggregate: rows are grouped (map-side
    partial aggregation removes local repeats before the shuffle), then the
    groups are counted.  A row is known by 128 bits of hashes over all its
    columns and which of them are NULL, so a group takes the same little
    memory however wide the table is.
    """
    parts = []
    for name, df in tables.items():
        columns = [F.col(f"`{c}`") for c in df.columns]
        values = [*columns, *[c.isNull() for c in columns]]
        row = df.select(F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("second"), *reversed(values)).alias("_b"))
        groups = row.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and an approximate distinct count for every column of each table.

    One scan per table computes every column's counters together (a single
    aggregate with map-side partial distinct-count sketches); the wide result row
    is then unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(df.columns)],
            *[approx_distinct(c).alias(f"_ndv_{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nulls_{i}").alias("nulls"),
                F.col(f"_ndv_{i}").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ])).alias("e")
        parts.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), entries).select(
            "table_name", F.col("e.column_name").alias("column_name"), "rows",
            F.col("e.nulls").alias("nulls"), F.col("e.approx_distinct").alias("approx_distinct"),
        ))
    return reduce(DataFrame.unionByName, parts)


def death_dates_missing_from_dim_date(boletim: DataFrame, caso: DataFrame, obito_cartorio: DataFrame) -> DataFrame:
    """Death-fact date keys with no row in the date dimension, with fact row counts.

    Facts are counted per date text first, so the anti-join sees one row per
    distinct text; the dimension side holds one row per calendar day.
    """
    dates = dim_date(clean_bulletins(boletim), caso).where(F.col("date").isNotNull()).select("date")
    per_key = fact_covid_deaths(obito_cartorio).groupBy("date_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    keyed = per_key.withColumn("_day", iso_date("date_key"))
    return keyed.join(dates, keyed["_day"] == dates["date"], "left_anti").select("date_key", "fact_rows")


def calendar_fill_dim_date(boletim: DataFrame, caso: DataFrame, obito_cartorio: DataFrame) -> DataFrame:
    """Gap-free date dimension from the earliest to the latest valid date of three feeds.

    The seen days are reduced to distinct values (checkpointed once, as they
    feed both the bounds and the join), the calendar is generated between
    their extremes with ``sequence`` and matched back by an equi-join on the
    day, so no step holds more than one row per calendar day.
    """
    seen = cut_lineage(reduce(DataFrame.unionByName, [
        clean_bulletins(boletim).select("date"),
        caso.select(iso_date("date").alias("date")),
        obito_cartorio.select(iso_date("date").alias("date")),
    ]).where(F.col("date").isNotNull()).distinct())
    bounds = seen.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    flagged = calendar.join(seen.withColumn("has_data", F.lit(True)), "date", "left")
    return flagged.select(
        "date",
        F.col("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_name("date").alias("weekday"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, root)
    return {name: raw[name] for name in RAW_TABLES}


def duplicate_rows_report_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report(raw_tables(spark, root))


def column_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(raw_tables(spark, root))


def death_dates_missing_from_dim_date_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return death_dates_missing_from_dim_date(raw.boletim, raw.caso, raw.obito_cartorio)


def calendar_fill_dim_date_at(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return calendar_fill_dim_date(raw.boletim, raw.caso, raw.obito_cartorio)
