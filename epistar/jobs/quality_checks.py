"""Row-level validation jobs that set failing rows aside in quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from epistar.functions.dates import iso_date
from epistar.plans.star import HEADER_TOKEN


def caso_rule_failures() -> dict[str, Column]:
    """Rule name -> true when a case report breaks that rule."""
    confirmed, deaths = F.col("confirmed"), F.col("deaths")
    is_state = F.coalesce(F.col("place_type") == "state", F.lit(False))
    return {
        "date_valid": iso_date("date").isNull(),
        "state_code": ~F.coalesce(F.col("state").rlike("^[A-Z]{2}$"), F.lit(False)),
        "place_type_known": ~F.coalesce(F.col("place_type").isin("city", "state"), F.lit(False)),
        "counts_present": confirmed.isNull() | deaths.isNull(),
        "counts_non_negative": F.coalesce(confirmed < 0, F.lit(False)) | F.coalesce(deaths < 0, F.lit(False)),
        "deaths_within_confirmed": F.coalesce(deaths > confirmed, F.lit(False)),
        "city_matches_type": F.col("city").isNull() != is_state,
    }


def validate_caso_rows(caso: DataFrame, schema: str) -> DataFrame:
    """Check every case report; quarantine failing rows, keep passing ones.

    Writes ``schema.caso_quarantine`` (failing rows, unchanged, with the names
    of the rules they fail) and ``schema.caso_clean`` (the other rows).  The
    per-rule counts are observed while the quarantine is written, as every
    failing row passes through it.  Returns ``rule, failed`` for all rules.
    """
    spark = caso.sparkSession
    rules = caso_rule_failures()
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    flagged = caso.withColumn("failed_rules", failed)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    obs = Observation("caso_rules")
    counters = [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in rules]
    (flagged.where(F.size("failed_rules") > 0).observe(obs, *counters)
     .write.mode("overwrite").saveAsTable(f"`{schema}`.`caso_quarantine`"))
    (flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
     .write.mode("overwrite").saveAsTable(f"`{schema}`.`caso_clean`"))
    counts = obs.get
    return spark.createDataFrame([(name, int(counts[name])) for name in rules], "rule string, failed bigint")


def malformed_date_quarantine(boletim: DataFrame, caso: DataFrame, schema: str) -> DataFrame:
    """Set aside bulletin and case rows whose date text is not a real day.

    Bulletin candidates are the rows cleaning keeps (first column neither
    NULL nor the header word); every case row is a candidate.  Malformed rows
    go unchanged to ``schema.boletim_quarantine`` and ``schema.caso_quarantine_dates``.
    Returns ``source, date_text, rows`` counted from the (small) quarantine tables.
    """
    spark = caso.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    sources = {
        "boletim": (boletim.where(F.col("col0") != HEADER_TOKEN), "col0", "boletim_quarantine"),
        "caso": (caso, "date", "caso_quarantine_dates"),
    }
    parts = []
    for source, (rows, column, table) in sources.items():
        name = f"`{schema}`.`{table}`"
        rows.where(iso_date(column).isNull()).write.mode("overwrite").saveAsTable(name)
        parts.append(
            spark.table(name).groupBy(F.col(column).alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "date_text", "rows")
        )
    return parts[0].unionByName(parts[1])

