"""The linked star schema: hand-written rows, missing keys, and the reference SQL over the raw feeds."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from epistar.jobs import linked_star
from epistar.sources.tables import RawTables
from tests.support import assert_same_rows, data_root, duck_for

# Made-up reports: a repeat, a correction, an unknown count, a bad date, a state in lower case.
CASES = [
    ("2020-03-01", "SP", "city", 1, 2, 0),
    ("2020-03-01", " sp", "city", 1, 3, 0),
    ("2020-03-02", "SP", "city", 1, None, 1),
    ("2020-04-01", "SP", "city", 1, 1, 1),
    ("2020-03-01", "SP", "city", None, 7, None),
    ("01/03/2020", "SP", "city", 1, 99, 99),
]
CASES_SCHEMA = "date string, state string, place_type string, city_ibge_code bigint, confirmed bigint, deaths bigint"


def schema_name():
    return f"linked_{uuid.uuid4().hex[:10]}"


def registry(spark, rows):
    """Registry rows (date, state, hour of extraction, COVID-19 deaths, deaths of each other cause)."""
    frame = spark.createDataFrame(rows, "date string, state string, hour int, deaths_covid19 bigint, other bigint")
    others = [c for c in linked_star.CAUSES.values() if c != "deaths_covid19"]
    return frame.select("date", "state", "deaths_covid19", *[F.col("other").alias(c) for c in others],
                        F.make_timestamp(F.lit(2021), F.lit(1), F.lit(1), "hour", F.lit(0), F.lit(0)).alias("extracted_at"))


def test_small_feeds(spark):
    bulletins = spark.createDataFrame([("2020-03-05", "n", "SP", "u")], "col0 string, col1 string, col2 string, col3 string")
    deaths = registry(spark, [("2020-03-01", "SP", 1, 9, 9), ("2020-03-01", "SP", 2, 4, 1), ("2020-03-01", "SP", 2, None, 2), ("", "SP", 3, 8, 8)])
    schema = schema_name()
    cases = spark.createDataFrame(CASES, CASES_SCHEMA)
    for _ in range(2):  # loading again replaces everything
        got = linked_star.build_linked_star_schema(spark, bulletins, cases, deaths, schema)
        assert sorted(map(tuple, got.collect())) == [
            ("SP", "city", 2020, 3, 10, 1, None, None),
            ("SP", "city", 2020, 4, -2, 0, None, None),
            ("SP", "state", 2020, 3, None, None, 4, 12),
        ]
    assert spark.table(f"{schema}.quarantine_caso").count() == 1
    assert spark.table(f"{schema}.quarantine_obito_cartorio").count() == 1
    assert spark.table(f"{schema}.dim_date").count() == 32


def test_missing_key_is_an_error(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2)], "cause_key string, deaths long")
    causes = spark.createDataFrame([("a",)], "cause_key string")
    assert linked_star.with_known_keys(facts.where("deaths = 1"), {"cause_key": causes}).count() == 1
    with pytest.raises(Exception, match="no dimension row for cause_key b"):
        linked_star.with_known_keys(facts, {"cause_key": causes}).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    root = data_root(scale)
    raw = RawTables(spark, root)
    got = linked_star.build_linked_star_schema(spark, raw.boletim, raw.caso, raw.obito_cartorio, schema_name())
    assert_same_rows(got, duck_for(root), linked_star.SUMMARY_SQL)
