"""Round trips of the readers, writers and jobs on small made-up tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epistar.jobs import incremental, quality_checks, replicate, snapshot, star_schema
from epistar.sinks import files, warehouse
from epistar.sources import catalog

# Made-up case reports: repeats, an apostrophe, a decomposed accent, NULLs and a trailing space.
CASO_ROWS = [
    ("2020-03-01", "SP", "São Paulo", "city", 3501, 2, 0),
    ("2020-03-01", "SP", "São Paulo", "city", 3501, 2, 0),
    ("2020-03-01", "SP", None, "state", 35, 5, None),
    ("2020-03-03", "PB", "Olho d'Água", "city", 2501, 1, 1),
    ("2020-03-03", "PB", "Olho d'Água ", "city", 2501, 1, 1),
    ("", "PB", "Unassigned", "city", None, None, None),
]
CASO_SCHEMA = "date string, state string, city string, place_type string, city_ibge_code bigint, confirmed bigint, deaths bigint"


@pytest.fixture()
def caso(spark):
    return spark.createDataFrame(CASO_ROWS, CASO_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_parquet_folder_keeps_old_data_on_failure(spark, scratch, caso):
    target = os.path.join(scratch, "out")
    assert files.replace_parquet_folder(caso, target) == 6
    assert files.replace_parquet_folder(caso.limit(2), target) == 2
    broken = caso.withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        files.replace_parquet_folder(broken, target)
    assert spark.read.parquet(target).count() == 2
    assert files.replace_parquet_folder(caso.where("false"), target) == 0
    assert spark.read.parquet(target).count() == 0 and spark.read.parquet(target).columns == caso.columns


def test_replace_reads_its_own_target(spark, scratch, caso):
    target = os.path.join(scratch, "self")
    files.replace_parquet_folder(caso, target)
    own = spark.read.parquet(target)
    files.replace_parquet_folder(own.unionByName(own), target)
    assert spark.read.parquet(target).count() == 12


def test_sql_to_parquet_restores_database(spark, scratch, caso):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_src")
    caso.write.mode("overwrite").saveAsTable("io_src.caso")
    before = spark.catalog.currentDatabase()
    out = os.path.join(scratch, "sql")
    assert files.sql_to_parquet(spark, "SELECT * FROM caso", "io_src", out) == 6
    assert spark.catalog.currentDatabase() == before
    with pytest.raises(Exception):
        files.sql_to_parquet(spark, "SELECT * FROM missing_table", "io_src", out)
    assert spark.catalog.currentDatabase() == before
    assert bag(spark.read.parquet(out)) == bag(caso)


def test_snapshot_continues_past_a_failed_table(spark, scratch, caso):
    tables = {"a": caso, "c": caso.limit(1)}

    def read(name):
        if name not in tables:
            raise LookupError(name)
        return tables[name]

    out = bag(snapshot.snapshot_tables(spark, scratch, ["a", "missing", "c"], read).select("table_name", "status", "rows"))
    assert out == Counter([("a", "ok", 6), ("missing", "failed", None), ("c", "ok", 1)])
    assert spark.read.parquet(os.path.join(scratch, "a")).count() == 6


def test_warehouse_append_and_reload(spark, caso):
    spark.sql("DROP TABLE IF EXISTS io_wh.caso")
    warehouse.append_to_table(caso, "io_wh", "caso")
    warehouse.append_to_table(caso.select(*reversed(caso.columns)), "io_wh", "caso")
    assert spark.table("io_wh.caso").count() == 12
    warehouse.truncate_reload(caso.select(*reversed(caso.columns)), "io_wh.caso")
    assert bag(spark.table("io_wh.caso")) == bag(caso)
    with pytest.raises(ValueError):
        warehouse.truncate_reload(caso.withColumn("extra", F.lit(1)), "io_wh.caso")
    assert spark.table("io_wh.caso").count() == 6
    with pytest.raises(ValueError):
        warehouse.truncate_reload(caso, "io_wh.no_such_table")


def test_replicate_converts_caso_dates(spark, caso):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_rep_src")
    good = caso.where("date <> '' OR date IS NULL")
    good.write.mode("overwrite").saveAsTable("io_rep_src.caso")
    spark.sql("CREATE DATABASE IF NOT EXISTS io_rep")
    spark.sql("DROP TABLE IF EXISTS io_rep.caso")
    good.withColumn("date", F.lit(None).cast("timestamp_ntz")).limit(1).write.saveAsTable("io_rep.caso")
    out = replicate.replicate_tables(spark, "io_rep", {"caso": "SELECT * FROM caso"}, "io_rep_src")
    assert bag(out) == Counter([("caso", 5, 0)])
    types = dict(spark.table("io_rep.caso").dtypes)
    assert types["date"] == "timestamp_ntz"
    spark.sql("INSERT INTO io_rep_src.caso VALUES ('n/a', 'SP', 'x', 'city', 1, 1, 1)")
    with pytest.raises(ValueError):
        replicate.replicate_tables(spark, "io_rep", {"caso": "SELECT * FROM caso"}, "io_rep_src")
    assert spark.table("io_rep.caso").count() == 5
    out = replicate.replicate_tables(spark, "io_rep", {"caso": "SELECT * FROM caso"}, "io_rep_src", "quarantine")
    assert bag(out) == Counter([("caso", 5, 1)])
    assert spark.table("io_rep.caso").count() == 5
    assert [r.date for r in spark.table("io_rep.caso_quarantine").collect()] == ["n/a"]


def test_register_and_rescan_delimited_folders(spark, scratch, caso):
    folder = os.path.join(scratch, "caso_csv")
    catalog.write_delimited(caso, folder, True, 2)
    out = catalog.register_raw_tables(spark, "io_raw", {"caso": folder}, {"caso": True})
    assert [r.column_name for r in out.orderBy("position").collect()] == caso.columns
    assert bag(spark.table("io_raw.caso").select("city")) == bag(caso.select("city"))
    catalog.write_delimited(caso.withColumn("note", F.lit("x")), folder, True, 2)
    assert bag(catalog.rescan_schema_drift(spark, "io_raw")) == Counter([("caso", "updated", 8)])
    assert spark.table("io_raw.caso").columns[-1] == "note"


def test_rescan_checks_appended_columns_once(spark, scratch, caso, monkeypatch):
    folder, checked = os.path.join(scratch, "appended_csv"), []
    caso = caso.union(caso)
    catalog.write_delimited(caso, folder, True, 2)
    catalog.register_raw_tables(spark, "io_once", {"caso": folder}, {"caso": True})
    check = catalog.validate_layout
    monkeypatch.setattr(catalog, "validate_layout", lambda *given: checked.append(given[2].names) or check(*given))
    wider = caso.withColumn("note", F.lit(None).cast("string"))
    catalog.write_delimited(wider, folder, True, 2)
    assert bag(catalog.rescan_schema_drift(spark, "io_once")) == Counter([("caso", "updated", 8)])
    assert checked == [wider.columns] and bag(spark.table("io_once.caso").select("city")) == bag(caso.select("city"))
    catalog.write_delimited(wider.drop("city"), folder, True, 2)
    assert bag(catalog.rescan_schema_drift(spark, "io_once")) == Counter([("caso", "failed", 8)])
    assert spark.table("io_once.caso").columns == wider.columns


def test_conflicting_header_order_is_an_error(spark, scratch, caso):
    folder = os.path.join(scratch, "mixed")
    caso.limit(2).write.options(header="true").csv(os.path.join(folder))
    caso.select(*reversed(caso.columns)).limit(2).write.mode("append").options(header="true").csv(folder)
    with pytest.raises(Exception):
        catalog.register_raw_tables(spark, "io_mixed", {"t": folder}, {"t": True})


def test_incremental_case_facts_ignore_a_repeated_batch(spark, scratch, caso):
    table = os.path.join(scratch, "facts")
    caso = caso.withColumn("estimated_population_2019", F.lit(1)).withColumn("estimated_population", F.lit(2)) \
        .withColumn("confirmed_per_100k_inhabitants", F.lit(0.5))
    assert incremental.merge_case_batch(spark, table, "1", caso.limit(3))
    assert not incremental.merge_case_batch(spark, table, "1", caso.limit(3))
    assert incremental.merge_case_batch(spark, table, "2", caso.subtract(caso.limit(3)))
    from epistar.plans.star import fact_covid_cases
    assert not incremental.merge_case_batch(spark, table, "1", caso.limit(3))
    assert bag(spark.read.parquet(table).drop("merged_batches")) == bag(fact_covid_cases(caso))
    assert bag(incremental.read_case_facts(spark, table)) == bag(fact_covid_cases(caso))


def test_build_star_schema_modes(spark, caso):
    from epistar.plans import star
    boletim = spark.createDataFrame([("date", "n", "s", "u"), ("2020-03-01", "n", "SP", "u")], "col0 string, col1 string, col2 string, col3 string")
    cols = ", ".join(f"{c} bigint" for c in (*star.CAUSE_COLUMNS_2019, "deaths_covid19", "deaths_total_2019", "deaths_total_2020"))
    obito = spark.createDataFrame([("2020-03-01", "SP", 1, 1, 1, 1, 1, 1, 1, 6, 7)], f"date string, state string, {cols}")
    caso = caso.withColumn("estimated_population_2019", F.lit(1)).withColumn("estimated_population", F.lit(2)) \
        .withColumn("confirmed_per_100k_inhabitants", F.lit(0.5))
    for table in star.star_models(boletim, caso, obito):
        spark.sql(f"DROP TABLE IF EXISTS io_star.{table}")
    first = bag(star_schema.build_star_schema(spark, boletim, caso, obito, "io_star", "overwrite"))
    again = bag(star_schema.build_star_schema(spark, boletim, caso, obito, "io_star", "overwrite"))
    assert first == again and spark.table("io_star.fact_covid_deaths").count() == 1
    star_schema.build_star_schema(spark, boletim, caso, obito, "io_star", "append")
    assert spark.table("io_star.fact_covid_deaths").count() == 2
    persisted = bag(star_schema.build_star_schema(spark, boletim, caso, obito, "io_star", "overwrite", persist_sources=True))
    assert persisted == first
    assert not any(df.is_cached for df in (boletim, caso, obito))


def test_validate_caso_rows(spark, caso):
    out = dict(tuple(r) for r in quality_checks.validate_caso_rows(caso, "io_quality").collect())
    assert out["date_valid"] == 1 and out["counts_present"] == 2 and out["city_matches_type"] == 0
    assert spark.table("io_quality.caso_quarantine").count() + spark.table("io_quality.caso_clean").count() == 6


def test_replace_survives_a_self_read_inside_a_subquery(spark, scratch, caso):
    target = os.path.join(scratch, "subq")
    files.replace_parquet_folder(caso, target)
    caso.createOrReplaceTempView("caso_rows")
    query = spark.sql(
        f"SELECT * FROM caso_rows WHERE coalesce(confirmed, 0) >= (SELECT min(confirmed) FROM parquet.`{target}`)"
    )
    assert files.replace_parquet_folder(query, target) == 5
    assert spark.read.parquet(target).count() == 5


def test_registration_never_replaces_a_managed_table(spark, scratch, caso):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_guard")
    caso.write.mode("overwrite").saveAsTable("io_guard.caso")
    folder = os.path.join(scratch, "guard_csv")
    catalog.write_delimited(caso, folder, True, 1)
    with pytest.raises(ValueError):
        catalog.register_raw_tables(spark, "io_guard", {"caso": folder}, {"caso": True})
    assert spark.table("io_guard.caso").count() == 6
    assert catalog.rescan_schema_drift(spark, "io_guard").count() == 0
