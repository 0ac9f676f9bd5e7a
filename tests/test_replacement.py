"""Old contents survive failures of a folder replacement or a table reload."""

from __future__ import annotations

import uuid

import pytest

from epistar.sinks import files
from epistar.sinks.warehouse import truncate_reload
from epistar.sources.catalog import register_raw_tables, rescan_schema_drift


@pytest.mark.parametrize("failing", [1, 2])
def test_failed_rename_keeps_old_contents(spark, scratch, monkeypatch, failing):
    target = f"{scratch}/table"
    files.replace_parquet_folder(spark.range(10), target)
    rename, calls = files._rename, []

    def fail_once(session, source, destination):
        calls.append(source)
        if len(calls) == failing:
            raise OSError("the store is away")
        rename(session, source, destination)

    monkeypatch.setattr(files, "_rename", fail_once)
    with pytest.raises(OSError):
        files.replace_parquet_folder(spark.range(3), target)
    assert spark.read.parquet(target).count() == 10


def test_stop_between_renames_is_recovered(spark, scratch):
    target = f"{scratch}/table"
    spark.range(10).write.parquet(f"{scratch}/_previous-1-table")
    assert files.restore_parquet_folder(spark, target)
    assert spark.read.parquet(target).count() == 10
    assert files.replace_parquet_folder(spark.read.parquet(target).limit(4), target) == 4
    assert spark.read.parquet(target).count() == 4
    assert not files.restore_parquet_folder(spark, target)


class Stopped(BaseException):
    """The process ends here; nothing after it runs."""


@pytest.mark.parametrize("first", range(6))
def test_two_stops_in_a_row_leave_complete_contents(spark, scratch, monkeypatch, first):
    steps = {name: getattr(files, name) for name in ("_rename", "_remove_own_folder", "write_counted")}
    left = 99

    def counted(name):
        def step(*args):
            nonlocal left
            left -= 1
            if left < 0:
                raise Stopped
            return steps[name](*args)
        return step

    for name in steps:
        monkeypatch.setattr(files, name, counted(name))
    for second in range(9):
        target = f"{scratch}/table-{second}"
        spark.range(0, 10, 1, 1).write.parquet(target)
        spark.range(0, 7, 1, 1).write.parquet(f"{scratch}/_previous-1-more-table-{second}")  # of another folder
        sizes = {10}
        for stop, new in ((first, 20), (second, 30)):
            left = stop
            try:
                files.replace_parquet_folder(spark.range(0, new, 1, 1), target)
                sizes = {new}
            except Stopped:
                sizes.add(new)
            left = 99
        files.restore_parquet_folder(spark, target)
        assert spark.read.parquet(target).count() in sizes
        files.replace_parquet_folder(spark.range(4), target)
        assert spark.read.parquet(target).count() == 4 and not files._set_aside(spark, target)


def test_bad_value_leaves_the_table_full(spark):
    table = f"reload_{uuid.uuid4().hex[:8]}"
    spark.range(2).write.saveAsTable(table)
    with pytest.raises(Exception):
        truncate_reload(spark.createDataFrame([("1",), ("many",)], "id string"), table)
    assert spark.table(table).count() == 2
    assert truncate_reload(spark.createDataFrame([("7",)], "id string"), table) == 1
    assert [r.id for r in spark.table(table).collect()] == [7]


def test_rescan_keeps_tables_readable(spark, scratch):
    database, folder = f"scan_{uuid.uuid4().hex[:8]}", f"{scratch}/feed"
    write = lambda sql: spark.sql(sql).write.mode("overwrite").option("header", "true").csv(folder)
    write("SELECT 1 AS a, 2 AS b")
    register_raw_tables(spark, database, {"feed": folder}, {"feed": True})
    action = lambda: rescan_schema_drift(spark, database).first().action
    write("SELECT 1 AS a, 3 AS x, 2 AS b")
    assert action() == "failed"
    write("SELECT 1 AS a, 2 AS b, 3 AS c")
    assert action() == "updated"
    assert tuple(spark.table(f"{database}.feed").first()) == (1, 2, 3)
