"""Column expressions on odd text: padding, impossible days, other layouts, NULLs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epistar.functions import dates, text
from epistar.operators.relational import conform_to_target


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("value, expected", [
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("  2020-03-01\t", dt.date(2020, 3, 1)),
    ("2020-02-30", None), ("2021-02-29", None), ("2020-13-01", None),
    ("2020-3-1", None), ("15/05/2020", None), ("n/a", None), ("", None), ("date", None), ("DATE", None),
    ("20200-01-01", None), ("2020-03", None), (None, None),
])
def test_iso_date(spark, value, expected):
    assert one(spark, value, dates.iso_date) == expected


def test_strict_timestamp(spark):
    assert one(spark, "2020-03-01", dates.strict_timestamp_ntz) == dt.datetime(2020, 3, 1)
    assert one(spark, "  ", dates.strict_timestamp_ntz) is None
    assert one(spark, None, dates.strict_timestamp_ntz) is None
    with pytest.raises(Exception):
        one(spark, "n/a", dates.strict_timestamp_ntz)


@pytest.mark.parametrize("url, host", [
    ("https://Boletim.SP.example.org/2020/1.pdf", "boletim.sp.example.org"),
    ("HTTP://host.example:8080/x", "host.example"),
    ("https://host.example?x=1", "host.example"),
    ("https://host.example#frag", "host.example"),
    ("https://host.example", "host.example"),
    ("ftp://a.example/x://b", "a.example"),
    ("no scheme here", None),
    (None, None),
])
def test_url_host(spark, url, host):
    assert one(spark, url, text.url_host) == host


def test_nfc_lower_folds_composition_and_case(spark):
    decomposed = "Sa\u0303o Paulo"  # made up: "São" with a combining tilde
    assert one(spark, decomposed, text.nfc_lower) == "são paulo"
    assert one(spark, "ÓBITOS", text.nfc_lower) == "óbitos"


def test_state_and_weekday(spark):
    assert one(spark, " sp ", text.normalise_state) == "SP"
    assert one(spark, dt.date(2020, 3, 1), dates.weekday_name, "v date") == "Sun"
    assert one(spark, dt.date(2020, 3, 1), dates.month_text, "v date") == "2020-03"


def test_conform_to_target(spark):
    target = spark.createDataFrame([], "a bigint, b string, c double").schema
    df = spark.createDataFrame([("1", 2)], "c string, a int")
    out = conform_to_target(df, target)
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.first()) == (2, None, 1.0)
    assert dict(out.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    with pytest.raises(ValueError):
        conform_to_target(df.withColumn("z", F.lit(1)), target)


def test_iso_date_against_python_on_random_text(spark):
    import random

    rng = random.Random(7)
    values = []
    for _ in range(3000):
        y, m, d = rng.randint(0, 2100), rng.randint(0, 14), rng.randint(0, 33)
        text_value = f"{y:04d}-{m:02d}-{d:02d}"
        shape = rng.random()
        if shape < 0.1:
            text_value = f" {text_value}  "
        elif shape < 0.15:
            text_value = text_value.replace("-", "/")
        elif shape < 0.2:
            text_value = text_value[:-1]
        values.append((text_value,))

    def python_parse(v):
        s = v.strip()
        if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isdigit():
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d").date()
        except ValueError:
            return None

    df = spark.createDataFrame(values, "v string")
    got = [r.out for r in df.select(dates.iso_date("v").alias("out")).collect()]
    want = [python_parse(v) for (v,) in values]
    mismatches = [(v, g, w) for (v,), g, w in zip(values, got, want) if g != w]
    assert not mismatches, mismatches[:10]
