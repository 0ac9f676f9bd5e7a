"""Changes of the reporting rhythm against trying every way to cut, and monthly overlaps against exact counts."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import numpy as np

from epistar.plans.reporting import change_points, place_overlap_between_months, reporting_change_points, store_monthly_places
from epistar.sources.tables import RawTables

from tests.support import data_root, duck_for


def test_cuts_equal_trying_all():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 13)
        # Long steps make a series worth cutting; each stands for three equal days.
        reports = np.repeat([int(rng.random() < (0.9 if i < n / 2 else 0.1)) for i in range(n)], 3)
        cost = lambda part: part.sum() - part.sum() ** 2 / len(part)
        ways = [(sum(cost(p) for p in np.split(reports, cuts)) + 5 * len(cuts), [*cuts, 99]) for k in range(3) for cuts in combinations(range(1, len(reports)), k)]
        least = min(c for c, _ in ways)
        found = change_points(reports)
        if len(found) < 3:
            assert [*found, 99] == min(cuts for c, cuts in ways if c <= least + 1e-9)


def test_a_planted_change_is_found(spark):
    day = lambda i: datetime.date(2021, 1, 1) + datetime.timedelta(i)
    rows = [("SP", None, day(i), i > 120 and i % 7 != 3) for i in range(300)] + [("RJ", 5, day(i), False) for i in range(300)]
    table = spark.createDataFrame(rows, "state string, city_ibge_code long, date date, is_repeated boolean").repartition(4)
    (change,) = reporting_change_points(table).collect()
    assert (change.state, change.city_ibge_code, change.share_before) == ("SP", None, 1.0) and 0.1 < change.share_after < 0.2
    assert abs((change.change_date - day(121)).days) <= 1


def test_monthly_overlaps(spark, scratch):
    root = data_root("odd")
    store_monthly_places(RawTables(spark, root).caso, f"{scratch}/months")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in place_overlap_between_months(spark.read.parquet(f"{scratch}/months")).collect()}
    months: dict[str, set] = {}
    for text, code in duck_for(root).execute("SELECT DISTINCT trim(date), city_ibge_code FROM caso WHERE city_ibge_code IS NOT NULL").fetchall():
        try:
            months.setdefault(datetime.datetime.strptime(text, "%Y-%m-%d").strftime("%Y-%m"), set()).add(code)
        except ValueError:
            continue
    assert got == {(a, b): (len(months[a] & months[b]), len(months[a] - months[b]), len(months[b] - months[a])) for a, b in combinations(sorted(months), 2)}
