"""Linked spellings against the place codes, which the linkage never sees."""

from __future__ import annotations

from itertools import combinations

import pytest

from epistar.plans.linkage import linked_place_names, link_probabilities
from epistar.sources.tables import RawTables

from tests.support import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_agrees_with_place_codes(spark, scale):
    caso = RawTables(spark, data_root(scale)).caso
    key = ["state", "city", "estimated_population_2019"]
    codes = {tuple(r)[:3]: r.code for r in caso.where("place_type = 'city' AND city IS NOT NULL").groupBy(*key).agg({"city_ibge_code": "min"})
             .withColumnRenamed("min(city_ibge_code)", "code").collect()}
    found = linked_place_names(caso.drop("city_ibge_code")).collect()
    assert {tuple(r)[:3] for r in found} == set(codes) and len(found) == len(codes)
    pairs = lambda groups: {frozenset(p) for members in groups.values() for p in combinations(members, 2)}
    linked, true = {}, {}
    for r in found:
        spelling = tuple(r)[:3]
        if codes[spelling] is not None:
            linked.setdefault((r.place_state, r.place_name, r.spellings), []).append(spelling)
            true.setdefault(codes[spelling], []).append(spelling)
    linked, true = pairs(linked), pairs(true)
    assert len(linked & true) >= 0.97 * len(linked) and len(linked & true) >= 0.97 * len(true)


def test_learns_what_agreement_is_worth():
    # 300 pairs of one place agree in nearly everything; 2000 others share at most a name.
    chance = link_probabilities({(2, 1, 2): 280, (1, 1, 2): 20, (2, 0, 0): 900, (0, 0, 0): 900, (0, 1, 0): 200})
    assert chance[2, 1, 2] > 0.99 and chance[1, 1, 2] > 0.9 and max(chance[2, 0, 0], chance[0, 1, 0], chance[0, 0, 0]) < 0.1


def test_no_reports(spark):
    caso = RawTables(spark, data_root("sf0.001")).caso
    assert linked_place_names(caso.where("false")).count() == 0
