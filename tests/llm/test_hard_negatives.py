"""Hard negatives against a plain search over all rows; vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from epistar.llm import hard_negatives
from epistar.llm.hard_negatives import BoxTree, mine_hard_negatives, tile_order

SCHEMA = "vec_id long, embedding array<float>, label int, length string, score int"


def made_up_vectors(n: int = 700) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (12, 6))
    rows = [(int(i), [float(x) for x in np.float32(centres[i % 12] + rng.normal(0, 0.1, 6))], int(i % 4), "x", 1) for i in range(n)]
    rows += [(i, rows[5][1], i % 2, "x", 1) for i in range(1000, 1080)]  # one vector many times
    rows += [(2000, None, 1, "", 0), (2001, [0.1] * 6, None, "", 0), (2002, [0.1, None] * 3, 1, "", 0), (2003, [math.nan] * 6, 1, "", 0),
             (2004, [math.inf] * 6, 1, "", 0), (2005, [0.5, 0.5], 1, "", 0), (2010, [0.4, 0.5], 1, "", 0), (2007, [0.3, 0.3], 2, "", 0),
             (2006, [], 1, "", 0), (None, [0.1] * 6, 1, "", 0), (2020, [0.0] * 6, 3, "", 0)]
    return rows + rows[:3]


def plain(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple]:
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(x * 256) for x in v], label
    out = set()
    for a in (i for i in usable if i % 10 == 0):
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (v, own) in usable.items() if i != a and len(v) == len(vector))
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, own in scored if own != label and -50 * p <= -100 * n <= -95 * p][:negatives]
            out |= {(a, pid, r, i, -p, -n) for r, (n, i) in enumerate(fit, start=1)}
    return out


@pytest.mark.parametrize("asked_bytes", [hard_negatives.ASKED_BYTES, 4000])
def test_equals_a_plain_search(spark, monkeypatch, asked_bytes):
    monkeypatch.setattr(hard_negatives, "ASKED_BYTES", asked_bytes)
    monkeypatch.setattr(hard_negatives, "TREE_VECTORS", 300)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 10 = 0")).collect()]
    want = plain(rows)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(made_up_vectors(20), SCHEMA)
    assert mine_hard_negatives(none, none).count() == mine_hard_negatives(some, none).count() == mine_hard_negatives(none, some).count() == 0


def test_search_leaves_far_boxes_closed():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(c, 1, (640, 3)) for c in (-50, 0, 50)])
    vectors = vectors[tile_order(vectors)]

    class Counting(np.ndarray):
        scored = 0

        def __getitem__(self, rows):
            Counting.scored += len(rows)
            return np.asarray(self)[rows]

    tree = BoxTree(np.zeros(len(vectors), np.int64), np.arange(len(vectors)), vectors)
    tree.vectors = vectors.view(Counting)
    query = np.array([1.0, 1.0, 1.0])
    least, most = tree.bounds(query[None])
    (_, ids, _), = tree.best(query, -1, np.ones(len(tree.starts), bool), least[0], most[0], np.array([[-np.inf, np.inf]]), 5)
    assert ids.tolist() == np.argsort(-vectors @ query)[:5].tolist()
    assert Counting.scored <= len(vectors) / 3
