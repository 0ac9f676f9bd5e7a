"""Divergence of sources against plain arithmetic on Python's whole numbers; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from epistar.llm import source_divergence as module
from epistar.llm.source_divergence import run_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["".join(rng.choices("aBcÉ中", k=rng.randint(1, 3))) for _ in range(120)]
    rows = []
    for i in range(400):
        source = rng.choice(["s0", "s0", "s1", "ß", None])
        text = " ".join(rng.choices(words[:60] if source == "s1" else words, weights=None, k=rng.randint(1, 60)))
        rows.append((i, text.replace(" ", rng.choice([" ", "\n", "-7-"])), rng.choice(["en", "en", None]), source, "x", 1))
    rows += [(900, None, "en", "empty", "", 1), (901, "", "tiny", "a", "", 1), (902, "rare", "tiny", "b", "", 1), (903, "12 34", "en", "s9", "", 1)]
    return rows + rows[:40]


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, dict[str, Counter]] = {}
    docs: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        lang = lang or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts.setdefault(lang, {}).setdefault(source or "", Counter()).update(found)
        docs.setdefault(lang, Counter()).update(set(found))
    out = set()
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, start=1)}
    return out


def test_equals_plain_arithmetic(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in source_divergence(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 10)
    assert source_divergence(table.where("false")).count() == 0


def test_parts_of_a_pair_add_up_in_any_order(spark):
    rows = made_up_rows()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 10)


def test_counts_are_the_same_when_passed_on_early(monkeypatch):
    rows = [(lang or "", source or "", text or "") for _, text, lang, source, *_ in made_up_rows()]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "text"])

    def totals() -> tuple[int, Counter]:
        passed_on, sums = list(module._count(iter([batch]))), Counter()
        for lang, source, term, n, docs in (r.values() for b in passed_on for r in b.to_pylist()):
            sums[lang, source, term, "n"] += n
            sums[lang, source, term, "docs"] += docs
        return len(passed_on), sums

    few, whole = totals()
    monkeypatch.setattr(module, "HELD_TERMS", 50)
    many, parts = totals()
    assert many > 5 * few and parts == whole


def test_runs_equal_single_terms():
    rng = np.random.default_rng(2)
    for size in (1, 5, 300):
        columns = [np.sort(rng.integers(1, 6, size)) * 10 ** 8, rng.integers(1, 4, size) * 10 ** 8]
        runs = []
        for column in columns:
            ends = np.append(np.flatnonzero(np.diff(column)) + 1, size)
            runs += [ends, column[ends - 1]]
        p, q = columns
        assert run_divergence(*runs) == sum((int(a) - int(b)) ** 2 // (int(a) + int(b)) for a, b in zip(p, q))
