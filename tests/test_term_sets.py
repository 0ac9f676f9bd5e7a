"""Sets of words that appear together in notes, against all intersections of sentences."""

from __future__ import annotations

import random
import re
import unicodedata

from epistar.plans import bulletins
from epistar.plans.bulletins import bulletin_term_sets


def every_closed_set(sentences: list[frozenset], percent: int) -> dict[tuple, int]:
    """A set that no term can join without losing sentences is what some of the sentences have in common."""
    common = set(sentences)
    while True:
        more = common | {a & b for a in common for b in set(sentences)}
        if more == common:
            break
        common = more
    times = {tuple(sorted(s)): sum(s <= x for x in sentences) for s in common if len(s) > 1}
    return {s: n for s, n in times.items() if 100 * n >= percent * len(sentences)}


def test_sets_equal_brute_force(spark):
    rng = random.Random(1)
    phrase = "os dados são parciais e serão revistos no próximo boletim da secretaria de saúde do estado sem aviso aos municípios"
    last = ["a b", "\u00e9 e", "e\u0301 E"]
    # Made-up notes: a standing phrase, words that mix freely, one odd word, and rows without any term.
    notes = [f"{phrase.upper() if i % 2 else phrase}! {' '.join(rng.choices('abcdef', k=4))}\n12 .. {rng.choice(last)}" for i in range(99)]
    notes += ["boletim extra", None, "", "7. 8?"]
    table = spark.createDataFrame([(n,) for n in notes], "notes string").repartition(3)
    composed = [unicodedata.normalize("NFC", n).lower() for n in notes if n]
    sentences = [frozenset(re.findall(r"[^\W\d_]+", s)) for n in composed for s in re.split(r"[.!?\n]", n)]
    sentences = [s for s in sentences if s]
    for percent in (1, 5):
        found = bulletin_term_sets(table, percent).collect()
        expected = every_closed_set(sentences, percent)
        assert {tuple(r.terms): r.sentences for r in found} == expected and len(found) == len(expected)
        assert all(r.share == r.sentences / len(sentences) for r in found)
        assert tuple(sorted(phrase.split())) in expected


def test_no_notes(spark):
    assert bulletin_term_sets(spark.createDataFrame([(None,)], "notes string")).count() == 0


def test_a_task_searches_a_bounded_number_of_sentences(spark, monkeypatch):
    sizes = []

    class Search(bulletins.FPGrowth):
        def fit(self, dataset):
            sizes.extend(dataset.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())
            return super().fit(dataset)

    monkeypatch.setattr(bulletins, "FPGrowth", Search)
    monkeypatch.setattr(bulletins, "SENTENCES_A_TASK", 10, raising=False)
    notes = spark.createDataFrame([("a b. c d",)] * 40, "notes string").coalesce(1)  # made up for the test
    assert {(*r.terms, r.sentences) for r in bulletin_term_sets(notes).collect()} == {("a", "b", 40), ("c", "d", 40)}
    assert sum(sizes) == 80 and max(sizes) <= 20


def test_sentences_are_stored_for_the_search_only(spark, monkeypatch):
    searched, stored = [], []

    class Search(bulletins.FPGrowth):
        def fit(self, dataset):
            searched.append(dataset)
            stored.append(dataset.storageLevel.useDisk)
            return super().fit(dataset)

    monkeypatch.setattr(bulletins, "FPGrowth", Search)
    notes = spark.createDataFrame([("a b",), ("a b",), (None,), ("",)], "notes string")  # made up for the test
    for cut in (bulletins.cut_lineage, lambda df: df):  # with and without a folder for checkpoints
        monkeypatch.setattr(bulletins, "cut_lineage", cut)
        assert [tuple(r) for r in bulletin_term_sets(notes).collect()] == [(["a", "b"], 2, 1.0)]
    assert stored == [True, True] and not any(s.storageLevel.useDisk for s in searched)


def test_terms_are_extracted_once(spark, monkeypatch):
    cut, stored = bulletins.cut_lineage, []
    monkeypatch.setattr(bulletins, "cut_lineage", lambda df: stored.append(df) or cut(df))
    # Made up for the test: repeated and missing notes, and sentences without a letter.
    notes = spark.createDataFrame([("\u00c9 b. 12! \u0301?_\n",), ("b E\u0301",), ("b E\u0301",), (None,), ("",)], "notes string")
    assert [tuple(r) for r in bulletin_term_sets(notes).collect()] == [(["b", "\u00e9"], 3, 1.0)]
    assert stored[0]._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
