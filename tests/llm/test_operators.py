"""The training-data operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epistar.llm import substring_dedup
from epistar.llm.bpe import WordIds, encode_documents, frequent_words, merge_long, rank_lookup
from epistar.llm.components import connected
from epistar.llm.exact_dedup import exact_dedup
from epistar.llm.language import identify_languages, learn_languages
from epistar.llm.mixing import mix_to_weights
from epistar.llm.ngram_join import similar_documents
from epistar.llm.quality import learn_quality, score_quality
from epistar.llm.stretches import _by_document
from epistar.llm.substring_dedup import remove_repeated_passages
from epistar.llm.suffix_dedup import _sort_out, _stretches, _texts, remove_repeated_bytes, suffix_order
from epistar.llm.token_counts import SPLIT_PATTERN, changes, commit, count_tokens, read_ranks, totals
from epistar.llm.vector_search import best_by_threshold, exact_top_k

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, body string, part int, size long, tokens long"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented word salad with copies, near copies, shared passages, repeats, and nothing at all."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(160), text(70)
    out: list[str | None] = [None, "", " \n\t", "Ab", "one two three", "One Two THREE", base, base.replace(" ", "  ", 3), base]
    for _ in range(12):
        edited = base.split(" ")
        edited[rng.randrange(len(edited))] = "edit"
        out.append(" ".join(edited))
    out += [f"{text(30)} {passage} {text(20)}" for _ in range(5)]
    out += ["la " * 200, "la " * 150 + text(10), text(3000), "x" * 3000, "\U0001F600 naïve 中文 абв"]
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], f"s{i % 4}", "x", 1, 2, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: r for r in rows}


def test_exact_copies(docs, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]+", "", t or "") for i, t in texts.items()}
    for i, row in by_id(exact_dedup(docs)).items():
        same = [j for j in texts if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), keep == i)
        assert row.text_sha256 == hashlib.sha256(bare[i].encode()).hexdigest()


def test_one_group_over_many_partitions(spark):
    copies = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    got = exact_dedup(copies)
    assert {(r.keep_id, r.group_size) for r in got.collect()} == {(0, 500)}


def test_one_row_of_each_text_is_kept(spark):
    rows = [(i % 4 or None, f"text {i % 7}") for i in range(700)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = exact_dedup(table).collect()
    assert len(got) == 700 and {(r.keep_id, r.group_size) for r in got} == {(1, 100)}
    assert sorted(r.doc_id for r in got if r.kept) == [1] * 7


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(0, 40)))
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts: dict[bytes, int] = {}
    for x in data.values():
        for j in range(len(x) - 199):
            starts[x[j:j + 200]] = starts.get(x[j:j + 200], 0) + 1
    for i, row in by_id(remove_repeated_bytes(docs)).items():
        gone = bytearray(len(data[i]))
        for j in range(len(gone) - 199):
            if starts[data[i][j:j + 200]] > 1:
                gone[j:j + 200] = b"\1" * 200
        assert row.kept == bytes(b for b, g in zip(data[i], gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(gone), sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_frequent_and_rare_words_get_the_same_ids(spark, docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    frequent = frequent_words(docs.select("text"), rank_lookup(ranks))
    assert len(frequent) > 200 and any(len(ids) > 2 for ids in frequent.values())
    assert all(merge_long(word.encode(), ranks) == ids for word, ids in frequent.items())
    words = WordIds({"a": [ranks[b"a"]]}, ranks)
    place = words["naïve"]
    assert words.decoded[place] == "naïve".encode() and len(words) == 2
    words.forget()
    assert list(words) == ["a"] and words["b"] == 1 and words.ids[1] == str(ranks[b"b"])


def test_a_footer_in_very_many_documents_is_spread(spark):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    footer, longer = noise(150), noise(90)
    data = {i: noise(220) + (longer if i % 100 == 0 else "") + footer + noise(220) for i in range(2500)}
    ids = pa.array(data)
    batch = pa.RecordBatch.from_arrays([ids, pa.array(data.values())], ["doc_id", "text"])
    places = _by_document(4)(_sort_out(pa.Table.from_batches(_stretches(200, 1)(iter([batch])))))
    assert len(places) > 2000
    asked = places.append_column("text", batch.column("text").take(places["doc_id"].combine_chunks())).combine_chunks().to_batches()[0]
    sent = pa.Table.from_batches(_texts(200, 8)(iter([asked]))).to_pylist()
    assert max(len(r["data"]) for r in sent if r["part"] < 8) < 1000 * 376
    assert len({r["part"] for r in sent if r["part"] >= 8}) == 8

    times = Counter(hash(x[j:j + 200]) for x in data.values() for j in range(len(x) - 199))
    for i, row in by_id(remove_repeated_bytes(spark.createDataFrame(list(data.items()), "doc_id long, text string"))).items():
        gone = {k for j in range(len(data[i]) - 199) if times[hash(data[i][j:j + 200])] > 1 for k in range(j, j + 200)}
        assert row.n_removed == len(gone) and (len(gone) >= 240) == (i % 100 == 0)


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j:j + 50]), i)
    for i, row in by_id(remove_repeated_passages(docs)).items():
        gone = [False] * len(words[i])
        for j in range(len(gone) - 49):
            if first[tuple(words[i][j:j + 50])] < i:
                gone[j:j + 50] = [True] * 50
        assert row.kept_text == " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (row.n_words, row.n_removed) == (len(gone), sum(gone))


def test_similar_documents(docs, texts):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_documents_without_an_identifier(spark):
    rng = random.Random(2)
    one, two, three = (" ".join("".join(rng.choices("abcde", k=6)) for _ in range(60)) for _ in range(3))
    table = spark.createDataFrame([(7, one), (None, one), (None, two), (None, two), (8, three)], "doc_id long, text string").repartition(2)
    found = lambda df, column: Counter(map(tuple, df.select("doc_id", column).collect()))
    assert found(remove_repeated_bytes(table), "n_removed") == {(7, 419): 1, (None, 419): 3, (8, 0): 1}
    assert found(remove_repeated_passages(table), "n_removed") == {(7, 0): 1, (None, 60): 2, (None, 0): 1, (8, 0): 1}
    groups = found(similar_documents(table), "component_id")
    assert {groups.pop(known) for known in ((7, 7), (None, 7), (8, 8))} == {1}
    [((doc_id, component), size)] = groups.items()
    assert doc_id is None and component > 8 and size == 2


def test_rows_that_share_an_identifier_are_documents_of_their_own(spark):
    rng = random.Random(4)
    one, two, three, four = (" ".join("".join(rng.choices("abcde", k=6)) for _ in range(60)) for _ in range(4))
    near = two.rsplit(" ", 1)[0] + " end"
    rows = [(5, one), (5, two), (5, f"{three} {three}"), (7, one), (7, one), (6, near), (9, near), (9, four)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = lambda df, column: Counter(map(tuple, df.select("doc_id", column).collect()))
    assert found(remove_repeated_passages(table), "n_removed") == {(5, 0): 3, (7, 60): 2, (6, 59): 1, (9, 60): 1, (9, 0): 1}
    starts = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    gone = lambda t: len({k for i in range(len(t) - 199) if starts[t[i:i + 200]] > 1 for k in range(i, i + 200)})
    assert found(remove_repeated_bytes(table), "n_removed") == Counter((i, gone(t)) for i, t in rows)
    assert gone(four) == 0 < gone(near) < len(near) + 1
    # The third text with identifier 5 is linked with nothing, and so is the last one.
    assert found(similar_documents(table), "component_id") == {(5, 5): 3, (7, 5): 2, (6, 5): 1, (9, 5): 1, (9, 9): 1}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).unionAll(spark.sql("SELECT 90L a, 80L b"))
    assert {r.id: r.component for r in connected(links).collect()} == {**{i: 0 for i in range(1, 60)}, 90: 80}


def test_top_k(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(200)]
    bad = [(300, None), (301, [float("nan")] * 6), (302, [None] + [1.0] * 5), (303, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    got = exact_top_k(table, table.where("vec_id % 50 = 0"), k=5, scale=1.0).collect()
    want = []
    for q, x in vectors[::50]:
        best = sorted((-int(np.dot(x, y)), i) for i, y in vectors if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, got)) == want


def test_encoding_round_trip(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for i, row in by_id(encode_documents(docs, path)).items():
        text = texts[i] or ""
        assert list(row.ids) == encoding.encode_ordinary(text)
        assert row.n_tokens == len(row.ids)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_words_are_merged_in_the_same_order():
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 90))) for letters in ("etaoinsh", "ab", "数据文中的", "aé") for _ in range(200)]
    words += ["x" * 100_000, " " * 100_000, "-" * 100_000, "".join(rng.choices("etaoinshrdlu", k=100_000))]
    for word in words:
        assert merge_long(word.encode(), ranks) == encoding.encode_ordinary(word)


def test_token_ledger(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = count_tokens(docs, path)
    sums = lambda df: {(r.source, r.lang): (r.documents, r.tokens) for r in df.collect()}
    direct = lambda df: sums(df.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")))
    commit(scratch, "1", changes(None, counts))
    commit(scratch, "1", changes(None, counts))
    assert sums(totals(spark, scratch)) == direct(counts)
    old = counts.where("source = 's1'")
    revised = old.withColumn("tokens", F.col("tokens") + 5).withColumn("source", F.lit("s9"))
    commit(scratch, "2", changes(old, revised))
    want = direct(counts.where("source != 's1'").unionByName(revised))
    assert sums(totals(spark, scratch)) == want
    failing = changes(None, counts).withColumn("tokens", F.raise_error(F.lit("the store is away")).cast("long"))
    with pytest.raises(Exception, match="the store is away"):
        commit(scratch, "1", failing)
    assert sums(totals(spark, scratch)) == want
    commit(scratch, "1", changes(None, counts.where("false")))
    commit(scratch, "2", changes(None, counts.where("false")))
    assert totals(spark, scratch).count() == 0


def test_quality_and_language_on_held_out_rows(spark):
    rng = random.Random(8)
    vocabulary = {"en": "the of and ing tion with".split(), "de": "der und sch ung ein keit".split()}
    rows = []
    for i in range(400):
        lang, good = ("en", "de")[i % 2], i % 3 > 0
        words = ["".join(rng.choices(vocabulary[lang], k=2)) for _ in range(60)]
        rows.append((i, " ".join(words if good else [words[0].upper() + "!!"] * 60), lang, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    known, new = table.where("doc_id < 300"), table.where("doc_id >= 300")
    model = learn_quality(known.drop("quality"), known.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in score_quality(new, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, _, q in rows[300:]]) > 0.95
    languages = learn_languages(known)
    found = {r.doc_id: r.lang_pred for r in identify_languages(new, languages).collect()}
    assert np.mean([found[i] == lang for i, _, lang, _ in rows[300:]]) > 0.95
    mixed = spark.createDataFrame([(1, "theand ofthe andtion withing. " * 5 + "dersch undung einkeit schein. " * 4), (2, "12 !"), (3, None)], "doc_id long, text string")
    got = by_id(identify_languages(mixed, languages))
    assert [s.lang for s in got[1].spans] == ["en", "de"] and got[1].lang_pred == "en"
    assert got[2].lang_pred == got[3].lang_pred == "und"


def test_mixture_follows_weights_and_shortages(spark):
    rows = [(i, "word " * 40, "en" if i % 10 else "de", f"s{i % 3}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    even = {"lang": {"en": 1.0, "de": 1.0}}
    taken = lambda df: {r.lang: r.n for r in df.groupBy("lang").agg(F.sum("mix_copies").alias("n")).collect()}
    got = taken(mix_to_weights(table, even, share=0.15))
    assert abs(got["en"] - 225) <= 4 and abs(got["de"] - 225) <= 4
    got = taken(mix_to_weights(table, even, share=0.5))  # German runs dry; English makes up for it
    assert got["de"] == 300 and abs(got["en"] - 1200) <= 4
    got = taken(mix_to_weights(table, even, share=0.5, max_epochs=2))
    assert got["de"] == 600 and abs(got["en"] - 900) <= 4


def test_search_stops_early_on_skewed_vectors():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(0, 3, (5000, 8)))
    vectors[:60] *= 40  # few long vectors, which hold all the best scores
    ids = rng.permutation(5000)
    queries = np.concatenate([vectors[100:150], np.zeros((1, 8))])
    own = np.append(ids[100:150], -1)
    (query, found, scores), met = best_by_threshold(vectors, ids, queries[:50], own[:50], 5)
    assert met < 1500
    for asked, stops in ((queries[:50], True), (queries, False)):
        (query, found, scores), met = best_by_threshold(vectors, ids, asked, own[:len(asked)], 5)
        assert (met < len(ids)) == stops
        for i, q in enumerate(asked):
            want = sorted((-int(s), int(v)) for s, v in zip(vectors @ q, ids) if v != own[i])[:5]
            assert [(-int(s), int(v)) for s, v in zip(scores[query == i], found[query == i])] == want


def test_vectors_without_identifier_take_no_part(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (None, [9.0]), (3, [])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in exact_top_k(table, table, k=5).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]


def test_branches_without_weight_leave_their_share_to_others(spark):
    rows = [(i, "word " * 40, ("en", "de")[i % 2], f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # English has sources s0 and s2; without s0 it holds 500 documents, and German makes up for the rest.
    weights = {"lang": {"en": 3.0, "de": 1.0}, "source": {"s0": 0.0}}
    taken = {r.lang: r.n for r in mix_to_weights(table, weights, share=0.5).groupBy("lang").agg(F.sum("mix_copies").alias("n")).collect()}
    assert taken["en"] == 500 and abs(taken["de"] - 500) <= 4


def test_rare_han_characters_are_letters(spark):
    table = spark.createDataFrame([(1, "\U00030010\U00030011 \U00031350", "zh"), (2, "\U0001F600", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(table, learn_languages(table)).collect()} == {1: "zh", 2: "und"}


def test_documents_may_have_a_column_named_quality(spark):
    table = spark.createDataFrame([(i, "good text " * (i % 5), i % 2) for i in range(40)], "doc_id long, text string, quality int")
    assert score_quality(table, learn_quality(table, table.select("doc_id", "quality"))).count() == 40


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (exact_dedup(none), remove_repeated_bytes(none), remove_repeated_passages(none), similar_documents(none),
                   encode_documents(none, path), count_tokens(none, path), mix_to_weights(none),
                   identify_languages(none, learn_languages(none)),
                   score_quality(none, learn_quality(none, none.selectExpr("doc_id", "1 AS quality")))):
        assert result.count() == 0


def test_repeated_rows_do_not_fail(docs):
    twice = docs.unionAll(docs)
    for operator in (exact_dedup, remove_repeated_bytes, remove_repeated_passages, similar_documents, mix_to_weights):
        assert operator(twice).count() > 0


def test_a_line_in_every_document_travels_once_per_batch():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    line = " ".join(word() for _ in range(150))
    texts = [" ".join(word() for _ in range(60)) + f" {line}" for _ in range(300)]
    ids = pa.array(range(300), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["doc_id", "own_id", "text"])
    sent = pa.Table.from_batches(substring_dedup._blocks(50, 4)([batch]))
    asked = np.concatenate([np.frombuffer(k, np.int64).reshape(-1, 3) for k in sent["keys"].drop_null().to_pylist()])
    places = np.concatenate([np.frombuffer(p, np.int32).reshape(-1, 4) for p in sent["places"].drop_null().to_pylist()])
    times = np.bincount(places[:, 3])
    assert len(asked) == len(times) == len(np.unique(asked[:, :2], axis=0))
    assert (times == 300).sum() >= 2  # blocks inside the line, in 300 documents each
