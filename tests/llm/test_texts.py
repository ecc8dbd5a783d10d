"""Text operators against brute force and on odd rows. All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwise.llm.decontamination import find_passages
from cardwise.llm.frames import join_counted
from cardwise.llm.language import count_ngrams, identify_languages
from cardwise.llm.licenses import find_licenses, fit_licenses
from cardwise.llm.similar_texts import _jaccard, _sketches, runs_for_recall, similar_texts
from cardwise.llm.toxicity import fit_chain, score_chain

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "one"), (9005, "word " * 30_000)]


def corpus(n=60, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijk", k=5)) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(20, 120)))) for i in range(n)]
    for i in range(n // 2):  # near copies of all degrees
        words = rows[rng.randrange(n)][1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((n + i, " ".join(words)))
    return rows


def shingled(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_tasks_that_compare_texts_need_little_memory():
    texts = pa.array(["some words of a text that was made up for this test " * 20] * 5_000)
    ids = pa.array(np.arange(len(texts)))
    batch = pa.record_batch([ids, ids, texts], names=["row", "doc_id", "text"])
    assert peak_mb(lambda: list(_sketches([batch]))) < 60
    # 2,000 sets of the same 40 shingles and 10 of their own pairs
    own = np.repeat(np.arange(1_000), 2)[:, None] * 10 + np.arange(10) + 40
    grams = np.hstack([np.tile(np.arange(40), (2_000, 1)), own]).astype(np.uint64).ravel()
    assert peak_mb(lambda: _jaccard(grams, np.arange(2_001) * 50)) < 45


def test_similar_texts_equal_brute_force(spark):
    rows = corpus() + ODD + [(9006, "One!")]
    got = {r["doc_id"]: r for r in similar_texts(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("key1", F.lit("clash"))).collect()}
    sets = {i: frozenset(shingled(t)) for i, t in rows}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {i: len(x) for i, x in links.items()} == {i: r["n_links"] for i, r in got.items()}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert got[i]["component_id"] == min(seen)
        assert got[i]["kept"] == (i == min(seen))
    assert got[9006]["class_id"] == 9004


def test_texts_of_a_bucket_are_joined_once(spark, monkeypatch):
    joined, wanted, join = spark.sparkContext.accumulator(0), [], join_counted

    def counted(rows, sizes, keys, *args):
        found = join(rows, sizes, keys, *args)
        if keys != ["run", "path"]:
            return found
        wanted.append(found.count())

        def count(batches):
            for batch in batches:
                joined.add(batch.num_rows)
                yield batch
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr("cardwise.llm.similar_texts.join_counted", counted)
    text = "a text that was made up for this test and has near copies with one more word at the end".split()
    rows = [(i, " ".join([*text * 5, f"word{i}"])) for i in range(100)]  # more than a small bucket holds
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(99, 0)}
    assert joined.value == sum(wanted) > 100


def test_similar_texts_of_nothing(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert runs_for_recall(0.99, 0.8) > runs_for_recall(0.9, 0.8) > 0


def test_passages_equal_brute_force(spark):
    items = [(i, t) for i, t in corpus(12, seed=5)[:12]] + [(50, None), (51, "")]
    rng = random.Random(2)
    docs = corpus(30, seed=9)
    for i in range(12):  # an item inside a text, whole or with a word changed or its end cut off
        words = items[i][1].split()
        if i % 3 == 1:
            words[len(words) // 2] = "other"
        if i % 3 == 2:
            words = words[:-2]
        docs.append((1000 + i, " ".join(rng.choices(["x", "y", "z"], k=i) + words + (["tail"] * 9 if i % 2 else []))))
    docs += ODD
    expected, grams = {}, {i: (len((t or "").split()), Counter(shingled(t))) for i, t in items}
    for doc, text in docs:
        own = shingled(text)
        for item, (n, wanted) in grams.items():
            if not wanted or not set(own) & wanted.keys():
                continue
            best = max(sum((w & wanted).values()) / sum((w | wanted).values())
                       for w in (Counter(own[a:a + max(1, n - 4)]) for a in range(len(own))))
            if best >= 0.8:
                expected[doc, item] = pytest.approx(best)
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in got} == expected
    assert len(expected) >= 8


def test_languages_of_plain_and_mixed_texts(spark):
    rng = random.Random(3)
    words = {"aa": ["the", "house", "which", "stands", "there"], "bb": ["das", "haus", "welches", "dort", "steht"]}
    said = {k: [" ".join(rng.choices(w, k=60)) for _ in range(30)] for k, w in words.items()}
    table = spark.createDataFrame([(t, k) for k, texts in said.items() for t in texts] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    langs, logs = count_ngrams(table)
    assert langs == ["aa", "bb"]
    docs = [(1, said["aa"][0]), (2, said["bb"][0]), (3, said["aa"][1] + " " + said["bb"][1]), (4, None), (5, "123 !"), (6, "")]
    got = {r["doc_id"]: r for r in identify_languages(
        spark.createDataFrame(docs, "doc_id long, text string"), langs, logs).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 4, 5, 6)] == ["aa", "bb", "und", "und", "und"]
    assert {x["lang"] for x in got[3]["languages"]} == {"aa", "bb"} and 0.4 < got[3]["score"] < 0.6


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i, (_, text) in enumerate(corpus(400, seed=8)[:400]):
        bad = i % 4 == 0
        words = text.split() + (rng.choices(["nasty", "vile", "nastier"], k=2) if bad else [])
        rows.append((i, " ".join(words), int(i % 8 == 0), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, insult int, toxic int")
    chain = fit_chain(table.filter("doc_id < 300"), ["insult", "toxic"])
    tests = table.filter("doc_id >= 300").withColumn("p", F.lit("clash"))
    got = score_chain(tests, chain).collect()
    assert sum(r["is_toxic"] == (r["toxic"] == 1) for r in got) >= 0.97 * len(got)
    assert got[0]["p"] == "clash"
    odd = score_chain(spark.createDataFrame(ODD, "doc_id long, text string"), chain).collect()
    assert len(odd) == len(ODD) and not any(r["is_toxic"] for r in odd if not (r["text"] or "").strip())


def test_license_notices(spark):
    notes = {1: "Released under the MIT License.", 2: "Licensed under the Apache License, Version 2.0.",
             3: "All rights reserved."}
    rows = [(i, t + "\n" + notes.get(i, "")) for i, t in corpus(200, seed=6)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_licenses(docs, fit_licenses(docs)).filter("confirmed").collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in got} == {
        (1, 1, "mit"), (2, 1, "apache-2.0"), (3, 1, "proprietary")}
    groups = defaultdict(int)
    for r in got:
        groups[r["doc_id"]] += 1
    assert set(groups.values()) == {1}
