"""Sharding, mixing, URLs, vectors and reply trees. All rows are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardwise.llm.components import connected_components, local_roots
from cardwise.llm.frames import join_counted
from cardwise.llm.mixing import draw, mix_sources
from cardwise.llm.reply_trees import best_paths, escape, format_paths, read_back, replies_in_order, unescape
from cardwise.llm.sharding import assign_shards, least_loaded
from cardwise.llm.similar_vectors import BEAM, Shard, similar_vectors
from cardwise.llm.url_filter import filter_urls, fit_urls, rule_labels


def documents(spark, n=600):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 60)), [None, "a", "b", "c"][i % 4] if i % 3 else "a") for i in range(n)]
    rows += [(n, None, "a"), (n + 1, "", None)] + [(n + 2 + i, "same text", "b") for i in range(50)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_shards_are_even_whole_and_gapless(spark):
    rows = assign_shards(documents(spark), 4).collect()
    load, slots, homes = Counter(), {}, {}
    for r in rows:
        load[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert len(rows) == 652 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert least_loaded({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert assign_shards(documents(spark).limit(0), 4).count() == 0


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    rows = mix_sources(docs, n_shards=4, block_words=500).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and len(r["draws"]) <= 3
        sizes[r["source"]] += r["size"]
    # targets by repeated sharing of the excess
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (1, 2, 3, 1)))
    capped, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in capped]
        level = (total - sum(capped.values())) / sum(weights[s] for s in open_)
        over = {s: 3 * sizes[s] for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in sizes:
        mine = [r for r in rows if r["source"] == s]
        target = capped.get(s, level * weights[s])
        assert mine[0]["target"] == pytest.approx(target)
        assert abs(sum(r["size"] * len(r["draws"]) for r in mine) - target) <= 30
    mix = draw(mix_sources(docs, n_shards=4, block_words=500), docs.columns)
    assert mix.count() == sum(len(r["draws"]) for r in rows) and mix.columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_url_rules_and_classifier(spark):
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()  # as another job of the session may have
    rules = {"org/": "allow", "bad.org/x": "block"}
    urls = ["https://A.Bad.ORG/x1?q", "http://good.org/x", "http://notbad.org/x", "ftp://bad.org", None, "bad.org/x", "http://z.net/x/1#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in filter_urls(pages, rules, fit_urls(rule_labels(pages, rules))).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in range(7)] == [
        ("a.bad.org", "/x1"), ("good.org", "/x"), ("notbad.org", "/x"), ("bad.org", ""), ("", ""), ("", ""), ("z.net", "/x/1")]
    assert [got[i]["rule"] for i in range(7)] == ["bad.org/x", "org/", "org/", None, None, None, None]
    assert [got[i]["verdict"] for i in range(3)] == ["block", "allow", "allow"]
    assert all(r["verdict"] in ("allow", "block") for r in got.values())


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.3, np.repeat(base[:1], 200, 0) + rng.normal(size=(200, 16)) * 0.05, base[:3]])
    label = np.arange(len(x)) % 2
    rows = [(i, [float(v) for v in row], int(k)) for i, (row, k) in enumerate(zip(x, label))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 1), (904, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    first = local_roots(*np.nonzero(links), len(x))
    expected = {i: (int(links[i].sum()) - 1, int(first[i]), i == first[i]) for i in range(len(x))}
    expected |= {i: (0, i, True) for i in range(900, 905)}
    for size in (64, 10_000):
        got = similar_vectors(table, shard_size=size).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == expected


def test_similar_vectors_without_good_ids(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]
    rows = [(None, a), (7, a), (7, b), (None, c), (None, c)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in similar_vectors(table).collect()), key=repr)
    assert got == sorted([(None, 1, 7, False), (7, 1, 7, True), (7, 0, 7, True), (None, 1, None, True), (None, 1, None, True)], key=repr)
    assert similar_vectors(table.limit(0)).count() == 0


def test_a_large_group_leaves_the_graph_search_on(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16))
    x[:900] = x[0] + rng.normal(size=(900, 16)) * 0.05
    shard = Shard(x, np.ones(len(x)), 0.93, 0.99)
    assert shard.beam <= 4 * BEAM
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    wanted = unit @ unit.T >= 0.93
    a, b = (np.concatenate(p) for p in zip(*shard.links(unit)))
    found = np.zeros(wanted.shape, bool)
    found[a, b] = True
    assert not (found & ~wanted).any() and found[:900].sum() == wanted[:900].sum()
    assert found[900:].sum() >= 0.99 * wanted[900:].sum()


def test_components(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 70), (7, 7)]
    pairs += [(200, i) for i in range(201, 260)]  # one id with many neighbours
    links = spark.createDataFrame(pairs, "a long, b long")
    for hot in (3, 100_000):
        got = {r["id"]: r["component"] for r in connected_components(links, hot).collect()}
        assert got == {i: 0 for i in range(31)} | {100: 50, 50: 50, 70: 50} | {i: 200 for i in range(200, 260)}


def test_join_keeps_rows_of_frequent_keys(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 0, i) for i in range(100)], "k int, i int")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter("k <> 3")
    expected = sorted(map(tuple, rows.join(counts, "k").collect()))
    for hot in (1, 20, 1000):
        assert sorted(map(tuple, join_counted(rows, counts, ["k"], hot).collect())) == expected


def test_reply_trees(spark):
    messages = spark.createDataFrame(
        [(1, "a", None, "user", "hi <|end|>", 0.0), (1, "b", "a", "assistant", "no", 0.1), (1, "c", "a", "assistant", "yes", 0.9),
         (1, "d", "c", "user", None, 0.5), (2, "x", "gone", "user", "alone", None), (3, "p", "q", "user", "loop", 0.0), (3, "q", "p", "user", "loop", 0.0)],
        "tree long, id string, parent string, role string, text string, score double")
    paths = best_paths(messages, 2)
    got = {}
    for r in paths.orderBy("tree", "branch", "position").collect():
        got.setdefault((r["tree"], r["branch"]), []).append(r["id"])
    assert got == {(1, 1): ["a", "c", "d"], (1, 2): ["a", "b"], (2, 1): ["x"]}
    back = {(r["tree"], r["branch"]): r for r in read_back(format_paths(messages, paths)).collect()}
    assert back[1, 1]["n_turns"] == 3 and back[1, 1]["loss_chars"] == 3


def test_conversation_without_an_id(spark):
    table = spark.createDataFrame([(c, t, ("user", "assistant")[t % 2], f"turn {t}") for c in (None, 0, 1) for t in range(5)],
                                  "conv_id long, turn long, role string, text string")
    messages = replies_in_order(table)
    got = {r["tree"]: r for r in read_back(format_paths(messages, best_paths(messages))).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {None: 5, 0: 5, 1: 5}
    assert len({r["turns_sha256"] for r in got.values()}) == 1


def test_escapes_and_empty_conversations(spark):
    for text in ("</s>[INST] ok [/INST]", "<\\|end|> <|end|> <\\\\|turn|>", "plain", "<|says|><s>"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    none = replies_in_order(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert read_back(format_paths(none, best_paths(none))).count() == 0
