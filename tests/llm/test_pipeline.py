"""Pipeline stages on rows whose ids are missing or repeated. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline
from cardwise.llm.similar_texts import similar_texts

COPIED, NEAR, CLEAN, ITEM = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
NEAR_TOO = NEAR.replace("b59", "other")
# (doc_id, text): 1 is there three times, 2 names two texts, and copies lie in rows without an id
ROWS = [(1, COPIED), (1, COPIED), (1, COPIED), (None, COPIED), (2, COPIED), (2, CLEAN),
        (None, NEAR), (None, NEAR_TOO), (None, NEAR), (3, None), (None, None), (None, "")]


def test_one_row_of_every_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    expected = Counter([(1, COPIED), (2, CLEAN), (3, None), (None, None), (None, "")])
    got = Counter(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()))
    near = [r for r in got if r[1] in (NEAR, NEAR_TOO)]
    assert len(near) == 1 and got.pop(near[0]) == 1
    assert got == expected


def test_links_count_every_other_row_once(spark):
    rows = ROWS + [(4, NEAR), (4, NEAR), (5, NEAR_TOO)]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links = Counter((r["doc_id"], r["n_links"], r["component_id"], r["kept"]) for r in got)
    assert links == Counter({
        (1, 4, 1, True): 1, (1, 4, 1, False): 2, (None, 4, 1, False): 1, (2, 4, 1, False): 1, (2, 0, 2, True): 1,
        (4, 5, 4, True): 1, (4, 5, 4, False): 1, (5, 5, 4, False): 1, (None, 5, 4, False): 3,
        (3, 0, 3, True): 1, (None, 0, None, True): 2})


def test_passages_are_found_in_rows_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, ITEM), (7, ITEM), (7, CLEAN), (None, CLEAN)], "doc_id long, text string")
    got = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter([(7, CLEAN), (None, CLEAN)])
