"""The byte network on made-up texts."""

import numpy as np
import pyarrow as pa

from cardwise.llm.quality import CELL, FILTERS, WIDTH, _slopes, cut, fit_quality, respond, score_quality, summary


def texts(rng, n, junk):
    """Invented prose; junk ends every third word in signs."""
    words = ["ka", "tomi", "relu", "sano", "vi", "deka"]
    return [" ".join(rng.choice(words) + ("#%#" if junk and i % 3 == 0 else "") for i in range(rng.integers(5, 300))) for _ in range(n)]


def test_learns_and_scores_whole_texts(spark):
    rng = np.random.default_rng(5)
    train = [(t, label) for label in (0, 1) for t in texts(rng, 150, not label)] + [("unlabelled", None), (None, 1)]
    network = fit_quality(spark.createDataFrame(train, "text string, label int"))
    late = "ka tomi " * 20_000
    rows = [(i, t, label, "mine") for i, (t, label) in enumerate((t, label) for label in (0, 1) for t in texts(rng, 60, not label))]
    rows += [(900, None, None, "mine"), (901, "", None, "mine"), (902, late, 1, "mine"), (903, late + "relu#%# ka sano " * 20_000, 0, "mine")]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    scored = score_quality(table, network)
    got = {r["doc_id"]: r for r in scored.collect()}
    assert len(got) == 124 and set(scored.columns) == set(table.columns) and all(0 <= r["score"] <= 1 for r in got.values())
    right = [(r["score"] >= 0.5) == bool(r["label"]) for r in got.values() if r["label"] is not None]
    assert np.mean(right) > 0.97 and got[900]["score"] == got[901]["score"] and got[902]["score"] > got[903]["score"]
    assert score_quality(table.limit(0), network).count() == 0


def test_without_labels_every_answer_is_one_half(spark):
    network = fit_quality(spark.createDataFrame([], "text string, label int"))
    assert network.predict(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_slopes_equal_differences():
    rng = np.random.default_rng(6)
    docs = pa.array(["ab c" * 200, "", "xyz", "b" * (CELL + 1)])
    labels = np.array([1.0, 0, 1, 0])
    parts = [rng.normal(size=(WIDTH, 256, FILTERS)), rng.normal(size=2 * FILTERS), np.array([0.3])]
    parts[0][:, 0] = 0

    def loss():
        cells, first = cut(docs)
        z = summary(respond(cells, parts[0]).max(axis=1), first)[0] @ parts[1] + parts[2][0]
        return np.mean(np.logaddexp(0, z) - labels * z)

    slopes = _slopes(parts, docs, labels)
    for part, slope in zip(parts, slopes):
        for at in np.argsort(-np.abs(slope), axis=None)[:6]:
            before = part.flat[at]
            part.flat[at] = before + 1e-5
            up = loss()
            part.flat[at] = before - 1e-5
            assert abs((up - loss()) / 2e-5 - slope.flat[at]) < 1e-3
            part.flat[at] = before
