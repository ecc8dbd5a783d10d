import itertools
import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwise.operators import attribution, inspection, ranking, scoring
from cardwise.plans import model_jobs
from cardwise.sources.model_store import (
    info_frame, load_model, model_from_pandas, read_model, save_model,
)

NODES = pd.DataFrame(
    [(0, 0, "amount_mean", 12000.0, 1, 2, None, 100.0), (0, 1, None, None, None, None, -1.0, 60.0),
     (0, 2, "tx_count", 16.5, 3, 4, None, 40.0), (0, 3, None, None, None, None, 0.5, 30.0),
     (0, 4, None, None, None, None, 2.0, 10.0),
     (1, 0, "amount_mean", 10000.0, 1, 2, None, 100.0), (1, 1, None, None, None, None, -0.5, 40.0),
     (1, 2, "amount_mean", 15000.0, 3, 4, None, 60.0), (1, 3, None, None, None, None, 0.1, 45.0),
     (1, 4, None, None, None, None, 0.9, 15.0)],
    columns=["tree", "node", "feature", "threshold", "left_child", "right_child", "value", "cover"])
NAMES = ["amount_mean", "tx_count"]
X = np.array([[16000, 20], [13000, 10], [11000, 20], [9000, 10]], float)
MARGINS = [2.9, 0.6, -0.9, -1.5]
SHAP = [[2.3825, 0.7875], [1.1325, -0.2625], [-0.855, 0.225], [-1.155, -0.075]]


def fixture_model():
    return model_from_pandas(NODES, NAMES, 0.0)


def test_fixture_margins_and_shap():
    m = fixture_model()
    assert np.allclose(scoring.margins(m, X), MARGINS)
    t = attribution.build_tables(m)
    assert t.base_value == pytest.approx(-0.27)
    assert np.allclose(attribution.shap_matrix(t, X), SHAP)


def _expected_value(m, x, coalition, idx):
    """Path-dependent expectation of one tree given the features in the coalition."""
    f = m.feature[idx]
    if f < 0:
        return m.value[idx]
    left, right = m.left[idx], m.right[idx]
    if f in coalition:
        return _expected_value(m, x, coalition, left if x[f] <= m.threshold[idx] else right)
    c = m.cover[idx]
    return (m.cover[left] * _expected_value(m, x, coalition, left)
            + m.cover[right] * _expected_value(m, x, coalition, right)) / c


def brute_force_shap(m, x):
    n = len(m.feature_names)

    def v(s):
        return m.init_score + sum(_expected_value(m, x, s, r) for r in m.roots)

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for s in itertools.combinations(others, size):
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi


def random_model(rng, n_features=4, n_trees=3, depth=4):
    rows = []
    for t in range(n_trees):
        nodes, queue = [], [(0, 0, 1000.0)]
        counter = 1
        while queue:
            node, d, cover = queue.pop(0)
            if d == depth or rng.random() < 0.2:
                nodes.append((t, node, None, None, None, None, float(rng.normal()), cover))
                continue
            share = float(rng.uniform(0.2, 0.8))
            left, right = counter, counter + 1
            counter += 2
            nodes.append((t, node, f"f{rng.integers(n_features)}", float(rng.integers(0, 10)),
                          left, right, None, cover))
            queue += [(left, d + 1, cover * share), (right, d + 1, cover * (1 - share))]
        rows += nodes
    df = pd.DataFrame(rows, columns=NODES.columns)
    return model_from_pandas(df, [f"f{j}" for j in range(n_features)], 0.3)


def test_shap_equals_brute_force_shapley_on_random_trees():
    rng = np.random.default_rng(7)
    for table_features in (8, 2, 0):  # all leaves looked up, some, none
        m = random_model(rng)
        t = attribution.build_tables(m, table_features)
        x = rng.integers(0, 10, size=(6, 4)).astype(float)
        phi = attribution.shap_matrix(t, x)
        for row, p in zip(x, phi):
            assert np.allclose(p, brute_force_shap(m, row), atol=1e-9)
        assert np.allclose(t.base_value + phi.sum(1), scoring.margins(m, x))


def test_tabulated_attributions_at_the_cuts_and_without_a_value():
    """Rows on, beside and far off the thresholds, or with NaN, get what each leaf's conditions give."""
    model = fixture_model()
    edge = [12000.0, 10000.0, 15000.0, np.nextafter(12000.0, 0), np.nextafter(12000.0, 2e4), np.inf, -np.inf, np.nan]
    x = np.array(list(itertools.product(edge, [16.5, 16.0, 17.0, np.nan, np.inf])))
    tables = attribution.build_tables(model)
    places, lo, hi = attribution._places(tables.shallow, x)
    assert places.dtype == np.int8  # conditions compare places among the cuts, not the values
    slots = [(places[tables.shallow.feature[:, s]] > lo[s]) & (places[tables.shallow.feature[:, s]] <= hi[s])
             for s in range(len(lo))]
    assert np.array_equal(np.stack(slots, axis=2).transpose(1, 0, 2), tables.shallow.met(x))
    row_by_row = attribution.build_tables(model, table_features=0)
    assert np.allclose(attribution.shap_matrix(tables, x, chunk=7), attribution.shap_matrix(row_by_row, x))


def test_shap_of_a_deep_tree():
    # an invented tree that asks for one more of 14 inputs at every level
    depth, rng = 14, np.random.default_rng(3)
    names, rows = [f"f{i}" for i in range(depth)], []
    for i in range(depth):
        rows.append((0, 2 * i, names[i], 0.0, 2 * i + 1, 2 * i + 2, None, 2.0 ** (depth - i)))
        rows.append((0, 2 * i + 1, None, None, None, None, float(i), 2.0 ** (depth - i - 1)))
    rows.append((0, 2 * depth, None, None, None, None, 50.0, 1.0))
    m = model_from_pandas(pd.DataFrame(rows, columns=NODES.columns), names, 0.5)
    x = rng.normal(size=(500, depth))
    x[0] = 1
    t = attribution.build_tables(m)
    phi = attribution.shap_matrix(t, x)
    assert np.allclose(t.base_value + phi.sum(1), scoring.margins(m, x))
    assert np.allclose(phi, attribution.shap_matrix(attribution.build_tables(m, depth), x))


def test_attribution_spread_is_within_one_percent_of_the_rank(spark):
    values = np.random.default_rng(4).normal(size=20_000) ** 3
    rows = pd.DataFrame({"feature": np.where(np.arange(20_000) % 4, "a", "b"), "contribution": values})
    got = attribution.attribution_spread(spark.createDataFrame(rows).repartition(7)).collect()
    assert sorted(r["feature"] for r in got) == ["a", "b"]
    for r in got:
        ranked = np.sort(rows[rows["feature"] == r["feature"]]["contribution"].to_numpy())
        for name, q in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert r[name] in ranked and abs(np.searchsorted(ranked, r[name]) - q * len(ranked)) <= 0.01 * len(ranked)


def test_split_importance_and_top_features(spark):
    nodes = spark.createDataFrame(NODES)
    info = info_frame(spark, "fixture", NAMES + ["unused"], 0.0, 2, 0.5, {})
    imp = {r["feature"]: r["importance"] for r in inspection.split_importance(nodes, info).collect()}
    assert imp == {"amount_mean": 3, "tx_count": 1, "unused": 0}
    top = inspection.top_features(inspection.split_importance(nodes, info), 2).orderBy("rank").collect()
    assert [(r["rank"], r["feature"]) for r in top] == [(1, "amount_mean"), (2, "tx_count")]


def _pairs(spark):
    pairs = [(0, 0.1), (1, 0.3), (0, 0.4), (1, 0.4), (0, 0.7), (1, 0.8)]
    return spark.createDataFrame([(str(i), t, s, s) for i, (t, s) in enumerate(pairs)],
                                 "card_number string, target int, rank_score double, probability double")


def test_auc_pr_curve_and_best_threshold(spark):
    df = _pairs(spark)
    auc = ranking.roc_auc(df, "rank_score").first()
    assert auc["auc"] == pytest.approx(5.5 / 9)
    by_bucket = ranking.roc_auc(df.repartition(4), "rank_score").first()
    assert by_bucket["auc"] == pytest.approx(5.5 / 9)
    curve = ranking.pr_curve(df).orderBy("threshold").toPandas()
    assert curve["threshold"].tolist() == [0.1, 0.3, 0.4, 0.7, 0.8]
    assert np.allclose(curve["precision"], [0.5, 0.6, 0.5, 0.5, 1.0])
    assert np.allclose(curve["recall"], [1, 1, 2 / 3, 1 / 3, 1 / 3])
    assert np.allclose(curve["f1"], [0.666667, 0.75, 0.571429, 0.4, 0.5], atol=1e-6)
    best = ranking.best_f1_threshold(ranking.pr_curve(df)).first()
    assert best["threshold"] == 0.3


def test_auc_over_several_partitions_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 500)
    s = np.round(rng.normal(size=500) + y, 1)  # rounding makes many ties
    df = spark.createDataFrame(pd.DataFrame({"target": y, "s": s}))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = ranking.ranked_counts(df, [], "s")
        assert counts.select(F.spark_partition_id()).distinct().count() > 1
        rows = counts.collect()
        got = ranking.auc_from_counts(counts, []).first()["auc"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for r in rows:
        assert r["neg_below"] == ((y == 0) & (s < r["s"])).sum()
        assert r["pos_above"] == ((y == 1) & (s > r["s"])).sum()
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    assert got == pytest.approx(brute)


def test_auc_fails_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "target int, s double")
    with pytest.raises(Exception, match="both classes"):
        ranking.roc_auc(df, "s").collect()


@pytest.mark.parametrize("patience,best,stopped", [(2, 2, 4), (3, 5, 5)])
def test_early_stopping(spark, patience, best, stopped):
    aucs = spark.createDataFrame(list(enumerate([0.70, 0.80, 0.80, 0.79, 0.90], start=1)),
                                 "round int, auc double")
    row = ranking.early_stopping(aucs, patience).first()
    assert (row["best_round"], row["stopped_round"]) == (best, stopped)


def test_saved_model_scores_and_round_trip(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    nodes, info, model = model_jobs.saved_model(spark, folder)
    path = str(tmp_path / "model")
    save_model(nodes, info, path)
    back = load_model(*read_model(spark, path))
    x = np.random.default_rng(0).lognormal(5, 2, size=(50, 16))
    assert np.array_equal(scoring.margins(model, x), scoring.margins(back, x))
    assert back.feature_names == model.feature_names


def test_score_cards_law_and_attribution_law(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = model_jobs.score_cards_job(spark, folder)
    attrs = model_jobs.feature_attributions_job(spark, folder)
    sums = attrs.groupBy("card_number").agg((F.sum("contribution") + F.first("base_value")).alias("m"))
    joined = scored.join(sums, scored.card_number.eqNullSafe(sums.card_number))
    worst = joined.agg(F.max(F.abs(F.col("m") - F.col("margin")))).first()[0]
    assert worst < 1e-9
    pct = scored.select("probability", "probability_pct").collect()
    assert all(r["probability_pct"].endswith("%") for r in pct)


def test_sample_is_repeatable_and_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    features = model_jobs.features_of(spark, folder)
    a = {r[0] for r in inspection.sample_cards(features, 20, 42).select("card_number").collect()}
    b = {r[0] for r in inspection.sample_cards(features.repartition(5), 20, 42).select("card_number").collect()}
    c = {r[0] for r in inspection.sample_cards(features, 20, 7).select("card_number").collect()}
    assert a == b and len(a) == 20 and a != c


def test_summary_of_an_unused_input_has_null_correlation(spark):
    m = model_from_pandas(NODES, NAMES + ["unused"], 0.0)
    rows = [(f"c{i}", 0, float(a), float(b), float(i)) for i, (a, b) in enumerate(X)]
    design = spark.createDataFrame(rows, "card_number string, target int, amount_mean double, "
                                         "tx_count double, unused double")
    summary = {r["feature"]: r for r in
               attribution.attribution_summary(attribution.feature_attributions(design, m)).collect()}
    assert summary["unused"]["value_contribution_corr"] is None
    assert summary["unused"]["mean_abs_contribution"] == 0
    assert summary["amount_mean"]["rank"] == 1
    assert summary["amount_mean"]["mean_contribution"] == pytest.approx(np.mean([s[0] for s in SHAP]))


def test_spot_check_inspection_and_explanation_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spots = model_jobs.spot_check_job(spark, folder).toPandas()
    assert len(spots) == 5 and spots["card_number"].is_unique
    assert spots["probability_pct"].str.fullmatch(r"\d{1,3}\.\d{2}%").all()
    report = model_jobs.inspect_model_job(spark, folder).toPandas()
    assert (report["section"] == "top_feature").sum() == 10
    assert (report["section"] == "prediction").sum() == 5
    attrs = model_jobs.explain_model_job(spark, folder)
    n_cards = model_jobs.features_of(spark, folder).count()
    assert attrs.count() == 16 * min(1000, n_cards)
    scored = model_jobs.score_cards_job(spark, folder)
    sums = attrs.groupBy("card_number").agg((F.sum("contribution") + F.first("base_value")).alias("m"))
    worst = (scored.join(sums, scored.card_number.eqNullSafe(sums.card_number))
             .agg(F.max(F.abs(F.col("m") - F.col("margin")))).first()[0])
    assert worst < 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(-3, 3)), min_size=2, max_size=40)
       .filter(lambda xs: len({t for t, _ in xs}) == 2))
def test_auc_property_against_brute_force(spark, pairs):
    df = spark.createDataFrame([(t, float(s)) for t, s in pairs], "target int, s double")
    pos = np.array([s for t, s in pairs if t == 1], float)
    neg = np.array([s for t, s in pairs if t == 0], float)
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
        len(pos) * len(neg))
    assert ranking.roc_auc(df, "s").first()["auc"] == pytest.approx(brute)
