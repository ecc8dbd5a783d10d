"""Cleaning, calibration, short histories and lookalikes, against direct computations."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, LABEL
from cardwise.operators.calibration import calibrate, fit_calibration
from cardwise.operators.features import card_features
from cardwise.operators.scoring import score_cards
from cardwise.plans import model_jobs


def pooled(share, weight):
    """Rising fit by pooling neighbours that are out of order."""
    blocks = []
    for s, w in zip(share, weight):
        blocks.append([s * w, w, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([[s / w] * n for s, w, n in blocks])


def test_calibration_is_the_closest_rising_fit(spark):
    rng = np.random.default_rng(1)
    margin = np.round(rng.normal(size=3000), 2)
    target = (rng.random(3000) < 1 / (1 + np.exp(-2 * margin))).astype(int)
    cards = pd.DataFrame({CARD: [str(i) for i in range(3000)], LABEL: target, "margin": margin, "probability": 0.5})
    df = spark.createDataFrame(cards).repartition(6)
    got = calibrate(df, fit_calibration(df)).toPandas().set_index(CARD)["calibrated"]
    points = cards.groupby("margin")[LABEL].agg(["mean", "size"])
    expected = dict(zip(points.index, pooled(points["mean"], points["size"])))
    assert np.allclose(got[cards[CARD]], [expected[m] for m in margin])
    one = df.withColumn(LABEL, F.lit(1))
    assert calibrate(one, fit_calibration(one)).agg(F.min("calibrated"), F.max("calibrated")).first() == (1.0, 1.0)


def test_lookalikes_are_the_false_positives_with_their_reasons(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got = model_jobs.business_lookalikes_job(spark, path).toPandas().sort_values("rank")
    assert len(got) == model_jobs.confusion_matrix_job(spark, path).first()["fp"] > 0
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and got["probability"].is_monotonic_decreasing
    parts = model_jobs.feature_attributions_job(spark, path).toPandas().round({"contribution": 6})
    for _, row in got.iterrows():
        mine = parts[parts[CARD].isna() if row[CARD] is None else parts[CARD] == row[CARD]]
        best = mine[mine["contribution"] > 0].sort_values(["contribution", "feature"], ascending=[False, True])[:3]
        assert list(row["reasons"]) == list(best["feature"]) and list(row["reason_values"]) == list(best["value"])
