"""Turning model scores into probabilities that match the labels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, LABEL


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising function of the rounded margin that lies closest to the labels (least squares).

    Cards with one rounded margin are counted together before they are ranked.
    """
    points = scored.groupBy(F.round("margin", 6).alias("score")).agg(
        F.avg(F.col(LABEL).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("cards"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="cards", predictionCol="calibrated").fit(points)


def calibrate(scored: DataFrame, mapping: IsotonicRegressionModel) -> DataFrame:
    """Cards with their model probability and the calibrated one."""
    return mapping.transform(scored.withColumn("score", F.round("margin", 6))).select(
        CARD, LABEL, "probability", "calibrated")
