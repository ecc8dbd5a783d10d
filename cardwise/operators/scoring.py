"""Scoring cards with a node-table model.

The model travels to executors as a broadcast of flat arrays (its size is
checked when it is loaded); each task scores Arrow batches of cards with
vectorised NumPy traversal of all trees at once. Cards stay distributed:
nothing but the model crosses the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, LABEL, MODEL_INPUTS, format_percent
from cardwise.sources.model_store import TreeModel

CELLS = 500_000  # rows times trees that are walked at once


def design_matrix(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Key and label, then the model inputs in training order."""
    names = list(names or MODEL_INPUTS)
    return features.select(CARD, LABEL, *names)


def leaf_index(model: TreeModel, x: np.ndarray) -> np.ndarray:
    """Flat index of the leaf each row reaches in each tree (rows x trees).

    A row goes left when its value is <= the threshold; a NaN goes right.
    """
    n = x.shape[0]
    idx = np.broadcast_to(model.roots, (n, model.n_trees)).copy()
    rows = np.arange(n)[:, None]
    for _ in range(model.depth):
        f = model.feature[idx]
        inner = f >= 0
        xv = x[rows, np.where(inner, f, 0)]
        nxt = np.where(xv <= model.threshold[idx], model.left[idx], model.right[idx])
        idx = np.where(inner, nxt, idx)
    return idx


def staged_margins(model: TreeModel, x: np.ndarray) -> Iterator[np.ndarray]:
    """Log-odds margin of each row after every tree (rows x trees), some rows at a time.

    A slice of rows holds about CELLS margins, so memory does not depend on the
    length of a batch or the number of trees.
    """
    step = max(1, CELLS // max(1, model.n_trees))
    for start in range(0, len(x), step):
        yield model.init_score + np.cumsum(model.value[leaf_index(model, x[start:start + step])], axis=1)


def margins(model: TreeModel, x: np.ndarray) -> np.ndarray:
    """Log-odds margin of each row: initial score plus one leaf per tree.

    The leaf values are added left to right in tree order, the same sum as
    the staged margins after the last tree, so both rank cards identically.
    """
    return np.concatenate([np.zeros(0), *[staged[:, -1].copy() for staged in staged_margins(model, x)]])


def _matrix(pdf: pd.DataFrame, names: list[str]) -> np.ndarray:
    return pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)


def score_cards(features: DataFrame, model: TreeModel) -> DataFrame:
    """Margin, probability and percent label of every card."""
    names = model.feature_names
    spark = features.sparkSession
    shipped = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shipped.value
        for pdf in batches:
            margin = margins(m, _matrix(pdf, names))
            yield pd.DataFrame({CARD: pdf[CARD], LABEL: pdf[LABEL], "margin": margin})

    scored = design_matrix(features, names).mapInPandas(
        score, f"{CARD} string, {LABEL} tinyint, margin double")
    probability = 1 / (1 + F.exp(-F.col("margin")))
    return scored.withColumn("probability", probability).withColumn(
        "probability_pct", format_percent("probability"))


def classify_cards(scored: DataFrame, threshold: float) -> DataFrame:
    """Business (1) when the probability reaches the threshold, else consumer (0)."""
    predicted = (F.col("probability") >= F.lit(threshold)).cast("byte")
    return scored.select(CARD, LABEL, "probability", predicted.alias("predicted")).withColumn(
        "agrees", F.col("predicted") == F.col(LABEL))


def confusion_matrix(classified: DataFrame) -> DataFrame:
    """Counts of right and wrong predictions with precision, recall and F1."""
    pred, target = F.col("predicted"), F.col(LABEL)
    counts = classified.agg(
        F.count_if((pred == 1) & (target == 1)).alias("tp"),
        F.count_if((pred == 1) & (target == 0)).alias("fp"),
        F.count_if((pred == 0) & (target == 0)).alias("tn"),
        F.count_if((pred == 0) & (target == 1)).alias("fn"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (counts.select(*[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")])
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))))
