"""Rank metrics of scores against binary labels: ROC AUC, precision-recall
curves, best-F1 thresholds and early stopping on AUC by round.

All of them need, for every distinct score, how many positives lie above it
and how many negatives below it. A plain window over the whole score order
would put all cards of a group in one task. Instead, the counts per score are
range-partitioned: running sums are taken inside each partition and shifted by
the totals of the partitions before it. One plan serves every size, and its work
grows in proportion to the number of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import LABEL
from cardwise.sources.storage import cut_lineage


def _sum_over(col: str, window) -> Column:
    return F.coalesce(F.sum(col).over(window), F.lit(0)).cast("long")


def ranked_counts(df: DataFrame, groups: Sequence[str], score: str, label: str = LABEL) -> DataFrame:
    """Per group and distinct score: pos, neg (rows with that score), neg_below
    (negatives with a smaller score), pos_above (positives with a larger one),
    and the group totals n_pos and n_neg.

    The per-score counts are stored in score order with the number of the
    partition each lies in, so both the running sums inside a partition and the
    offsets between partitions see the same cuts.
    """
    groups = list(groups)
    counts = cut_lineage(df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    placed = cut_lineage(counts.repartitionByRange(*groups, score).withColumn("_part", F.spark_partition_id()))
    across = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = placed.groupBy(*groups, "_part").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")).select(
        *groups, "_part", _sum_over("_pos", across).alias("_pos_before"), _sum_over("_neg", across).alias("_neg_before"),
        _sum_over("_pos", whole).alias("n_pos"), _sum_over("_neg", whole).alias("n_neg"))
    upto = (Window.partitionBy(*groups, "_part").orderBy(score)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.join(offsets, [*groups, "_part"]).select(
        *groups, score, F.col("pos").cast("long").alias("pos"), F.col("neg").cast("long").alias("neg"),
        (F.col("_neg_before") + _sum_over("neg", upto) - F.col("neg")).alias("neg_below"),
        (F.col("n_pos") - F.col("_pos_before") - _sum_over("pos", upto)).alias("pos_above"),
        "n_pos", "n_neg")


def auc_from_counts(ranked: DataFrame, groups: Sequence[str], fail_on_one_class: bool = True) -> DataFrame:
    """ROC AUC per group, ties counting one half, pooled over the group."""
    groups = list(groups)
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_won"),
        F.coalesce(F.max("n_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.max("n_neg"), F.lit(0)).alias("n_neg"))
    auc = F.col("_won") / (F.col("n_pos") * F.col("n_neg")).cast("double")
    if fail_on_one_class:
        auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0),
                     F.raise_error(F.lit("AUC needs both classes among the cards"))
                     .cast("double")).otherwise(auc)
    else:
        auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), auc)
    return agg.select(*groups, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def roc_auc(df: DataFrame, score: str, label: str = LABEL, groups: Sequence[str] = (),
            fail_on_one_class: bool = True) -> DataFrame:
    """AUC of a score against the label, per group (one row when no groups)."""
    ranked = ranked_counts(df, groups, score, label)
    return auc_from_counts(ranked, groups, fail_on_one_class)


def pr_curve(scored: DataFrame, rank_col: str = "rank_score", prob_col: str = "probability",
             label: str = LABEL, ranked: DataFrame | None = None) -> DataFrame:
    """Precision and recall at every distinct ranking score, predicting 1 when a
    card ranks at or above the threshold; threshold is the probability there.

    ``ranked`` may pass in the ranked counts of the same scores (from
    ranked_counts), to share them with an AUC of those scores.
    """
    thresholds = scored.groupBy(rank_col).agg(F.min(prob_col).alias("threshold"))
    ranked = ranked if ranked is not None else ranked_counts(scored, [], rank_col, label)
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("n_neg") - F.col("neg_below")
    precision = tp / (tp + fp).cast("double")
    recall = F.try_divide(tp.cast("double"), F.col("n_pos"))
    curve = ranked.join(thresholds, rank_col).select(
        "threshold", precision.alias("precision"), recall.alias("recall"))
    return curve.withColumn(
        "f1", 2 * F.col("precision") * F.col("recall")
        / (F.col("precision") + F.col("recall") + F.lit(1e-10)))


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the largest F1; the lowest threshold wins a tie."""
    return curve.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)


def early_stopping(auc_by_round: DataFrame, patience: int = 50, groups: Sequence[str] = (),
                   round_col: str = "round", auc_col: str = "auc") -> DataFrame:
    """Best round under early stopping: a round improves only if its AUC is
    strictly above the best so far; stop at the first round that is patience
    rounds past the best, and keep the best."""
    groups = list(groups)
    order = Window.partitionBy(*groups).orderBy(round_col)
    running = auc_by_round.withColumn(
        "_best_auc", F.max(auc_col).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # the best round so far is the first round that reached the running best
    running = running.withColumn(
        "_best_round", F.min(F.when(F.col(auc_col) == F.col("_best_auc"), F.col(round_col)))
        .over(Window.partitionBy(*groups, "_best_auc")))
    stops = running.withColumn(
        "_stop", F.min(F.when(F.col(round_col) - F.col("_best_round") >= patience, F.col(round_col)))
        .over(Window.partitionBy(*groups)))
    stops = stops.withColumn("_last", F.max(round_col).over(Window.partitionBy(*groups)))
    at_stop = stops.filter(F.col(round_col) == F.coalesce("_stop", "_last"))
    return at_stop.select(*groups, F.col("_best_round").cast("int").alias("best_round"),
                          F.col("_best_auc").alias("best_auc"),
                          F.col(round_col).cast("int").alias("stopped_round"))


def feature_auc(features: DataFrame, columns: Sequence[str], model_inputs: Sequence[str],
                label: str = LABEL) -> DataFrame:
    """Each feature alone as a score for the label: its AUC, and whether it is a model input."""
    long = features.select(label, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [label], list(columns), "feature", "value").withColumn("value", F.round("value", 6))
    aucs = roc_auc(long, "value", label, ["feature"], fail_on_one_class=False)
    return aucs.select("feature", "auc", F.col("feature").isin(list(model_inputs)).alias("in_model"))
