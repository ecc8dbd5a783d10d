"""Jobs that score, evaluate, inspect and explain a saved boosted-tree model.

Each takes a SparkSession and the folder holding the transaction files and
the saved model (``model_nodes``, ``model_info``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, FEATURE_TABLE_COLUMNS, LABEL, MODEL_INPUTS
from cardwise.operators import attribution, inspection, ranking, scoring, staging
from cardwise.operators.calibration import calibrate, fit_calibration
from cardwise.operators.history import history_needed
from cardwise.operators.monitoring import drift_report
from cardwise.operators.ordering import number_in_order
from cardwise.plans.jobs import features_of, stored_features
from cardwise.plans.tables import MODEL_INFO, MODEL_NODES, read_labeled, read_table
from cardwise.sources.model_store import (
    TreeModel, dedupe_nodes, load_model, read_model, save_model,
)
from cardwise.sources.storage import cut_lineage, fresh_path, publish

log = logging.getLogger(__name__)


def saved_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, TreeModel]:
    """The folder's saved model: node table, metadata and the loaded arrays."""
    nodes = read_table(spark, data_dir, MODEL_NODES)
    info = read_table(spark, data_dir, MODEL_INFO)
    return nodes, info, load_model(nodes, info)


def _scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TreeModel]:
    _, _, model = saved_model(spark, data_dir)
    return scoring.score_cards(features_of(spark, data_dir), model), model


def ranked_scores(scored: DataFrame) -> DataFrame:
    """Cards ranked by margin rounded to 6 places, the probability's order."""
    return scored.withColumn("rank_score", F.round("margin", 6))


# --------------------------------------------------------------------------- scoring

def design_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and the 16 model inputs of every card, in training order."""
    return scoring.design_matrix(features_of(spark, data_dir), MODEL_INPUTS)


def sample_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 1000 card profiles (seed 42)."""
    return inspection.sample_profiles(read_labeled(spark, data_dir), 1000, 42)


def score_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and percent label of every card under the saved model."""
    scored, _ = _scored(spark, data_dir)
    return scored


def classify_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business or consumer for every card, at the model's stored threshold."""
    scored, model = _scored(spark, data_dir)
    return scoring.classify_cards(scored, model.best_threshold)


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and wrong predictions at the stored threshold."""
    scored, model = _scored(spark, data_dir)
    return scoring.confusion_matrix(scoring.classify_cards(scored, model.best_threshold))


def model_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the saved model over all cards."""
    scored, _ = _scored(spark, data_dir)
    return ranking.roc_auc(ranked_scores(scored), "rank_score")


def pr_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the saved model at every distinct score."""
    scored, _ = _scored(spark, data_dir)
    return ranking.pr_curve(ranked_scores(cut_lineage(scored)))


def best_f1_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's probability threshold with the highest F1."""
    scored, _ = _scored(spark, data_dir)
    return ranking.best_f1_threshold(ranking.pr_curve(ranked_scores(cut_lineage(scored))))


def staged_auc(cards: DataFrame, model: TreeModel) -> DataFrame:
    """AUC of the model truncated to its first r trees, for every r; the cards must be a stored table."""
    aucs = staging.staged_auc(staging.staged_counts(cards, model).withColumn("model", F.lit(0)))
    one_label = F.raise_error(F.lit("AUC needs both classes among the cards")).cast("double")
    return aucs.select("round", F.coalesce("auc", one_label).alias("auc"))


def staged_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the saved model after each number of trees."""
    _, _, model = saved_model(spark, data_dir)
    return staged_auc(cut_lineage(scoring.design_matrix(features_of(spark, data_dir), model.feature_names)), model)


def early_stopping_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds to keep from the saved model's AUC by round, with patience 50."""
    return ranking.early_stopping(staged_auc_job(spark, data_dir), patience=50)


def feature_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile feature alone as a score for the business label."""
    return ranking.feature_auc(features_of(spark, data_dir), FEATURE_TABLE_COLUMNS[2:], MODEL_INPUTS)


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's probability made to match the labels; the mapping is stored for new cards."""
    scored = cut_lineage(_scored(spark, data_dir)[0])
    mapping, path = fit_calibration(scored), fresh_path(spark, "calibration")
    mapping.save(path)
    publish(spark, "calibration", data_dir, path)
    return calibrate(scored, mapping)


def history_needed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the saved model on each card's first 7, 30 and 90 days."""
    _, _, model = saved_model(spark, data_dir)
    return history_needed(read_labeled(spark, data_dir), model)


# --------------------------------------------------------------------------- inspection

def split_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count of every model input in the saved model."""
    return inspection.split_importance(read_table(spark, data_dir, MODEL_NODES),
                                       read_table(spark, data_dir, MODEL_INFO))


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten inputs the saved model splits on most."""
    return inspection.top_features(split_importance_job(spark, data_dir), 10)


def spot_check_job(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Percent probability beside the true label for five sampled cards."""
    _, _, model = saved_model(spark, data_dir)
    sample = inspection.sample_profiles(read_labeled(spark, data_dir), n, seed)
    return scoring.score_cards(sample, model).select(CARD, LABEL, "probability_pct")


def inspect_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection report: the ten most used inputs and five sampled predictions,
    as (section, rank, item, value) rows."""
    top = top_features_job(spark, data_dir).select(
        F.lit("top_feature").alias("section"), "rank", F.col("feature").alias("item"),
        F.col("importance").cast("string").alias("value"))
    spots = spot_check_job(spark, data_dir)
    spots = spots.select(
        F.lit("prediction").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.col(CARD).alias("item"),
        F.concat(F.lit("target="), F.col(LABEL).cast("string"), F.lit(" p="),
                 F.col("probability_pct")).alias("value"))
    return top.unionByName(spots)


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, load it back, check it scores cards exactly as before,
    and return the node table read back."""
    nodes, info, model = saved_model(spark, data_dir)
    path = fresh_path(spark, "model_roundtrip")
    save_model(dedupe_nodes(nodes), info, path)
    back_nodes, back_info = read_model(spark, path)
    loaded = load_model(back_nodes, back_info)
    if loaded.feature_names != model.feature_names:
        raise AssertionError("feature names changed in the round trip")
    features = cut_lineage(features_of(spark, data_dir))
    before = scoring.score_cards(features, model).select(CARD, F.col("margin").alias("a"))
    after = scoring.score_cards(features, loaded).select(CARD, F.col("margin").alias("b"))
    worst = (before.join(after, before[CARD].eqNullSafe(after[CARD]), "full")
             .agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d"),
                  F.count_if(F.col("a").isNull() | F.col("b").isNull()).alias("lost"))
             .first())
    if worst["lost"] or (worst["d"] is not None and worst["d"] > 0):
        raise AssertionError(f"loaded model scores differently: {worst}")
    return back_nodes


# --------------------------------------------------------------------------- attribution

def feature_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of every card and model input."""
    _, _, model = saved_model(spark, data_dir)
    design = scoring.design_matrix(features_of(spark, data_dir), model.feature_names)
    return attribution.feature_attributions(design, model)


def attribution_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: mean absolute attribution and its rank, direction and spread."""
    return attribution.attribution_summary(feature_attributions_job(spark, data_dir))


def attribution_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: approximate percentiles of the attributions."""
    return attribution.attribution_spread(feature_attributions_job(spark, data_dir))


def explain_model(spark: SparkSession, features: DataFrame, nodes: DataFrame, info: DataFrame,
                  sample_size: int | None = 1000, seed: int = 42,
                  summary_path: str | None = None) -> DataFrame:
    """Attribute a seeded sample of cards (all cards when sample_size is None)
    and store the per-feature summary of the sample."""
    model = load_model(nodes, info)
    cards = features
    if sample_size is not None:
        # the sample comes out of a top-n in one partition: spread it before the heavy step
        cards = inspection.sample_cards(features, sample_size, seed).repartition(
            max(1, spark.sparkContext.defaultParallelism))
    attributions = attribution.feature_attributions(
        scoring.design_matrix(cards, model.feature_names), model)
    if summary_path:
        attribution.attribution_summary(attributions).write.parquet(summary_path)
        log.info("attribution summary written to %s", summary_path)
    return attributions


def _explain(spark: SparkSession, data_dir: str, sample_size: int | None) -> tuple[DataFrame, str]:
    """Explain the saved model on the stored feature table and publish the summary."""
    path = fresh_path(spark, "attribution_summary")
    attributions = explain_model(spark, stored_features(spark, data_dir), read_table(spark, data_dir, MODEL_NODES),
                                 read_table(spark, data_dir, MODEL_INFO), sample_size, summary_path=path)
    publish(spark, "attribution_summary", data_dir, path)
    return attributions, path


def explain_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model, sample up to 1000 cards, attribute their log-odds
    and store the per-feature summary."""
    return _explain(spark, data_dir, 1000)[0]


def attribution_summary_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-feature summary of an explanation of every card, as read back."""
    return spark.read.parquet(_explain(spark, data_dir, None)[1])


def business_lookalikes(cards: DataFrame, model: TreeModel) -> DataFrame:
    """Consumer cards that the model takes for business cards, strongest first, with the
    inputs that speak most for it. The cards must be a stored table."""
    margin = F.round("margin", 6)
    found = cut_lineage(scoring.score_cards(cards, model)
                        .filter((F.col(LABEL) == 0) & (F.col("probability") >= model.best_threshold))
                        .select(F.col(CARD).alias("_card"), "probability", (-margin).alias("_order"), F.lit(0).alias("_all")))
    ranked = number_in_order(found, "_all", ["_order", "_card"], "rank")
    design = cards.join(found, cards[CARD].eqNullSafe(found["_card"]), "left_semi")
    reasons = attribution.strongest_reasons(attribution.feature_attributions(design, model))
    return ranked.join(reasons, F.col("_card").eqNullSafe(F.col(CARD))).select(
        F.col("rank").cast("long"), CARD, "probability", "reasons", "reason_values")


def business_lookalikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer cards that behave like business cards, by the saved model."""
    _, _, model = saved_model(spark, data_dir)
    return business_lookalikes(cut_lineage(scoring.design_matrix(features_of(spark, data_dir), model.feature_names)), model)


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every month's model inputs and scores from January 2024."""
    _, _, model = saved_model(spark, data_dir)
    return drift_report(read_labeled(spark, data_dir), model)
