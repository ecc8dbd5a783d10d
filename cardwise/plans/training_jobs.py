"""Jobs of the training stage, each a function of (spark, data_dir).

The fold models, the final model and everything derived from them come from
one cross-validated run per session, data folder and parameter set; the run
is stored (checkpointed) once and each job reads its part.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cardwise.functions.columns import CARD, LABEL, MODEL_INPUTS
from cardwise.operators import boosting, scoring
from cardwise.operators.boosting import BoostParams
from cardwise.operators.folds import assign_folds
from cardwise.plans import training
from cardwise.plans.feature_job import build_features, read_features
from cardwise.plans.jobs import features_of, stored_features
from cardwise.plans.model_jobs import explain_model
from cardwise.plans.tables import BUSINESS, CONSUMER, source_version, table_path
from cardwise.sources.model_store import ModelMissingError, read_model
from cardwise.sources.storage import cut_lineage, fresh_path, input_version, publish, published

log = logging.getLogger(__name__)

CLASSIFIER = BoostParams()
# Plain boosting: no leaf penalties, no input sampling, leaves limited only by depth.
PLAIN = BoostParams(lambda_l1=0.0, lambda_l2=0.0, feature_fraction=1.0, num_leaves=32)

# What tune_classifier_job tries.
GRID = tuple(replace(CLASSIFIER, learning_rate=rate, max_depth=depth) for rate in (0.03, 0.1) for depth in (3, 5))


@dataclass
class Run:
    """A stored training run: its one-row summary, its parts and its saved model."""

    summary: DataFrame
    cv: training.CrossValidation
    model_path: str


_RUNS: dict[tuple, Run] = {}


def classifier_runs(spark: SparkSession, data_dir: str, grid: tuple[BoostParams, ...]) -> list[Run]:
    """The session's training runs on the stored feature table of a folder's files as they are now.

    Parameter sets without a run yet are trained together.
    """
    version = source_version(spark, data_dir)
    keys = {p: (spark.sparkContext.applicationId, data_dir, version, p) for p in grid}
    missing = [p for p in keys if keys[p] not in _RUNS]
    if missing:
        design = scoring.design_matrix(stored_features(spark, data_dir), MODEL_INPUTS)
        for cv in training.cross_validate_grid(design, missing):
            path = fresh_path(spark, "training")
            summary = training.save_run(cv, f"{path}/model", f"{path}/oof_scores")
            _RUNS[keys[cv.params]] = Run(cut_lineage(summary), cv, f"{path}/model")
    return [_RUNS[keys[p]] for p in grid]


def classifier_run(spark: SparkSession, data_dir: str) -> Run:
    """The session's training run of the card classifier."""
    return classifier_runs(spark, data_dir, (CLASSIFIER,))[0]


def production_run(spark: SparkSession, data_dir: str) -> Run:
    """The training run of the card classifier, its model published as the folder's current one."""
    run = classifier_run(spark, data_dir)
    publish(spark, "model", data_dir, run.model_path)
    return run


def assign_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the cards (seed 42)."""
    cards = cut_lineage(features_of(spark, data_dir).select(CARD, LABEL))
    return assign_folds(cards, 5, 42).select(CARD, LABEL, "fold")


def feature_bin_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bin edges (at most 255 bins) of the 16 model inputs."""
    design = scoring.design_matrix(features_of(spark, data_dir), MODEL_INPUTS)
    return boosting.bin_edges(design, MODEL_INPUTS, 255)


def root_split_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best regularised first split of the first tree, for each model input."""
    design = scoring.design_matrix(features_of(spark, data_dir), MODEL_INPUTS)
    return boosting.root_split_search(design, MODEL_INPUTS, CLASSIFIER)


def oof_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's business probability from the fold model that never saw it."""
    return classifier_run(spark, data_dir).cv.oof.select(CARD, LABEL, "fold", "probability")


def cv_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and pooled AUC of the out-of-fold scores."""
    return training.cv_metrics(classifier_run(spark, data_dir).cv.oof)


def fold_best_rounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round kept by early stopping in each fold, and its held-out AUC."""
    return classifier_run(spark, data_dir).cv.fold_rounds


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, pick the best-F1 threshold, refit on all cards, save."""
    return production_run(spark, data_dir).summary


def refit_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production model: all cards, all 500 rounds, saved with its metadata."""
    return production_run(spark, data_dir).cv.fitted


def fit_regularized_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with leaf penalties, a leaf cap and sampled inputs, on all cards."""
    return classifier_run(spark, data_dir).cv.fitted


def fit_boosted_trees_job(spark: SparkSession, data_dir: str, params: BoostParams = PLAIN) -> DataFrame:
    """Plain boosted trees (no leaf penalties) on all cards, as a node table."""
    design = cut_lineage(scoring.design_matrix(features_of(spark, data_dir), MODEL_INPUTS))
    edges = boosting.collect_edges(boosting.bin_edges(design, MODEL_INPUTS, params.max_bin), MODEL_INPUTS)
    fitted = cut_lineage(boosting.fit_models(design, MODEL_INPUTS, edges, params))
    return boosting.model_nodes(fitted, 0)


def tune_classifier_job(spark: SparkSession, data_dir: str, grid: tuple[BoostParams, ...] = GRID) -> DataFrame:
    """Cross-validate every parameter set on the same folds and rank the sets by
    out-of-fold AUC; the best set's model over all cards is published as "tuned_model"."""
    runs = classifier_runs(spark, data_dir, grid)
    scores = [(p, run, run.summary.first()) for p, run in zip(grid, runs)]
    scores.sort(key=lambda x: (-x[2]["oof_auc"], x[0].learning_rate, x[0].max_depth))
    publish(spark, "tuned_model", data_dir, scores[0][1].model_path)
    rows = [(i, p.learning_rate, p.max_depth, s["oof_auc"], s["best_threshold"], s["best_f1"])
            for i, (p, _, s) in enumerate(scores, 1)]
    return spark.createDataFrame(rows, "rank int, learning_rate double, max_depth int, oof_auc double, "
                                       "best_threshold double, best_f1 double")


def holdout_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier trained on 80% of the cards, measured on the other 20%."""
    return training.holdout_evaluation(scoring.design_matrix(stored_features(spark, data_dir), MODEL_INPUTS), CLASSIFIER)


def _current(spark: SparkSession, name: str, source: str) -> str:
    path = published(spark, name, source)
    if path is None:
        raise ModelMissingError(f"no stored {name} for {source}: run its stage first")
    return path


def _current_features(spark: SparkSession, source: str) -> DataFrame:
    return read_features(spark, _current(spark, "feature_table", source))


def run_stages(spark: SparkSession, business_path: str, consumer_path: str, step: str = "all",
               params: BoostParams = CLASSIFIER) -> DataFrame:
    """Run the feature, training and explanation stages in turn (step "all"),
    or one stage ("features", "train", "explain") from the stored outputs of
    the earlier ones. Returns one row per stage run: stage, output, rows."""
    steps = ["features", "train", "explain"] if step == "all" else [step]
    unknown = [s for s in steps if s not in ("features", "train", "explain")]
    if unknown:
        raise ValueError(f"unknown step {unknown[0]!r}")
    source = os.path.dirname(business_path)
    report = []
    if "features" in steps:
        version, feature_path = input_version(spark, business_path, consumer_path), fresh_path(spark, "feature_table")
        _, n = build_features(spark, business_path, consumer_path, feature_path)
        publish(spark, "feature_table", source, feature_path, version)
        report.append(("features", feature_path, n))
    if "train" in steps:
        path = fresh_path(spark, "training")
        design = scoring.design_matrix(_current_features(spark, source), MODEL_INPUTS)
        model_path = f"{path}/model"
        summary = training.save_run(training.cross_validate(design, params), model_path, f"{path}/oof_scores")
        publish(spark, "model", source, model_path)
        report.append(("train", model_path, int(summary.first()["n_cards"])))
    if "explain" in steps:
        nodes, info = read_model(spark, _current(spark, "model", source))
        summary_path = fresh_path(spark, "attribution_summary")
        attributions = explain_model(spark, _current_features(spark, source), nodes, info,
                                     summary_path=summary_path)
        publish(spark, "attribution_summary", source, summary_path)
        report.append(("explain", summary_path, attributions.count()))
    return spark.createDataFrame(report, "stage string, output string, rows long")


def run_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages on the folder's transaction files."""
    return run_stages(spark, table_path(data_dir, BUSINESS), table_path(data_dir, CONSUMER))

