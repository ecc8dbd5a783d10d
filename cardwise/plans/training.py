"""The training stage: cross-validated boosted trees on the card profiles.

One joint run trains the five fold models and the final model together (the
final model is simply a sixth model over all cards). It pauses now and then to
score each fold's held-out cards after every round, and a fold model stops once
its held-out AUC no longer rises. The out-of-fold scores, the metrics and the
decision threshold come from the rounds kept.

Note on the estimate: as in the usual early-stopping setup, each fold's
held-out cards both choose its round and are scored, so the out-of-fold AUC
is slightly optimistic.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD, LABEL, MODEL_INPUTS
from cardwise.operators import boosting, ranking, scoring, staging
from cardwise.operators.boosting import BoostParams
from cardwise.operators.folds import assign_folds, split_cards
from cardwise.sources.model_store import TreeModel, info_frame, model_from_pandas, save_model
from cardwise.sources.storage import cut_lineage

log = logging.getLogger(__name__)


ROUNDS_AT_ONCE = 100


@dataclass
class CrossValidation:
    """Everything one cross-validated training run produces."""

    fitted: DataFrame          # node table of the final model, trained on all cards
    final: TreeModel
    fold_rounds: DataFrame     # fold, n_train, n_valid, best_round, best_auc
    trained_rounds: dict[int, int]   # rounds trained per fold before it stopped
    oof: DataFrame             # card, target, fold, probability (and margin)
    params: BoostParams


def _stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def held_out_aucs(design: DataFrame, models: dict[int, tuple[TreeModel, int]], after: int) -> DataFrame:
    """AUC of every model (node table, fold it left out) on that fold, for each round past ``after``."""
    return staging.staged_auc(_stacked([
        staging.staged_counts(design.filter(F.col("fold") == fold), model, after).withColumn("model", F.lit(m))
        for m, (model, fold) in models.items()]))


def cross_validate_grid(design: DataFrame, grid: Sequence[BoostParams], k: int = 5, patience: int = 50,
                        names: list[str] | None = None) -> list[CrossValidation]:
    """Cross-validate several parameter sets on the same folds, all in one training.

    Each set has k fold models and a final model over all cards. Training pauses every
    ROUNDS_AT_ONCE rounds: a fold model whose held-out AUC has not risen for ``patience``
    rounds is done, the others go on. Every card gets an out-of-fold score. All sets must
    have the same seed, bins and number of rounds. The design is read more than once: pass a
    stored table.
    """
    names, first = list(names or MODEL_INPUTS), grid[0]
    if any((p.seed, p.max_bin, p.n_rounds) != (first.seed, first.max_bin, first.n_rounds) for p in grid):
        raise ValueError("parameter sets trained together need one seed, max_bin and n_rounds")
    design = cut_lineage(assign_folds(design, k, first.seed))
    edges = boosting.collect_edges(boosting.bin_edges(design, names, first.max_bin), names)
    # model g * (k + 1) + f leaves out fold f of set g; f = k leaves out nothing
    specs = [(p, f if f < k else -1) for p in grid for f in range(k + 1)]
    trainer = boosting.Trainer(design, names, edges, specs, "fold")
    finals = [m for m, (_, fold) in enumerate(specs) if fold < 0]
    going, aucs, best, trained = [m for m in range(len(specs)) if m not in finals], None, {}, {}

    def model(m: int) -> TreeModel:
        return model_from_pandas(trainer.nodes(m), names, trainer.inits[m])

    while trainer.rounds < first.n_rounds:
        done = trainer.rounds
        trainer.advance(min(ROUNDS_AT_ONCE, first.n_rounds - done), going + finals)
        if not going:
            continue
        new = cut_lineage(held_out_aucs(design, {m: (model(m), specs[m][1]) for m in going}, done))
        aucs = new if aucs is None else aucs.unionByName(new)
        for r in ranking.early_stopping(aucs.filter(F.col("model").isin(going)), patience, groups=["model"]).collect():
            best[r["model"]], trained[r["model"]] = r, trainer.rounds
        going = [m for m in going if best[m]["stopped_round"] - best[m]["best_round"] < patience]
    trainer.close()

    spark, fitted = design.sparkSession, cut_lineage(trainer.fitted())
    counts = {r["fold"]: r["count"] for r in design.groupBy("fold").count().collect()}
    results = []
    for g, p in enumerate(grid):
        start, final = g * (k + 1), g * (k + 1) + k
        rows = [(f, sum(counts.values()) - counts[f], counts[f], best[start + f]["best_round"], best[start + f]["best_auc"])
                for f in range(k) if f in counts]
        # each held-out card scored by its fold model cut to the kept round: the same
        # left-to-right leaf sum as its staged margin at that round
        oof = _stacked([scoring.score_cards(design.filter(F.col("fold") == f), model(start + f).first_trees(kept))
                        .withColumn("fold", F.lit(f)) for f, _, _, kept, _ in rows])
        results.append(CrossValidation(
            boosting.model_nodes(fitted, final), model(final),
            spark.createDataFrame(rows, "fold int, n_train long, n_valid long, best_round int, best_auc double"),
            {f: trained[start + f] for f, *_ in rows},
            cut_lineage(oof.select(CARD, LABEL, "fold", "margin", "probability")), p))
    return results


def cross_validate(design: DataFrame, params: BoostParams = BoostParams(), k: int = 5,
                   patience: int = 50, names: list[str] | None = None) -> CrossValidation:
    """:func:`cross_validate_grid` for one parameter set."""
    return cross_validate_grid(design, [params], k, patience, names)[0]


def cv_metrics(oof: DataFrame) -> DataFrame:
    """AUC, cards and business cards per fold, and pooled over all folds."""
    ranked = oof.withColumn("rank_score", F.round("margin", 6))
    per_fold = ranking.roc_auc(ranked, "rank_score", groups=["fold"], fail_on_one_class=False)
    pooled = ranking.roc_auc(ranked, "rank_score").withColumn("fold", F.lit(None).cast("int"))
    both = per_fold.unionByName(pooled)
    return both.select(F.col("fold").cast("int"), (F.col("n_pos") + F.col("n_neg")).alias("n_cards"),
                       F.col("n_pos").alias("n_business"), "auc")


def oof_threshold(oof: DataFrame) -> DataFrame:
    """Best-F1 threshold of the out-of-fold probabilities."""
    ranked = oof.withColumn("rank_score", F.round("margin", 6))
    return ranking.best_f1_threshold(ranking.pr_curve(ranked))


def save_run(cv: CrossValidation, model_path: str, oof_path: str, model_id: str = "card-segment-gbt") -> DataFrame:
    """Choose the threshold of a training run and store its final model and out-of-fold rows.

    Returns the one-row summary (oof_auc, best_threshold, best_f1, n_cards). The model
    goes to ``model_path`` with its ordered input names, parameters and threshold.
    """
    spark = cv.oof.sparkSession
    cv.oof.select(CARD, LABEL, "fold", "probability").write.parquet(oof_path)
    for row in cv.fold_rounds.orderBy("fold").collect():
        log.info("fold %d: best round %d, held-out AUC %.6f", row["fold"], row["best_round"], row["best_auc"])
    scored = cv.oof.withColumn("rank_score", F.round("margin", 6))
    ranked = ranking.ranked_counts(scored, [], "rank_score")  # shared by threshold and AUC
    best = ranking.best_f1_threshold(ranking.pr_curve(scored, ranked=ranked)).first()
    auc = ranking.auc_from_counts(ranked, []).first()
    info = info_frame(spark, model_id, cv.final.feature_names, cv.final.init_score, cv.params.n_rounds,
                      best["threshold"], cv.params.as_info())
    save_model(cv.fitted, info, model_path)
    return spark.createDataFrame(
        [(float(auc["auc"]), float(best["threshold"]), float(best["f1"]), int(auc["n_pos"] + auc["n_neg"]))],
        "oof_auc double, best_threshold double, best_f1 double, n_cards long")


def holdout_evaluation(design: DataFrame, params: BoostParams = BoostParams(), test_size: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Train, choose the threshold and refit on a part of the cards, measure on the rest.

    Of each label, a share of test_size of the cards is set aside before anything is
    fitted. Returns one row per part ("train", "test") with its AUC and its
    confusion at the threshold chosen from the train part's out-of-fold scores.
    """
    parted = cut_lineage(split_cards(design, test_size, seed))
    cv = cross_validate(parted.filter("part = 'train'").drop("part"), params)
    threshold = oof_threshold(cv.oof).first()["threshold"]
    rows = None
    for part in ("train", "test"):
        scored = cut_lineage(scoring.score_cards(parted.filter(F.col("part") == part), cv.final))
        auc = ranking.roc_auc(scored.withColumn("rank_score", F.round("margin", 6)), "rank_score", fail_on_one_class=False)
        confusion = scoring.confusion_matrix(scoring.classify_cards(scored, threshold))
        row = auc.crossJoin(confusion).select(  # one row each
            F.lit(part).alias("part"), (F.col("n_pos") + F.col("n_neg")).alias("n_cards"),
            F.col("n_pos").alias("n_business"), "auc", F.lit(float(threshold)).alias("threshold"),
            "tp", "fp", "tn", "fn", "precision", "recall", "f1")
        rows = row if rows is None else rows.unionByName(row)
    return rows
