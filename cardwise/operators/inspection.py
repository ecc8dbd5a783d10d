"""Inspecting a model: split counts per feature, top features, card samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD
from cardwise.operators.features import card_features
from cardwise.sources.model_store import dedupe_nodes
from cardwise.sources.storage import cut_lineage


def split_importance(nodes: DataFrame, info: DataFrame) -> DataFrame:
    """Number of split nodes on each listed model input; unused inputs get 0."""
    names = info.select(F.posexplode("feature_names").alias("_pos", "feature"))
    counts = (dedupe_nodes(nodes).filter(F.col("feature").isNotNull())
              .groupBy("feature").agg(F.count(F.lit(1)).alias("importance")))
    # names has one row per model input, so it is broadcast by its fixed size
    return (F.broadcast(names).join(counts, "feature", "left")
            .select("feature", F.coalesce("importance", F.lit(0)).cast("long").alias("importance")))


def top_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The k most used features, ranked 1..k by importance then name."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # one row per model input: a single ordered window over a handful of rows
    return (importance.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k).select("rank", "feature", "importance"))


def sample_key(seed: int) -> F.Column:
    """Per-card sort key of a seeded sample: a hash of seed and card."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(CARD), F.lit(""))))


def sample_cards(features: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, cards) distinct cards, repeatable for a seed.

    A top-n by a seeded hash of the card: each task keeps only its n best
    candidates, so the sample costs one pass and n rows per task, whatever
    the partitioning.
    """
    key = sample_key(seed)
    return (features.withColumn("_key", key)
            .orderBy("_key", F.col(CARD).asc_nulls_first()).limit(n).drop("_key"))


def sample_profiles(tx: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Profiles of the cards that sample_cards draws, from labeled transactions.

    The cards are drawn first, so only their own rows are shuffled and profiled.
    """
    cards = cut_lineage(sample_cards(tx.select(CARD).distinct(), n, seed).select(F.col(CARD).alias("_card")))
    # n cards at most: small enough to broadcast
    return card_features(tx.join(F.broadcast(cards), tx[CARD].eqNullSafe(cards["_card"]), "left_semi"))
