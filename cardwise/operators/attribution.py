"""Exact path-dependent tree Shapley values (TreeSHAP) for node-table models.

For one leaf, the path-dependent value of a coalition S of features is the
leaf value times, for each feature j on the path, either the indicator o_j
that the row meets every condition on j along the path (j in S) or the
share z_j of training cover that follows those conditions (j not in S).
Conditions on a feature repeated along the path merge into one interval, so
o_j and z_j are exact for repeats. With t drawn
evenly from 0 to 1, the Shapley value of feature i is the leaf value times
(o_i - z_i) times the mean over t of the product of t o_j + (1 - t) z_j over the
other features of the path. That product is a polynomial in t, so a few Gauss points
give its mean exactly, and the work per leaf grows with the square of its features.

A leaf with few features has few patterns of met and unmet features: these are
tabulated once per model, and tasks only look them up. Leaves with more features than
TABLE_FEATURES are worked out for each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.columns import CARD
from cardwise.sources.model_store import TreeModel


TABLE_FEATURES = 8
DEEP_CELLS = 2_000_000     # row and path feature pairs worked out at a time


@dataclass
class Paths:
    """Leaves with the intervals of their path features; unused slots add nothing."""

    value: np.ndarray          # (leaves,)
    feature: np.ndarray        # (leaves, slots)
    lo: np.ndarray             # a row meets a slot when lo < x <= hi
    hi: np.ndarray
    z: np.ndarray              # share of the cover that follows the slot's conditions
    used: np.ndarray

    def met(self, x: np.ndarray) -> np.ndarray:
        """(rows, leaves, slots): whether each row meets each slot."""
        xv = x[:, self.feature]
        return (xv > self.lo) & (xv <= self.hi)

    def by_feature(self, n_features: int) -> np.ndarray:
        """(slots, leaves, features): 1 where a slot of a leaf holds the feature."""
        return (self.used[:, :, None] & (self.feature[:, :, None] == np.arange(n_features))).transpose(1, 0, 2).astype(float)


@dataclass
class ShapTables:
    """What tasks need of a model to attribute its margins."""

    n_features: int
    base_value: float
    shallow: Paths
    offset: np.ndarray         # first row of each shallow leaf's block in table
    table: np.ndarray          # (slots, sum over shallow leaves of 2^slots) contributions
    deep: Paths


def _leaf_paths(model: TreeModel):
    """Yield (leaf index, value, {feature: [lo, hi, z]}) for every leaf."""
    stack = [(int(r), {}) for r in model.roots]
    while stack:
        idx, cond = stack.pop()
        f = int(model.feature[idx])
        if f < 0:
            yield idx, float(model.value[idx]), cond
            continue
        thr = float(model.threshold[idx])
        parent_cover = float(model.cover[idx])
        for child, is_left in ((int(model.left[idx]), True), (int(model.right[idx]), False)):
            share = float(model.cover[child]) / parent_cover if parent_cover > 0 else 0.0
            lo, hi, z = cond.get(f, (-np.inf, np.inf, 1.0))
            if np.isnan(thr):  # no threshold: every row goes right, none left
                lo, hi = (np.inf, -np.inf) if is_left else (lo, hi)
            else:
                lo, hi = (lo, min(hi, thr)) if is_left else (max(lo, thr), hi)
            nxt = dict(cond)
            nxt[f] = (lo, hi, z * share)
            stack.append((child, nxt))


def _leaf_contributions(o: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Shapley values of the slots of leaves worth 1 (last axis: slots), given which are met."""
    points, weights = np.polynomial.legendre.leggauss((z.shape[-1] + 1) // 2)
    total = 0.0
    for t, w in zip((points + 1) / 2, weights / 2):
        factor = t * o + (1 - t) * z
        others = np.ones(factor.shape)
        others[..., 1:] = np.cumprod(factor[..., :-1], axis=-1)
        others[..., :-1] *= np.cumprod(factor[..., :0:-1], axis=-1)[..., ::-1]
        total = total + w * others
    return total * (o - z)


def _paths(leaves: list[tuple[float, dict]]) -> Paths:
    """Arrays of (value, {feature: (lo, hi, z)}), with as many slots as the longest path."""
    shape = (len(leaves), max((len(c) for _, c in leaves), default=0) or 1)
    p = Paths(np.array([v for v, _ in leaves], float), np.zeros(shape, np.int64), np.full(shape, np.inf),
              np.full(shape, -np.inf), np.ones(shape), np.zeros(shape, bool))
    for k, (_, cond) in enumerate(leaves):
        for slot, f in enumerate(sorted(cond)):
            p.feature[k, slot], p.used[k, slot] = f, True
            p.lo[k, slot], p.hi[k, slot], p.z[k, slot] = cond[f]
    return p


def build_tables(model: TreeModel, table_features: int = TABLE_FEATURES) -> ShapTables:
    """Lay out the model once on the Spark driver; the size follows the model."""
    leaves = [(value, cond) for _, value, cond in _leaf_paths(model)]
    base = model.init_score + sum(v * np.prod([c[2] for c in cond.values()]) for v, cond in leaves)
    shallow = _paths([leaf for leaf in leaves if len(leaf[1]) <= table_features])
    deep = _paths([leaf for leaf in leaves if len(leaf[1]) > table_features])
    used = shallow.used.sum(axis=1)
    offset = np.concatenate([[0], np.cumsum(1 << used)]).astype(np.int64)
    table = np.zeros((shallow.used.shape[1], offset[-1]))
    for d in np.unique(used[used > 0]):
        same = np.flatnonzero(used == d)
        patterns = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
        block = _leaf_contributions(patterns[None], shallow.z[same, None, :d]) * shallow.value[same, None, None]
        table[:d, (offset[same][:, None] + np.arange(1 << d)).ravel()] = block.reshape(-1, d).T
    return ShapTables(len(model.feature_names), float(base), shallow, offset[:-1], table, deep)


def _places(p: Paths, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (features x rows) and bounds lo and hi (slots x leaves) as places among the cuts of each feature.

    A row meets a slot when lo < x <= hi, for places as for values; small integers compare faster.
    """
    cuts = [np.unique(np.concatenate([p.lo[p.feature == f], p.hi[p.feature == f]])) for f in range(x.shape[1])]
    kind = np.min_scalar_type(-max((len(c) for c in cuts), default=0) - 1)
    lo, hi = np.zeros(p.lo.shape, kind), np.zeros(p.hi.shape, kind)
    places = np.empty(x.shape[::-1], kind)
    for f, cut in enumerate(cuts):
        at = p.feature == f
        lo[at], hi[at] = np.searchsorted(cut, p.lo[at]), np.searchsorted(cut, p.hi[at])
        # a NaN meets nothing: it lies below every bound
        places[f] = np.where(np.isnan(x[:, f]), -1, np.searchsorted(cut, x[:, f]))
    return places, lo.T[:, :, None], hi.T[:, :, None]


def shap_matrix(t: ShapTables, x: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Contributions (rows x features) for a batch of feature rows."""
    out = np.zeros((len(x), t.n_features))
    slots = np.ascontiguousarray(t.shallow.by_feature(t.n_features).transpose(0, 2, 1))
    places, lo, hi = _places(t.shallow, x)
    for start in range(0, len(x), chunk):
        some = np.ascontiguousarray(places[:, start:start + chunk])
        met = np.zeros((len(t.offset), some.shape[1]), np.int32)     # a bit for each slot
        for slot in range(len(slots)):
            value = some[t.shallow.feature[:, slot]]
            met |= ((value > lo[slot]) & (value <= hi[slot])).astype(np.int32) << slot
        rows = t.offset[:, None] + met                               # place in the table
        for slot in range(len(slots)):
            out[start:start + chunk] += (slots[slot] @ t.table[slot][rows]).T
    if len(t.deep.value):
        slots = t.deep.by_feature(t.n_features).transpose(1, 0, 2).reshape(-1, t.n_features)
        few = max(1, DEEP_CELLS // t.deep.used.size)
        for start in range(0, len(x), few):
            o = t.deep.met(x[start:start + few]) | ~t.deep.used
            worth = _leaf_contributions(o, t.deep.z) * t.deep.value[:, None]
            out[start:start + few] += worth.reshape(len(o), -1) @ slots
    return out


def feature_attributions(design: DataFrame, model: TreeModel, tables: ShapTables | None = None) -> DataFrame:
    """One row per card and model input: value, contribution, base value.

    The design frame holds the card key and the model inputs; tasks score
    Arrow batches against the broadcast tables.
    """
    names = model.feature_names
    tables = tables or build_tables(model)
    shipped = design.sparkSession.sparkContext.broadcast(tables)
    k = len(names)

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shipped.value
        for batch in batches:
            x = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for n in names])
            phi = shap_matrix(t, x)
            n = batch.num_rows
            cards = pa.compute.take(batch.column(CARD), pa.array(np.repeat(np.arange(n), k)))
            yield pa.RecordBatch.from_arrays(
                [cards, pa.array(np.tile(np.array(names, object), n), pa.string()),
                 pa.array(x.reshape(-1)), pa.array(phi.reshape(-1)),
                 pa.array(np.full(n * k, t.base_value))],
                names=[CARD, "feature", "value", "contribution", "base_value"])

    return design.select(CARD, *names).mapInArrow(
        attribute, f"{CARD} string, feature string, value double, contribution double, base_value double")


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Per feature: mean |contribution| and its rank, mean, min, max, and the
    correlation of value and contribution (null when either is constant)."""
    c, v = F.col("contribution"), F.col("value")
    per = attributions.groupBy("feature").agg(
        F.avg(F.abs(c)).alias("mean_abs_contribution"), F.avg(c).alias("mean_contribution"),
        F.min(c).alias("min_contribution"), F.max(c).alias("max_contribution"),
        F.covar_pop(v, c).alias("_cov"), F.stddev_pop(v).alias("_sv"), F.stddev_pop(c).alias("_sc"))
    # Pearson correlation, divided only when neither side is constant
    corr = F.when((F.col("_sv") > 0) & (F.col("_sc") > 0),
                  F.try_divide(F.col("_cov"), F.col("_sv") * F.col("_sc")))
    # one row per feature: a single small window ranks them
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature"))
    return per.select("feature", rank.cast("int").alias("rank"), "mean_abs_contribution",
                      "mean_contribution", "min_contribution", "max_contribution",
                      corr.alias("value_contribution_corr"))


def attribution_spread(attributions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feature, approximate 5th, 25th, 50th, 75th and 95th percentiles."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    p = attributions.groupBy("feature").agg(
        F.percentile_approx("contribution", qs, accuracy).alias("_p"))
    return p.select("feature", *[F.col("_p")[i].alias(n) for i, n in
                                 enumerate(["p05", "p25", "p50", "p75", "p95"])])


def strongest_reasons(attributions: DataFrame, most: int = 3) -> DataFrame:
    """Per card, up to ``most`` inputs that speak most for a business card, and their values.

    Contributions are rounded to 6 places; ties go by name. A card has one row per model
    input, so its list stays short.
    """
    c = F.round("contribution", 6)
    ranked = F.array_sort(F.collect_list(F.when(c > 0, F.struct((-c).alias("c"), "feature", "value"))))
    best = attributions.groupBy(CARD).agg(F.slice(ranked, 1, most).alias("best"))
    return best.select(CARD, F.col("best.feature").alias("reasons"), F.col("best.value").alias("reason_values"))
