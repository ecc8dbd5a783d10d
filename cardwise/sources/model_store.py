"""Saved boosted-tree models: a node table plus one row of metadata.

The node table is the model (one row per tree node), so its size is fixed by
the number of trees and their depth, not by the data. Jobs load it once as
flat arrays and ship it to executors as a broadcast, after checking that it
is within a model-sized bound.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left_child", "right_child", "value", "cover"]

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()), T.StructField("right_child", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("cover", T.DoubleType()),
])

PARAMS_SCHEMA = T.StructType([
    T.StructField("objective", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()), T.StructField("num_leaves", T.LongType()),
    T.StructField("max_depth", T.LongType()), T.StructField("lambda_l1", T.DoubleType()),
    T.StructField("lambda_l2", T.DoubleType()), T.StructField("feature_fraction", T.DoubleType()),
    T.StructField("n_estimators", T.LongType()), T.StructField("random_state", T.LongType()),
])

INFO_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("init_score", T.DoubleType()), T.StructField("n_trees", T.IntegerType()),
    T.StructField("best_threshold", T.DoubleType()), T.StructField("params", PARAMS_SCHEMA),
    T.StructField("trained_at", T.TimestampNTZType()),
])

# Upper bound on the rows of a node table that a job will load: 100 thousand
# trees of 63 nodes. Anything larger is not a model of this family.
MAX_MODEL_NODES = 6_300_000


class ModelMissingError(FileNotFoundError):
    """No saved model where one was expected."""


@dataclass
class TreeModel:
    """A node table as flat arrays, ready for vectorised traversal."""

    feature_names: list[str]
    init_score: float
    tree: np.ndarray          # tree number of each node
    feature: np.ndarray       # index into feature_names, -1 for a leaf
    threshold: np.ndarray
    left: np.ndarray          # flat index of the left child, -1 for a leaf
    right: np.ndarray
    value: np.ndarray         # leaf value in log-odds, 0 for a split node
    cover: np.ndarray
    roots: np.ndarray         # flat index of node 0 of each tree, in tree order
    tree_ids: np.ndarray      # tree numbers, ascending
    depth: int
    best_threshold: float | None = None
    model_id: str | None = None
    params: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def first_trees(self, n: int) -> "TreeModel":
        """The same model truncated to its first n trees."""
        return replace(self, roots=self.roots[:n], tree_ids=self.tree_ids[:n])


def model_from_pandas(nodes, feature_names: list[str], init_score: float, **meta) -> TreeModel:
    """Flatten a node table (pandas) into a TreeModel."""
    nodes = nodes.drop_duplicates(["tree", "node"]).sort_values(["tree", "node"]).reset_index(drop=True)
    tree = nodes["tree"].to_numpy(np.int64)
    node = nodes["node"].to_numpy(np.int64)
    key = tree * (1 << 32) + node
    position = {name: i for i, name in enumerate(feature_names)}
    names = nodes["feature"].to_numpy(object)
    is_leaf = nodes["feature"].isna().to_numpy()
    unknown = sorted({n for n, leaf in zip(names, is_leaf) if not leaf and n not in position})
    if unknown:
        raise ValueError(f"model splits on features it does not list: {unknown}")
    feature = np.array([-1 if leaf else position[n] for n, leaf in zip(names, is_leaf)], np.int64)

    # A split whose child is missing (null, or naming no node) sends its rows
    # to a shared dead end: a leaf worth 0, as a join to the missing node would.
    dead_end = len(nodes)

    def child(col: str) -> np.ndarray:
        c = nodes[col].to_numpy(np.float64)
        out = np.full(len(nodes), -1, np.int64)
        ok = ~is_leaf
        named = ok & ~np.isnan(c)
        ck = tree[named] * (1 << 32) + c[named].astype(np.int64)
        at = np.minimum(np.searchsorted(key, ck), len(key) - 1)
        found = key[at] == ck
        out[ok] = dead_end
        out[np.nonzero(named)[0][found]] = at[found]
        return out

    left = np.append(child("left_child"), -1)
    right = np.append(child("right_child"), -1)
    feature = np.append(feature, -1)
    tree_ids = np.unique(tree)
    roots = np.searchsorted(key, tree_ids * (1 << 32))
    if np.any(node[roots] != 0) or np.any(tree[roots] != tree_ids):
        raise ValueError("every tree needs a root node 0")
    # depth of the deepest leaf, by walking down from the roots level by level
    depth, frontier = 0, roots
    while True:
        inner = frontier[feature[frontier] >= 0]
        if len(inner) == 0:
            break
        depth += 1
        frontier = np.concatenate([left[inner], right[inner]])
        if depth > 64:
            raise ValueError("node table has a cycle")
    # a leaf without a value adds 0; a split without a threshold sends rows right
    value = np.where(is_leaf, np.nan_to_num(nodes["value"].to_numpy(np.float64), nan=0.0), 0.0)
    threshold = nodes["threshold"].to_numpy(np.float64)
    return TreeModel(feature_names=list(feature_names), init_score=float(init_score),
                     tree=np.append(tree, -1), feature=feature,
                     threshold=np.append(threshold, np.nan), left=left,
                     right=right, value=np.append(value, 0.0),
                     cover=np.append(nodes["cover"].to_numpy(np.float64), 0.0),
                     roots=roots, tree_ids=tree_ids, depth=depth, **meta)


def load_model(nodes: DataFrame, info: DataFrame) -> TreeModel:
    """Bring a saved model to the Spark driver, after checking its size."""
    meta = info.limit(2).collect()
    if len(meta) != 1:
        raise ModelMissingError(f"expected one row of model metadata, found {len(meta)}")
    row = meta[0]
    pdf = nodes.select(*NODE_COLUMNS).limit(MAX_MODEL_NODES + 1).toArrow().to_pandas()
    if len(pdf) > MAX_MODEL_NODES:
        raise ValueError(f"node table exceeds {MAX_MODEL_NODES} rows; not loading it")
    if len(pdf) == 0:
        raise ModelMissingError("node table is empty")
    params = row["params"].asDict() if row["params"] is not None else {}
    return model_from_pandas(pdf, list(row["feature_names"]), row["init_score"],
                             best_threshold=row["best_threshold"], model_id=row["model_id"],
                             params=params)


def info_frame(spark: SparkSession, model_id: str, feature_names: list[str], init_score: float,
               n_trees: int, best_threshold: float | None, params: dict) -> DataFrame:
    """One metadata row in the saved-model layout."""
    p = {f.name: params.get(f.name) for f in PARAMS_SCHEMA.fields}
    for name in ("num_leaves", "max_depth", "n_estimators", "random_state"):
        p[name] = None if p[name] is None else int(p[name])
    for name in ("learning_rate", "lambda_l1", "lambda_l2", "feature_fraction"):
        p[name] = None if p[name] is None else float(p[name])
    row = (model_id, list(feature_names), float(init_score), int(n_trees),
           None if best_threshold is None else float(best_threshold), p,
           dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    return spark.createDataFrame([row], INFO_SCHEMA)


def save_model(nodes: DataFrame, info: DataFrame, path: str) -> None:
    """Write node table and metadata side by side to a new folder."""
    nodes.select(*NODE_COLUMNS).write.parquet(f"{path}/nodes")
    info.write.parquet(f"{path}/info")


def read_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a saved model back; fail clearly if it is not there."""
    try:
        nodes = spark.read.parquet(f"{path}/nodes")
        info = spark.read.parquet(f"{path}/info")
    except Exception as exc:  # the reader raises an analysis error for a missing path
        raise ModelMissingError(f"no saved model at {path}") from exc
    return nodes, info


def dedupe_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (tree, node): repeated node rows are copies of each other."""
    return nodes.dropDuplicates(["tree", "node"])
