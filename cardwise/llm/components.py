"""Connected components of links between ids, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import join_counted
from cardwise.sources.storage import cut_lineage


def connected_components(links: DataFrame, hot: int = 100_000) -> DataFrame:
    """id and component (the smallest id reachable) of every id in links (a, b: long).

    Each round ties every id to its smallest neighbour and passes that on to its
    other neighbours, until every component is a star around its smallest id.
    Only minima per id are shuffled together with the links, and the links never
    leave Spark. The links of an id with more than ``hot`` neighbours stay spread over
    all tasks. Every round is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        # every neighbour above u goes to the smallest id around u
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")).select(
            "u", F.least("u", "m").alias("m"), "n")
        large = join_counted(both.filter("v > u"), least, ["u"], hot).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # u and its neighbours below go to the smallest of them
        low = cut_lineage(large.distinct())
        least = low.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        small = join_counted(low, least, ["u"], hot).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.filter("u <> v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n items linked by the pairs (a, b), the first item reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked_groups(alike: np.ndarray) -> np.ndarray:
    """For n items and their n x n matrix of links, the first item reachable from each.

    Every row is read once, by the search that reaches its item, so no list of links is made.
    """
    root, waiting = np.arange(len(alike)), np.ones(len(alike), bool)
    for i in range(len(alike)):
        reached = np.array([i]) if waiting[i] else np.zeros(0, int)
        waiting[i] = False
        while len(reached):
            root[reached] = i
            near = np.zeros(len(alike), bool)
            for part in np.array_split(reached, len(reached) // 64 + 1):
                near |= alike[part].any(axis=0)
            reached = np.flatnonzero(near & waiting)
            waiting[reached] = False
    return root
