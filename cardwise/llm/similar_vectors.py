"""Near-duplicate embeddings by small-world graphs per shard.

Vectors are compared within their label. A label is cut into shards, every shard
builds a navigable graph of its vectors, and all vectors of the label query every
shard. An audit turns a sample of the vectors away as far as the threshold allows,
compares what these queries find with brute force, and widens the beam until the
recall is reached. A query with more links than the beam holds is answered by an exact
scan of the shard. Links are verified by cosine in double precision and joined to
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.components import connected_components, local_roots
from cardwise.llm.frames import join_counted
from cardwise.llm.groups import runs
from cardwise.llm.hnsw import Graph
from cardwise.sources.storage import cut_lineage

SHARD = 16_384
BEAM = 32
AUDIT = 512
RECALL = 0.99
MARGIN = 1e-3        # the graph works in single precision


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at unit length."""
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


class Shard:
    """Search for all vectors of one shard within the threshold of a query.

    ``copies`` says how many rows each vector stands for. ``root`` holds for each vector the
    first one known to be in its component; queries from other shards can join components.
    """

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, threshold: float, recall: float):
        self.vectors, self.copies, self.threshold = directions(vectors), copies, threshold
        self.graph, self.root, self.beam = Graph(self.vectors.astype(np.float32)), np.arange(len(vectors)), BEAM
        sample = self.vectors[np.unique(np.linspace(0, len(vectors) - 1, AUDIT).astype(int))]
        aside = np.random.default_rng(1).normal(size=sample.shape)
        aside -= np.einsum("nd,nd->n", aside, sample)[:, None] * sample
        aside /= np.maximum(np.sqrt(np.einsum("nd,nd->n", aside, aside)), MARGIN)[:, None]
        cosine = min(threshold + MARGIN, 1.0)
        queries = directions(cosine * sample + np.sqrt(1 - cosine ** 2) * aside)
        wanted = np.count_nonzero(queries @ self.vectors.T >= threshold)
        while self.beam < len(vectors) and sum(len(a) for a, _ in self.links(queries)) < recall * wanted:
            self.beam *= 2

    def links(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector of the shard) with a cosine of at least the threshold, in bounded parts."""
        for lo in range(0, len(queries), 1024):
            part = queries[lo:lo + 1024]
            ids, near = self.graph.search(part.astype(np.float32), self.beam)
            full = near[:, -1] >= self.threshold - MARGIN
            row, place = np.nonzero((near >= self.threshold - MARGIN) & ~full[:, None])
            node = ids[row, place]
            sure = np.einsum("nd,nd->n", part[row], self.vectors[node]) >= self.threshold
            yield lo + row[sure], node[sure]
            rest = np.flatnonzero(full)
            for few in np.array_split(rest, len(rest) // 64 + 1):
                row, node = np.nonzero(part[few] @ self.vectors.T >= self.threshold)
                yield lo + few[row], node

    def meet(self, vectors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Per query, the rows linked with it; and the roots of the shard's vectors, then of the queries.

        Without vectors, the shard's own are the queries, and none is linked with itself.
        """
        n = len(self.vectors)
        queries = self.vectors if vectors is None else directions(vectors)
        place = np.arange(len(queries)) + (0 if vectors is None else n)
        root = self.root if vectors is None else np.concatenate([self.root, place])
        links = np.zeros(len(queries))
        for a, b in self.links(queries):
            other = place[a] != b
            a, b = a[other], b[other]
            links += np.bincount(a, self.copies[b], len(queries))
            new = root[place[a]] != root[b]
            if new.any():  # most links of a large group lie inside what is already joined
                root = local_roots(np.concatenate([place[a[new]], np.arange(len(root))]), np.concatenate([b[new], root]), len(root))
        return links, root


def _search(threshold: float, recall: float):
    """Arrow function over rows sorted by task, the shard's own vectors first."""
    def matrix(parts: list[pa.RecordBatch]) -> np.ndarray:
        return np.concatenate([np.stack(p.column("vector").to_numpy(zero_copy_only=False)) for p in parts]).astype(float)

    def result(ids: np.ndarray, links: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, links, root)], ["id", "links", "root"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own, shard, ids = None, [], None, None

        def opened() -> tuple[Shard, np.ndarray, pa.RecordBatch]:
            ids, copies = (np.concatenate([p.column(c).to_numpy() for p in own]) for c in ("id", "copies"))
            shard = Shard(matrix(own), copies, threshold, recall)
            links, shard.root = shard.meet()
            return shard, ids, result(ids, links, ids[shard.root])

        for (key, mine), part in runs(batches, "task", "own"):
            if key != task:
                if own and shard is None:
                    yield opened()[-1]
                task, own, shard = key, [], None
            if mine:
                own.append(part)
                continue
            if shard is None:
                shard, ids, inside = opened()
                yield inside
            links, root = shard.meet(matrix([part]))
            other = part.column("id").to_numpy()
            yield result(other, links, np.concatenate([ids, other])[root[len(ids):]])
            joined = np.flatnonzero((shard.root == np.arange(len(ids))) & (root[:len(ids)] != shard.root))
            yield result(ids[joined], np.zeros(len(joined)), ids[root[joined]])
            shard.root = root[:len(ids)]
        if own and shard is None:
            yield opened()[-1]
    return search


def similar_vectors(embeddings: DataFrame, threshold: float = 0.93, recall: float = RECALL,
                    shard_size: int = SHARD) -> DataFrame:
    """Links between embeddings (vec_id, embedding, label), one row per vector.

    Returns vec_id, n_links (other vectors of the label with a cosine of at least the
    threshold), component_id (smallest vec_id reachable by links) and kept (vec_id =
    component_id). Vectors without a label or without a direction (null, zero, null or
    non-finite components) link with nothing; neither do vectors of different lengths.
    Equal vectors are searched once, whatever their number.

    Rows count by themselves where a vec_id is repeated. Missing ids are passed over when
    the smallest is chosen; where no row of a component has one, component_id is null and
    all its rows are kept. An empty table gives an empty result.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    good = rows.filter(usable(F.col("embedding")) & F.col("label").isNotNull())
    classes = cut_lineage(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                          .withColumns({"size": F.size("embedding"), "id": F.monotonically_increasing_id()}))
    shards = classes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_size).cast("int").alias("shards"))
    tasks = (classes.join(shards, ["label", "size"]).withColumn("home", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select("id", "copies", F.col("embedding").alias("vector"), (F.col("home") == F.col("shard")).alias("own"),
                     F.xxhash64("label", "size", "shard").alias("task")))
    found = cut_lineage(tasks.repartition("task").sortWithinPartitions("task", F.col("own").desc())
                        .mapInArrow(_search(threshold, recall), "id long, links long, root long"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    grouped = cut_lineage(classes.join(linked, "id").join(parts, "id", "left").select(
        "label", "embedding", "first_id", (F.col("copies") - 1 + F.col("links")).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    summary = join_counted(grouped, first, ["component"]).select(
        "label", "embedding", "n_links", "component_id", F.lit(True).alias("searched"))
    return (rows.join(summary, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("searched"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
