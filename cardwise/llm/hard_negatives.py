"""Hard negatives for contrastive training of embeddings.

An anchor learns most from rows of other labels that score nearly as high as its
positives, but not so high that they may be positives themselves. Every positive
therefore asks for the best negatives inside a window of scores relative to its own.

The windows of one anchor overlap. Their upper limits cut its scores into disjoint
slots, every task keeps the best few negatives per slot, and the slots from a window's
upper limit downwards, put together, hold all that the window can ask for. One pass
over the rows so serves all windows.

Vectors are compared in fixed point, so scores are integers, equal everywhere, and ties
are real ties. Anchors and rows meet in blocks: each task keeps one block of anchors and
streams its share of the rows past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.groups import runs
from cardwise.sources.storage import cut_lineage

ANCHORS = 16_384      # anchors a task holds at most, on average
ROWS = 16_384         # rows a task reads per block of anchors
CELLS = 1_000_000     # scores computed at a time
LARGEST = 1 << 53     # scores are exact up to here and count as this beyond
NAMELESS = (1 << 63) - 1

MET = "key long, anchor_id long, slot int, id long, score long"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def fixed_point(part: pa.RecordBatch, scale: int) -> np.ndarray:
    """floor(scale * x) of all components of a batch of vectors of equal length."""
    column = part.column("vector")
    with np.errstate(over="ignore"):
        x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(x, -1e150, 1e150).reshape(len(column), -1) if len(x) else np.zeros((len(column), 0))


class Best:
    """The k best rows in every slot of every anchor of one task.

    Slot s of an anchor takes scores above floors[s] up to tops[s]. Rows come in the
    order of their ids, so a later row must beat the last place of a full slot.
    """

    def __init__(self, anchors: list[pa.RecordBatch], k: int, same_label: bool, scale: int):
        self.k, self.same, self.scale = k, same_label, scale
        self.vectors = np.concatenate([fixed_point(a, scale) for a in anchors])
        self.key, self.ids, self.labels = (
            np.concatenate([a.column(c).to_numpy() for a in anchors]) for c in ("key", "id", "label"))
        tops = [x for a in anchors for x in a.column("tops").to_pylist()]
        floors = [x for a in anchors for x in a.column("floors").to_pylist()]
        self.slots = max(len(x) for x in tops)
        self.tops, self.floors = (np.full((self.slots, len(tops)), np.inf) for _ in range(2))  # unused slots take nothing
        for i, (top, floor) in enumerate(zip(tops, floors)):
            self.tops[:len(top), i], self.floors[:len(top), i] = top, floor
        self.best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # place, score, id
        self.waiting, self.n_waiting = [], 0

    def offer(self, rows: pa.RecordBatch) -> None:
        vectors, ids, labels = fixed_point(rows, self.scale), rows.column("id").to_numpy(), rows.column("label").to_numpy()
        step = max(1, CELLS // len(self.key))
        for lo in range(0, len(ids), step):
            part = slice(lo, lo + step)
            scores = np.clip(vectors[part] @ self.vectors.T, -LARGEST, LARGEST)
            wanted = ((labels[part, None] == self.labels) == self.same) & (ids[part, None] != self.ids)
            for s in range(self.slots):
                row, anchor = np.nonzero(wanted & (scores > self.floors[s]) & (scores <= self.tops[s]))
                if len(row):
                    self.waiting.append((anchor * self.slots + s, scores[row, anchor], ids[part][row]))
                    self.n_waiting += len(row)
            if self.n_waiting > max(CELLS, len(self.best[0])):
                self._settle()

    def _settle(self) -> None:
        """Merge what waits into the best, and raise the floors of the full slots."""
        place, score, ids = (np.concatenate(x) for x in zip(self.best, *self.waiting))
        order = np.lexsort((ids, -score, place))
        place, score, ids = place[order], score[order], ids[order]
        new = np.ones(len(place), bool)  # a repeated row counts once
        new[1:] = (place[1:] != place[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        place, score, ids = place[new], score[new], ids[new]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.k - 1
        anchor, slot = np.divmod(place[last], self.slots)
        self.floors[slot, anchor] = score[last]
        self.best = [x[rank < self.k] for x in (place, score, ids)]
        self.waiting, self.n_waiting = [], 0

    def result(self) -> pa.RecordBatch:
        if self.waiting:
            self._settle()
        place, score, ids = self.best
        anchor, slot = np.divmod(place, self.slots)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.key[anchor]), pa.array(self.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(ids),
             pa.array(score.astype(np.int64))], ["key", "anchor_id", "slot", "id", "score"])


def _meet(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """The k best rows in every slot (floors, tops) of every anchor."""
    n_anchors, n_rows = anchors.count(), rows.count()
    blocks = max(1, -(-n_anchors // ANCHORS))
    parts = max(1, -(-n_rows // (ROWS * blocks)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, waiting, best = None, [], None
        for (key, own), part in runs(batches, "task", "own"):
            if key != task:
                if best:
                    yield best.result()
                task, waiting, best = key, [], None
            if own:
                waiting.append(part)
            elif waiting:
                best = best or Best(waiting, k, same_label, scale)
                best.offer(part)
        if best:
            yield best.result()

    def spread(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = anchors.withColumn("block", spread("key", blocks)).withColumn("part", every(parts)).withColumn("own", F.lit(True))
    others = rows.withColumn("part", spread("id", parts)).withColumn("block", every(blocks)).withColumn("own", F.lit(False))
    both = own.unionByName(others, allowMissingColumns=True).withColumn("task", F.xxhash64(F.size("vector"), "block", "part"))
    met = (both.drop("block", "part").repartition("task").sortWithinPartitions("task", F.desc("own"), "id")
           .mapInArrow(search, MET))
    order = Window.partitionBy("key", "slot").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The best negatives of every anchor inside a window below each of its positives.

    ``embeddings`` has vec_id long, label and embedding; ``is_anchor`` is a condition on
    them. The score of two rows is the inner product of their vectors, each component x
    taken as floor(scale * x). An anchor's positives are its best other rows with its
    label. For each of them the result lists the best rows of other labels that score from
    ``low`` to ``high`` percent of what the positive does: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score. Higher scores come first,
    equal ones by vec_id. A positive without such rows is not listed.

    Rows without a label, without a vector or with a component that is null or not finite
    take no part. Vectors of different lengths never meet. A repeated row counts once. A
    row without a vec_id can be a positive or a negative, and comes last among ties. Scores
    beyond 2**53 count as 2**53.
    """
    named = F.coalesce(F.col("vec_id").cast("long"), F.lit(NAMELESS))
    good = embeddings.filter(F.col("label").isNotNull() & finite(F.col("embedding")))
    columns = [named.alias("id"), F.xxhash64("label").alias("label"), F.col("embedding").alias("vector")]
    rows = good.select(*columns)
    anchors = cut_lineage(good.filter(is_anchor).select(*columns).withColumn("key", F.xxhash64("id", "label", "vector"))
                          .dropDuplicates(["key"]))
    everything = anchors.withColumns({"floors": F.array(F.lit(float("-inf"))), "tops": F.array(F.lit(float("inf")))})
    best = _meet(everything, rows, positives, True, scale)
    # 100 * negative lies from low * positive to high * positive
    least, most = F.col("score") * low, F.col("score") * high
    windows = cut_lineage(best.select(
        "key", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        ((least + F.pmod(-least, F.lit(100))) / 100).cast("long").alias("low"),
        ((most - F.pmod(most, F.lit(100))) / 100).cast("long").alias("high")).filter("low <= high"))
    slots = windows.groupBy("key").agg(
        F.sort_array(F.collect_set("high"), asc=False).alias("tops"), F.collect_list(F.struct("low", "high")).alias("asked"))
    floors = F.transform("tops", lambda top, i: F.greatest(  # down to the next slot, or as far as any window reaches
        F.get("tops", i + 1), F.array_min(F.transform(F.filter("asked", lambda w: w["high"] >= top), lambda w: w["low"])) - 1))
    asking = anchors.join(slots.select("key", floors.cast("array<double>").alias("floors"),
                                       F.col("tops").cast("array<double>").alias("tops")), "key")
    found = _meet(asking, rows, negatives, False, scale).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found"))
    inside = F.filter("found", lambda x: (-x["below"] <= F.col("high")) & (-x["below"] >= F.col("low")))
    listed = windows.join(found, "key").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("rank", "negative"))

    def name(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(NAMELESS))

    return listed.select(
        name("anchor_id").alias("anchor_id"), name("positive_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        name("negative.id").alias("negative_id"), "positive_score", (-F.col("negative.below")).alias("negative_score"))
