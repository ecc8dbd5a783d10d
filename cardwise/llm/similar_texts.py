"""Similarity join of texts on word shingles by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. Candidates come from a chosen-path join: in every
run the texts are split again and again by tokens that they share, each node of
the recursion sampling which tokens to split by, until the buckets are small;
small buckets are compared by brute force. The number of runs follows from the
recall wanted for pairs right at the threshold.

The tokens are the places of a MinHash sketch, so a text takes part with 64 tokens
however long it is. Candidates only group texts; every link that is reported was
verified on the full shingle sets, all pairs within a group, so the links of a
group are complete. Texts with the same words are one class throughout: a text
copied a million times is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.components import connected_components, linked_groups, local_roots
from cardwise.llm.frames import ROW, join_counted, number_rows
from cardwise.llm.groups import whole_groups
from cardwise.llm.text import Words, mix, shingles, slices
from cardwise.sources.storage import cut_lineage, fresh_path, frees_shuffles

SKETCH = 64
BUCKET = 64          # buckets up to this many texts are compared by brute force
DEPTH = 5            # splits after which a bucket can only hold near-identical texts
BLOCK_TEXTS = 2048   # larger groups are compared in pairs of blocks
BLOCK_SHINGLES = 2_000_000
SLACK = 0.15         # three standard deviations of a sketch's estimate

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for_recall(recall: float, threshold: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a bucket with this probability.

    A node splits by one token, and in a share of the nodes by two, so that a pair
    at the threshold shares one child on average.
    """
    two, survives = 1 / threshold - 1, 1.0
    for _ in range(depth):
        shared = threshold * survives
        survives = (1 - two) * shared + two * (1 - (1 - shared) ** 2)
    return ceil(log(1 - recall) / log(1 - survives))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """row, doc_id, text -> row, doc_id, word count, a 128-bit key of the word sequence, sketch."""
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            words = Words(texts)
            hashes, offsets = words.hashes(), words.offsets
            n = len(texts)
            place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + place * step))])
                    for step in (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))]
            keys = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            grams, first = shingles(hashes, offsets)
            sketch = np.zeros((n, SKETCH), np.uint32)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                low = (grams >> np.uint64(32)).astype(np.uint32)
                for i, seed in enumerate(_SEEDS):
                    mixed = low * np.uint32(seed & np.uint64(0xFFFFFFFF)) + np.uint32(seed >> np.uint64(32))
                    mixed ^= mixed >> np.uint32(15)
                    sketch[full, i] = np.minimum.reduceat(mixed * np.uint32(0x2C1B3C6D), first[full])
            rows = pa.array([x.tobytes() for x in sketch], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(start, n), batch.column("doc_id").slice(start, n), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(keys[0]), pa.array(keys[1]), rows], ["row", "doc_id", "n_words", "key1", "key2", "sketch"])


def _children(run: np.ndarray, path: np.ndarray, sketch: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and new paths after splitting each node by its one or two sampled tokens."""
    node = mix(path ^ mix(run.astype(np.uint64) + np.uint64(77)))
    rows, paths = [], []
    for i in range(2):
        chosen = mix(node + np.uint64(i + 1))
        at = np.arange(len(path)) if i == 0 else np.flatnonzero(node < np.uint64((1 / threshold - 1) * 2 ** 63) * np.uint64(2))
        token = (chosen[at] >> np.uint64(20)) % np.uint64(SKETCH)
        value = sketch[at, token.astype(np.int64)].astype(np.uint64)
        rows.append(at)
        paths.append(mix(mix(node[at] + token + np.uint64(1)) ^ value))
    return np.concatenate(rows), np.concatenate(paths)


def _split(runs: int, threshold: float, first: bool):
    """Arrow function: one more split of every (run, path) node a text lies in."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            n = len(sketch)
            at = np.arange(n)
            if first:
                at = np.repeat(at, runs)
                run, path = np.tile(np.arange(runs), n), np.zeros(n * runs, np.uint64)
            else:
                run, path = batch.column("run").to_numpy(), batch.column("path").to_numpy().view(np.uint64)
            rows, paths = _children(run, path, sketch[at], threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at[rows])), pa.array(run[rows], pa.int64()), pa.array(paths.view(np.int64))],
                ["id", "run", "path"])
    return split


def _compare_buckets(least: float):
    """Arrow function: brute force in sorted buckets; links texts to the first like them.

    Small buckets are compared side by side. In a large one each text that is reached only
    looks at those not reached yet, so a bucket of copies takes one step per text.
    """
    def spread(sketch: np.ndarray) -> np.ndarray:
        root, waiting = np.arange(len(sketch)), np.arange(len(sketch))
        while len(waiting):
            first, waiting = waiting[0], waiting[1:]
            reached = [first]
            while reached and len(waiting):
                alike = np.mean(sketch[waiting] == sketch[reached.pop()], axis=1) >= least
                root[waiting[alike]] = first
                reached.extend(waiting[alike])
                waiting = waiting[~alike]
        return root

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, ids = table.column("bucket").to_numpy(), table.column("id").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            left, right, n = [], [], len(ids)
            begin, last = np.searchsorted(bucket, bucket), np.searchsorted(bucket, bucket, "right")
            large = last - begin > BUCKET
            for lo in np.unique(begin[large]):
                own = spread(sketch[lo:last[lo]]) + lo
                left.append(own)
                right.append(np.arange(lo, last[lo]))
            at, shift = np.flatnonzero(~large), 1
            while len(at := at[at + shift < last[at]]):
                for part in np.array_split(at, len(at) // 20_000 + 1):
                    alike = np.mean(sketch[part] == sketch[part + shift], axis=1) >= least
                    left.append(part[alike])
                    right.append(part[alike] + shift)
                shift += 1
            a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
            root = local_roots(a, b, n)
            linked = np.flatnonzero(root != np.arange(n))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return compare


def _candidates(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) that tie together all classes (id, sketch) whose sketches look alike."""
    runs, found = runs_for_recall(recall, threshold), None
    kind = "id long, run long, path long"
    nodes = classes.mapInArrow(_split(runs, threshold, True), kind)
    for depth in range(1, DEPTH + 1):
        nodes = cut_lineage(nodes)
        sizes = nodes.groupBy("run", "path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        done = F.lit(True) if depth == DEPTH else F.col("n") <= BUCKET
        # a bucket that stays large holds texts that agree on every token: pairs of blocks share the work
        blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        small = (join_counted(nodes, sizes.filter(done), ["run", "path"]).join(classes, "id").withColumn("blocks", blocks)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("id", "sketch", F.xxhash64("run", "path", F.least(own, F.col("other")),
                                                    F.greatest(own, F.col("other"))).alias("bucket")))
        links = (small.repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_compare_buckets(threshold - SLACK), "a long, b long").distinct())
        found = cut_lineage(links if found is None else found.union(links))
        # asked of the sizes alone, so that the texts of large buckets are joined once
        large = sizes.filter(~done)
        if depth == DEPTH or large.isEmpty():
            return found
        nodes = join_counted(nodes, large, ["run", "path"]).join(classes, "id").select(
            "id", "run", "path", "sketch").mapInArrow(_split(runs, threshold, False), kind)
    return found


def _verify(threshold: float):
    """Arrow function: all pairs within a group on full shingle sets.

    Gives, per text, the rows behind the texts linked to it and the first such text.
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 256):
            task = table.column("task").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(task[1:] != task[:-1]) + 1, [len(task)]])
            grams, first = [], [0]
            for _, texts in slices(table.column("text").combine_chunks()):
                words = Words(texts)
                g, f = shingles(words.hashes(), words.offsets)
                first.extend(first[-1] + f[1:])
                grams.append(g)
            grams, first = np.concatenate(grams), np.array(first)
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            side, cross = table.column("side").to_numpy(), table.column("across").to_numpy()
            out = [[], [], []]
            for lo, hi in zip(edges[:-1], edges[1:]):
                alike = _jaccard(grams[first[lo]:first[hi]], first[lo:hi + 1] - first[lo]) >= threshold
                np.fill_diagonal(alike, False)
                if cross[lo]:  # two blocks: links inside either of them are counted elsewhere
                    alike &= side[lo:hi, None] != side[None, lo:hi]
                out[0].append(ids[lo:hi])
                out[1].append(np.concatenate([part @ copies[lo:hi] for part in np.array_split(alike, len(alike) // 64 + 1)]))
                out[2].append(ids[lo:hi][linked_groups(alike)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in out],
                                             ["id", "links", "root"])
    return verify


def _jaccard(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Similarity of every two shingle sets; grams of set i start at first[i]."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((row, grams))
    row, grams = row[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    row, grams = row[new], grams[new]
    size = np.bincount(row, minlength=n).astype(np.float32)
    _, token, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[token] > 1  # shingles of one text only never meet
    row, token = row[shared], token[shared]
    common, width = np.zeros((n, n), np.float32), max(64, 2_000_000 // max(n, 1))
    if len(token):
        token = np.unique(token, return_inverse=True)[1]
        cuts = np.searchsorted(token, np.arange(0, token[-1] + width + 1, width))
        for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            has = np.zeros((n, min(width, token[-1] + 1 - i * width)), np.float32)
            has[row[lo:hi], token[lo:hi] - i * width] = 1
            for part in range(0, n, 256):  # the whole product would take as much as ``common``
                common[part:part + 256] += has[part:part + 256] @ has.T
    for i in range(n):  # row by row, so that the matrix is held once
        common[i] /= np.maximum(size[i] + size - common[i], 1)
    return common


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Links between the texts of docs (doc_id long, text), one row per row of docs.

    Returns doc_id, class_id (smallest doc_id with the same words), n_links (other
    rows linked directly), component_id (smallest doc_id reachable by links) and kept,
    true for one row of every component: the one with the smallest doc_id. Texts that
    are null or have no word link with nothing and each stand alone. Texts with fewer
    than five words count as one shingle. Rows with a null or repeated doc_id are
    compared like all others; a null is only kept where no linked row has a doc_id.
    """
    rows = number_rows(docs.select("doc_id", "text")).select("row", f"{ROW}.*")
    return similar_rows(rows, threshold, recall).drop("row")


@frees_shuffles
def similar_rows(rows: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """:func:`similar_texts` for stored rows (row, doc_id, text) whose row is unique; keeps row."""
    spark = rows.sparkSession
    path = fresh_path(spark, "sketches")
    rows.select("row", "doc_id", "text").mapInArrow(
        _sketches, "row long, doc_id long, n_words long, key1 long, key2 long, sketch binary").write.parquet(path)
    stored = spark.read.parquet(path)
    texts = stored.filter("n_words > 0")
    # first: which row of the class stays, if the class does
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    classes = cut_lineage(texts.groupBy("key1", "key2").agg(
        F.min("row").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n_words").alias("n_words"),
        F.min(first).alias("first")))
    heads = texts.select(F.col("row").alias("id"), "sketch").join(classes.select("id"), "id")
    groups = connected_components(_candidates(heads, threshold, recall))
    # groups are compared whole, or in pairs of blocks if they are too large for one task
    members = cut_lineage(groups.join(classes.drop("first"), "id"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own, other = F.col("side"), F.col("other")
    tasks = cut_lineage(
        join_counted(members, sizes, ["component"])
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "copies", "side", (own != other).alias("across"),
                F.xxhash64("component", F.least(own, other), F.greatest(own, other)).alias("task")))
    wanted = rows.select(F.col("row").alias("id"), "text")
    compared = cut_lineage(
        wanted.join(tasks, "id").repartition("task").sortWithinPartitions("task")
        .mapInArrow(_verify(threshold), "id long, links long, root long"))
    linked = compared.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = cut_lineage(classes.join(linked, "id", "left").join(parts, "id", "left").select(
        "key1", "key2", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    heads = found.groupBy("component").agg(F.min("first").alias("head"), F.count(F.lit(1)).alias("n"))
    found = join_counted(found, heads, ["component"]).select(
        "key1", "key2", F.col("first.doc_id").alias("class_id"), "n_links", "head")
    alone = F.col("head").isNull()
    return stored.select("row", "doc_id", F.when(F.col("n_words") > 0, F.col("key1")).alias("key1"), "key2").join(
        found, ["key1", "key2"], "left").select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        (alone | (F.col("head.row") == F.col("row"))).alias("kept"))
