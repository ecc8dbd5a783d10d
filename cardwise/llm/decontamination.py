"""Benchmark passages inside documents, by SimHash over item-sized windows.

For every benchmark item, windows of its length in words slide over the documents.
Each window gets a 64-bit SimHash of its five-word shingles, weighted by how often
they occur in it. Fingerprints are cut into eight blocks, and the items are indexed
under each block and all its neighbours at one bit: by the pigeonhole principle
that finds every item within 15 bits of a window. Candidates are then verified by
the exact weighted Jaccard similarity of their shingles.

Windows that cannot reach the threshold are never fingerprinted. A similar window
shares most of its shingles with the item, so looking up the shingles at every few
words among those of the benchmark rules out nearly all documents in one pass
without losing a match.

Only DataFrame functions are used.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import broadcast_if_small, words
from cardwise.sources.storage import cut_lineage

SHINGLE = 5
BLOCKS, BLOCK_BITS = 8, 8
RADIUS = 2 * BLOCKS - 1   # one block of eight then differs in at most one bit


def _shingle(w: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(w, start + j) for j in range(SHINGLE)])


def shingles_of(w: Column, step: int = 1) -> Column:
    """Hashes of the runs of five words that start at every ``step``-th word.

    Fewer words give one shingle of all of them, none give none.
    """
    last = F.greatest(F.size(w) - SHINGLE, F.lit(0))
    return F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)), lambda i: _shingle(w, i)))


def _hashed_words(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def simhash(shingles: Column, most: int) -> Column:
    """Bit i is set if it is set in more than half of the shingles, repeats counted.

    All 64 bits are counted at once: plane k holds digit k of every count, and a
    shingle is added by carrying through the planes. ``most`` bounds the array size.
    """
    planes = range(most.bit_length())

    def add(counts: Column, s: Column) -> Column:
        carry, out = s, []
        for k in planes:
            digit = counts[f"c{k}"]
            out.append(digit.bitwiseXOR(carry).alias(f"c{k}"))
            carry = carry.bitwiseAND(digit)
        return F.struct(*out)

    def above_half(counts: Column) -> Column:
        half, more, even = F.floor(F.size(shingles) / 2), F.lit(0).cast("long"), F.lit(-1).cast("long")
        for k in reversed(planes):
            digit, limit = counts[f"c{k}"], -F.shiftright(half, k).bitwiseAND(F.lit(1))
            more = more.bitwiseOR(even.bitwiseAND(digit).bitwiseAND(F.bitwise_not(limit)))
            even = even.bitwiseAND(F.bitwise_not(digit.bitwiseXOR(limit)))
        return more

    zero = F.struct(*[F.lit(0).cast("long").alias(f"c{k}") for k in planes])
    return F.aggregate(shingles, zero, add, above_half)


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Shared over all shingles of two arrays, repeats counted."""
    def count(x: Column, s: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == s))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def _step(fewest: int, threshold: float) -> int:
    """Largest distance between looked-up shingles at which no similar window is missed.

    A window with m shingles, no longer than the item, lacks at most a share of
    (1 - t) / (1 + t) of them, and must then still have one at a looked-up place.
    """
    missing = (1 - threshold) / (1 + threshold)
    shortest = max(1, ceil(threshold * fewest))
    for step in range(6, 1, -1):
        if all(m // step > int(m * missing + 1e-9) for m in range(shortest, shortest + 100)):
            return step
    return 1


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, number of words, shingles of the items that have a word."""
    w = benchmark.select("item_id", _hashed_words(F.col("text")).alias("w"))
    return w.filter("size(w) > 0").select("item_id", F.size("w").alias("n"), shingles_of(F.col("w")).alias("item"))


def _starts(hits: Column, length: Column, total: Column, threshold: float) -> Column:
    """Starts of all windows of ``length`` shingles that hold enough of the sorted hits.

    A similar window shares at least 2t / (1 + t) of its shingles. One that is cut
    short by the end of the text, after ``total`` shingles, may have t of the item's.
    """
    def reaching(share: float, lowest: Column) -> Column:
        need = F.ceil(length * share - 1e-9).cast("int")

        def starts(p: Column, i: Column) -> Column:
            last = F.get(hits, i + need - 1)  # null where fewer hits are left
            low = F.greatest(lowest, last - length + 1)
            return F.when(last.isNotNull() & (low <= p), F.sequence(low, p))
        return F.flatten(F.filter(F.transform(hits, starts), lambda x: x.isNotNull()))
    cut_short = F.greatest(F.lit(0), total - length + 1)
    return F.array_distinct(F.concat(reaching(2 * threshold / (1 + threshold), F.lit(0)), reaching(threshold, cut_short)))


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start, n_words, similarity.

    One row per document and item with the best window: its first word (from 0),
    its length in words and its similarity, at least the threshold. Items and texts
    without a word match nothing; an item of fewer than five words is one shingle.
    Rows that repeat a doc_id are searched one by one and reported under that id;
    rows without a doc_id are not searched.
    """
    items = cut_lineage(_items(benchmark))
    shape = items.agg(F.min(F.size("item")), F.max(F.size("item"))).first()
    known = items.select("n", F.size("item").alias("m"), F.explode("item").alias("s")).distinct()
    step = _step(shape[0] or 1, threshold)
    known = broadcast_if_small(cut_lineage(known))
    named = docs.filter("doc_id IS NOT NULL").select("doc_id", _hashed_words(F.col("text")).alias("w"))
    # documents that hold a benchmark shingle at one of the looked-up places
    touched = cut_lineage(named.select("doc_id", F.explode(shingles_of(F.col("w"), step)).alias("s"))
                          .join(known, "s", "left_semi").select("doc_id").distinct())
    near = cut_lineage(named.join(broadcast_if_small(touched), "doc_id", "left_semi").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), shingles_of(F.col("w")).alias("s")))
    hits = (near.select("row", F.size("s").alias("total"), F.posexplode("s").alias("at", "s")).join(known, "s")
            .groupBy("row", "total", "n", "m").agg(F.sort_array(F.collect_list("at")).alias("hits")))
    starts = _starts(F.col("hits"), F.col("m"), F.col("total"), threshold)
    windows = (hits.select("row", "n", "m", F.explode(starts).alias("start"))
              .join(near, "row")
               .select("doc_id", "row", "n", "start", F.slice("s", F.col("start") + 1, F.col("m")).alias("window")))
    windows = cut_lineage(windows.withColumn("print", simhash(F.col("window"), shape[1] or 1)))
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftright("print", i * BLOCK_BITS).bitwiseAND(F.lit(255)).alias("value"))
                       for i in range(BLOCKS)])
    near_values = F.array(F.lit(0), *[F.lit(1 << b) for b in range(BLOCK_BITS)])
    index = (items.withColumn("print", simhash(F.col("item"), shape[1] or 1)).withColumn("b", F.explode(blocks))
             .select("item_id", "n", "item", F.col("print").alias("item_print"), F.col("b.block").alias("block"),
                     F.explode(F.transform(near_values, lambda x: x.bitwiseXOR(F.col("b.value")))).alias("value")))
    pairs = (windows.withColumn("b", F.explode(blocks)).withColumns({"block": F.col("b.block"), "value": F.col("b.value")})
             .join(broadcast_if_small(cut_lineage(index)), ["n", "block", "value"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .dropDuplicates(["row", "start", "n", "item_id"]))
    return (pairs.withColumn("similarity", weighted_jaccard(F.col("window"), F.col("item")))
            .filter(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id").agg(
                F.max(F.struct("similarity", (-F.col("start")).alias("from"), "n")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.from")).cast("long").alias("start"),
                    F.col("best.n").cast("long").alias("n_words"), "best.similarity"))
