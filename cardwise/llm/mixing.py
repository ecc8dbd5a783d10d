"""Mixing sources to target weights by splitting exact block quotas.

Every source is cut into blocks of documents by a hash of their ids, about as many
words each and never more blocks than one task can deal. Its target says how many
words the mix takes from it: whole passes over the source, then some further blocks,
and single documents of one last block.

The blocks to draw are dealt to the output shards by a splitting tree. At the
root lie the quotas of all sources, one ticket per block. Every node gives a
random half of its tickets to each child, so the quotas of a child follow the
multivariate hypergeometric distribution and always add up to those of the
parent. At the leaves each shard holds its quota of every source and draws that
many blocks, disjoint from those of all other shards, from the source's permuted
block order. Documents are then shuffled inside their shard.

Only DataFrame functions are used. Everything depends on hashes of ids and the
seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.frames import broadcast_if_small, pack, unpack
from cardwise.sources.storage import cut_lineage

BLOCK_WORDS = 250_000
MOST_BLOCKS = 100_000   # besides one per source; blocks of a very large corpus are longer instead
MAX_REPEATS = 3.0
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add target to a table of sources (source, source_size, weight).

    The targets add up to all sizes together, shared by weight. A target stops at
    max_repeats times the size of its source; the excess goes to the others by
    weight until none is above. Ordering the sources by how soon they hit their
    cap turns that repetition into running sums.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shared = sources.withColumn("_level", left / weight_left).withColumn("_cap", cap)
    # once a source stays below its cap, so do all later ones, at the same level
    open_ = F.col("_level") * F.col("weight") < F.col("_cap")
    level = F.min(F.when(open_, F.struct(F.col("_cap") / F.col("weight"), F.col("_level")))).over(everything)
    target = F.when(level.isNull(), F.col("_cap")).otherwise(
        F.least(F.col("_cap"), level.getField("_level") * F.col("weight")))
    return shared.select(*sources.columns, target.cast("double").alias("target"))


def weights_by_rank(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add weight: the given ones in turn over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int")))


def _deal(blocks: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Deal block draws (sid, block, draws) to shards: sid, block and shards, a (copy, shard) array."""
    drawn = (blocks.select("sid", "block", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("copy"))
             .withColumn("place", F.row_number().over(Window.partitionBy("sid").orderBy("copy", "block"))))
    # tickets know only their source; which blocks a shard gets follows from the leaf quotas
    tickets = drawn.select("sid", F.xxhash64("sid", "place", F.lit(seed)).alias("h"),
                           F.lit(0).alias("node"), F.lit(n_shards).alias("width"))
    for level in range((n_shards - 1).bit_length()):
        order = Window.partitionBy("node").orderBy(F.xxhash64("h", F.lit(level)), "h")
        half = F.floor(F.col("width") / 2).cast("int")
        share = F.count(F.lit(1)).over(Window.partitionBy("node")) * half / F.col("width")
        left = (F.row_number().over(order) <= F.round(share)) | (F.col("width") == 1)
        tickets = tickets.select("sid", "h", "node", "width", half.alias("half"), left.alias("left")).select(
            "sid", "h", (F.col("node") + F.when(F.col("left"), 0).otherwise(F.col("half"))).alias("node"),
            F.when(F.col("width") == 1, 1).when(F.col("left"), F.col("half"))
            .otherwise(F.col("width") - F.col("half")).alias("width"))
    quotas = tickets.groupBy("sid", F.col("node").alias("shard")).agg(F.count(F.lit(1)).alias("quota"))
    last = F.sum("quota").over(Window.partitionBy("sid").orderBy("shard"))
    ranges = quotas.withColumn("last", last).select(
        "sid", "shard", F.explode(F.sequence(F.col("last") - F.col("quota") + 1, F.col("last"))).alias("place"))
    return (drawn.join(ranges, ["sid", "place"]).groupBy("sid", "block")
            .agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("shards")))


def _last_documents(docs: DataFrame, rounds: int = 4) -> DataFrame:
    """Documents to take from the blocks where a target ends, as cuts (size, h) per block.

    Documents are taken in random order while they fit. Where a long one does not
    fit any more, further rounds fill the gap with ones of at most half its
    length. A document is in if any cut is at or above both its size and its hash.
    """
    block = Window.partitionBy("sid", "block")
    order = block.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    docs = docs.withColumns({"taken": F.lit(False), "gap": F.col("rest")})
    cuts = []
    for i in range(rounds):
        most = F.col("gap") / 2 if i else F.lit(float("inf"))
        docs = docs.withColumn("most", most).withColumn(
            "open", ~F.col("taken") & (F.col("size") <= F.col("most")))
        docs = docs.withColumn("new", F.col("open") & (
            F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).over(order) <= F.col("gap")))
        docs = docs.withColumns({f"size{i}": F.col("most"), f"h{i}": F.when(F.col("new"), F.col("h"))})
        docs = docs.withColumn("taken", F.col("taken") | F.col("new")).withColumn(
            "gap", F.col("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).over(block))
        cuts.append(F.struct(F.max(f"size{i}").alias("size"), F.max(f"h{i}").alias("h")))
    return docs.groupBy("sid", "block").agg(F.array(*cuts).alias("cuts"))


def _block_plan(sizes: DataFrame, sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """What the mix takes of each block: sid, block, passes, shards, and cuts, which
    documents the final pass takes (null: all of the block)."""
    tagged = (sizes.join(broadcast_if_small(sources), sizes["source"].eqNullSafe(sources["_source"]))
              .select("sid", F.pmod("h", F.col("n_blocks")).alias("block"), "h", "size", "source_size", "target"))
    # the block number is a hash of the id, so the order of the blocks is a random one
    before = Window.partitionBy("sid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    blocks = (tagged.groupBy("sid", "block", "source_size", "target").agg(F.sum("size").alias("words"))
              .withColumn("passes", passes)
              .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")
                          - F.coalesce(F.sum("words").over(before), F.lit(0))))
    blocks = cut_lineage(blocks.select("sid", "block", "passes", "rest", "words", (
        F.col("passes") + F.when(F.col("rest") > 0, 1).otherwise(0)).alias("draws")).filter("draws > 0"))
    # a target mostly ends inside a block, which then gives its documents only up to there
    ends = blocks.filter("rest > 0 AND rest < words").select("sid", "block", "rest")
    cuts = _last_documents(tagged.join(broadcast_if_small(ends), ["sid", "block"]))
    return cut_lineage(blocks.select("sid", "block", "passes").join(_deal(blocks, n_shards, seed), ["sid", "block"])
                       .join(cuts, ["sid", "block"], "left"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), n_shards: int = 16,
                block_words: int = BLOCK_WORDS, max_repeats: float = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """All rows and columns of docs with size, source_size, target and draws.

    draws lists the places of the row in the mix as (copy, shard, position); it is
    empty for rows that the mix leaves out. :func:`draw` gives the mix itself.
    Null texts have size 0; a null source is a source of its own. Repeated rows
    are taken or left together.
    """
    h = F.xxhash64("doc_id", F.lit(seed))
    sizes = cut_lineage(docs.select("source", h.alias("h"), word_count(F.col("text")).alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    block = F.greatest(F.lit(block_words), F.sum("source_size").over(Window.partitionBy()) / MOST_BLOCKS)
    sources = cut_lineage(source_targets(weights_by_rank(totals, weights), max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.row_number().over(Window.orderBy("source")).alias("sid"),
        F.ceil(F.greatest("source_size", F.lit(1)) / block).alias("n_blocks")))
    plan = broadcast_if_small(_block_plan(sizes, sources, n_shards, seed))
    rows = pack(docs, source=F.col("source"), size=word_count(F.col("text")), h=h)
    placed = (rows.join(broadcast_if_small(sources), rows["source"].eqNullSafe(sources["_source"]))
              .withColumn("block", F.pmod("h", F.col("n_blocks"))).join(plan, ["sid", "block"], "left"))
    in_last = F.col("cuts").isNull() | F.exists("cuts", lambda c: F.coalesce(
        (F.col("size") <= c["size"]) & (F.col("h") <= c["h"]), F.lit(False)))
    taken = F.filter(F.coalesce(F.col("shards"), F.array().cast("array<struct<copy:int,shard:int>>")),
                     lambda s: (s["copy"] < F.col("passes")) | in_last)
    draws = F.transform(taken, lambda s: F.struct(s["copy"].alias("copy"), s["shard"].alias("shard"),
                                                  F.xxhash64(F.col("h"), s["copy"]).alias("position")))
    return unpack(placed, docs.columns, size=F.col("size"), source_size=F.col("source_size"),
                  target=F.col("target"), draws=draws)


def draw(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: one row per draw, shuffled within its shard.

    Every partition holds a random part of each shard, in the order of random
    positions, so all of them are about as large however many there are.
    """
    rows = mixed.select(*columns, F.explode("draws").alias("_draw"))
    return (rows.repartition("_draw.shard", "_draw.position")
            .sortWithinPartitions("_draw.shard", "_draw.position").drop("_draw"))
