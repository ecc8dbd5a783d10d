"""Conversations from trees of replies.

A message answers its parent; a message without one starts a tree. Every way from
a root to a leaf is a possible conversation. Iterated self-joins find them: each
round doubles how far up a message can see, so paths of any length are complete
after as many rounds as their length has binary digits. The branches of a tree are
ranked by the mean score of their messages, and each chosen path is formatted as
one conversation with a mask over what the assistant says.

The template marks turns with control strings. Where a text holds such a string, or
one that common tokenizers read as control, a backslash goes after its first
character; reading back takes it out again, so every text survives unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.sources.storage import cut_lineage

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"([<\[])(\\*)(\|(?:turn|says|end)\|>|/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(\|(?:turn|says|end)\|>|/?s>|/?INST\])")
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text as it was before :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """A flat table (conv_id, turn, role, text) as reply trees: each row answers the one before.

    Rows go by turn, null first, then by role and text, so repeated turns have a
    defined order. Gives tree, id, parent, role, text and a score of 0.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), at.alias("at"), "role", "text").select(
        "tree", F.concat_ws("/", "tree", "at").alias("id"),
        F.when(F.col("at") > 1, F.concat_ws("/", "tree", F.col("at") - 1)).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every tree: tree, branch, position and id.

    messages has tree, id, parent and score (null counts as 0). branch ranks the
    paths of a tree from 1 by mean score, ties by the id of the leaf; position counts
    from 1 at the root. A parent that is not in the tree makes its reply a root.
    Messages that reply in a circle have no root and are in no path. The messages with
    a null tree form one tree like any other.
    """
    # in a struct a null equals a null, so joins keep the messages with a null tree
    nodes = messages.select(F.struct("tree").alias("tree"), "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree", F.col("id").alias("parent")).distinct()
    known = nodes.join(parents.withColumn("there", F.lit(True)), ["tree", "parent"], "left")
    # up: the ancestor 2^k levels above; total and depth: of the messages below it
    state = cut_lineage(known.select("tree", "id", F.when(F.col("there"), F.col("parent")).alias("up"),
                                     F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")))
    leaves = nodes.join(nodes.select("tree", F.col("parent").alias("id")).distinct(), ["tree", "id"], "left_anti")
    # what still climbs after this many rounds would have more ancestors than there are messages
    jumps, rounds = [], state.count().bit_length()
    while len(jumps) < rounds and not (climbing := state.filter("up IS NOT NULL")).isEmpty():
        jumps.append(climbing.select("tree", "id", "up"))
        above = state.select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = climbing.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth"))
        state = cut_lineage(state.filter("up IS NULL").union(moved))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), "id"))
    done = state.filter("up IS NULL")
    path = cut_lineage(
        leaves.select("tree", "id").join(done, ["tree", "id"]).withColumn("branch", rank)
        .filter(F.col("branch") <= branches).select("tree", "branch", "id", F.col("depth").alias("position")))
    # all ancestors: any distance is a sum of the powers of two that the rounds have kept
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k], ["tree", "id"]).select(
            "tree", "branch", F.col("up").alias("id"), (F.col("position") - (1 << k)).alias("position"))
        path = cut_lineage(path.union(higher))
    return path.withColumn("tree", F.col("tree.tree"))


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Each path as one conversation: tree, branch, part, formatted and mask.

    mask lists the spans (start, stop) of formatted that the loss covers: what the
    assistant says. Null roles and texts are empty. A conversation is one row, part
    0; beyond about a million characters it goes on in further parts that never
    split a turn, so a task holds one part at a time. All parts of a path lie in
    order in one partition.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, part, text, mask, length = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"tree": path[0], "branch": path[1], "part": part, "formatted": "".join(text), "mask": mask}], kind)

        for batch in batches:
            for tree, branch, role, said in zip(*(batch.column(c).to_pylist() for c in ("tree", "branch", "role", "text"))):
                if path != (tree, branch) or length > PART_CHARS:
                    if path is not None:
                        yield row()
                    part = part + 1 if path == (tree, branch) else 0
                    path, text, mask, length = (tree, branch), [], [], 0
                head, body = f"{TURN}{escape(role or '')}{SAYS}", escape(said or "")
                if role == "assistant":
                    mask.append({"start": length + len(head), "stop": length + len(head) + len(body)})
                text += [head, body, END]
                length += len(head) + len(body) + len(END)
        if path is not None:
            yield row()

    tree = messages.schema["tree"].dataType.simpleString()
    kind = pa.schema([("tree", _arrow(tree)), ("branch", pa.int32()), ("part", pa.int32()), ("formatted", pa.string()),
                      ("mask", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
    said = messages.select(F.struct("tree").alias("tree"), "id", "role", "text")
    return (said.join(paths.withColumn("tree", F.struct("tree")), ["tree", "id"]).withColumn("tree", F.col("tree.tree"))
            .repartition("tree", "branch").sortWithinPartitions("tree", "branch", "position")
            .select("tree", "branch", "role", "text")
            .mapInArrow(formatted, f"tree {tree}, branch int, part int, formatted string, "
                                   "mask array<struct<start: bigint, stop: bigint>>"))


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the conversations as read from their formatted text, one row per path.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256 and
    loss_chars all text under the mask. Takes the result of :func:`format_paths`,
    whose parts are in order.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = None, None
        for batch in batches:
            for r in batch.to_pylist():
                if path != (r["tree"], r["branch"]):
                    if path is not None:
                        yield row(path, out)
                    path, out = (r["tree"], r["branch"]), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in _TURNS.findall(r["formatted"]):
                    out[0] += 1
                    out[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in r["mask"]:
                    text = unescape(r["formatted"][span["start"]:span["stop"]])
                    out[2] += len(text)
                    out[3].update(text.encode())
                out[4] += len(r["formatted"])
        if path is not None:
            yield row(path, out)

    def row(path: tuple, out: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(names, (*path, out[0], out[1].hexdigest(), out[2], out[3].hexdigest(), out[4])))], kind)

    names = ["tree", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    tree = formatted.schema["tree"].dataType.simpleString()
    kind = pa.schema(list(zip(names, [_arrow(tree), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))
    return formatted.mapInArrow(digests, f"tree {tree}, branch int, n_turns long, turns_sha256 string, "
                                         "loss_chars long, loss_sha256 string, formatted_chars long")
