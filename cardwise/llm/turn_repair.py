"""Repair of conversations whose turns are damaged, by a generalised LR parser.

A sound conversation is nothing, or an optional system turn and then pairs of a user and
an assistant turn. Damaged ones are parsed all the same: every message can be kept, given
another role or deleted, and missing turns can be inserted, each at a cost. The parser
follows all cheapest edits at once on stacks that share their lower parts. Stacks with
equal tops can go on in the same ways, so only the one with the cheapest edits so far
stays, and there are never more than five.

Long conversations are cut into segments. Each segment is parsed from every top that it
may start with, tasks share the segments, and a short walk over their results finds the
cheapest way through the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.frames import broadcast_if_small
from cardwise.operators.ordering import number_in_order
from cardwise.sources.storage import cut_lineage

SEGMENT = 4096
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# Parser of the grammar
#   conversation: nothing | turns | s turns
#   turns:        u a | turns u a
# States: 0 start, 1 after s, 2 u, 3 u a, 4 turns, 5 turns u, 6 turns u a.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
REDUCE = {3: 2, 6: 3}   # symbols that become turns
TURNS = 4
ENDS = {0, TURNS}

Stack = tuple           # (state, stack below)


@cache
def shift(stack: Stack, symbol: str) -> Stack | None:
    """The stack after a role, or None where the grammar does not allow it."""
    state = SHIFT[stack[0]].get(symbol)
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (TURNS, stack)
    return stack


def _stack(symbols: str) -> Stack:
    stack = (0, None)
    for symbol in symbols:
        stack = shift(stack, symbol)
    return stack


STARTS = {stack[0]: stack for stack in map(_stack, ("", "s", "u", "ua", "uau"))}


def next_role(stack: Stack) -> str:
    """The one of user and assistant that the grammar allows next."""
    return next(symbol for symbol in ROLES if shift(stack, symbol))


@cache
def edits(stack: Stack, initial: str, fault: str) -> list[tuple[int, str, Stack]]:
    """Cheapest ways to take one message: cost, letters of the edits, stack after them.

    fault is ``x`` for a message that must go, ``~`` for a truncated one, else ``.``.
    """
    found = {}
    for n in range(3):  # insertions before the message; more than two lead nowhere new
        ways = [(DELETE, "D", stack)]
        if fault != "x":
            extra = TRUNCATED if fault == "~" else 0
            ways += [(KEEP + extra, "K", shift(stack, initial)), (REROLE + extra, "R", shift(stack, next_role(stack)))]
        for cost, letter, after in ways:
            way = (n * INSERT + cost, "I" * n + letter, after)
            if after and way[:2] < found.get(after[0], (float("inf"),))[:2]:
                found[after[0]] = way
        stack = shift(stack, next_role(stack))
    return list(found.values())


def closing(state: int) -> str:
    """Insertions that complete a conversation which stops in this state."""
    stack, letters = STARTS[state], ""
    while stack[0] not in ENDS:
        stack, letters = shift(stack, next_role(stack)), letters + "I"
    return letters


@lru_cache(2_000)
def parse(initials: str, faults: str, start: int) -> list[tuple[int, int, int, int, str]]:
    """Cheapest edits of a segment from one start state to every state it can end in.

    Gives (start, end, cost, rank, letters); rank orders the letters of all ends. Equal
    costs are decided by the letters. Each history ends with a message, and none is the
    beginning of another one, so their order never changes as they grow.
    """
    tops = [(0, 0, STARTS[start], None)]  # cost, rank, stack, history
    for initial, fault in zip(initials, faults):
        met = {}
        for cost, rank, stack, history in tops:
            for more, letters, after in edits(stack, initial, fault):
                way = (cost + more, rank, letters, after, history)
                if after[0] not in met or way[:3] < met[after[0]][:3]:
                    met[after[0]] = way
        order = sorted(met.values(), key=lambda way: way[1:3])
        tops = [(cost, i, after, (history, letters)) for i, (cost, _, letters, after, history) in enumerate(order)]
    ends = []
    for cost, rank, stack, history in tops:
        letters = []
        while history:
            history, last = history
            letters.append(last)
        ends.append((start, stack[0], cost, rank, "".join(reversed(letters))))
    return ends


def through(segments: list[list[tuple[int, int, int, int]]]) -> tuple[int, list[int], str]:
    """Cheapest way through all segments of a conversation, from their (start, end, cost, rank).

    Gives the cost, the entry chosen in every segment, and the insertions at the end.
    """
    tops = {0: (0, 0, None)}  # state: cost, rank, entries so far
    for ends in segments:
        met = {}
        for i, (start, end, more, rank_inside) in enumerate(ends):
            if start in tops:
                cost, rank, entries = tops[start]
                way = (cost + more, rank, rank_inside, (entries, i))
                if end not in met or way[:3] < met[end][:3]:
                    met[end] = way
        order = sorted(met.items(), key=lambda item: item[1][1:3])
        tops = {end: (way[0], i, way[3]) for i, (end, way) in enumerate(order)}
    cost, _, state = min((cost + INSERT * len(closing(state)), rank, state) for state, (cost, rank, _) in tops.items())
    entries, chosen = tops[state][2], []
    while entries:
        entries, i = entries
        chosen.append(i)
    return cost, chosen[::-1], closing(state)


def replay(initials: str, start: int, letters: str) -> list[tuple[int | None, str | None]]:
    """Messages of a repaired segment: which one it was (None: inserted) and its new role (None: its own)."""
    stack, at, out = STARTS[start], 0, []
    for letter in letters:
        if letter != "D":
            role = initials[at] if letter == "K" else next_role(stack)
            stack = shift(stack, role)
            out.append((None if letter == "I" else at, None if letter == "K" else ROLES[role]))
        at += letter != "I"
    return out


ENDINGS = "array<struct<start: int, end: int, cost: bigint, rank: int, letters: string>>"
_ENDINGS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()),
                               ("letters", pa.string())]))


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what each segment can end in, and its neighbours that are no legal pair."""
    for batch in batches:
        segments, initials, faults = (batch.column(c).to_pylist() for c in ("segment", "initials", "faults"))
        ends = [[dict(zip(("start", "end", "cost", "rank", "letters"), end))
                 for start in (STARTS if segment else (0,)) for end in parse(i, f, start)]
                for segment, i, f in zip(segments, initials, faults)]
        illegal = [sum(a + b not in LEGAL for a, b in zip(i, i[1:])) for i in initials]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("talk", "segment", "initials")), pa.array(ends, _ENDINGS), pa.array(illegal, pa.int64())],
            ["talk", "segment", "initials", "ends", "illegal"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost of every conversation and the entries to take from its segments."""
    kind = pa.list_(pa.struct([("segment", pa.int64()), ("entry", pa.int32()), ("closing", pa.string())]))
    for batch in batches:
        costs, pieces, illegal = [], [], []
        for parts in batch.column("parts").to_pylist():
            cost, chosen, end = through([[tuple(e.values()) for e in p["ends"]] for p in parts])
            costs.append(cost)
            illegal.append(sum(p["illegal"] for p in parts)
                           + sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts, parts[1:])))
            pieces.append([{"segment": p["segment"], "entry": i, "closing": end if p is parts[-1] else ""}
                           for p, i in zip(parts, chosen)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("talk"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(pieces, kind)],
            ["talk", "cost", "illegal", "pieces"])


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per message of the repaired segments."""
    for batch in batches:
        segments, initials, starts, letters = (
            batch.column(c).to_pylist() for c in ("segment", "initials", "start", "letters"))
        plans = [replay(*x) for x in zip(initials, starts, letters)]
        source = [i for i, plan in enumerate(plans) for _ in plan]
        place = [None if at is None else s * SEGMENT + at + 1 for s, plan in zip(segments, plans) for at, _ in plan]
        yield pa.RecordBatch.from_arrays(
            [batch.column("talk").take(pa.array(source, pa.int64())), pa.array([segments[i] for i in source], pa.int64()),
             pa.array([j for plan in plans for j in range(len(plan))], pa.int32()), pa.array(place, pa.int64()),
             pa.array([role for plan in plans for _, role in plan], pa.string())],
            ["talk", "segment", "nth", "place", "new_role"])


@dataclass
class Repaired:
    """messages: conv_id, segment, nth (their order), role and text. report: one row per conversation."""

    messages: DataFrame
    report: DataFrame


def repair(conversations: DataFrame) -> Repaired:
    """The cheapest repair of every conversation (conv_id, turn, role, text).

    Messages go by turn, nulls first, then by role and the beginning of the text. The report has conv_id, gaps (turn
    numbers missing between the first and the last), blank, duplicate and truncated
    (messages by their first fault: no text, role and text seen earlier in the conversation,
    no ``.``, ``!`` or ``?`` at the end), illegal (neighbours that may not follow each other),
    cost and audit: K, R, D or I for each message kept, given another role, deleted or
    inserted. Blank and duplicate messages are always deleted. Among equal costs the audit
    that sorts first wins. A null role or text counts as empty, a null conv_id as one
    conversation of its own.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    talk = F.struct("conv_id").alias("talk")  # in a struct a null equals a null
    said = conversations.select(talk, F.col("turn").cast("long").alias("turn"), role, text)
    same = [F.xxhash64("talk", "role", "text", F.lit(i)).alias(f"same{i}") for i in range(2)]
    trimmed, initial = F.rtrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    rows = number_in_order(said.select(
        "*", *same, (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(*".!?").alias("ended"),
        F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"), F.substring("text", 1, 50).alias("begin")),
        "talk", ["turn", "role", "begin", "same0"])
    first = rows.groupBy("same0", "same1").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = broadcast_if_small(cut_lineage(first.filter("n > 1").drop("n")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("ended"), "truncated").otherwise("none"))
    checked = cut_lineage(rows.drop("text", "role").join(repeated, ["same0", "same1"], "left").select(
        "talk", "turn", "place", "initial", fault.alias("fault")))

    faults = ["blank", "duplicate", "truncated"]
    by_turn = checked.groupBy("talk", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    span = F.try_subtract(F.max("turn"), F.min("turn")) + 1 - F.count("turn")
    counts = by_turn.groupBy("talk").agg(F.coalesce(span, F.lit(0)).alias("gaps"), *[F.sum(f).alias(f) for f in faults])

    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "~").otherwise(".")
    in_order = F.array_sort(F.collect_list(F.struct("place", "initial", sign.alias("sign"))))
    segments = checked.groupBy("talk", F.floor((F.col("place") - 1) / SEGMENT).alias("segment")).agg(in_order.alias("m")).select(
        "talk", "segment", F.array_join("m.initial", "").alias("initials"), F.array_join("m.sign", "").alias("faults"))
    key = f"talk {said.schema['talk'].dataType.simpleString()}"
    parsed = cut_lineage(segments.mapInArrow(
        _parse_segments, f"{key}, segment long, initials string, ends {ENDINGS}, illegal long"))
    narrow = F.transform("ends", lambda e: F.struct(e["start"], e["end"], e["cost"], e["rank"]))
    parts = F.array_sort(F.collect_list(F.struct(
        "segment", F.substring("initials", 1, 1).alias("first"), F.right("initials", F.lit(1)).alias("last"), "illegal",
        narrow.alias("ends"))))
    chosen = cut_lineage(parsed.groupBy("talk").agg(parts.alias("parts")).mapInArrow(
        _choose, f"{key}, cost long, illegal long, pieces array<struct<segment: bigint, entry: int, closing: string>>"))
    taken = F.get("ends", F.col("entry"))
    ways = cut_lineage(chosen.select("talk", F.inline("pieces")).join(parsed, ["talk", "segment"]).select(
        "talk", "segment", "initials", taken["start"].alias("start"), F.concat(taken["letters"], "closing").alias("letters")))
    audits = ways.groupBy("talk").agg(F.array_sort(F.collect_list(F.struct("segment", "letters"))).alias("w")).select(
        "talk", F.array_join("w.letters", "").alias("audit"))
    report = counts.join(chosen.drop("pieces"), "talk").join(audits, "talk").select(
        "talk.conv_id", "gaps", *faults, "illegal", "cost", "audit")

    plan = ways.mapInArrow(_rebuild, f"{key}, segment long, nth int, place long, new_role string")
    messages = plan.join(rows.select("talk", "place", "role", "text"), ["talk", "place"], "left").select(
        "talk.conv_id", "segment", "nth", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repaired(messages, report)


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` of all messages of each conversation in order, joined by newlines.

    The messages pass through the task one after the other, so a conversation of any length fits.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([talk], kind), pa.array([sha.hexdigest()])], ["talk", "repaired_sha256"])

        talk, sha, kind = None, None, None
        for batch in batches:
            kind = batch.column("talk").type
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("talk", "role", "text"))):
                if key != talk:
                    if talk:
                        yield row()
                    talk, sha = key, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    sha.update(f"\n{role}:{text}".encode())
        if talk:
            yield row()

    ordered = (messages.withColumn("talk", F.struct("conv_id")).repartition("talk").sortWithinPartitions("talk", "segment", "nth")
               .select("talk", "role", "text"))
    kind = ordered.schema["talk"].dataType.simpleString()
    return ordered.mapInArrow(digest, f"talk {kind}, repaired_sha256 string").select("talk.conv_id", "repaired_sha256")
