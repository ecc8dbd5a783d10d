"""Repair of damaged conversations. All conversations are made up for the tests."""

import itertools
import random
import re
from hashlib import sha256

from cardwise.llm.turn_repair import SEGMENT, STARTS, digests, parse, repair, replay, through

SOUND = re.compile("(s?(ua)+)?")


def cheapest(initials, faults):
    """Tries every edit of every message with up to two insertions in every gap."""
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    for insertions in itertools.product(gaps, repeat=len(initials) + 1):
        for actions in itertools.product("DKua", repeat=len(initials)):
            roles, audit, cost = "", "", 0
            for gap, action, initial, fault in zip(insertions, actions, initials, faults):
                roles, audit, cost = roles + gap, audit + "I" * len(gap), cost + 2 * len(gap)
                if action == "D":
                    audit, cost = audit + "D", cost + 3
                    continue
                cost += (fault == "~") + (0 if action == "K" else 2) + (1000 if fault == "x" else 0)
                roles, audit = roles + (initial if action == "K" else action), audit + ("K" if action == "K" else "R")
            roles, audit, cost = roles + insertions[-1], audit + "I" * len(insertions[-1]), cost + 2 * len(insertions[-1])
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def whole(initials, faults, size):
    """Cost and audit when the messages are parsed in segments of this size."""
    pieces = [(initials[i:i + size], faults[i:i + size]) for i in range(0, len(initials), size)]
    ends = [[end for start in (STARTS if i else (0,)) for end in parse(*piece, start)] for i, piece in enumerate(pieces)]
    cost, chosen, closing = through([[end[:4] for end in segment] for segment in ends])
    return cost, "".join(segment[i][4] for segment, i in zip(ends, chosen)) + closing


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(1)
    cases = [("s", "."), ("su", ".."), ("uu", "~."), ("aa", ".."), ("as", "..")]
    cases += [("".join(rng.choices("suua-a", k=3)), "".join(rng.choices("...~x", k=3))) for _ in range(12)]
    for initials, faults in cases:
        assert whole(initials, faults, 100) == cheapest(initials, faults), (initials, faults)


def test_segments_give_the_same_repair():
    rng = random.Random(2)
    for n in (1, 7, 40, 200):
        for _ in range(20):
            initials, faults = "".join(rng.choices("suaua-", k=n)), "".join(rng.choices(".....~x", k=n))
            cost, audit = whole(initials, faults, n)
            assert all(whole(initials, faults, size) == (cost, audit) for size in (1, 3, 16))
            roles = [role[0] if role else initials[at] for at, role in replay(initials, 0, audit)]
            assert SOUND.fullmatch("".join(roles))


def repaired(spark, rows):
    fixed = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string"))
    said = {}
    for r in fixed.messages.orderBy("segment", "nth").collect():
        said.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in digests(fixed.messages).collect()}
    assert hashes == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in said.items()}
    return {r["conv_id"]: r.asDict() for r in fixed.report.collect()}, said


def test_faults_and_repairs(spark):
    rows = [(1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),                                    # sound
            (2, None, "system", "Be kind."), (2, 1, "user", "So"), (2, 4, "user", "And?"), (2, 4, "user", "And?"),
            (3, 1, "assistant", " \t"), (3, 2, None, None),                                         # nothing stays
            (None, 5, "user", "Lost!"), (None, 6, "bot", "Found. "),                                # no id, unknown role
            (4, 1, "user", "Same."), (4, 9, "assistant", "Same."), (4, 10, "user", "Same."), (4, 11, "assistant", "New.")]
    report, said = repaired(spark, [(*r, "a column of the caller") for r in rows])
    assert set(report) == {1, 2, 3, 4, None}
    assert report[1] == dict(conv_id=1, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="KK")
    assert report[2] == dict(conv_id=2, gaps=2, blank=0, duplicate=1, truncated=1, illegal=2, cost=6, audit="KKRD")
    assert report[3] == dict(conv_id=3, gaps=0, blank=2, duplicate=0, truncated=0, illegal=1, cost=6, audit="DD")
    assert report[None] == dict(conv_id=None, gaps=0, blank=0, duplicate=0, truncated=0, illegal=1, cost=2, audit="KR")
    assert report[4] == dict(conv_id=4, gaps=7, blank=0, duplicate=1, truncated=0, illegal=0, cost=5, audit="KKDIK")
    assert said[2] == ["system:Be kind.", "user:So", "assistant:And?"] and 3 not in said


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})


def test_a_conversation_of_several_segments(spark):
    n = SEGMENT + 10
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(n) if i != SEGMENT - 1]
    report, said = repaired(spark, rows)
    assert report[7]["cost"] == 2 and report[7]["audit"] == "K" * (SEGMENT - 1) + "I" + "K" * (n - SEGMENT)
    assert len(said[7]) == n and report[7]["gaps"] == 1 and report[7]["illegal"] == 1
