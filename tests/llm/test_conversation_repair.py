"""Conversation repair against a shortest-path search over all edits, on chat turns made up for the tests."""

import hashlib
import heapq
import random
import re

from tallyspark.llm import conversation_repair, queries

ROWS = "conv_id bigint, turn int, role string, text string, block string, cost string"
AFTER = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def cheapest(rows):
    """Counts of blank, duplicate and truncated rows, cost, audit and result of (role, text) rows."""
    faults, seen = [], set()
    for role, text in rows:
        blank, end = not re.search(r"[^\x20\x09-\x0D]", text), re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        options = [("I", 5, i, role[0], (role, "")) for role in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] in ("", "truncated"):
                extra, (own, text) = 5 * (faults[i] != ""), rows[i]
                options += [("K", extra, i + 1, own[:1], (own, text)), *(("R", 1 + extra, i + 1, role[0], (role, text)) for role in ("user", "assistant"))]
        for edit, price, then, initial, row in options:
            if (initial, state) in AFTER:
                heapq.heappush(heap, (cost + price, audit + edit, then, AFTER[initial, state], (*out, row)))


def conversations(draw):
    for length in [*range(9)] * 25 + [60, 300]:
        roles = draw.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "assistant", "tool", ""]])
        yield [(draw.choice(roles), draw.choice(["", " \n", "Yes.", "No", "Why?", f"Fine {draw.random()}!", f"then {draw.random()} \n"])) for _ in range(length)]


def test_edits_are_the_cheapest_and_first_in_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 7)  # cuts the longer conversations into many blocks
    talks = list(conversations(random.Random(7)))
    rows = [(c, turn, *row, "x", "y") for c, talk in enumerate(talks) for turn, row in enumerate(talk)]
    random.Random(1).shuffle(rows)
    found = {r["conv_id"]: r for r in queries.repaired_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert set(found) == {c for c, talk in enumerate(talks) if talk}
    for c, r in found.items():
        *expected, out = cheapest(talks[c])
        assert [r[k] for k in ("blank", "duplicate", "truncated", "cost", "audit")] == expected, talks[c]
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talks[c], talks[c][1:]))


def test_a_very_long_run_is_unrolled_by_halves():
    sound_user, blank = conversation_repair.SYMBOLS[4], conversation_repair.SYMBOLS[7]
    cost, steps = conversation_repair.edits(blank * 1_000_000 + sound_user * 1_000_000)
    assert cost == 2_000_000 + 500_000 and steps == "-" * 1_000_000 + "=a" * 500_000


def test_repaired_rows_and_odd_rows(spark):
    rows = [
        (1, None, "user", "Hello."), (1, 3, "user", "How are you?"), (1, 3, "user", "How are you?"), (1, 9, "assistant", "Well."),
        (2, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    rows = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)
    found = conversation_repair.judged(rows)
    assert {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in found.collect()} == {
        1: (5, 0, 1, 4, "DKDK"), 2: (0, 1, 0, 2, "D"), None: (0, 0, 0, 0, "KK")}
    repaired = conversation_repair.repaired(rows, found).orderBy("conv_id", "block", "position")
    assert [(r["conv_id"], r["edit"], r["turn"], r["role"], r["text"]) for r in repaired.collect()] == [
        (None, "K", 1, "user", "Who?"), (None, "K", 2, "assistant", "Me."), (1, "K", 3, "user", "How are you?"), (1, "K", 9, "assistant", "Well.")]
    assert queries.repaired_conversations(rows.limit(0)).count() == 0
