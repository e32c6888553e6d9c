"""Repair of conversations: the cheapest edits that make the roles alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows can be blank, duplicates of an earlier row of the conversation, or truncated
(their text does not end in ``.``, ``!`` or ``?``). Edits and their costs:

====== === =========================================================================
Keep    0
Rerole  1  make it a user or assistant turn
Delete  2  required for blank rows and duplicates
Insert  5  an empty user or assistant turn, anywhere
====== === =========================================================================

A truncated row that is not deleted costs 5 more. Of several cheapest ways, the one whose initials
come first in ASCII order is taken.

*Method.* Each row is one symbol for its role and fault, and the part of the pattern that was read is
one of four states. A symbol is a 4 x 4 matrix of the costs from state to state, and rows in a row
are products of such matrices, with ``min`` and ``+`` in place of ``+`` and ``*``. Equal symbols that
follow each other are collapsed to a run, which is crossed by the binary powers of its matrix, kept for
all conversations. From the costs that remain after each run, the choices are then unrolled, halving
runs in the same way, so equal halves are unrolled once.

*Scale.* Conversations are cut into blocks of turns, so a very long one is spread over many
tasks. Only one byte a row, its symbol, is brought together to choose the edits; texts stay in
their block.

Odd rows: null roles and texts count as empty, and a null turn comes first; rows of equal turn are ordered by role
and text; roles are known by their first letter, and roles other than system, user and
assistant cannot be kept; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.llm.common import per_value

#: Turns of a conversation that are handled together.
BLOCK = 4096
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NONE = 1 << 40

#: A row's symbol is the letter at 4 * role + fault: system, user, assistant, other; sound, truncated, duplicate, blank.
SYMBOLS = "ABCDEFGHIJKLMNOP"
ROLE_INITIALS = "sua"
#: States: nothing read, after system, after user, after assistant. The state that a role leads to from each state.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
COMPLETE = (0, 3)
#: What happens to a row (deleted, kept, now user or assistant) or before it (a new user or assistant row), and the initial of the edit.
STEPS, INITIALS = "-UA=ua", "DIIKRR"
REPORT = "struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, steps: array<array<string>>>"


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Step, cost and next state of every edit of a row, in the order of their initials."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    found = [("-", DELETE_COST, state)]
    if fault < 2:
        extra = TRUNCATED_COST * fault
        if role < 3 and state in NEXT[ROLE_INITIALS[role]]:
            found.append(("=", extra, NEXT[ROLE_INITIALS[role]][state]))
        found += [(r, REROLE_COST + extra, NEXT[r][state]) for r in "ua" if state in NEXT[r]]
    return found


def insertion(state: int) -> tuple[str, int]:
    """The one row that can be inserted in a state, as pairs begin with the user, and the state after it."""
    return ("A", 3) if state == 2 else ("U", 2)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum((a[:, :, None] + b).min(1), NONE)


def _insertions() -> np.ndarray:
    costs = np.where(np.eye(4, dtype=bool), 0, NONE)
    for state in range(4):
        costs[state, insertion(state)[1]] = INSERT_COST
    return product(costs, product(costs, costs))


INSERTIONS = _insertions()
#: What is left to pay at the end of a conversation, by state.
AT_END = tuple(INSERTIONS[:, COMPLETE].min(1).tolist())


@lru_cache(None)
def power(symbol: str, k: int) -> np.ndarray:
    """Costs from state to state over 2**k rows of one symbol, insertions before each included."""
    if k:
        return product(power(symbol, k - 1), power(symbol, k - 1))
    row = np.full((4, 4), NONE)
    for state in range(4):
        for _, cost, after in choices(symbol, state):
            row[state, after] = min(row[state, after], cost)
    return product(INSERTIONS, row)


def before(symbol: str, n: int, left: tuple[int, ...]) -> tuple[int, ...]:
    """The cost left in each state before ``n`` rows of one symbol, given that after them."""
    costs = np.array(left)
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = (power(symbol, k) + costs).min(1)
    return tuple(costs.tolist())


@lru_cache(100_000)
def unrolled(symbol: str, n: int, state: int, left: tuple[int, ...]) -> tuple[str, int]:
    """The steps over ``n`` rows from ``state``, and the state after them. ``left`` may lack what all states have in common."""
    if n > 1:
        middle = before(symbol, n - n // 2, left)
        first, state = unrolled(symbol, n // 2, state, tuple(c - min(middle) for c in middle))
        second, state = unrolled(symbol, n - n // 2, state, left)
        return first + second, state
    due, steps = before(symbol, 1, left), ""
    while True:
        new, then = insertion(state)
        options = choices(symbol, state)
        options.insert(1, (new, INSERT_COST, then))  # after Delete and before Keep, as their initials
        step, _, after = next(o for o in options if o[1] + (due if o[0] == new else left)[o[2]] == due[state])
        steps, state = steps + step, after
        if step != new:
            return steps, state


def edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its steps; those of a row end with ``-``, ``=``, ``u`` or ``a``."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    left = [AT_END]
    for symbol, n in reversed(runs):
        left.append(before(symbol, n, left[-1]))
    cost, state, parts = left[-1][0], 0, []
    for (symbol, n), after in zip(runs, left[-2::-1], strict=True):
        steps, state = unrolled(symbol, n, state, tuple(c - min(after) for c in after))
        parts.append(steps)
    while state not in COMPLETE:
        new, state = insertion(state)
        parts.append(new)
    return cost, "".join(parts)


@lru_cache(100_000)
def short_report(symbols: str) -> tuple:
    cost, steps = edits(symbols)
    faults, roles = [SYMBOLS.index(s) % 4 for s in symbols], "".join((ROLE_INITIALS + "?")[SYMBOLS.index(s) // 4] for s in symbols)
    sound = sum(roles.count(pair) for pair in ("su", "ua", "au"))  # no pair can overlap itself
    rows = re.findall("[UA]*[-=ua]", steps)
    last = steps[sum(map(len, rows)):]
    audit = steps.translate(str.maketrans(STEPS, INITIALS))
    return faults.count(3), faults.count(2), faults.count(1), max(len(symbols) - 1, 0) - sound, cost, audit, [*rows[:-1], rows[-1] + last] if rows else []


def report(blocks: list[str]) -> tuple:
    """Faults, cost and edits of a conversation given as the symbols of its blocks; the steps are cut likewise."""
    symbols = "".join(blocks)
    *counts, rows = (short_report if len(symbols) < 100 else short_report.__wrapped__)(symbols)
    ends = np.cumsum([len(b) for b in blocks]).tolist()
    return *counts, [rows[end - len(b):end] for b, end in zip(blocks, ends, strict=True)]


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows without nulls but in ``turn``, with their block and what stands for their text in comparisons."""
    texts = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumns({"block": F.floor(F.coalesce("turn", F.lit(-(2**62))) / BLOCK), "start": F.substring("text", 1, 32), "hash": F.xxhash64("text")})


def judged(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``.

    Columns: conv_id, gaps (turns missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost and audit (the initials of the
    edits), and for ``repaired`` the blocks and the steps of their rows.
    """
    role = F.lit(3)
    for i, initial in enumerate(ROLE_INITIALS):
        role = F.when(F.col("role").startswith(initial), i).otherwise(role)
    own = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 3).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0)
    light = _in_order(rows).select("conv_id", "block", "turn", "role", "start", "hash", role.alias("kind"), own.alias("own"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy("turn")) > 1
    fault = F.when(F.col("again") & (F.col("own") != 3), 2).otherwise(F.col("own"))
    symbol = F.substr(F.lit(SYMBOLS), 4 * F.col("kind") + fault + 1, F.lit(1))
    marked = light.withColumn("again", again).select("conv_id", "block", F.struct("turn", "role", "start", "hash", "again", symbol.alias("symbol")).alias("row"))
    blocks = marked.groupBy("conv_id", "block").agg(
        F.array_join(F.sort_array(F.collect_list("row"))["symbol"], "").alias("symbols"),
        F.min("row.turn").alias("first"), F.max("row.turn").alias("last"), F.size(F.collect_set("row.turn")).alias("turns"))
    whole = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "symbols"))).alias("b"), F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"))
    return whole.select("conv_id", "gaps", F.col("b.block").alias("blocks"), per_value(report, REPORT, "b.symbols").alias("r")).select("conv_id", "gaps", "r.*", "blocks")


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the edits that ``judged`` found: conv_id, block, position, edit, turn, role, text.

    Block and position give the order; inserted rows have no turn and an empty text; deleted rows are left out.
    """
    steps = found.select(F.col("conv_id").alias("id"), F.explode(F.arrays_zip("blocks", "steps")).alias("s")).select("id", F.col("s.blocks").alias("of_block"), "s.steps")
    numbered = _in_order(rows).withColumn("i", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "start", "hash")))
    placed = numbered.join(steps, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("of_block")))
    step = F.col("step")
    each = placed.select("conv_id", "block", "i", "turn", "role", "text", F.posexplode(F.split(F.get("steps", F.col("i") - 1), "")).alias("k", "step")).where(step.isin(*STEPS[1:]))
    new = step.isin("U", "A")
    return each.select(
        "conv_id", "block", (F.col("i").cast("bigint") * 8 + F.col("k")).alias("position"), F.translate(step, STEPS, INITIALS).alias("edit"), F.when(~new, F.col("turn")).alias("turn"),
        F.when(step == "=", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"))


def checksums(rows: DataFrame) -> DataFrame:
    """conv_id and sha256 of the lines ``role:text`` of each repaired conversation, read in order without gathering them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv_id != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kinds[0]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    schema = StructType([rows.schema["conv_id"], StructField("sha256", StringType())])
    kinds = [to_arrow_type(f.dataType) for f in schema]
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "block", "position")
    return in_order.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(read, schema)
