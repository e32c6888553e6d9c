"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words; the ratio of target to size is how often each of
its documents is taken on average. The whole part gives sure copies, the fraction is an
inclusion probability. The flight phase moves the probabilities of three documents at a
time along the direction that changes neither the expected words nor the expected number
of documents, until one of them is certainly in or out. So totals stay balanced whatever is
drawn. At most two open documents are left of each block; these meet in further
rounds, and the last two of a source are decided by a draw.

Blocks and draws depend on the rows' contents and the seed alone, so reruns agree on any
cluster. A source is dealt over as many blocks as its size asks for.

Odd rows: a null source is a source of its own, last in order; null or empty texts have size
0 and are drawn like others; an empty table gives an empty mix.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, per_value, row_hash, words_of
from tallyspark.session import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_ROWS = 20_000
#: Draws made for the last documents of a source while its words are off target by over 0.2%; the nearest is used.
LANDINGS = 20
#: doc_id travels as text: a null among integers would turn them into floats in pandas.
UNITS = "source string, doc_id string, row_high bigint, row_low bigint, size bigint, copies bigint, chance double"


def in_order(sources: DataFrame) -> DataFrame:
    """``sources`` with ``position``, counted from 0 by code point of the source, null last.

    The sorted rows are numbered within their partitions; only the partitions' sizes are added up in one task.
    """
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id())
    numbered = stored(ordered.withColumn("part", F.shiftright("row", 33)), "mix_sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return numbered.join(starts, "part").withColumn("position", F.col("start") + F.col("row") - F.shiftleft("part", 33)).drop("row", "part", "start")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, n_documents, source_size, target: words to take from each source.

    Sources, ordered by code point with null last, weigh ``weights`` in turn and share the
    size of all documents. No target exceeds ``max_repeats`` times its source's size; what is
    above is shared again by weight. Targets are thus a common level times the weight, cut at
    the limit. The level rises with each round of sharing until no further source reaches its limit.
    """
    totals = sized.groupBy("source").agg(F.count("*").alias("n_documents"), F.sum("size").alias("source_size"))
    turn = (F.pmod("position", F.lit(len(weights))) + 1).cast("int")
    ranked = in_order(totals).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn("limit", max_repeats * F.col("source_size"))
    ranked, level = stored(ranked.drop("position"), "mix_weights"), 0.0
    while True:
        share = F.lit(level) * F.col("weight")
        full = F.col("limit") < share
        total, used, weight = ranked.agg(F.sum("source_size"), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        risen = ((total or 0) - (used or 0)) / weight if weight else level
        if risen <= level:
            return ranked.select("source", "n_documents", "source_size", F.least(share, F.col("limit").cast("double")).alias("target"))
        level = risen


def flight(sizes: list[int], chances: list[float], draw: random.Random, last: bool) -> list[float]:
    """New chances with the same expected words and documents, all but two of them 0 or 1; with ``last``, all."""
    chances, active = list(chances), []
    for unit in range(len(chances)):
        if 1e-9 < chances[unit] < 1 - 1e-9:
            active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - chances[i]) / m if m > 0 else chances[i] / -m for i, m in zip(active, move, strict=True) if m)
        down = min(chances[i] / m if m > 0 else (1 - chances[i]) / -m for i, m in zip(active, move, strict=True) if m)
        step = up if draw.random() * (up + down) < down else -down
        for i, m in zip(active, move, strict=True):
            chances[i] += step * m
        active = [i for i in active if 1e-9 < chances[i] < 1 - 1e-9]
    if last and len(active) == 2:  # keep the expected number of documents, then draw the rest
        a, b = active
        total = chances[a] + chances[b]
        first = draw.random() < (chances[a] / total if total <= 1 else (1 - chances[b]) / (2 - total))
        high, low = min(total, 1.0), max(total - 1.0, 0.0)
        chances[a], chances[b] = (high, low) if first else (low, high)
    return [float(draw.random() < c) if last and 1e-9 < c < 1 - 1e-9 else 0.0 if c <= 1e-9 else 1.0 if c >= 1 - 1e-9 else c for c in chances]


def sized_documents(docs: DataFrame) -> DataFrame:
    """source, doc_id, size, and a 128-bit hash of the whole row that tells different rows apart."""
    size = per_value(lambda text: len(words_of(text)), "bigint", "text")
    high, low = row_hash(docs.columns)
    return docs.select("source", F.col("doc_id").cast("string").alias("doc_id"), high.alias("row_high"), low.alias("row_low"), size.alias("size"))


def settler(seed: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Flies one block of one source: sure documents get their copy, open ones keep their new chance."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row_high", "row_low"])
        draw = random.Random(f"{seed} {level} {rows['row_high'].iloc[0]}")
        sizes, before = rows["size"].tolist(), rows["chance"].tolist()
        aim, best = sum(s * c for s, c in zip(sizes, before, strict=True)), None
        for _ in range(LANDINGS if last else 1):
            after = flight(sizes, before, draw, last)
            miss = abs(sum(s * c for s, c in zip(sizes, after, strict=True)) - aim)
            if best is None or miss < best[0]:
                best = miss, after
            if miss <= 0.002 * aim:
                break
        chances = pd.Series(best[1], rows.index)
        return rows.assign(copies=rows["copies"] + (chances == 1), chance=chances.where(chances < 1, 0.0)).drop(columns=["block"])

    return settle


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document: source, doc_id, row_high, row_low, size, copies, source_size, target."""
    sized = stored(sized_documents(docs), "mix_sizes")
    targets = source_targets(sized)
    largest = targets.agg(F.max("n_documents")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = sized["source"].eqNullSafe(targets["source"])
    units = sized.join(targets, same_source).select(
        sized["source"], "doc_id", "row_high", "row_low", "size", F.floor(rate).alias("copies"), (rate - F.floor(rate)).alias("chance"),
        F.ceil(F.col("n_documents") / BLOCK_ROWS).alias("blocks"),
    )
    done, level = [], 0
    while True:
        last = largest <= BLOCK_ROWS
        dealt = units.withColumn("block", F.pmod("row_low", F.greatest("blocks", F.lit(1)))).drop("blocks")
        decided = stored(dealt.groupBy("source", "block").applyInPandas(settler(seed, level, last), UNITS), "mix_units")
        done.append(decided.where("chance = 0"))
        if last:
            break
        # Each block leaves two open documents at most.
        largest, level = 2 * (largest // BLOCK_ROWS + 1), level + 1
        units = decided.where("chance > 0").withColumn("blocks", F.lit(largest // BLOCK_ROWS + 1))
    everything = reduce(DataFrame.unionByName, done).drop("chance")
    return everything.join(targets, everything["source"].eqNullSafe(targets["source"])).select(
        everything["source"], F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "row_high", "row_low", "size", "copies", "source_size", "target"
    )


def take_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed table: rows of ``docs``, each as often as the mix takes it; columns unchanged."""
    high, low, copies = (free_name(docs, x) for x in ("row_high", "row_low", "copies"))
    taken = mix(docs, seed).groupBy(F.col("row_high").alias(high), F.col("row_low").alias(low)).agg(F.sum("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    rows = docs.withColumns(dict(zip((high, low), row_hash(docs.columns), strict=True))).dropDuplicates([high, low])
    each = free_name(docs, "each")
    return rows.join(taken, [high, low]).withColumn(each, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
