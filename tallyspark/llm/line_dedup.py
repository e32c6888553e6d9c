"""Removal of lines that many documents share, kept reversible as documents come and go.

The exact state is a reference-count table: for each line key (the line without white space
at its ends, A-Z lower-cased, as a 128-bit hash) the number of documents that hold it.
Adding documents adds their counts, deleting documents subtracts them. Keys that reach the
threshold are also kept in cuckoo filters, one per shard of the key space, which are small
enough to travel to every task; a change of the counts inserts or deletes just the keys
that crossed the threshold. Keys that a filter reports wrongly are found by running the
exact table through the filters, and travel along as exceptions, so probing is exact for
every line the table has counted.

Odd rows: a null or empty text is one empty line, which is never dropped; each row counts as
a document of its own, repeated rows too; an empty table gives an empty index and result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name
from tallyspark.session import stored

MIN_DOCUMENTS = 10
#: Keys a shard's filter is made for; the number of shards follows from the number of keys.
KEYS_PER_SHARD = 500_000
#: Filters and exceptions beyond this many bytes are not sent to every task; a join takes their place.
MAX_FILTER_BYTES = 256 << 20
SLOTS = 4
REFERENCES = "shard int, high bigint, low bigint, n_documents bigint"


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def key_pairs(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes of line keys as rows of two unsigned 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


class CuckooFilter:
    """32-bit fingerprints in buckets of four slots; each key has two possible buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(n, 1) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    def places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.slots) - 1)
        prints = np.maximum((pairs[:, 1] >> np.uint64(32)).astype(np.uint32), np.uint32(1))
        first = pairs[:, 1] & mask
        return prints, first.astype(np.int64), (first ^ self.step(prints, mask)).astype(np.int64)

    @staticmethod
    def step(prints, mask):
        return (prints * np.uint64(0x5BD1E995) >> np.uint64(17)) & mask

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(pairs)
        return (self.slots[first] == prints[:, None]).any(1) | (self.slots[second] == prints[:, None]).any(1)

    def insert(self, pairs: np.ndarray) -> bool:
        """False if a key found no place; the filter must then be made anew, larger."""
        mask, turn = np.uint64(len(self.slots) - 1), 0
        for print_, *both in zip(*self.places(pairs), strict=True):
            for bucket in both:
                if len(free := np.flatnonzero(self.slots[bucket] == 0)):
                    self.slots[bucket, free[0]] = print_
                    break
            else:
                bucket = both[0]
                for _ in range(500):
                    turn = (turn + 1) % SLOTS
                    print_, self.slots[bucket, turn] = self.slots[bucket, turn], print_
                    bucket = int(np.uint64(bucket) ^ self.step(np.uint64(print_), mask))
                    if len(free := np.flatnonzero(self.slots[bucket] == 0)):
                        self.slots[bucket, free[0]] = print_
                        break
                else:
                    return False
        return True

    def delete(self, pairs: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for print_, *both in zip(*self.places(pairs), strict=True):
            for bucket in both:
                if len(found := np.flatnonzero(self.slots[bucket] == print_)):
                    self.slots[bucket, found[0]] = 0
                    break


@dataclass
class LineIndex:
    """``references``: the exact counts. ``filters``: shard, slots (a cuckoo filter's bytes)."""

    references: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """high, low, n_documents: in how many rows of ``docs`` each line key stands."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for value in batch.column(0).to_pylist():
                found.update({line_key(x) for x in value.encode("utf-8", "surrogatepass").split(b"\n")} if value else ())
            found.pop(b"", None)
            pairs = key_pairs(list(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(list(found.values()), pa.int64())], ["high", "low", "n_documents"])

    counted = docs.select(text).mapInArrow(counts, "high bigint, low bigint, n_documents bigint")
    return counted.groupBy("high", "low").agg(F.sum("n_documents").alias("n_documents"))


def shard_of(shards: int) -> Column:
    return F.pmod("high", F.lit(shards)).cast("int")


def unsigned(rows: pd.DataFrame) -> np.ndarray:
    return np.ascontiguousarray(rows[["high", "low"]].to_numpy(np.int64)).view(np.uint64)


def made_filters(references: DataFrame, min_documents: int) -> DataFrame:
    """A new filter for each shard with keys at the threshold."""

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        room, pairs = len(rows), unsigned(rows)
        while not (made := CuckooFilter.for_keys(room)).insert(pairs):
            room *= 2
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "slots": [made.slots.tobytes()]})

    return references.where(F.col("n_documents") >= min_documents).groupBy("shard").applyInPandas(make, "shard int, slots binary")


def build_index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text") -> LineIndex:
    counts = stored(count_lines(docs, text), "line_counts")
    shards = 1 + counts.where(F.col("n_documents") >= min_documents).count() // KEYS_PER_SHARD
    references = counts.select(shard_of(shards).alias("shard"), "high", "low", "n_documents")
    return LineIndex(references, stored(made_filters(references, min_documents), "line_filters"), shards, min_documents)


def changed_index(index: LineIndex, docs: DataFrame, sign: int, text: str = "text") -> LineIndex:
    """The index after ``docs`` were added (sign 1) or deleted (sign -1); ``index`` stays usable."""
    delta = count_lines(docs, text).select(shard_of(index.shards).alias("shard"), "high", "low", (sign * F.col("n_documents")).alias("n_documents"))
    both = index.references.select("*", F.lit(0).alias("change")).unionByName(delta.select("*", F.lit(1).alias("change")))
    merged = stored(
        both.groupBy("shard", "high", "low").agg(F.sum("n_documents").alias("n_documents"), F.sum(F.when(F.col("change") == 0, F.col("n_documents")).otherwise(0)).alias("before")),
        "line_counts",
    )
    references = merged.where("n_documents > 0").drop("before")
    now, was = F.col("n_documents") >= index.min_documents, F.col("before") >= index.min_documents
    crossed = merged.where(now != was).select("shard", "high", "low", now.alias("enters"))

    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else changes)["shard"].iloc[0])
        held = CuckooFilter(np.frombuffer(old["slots"].iloc[0], np.uint32).reshape(-1, SLOTS).copy()) if len(old) else CuckooFilter.for_keys(0)
        enters = changes["enters"].astype(bool) if len(changes) else np.zeros(0, bool)
        held.delete(unsigned(changes[~enters]))
        fits = held.insert(unsigned(changes[enters]))
        return pd.DataFrame({"shard": [shard], "slots": [held.slots.tobytes() if fits else None]})

    updated = stored(index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, slots binary"), "line_filters")
    outgrown = updated.where("slots IS NULL").select("shard")
    remade = made_filters(references.join(outgrown, "shard", "left_semi"), index.min_documents)
    return LineIndex(references, updated.where("slots IS NOT NULL").unionByName(remade), index.shards, index.min_documents)


def add_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    return changed_index(index, docs, 1, text)


def delete_documents(index: LineIndex, docs: DataFrame, text: str = "text") -> LineIndex:
    return changed_index(index, docs, -1, text)


class Probe:
    """Answers whether line keys are frequent, from all filters and the exceptions."""

    def __init__(self, filters: dict[int, np.ndarray], shards: int, exceptions: set[bytes] = frozenset()):
        self.filters, self.shards, self.exceptions = filters, shards, exceptions

    def frequent(self, pairs: np.ndarray) -> np.ndarray:
        out, shard = np.zeros(len(pairs), bool), np.mod(pairs[:, 0].view(np.int64), self.shards)
        for k, slots in self.filters.items():
            if len(rows := np.flatnonzero(shard == k) if self.shards > 1 else np.arange(len(pairs))):
                out[rows] = CuckooFilter(slots).holds(pairs[rows])
        for i in np.flatnonzero(out) if self.exceptions else ():
            out[i] = pairs[i].tobytes() not in self.exceptions
        return out


def load_probe(index: LineIndex) -> Probe:
    spark = index.references.sparkSession
    filters = {r["shard"]: np.frombuffer(r["slots"], np.uint32).reshape(-1, SLOTS) for r in index.filters.toLocalIterator()}
    sent = spark.sparkContext.broadcast(Probe(filters, index.shards))

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1).view(np.uint64)
            yield batch.filter(pa.array(sent.value.frequent(pairs)))

    rare = index.references.where(F.col("n_documents") < index.min_documents).select("high", "low")
    exceptions = {np.array([r["high"], r["low"]], np.int64).tobytes() for r in rare.mapInArrow(wrong, "high bigint, low bigint").toLocalIterator()}
    return Probe(filters, index.shards, exceptions)


def drop_lines(text: str | None, frequent: set[bytes]) -> tuple[int, int, str]:
    """Number of lines, number dropped, and the rest joined again."""
    lines = (text or "").split("\n")
    kept = [x for x in lines if line_key(x.encode("utf-8", "surrogatepass")) not in frequent] if frequent else lines
    return len(lines), len(lines) - len(kept), "\n".join(kept)


CLEANED = "struct<n_lines: bigint, n_dropped: bigint, text: string>"


def cleaned_array(rows: list[tuple[int, int, str]]) -> pa.Array:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["n_lines", "n_dropped", "text"])


def drop_frequent_lines(docs: DataFrame, index: LineIndex, text: str = "text", max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``docs`` with a column ``cleaned``: n_lines before, n_dropped, and the remaining text.

    Every line of ``docs`` must be counted in ``index``. Filters within ``max_filter_bytes``
    go to every task, and the texts are not shuffled. Beyond it the lines are joined with
    the exact table, and each text is looked up by its hash.
    """
    size = index.filters.agg(F.coalesce(F.sum(F.length("slots")), F.lit(0))).first()[0]
    name = free_name(docs, "cleaned")
    if size > max_filter_bytes:
        return drop_by_join(docs, index, text, name)
    sent = docs.sparkSession.sparkContext.broadcast(load_probe(index))

    @F.arrow_udf(CLEANED)
    def clean(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        keys = [{line_key(x) for x in (v or "").encode("utf-8", "surrogatepass").split(b"\n")} - {b""} for v in values]
        flat = [k for ks in keys for k in ks]
        hits = {flat[i] for i in np.flatnonzero(sent.value.frequent(key_pairs(flat)))}
        return cleaned_array([drop_lines(v, ks & hits) for v, ks in zip(values, keys, strict=True)])

    return docs.withColumn(name, clean.asNondeterministic()(F.col(text)))


def drop_by_join(docs: DataFrame, index: LineIndex, text: str, name: str) -> DataFrame:
    """The same result through joins with the reference counts, for filters too large to send."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = list({line_key(x) for x in (value or "").encode("utf-8", "surrogatepass").split(b"\n")} - {b""})
                pairs = key_pairs(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(keys), pa.string()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(keys, pa.binary())], ["text_hash", "high", "low", "line"])

    text_hash, key, found = F.sha2(F.coalesce(F.col(text), F.lit("")), 256), free_name(docs, "text_hash"), free_name(docs, "frequent")
    held = docs.select(text, text_hash.alias("text_hash")).mapInArrow(lines, "text_hash string, high bigint, low bigint, line binary").distinct()
    frequent = index.references.where(F.col("n_documents") >= index.min_documents).select("high", "low")
    by_text = held.join(frequent, ["high", "low"]).groupBy(F.col("text_hash").alias(key)).agg(F.collect_list("line").alias(found))

    @F.arrow_udf(CLEANED)
    def clean(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return cleaned_array([drop_lines(v, set(d or ())) for v, d in zip(texts.to_pylist(), dropped.to_pylist(), strict=True)])

    return docs.withColumn(key, text_hash).join(by_text, key, "left").withColumn(name, clean(F.col(text), F.col(found))).drop(key, found)
