"""Finds benchmark passages in training documents through a distributed positional index.

A benchmark item is cut into windows of consecutive words. For each window the two terms
that are rarest in the corpus are looked up: the index stores their postings (document,
position, and the words around the position). Subtracting a term's offset in the window from
its positions gives possible starts; starts found in the lists of both terms, with the right
words around them, are exact phrase matches. Lists whose starts differ by a few words give
proximity matches, such as passages with words put in. Frequent words are never looked up, so the index stays small however
common the words of a passage are.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. The terms
to look up are sent to every task; a benchmark of more than ``MAX_BLOCK_WORDS`` words is
worked off in blocks of items, each against all documents.

Odd rows: a null text has no words and is never hit; an item without words or without an id
matches nothing; rows with the same item id are one item; repeated documents get equal
results; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, per_value
from tallyspark.operators.joins import broadcast_if_small
from tallyspark.session import stored

WINDOW = 10
MAX_BLOCK_WORDS = 2_000_000
#: Looked-up terms, with the words around them, that are sent to all tasks; about 50 MB.
MAX_SENT_TERMS = 300_000
#: Keeps digits, small letters and non-ASCII bytes, lower-cases A-Z, turns the rest into spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """item_id, words: each distinct window of each item, its words as an array."""

    def windows(text: str | None) -> list[list[bytes]]:
        words = folded_words(text)
        return [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []

    cut = per_value(windows, "array<array<binary>>", "text")
    return benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), F.explode(cut).alias("words")).distinct()


def term_counts(docs: DataFrame, terms: frozenset[bytes]) -> DataFrame:
    """term, n: how often each of ``terms`` stands in all texts."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value.__contains__
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                found.update(filter(known, folded_words(text)))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(counts, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def rare_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The two rarest terms of each window that can occur at all.

    Columns: term, item_id, length, offset, before and after (the window's words on either
    side, as text with a space around each word), needed (1 or 2 terms).
    """
    each = windows.select("item_id", "words", F.posexplode("words").alias("offset", "term"))
    ranked = each.join(counts, "term", "left").groupBy("item_id", "words").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("terms")
    )
    rarest = ranked.where(F.col("terms")[0]["n"] > 0).withColumn("terms", F.slice("terms", 1, 2))
    return rarest.select("item_id", "words", F.size("terms").alias("needed"), F.inline("terms")).select(
        "term", "item_id", F.size("words").alias("length"), "offset", "needed",
        spaced(F.slice("words", F.lit(1), F.col("offset"))).alias("before"),
        spaced(F.slice("words", F.col("offset") + 1, F.size("words"))).alias("after"),
    )


def spaced(words: Column) -> Column:
    """The words as one text, a space before, between and after them."""
    return F.concat(F.lit(" "), F.concat_ws(" ", words.cast("array<string>")), F.when(F.size(words) > 0, " ").otherwise(""))


POSTINGS = "struct<n_words: bigint, postings: array<struct<term: binary, position: int, before: string, after: string>>>"


def build_postings(docs: DataFrame, terms: frozenset[bytes], width: int = WINDOW) -> DataFrame:
    """doc_id, row_high, row_low (a hash of id and text), n_words, postings of ``terms``."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def posted(text: str | None) -> tuple[int, list[tuple]]:
        words, terms = folded_words(text), sent.value
        found = []
        for i in [i for i, w in enumerate(words) if w in terms]:
            before, after = words[max(0, i - width + 1) : i], words[i : i + width]
            found.append((words[i], i, b" ".join([b"", *before, b""]).decode(errors="replace"), b" ".join([b"", *after, b""]).decode(errors="replace")))
        return len(words), found

    row = [F.xxhash64("doc_id", "text").alias("row_high"), F.xxhash64(F.lit(1), "doc_id", "text").alias("row_low")]
    return docs.select("doc_id", *row, per_value(posted, POSTINGS, "text").alias("found")).select("doc_id", "row_high", "row_low", "found.*")


def candidate_starts(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """A row for each posting and each window that looks its term up: the offset-adjusted lists.

    The terms of all but very large benchmarks go to the postings, so a term that stands in a third
    of the documents is not brought together.
    """
    beside = (F.substring_index(F.rtrim("text_before"), " ", -1) == F.substring_index(F.rtrim("before"), " ", -1)) | (
        F.substring_index("text_after", " ", 3) == F.substring_index("after", " ", 3))
    flat = postings.select("row_high", "row_low", F.inline("postings")).withColumnsRenamed({"before": "text_before", "after": "text_after"})
    return flat.join(broadcast_if_small(rare, MAX_SENT_TERMS), "term").select(
        "row_high", "row_low", "item_id", "length", "needed", "offset", (F.col("position") - F.col("offset")).alias("start"),
        (F.endswith("text_before", "before") & F.startswith("text_after", "after")).alias("fits"), beside.alias("beside"), F.concat("before", F.ltrim("after")).alias("window"),
    )


def phrase_matches(starts: DataFrame) -> DataFrame:
    """row_high, row_low, item_id, start, length: exact occurrences of item windows."""
    lists = starts.where("fits").groupBy("row_high", "row_low", "item_id", "window", "start", "length", "needed").agg(F.count_distinct("offset").alias("found"))
    return lists.where("found = needed").select("row_high", "row_low", "item_id", "start", "length").distinct()


def near_matches(starts: DataFrame, slack: int = 3) -> DataFrame:
    """row_high, row_low, item_id: documents where both rare terms of a window stand up to about ``slack`` words from their places,
    each beside a word that it stands beside in the window.

    Starts are put in bins of ``slack`` words; the second term also counts in the bins beside its own.
    """
    bins = F.floor(F.col("start") / slack)
    second = starts.where("beside AND needed = 2").groupBy("row_high", "row_low", "item_id", "window", "offset", "needed", bins.alias("bin")).count()
    spread = second.withColumn("bin", F.explode(F.array(F.col("bin"), F.col("bin") + 1)))
    return spread.groupBy("row_high", "row_low", "item_id", "window", "needed", "bin").agg(F.count_distinct("offset").alias("found")).where("found = needed").select("row_high", "row_low", "item_id").distinct()


def search(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The stored postings of all documents, and the offset-adjusted lists of all items."""
    windows = stored(item_windows(benchmark, width), "benchmark_windows")
    blocks = 1 + (windows.agg(F.sum(F.size("words"))).first()[0] or 0) // (MAX_BLOCK_WORDS * width)
    indexes, starts = [], []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        terms = frozenset(bytes(r[0]) for r in own.select(F.explode("words")).distinct().toLocalIterator())
        rare = stored(rare_terms(own, term_counts(docs, terms)), "benchmark_terms")
        looked_up = frozenset(bytes(r[0]) for r in rare.select("term").distinct().toLocalIterator())
        indexes.append(stored(build_postings(docs, looked_up, width), "postings"))
        starts.append(candidate_starts(indexes[-1], rare))
    return indexes[0], reduce(DataFrame.unionByName, starts)


def overlap_report(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit (words inside matches), items (ids found, sorted as strings), near_items (ids found nearby only)."""
    index, starts = search(docs, benchmark, width)
    exact = phrase_matches(starts).withColumn("span", F.struct("start", "length")).select("row_high", "row_low", "item_id", "span")
    found = exact.unionByName(near_matches(starts), allowMissingColumns=True)
    exact_id, any_id = F.when(F.col("span").isNotNull(), F.col("item_id")), F.col("item_id")
    hits = found.groupBy("row_high", "row_low").agg(
        F.collect_set("span").alias("spans"), F.array_sort(F.collect_set(exact_id)).alias("items"), F.array_sort(F.collect_set(any_id)).alias("all_items")
    )
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    counted = hits.select("row_high", "row_low", "items", F.array_except("all_items", "items").alias("near_items"), F.size(F.array_distinct(inside)).cast("bigint").alias("n_hit"))
    return index.join(counted, ["row_high", "row_low"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", "near_items")]
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns unchanged."""
    high, low = free_name(docs, "row_high"), free_name(docs, "row_low")
    hit = phrase_matches(search(docs, benchmark, width)[1]).select(F.col("row_high").alias(high), F.col("row_low").alias(low)).distinct()
    return docs.withColumns({high: F.xxhash64("doc_id", "text"), low: F.xxhash64(F.lit(1), "doc_id", "text")}).join(hit, [high, low], "left_anti").select(*docs.columns)
