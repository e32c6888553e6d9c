"""Spelling variants: rare words that are one letter away from a much more frequent one.

*Words* are runs of letters, counted over all texts. Two words are near if one inserted, deleted or
replaced letter turns one into the other. A word's form is its most frequent near word, if that is
at least five times as frequent; following forms leads to the word's root.

*Search.* A word is a point: how often it has each letter. One inserted letter adds 1 to one count, one
replaced letter moves 1 from one count to another, so near words are at most 2 apart. For each word
length, a k-d tree splits the points at medians of single counts. A word is held against the leaves of
its own and of the next length that a near word can lie in: going down, it may cross to the other side of one
split for each count that the edit may raise or lower. Within a leaf, one matrix product gives the
letters that words share, and pairs that share enough have their letters compared in order.

*Scale.* The trees are fitted on ``SAMPLE`` words, chosen by hash; they bound the work of a task but do
not affect what is found, as every word goes to its leaf and every search to all leaves in reach. A leaf with
very many words is searched in several blocks. Only words, never texts, are shuffled.

Odd rows: null, empty and letterless texts have no words; repeated rows count each time; ties go to the
first word in code-point order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.near_dedup import roots
from tallyspark.session import stored

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Counts that make a point: one for each letter from a to z, the others share the rest.
COUNTS = 32
#: Words that the trees are fitted on, and words that a leaf should hold.
SAMPLE, LEAF = 200_000, 800
#: Words of a leaf that are compared at once with all searches of the leaf.
BLOCK = 4_000
#: Pairs of words in one matrix product.
CELLS = 4_000_000

#: A node is (count, highest value on the low side, low side, high side), a leaf is its number.
Tree = tuple | int


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id, word for every run of letters in ``docs``, A-Z lower-cased."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), 0)).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word, n of the words that are long and frequent enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letters(words: np.ndarray) -> np.ndarray:
    """The code points of each word, in rows that end in zeros."""
    return np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)


def points(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter, as one row of ``COUNTS`` numbers."""
    place = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (COUNTS - 26)) + np.arange(len(codes))[:, None] * COUNTS
    return np.bincount(place[codes > 0], minlength=len(codes) * COUNTS).reshape(-1, COUNTS)


def fitted(found: np.ndarray, most: float, numbers: Iterator[int]) -> Tree:
    """A tree whose leaves hold at most ``most`` of the points, unless equal points are more."""
    axis = int(found.var(0).argmax())
    values = np.sort(found[:, axis])
    if len(found) > most and values[0] < values[-1]:
        cut = int(min(values[len(values) // 2], values[-1] - 1))
        low = found[:, axis] <= cut
        return axis, cut, fitted(found[low], most, numbers), fitted(found[~low], most, numbers)
    return next(numbers)


def reached(tree: Tree, found: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``found`` that have a place in it after raising up to ``up`` and lowering up to ``down`` counts by 1."""
    waiting = [(tree, np.arange(len(found)), found, np.full(len(found), up), np.full(len(found), down))]
    while waiting:
        node, rows, at, ups, downs = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, low, high = node
        value = at[:, axis]
        for side, stays, crosses, step in ((low, value <= cut, (value == cut + 1) & (downs > 0), -1), (high, value > cut, (value == cut) & (ups > 0), 1)):
            go = stays | crosses
            moved = at[go]
            moved[:, axis] += step * crosses[go]
            waiting.append((side, rows[go], moved, ups[go] - (crosses[go] & (step > 0)), downs[go] - (crosses[go] & (step < 0))))


def forest(words: DataFrame) -> dict[int, Tree]:
    """A tree for each word length; its leaves have numbers of their own."""
    total = words.count()
    sample = np.array([r["word"] for r in words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect()], dtype=str)
    lengths, numbers = np.char.str_len(sample), iter(range(2**31))
    most = max(LEAF * len(sample) / max(total, 1), 8)
    return {int(n): fitted(points(letters(sample[lengths == n])), most, numbers) for n in np.unique(lengths)}


def dealt(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """leaf, word, n, searches: each word in its leaf, and as a search in every leaf where near words of its own or the next length may be."""
    other = 2**31 - 1 - np.arange(64)  # leaves for lengths outside the sample

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch["word"].to_pylist(), dtype=str)
            lengths = np.char.str_len(texts)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                found = points(letters(texts[rows]))
                for length, up, down, searches in ((n, 0, 0, False), (n, 1, 1, True), (n + 1, 1, 0, True)):
                    for leaf, of in reached(trees.get(int(length), int(other[length % 64])), found, up, down):
                        chosen = batch.take(pa.array(rows[of]))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(of), leaf, np.int32)), *chosen.columns, pa.array(np.full(len(of), searches))], ["leaf", "word", "n", "searches"])

    return words.select("word", "n").mapInArrow(deal, "leaf int, word string, n bigint, searches boolean")


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by replacing one letter, or by inserting one where it is shorter."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    same = a == b
    inserted = (np.logical_and.accumulate(same, 1)[:, :-1] | (a[:, :-1] == b[:, 1:])).all(1)
    return np.where((a > 0).sum(1) == (b > 0).sum(1), (~same).sum(1) == 1, inserted)


def near_pairs(searches: np.ndarray, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near words, each pair of a search and a member once; members are as long as a search or longer by one letter."""
    a, b = letters(searches), letters(members)
    pa_, pb = points(a), points(b)
    # A count of 3 is written as 1 1 1 0 ..., so the product of two words is the number of letters they share.
    levels = np.arange(max(pa_.max(), pb.max()))
    left, right = (np.ascontiguousarray((p[:, :, None] > levels).reshape(len(p), -1), np.float32) for p in (pa_, pb))
    used = right.any(0)
    left, right = left[:, used], right[:, used].T.copy()
    enough = np.where((a > 0).sum(1)[:, None] == np.unique((b > 0).sum(1)), (a > 0).sum(1)[:, None] - 1, (a > 0).sum(1)[:, None])
    lengths = np.unique((b > 0).sum(1), return_inverse=True)[1]
    size = max(CELLS // len(members), 1)
    for start in range(0, len(searches), size):
        i, j = np.nonzero(left[start:start + size] @ right >= enough[start:start + size][:, lengths])
        i += start
        near = one_edit(a[i], b[j])
        yield i[near], j[near]


def searched(rows: pa.Table) -> pa.Table:
    """For one block of a leaf: the near words found for each word, as their number and the most frequent of them."""
    words, counts, is_search = np.array(rows["word"].to_pylist(), dtype=str), rows["n"].to_numpy(), rows["searches"].to_numpy()
    queries, members = np.flatnonzero(is_search), np.flatnonzero(~is_search)
    if not len(queries) or not len(members):
        return FOUND.empty_table()
    pairs = [(queries[i], members[j]) for i, j in near_pairs(words[queries], words[members])]
    word, near = (np.concatenate(p) for p in zip(*pairs, strict=True))
    # Words of the next length do not search among shorter ones: their pairs are turned round.
    lengths = np.char.str_len(words)
    longer = lengths[word] < lengths[near]
    word, near = np.concatenate([word, near[longer]]), np.concatenate([near, word[longer]])
    order = np.lexsort((words[near], -counts[near], words[word]))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, words[word][1:] != words[word][:-1])[:len(word)])
    sizes = np.diff(np.append(first, len(word)))
    return pa.Table.from_arrays([pa.array(words[word[first]].tolist(), pa.string()), pa.array(sizes, pa.int64()), pa.array(counts[near[first]], pa.int64()), pa.array(words[near[first]].tolist(), pa.string())], schema=FOUND)


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def nearest(words: DataFrame) -> DataFrame:
    """word, n_near and the most frequent near word (best, best_n) of each of the ``words`` (word, n) that has one."""
    rows = dealt(words, forest(words))
    sizes = rows.where("not searches").groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    split = rows.join(sizes, "leaf", "left")
    block = F.when(F.col("searches"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), "blocks")))
    blocks = split.withColumn("block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(block)))
    found = blocks.select("leaf", "block", "word", "n", "searches").groupBy("leaf", "block").applyInArrow(searched, "word string, n_near bigint, best_n bigint, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best"))).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("b.best").alias("best"), (-F.col("b.less")).alias("best_n"))


def variants(words: DataFrame, times: float = 5) -> DataFrame:
    """Each of the ``words`` (word, n) with its form and root: word, form, root, n, n_near, form_n.

    The form is the most frequent near word if it is ``times`` as frequent, else null. As forms are more frequent than
    their words, following them always ends, at the root.
    """
    if times <= 1:
        raise ValueError("forms must be more frequent than their words, or following them may go in circles")
    words = stored(words, "vocabulary")
    is_form = F.col("best_n") >= times * F.col("n")
    joined = words.join(nearest(words), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n"))
    found = stored(joined, "spelling_forms")
    ends = roots(found.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("other"))).withColumnRenamed("node", "word")
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
