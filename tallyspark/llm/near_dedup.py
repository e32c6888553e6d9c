"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles; the smallest ``SKETCH`` values of a document are
its sketch. Documents with equal shingle sets form one class, and only classes are compared.

*Candidates.* Inverted lists hold, for each run of three neighbouring values of a sketch, the
classes with that run. Two sets that share four fifths of their union always have a common
run of three when all their values are retained, and miss one in fewer than a millionth of
cases otherwise. Only in a union of five values may the common runs be two long, so sets of
up to five have lists for runs of two; sets of five have both kinds, as they can also be
similar to sets of six. Runs are as rare as rare phrases, so common shingles make no long lists.

*Links.* A large group of copies is not expanded into pairs. Each class is first compared
with one leader, first by sketches and then by full sets: of the classes in its lists, the one with most copies. What this
leaves apart is settled list by list: a class outside the list's main component is held
against the others by the similarity estimated from the union of two sketches, and then, by
full sets, against the components where the estimate allows a link. Blocks keep this work in
bounded groups, and only links found are returned, never pairs.
All links are confirmed on full shingle sets.

Odd rows: null texts and texts without words have an empty set and are linked with nothing,
not even each other; texts of fewer words than a shingle count as one shingle; repeated rows
and ids are rows of their own; a null id takes part, but never names a group that has other
ids; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, per_value, stored_alone, words_of
from tallyspark.session import stored

SKETCH = 40
RUN = 3
#: Members of one list that are compared in one group; longer lists are split.
BLOCK = 4_000
#: Shingles of members of one component that are compared in one group.
BLOCK_SHINGLES = 2_000_000
#: Estimates may fall this far below the wanted similarity: over five standard errors of a sketch.
SLACK = 0.33
SET = "struct<n: bigint, high: bigint, low: bigint, sketch: array<bigint>>"


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A-Z lower-cased."""
    words = [w.lower() for w in words_of(text)]
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def summary(text: str | None, width: int) -> tuple[int, int, int, list[int]]:
    """Size and 128-bit hash of the shingle set, and its sketch."""
    found = shingle_set(text, width)
    high, low = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8").tolist()
    return len(found), high, low, found[:SKETCH].view(np.int64).tolist()


def runs(sketch: list[int], n: int) -> list[int]:
    """Hashes of the runs of neighbouring values that a set of ``n`` shingles is listed under."""
    values, found = np.array(sketch, np.int64).view(np.uint64), []
    for width in (RUN,) if n > 5 else (2, RUN) if n == 5 else (min(2, n),):
        out = np.full(max(len(values) - width + 1, 0), width, np.uint64)
        for k in range(width):
            out = (out ^ values[k : k + len(out)]) * np.uint64(0xD6E8FEB86659FD93)
            out ^= out >> np.uint64(32)
        found += out.view(np.int64).tolist()
    return found


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def roots(links: DataFrame) -> DataFrame:
    """node, root for links (node, other) that lead each node to one other without circles, by pointer jumping."""
    while True:
        up = links.select(F.col("node").alias("other"), F.col("other").alias("above"))
        jumped = stored(links.join(up, "other", "left").select("node", F.coalesce("above", "other").alias("other"), F.col("above").isNotNull().alias("moved")), "roots")
        links = jumped.select("node", "other")
        if jumped.where("moved").isEmpty():
            return jumped.select("node", F.col("other").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """node, root (the smallest node reachable) for every node of ``links`` (node, other).

    Each round hooks every component to its smallest neighbour and follows the pointers to
    their ends, then links inside a component are dropped, until none are left.
    """
    joined, edges = None, stored(links.where("node <> other").select("node", "other").distinct(), "edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("other"))
        hooks = roots(least.where("other < node"))
        joined = hooks if joined is None else stored(
            joined.join(hooks.select(F.col("node").alias("root"), F.col("root").alias("higher")), "root", "left").select("node", F.coalesce("higher", "root").alias("root")).unionByName(hooks), "joined"
        )
        for side in ("node", "other"):
            edges = edges.join(hooks.withColumnRenamed("node", side), side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
        edges = stored(edges.where("node <> other").distinct(), "edges")
    return joined if joined is not None else links.select("node", F.col("other").alias("root")).limit(0)


NO_VALUE = np.uint64(2**64 - 1)


def union_estimates(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch to each row of ``others`` (padded with ``NO_VALUE``).

    Up to the lower of the two sketches' last values both documents' hashes are all known;
    the estimate is the shared portion of the union there.
    """
    end = np.minimum(own[-1] if len(own) == SKETCH else NO_VALUE - np.uint64(1), np.minimum(others[:, -1], NO_VALUE - np.uint64(1)))
    known = others <= end[:, None]
    shared = (np.isin(others, own) & known).sum(1)
    return shared / np.maximum(known.sum(1) + np.searchsorted(own, end, "right") - shared, 1)


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (node, other) that may be similar enough by the estimate from their sketches."""

    def estimate(a: list[int], b: list[int]) -> float:
        other = np.full((1, SKETCH), NO_VALUE)
        other[0, : len(b)] = np.array(b, np.int64).view(np.uint64)
        return float(union_estimates(np.array(a, np.int64).view(np.uint64), other)[0])

    left = pairs.join(classes.select("node", F.col("sketch").alias("a")), "node")
    both = left.join(classes.select(F.col("node").alias("other"), F.col("sketch").alias("b")), "other")
    return both.where(per_value(estimate, "double", "a", "b") >= percent / 100 - SLACK).select("node", "other")


def by_group(compare: Callable[[pa.Table], Iterator[pa.RecordBatch]], keys: tuple[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs ``compare`` on each group of rows with equal ``keys`` of a partition sorted by them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            first, second = (rows[k].to_numpy() for k in keys)
            cuts = np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1])) + 1
            for start, end in zip([0, *cuts[:-1]], cuts, strict=False):
                yield from compare(rows.slice(start, end - start))
            rest = rows.slice(cuts[-1]) if len(cuts) else rows
        if rest is not None and rest.num_rows:
            yield from compare(rest)

    return scan


def likely_groups(percent: int) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """For one list: each query with the homes whose members it may be similar to, by size and estimate."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node, root, home, query, size = (rows[c].to_numpy() for c in ("node", "root", "home", "query", "n"))
        lists = rows["sketch"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        sketches = np.full((len(lengths), SKETCH), NO_VALUE)
        sketches[np.arange(SKETCH) < lengths[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        for q in np.flatnonzero(query):
            others = np.flatnonzero(~query & (root != root[q]) & (100 * np.minimum(size, size[q]) >= percent * np.maximum(size, size[q])))
            close = others[union_estimates(sketches[q, : lengths[q]], sketches[others]) >= percent / 100 - SLACK] if len(others) else others
            if len(close):
                found = np.unique(home[close])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), node[q])), pa.array(found)], ["node", "home"])

    return compare


def links_into_group(percent: int) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """For one home: each query with one member of each other component whose full set is similar enough."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node, root, query = (rows[c].to_numpy() for c in ("node", "root", "query"))
        lists = rows["shingles"].combine_chunks()
        sizes, values = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy()
        starts, (distinct, number) = np.cumsum(sizes) - sizes, np.unique(values, return_inverse=True)
        for q in np.flatnonzero(query):
            others = np.flatnonzero(~query & (root != root[q]))
            own = np.zeros(len(distinct), bool)
            own[number[starts[q] : starts[q] + sizes[q]]] = True
            shared = np.add.reduceat(own[number], starts, dtype=np.int64)[others]
            union = sizes[others] + sizes[q] - shared
            close = others[100 * shared >= percent * union]
            if len(close):
                linked = close[np.unique(root[close], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), node[q])), pa.array(node[linked])], ["node", "other"])

    return compare


def blocks_of(column: str) -> Column:
    """A column of all block numbers below ``column``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(column) - 1))


def with_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with root and home of each node; a node without a place is its own."""
    return rows.join(places, "node", "left").withColumns({"root": F.coalesce("root", "node"), "home": F.coalesce("home", "node")})


def links_between(shared: DataFrame, classes: DataFrame, sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """node, other: links that join components wherever similar sets stand apart.

    ``places``: node, root (its component) and home: the component, or for a class that was
    not linked with its leader, the leader's component. In lists that hold several
    components, classes outside the main one are queries. Sketches tell in which homes a
    query may have links; its full set is then compared with all of their members. Members are dealt over blocks, queries go to every block.
    """
    placed = with_places(shared, places)
    main = placed.groupBy("run").agg(F.max_by("root", "weight").alias("main"), F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("run", "main")
    mixed = placed.join(main, "run").join(classes.select("node", "n", "sketch"), "node").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    members = mixed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("query", F.lit(False))
    queries = mixed.where("root <> main").withColumn("block", blocks_of("blocks")).withColumn("query", F.lit(True))
    dealt = members.unionByName(queries).select("run", "block", "node", "root", "home", "query", "n", "sketch").repartition("run", "block").sortWithinPartitions("run", "block")
    homes = stored_alone(dealt.mapInArrow(by_group(likely_groups(percent), ("run", "block")), "node bigint, home bigint").distinct(), "likely_homes")

    full = stored(with_places(sets.select("node", F.size("shingles").alias("n")), places), "places")
    sizes = full.join(homes.select("home").distinct(), "home").groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = full.join(sizes, "home").select("home", "node", "root", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(False).alias("query"))
    queries = homes.join(sizes, "home").join(full.select("node", "root"), "node").select("home", "node", "root", blocks_of("blocks").alias("block"), F.lit(True).alias("query"))
    dealt = members.unionByName(queries).join(sets.select("node", "shingles"), "node").repartition("home", "block").sortWithinPartitions("home", "block")
    return dealt.mapInArrow(by_group(links_into_group(percent), ("home", "block")), "node bigint, other bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` with its group of near-duplicates.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id of the group), group_id (null
    for empty sets), row_high and row_low (a hash of id and text). ``percent`` is the least share of the union that two
    linked documents' sets of ``width``-word shingles have in common; at least 80.
    """
    if percent < 80:
        raise ValueError("runs of three retained values find similarities of 80 percent and more")
    set_of = per_value(lambda text: summary(text, width), SET, "text")
    row = [F.xxhash64("doc_id", "text").alias("row_high"), F.xxhash64(F.lit(1), "doc_id", "text").alias("row_low")]
    rows = stored(docs.select("doc_id", *row, set_of.alias("s")).select("doc_id", "row_high", "row_low", "s.*"), "sketches")
    grouped = rows.where("n > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("sketch").alias("sketch"),
        F.min_by(F.struct("row_high", "row_low"), "row_high").alias("row"),
    )
    classes = stored_alone(grouped.select("*", "row.*", F.monotonically_increasing_id().alias("node")).drop("row"), "classes")
    weight = F.shiftleft(F.least("copies", F.lit(2**30)), 32) + F.pmod(F.xxhash64("node"), F.lit(2**32))
    lists = classes.select("node", weight.alias("weight"), F.explode(per_value(runs, "array<bigint>", "sketch", "n")).alias("run"))
    leaders = lists.groupBy("run").agg(F.max_by("node", "weight").alias("leader"), F.max("weight").alias("top"), F.count("*").alias("members")).where("members > 1")
    shared = stored_alone(lists.join(leaders, "run"), "lists")

    # A leader outweighs those who follow it, so links lead up without circles.
    chosen = shared.groupBy("node").agg(F.max_by("leader", "top").alias("other"), F.max("top").alias("top"), F.max("weight").alias("weight"))
    chosen = stored(chosen.select("node", F.when(F.col("top") > F.col("weight"), F.col("other")).alias("other")), "leaders")
    best = chosen.where("other is not null")
    pairs = stored_alone(likely(best, classes, percent), "likely_links")

    # Texts and sets are large: they move once to their class, and then once to their leader.
    leads = pairs.select(F.col("other").alias("node"), F.lit(True).alias("leads")).distinct()
    involved = classes.select("node", "row_high", "row_low").join(chosen.select("node"), "node").join(pairs, "node", "left").join(leads, "node", "left")
    high, low = free_name(docs, "row_high"), free_name(docs, "row_low")
    texts = docs.select("text", row[0].alias(high), row[1].alias(low)).join(involved.withColumnsRenamed({"row_high": high, "row_low": low}), [high, low]).dropDuplicates([high, low])
    full = per_value(lambda text: shingle_set(text, width).view(np.int64).tolist(), "array<bigint>", "text")
    sets = stored_alone(texts.select("node", "other", "leads", full.alias("shingles")), "shingle_sets")
    leaders = sets.where("leads").select(F.col("node").alias("other"), F.col("shingles").alias("b"))
    close = similar(F.size(F.array_intersect("shingles", "b")), F.size("shingles"), F.size("b"), percent)
    links = stored_alone(sets.where("other is not null").select("node", "other", "shingles").join(leaders, "other").where(close).select("node", "other"), "links")
    rooted = roots(links)
    led = best.select("node", F.col("other").alias("leader")).join(rooted.select(F.col("node").alias("leader"), F.col("root").alias("above")), "leader", "left")
    places = stored(led.join(rooted, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.coalesce("root", "above", "leader").alias("home")), "places")
    rooted = components(links.unionByName(links_between(shared, classes, sets, places, percent)))

    # Equal sets share a class, linked classes share a root.
    groups = classes.join(rooted, "node", "left").select("high", "low", "first_id", F.coalesce("root", "node").alias("root"))
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("high", "low", "component_id", F.col("root").alias("group_id"))
    linked = rows.where("n > 0").join(named, ["high", "low"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id", "group_id", "row_high", "row_low")
    alone = rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(None).cast("bigint").alias("group_id"), "row_high", "row_low")
    return linked.unionByName(alone)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns unchanged.

    Documents with an empty set all stay, but of rows with equal id and text only one does.
    """
    high, low = free_name(docs, "row_high"), free_name(docs, "row_low")
    found = near_duplicates(docs, width, percent).where("doc_id <=> component_id")
    one = F.min_by(F.struct(F.col("row_high").alias(high), F.col("row_low").alias(low)), "row_high").alias("row")
    alone = F.when(F.col("group_id").isNull(), F.col("row_high"))
    kept = found.groupBy("group_id", alone).agg(one).select("row.*")
    rows = docs.withColumns({high: F.xxhash64("doc_id", "text"), low: F.xxhash64(F.lit(1), "doc_id", "text")})
    return rows.dropDuplicates([high, low]).join(kept, [high, low], "left_semi").select(*docs.columns)
