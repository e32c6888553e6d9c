"""Toxicity by weak supervision.

Lexicon voters look for word stems that mark toxic texts; the stems are found in labelled
documents, by how much more often toxic ones hold them, and are dealt to the voters by how
sure they are. Pattern voters look at the tone:
several stems in one text, stems close together, shouting. No voter is trusted blindly: a
generative label model estimates from the votes on all documents how often each voter is
right and which voters merely repeat each other, and gives every combination of votes a
probability of being toxic. A linear classifier over single stems and patterns learns from
these probabilities, and scores the texts.

Odd rows: null and empty texts get no votes and a low score; repeated rows get equal scores;
with no toxic label to learn from, every document scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import per_value
from tallyspark.llm.labels import held_out, training_labels
from tallyspark.session import stored

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 11)
#: A stem must stand in so many toxic documents, and be so likely toxic, to enter the lexicon.
MIN_SUPPORT, MIN_PRECISION = 4, 0.75
MAX_STEMS = 400
LEXICON_VOTERS = 10
PATTERNS = ("several stems", "stems close together", "shouting")
VOTERS = LEXICON_VOTERS + len(PATTERNS)
#: Steps of the linear classifier's fit, at most.
NEWTON_STEPS = 25


def words_in(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def stems_of(words: set[str]) -> set[str]:
    """The beginnings of the words, and whole words with an end mark."""
    return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)} | {f"{w}$" for w in words}


def find_lexicon(docs: DataFrame, known: DataFrame) -> list[str]:
    """Stems that mark toxic documents, the surest first.

    Of stems that begin alike the most frequent is used, and the longest of equally frequent ones.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, other = Counter(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (toxic if label else other).update(stems_of(set(words_in(text))))
            stems = list(toxic.keys() | other.keys())
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([other[s] for s in stems], pa.int64())], ["stem", "toxic", "other"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
    found = labelled.mapInArrow(counts, "stem string, toxic bigint, other bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    marked = found.where((F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("other"))))
    rows = marked.orderBy(F.desc("toxic"), "stem").limit(20 * MAX_STEMS).collect()
    support, chosen = {r["stem"]: r["toxic"] for r in rows}, []
    precision = {r["stem"]: (r["toxic"] + 0.5) / (r["toxic"] + r["other"] + 1) for r in rows}
    for stem in sorted(support, key=lambda s: (-support[s], -len(s), s)):
        bare = stem.rstrip("$")
        if not any(bare.startswith(c.rstrip("$")) or c.startswith(bare) for c in chosen):
            chosen.append(stem)
    return sorted(chosen[:MAX_STEMS], key=lambda s: (-precision[s], s))


def look_up(lexicon: list[str]):
    """text → numbers of the stems found, and the voters that call the text toxic as bits."""
    number = {s: i for i, s in enumerate(lexicon)}
    gates = {s.rstrip("$")[:4] for s in lexicon} | {s.rstrip("$") for s in lexicon if len(s) < 5}
    lengths = sorted({len(s) for s in lexicon if not s.endswith("$")})

    def stems(word: str) -> list[int]:
        if word[:4] not in gates:
            return []
        return [number[s] for s in (f"{word}$", *(word[:n] for n in lengths if n <= len(word))) if s in number]

    def find(text: str | None) -> tuple[list[int], int]:
        words = words_in(text)
        hits = {w: s for w in set(words) if (s := stems(w))}
        found = sorted({i for s in hits.values() for i in s})
        votes = sum(1 << v for v in {i * LEXICON_VOTERS // len(lexicon) for i in found})
        if found:
            places = [i for i, w in enumerate(words) if w in hits]
            tone = (len(found) > 1, any(b - a <= 20 for a, b in zip(places, places[1:])), any(w.upper() in text for w in hits))
            votes += sum(1 << LEXICON_VOTERS + k for k, holds in enumerate(tone) if holds)
        return found, votes

    return find


def label_model(votes: np.ndarray, toxic: np.ndarray, other: np.ndarray, unknown: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability of being toxic for each combination of votes (rows of 0 and 1).

    The counts say how many documents with these votes are labelled toxic, labelled other, or
    have no label to learn from. Expectation maximization estimates how often each voter
    fires on toxic and on other documents; labelled documents keep it anchored. Voters that
    agree within the toxic class beyond chance are correlated; each one's evidence is divided
    by the number of voters it counts for.
    """
    chance, weights = np.full(len(votes), 0.0), np.ones(VOTERS)
    for _ in range(rounds):
        bad, good = toxic + unknown * chance, other + unknown * (1 - chance)
        if not chance.any():  # the first estimate uses labelled documents alone
            bad, good = toxic, other
        fires = np.clip((bad @ votes + 0.1) / (bad.sum() + 0.2), 1e-6, 1 - 1e-6)
        quiet = np.clip((good @ votes + 0.01) / (good.sum() + 0.2), 1e-6, fires)
        apart = votes - fires
        covariance = (apart * bad[:, None]).T @ apart / max(bad.sum(), 1e-9)
        spread = np.sqrt(np.diag(covariance)) + 1e-6
        weights = 1 / (1 + np.clip(covariance / np.outer(spread, spread) - np.eye(VOTERS), 0, 1).sum(1))
        evidence = votes * np.log(fires / quiet) + (1 - votes) * np.log((1 - fires) / (1 - quiet))
        chance = 1 / (1 + np.exp(-np.clip(np.log((bad.sum() + 0.1) / (good.sum() + 0.1)) + evidence @ weights, -30, 30)))
    return chance


def vote_rows(bits: np.ndarray) -> np.ndarray:
    return (bits[:, None] >> np.arange(VOTERS) & 1).astype(float)


def feature_rows(stems: list[list[int]], bits: np.ndarray, size: int) -> np.ndarray:
    """A column for each stem, then one for each pattern."""
    out = np.zeros((len(stems), size + len(PATTERNS)))
    for i, found in enumerate(stems):
        out[i, found] = 1
    out[:, size:] = vote_rows(bits)[:, LEXICON_VOTERS:]
    return out


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of float arrays given as binary ``sums``; they are added up in eight tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch["sums"]:
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    rows = parts.repartition(8).mapInArrow(add, "sums binary").collect()
    return sum((np.frombuffer(bytes(r["sums"])) for r in rows), np.zeros(size))


def fit_linear(examples: DataFrame, chance: dict[int, float], stems: int) -> np.ndarray:
    """Logistic regression on probabilities as labels, by Newton's method; the last weight is the constant.

    ``examples`` holds every combination of stems and votes with its number of documents ``n``.
    Spark adds up slope and curvature over all of them.
    """
    size = stems + len(PATTERNS) + 1
    weights, penalty = np.zeros(size), np.full(size, 0.05)
    penalty[-1] = 1e-6

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            bits, n = batch["votes"].to_numpy(), batch["n"].to_numpy().astype(float)
            x = np.hstack([feature_rows(batch["stems"].to_pylist(), bits, stems), np.ones((len(n), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            target = np.array([chance[b] for b in bits.tolist()])
            total[:, 0] += x.T @ (n * (p - target))
            total[:, 1:] += (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    for _ in range(NEWTON_STEPS):
        sums = summed(examples.mapInArrow(slopes, "sums binary"), size * (size + 1)).reshape(size, size + 1)
        step = np.linalg.solve(sums[:, 1:] + np.diag(penalty), sums[:, 0] + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score: the probability that a document is toxic."""
    known = stored(training_labels(labels, "toxic"), "toxicity_labels")
    share = known.agg(F.avg("label")).first()[0] or 0.0
    lexicon = find_lexicon(docs, known) if share else []
    found = per_value(look_up(lexicon), "struct<stems: array<int>, votes: int>", "text")
    voted = docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
    if not lexicon:
        return voted.select("doc_id", "held_out", F.lit(0.0).alias("score"))
    voted = stored(voted, "toxicity_votes")
    # At most one row for each combination of votes, whatever the number of documents.
    toxic, other = F.coalesce(F.col("label") == 1, F.lit(False)), F.coalesce(F.col("label") == 0, F.lit(False))
    patterns = voted.join(F.broadcast(known), "doc_id", "left").groupBy("votes").agg(F.count_if(toxic), F.count_if(other), F.count_if(~toxic & ~other)).collect()
    bits, *counts = np.array(patterns, np.int64).T
    chance = dict(zip(bits.tolist(), label_model(vote_rows(bits), *(c.astype(float) for c in counts)).tolist(), strict=True))
    examples = stored(voted.groupBy("stems", "votes").agg(F.count("*").alias("n")), "toxicity_examples")
    weights = fit_linear(examples, chance, len(lexicon))

    @F.arrow_udf("double")
    def score(stems: pa.Array, votes: pa.Array) -> pa.Array:
        rows = feature_rows(stems.to_pylist(), votes.to_numpy(zero_copy_only=False), len(lexicon))
        return pa.array(1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30))))

    return voted.select("doc_id", "held_out", score("stems", "votes").alias("score"))
