"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule rejects a document when one of its measures exceeds a cutoff. Cutoffs are not
guessed: a labelled holdout of good documents shows how many each cutoff would reject, and
a cutoff is used only if an exact binomial test certifies that its false-rejection rate in
the stratum stays below the rule's share of the allowed rate. Cutoffs of a rule are tested
from the loosest to the strictest, stopping at the first that fails, which needs no
correction; the error probability is divided over all rules and strata (Bonferroni). So,
with probability ``confidence``, no stratum loses more than ``max_false_rejection`` of its
good documents. A stratum with too few labels to certify anything keeps all documents.

Odd rows: a null or empty text has no words, fails the base rule and is rejected; a null or
unlisted language falls in the stratum "other"; repeated rows are judged alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, per_value, word_hashes, words_of
from tallyspark.session import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: The strata: documents of these languages, and all others together.
LANGUAGES = ("en", "de", "fr", "es")
#: Cutoffs of each measure, from the loosest to the strictest.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "capital_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "exclamations_per_word": (1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "repeated_word_share": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
}
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    + ", ".join(f"{name} double" for name in CUTOFFS)
)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words lying in windows of ``width`` words that occur twice or more in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes, windows = word_hashes(words), np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    in_order = np.sort(windows)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    repeated, inside = np.isin(windows, twice), np.zeros(len(words), bool)
    for k in range(width):
        inside[k : k + n] |= repeated
    return int(inside.sum())


def measure(text: str | None) -> tuple:
    """The measures of one whole text, in the order of ``MEASURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    symbols = int(seen[list(SYMBOLS)].sum())
    capitals, small = int(seen[65:91].sum()), int(seen[97:123].sum())
    space = int(seen[9:14].sum() + seen[32])
    repeated_lines, repeated = len(lines) - len(set(lines)), repeated_window_words(words)
    n = max(len(words), 1)
    return (
        len(words), len(data) - int(seen[0x80:0xC0].sum()) - space, symbols, repeated_lines, repeated,
        symbols / n, capitals / max(capitals + small, 1), int(seen[33]) / n, repeated_lines / max(len(lines), 1), repeated / n,
    )


def measures(text: Column | str) -> Column:
    return per_value(measure, f"struct<{MEASURES.replace(' ', ': ').replace(',: ', ', ')}>", text)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def stratum(lang: Column) -> Column:
    return F.when(lang.isin(*LANGUAGES), lang).otherwise("other")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p, where k < n * p.

    Terms shrink geometrically below k, so the sum ends when they no longer count.
    """
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return total


def certified(rejected: list[int], n: int, rate: float, error: float) -> int:
    """How many cutoffs, from the loosest on, are certified, given the good documents of n that each rejects."""
    for i, k in enumerate(rejected):
        if k >= rate * n or binomial_tail(k, n, rate) > error:  # the exact upper bound exceeds the rate
            return i
    return len(rejected)


def calibrate(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95) -> dict[str, dict[str, float]]:
    """The cutoffs to use, by stratum and measure.

    ``measured`` holds doc_id, lang and m (the measures). Labelled documents that pass the
    base rule are the holdout; a document with contradicting labels counts as bad. Of the
    certified cutoffs, the loosest that rejects the most bad documents is used. Spark counts
    rejections for every cutoff; one row per stratum reaches the driver.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    m, good = F.col("m"), F.col("quality") == 1
    counts = [
        F.count_if((m[name] > cut) & (good if kind == "good" else ~good)).alias(f"{kind}_{name}_{i}")
        for kind in ("good", "bad") for name, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)
    ]
    holdout = measured.where(~base_failed(m)).join(known, "doc_id")
    found = holdout.groupBy(stratum(F.col("lang")).alias("stratum")).agg(F.count_if(good).alias("n"), *counts).collect()
    rate, error = max_false_rejection / len(CUTOFFS), (1 - confidence) / (len(CUTOFFS) * (len(LANGUAGES) + 1))
    cutoffs: dict[str, dict[str, float]] = {}
    for row in found:
        for name, cuts in CUTOFFS.items():
            usable = certified([row[f"good_{name}_{i}"] for i in range(len(cuts))], row["n"], rate, error)
            caught = [row[f"bad_{name}_{i}"] for i in range(usable)]
            if any(caught):
                cutoffs.setdefault(row["stratum"], {})[name] = cuts[caught.index(max(caught))]
    return cutoffs


def passes(m: Column, lang: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether a document meets the base rule and all certified rules of its stratum."""
    rejected = base_failed(m)
    for name, rules in cutoffs.items():
        for measure_name, cut in rules.items():
            rejected = rejected | ((stratum(lang) == name) & (m[measure_name] > cut))
    return ~rejected


def measured_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "lang", measures("text").alias("m"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; columns unchanged.

    Texts are measured once and stored with their measures, as measuring takes longer than writing.
    """
    m = free_name(docs, "measures")
    measured = stored(docs.withColumn(m, measures("text")), "measured_documents")
    cutoffs = calibrate(measured.select("doc_id", "lang", F.col(m).alias("m")), labels)
    return measured.where(passes(F.col(m), F.col("lang"), cutoffs)).select(*docs.columns)
