"""Secrets in texts: assigned passwords and tokens, access keys, hexadecimal keys, and other random strings.

The first three kinds are found by patterns. Strings that no pattern covers are put to a battery of
randomness tests, as generated secrets look random and words and identifiers do not. The smallest of
the usual encodings (``ENCODINGS``) that has all of a string's characters gives the alphabet. A random
string passes three tests at ``ALPHA``: chi-squared for equally frequent characters, runs above
and below the middle of the alphabet, and correlation of neighbours.

Short strings pass these tests easily. How likely an ordinary string is to look as random as a given one is
therefore taken from the number of its pairs of equal characters: an ordinary string of n characters
has about n (n-1) / 2 times the encoding's rate of them, many more than a random one if it is long. Over
the different strings of the whole corpus, the Benjamini-Hochberg rule turns these probabilities into
a cutoff that keeps the expected share of ordinary strings among those reported below ``FALSE_SHARE``.

Everything is built from Spark's own functions. Texts are read once and never shuffled or stored.

Odd rows: null and empty texts have no secrets; repeated rows get equal results; very long strings
are tested whole; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name
from tallyspark.session import stored

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: What each kind looks like, in the order in which kinds are listed. An assigned value is the pattern's group.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED = 8
#: Alphabets, smallest first, and how often two characters of an ordinary string in them are equal: decimal numbers for
#: hexadecimal digits, words and identifiers for others.
ENCODINGS = [
    (DIGITS + "abcdef", 0.1), (DIGITS + "ABCDEF", 0.1), (LOWER, 0.065), (UPPER, 0.065), (UPPER + "234567", 0.065),
    (DIGITS + LOWER, 0.06), (DIGITS + UPPER, 0.06), (UPPER + LOWER + DIGITS + "+/", 0.055), (UPPER + LOWER + DIGITS + "-_", 0.055), (UPPER + LOWER + DIGITS + "+/-_", 0.055),
]
#: A random string fails each test this often, which is beyond so many standard deviations.
ALPHA, BEYOND = 0.001, 3.29
FALSE_SHARE = 0.01
#: Stands around each match while a text is taken apart.
MARK = "\x01"


def running_total(values: Column) -> Column:
    """For each number in an array, the sum of those before it; in blocks, as Spark copies an array to append to it."""

    def scan(numbers: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("sums"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(numbers, start, lambda a, x: F.struct(F.concat(a["sums"], F.array(a["total"])).alias("sums"), (a["total"] + x).alias("total")), lambda a: a["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / 256).cast("int")), lambda b: F.slice(values, b * 256 + 1, F.lit(256)))
    before = scan(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda a, x: a + x)))
    return F.flatten(F.zip_with(blocks, before, lambda block, offset: F.transform(scan(block), lambda x: x + offset)))


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value`` of each match of ``pattern``, leftmost first, in code points with the end exclusive."""
    marked = F.regexp_replace(F.translate(text, MARK, "\x02"), f"({pattern})", f"{MARK}$1{MARK}")
    pieces = F.split(marked, MARK, -1)
    starts = running_total(F.transform(pieces, lambda p: F.length(p).cast("bigint")))
    placed = F.zip_with(pieces, starts, lambda p, s: F.struct(s.alias("start"), (s + F.length(p)).alias("end"), p.alias("value")))
    return F.when(text.rlike(pattern), F.filter(placed, lambda _, i: i % 2 == 1)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string>>"))


def _count(value: Column, part: Column | str) -> Column:
    """How often ``part``, which cannot overlap itself, occurs."""
    part = F.lit(part) if isinstance(part, str) else part
    return (F.length(value) - F.length(F.replace(value, part, F.lit("")))) / F.length(part)


def ordinary_chance(value: Column) -> Column:
    """How likely an ordinary string is to look as random as ``value``; 1 if a random one would hardly look like it."""
    chance = F.lit(1.0)
    n = F.length(value).cast("double")
    for alphabet, rate in reversed(ENCODINGS):
        size, letters = len(alphabet), F.array(*map(F.lit, alphabet))
        squares = F.aggregate(letters, F.lit(0.0), lambda a, c: a + F.pow(_count(value, c), F.lit(2)))
        # Chi-squared, as a normal deviate by its cube root.
        chi, spread = squares * size / n - n, 2 / (9 * (size - 1))
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread)
        sides = F.translate(value, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
        ones = _count(sides, "1")
        both = 2 * ones * (n - ones)
        expected = both / n + 1
        runs = (_count(sides, "01") + _count(sides, "10") + 1 - expected) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
        places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
        products = F.zip_with(places, F.slice(places, F.lit(2), F.size(places)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
        serial = F.aggregate(products, F.lit(0.0), lambda a, x: a + x) / F.sqrt(n - 1) / ((size * size - 1) / 12)
        is_random = (uneven < BEYOND) & (F.abs(runs) < BEYOND) & (F.abs(serial) < BEYOND)
        # Pairs of equal characters are about Poisson distributed; half of exp(-z^2/2) is above the lower tail at -z.
        fewer = F.greatest(2 * (F.sqrt(n * (n - 1) / 2 * rate) - F.sqrt((squares - n) / 2 + 1)), F.lit(0.0))
        chance = F.when(F.translate(value, alphabet, "") == "", F.when(is_random, F.exp(-fewer * fewer / 2) / 2).otherwise(1.0)).otherwise(chance)
    return chance


def cutoff(chances: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The Benjamini-Hochberg cutoff for the different strings in ``chances`` (value, chance); chances are rounded up to a hundredth of a power of ten."""
    step = F.greatest(F.floor(F.log10("chance") * 100) + 1, F.lit(-30_000))
    counts = chances.groupBy(F.xxhash64("value").alias("value")).agg(F.min(step).alias("step")).groupBy("step").agg(F.count("*").alias("n")).orderBy("step").collect()
    total, seen, best = sum(r["n"] for r in counts), 0, 0.0
    for row in counts:
        seen += row["n"]
        edge = 10 ** (row["step"] / 100)
        best = edge if edge <= false_share * seen / total else best
    return best


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with a new column ``secrets``: kind, start, end and value of each, by start, then in the order of kinds.

    A random string that overlaps a secret of another kind is not reported again.
    """
    name, own = free_name(docs, "secrets"), [c for c in docs.columns if c != text]
    found = {kind: matches(F.col(text), pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda m: F.length(F.regexp_extract(m["value"], PATTERNS["assign"], 1)) >= MIN_ASSIGNED)

    def listed(kind: str, chance=lambda _: F.lit(0.0)) -> Column:
        order = list(PATTERNS).index(kind)
        return F.transform(found[kind], lambda m: F.struct(m["start"], F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"], m["value"], chance(m["value"]).alias("chance")))

    known = F.concat(*[listed(kind) for kind in PATTERNS if kind != "random"])
    spans = docs.select(*own, known.alias(name), listed("random", ordinary_chance).alias(f"{name}_random"))
    new = F.filter(f"{name}_random", lambda r: ~F.exists(name, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    spans = stored(spans.select(*own, F.concat(name, new).alias(name)), "secrets")
    tested = spans.select(F.explode(name).alias("s")).where("s.kind = 'random'").select("s.value", "s.chance")
    limit = cutoff(tested)
    kept = F.sort_array(F.filter(name, lambda s: s["chance"] <= limit))
    return spans.withColumn(name, F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))))
