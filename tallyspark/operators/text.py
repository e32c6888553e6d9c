"""Word statistics over text corpora.

Counting is ``explode`` then ``groupBy(word).count()``: the aggregate is partial per task,
so frequent words ("the") are combined before the shuffle and the shuffle carries at most
one row per distinct word and task. Top-k reports then take ``orderBy.limit``, which
keeps k rows per task instead of sorting the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import text as T
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.topk import top_by_count
from tallyspark.session import stored

# Default stop words removed from content-word counts: common English function words.
DEFAULT_STOPWORDS = (
    "the and of to a i you my that is in not it me with be your his this but for he have as so what "
    "will her no all by do are our we on if or him"
).split()


def tokenize(lines: DataFrame, mode: str = "whitespace", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token table: one row per token occurrence, column ``word`` (plus ``keep`` columns)."""
    exploded = lines.select(*keep, F.explode(T.raw_tokens(F.col("line"), mode)).alias("word"))
    return exploded.select(*keep, T.normalize_token(F.col("word"), mode).alias("word"))


def word_counts(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """Frequencies ``word, n`` of the tokens of ``mode``."""
    return tokenize(lines, mode).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def normalized_word_counts(lines: DataFrame) -> DataFrame:
    """Frequencies of lower-case, letters-only words; the empty word included."""
    return word_counts(lines, "ascii_alpha")


def content_word_counts(lines: DataFrame, stopwords=None, min_count: int = 4) -> DataFrame:
    """Frequencies of words left after removing punctuation, non-ASCII and stop words,
    keeping words seen at least ``min_count`` times over the whole corpus."""
    stop = list(DEFAULT_STOPWORDS if stopwords is None else stopwords)
    words = tokenize(lines, "no_punct")
    if stop:
        words = words.where(~F.col("word").isin(stop))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def corpus_stats(lines: DataFrame) -> DataFrame:
    """One row: ``lines`` (blank included), ``words``, ``chars`` (UTF-8 bytes without line ends)."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(T.word_count_of(F.col("line"))), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("bigint").alias("chars"),
    )


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its position: ``file, line_no, pos, word``."""
    return lines.select(
        "file", "line_no", F.posexplode(T.whitespace_words(F.col("line"))).alias("pos", "word")
    ).select("file", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def merge_counts(lines: DataFrame) -> DataFrame:
    """Sum ``word<TAB>count`` partial counts per word: ``word, total``.

    The line is trimmed of ASCII whitespace and split at its first tab. Counts that are
    not an optional sign and decimal digits within 64 bits are discarded, as are lines
    without a tab.
    """
    ws = f"[{T.WHITESPACE_CLASS}]"
    stripped = F.regexp_replace(F.col("line"), f"^{ws}+|{ws}+$", "")
    tab = F.instr(stripped, "\t")
    word = F.substring_index(stripped, "\t", 1)
    raw_count = F.regexp_replace(F.substr(stripped, tab + 1), f"^{ws}+|{ws}+$", "")
    count = F.when(raw_count.rlike("^[+-]?[0-9]+$"), raw_count.try_cast("bigint"))
    pairs = lines.select(F.when(tab > 0, word).alias("word"), count.alias("count"))
    return (
        pairs.where(F.col("word").isNotNull() & F.col("count").isNotNull())
        .groupBy("word").agg(F.sum("count").alias("total"))
    )


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent lower-case, letters-only words (the empty word competes)."""
    return top_by_count(normalized_word_counts(lines), "n", "word", k)


def top_tokens(lines: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent delimited tokens, case-sensitive."""
    return top_by_count(word_counts(lines, "delimited"), "n", "word", k)


def top_tokens_folded(lines: DataFrame, k: int = 20, prefix: str | None = None) -> DataFrame:
    """Most frequent lower-cased delimited tokens, optionally only those starting with ``prefix``."""
    folded = tokenize(lines, "delimited").select(F.lower("word").alias("word"))
    if prefix is not None:
        folded = folded.where(F.col("word").startswith(prefix))
    return top_by_count(folded.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "n", "word", k)


def top_tokens_with_prefix(lines: DataFrame, prefix: str = "h", k: int = 20) -> DataFrame:
    """``top_tokens_folded`` over the tokens that start with ``prefix``; filtered before counting."""
    return top_tokens_folded(lines, k, prefix)


def top_unicode_words(lines: DataFrame, k: int = 40) -> DataFrame:
    """Most frequent letters-only words in any alphabet (split on single spaces; empty word kept)."""
    return top_by_count(word_counts(lines, "unicode_alpha"), "n", "word", k)


def distinctive_words(lines: DataFrame) -> DataFrame:
    """How characteristic each word is of each file: ``file, word, n, files, weight``.

    ``n`` is the word's count in the file and ``files`` the number of files that have it. The
    weight is the word's share of the file times ln(all files / ``files``): 0 for words that every file has.
    """
    counts = tokenize(lines, "ascii_alpha", keep=("file",)).where("word <> ''").groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("file").agg(F.sum("n").alias("total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") / F.col("total") * F.log(sizes.agg(F.count(F.lit(1))).scalar() / F.col("files"))
    return lookup_join(lookup_join(counts, sizes, "file", "inner"), spread, "word", "inner").select("file", "word", "n", "files", weight.alias("weight"))


def collocations(lines: DataFrame, min_count: int = 4, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side more often than chance explains: ``first_word, second_word, n, score``.

    The score is the log-likelihood ratio of the pair's two-by-two table of counts; 10.83 is
    exceeded by chance in one of a thousand cases. Pairs do not reach across lines.

    The counted pairs are stored, as they are needed for the frequent pairs, for the counts of
    either word and for the total, and are by far the largest thing to shuffle.
    """
    words = F.filter(F.transform(T.raw_tokens(F.col("line"), "ascii_alpha"), lambda w: T.normalize_token(w, "ascii_alpha")), lambda w: w != "")
    listed = lines.select(F.explode(F.array(words)).alias("w")).where(F.size("w") > 1)
    neighbours = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word")))
    pairs = listed.select(neighbours.alias("p")).select(F.col("p.first_word").alias("first_word"), F.col("p.second_word").alias("second_word"))
    counts = stored(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("r"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("c"))
    frequent = counts.where(F.col("n") >= min_count)
    tested = lookup_join(lookup_join(frequent, firsts, "first_word", "inner"), seconds, "second_word", "inner").withColumn("total", counts.agg(F.sum("n")).scalar())
    n, r, c, total = (F.col(x).cast("double") for x in ("n", "r", "c", "total"))

    def part(seen: Column, chance: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / chance)).otherwise(0.0)

    score = 2 * (part(n, r * c / total) + part(r - n, r * (total - c) / total) + part(c - n, (total - r) * c / total) + part(total - r - c + n, (total - r) * (total - c) / total))
    return tested.where(n > r * c / total).select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") >= min_score)
