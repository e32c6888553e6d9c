"""Text-corpus jobs over a folder holding ``corpus_lines.parquet`` and ``partial_counts.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import text
from tallyspark.session import dealt_out, table, work_dir
from tallyspark.sources.files import delimited_table, write_tsv


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table ``file, line_no, line``, dealt out as ``spark.tallyspark.input.partitions`` says."""
    return dealt_out(table(spark, folder, "corpus_lines"))


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Case- and punctuation-sensitive word frequencies (whitespace tokens).

    Written to ``out`` as tab-separated text without a header, and returned from there. Words
    hold no white space, so the text gives back every word as it was.
    """
    out = out or work_dir(spark, "word_count")
    counts = text.word_counts(corpus_lines(spark, folder).select("line"), "whitespace")
    write_tsv(counts, out)
    return delimited_table(spark.read.text(out).withColumnRenamed("value", "line"), "\t", counts.schema)


def normalized_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of lower-case, letters-only words; the empty word counted too."""
    return text.normalized_word_counts(corpus_lines(spark, folder).select("line"))


def content_word_counts(spark: SparkSession, folder: str, min_count: int = 4) -> DataFrame:
    """Frequencies of words without punctuation and stop words, seen at least ``min_count`` times."""
    return text.content_word_counts(corpus_lines(spark, folder).select("line"), min_count=min_count)


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus totals: lines, words and UTF-8 bytes."""
    return text.corpus_stats(corpus_lines(spark, folder).select("line"))


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its file, line number and position."""
    return text.corpus_tokens(corpus_lines(spark, folder))


def merge_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the sum of partial counts whose count is a 64-bit integer."""
    return text.merge_counts(table(spark, folder, "partial_counts").select("line"))


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent lower-case, letters-only words."""
    return text.top_words(corpus_lines(spark, folder).select("line"), k)


def top_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent delimited tokens, case-sensitive."""
    return text.top_tokens(corpus_lines(spark, folder).select("line"), k)


def top_tokens_folded(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent delimited tokens, lower-cased."""
    return text.top_tokens_folded(corpus_lines(spark, folder).select("line"), k)


def top_tokens_with_prefix(spark: SparkSession, folder: str, prefix: str = "h", k: int = 20) -> DataFrame:
    """The k most frequent lower-cased delimited tokens starting with ``prefix``."""
    return text.top_tokens_with_prefix(corpus_lines(spark, folder).select("line"), prefix, k)


def top_unicode_words(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """The k most frequent lower-cased, letters-only words in any alphabet."""
    return text.top_unicode_words(corpus_lines(spark, folder).select("line"), k)


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """How characteristic each word is of each file of the corpus."""
    return text.distinctive_words(corpus_lines(spark, folder).select("file", "line"))


def collocations(spark: SparkSession, folder: str, min_count: int = 4, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side more often than chance explains."""
    return text.collocations(corpus_lines(spark, folder).select("line"), min_count, min_score)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables); tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

_WORD = r"[^ \t\n\r\f\x0B]+"
_TOKENS = f"""
_tok AS (SELECT unnest(regexp_extract_all(line, '{_WORD}')) AS w FROM corpus_lines),
_delim AS (SELECT unnest(regexp_extract_all(line, '[^ ",()*]+')) AS w FROM corpus_lines)"""
_STOP = ", ".join(f"'{w}'" for w in text.DEFAULT_STOPWORDS)

WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT w AS word, count(*) AS n FROM _tok GROUP BY w"
NORMALIZED_WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT lower(regexp_replace(w, '[^A-Za-z]', '', 'g')) AS word, count(*) AS n FROM _tok GROUP BY 1"""
CONTENT_WORD_COUNTS_SQL = f"""
WITH _c AS (
  SELECT unnest(regexp_extract_all(lower(regexp_replace(line, '[\\x21-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7E]|[^\\x00-\\x7F]', '', 'g')),
                                   '{_WORD}')) AS w FROM corpus_lines)
SELECT w AS word, count(*) AS n FROM _c WHERE w NOT IN ({_STOP}) GROUP BY w HAVING count(*) >= 4"""
CORPUS_STATS_SQL = f"""
SELECT count(*) AS lines, CAST(coalesce(sum(len(regexp_extract_all(line, '{_WORD}'))), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS chars FROM corpus_lines"""
CORPUS_TOKENS_SQL = f"""
WITH _l AS (SELECT file, line_no, regexp_extract_all(line, '{_WORD}') AS l FROM corpus_lines),
_p AS (SELECT file, line_no, l, unnest(range(1, len(l) + 1)) AS i FROM _l)
SELECT file, line_no, CAST(i AS INTEGER) AS pos, l[i] AS word FROM _p"""
MERGE_PARTIAL_COUNTS_SQL = r"""
WITH _s AS (SELECT regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS s FROM partial_counts),
_p AS (SELECT substr(s, 1, strpos(s, chr(9)) - 1) AS word,
              regexp_replace(substr(s, strpos(s, chr(9)) + 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS c
       FROM _s WHERE strpos(s, chr(9)) > 0)
SELECT word, CAST(sum(TRY_CAST(c AS BIGINT)) AS BIGINT) AS total FROM _p
WHERE regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL GROUP BY word"""
TOP_WORDS_SQL = f"SELECT * FROM ({NORMALIZED_WORD_COUNTS_SQL}) ORDER BY n DESC, word DESC LIMIT 10"
TOP_TOKENS_SQL = f"WITH {_TOKENS} SELECT w AS word, count(*) AS n FROM _delim GROUP BY w ORDER BY n DESC, word DESC LIMIT 20"
TOP_TOKENS_FOLDED_SQL = f"""WITH {_TOKENS}
SELECT lower(w) AS word, count(*) AS n FROM _delim GROUP BY 1 ORDER BY n DESC, word DESC LIMIT 20"""
TOP_TOKENS_WITH_PREFIX_SQL = f"""WITH {_TOKENS}
SELECT lower(w) AS word, count(*) AS n FROM _delim WHERE starts_with(lower(w), 'h') GROUP BY 1
ORDER BY n DESC, word DESC LIMIT 20"""
TOP_UNICODE_WORDS_SQL = r"""
WITH _u AS (SELECT unnest(string_split(line, ' ')) AS w FROM corpus_lines)
SELECT regexp_replace(lower(w), '\P{L}', '', 'g') AS word, count(*) AS n FROM _u GROUP BY 1
ORDER BY n DESC, word DESC LIMIT 40"""
DISTINCTIVE_WORDS_SQL = f"""
WITH _w AS (SELECT file, lower(regexp_replace(unnest(regexp_extract_all(line, '{_WORD}')), '[^A-Za-z]', '', 'g')) AS word FROM corpus_lines),
_n AS (SELECT file, word, count(*) AS n FROM _w WHERE word <> '' GROUP BY ALL)
SELECT file, word, n, count(*) OVER (PARTITION BY word) AS files,
       n / sum(n) OVER (PARTITION BY file) * ln((SELECT count(DISTINCT file) FROM _n) / count(*) OVER (PARTITION BY word)) AS weight FROM _n"""
COLLOCATIONS_SQL = f"""
WITH _l AS (SELECT list_filter(list_transform(regexp_extract_all(line, '{_WORD}'), lambda w: lower(regexp_replace(w, '[^A-Za-z]', '', 'g'))),
                               lambda w: w <> '') AS w FROM corpus_lines),
_p AS (SELECT w, unnest(range(1, len(w))) AS i FROM _l),
_n AS (SELECT w[i] AS first_word, w[i + 1] AS second_word, CAST(count(*) AS DOUBLE) AS n FROM _p GROUP BY ALL),
_t AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS r, sum(n) OVER (PARTITION BY second_word) AS c, sum(n) OVER () AS t FROM _n),
_s AS (SELECT *, 2 * (n * ln(n * t / (r * c)) + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
  + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
  + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END) AS score FROM _t)
SELECT first_word, second_word, CAST(n AS BIGINT) AS n, score FROM _s WHERE n > r * c / t AND n >= 4 AND score >= 10.83"""
