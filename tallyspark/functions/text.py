"""Tokenizer expressions for text corpora.

All tokenizers work line by line. Five modes:

* ``whitespace``    - maximal runs of non-whitespace, unchanged (case and punctuation kept)
* ``ascii_alpha``   - those runs with every character outside A-Z/a-z deleted, lower-cased;
                      a run without letters becomes the empty word, which is kept
* ``unicode_alpha`` - split at every single space, lower-cased, non-letters deleted
                      (any alphabet); empty pieces are kept
* ``delimited``     - maximal runs of characters other than space, ``"``, ``,``, ``(``, ``)``, ``*``
* ``no_punct``      - ASCII punctuation and non-ASCII characters deleted from the line,
                      lower-cased, then whitespace runs; no empty words
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_CLASS = r" \t\n\r\f\x0B"
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
DELIMITED_PATTERN = r'[^ ",()*]+'
# ASCII punctuation !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ and every non-ASCII character.
PUNCT_OR_NON_ASCII = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]|[^\x00-\x7F]"

MODES = ("whitespace", "ascii_alpha", "unicode_alpha", "delimited", "no_punct")


def whitespace_words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def raw_tokens(line: Column, mode: str) -> Column:
    """Array of the line's pieces before per-token normalisation."""
    if mode in ("whitespace", "ascii_alpha"):
        return whitespace_words(line)
    if mode == "unicode_alpha":
        return F.split(line, " ", -1)
    if mode == "delimited":
        return F.regexp_extract_all(line, F.lit(DELIMITED_PATTERN), 0)
    if mode == "no_punct":
        return whitespace_words(F.lower(F.regexp_replace(line, PUNCT_OR_NON_ASCII, "")))
    raise ValueError(f"mode must be one of {MODES}")


def normalize_token(token: Column, mode: str) -> Column:
    """Per-token normalisation applied after exploding ``raw_tokens``."""
    if mode == "ascii_alpha":
        return F.lower(F.regexp_replace(token, "[^A-Za-z]", ""))
    if mode == "unicode_alpha":
        return F.regexp_replace(F.lower(token), r"\P{L}", "")
    return token


def word_count_of(line: Column) -> Column:
    """Number of whitespace-separated words in a line."""
    return F.regexp_count(line, F.lit(WORD_PATTERN))
