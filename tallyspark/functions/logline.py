"""Column expressions for combined-format web access-log lines.

A line is ``host ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status size`` optionally
followed by `` "referrer" "agent"``; any later text is ignored. The whole line is matched by
one pattern, evaluated once per line: ``regexp_replace`` rewrites a matching line into its
capture groups joined by NUL, and ``split`` turns that into an array. A line that does not
match is left unchanged and splits into a single part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used in log timestamps, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A double-quoted field in which a backslash escapes the next character. Possessive
# quantifiers keep very long fields (tens of thousands of characters) from exhausting
# the regex engine's stack.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'

LOG_LINE_PATTERN = (
    r"(?s)^([^ ]++) ([^ ]++) ([^ ]++) "
    r"\[([0-9]{2})/(" + "|".join(MONTH_ABBREVIATIONS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) "
    r"([+-])([0-9]{2})([0-9]{2})\] "
    + _QUOTED
    + r" ([0-9]++|-) ([0-9]++|-)(?: " + _QUOTED + " " + _QUOTED + r")?.*"
)

# Capture groups of LOG_LINE_PATTERN, in order.
LOG_FIELDS = [
    "ip", "identity", "auth_user",
    "day", "mon", "year", "hour", "minute", "second", "sign", "off_hour", "off_minute",
    "request", "status", "size", "referrer", "agent",
]
_SEP = "\u0000"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def log_parts(line: Column) -> Column:
    """Array holding the 17 capture groups of a valid-shaped line; other lines give an
    array of another size (or NULL). Check with ``complete_parts``.

    The fast path is one ``regexp_replace`` plus ``split``. Lines that themselves hold a
    NUL character (practically never) take a slower path of one extract per group, so a
    NUL in the text can never fake a match.
    """
    fast = F.split(F.regexp_replace(line, F.lit(LOG_LINE_PATTERN), F.lit(_REPLACEMENT)), _SEP, -1)
    slow = F.when(
        line.rlike(LOG_LINE_PATTERN),
        F.array(*[F.regexp_extract(line, LOG_LINE_PATTERN, i) for i in range(1, len(LOG_FIELDS) + 1)]),
    )
    return F.when(line.contains(_SEP), slow).otherwise(fast)


def complete_parts(parts: Column) -> Column:
    """``parts`` when it holds every capture group, else NULL."""
    return F.when(F.size(parts) == len(LOG_FIELDS), parts)


def part(parts: Column, name: str) -> Column:
    return F.get(parts, LOG_FIELDS.index(name))


def _int(parts: Column, name: str) -> Column:
    return part(parts, name).cast("int")


def local_timestamp(parts: Column) -> Column:
    """The logged wall-clock time as timestamp_ntz; NULL when it is not a real date and time."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), part(parts, "mon")).cast("int")
    local = F.try_make_timestamp_ntz(
        _int(parts, "year"), month, _int(parts, "day"), _int(parts, "hour"), _int(parts, "minute"), _int(parts, "second")
    )
    # make_timestamp rolls second 60 over to the next minute; a logged :60 is not a real time.
    return F.when(_int(parts, "second") <= 59, local)


def offset_seconds(parts: Column) -> Column:
    sign = F.when(part(parts, "sign") == "-", F.lit(-1)).otherwise(F.lit(1))
    return sign * (_int(parts, "off_hour") * 3600 + _int(parts, "off_minute") * 60)


def instant(local: Column, parts: Column) -> Column:
    """UTC instant of a logged local time and its offset, independent of the session time zone."""
    local_seconds = (
        F.unix_date(F.to_date(local)).cast("bigint") * 86400
        + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    )
    return F.timestamp_seconds(local_seconds - offset_seconds(parts))


def iso_datetime(parts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+hh:mm`` exactly as logged."""
    month = F.lpad(
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), part(parts, "mon")).cast("string"), 2, "0"
    )
    return F.concat(
        part(parts, "year"), F.lit("-"), month, F.lit("-"), part(parts, "day"), F.lit("T"),
        part(parts, "hour"), F.lit(":"), part(parts, "minute"), F.lit(":"), part(parts, "second"),
        part(parts, "sign"), part(parts, "off_hour"), F.lit(":"), part(parts, "off_minute"),
    )


def dash_to_null(value: Column, type_name: str) -> Column:
    return F.when(value != "-", value.try_cast(type_name))


def referrer_host(referrer: Column) -> Column:
    """Lower-case host of an http or https referrer, without user name and port; NULL if it has none."""
    authority = F.regexp_extract(referrer, r"(?i)^https?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", ""))
    return F.when(host != "", host)


def request_method(request: Column) -> Column:
    return F.get(F.split(request, " ", -1), 0)


def request_url(request: Column) -> Column:
    """Second space-separated part of the request; empty when it has fewer than three parts."""
    pieces = F.split(request, " ", -1)
    return F.when(F.size(pieces) >= 3, F.get(pieces, 1)).otherwise(F.lit(""))


# ---------------------------------------------------------------------------------------
# Pages
# ---------------------------------------------------------------------------------------

# The two markers that introduce a wiki page name in a URL.
TITLE_MARKER = "index.php?title="
WIKI_MARKER = "/wiki/"


def page_after(url: Column, marker: str) -> Column:
    """Page name after the first ``marker``: up to the first space or ``&``; ``?`` does not end it."""
    start = F.locate(marker, url)
    tail = F.substr(url, start + F.lit(len(marker)))
    return F.when(start > 0, F.regexp_extract(tail, r"^[^ &]*", 0))


def page_title_first(url: Column) -> Column:
    """``index.php?title=`` anywhere wins; only without it the first ``/wiki/``."""
    return F.coalesce(page_after(url, TITLE_MARKER), page_after(url, WIKI_MARKER))


def page_leftmost(url: Column) -> Column:
    """Whichever marker starts first in the URL."""
    t = F.locate(TITLE_MARKER, url)
    w = F.locate(WIKI_MARKER, url)
    return (
        F.when((t > 0) & ((w == 0) | (t < w)), page_after(url, TITLE_MARKER))
        .when(w > 0, page_after(url, WIKI_MARKER))
    )


# ---------------------------------------------------------------------------------------
# Agents
# ---------------------------------------------------------------------------------------

# Operating systems recognised in a lower-cased agent, tested in this order.
OS_NAMES = ["windows", "mac", "linux"]
BOT_MARKER = "bot"


def agent_os(agent: Column) -> Column:
    lowered = F.lower(agent)
    expr = F.lit("")
    for name in reversed(OS_NAMES):
        expr = F.when(lowered.contains(name), F.lit(name)).otherwise(expr)
    return expr


def agent_is_bot(agent: Column) -> Column:
    return F.lower(agent).contains(BOT_MARKER)


# ---------------------------------------------------------------------------------------
# Earliest / latest hit as a fixed-width key
# ---------------------------------------------------------------------------------------
#
# Reports that pick the datetime text of the earliest or latest hit order hits by instant
# and, among equal instants, by the text. The text is the instant shifted by its logged
# offset, then the offset itself, so that order is (instant, offset seconds, offset sign,
# offset digits). Packing those into one decimal(38,0) keeps min/max in hash aggregation
# (a string or struct would force a sort-based aggregate) and the text is rebuilt exactly
# from the winning key.

_EPOCH_SHIFT = 1 << 40
_OFFSET_SHIFT = 500_000
_KEY = "decimal(38,0)"


def instant_text_key(ts: Column, datetime: Column) -> Column:
    """Order-preserving decimal key of a hit's (instant, datetime text)."""
    sign = F.substr(datetime, F.lit(20), F.lit(1))
    hh = F.substr(datetime, F.lit(21), F.lit(2)).cast("bigint")
    mm = F.substr(datetime, F.lit(24), F.lit(2)).cast("bigint")
    minus = F.when(sign == "-", F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    offset = (1 - 2 * minus) * (hh * 3600 + mm * 60)
    seconds = F.unix_seconds(ts) + F.lit(_EPOCH_SHIFT)
    return (
        seconds.cast(_KEY) * F.lit(10**11).cast(_KEY)
        + ((offset + F.lit(_OFFSET_SHIFT)) * 100000 + minus * 10000 + hh * 100 + mm).cast(_KEY)
    ).cast(_KEY)


def text_of_instant_key(key: Column) -> Column:
    """The datetime text a key was built from, ``yyyy-MM-ddTHH:mm:ss+hh:mm``."""
    high = F.floor(key / F.lit(10**11)).cast("bigint")
    rest = (key - high.cast(_KEY) * F.lit(10**11).cast(_KEY)).cast("bigint")
    seconds = high - F.lit(_EPOCH_SHIFT)
    offset = F.floor(rest / 100000).cast("bigint") - F.lit(_OFFSET_SHIFT)
    minus = F.floor(rest / 10000).cast("bigint") % 10
    digits = rest % 10000
    local = seconds + offset
    day = F.date_from_unix_date(F.floor(local / 86400).cast("int"))
    clock = F.pmod(local, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(clock / 3600)), F.lit(":"), two(F.floor(clock / 60) % 60), F.lit(":"), two(clock % 60),
        F.when(minus == 1, F.lit("-")).otherwise(F.lit("+")),
        two(F.floor(digits / 100)), F.lit(":"), two(digits % 100),
    )
