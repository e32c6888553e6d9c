"""Turning raw access-log lines into typed hits, and per-hit labels.

All operators here are narrow (no shuffle): they run inside the scan's stage, so a
100 TB log scan parses in one pass with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import logline as L

# Columns of the typed hits table, in order.
HIT_COLUMNS = [
    "ip", "identity", "auth_user", "ts", "datetime", "date", "request", "method", "url",
    "status", "size", "referrer", "agent", "file", "line",
]

ON_ERROR_MODES = ("fail", "drop", "null")


def _with_parts(lines: DataFrame) -> DataFrame:
    """Attach the capture-group array as ``_parts`` and the logged time as ``_local``.

    Each is produced by an ``explode`` of a one-element array: a Generate node that
    filters on parsed fields cannot be pushed through. Catalyst would otherwise copy the
    definitions of parsed columns into pushed-down filters (where generated code does not
    share common subexpressions), so the line pattern and the time construction run
    exactly once per line even when later steps filter on the parsed columns.
    """
    raw = lines.select("*", F.explode(F.array(L.log_parts(F.col("line")))).alias("_raw"))
    parts = raw.select(*lines.columns, L.complete_parts(F.col("_raw")).alias("_parts"))
    return parts.select("*", F.explode(F.array(L.local_timestamp(F.col("_parts")))).alias("_local"))


def _typed(parts: Column, local: Column) -> dict[str, Column]:
    request = L.part(parts, "request")
    return {
        "ip": L.part(parts, "ip"),
        "identity": L.part(parts, "identity"),
        "auth_user": L.part(parts, "auth_user"),
        "ts": L.instant(local, parts),
        "datetime": L.iso_datetime(parts),
        "date": F.to_date(local),
        "request": request,
        "method": L.request_method(request),
        "url": L.request_url(request),
        "status": L.dash_to_null(L.part(parts, "status"), "int"),
        "size": L.dash_to_null(L.part(parts, "size"), "bigint"),
        "referrer": L.part(parts, "referrer"),
        "agent": L.part(parts, "agent"),
        "_ok": local.isNotNull(),
    }


def parse_access_logs(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every input line with its parsed fields and an ``is_valid`` flag.

    Parsed fields are NULL on invalid lines. ``lines`` needs ``line`` and ``file``; its columns
    ``keep`` are passed through.
    A line is valid when its shape matches the combined format and its logged date and
    time exist (no 31 February, no hour 24, no second 60).
    """
    with_parts = _with_parts(lines.select("file", "line", *keep))
    typed = _typed(F.col("_parts"), F.col("_local"))
    ok = F.coalesce(typed.pop("_ok"), F.lit(False))
    staged = with_parts.select("file", "line", *keep, ok.alias("is_valid"), *[c.alias(n) for n, c in typed.items()])
    cols = [F.when(F.col("is_valid"), F.col(n)).alias(n) if n not in ("file", "line") else F.col(n) for n in HIT_COLUMNS]
    return staged.select(*cols, *keep, "is_valid")


def ingest_access_logs(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed hits table from raw combined-format lines (columns ``HIT_COLUMNS``).

    ``on_error``: ``drop`` leaves invalid lines out, ``null`` keeps them as rows whose
    parsed columns are NULL, ``fail`` stops the job at the first invalid line.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    parsed = parse_access_logs(lines)
    if on_error == "drop":
        return parsed.where("is_valid").select(*HIT_COLUMNS)
    if on_error == "fail":
        # The check is a filter, which column pruning cannot remove.
        stop = F.raise_error(F.concat(F.lit("invalid access-log line in "), F.coalesce("file", F.lit("an unnamed file")))).cast("boolean")
        return parsed.where(F.when(F.col("is_valid"), F.lit(True)).otherwise(stop)).select(*HIT_COLUMNS)
    return parsed.select(*HIT_COLUMNS)


def invalid_log_lines(lines: DataFrame) -> DataFrame:
    """The lines ``ingest_access_logs`` cannot parse, with their files: ``file, line``."""
    return parse_access_logs(lines).where(~F.col("is_valid")).select("file", "line")


def grep_logs(lines: DataFrame, needle: str) -> DataFrame:
    """Keep raw lines containing ``needle`` (literal, case-sensitive), then parse only those.

    The cheap substring test runs before the line pattern, so a rare needle parses a small
    fraction of a large log.
    """
    return ingest_access_logs(lines.where(F.col("line").contains(needle)))


# The nine-column log pattern of a regex-table load: host, identity, user, bracketed time,
# request (quoted or bare), status, size, referrer, agent; trailing text allowed.
REGEX_TABLE_PATTERN = (
    r'([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*) "([^"]*)" "([^"]*)".*'
)
REGEX_TABLE_COLUMNS = ["host", "identity", "auth_user", "rawdatetime", "request", "status", "size", "referrer", "agent"]


def regex_table(lines: DataFrame, pattern: str = REGEX_TABLE_PATTERN, columns: list[str] | None = None,
                keep: tuple[str, ...] = ("file",), types: dict[str, str] | None = None) -> DataFrame:
    """One column per capture group of ``pattern`` matched against the whole line.

    Columns are text unless ``types`` names a Spark type for them; a value that does not
    convert is NULL. A line the pattern does not match in full gives a row whose group
    columns are all NULL. Like ``log_parts``, the groups come from a single
    ``regexp_replace`` per line.
    """
    types = types or {}
    columns = columns or REGEX_TABLE_COLUMNS
    sep = "\u0000"
    anchored = f"(?s)^(?:{pattern})\\z"
    replacement = sep.join(f"${i}" for i in range(1, len(columns) + 1))
    fast = F.split(F.regexp_replace(F.col("line"), F.lit(anchored), F.lit(replacement)), sep, -1)
    slow = F.when(
        F.col("line").rlike(anchored),
        F.array(*[F.regexp_extract(F.col("line"), anchored, i) for i in range(1, len(columns) + 1)]),
    )
    raw = F.when(F.col("line").contains(sep), slow).otherwise(fast)
    staged = lines.select(*keep, F.explode(F.array(raw)).alias("_raw")).select(
        *keep, F.when(F.size("_raw") == len(columns), F.col("_raw")).alias("_parts"))
    def typed(i: int, name: str) -> Column:
        value = F.get("_parts", i)
        return (value.try_cast(types[name]) if name in types else value).alias(name)

    return staged.select(*[typed(i, c) for i, c in enumerate(columns)], *keep)


def classify_agents(hits: DataFrame) -> DataFrame:
    """Add ``os`` (``windows``, ``mac``, ``linux`` or empty) and ``is_bot`` from the agent."""
    return hits.withColumns({"os": L.agent_os(F.col("agent")), "is_bot": L.agent_is_bot(F.col("agent"))})


def with_pages(hits: DataFrame) -> DataFrame:
    """Add the page of each hit under both rules: ``page_title_first`` and ``page_leftmost``."""
    return hits.withColumns({
        "page_title_first": L.page_title_first(F.col("url")),
        "page_leftmost": L.page_leftmost(F.col("url")),
    })


def with_page(hits: DataFrame, rule: str = "title_first") -> DataFrame:
    """Add ``page`` under one rule: ``title_first`` or ``leftmost``."""
    rules = {"title_first": L.page_title_first, "leftmost": L.page_leftmost}
    if rule not in rules:
        raise ValueError(f"rule must be one of {sorted(rules)}")
    return hits.withColumn("page", rules[rule](F.col("url")))


def filter_hits(hits: DataFrame, page: str | None = None, year: int | None = None) -> DataFrame:
    """Keep hits on one exact title-first page, in one logged (local) year, or both.

    When the hits still carry their raw ``line``, a substring test on it is added first:
    the page name is part of the URL and the year appears as ``/yyyy:`` in the bracketed
    time, so the test drops no hit, and it reaches below the log parse and into the scan.
    """
    out = hits
    if "line" in hits.columns:
        if page:
            out = out.where(F.col("line").contains(page))
        if year is not None:
            out = out.where(F.col("line").contains(f"/{year:04d}:"))
    if page is not None:
        out = out.where(L.page_title_first(F.col("url")) == F.lit(page))
    if year is not None:
        out = out.where(F.year("date") == F.lit(year))
    return out
