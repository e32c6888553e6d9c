"""Field-splitting and strict number expressions for delimited text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a leading comma: runs of plain characters or double-quoted segments
# (which may hold commas). A quote that is never closed runs to the end of the line.
# Possessive quantifiers keep long fields cheap.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def csv_fields(line: Column) -> Column:
    """Split a line at commas outside double quotes; fields keep their quotes and spaces."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Drop one pair of enclosing double quotes, if present."""
    return F.regexp_replace(field, r'(?s)^"(.*)"$', "$1")


def strict_long(text: Column, signs: str = "+-") -> Column:
    """bigint of an optional sign and decimal digits within 64 bits, else NULL."""
    sign = f"[{signs}]?" if signs else ""
    return F.when(text.rlike(f"^{sign}[0-9]+\\z"), text.try_cast("bigint"))


def strict_date_mdy(text: Column) -> Column:
    """Date from ``M/d/yyyy`` with one- or two-digit month and day; NULL if not a real date."""
    parts = F.split(text, "/", -1)
    local = F.try_make_timestamp_ntz(
        F.get(parts, 2).try_cast("int"), F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.to_date(local))


def money(text: Column) -> Column:
    """decimal(18,2) of an optional ``$`` and a number with up to two decimals, else NULL."""
    return F.when(
        text.rlike(r"^\$?[0-9]+(\.[0-9]{1,2})?\z"),
        F.regexp_replace(text, r"^\$", "").try_cast("decimal(18,2)"),
    )


def strict_utc(text: Column) -> Column:
    """Instant of ``yyyy-MM-ddTHH:mm:ssZ`` from year 0001 on, else NULL."""
    shape = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
    return F.when(text.rlike(shape), text.try_cast("timestamp"))


def decoded_query_value(value: Column) -> Column:
    """A url parameter's value with ``+`` as space and percent-encoded UTF-8 decoded.

    The value stays as it is if a ``%`` lacks its two hex digits or the bytes are not UTF-8. Such
    bytes are decoded to replacement characters, more than were in the value before.
    """
    decoded = F.try_url_decode(value)
    replaced = F.regexp_count(decoded, F.lit("\uFFFD")) > F.regexp_count(value, F.lit("(?i)%EF%BF%BD|\uFFFD"))
    sound = value.rlike(r"(?s)^(?:[^%]|%[0-9A-Fa-f]{2})*+\z") & ~replaced
    return F.when(sound, decoded).otherwise(value)
