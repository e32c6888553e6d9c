"""Small delimited feeds: school rosters and enrollment, element observations, labelled
numbers, article revisions and incident records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import csv_fields, strict_long
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.topk import top_k

# ---------------------------------------------------------------------------------------
# Roster feed: CSV lines tagged Names or Schools
# ---------------------------------------------------------------------------------------

RECORD_TAGS = ("Names", "Schools")
INVALID = "invalid"


def route_records(lines: DataFrame, tags=RECORD_TAGS, min_fields: int = 4, by: str = "tag",
                  routes: dict | None = None, sep: str | None = None) -> DataFrame:
    """Separate a mixed feed into record types: adds ``record_type`` and ``fields``.

    ``by="tag"`` (CSV lines): a line whose first field (quotes removed, trimmed) is one of
    ``tags`` and which has at least ``min_fields`` fields is a record, with fields
    2..``min_fields``. ``by="field_count"``: lines split on ``sep`` are typed by their
    number of fields, ``routes`` mapping a count to a type; all fields are kept.
    ``by="file"``: ``routes`` maps a substring of the ``file`` column to a type; fields
    are split on ``sep``. Every other line is ``invalid`` with an empty list. Count
    invalid lines with ``groupBy`` or an ``Observation`` on ``record_type``.
    """
    if by in ("field_count", "file"):
        return _route_by_shape(lines, by, routes or {}, sep if sep is not None else ",")
    if by != "tag":
        raise ValueError("by must be tag, field_count or file")
    raw = F.col("_f")
    cleaned = F.transform(raw, lambda f: F.trim(F.regexp_replace(f, '"', "")))
    staged = lines.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_f"))
    tag = F.get(cleaned, 0)
    is_record = tag.isin(list(tags)) & (F.size(raw) >= min_fields)
    record_type = F.when(is_record, tag).otherwise(F.lit(INVALID))
    fields = F.when(is_record, F.slice(cleaned, 2, min_fields - 1)).otherwise(F.array().cast("array<string>"))
    return staged.select(*[c for c in lines.columns], record_type.alias("record_type"), fields.alias("fields"))


def _route_by_shape(lines: DataFrame, by: str, routes: dict, sep: str) -> DataFrame:
    import re

    parts = F.split(F.col("line"), re.escape(sep), -1)
    record_type = F.lit(INVALID)
    for match, name in reversed(list(routes.items())):
        test = F.size(parts) == F.lit(int(match)) if by == "field_count" else F.col("file").contains(match)
        record_type = F.when(test, F.lit(name)).otherwise(record_type)
    fields = F.when(record_type != INVALID, parts).otherwise(F.array().cast("array<string>"))
    return lines.select(*lines.columns, record_type.alias("record_type"), fields.alias("fields"))


def school_rosters(records: DataFrame) -> DataFrame:
    """One row per school id seen in any record: ``school_id, school_name, state, students``.

    Schools with several records keep the one with the greatest name; students are the
    sorted names of the school's ``Names`` records (an empty list when none). Students
    are aggregated per school before the full outer join, so the join is one row per
    school on each side.
    """
    schools = (
        records.where(F.col("record_type") == "Schools")
        .select(F.get("fields", 0).alias("school_id"), F.get("fields", 1).alias("name"), F.get("fields", 2).alias("state"))
        .groupBy("school_id")
        .agg(F.max(F.struct("name", "state")).alias("_s"))
        .select("school_id", F.col("_s.name").alias("school_name"), F.col("_s.state").alias("state"))
    )
    students = (
        records.where(F.col("record_type") == "Names")
        .select(F.get("fields", 2).alias("school_id"), F.get("fields", 1).alias("name"))
        .groupBy("school_id")
        .agg(F.sort_array(F.collect_list("name")).alias("students"))
    )
    return schools.join(students, "school_id", "full").select(
        "school_id", "school_name", "state",
        F.coalesce(F.col("students"), F.array().cast("array<string>")).alias("students"),
    )


def roster_quality(records: DataFrame) -> DataFrame:
    """Per file: ``lines, names, schools, invalid, unknown_school``, 0 where there are none.

    ``unknown_school`` counts students whose school has no record in any file. Records are
    counted per file and school before they are held against the known schools.
    """
    school = F.when(F.col("record_type") == "Schools", F.get("fields", 0)).when(F.col("record_type") == "Names", F.get("fields", 2))
    counted = records.groupBy("file", "record_type", school.alias("school_id")).agg(F.count(F.lit(1)).alias("n"))
    known = counted.where(F.col("record_type") == "Schools").select("school_id", F.lit(True).alias("known")).distinct()
    checked = lookup_join(counted, known, "school_id", "left")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    kind = F.col("record_type")
    return checked.groupBy("file").agg(
        F.sum("n").alias("lines"), total(kind == "Names").alias("names"), total(kind == "Schools").alias("schools"), total(kind == INVALID).alias("invalid"),
        total((kind == "Names") & F.col("known").isNull()).alias("unknown_school"))


# ---------------------------------------------------------------------------------------
# Enrollment lines: tab-separated school_id, name, state, students
# ---------------------------------------------------------------------------------------

def enrollment_table(lines: DataFrame) -> DataFrame:
    """Positional tab-separated fields: ``school_id, name, state, students`` (no quoting).

    A missing field is NULL, an empty text field stays empty, a number that is not an
    optional sign and digits is NULL; fields after the fourth are ignored.
    """
    f = F.split(F.col("line"), "\t", -1)
    return lines.select(
        strict_long(F.get(f, 0)).alias("school_id"),
        F.get(f, 1).alias("name"),
        F.get(f, 2).alias("state"),
        strict_long(F.get(f, 3)).alias("students"),
    )


def enrollment_by_state(enrollment: DataFrame) -> DataFrame:
    """Student total and row count per (case-sensitive) state: ``state, students, schools``."""
    usable = enrollment.where(
        F.col("school_id").isNotNull() & F.col("students").isNotNull() & F.col("state").isNotNull()
    )
    return usable.groupBy("state").agg(F.sum("students").alias("students"), F.count(F.lit(1)).alias("schools"))


# ---------------------------------------------------------------------------------------
# Element names and observations, split on ", "
# ---------------------------------------------------------------------------------------

def label_observations(lines: DataFrame, missing: str = "n/a") -> DataFrame:
    """Observations (three fields) labelled with their element's name (two-field lines).

    An element with several names takes the greatest; an unknown element gets ``missing``.
    The name table is reduced to one row per element before the lookup join, so
    observations are never multiplied.
    """
    f = F.split(F.col("line"), ", ", -1)
    parts = lines.select(f.alias("_f"))
    names = (
        parts.where(F.size("_f") == 2)
        .groupBy(F.get("_f", 0).alias("element_id"))
        .agg(F.max(F.get("_f", 1)).alias("name"))
    )
    observations = parts.where(F.size("_f") == 3).select(
        F.get("_f", 0).alias("obs_id"), F.get("_f", 1).alias("element_id"), F.get("_f", 2).alias("color")
    )
    return lookup_join(observations, names, "element_id", "left").select(
        "obs_id", "element_id", F.coalesce(F.col("name"), F.lit(missing)).alias("name"), "color"
    )


# ---------------------------------------------------------------------------------------
# Labelled numbers: "label, value"
# ---------------------------------------------------------------------------------------

def labelled_values(lines: DataFrame) -> DataFrame:
    """``label, value`` from lines of exactly two comma-separated fields whose second field,
    trimmed of spaces, is an optional minus and digits within 64 bits."""
    f = F.split(F.col("line"), ",", -1)
    value = strict_long(F.trim(F.get(f, 1)), signs="-")
    return lines.select(F.get(f, 0).alias("label"), value.alias("value"), F.size(f).alias("_n")).where(
        (F.col("_n") == 2) & F.col("value").isNotNull()
    ).select("label", "value")


def _squared(value: Column) -> Column:
    v = value.cast("decimal(20,0)")
    return (v * v).cast("decimal(38,0)")


def sum_of_squares(values: DataFrame) -> DataFrame:
    """Exact sum of squared values per label: ``label, total decimal(38,0)``."""
    return values.groupBy("label").agg(F.sum(_squared(F.col("value"))).cast("decimal(38,0)").alias("total"))


def sum_of_odd_squares(values: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Exact sum of squared odd values per label.

    Labels with no odd value vanish, or with ``keep_empty`` report 0.
    """
    odd = F.pmod(F.col("value"), F.lit(2)) == 1
    if keep_empty:
        total = F.coalesce(F.sum(F.when(odd, _squared(F.col("value")))), F.lit(0))
        return values.groupBy("label").agg(total.cast("decimal(38,0)").alias("total"))
    return sum_of_squares(values.where(odd))


def sorted_values_by_key(values: DataFrame) -> DataFrame:
    """Each label's values ascending (repeats kept) and their exact sum.

    Values are first counted per (label, value), a shuffle that spreads even a hot label
    over many tasks; each label then gathers only its distinct values with their counts
    and expands them, in order, into the full list.
    """
    per_value = values.groupBy("label", "value").agg(F.count(F.lit(1)).alias("_n"))
    gathered = per_value.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("value", "_n"))).alias("_runs"),
        F.sum(F.col("value").cast("decimal(38,0)") * F.col("_n")).cast("decimal(38,0)").alias("total"),
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["value"], r["_n"].cast("int"))))
    return gathered.select("label", expanded.alias("sorted_values"), "total")


# ---------------------------------------------------------------------------------------
# Article revisions: tab-separated page_id, title, updated, ...
# ---------------------------------------------------------------------------------------

def revisions_by_month(lines: DataFrame) -> DataFrame:
    """Revisions per ``yyyy-MM`` of the third field, in month order."""
    updated = F.get(F.split(F.col("line"), "\t", -1), 2)
    month = F.when(updated.rlike("^[0-9]{4}-(0[1-9]|1[0-2])"), F.substring(updated, 1, 7))
    return (
        lines.select(month.alias("month")).where(F.col("month").isNotNull())
        .groupBy("month").agg(F.count(F.lit(1)).alias("revisions"))
        .orderBy("month")
    )


def busiest_months(lines: DataFrame) -> DataFrame:
    """All months by revisions descending, then month descending."""
    return top_k(revisions_by_month(lines), None, F.col("revisions").desc(), F.col("month").desc())


# ---------------------------------------------------------------------------------------
# Incidents
# ---------------------------------------------------------------------------------------

def frequency_table(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``column``, ordered by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias(name))
        .orderBy(column)
    )


def day_of_year_profile(df: DataFrame, column: str = "occurred_day_of_year", year: int = 2007) -> DataFrame:
    """Rows per day of year with the month label and month start a seasonal plot draws.

    Month boundaries come from the calendar of ``year``; a day past its end (366 in a
    common year) belongs to December.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("day_of_year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    last_day = F.dayofyear(F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    day = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.least(F.col("day_of_year"), last_day) - 1)
    return counts.select(
        F.col("day_of_year").cast("int").alias("day_of_year"),
        "n",
        F.date_format(day, "MMM").alias("month"),
        F.dayofyear(F.trunc(day, "MM")).cast("int").alias("month_start_day"),
    )


def incident_year_report(incidents: DataFrame) -> DataFrame:
    """Incidents per year, division and offense, with all subtotals and the year before.

    Columns: ``occurred_year, division, offense, incidents, previous``; division and offense are
    NULL where a row covers all of them. Equal rows are one incident. ``previous`` is NULL if the
    table has no incidents of the year before. Subtotals add up the counts, not the incidents.
    """
    counts = incidents.distinct().groupBy("occurred_year", "division", "offense").agg(F.count(F.lit(1)).alias("n"))
    levels = F.explode(F.array(*[
        F.struct(F.when(F.lit(by_division), F.col("division")).alias("division"), F.when(F.lit(by_offense), F.col("offense")).alias("offense"),
                 F.lit(2 * by_division + by_offense).alias("level"))
        for by_division in (False, True) for by_offense in (False, True)]))
    keys = ["occurred_year", "division", "offense", "level"]
    groups = counts.select("occurred_year", levels.alias("g"), "n").select("occurred_year", "g.*", "n").groupBy(*keys).agg(F.sum("n").alias("incidents"))
    # A group's count also goes to the year after, where it is the previous one.
    later = groups.where("occurred_year is not null").select((F.col("occurred_year") + 1).alias("occurred_year"), *keys[1:], F.lit(0).cast("bigint").alias("incidents"), F.col("incidents").alias("previous"))
    both = groups.withColumn("previous", F.lit(0).cast("bigint")).unionByName(later).groupBy(*keys).agg(F.sum("incidents").alias("incidents"), F.sum("previous").alias("previous"))
    year_before = F.max(F.when(F.col("level") == 0, F.col("previous"))).over(Window.partitionBy("occurred_year"))
    known = both.withColumn("previous", F.when(year_before > 0, F.col("previous")))
    return known.where("incidents > 0").select("occurred_year", "division", "offense", "incidents", "previous")
