"""The state of a wiki's articles from the log of all their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import strict_long, strict_utc


def article_revisions(lines: DataFrame) -> DataFrame:
    """``page_id, title, updated, revision_id, length`` of the lines with exactly these five
    tab-separated fields; lines with another number of fields, an unreadable number or time are skipped."""
    f = F.split("line", "\t", -1)
    typed = lines.where(F.size(f) == 5).select(
        strict_long(F.get(f, 0), signs="").alias("page_id"), F.get(f, 1).alias("title"), strict_utc(F.get(f, 2)).alias("updated"),
        strict_long(F.get(f, 3), signs="").alias("revision_id"), strict_long(F.get(f, 4), signs="").alias("length"))
    return typed.dropna(subset=["page_id", "updated", "revision_id", "length"])


def article_snapshot(revisions: DataFrame) -> DataFrame:
    """Each article's current state: ``page_id, title, created_at, updated_at, revision_id, length, revisions``.

    The latest revision counts; of several at one time, the one with the greatest revision id,
    length and title, in this order. Revisions are first reduced to one row per revision id, so
    distinct ones are counted without gathering those of a popular article in one task.
    """
    state = F.max(F.struct("updated", "revision_id", "length", "title")).alias("state")
    single = revisions.groupBy("page_id", "revision_id").agg(state, F.min("updated").alias("created_at"))
    pages = single.groupBy("page_id").agg(F.max("state").alias("state"), F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("revisions"))
    return pages.select("page_id", "state.title", "created_at", F.col("state.updated").alias("updated_at"), "state.revision_id", "state.length", "revisions")


def wiki_growth(revisions: DataFrame) -> DataFrame:
    """The wiki at the end of each UTC month: ``month, new_articles, revised_articles, articles, total_length``.

    An article's last revision of a month changes the total by its length less that of the
    article's state before. Months without revisions repeat the totals of the month before.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated") / 86400).cast("int"))
    monthly = revisions.groupBy("page_id", F.trunc(day, "month").alias("month")).agg(F.max(F.struct("updated", "revision_id", "length")).alias("state"))
    before = F.lag(F.col("state.length")).over(Window.partitionBy("page_id").orderBy("month"))
    steps = monthly.select("month", before.isNull().alias("is_new"), (F.col("state.length").cast("decimal(20,0)") - F.coalesce(before, F.lit(0))).alias("growth"))
    changes = steps.groupBy("month").agg(F.count_if("is_new").alias("new_articles"), F.count(F.lit(1)).alias("revised_articles"), F.sum("growth").alias("growth"))
    months = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month of the calendar
    filled = months.join(changes, "month", "left").fillna(0, ["new_articles", "revised_articles"])
    return filled.select(
        F.date_format("month", "yyyy-MM").alias("month"), "new_articles", "revised_articles", F.sum("new_articles").over(so_far).alias("articles"),
        F.sum("growth").over(so_far).cast("decimal(38,0)").alias("total_length"))
