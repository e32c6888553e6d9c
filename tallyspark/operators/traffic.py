"""Traffic reports over the typed hits table.

Every report is a single aggregate over hits: Spark combines counts map-side, so the
shuffle carries one row per group and task, not one row per hit. Skew in the data (one
crawler sends a tenth of all hits, ``Main_Page`` dominates) is absorbed by that partial
aggregation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import logline as L
from tallyspark.operators.logs import classify_agents, filter_hits, with_page
from tallyspark.operators.topk import top_by_count, top_k


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def hits_by_day(hits: DataFrame) -> DataFrame:
    """Hits per logged (local) date, in date order: ``date, hits``."""
    return hits.groupBy("date").agg(F.count(F.lit(1)).alias("hits")).orderBy("date")


def content_hits_by_day(hits: DataFrame, exclude: str = "Special:") -> DataFrame:
    """Per logged date, hits whose URL lacks ``exclude``; a day of only excluded hits shows 0."""
    return (
        hits.groupBy("date")
        .agg(F.count_if(~F.col("url").contains(exclude)).alias("hits"))
        .orderBy("date")
    )


def hits_by_page(hits: DataFrame) -> DataFrame:
    """Hits per title-first page, the NULL page (no marker) included: ``page, hits``."""
    return with_page(hits, "title_first").groupBy("page").agg(F.count(F.lit(1)).alias("hits"))


def top_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """Most requested title-first pages; the NULL page competes and ranks last among ties."""
    return top_by_count(hits_by_page(hits), "hits", "page", k)


def top_pages_in_year(hits: DataFrame, year: int = 2023, k: int = 20) -> DataFrame:
    """Most requested leftmost-rule pages of one logged year; NULL, empty and ``-`` pages dropped."""
    # Dropping pages after the aggregate (a filter on the group key) leaves one page
    # computation per hit; filtering rows first would compute it twice.
    pages = (
        with_page(filter_hits(hits, year=year), "leftmost")
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("page").isNotNull() & ~F.col("page").isin("", "-"))
    )
    return top_by_count(pages, "hits", "page", k)


def file_time_bounds(hits: DataFrame) -> DataFrame:
    """Earliest and latest hit of each file, ordered by instant (text breaks ties).

    The min and max run over a packed numeric key, so the aggregate is hash-based.
    """
    key = L.instant_text_key(F.col("ts"), F.col("datetime"))
    return hits.select("file", key.alias("_key")).groupBy("file").agg(
        L.text_of_instant_key(F.min("_key")).alias("first_datetime"),
        L.text_of_instant_key(F.max("_key")).alias("last_datetime"),
    )


def bot_traffic_by_month(hits: DataFrame) -> DataFrame:
    """Hits and bytes per UTC month, split by the bot flag, in month order.

    A NULL size counts as a hit and adds no bytes; a month whose sizes are all NULL
    reports 0 bytes.
    """
    bot = L.agent_is_bot(F.col("agent"))
    size = F.coalesce(F.col("size"), F.lit(0))
    return (
        hits.select(utc_month(F.col("ts")).alias("month"), bot.alias("is_bot"), size.alias("size"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if("is_bot").alias("bot_hits"),
            F.count_if(~F.col("is_bot")).alias("nonbot_hits"),
            F.sum("size").alias("bytes"),
            F.sum(F.when(F.col("is_bot"), F.col("size")).otherwise(0)).alias("bot_bytes"),
            F.sum(F.when(~F.col("is_bot"), F.col("size")).otherwise(0)).alias("nonbot_bytes"),
        )
        .orderBy("month")
    )


def hits_by_os(hits: DataFrame, include_unknown: bool = False) -> DataFrame:
    """Hits per operating system; the empty (unknown) system is left out unless asked for."""
    labelled = classify_agents(hits)
    if not include_unknown:
        labelled = labelled.where(F.col("os") != "")
    return labelled.groupBy("os").agg(F.count(F.lit(1)).alias("hits"))


def unclassified_agents(hits: DataFrame, is_bot: bool, k: int = 5, min_length: int = 15) -> DataFrame:
    """First ``k`` agents (binary order, one per hit) with no known OS, the given bot flag and
    more than ``min_length`` characters."""
    picked = classify_agents(hits).where(
        (F.col("os") == "") & (F.col("is_bot") == F.lit(is_bot)) & (F.length("agent") > min_length)
    )
    return top_k(picked.select("agent"), k, F.col("agent").asc())


def top_ips(hits: DataFrame, k: int = 1000) -> DataFrame:
    """Busiest client hosts (compared as text): ``ip, hits``."""
    return top_by_count(hits.groupBy("ip").agg(F.count(F.lit(1)).alias("hits")), "hits", "ip", k)


def first_hits(hits: DataFrame, page: str | None = "Main_Page", k: int = 50) -> DataFrame:
    """Earliest ``k`` hits on ``page`` (all hits when None) by instant, then line: ``datetime, line``."""
    picked = filter_hits(hits, page=page)
    return top_k(picked.select("ts", "datetime", "line"), k, F.col("ts").asc(), F.col("line").asc()).select(
        "datetime", "line"
    )


def approx_distinct_clients_by_month(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client hosts per UTC month (HyperLogLog++, relative error ``rsd``)."""
    return (
        hits.groupBy(utc_month(F.col("ts")).alias("month"))
        .agg(F.approx_count_distinct("ip", rsd).alias("clients"))
        .orderBy("month")
    )


def hits_by_status(hits: DataFrame) -> DataFrame:
    """``date, status, hits, share``: hits per HTTP status and logged date, and their share of the date's hits."""
    counted = hits.groupBy("date", "status").agg(F.count(F.lit(1)).alias("hits"))
    return counted.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy("date")))


def top_referrers(hits: DataFrame, k: int | None = None) -> DataFrame:
    """Hosts that send the most content hits to the sites: ``referrer_host, hits``, all if ``k`` is None.

    ``hits`` also has ``site``, the host that was asked; hits sent by their own site are left out.
    """
    content = hits.where(~F.col("url").contains("Special:"))
    sent = content.select(F.lower("site").alias("site"), L.referrer_host(F.col("referrer")).alias("referrer_host"))
    outside = sent.where(F.col("referrer_host").isNotNull() & ~F.col("referrer_host").eqNullSafe(F.col("site")))
    counts = outside.groupBy("referrer_host").agg(F.count(F.lit(1)).alias("hits"))
    return top_by_count(counts, "hits", "referrer_host", k)


def site_traffic(hits: DataFrame) -> DataFrame:
    """Daily traffic of each site of a shared server: ``site, date, hits, clients, error_hits, bytes``.

    ``hits`` also has ``site``. Hits are first combined per client, so distinct clients are
    counted exactly while those of a busy site stay spread over all tasks.
    """
    is_error = F.coalesce(F.col("status") >= 400, F.lit(False))
    per_client = hits.groupBy(F.lower("site").alias("site"), "date", "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_error).alias("error_hits"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes"))
    return per_client.groupBy("site", "date").agg(
        F.sum("hits").alias("hits"), F.count("ip").alias("clients"), F.sum("error_hits").alias("error_hits"), F.sum("bytes").alias("bytes"))


def traffic_anomalies(daily: DataFrame, window: int = 28, limit: float = 3) -> DataFrame:
    """Days on which a site's hits are far from usual: ``site, date, hits, expected``.

    ``daily`` has site, date and hits. A day is unusual if its hits differ from the mean of the
    ``window`` days before (``expected``) by more than ``limit`` standard deviations. Days without
    hits between a site's first and last one count as 0; a site's first ``window`` days are not judged.
    The comparison is one of whole numbers, so rounding never decides it.
    """
    span = daily.groupBy("site").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("site", F.explode(F.sequence("first", "last")).alias("date"))
    counts = days.join(daily.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")) & (days["date"] == daily["date"]), "left")
    whole = "decimal(38,0)"
    filled = counts.select("site", days["date"], F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")).withColumn("h", F.col("hits").cast("decimal(15,0)"))
    before = Window.partitionBy("site").orderBy("date").rowsBetween(-window, -1)
    judged = filled.select(
        "site", "date", "hits", "h", F.count(F.lit(1)).over(before).alias("n"), F.sum("h").over(before).cast(whole).alias("total"),
        F.sum((F.col("h") * F.col("h")).cast(whole)).over(before).alias("squares")).where(F.col("n") == window)
    # |hits - total/n| > limit * sqrt(squares/n - (total/n)^2), both sides times n and squared
    ratio = Fraction(str(limit))
    off = (F.col("h") * window - F.col("total")).cast("decimal(18,0)")
    spread = (F.col("squares") * window).cast(whole) - (F.col("total").cast("decimal(18,0)") * F.col("total").cast("decimal(18,0)")).cast(whole)
    unusual = (off * off).cast(whole) * ratio.denominator**2 > spread.cast(whole) * ratio.numerator**2
    return judged.where(unusual).select("site", "date", "hits", (F.col("total").cast("double") / window).alias("expected"))
