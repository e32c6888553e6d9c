"""How readers use the wikis of a shared server: visits, steps between pages, dead links, searches.

``hits`` are typed hits with the column ``site``, the host that was asked, in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import logline as L
from tallyspark.functions.fields import decoded_query_value
from tallyspark.operators.logs import with_page
from tallyspark.session import stored

VISITOR = ["site", "ip", "agent"]


def _visitor() -> list[Column]:
    return [F.lower("site").alias("site"), F.col("ip"), F.coalesce("agent", F.lit("")).alias("agent")]


def _slot(seconds: int) -> Column:
    """The number of a hit's time slot; hits of one slot are less than ``seconds`` apart."""
    return F.floor(F.unix_seconds("ts") / F.lit(seconds)).cast("bigint")


def numbered_slots(hits: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """The time slots in which each visitor made hits, with the number of the visit they belong to.

    Columns: site, ip, agent, slot, visit, started_at, ended_at, hits, entry_url, exit_url.
    Slots are as long as the timeout, so all hits of a slot belong to one visit and are
    combined before the shuffle. Only the slots are put in order, at most 48 a day for each
    visitor, however many hits a busy crawler sends.
    """
    timeout = timeout_minutes * 60
    point = F.struct("ts", "url")
    slots = hits.select(*_visitor(), _slot(timeout).alias("slot"), "ts", "url").groupBy(*VISITOR, "slot").agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.count(F.lit(1)).alias("hits"))
    in_order = Window.partitionBy(*VISITOR).orderBy("slot")
    pause = F.unix_seconds("first.ts") - F.unix_seconds(F.lag("last.ts").over(in_order))
    begins = slots.withColumn("begins", F.when(pause > timeout, 1).otherwise(0))
    return begins.select(
        *VISITOR, "slot", F.sum("begins").over(in_order).alias("visit"), F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"),
        "hits", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def visitor_sessions(hits: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """One row per visit: ``site, ip, agent, started_at, ended_at, hits, entry_url, exit_url``.

    A visitor is a site, a client address and an agent, absent agents counting as empty. A hit
    more than the timeout after the visitor's previous one begins a new visit. Of several first
    (last) hits at the same instant, the smallest (largest) url is the entry (exit).
    """
    return numbered_slots(hits, timeout_minutes).groupBy(*VISITOR, "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits"),
        F.min_by("entry_url", "slot").alias("entry_url"), F.max_by("exit_url", "slot").alias("exit_url"),
    ).drop("visit")


def page_clickstream(hits: DataFrame) -> DataFrame:
    """Steps that lead to each wiki page: ``site, source, from_page, page, hits``.

    ``source`` is ``internal`` for referrers on the site itself, whose page is ``from_page``,
    ``external`` for other hosts and ``none`` without a host.
    """
    reached = with_page(hits).where("page <> ''").select(
        F.lower("site").alias("site"), L.referrer_host(F.col("referrer")).alias("host"), "referrer", "page")
    source = F.when(F.col("host").isNull(), "none").when(F.col("host") == F.col("site"), "internal").otherwise("external")
    steps = reached.withColumn("source", source).withColumn(
        "from_page", F.when(F.col("source") == "internal", L.page_title_first(F.col("referrer"))))
    return steps.groupBy("site", "source", "from_page", "page").agg(F.count(F.lit(1)).alias("hits"))


def broken_links(hits: DataFrame) -> DataFrame:
    """Links to missing pages: ``site, url, referrer, internal, hits, last_hit``.

    ``referrer`` is the page that holds the link, ``internal`` tells whether it is on the same site.
    """
    if "line" in hits.columns:  # a substring test implied by the status, which runs before the log parse
        hits = hits.where(F.col("line").contains("404 "))
    missing = hits.where((F.col("status") == 404) & L.referrer_host(F.col("referrer")).isNotNull())
    links = missing.groupBy(F.lower("site").alias("site"), "url", "referrer").agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_hit"))
    internal = F.coalesce(L.referrer_host(F.col("referrer")) == F.col("site"), F.lit(False))
    return links.select("site", "url", "referrer", internal.alias("internal"), "hits", "last_hit")


def search_terms(hits: DataFrame, parameter: str = "search") -> DataFrame:
    """What people, not bots, search for: ``term, searches, clients``.

    The term is the value of the url's first parameter of that name, decoded, lower-cased and
    with single spaces. Clients are counted exactly: first once per term and address, so the
    clients of a very common term are spread over all tasks.
    """
    if "line" in hits.columns:
        hits = hits.where(F.col("line").contains(parameter))
    query = F.regexp_extract("url", r"(?s)^[^?]*+\?(.*)\z", 1)
    value = F.regexp_extract(query, rf"(?s)(?:^|&)\Q{parameter}\E(?:=([^&]*+))?(?:&|\z)", 1)
    people = hits.where(~F.coalesce(L.agent_is_bot(F.col("agent")), F.lit(False)))
    term = F.trim(F.regexp_replace(F.lower(decoded_query_value(F.col("value"))), r"[ \t\n\r\f\x0B]+", " "))
    found = people.select("ip", value.alias("value")).where("value <> ''").select("ip", term.alias("term")).where("term <> ''")
    per_client = found.groupBy("term", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("term").agg(F.sum("n").alias("searches"), F.count("ip").alias("clients"))


def related_pages(hits: DataFrame, k: int = 10, timeout_minutes: int = 30) -> DataFrame:
    """For each page, the ``k`` pages most typically read in the same visit.

    Columns: ``site, page, rank, related_page, visits, similarity``, the last one being the visits
    that read both pages as a share of those that read either. Bots and failed hits are left out.
    Visits with the same pages are counted together first, and visits of one page make no
    pairs, so few sets of pages are left to expand into pairs. These sets are stored, as both the
    readers and the pairs are counted from them. A pair is scored once for both of its pages.
    """
    people = hits.where(~F.coalesce(L.agent_is_bot(F.col("agent")), F.lit(False)))
    # No visit depends on urls, which are the longest part of a hit.
    visits = numbered_slots(people.withColumn("url", F.lit(None).cast("string")), timeout_minutes).select(*VISITOR, "slot", "visit")
    read = with_page(people.where(F.coalesce(F.col("status") < 400, F.lit(True)))).where("page <> ''").select(*_visitor(), _slot(timeout_minutes * 60).alias("slot"), "page")
    slots = visits.unionByName(read, allowMissingColumns=True).groupBy(*VISITOR, "slot").agg(F.max("visit").alias("visit"), F.collect_set("page").alias("pages"))
    pages = slots.select(*VISITOR, "visit", F.explode("pages").alias("page")).groupBy(*VISITOR, "visit").agg(F.sort_array(F.collect_set("page")).alias("pages"))
    sets = stored(pages.groupBy("site", "pages").agg(F.count(F.lit(1)).alias("n")), "page_sets")
    readers = sets.select("site", F.explode("pages").alias("page"), "n").groupBy("site", "page").agg(F.sum("n").alias("readers"))
    first = sets.where(F.size("pages") > 1).select("site", "pages", "n", F.posexplode("pages").alias("i", "page"))
    pairs = first.select("site", "page", F.explode(F.slice("pages", F.col("i") + 2, F.size("pages"))).alias("related_page"), "n")
    together = pairs.groupBy("site", "page", "related_page").agg(F.sum("n").alias("visits"))
    others = readers.select("site", F.col("page").alias("related_page"), F.col("readers").alias("other_readers"))
    similar = together.join(readers, ["site", "page"]).join(others, ["site", "related_page"]).withColumn(
        "similarity", F.col("visits") / (F.col("readers") + F.col("other_readers") - F.col("visits")))
    both_ways = F.array(F.struct("page", "related_page"), F.struct(F.col("related_page").alias("page"), F.col("page").alias("related_page")))
    scored = similar.select("site", F.inline(both_ways), "visits", "similarity")
    order = Window.partitionBy("site", "page").orderBy(F.desc("similarity"), "related_page")
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "site", "page", "rank", "related_page", "visits", "similarity")
