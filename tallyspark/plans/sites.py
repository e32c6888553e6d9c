"""Jobs over the log of a shared server, ``site_log.parquet`` with ``site, file, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import logs, readers, traffic
from tallyspark.plans.weblog import HITS_SQL
from tallyspark.session import dealt_out, stored, table


def site_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid hits of all sites, typed, with the column ``site``."""
    lines = dealt_out(table(spark, folder, "site_log").select("site", "file", "line"))
    return logs.parse_access_logs(lines, keep=("site",)).where("is_valid")


def site_traffic_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily hits, clients, errors and bytes of each site, stored under ``out`` and returned from there."""
    return stored(traffic.site_traffic(site_hits(spark, folder)), "site_traffic_report", out)


def traffic_anomalies(spark: SparkSession, folder: str, window: int = 28, limit: float = 3) -> DataFrame:
    """Days on which a site's traffic was far from that of the ``window`` days before."""
    daily = traffic.site_traffic(site_hits(spark, folder)).select("site", "date", "hits")
    return traffic.traffic_anomalies(stored(daily, "daily_site_hits"), window, limit)


def visitor_sessions(spark: SparkSession, folder: str, timeout_minutes: int = 30) -> DataFrame:
    """Every visitor's visits with their times, length, entry and exit."""
    return readers.visitor_sessions(site_hits(spark, folder), timeout_minutes)


def page_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """From where readers reach each wiki page, and how often."""
    return readers.page_clickstream(site_hits(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links that lead to missing pages, with the page that holds each link."""
    return readers.broken_links(site_hits(spark, folder))


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each wiki page, the ``k`` pages most typically read in the same visit."""
    return readers.related_pages(site_hits(spark, folder), k)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables); tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

# The log's lines are parsed by the rules for a single log, the site taking the place of the file.
_SITES_SQL = f"""
access_log AS (SELECT lower(site) AS file, line FROM site_log), {HITS_SQL},
_ref AS (SELECT *, file AS site, regexp_extract(referrer, '(?i)^https?://([^/?#]*)', 1) AS _a FROM paged),
seen AS (SELECT *, nullif(lower(regexp_replace(regexp_replace(_a, '(?s)^.*@', ''), ':[0-9]*$', '')), '') AS host FROM _ref)"""
_VISITS_SQL = """
_gap AS (SELECT *, coalesce(agent, '') AS who, ts - lag(ts) OVER (PARTITION BY site, ip, coalesce(agent, '') ORDER BY ts) AS gap FROM seen),
visits AS (SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE) OVER (PARTITION BY site, ip, who ORDER BY ts) AS visit FROM _gap)"""

SITE_TRAFFIC_REPORT_SQL = f"""WITH {_SITES_SQL}
SELECT site, date, count(*) AS hits, count(DISTINCT ip) AS clients, count(*) FILTER (WHERE status >= 400) AS error_hits,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM seen GROUP BY site, date"""
TRAFFIC_ANOMALIES_SQL = f"""WITH {_SITES_SQL},
_span AS (SELECT site, unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS date FROM seen GROUP BY site),
_daily AS (SELECT site, CAST(d.date AS DATE) AS date, count(s.ip) AS hits FROM _span d LEFT JOIN seen s USING (site, date) GROUP BY ALL),
_win AS (SELECT *, count(*) OVER w AS n, sum(hits) OVER w AS s, sum(hits * hits) OVER w AS q FROM _daily
         WINDOW w AS (PARTITION BY site ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT site, date, hits, s / 28 AS expected FROM _win WHERE n = 28 AND (28 * hits - s) * (28 * hits - s) > 9 * (28 * q - s * s)"""
VISITOR_SESSIONS_SQL = f"""WITH {_SITES_SQL}, {_VISITS_SQL}
SELECT site, ip, who AS agent, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits,
       min({{'t': ts, 'u': url}}).u AS entry_url, max({{'t': ts, 'u': url}}).u AS exit_url
FROM visits GROUP BY site, ip, who, visit"""
PAGE_CLICKSTREAM_SQL = f"""WITH {_SITES_SQL},
_s AS (SELECT *, CASE WHEN host IS NULL THEN 'none' WHEN host = site THEN 'internal' ELSE 'external' END AS source FROM seen
       WHERE page_title_first <> ''),
_f AS (SELECT *, CASE WHEN source = 'internal' AND strpos(referrer, 'index.php?title=') > 0
                      THEN regexp_extract(substr(referrer, strpos(referrer, 'index.php?title=') + 16), '^[^ &]*')
                      WHEN source = 'internal' AND strpos(referrer, '/wiki/') > 0
                      THEN regexp_extract(substr(referrer, strpos(referrer, '/wiki/') + 6), '^[^ &]*') END AS from_page FROM _s)
SELECT site, source, from_page, page_title_first AS page, count(*) AS hits FROM _f GROUP BY ALL"""
BROKEN_LINKS_SQL = f"""WITH {_SITES_SQL}
SELECT site, url, referrer, host = site AS internal, count(*) AS hits, max(ts) AS last_hit
FROM seen WHERE status = 404 AND host IS NOT NULL GROUP BY ALL"""
RELATED_PAGES_SQL = f"""WITH {_SITES_SQL}, {_VISITS_SQL},
_read AS (SELECT DISTINCT site, ip, who, visit, page_title_first AS page FROM visits
          WHERE NOT contains(lower(who), 'bot') AND page_title_first <> '' AND coalesce(status, 0) < 400),
_readers AS (SELECT site, page, count(*) AS n FROM _read GROUP BY ALL),
_both AS (SELECT a.site, a.page, b.page AS related_page, count(*) AS visits FROM _read a
          JOIN _read b USING (site, ip, who, visit) WHERE a.page <> b.page GROUP BY ALL),
_sim AS (SELECT _both.*, visits / (a.n + b.n - visits) AS similarity FROM _both JOIN _readers a USING (site, page)
         JOIN _readers b ON b.site = _both.site AND b.page = related_page),
_rank AS (SELECT *, CAST(row_number() OVER (PARTITION BY site, page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank FROM _sim)
SELECT site, page, rank, related_page, visits, similarity FROM _rank WHERE rank <= 10"""
