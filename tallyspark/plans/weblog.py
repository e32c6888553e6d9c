"""Access-log jobs over a folder of tables.

Each function takes a session and the folder holding ``access_log.parquet`` (and, for
geolocation, ``geo_blocks.parquet`` and ``geo_locations.parquet``) and returns the
report, lazily unless it says that it stores its result. Only ``file`` and ``line`` are read from the log table, so
the parquet scan prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyspark.operators import forensics, geo, logs, readers, traffic
from tallyspark.plans import loads
from tallyspark.session import dealt_out, store_counts, stored, table, work_dir


def access_lines(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Raw log lines ``file, line`` of the folder's access log.

    With ``partitions``, or the session setting ``spark.tallyspark.input.partitions``, the lines are
    dealt out evenly to so many tasks before parsing.
    """
    return dealt_out(table(spark, folder, "access_log").select("file", "line"), partitions)


def hits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid hits of the access log, typed."""
    return logs.ingest_access_logs(access_lines(spark, folder))


def geo_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix lookup built from the block and location tables."""
    return geo.build_geo_blocks(table(spark, folder, "geo_blocks"), table(spark, folder, "geo_locations"))


# --- ingest -----------------------------------------------------------------------------

def ingest_access_logs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed hits of every valid log line, repeats kept; invalid lines left out.

    One pass stores the hits by logged date and the invalid lines beside them under
    ``out/lines`` and their numbers under ``out/counts``; the stored hits are returned.
    """
    out = out or work_dir(spark, "access_logs")
    store_counts(spark, loads.load_access_logs(spark, access_lines(spark, folder), f"{out}/lines"), f"{out}/counts")
    return loads.hits_table(spark, f"{out}/lines")


def invalid_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that do not parse (blank, garbage, truncated, impossible dates), with their files."""
    return logs.invalid_log_lines(access_lines(spark, folder))


def grep_parse_logs(spark: SparkSession, folder: str, needle: str = "CHAR") -> DataFrame:
    """Hits whose raw line contains ``needle``; only those lines are parsed."""
    return logs.grep_logs(access_lines(spark, folder), needle).select("ip", "datetime", "request", "agent", "file", "line")


def log_regex_table(spark: SparkSession, folder: str) -> DataFrame:
    """Nine text columns per line from the full-line log pattern; all NULL when it does not match."""
    return logs.regex_table(access_lines(spark, folder))


# --- traffic ----------------------------------------------------------------------------

def hits_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hits per logged (local) date, stored in date order under ``out`` and returned from there."""
    return stored(traffic.hits_by_day(hits(spark, folder)), "hits_by_day", out).orderBy("date")


def content_hits_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged date, hits outside ``Special:`` pages; days of only special pages show 0."""
    return traffic.content_hits_by_day(hits(spark, folder))


def hits_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per title-first page, including the NULL page of URLs without a page."""
    return traffic.hits_by_page(hits(spark, folder))


def hits_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and share of the day per HTTP status: the error-rate view of daily traffic."""
    return traffic.hits_by_status(hits(spark, folder))


def top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that send content hits to the sites of ``site_log``, busiest first, each site's own host excluded."""
    parsed = logs.parse_access_logs(table(spark, folder, "site_log"), keep=("site",))
    return traffic.top_referrers(parsed.where("is_valid"))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What readers search the wiki for, with the number of searches and clients."""
    return readers.search_terms(hits(spark, folder))


def top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most requested title-first pages; the NULL page competes."""
    return traffic.top_pages(hits(spark, folder), k)


def top_pages_in_year(spark: SparkSession, folder: str, year: int = 2023, k: int = 20) -> DataFrame:
    """The k most requested leftmost-rule pages of one logged year."""
    return traffic.top_pages_in_year(hits(spark, folder), year, k)


def log_file_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Datetime text of the earliest and latest hit of each log file."""
    return traffic.file_time_bounds(hits(spark, folder))


def hit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with its page under both rules, title-first and leftmost."""
    return logs.with_pages(hits(spark, folder)).select("file", "line", "url", "page_title_first", "page_leftmost")


def page_year_hits(spark: SparkSession, folder: str, page: str = "Main_Page", year: int = 2023) -> DataFrame:
    """Hits on one exact title-first page in one logged year."""
    return logs.filter_hits(hits(spark, folder), page=page, year=year).select("file", "line", "datetime")


def first_page_hits(spark: SparkSession, folder: str, page: str = "Main_Page", k: int = 50) -> DataFrame:
    """The k earliest hits on one title-first page."""
    return traffic.first_hits(hits(spark, folder), page, k)


def first_hits(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k earliest hits of the whole log by instant, then line text: ``datetime, line``."""
    return traffic.first_hits(hits(spark, folder), None, k)


def top_clients(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    """The k busiest client hosts, compared as text."""
    return traffic.top_ips(hits(spark, folder), k)


def monthly_bot_traffic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hits and bytes per UTC month, split into bot and non-bot traffic.

    Stored in month order under ``out`` and returned from there.
    """
    return stored(traffic.bot_traffic_by_month(hits(spark, folder)), "monthly_bot_traffic", out).orderBy("month")


def classify_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with the operating system and bot flag of its agent."""
    return logs.classify_agents(hits(spark, folder)).select("file", "line", "agent", "os", "is_bot")


def hits_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per known operating system."""
    return traffic.hits_by_os(hits(spark, folder))


def unclassified_bot_agents(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first k long bot agents (binary order) whose operating system is unknown."""
    return traffic.unclassified_agents(hits(spark, folder), is_bot=True, k=k)


def unclassified_human_agents(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first k long non-bot agents (binary order) whose operating system is unknown."""
    return traffic.unclassified_agents(hits(spark, folder), is_bot=False, k=k)


def approx_distinct_clients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client hosts per UTC month (HyperLogLog++)."""
    return traffic.approx_distinct_clients_by_month(hits(spark, folder))


# --- forensics --------------------------------------------------------------------------

def injection_hits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hit and SQL-injection signature its request carries."""
    return forensics.scan_signatures(hits(spark, folder))


def attack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per signature and sender: attempts and the first and last attempt's datetime."""
    return forensics.attack_summary(hits(spark, folder))


def attacker_other_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per attacker and request, hits of the attacker's requests without the signature."""
    return forensics.attacker_requests(hits(spark, folder), grouped=True)


def attacker_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Hit by hit, the attackers' requests without the signature."""
    return forensics.attacker_requests(hits(spark, folder), grouped=False)


def attacker_distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per attacker, the number of distinct requests without the signature."""
    return forensics.attacker_distinct_requests(hits(spark, folder))


def attacks_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Injection attempts and distinct senders per signature and country (``n/a`` unknown)."""
    return forensics.attacks_by_country(hits(spark, folder), geo_blocks(spark, folder))


# --- geolocation ------------------------------------------------------------------------

def geo_block_table(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix lookup ``prefix_len, prefix, country`` built from CIDR blocks and locations."""
    return geo_blocks(spark, folder)


def geolocate_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every IPv4 client of the log by longest-prefix match; unmatched left out."""
    return geo.client_ip_country(hits(spark, folder), geo_blocks(spark, folder))


def geolocated_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with its client's country, ``n/a`` when none is known."""
    return geo.geolocate_hits(hits(spark, folder), geo_blocks(spark, folder), "left").select(
        "file", "line", "ip", "country")


def hits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per country, unmatched hits dropped, the empty country kept."""
    return geo.hits_by_country(hits(spark, folder), geo_blocks(spark, folder))


def top_countries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k countries with the most hits."""
    return geo.top_countries(hits(spark, folder), geo_blocks(spark, folder), k)


def page_hits_by_country(spark: SparkSession, folder: str, page: str = "Main_Page") -> DataFrame:
    """Countries ranked by hits on one title-first page; empty country dropped."""
    return geo.page_hits_by_country(hits(spark, folder), geo_blocks(spark, folder), page)


def first_geolocated_page_hits(spark: SparkSession, folder: str, page: str = "Main_Page", k: int = 50) -> DataFrame:
    """The k earliest hits on one page whose client has a non-empty country."""
    return geo.first_geolocated_hits(hits(spark, folder), geo_blocks(spark, folder), page, k)


def geo_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the traffic the geolocation covers: hits, located clients, unmatched hits."""
    return geo.join_audit(hits(spark, folder), geo_blocks(spark, folder))


def bot_hits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total and bot hits per country."""
    return geo.bot_hits_by_country(hits(spark, folder), geo_blocks(spark, folder))


def top_clients_geolocated(spark: SparkSession, folder: str, k: int = 1000, out: str | None = None) -> DataFrame:
    """The k busiest clients with their countries; clients without one dropped.

    The result is stored once under ``out`` (a fresh folder in the shared folder by
    default) and the ``ip<TAB>country`` lookup file for later joins is written from it;
    the stored table is returned.
    """
    from tallyspark.sources.files import write_tsv

    out = out or work_dir(spark, "top_clients_geolocated")
    busiest = geo.top_clients_geolocated(hits(spark, folder), geo_blocks(spark, folder), k)
    clients = stored(busiest, "top_clients_geolocated", f"{out}/table")
    write_tsv(clients.select("ip", "country"), f"{out}/lookup", single_file=True)
    return clients


def register_log_views(spark: SparkSession, folder: str, cache: bool = False) -> DataFrame:
    """Publish ``logs`` and ``bot_logs`` views and return the rows of ``logs``."""
    from tallyspark.plans.catalog import register_log_views as register

    register(spark, hits(spark, folder), cache=cache)
    return spark.table("logs")



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what each report
# returns. The line rule is restated in RE2 syntax; tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_Q = r'"((?:[^"\\]|\\.)*)"'
_LINE_RE = (
    r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4})"
    r":([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] " + _Q + r" ([0-9]+|-) ([0-9]+|-)(?: "
    + _Q + " " + _Q + r")?.*"
)

HITS_SQL = f"""
_m AS (
  SELECT file, line, regexp_extract(line, '{_LINE_RE}',
    ['ip','identity','auth_user','dd','mon','yyyy','hh','mi','ss','sg','oh','om','request','status','size','referrer','agent']) AS g
  FROM access_log WHERE regexp_matches(line, '{_LINE_RE}')
), _t AS (
  SELECT file, line, g, CAST(g.yyyy AS INTEGER) AS y, list_position({_MONTHS}, g.mon) AS mo, CAST(g.dd AS INTEGER) AS d,
         CAST(g.hh AS INTEGER) AS hh, CAST(g.mi AS INTEGER) AS mi, CAST(g.ss AS INTEGER) AS ss,
         (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END) * (CAST(g.oh AS INTEGER) * 3600 + CAST(g.om AS INTEGER) * 60) AS off
  FROM _m
), _v AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', y, mo, d), '%Y-%m-%d') AS day0
  FROM _t WHERE hh <= 23 AND mi <= 59 AND ss <= 59
), hits AS (
  SELECT g.ip AS ip, g.identity AS identity, g.auth_user AS auth_user,
         day0 + to_seconds(hh * 3600 + mi * 60 + ss - off) AS ts,
         g.yyyy || '-' || lpad(CAST(mo AS VARCHAR), 2, '0') || '-' || g.dd || 'T' || g.hh || ':' || g.mi || ':' || g.ss
           || g.sg || g.oh || ':' || g.om AS datetime,
         CAST(day0 AS DATE) AS date, g.request AS request,
         string_split(g.request, ' ')[1] AS method,
         CASE WHEN len(string_split(g.request, ' ')) >= 3 THEN string_split(g.request, ' ')[2] ELSE '' END AS url,
         CASE WHEN g.status = '-' THEN NULL ELSE TRY_CAST(g.status AS INTEGER) END AS status,
         CASE WHEN g.size = '-' THEN NULL ELSE TRY_CAST(g.size AS BIGINT) END AS size,
         g.referrer AS referrer, g.agent AS agent, file, line
  FROM _v WHERE day0 IS NOT NULL
), _pages AS (
  SELECT *,
    CASE WHEN strpos(url, 'index.php?title=') > 0
         THEN regexp_extract(substr(url, strpos(url, 'index.php?title=') + 16), '^[^ &]*') END AS _pt,
    CASE WHEN strpos(url, '/wiki/') > 0
         THEN regexp_extract(substr(url, strpos(url, '/wiki/') + 6), '^[^ &]*') END AS _pw
  FROM hits
), paged AS (
  SELECT *, coalesce(_pt, _pw) AS page_title_first,
    CASE WHEN _pt IS NOT NULL AND (_pw IS NULL OR strpos(url, 'index.php?title=') < strpos(url, '/wiki/')) THEN _pt
         ELSE _pw END AS page_leftmost,
    CASE WHEN contains(lower(agent), 'windows') THEN 'windows' WHEN contains(lower(agent), 'mac') THEN 'mac'
         WHEN contains(lower(agent), 'linux') THEN 'linux' ELSE '' END AS os,
    contains(lower(agent), 'bot') AS is_bot
  FROM _pages
)"""

_GEO_SQL = r"""
_blocks AS (
  SELECT CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_len,
         list_transform(string_split(split_part(network, '/', 1), '.'), lambda x: CAST(x AS BIGINT)) AS o, geoname_id
  FROM geo_blocks
  WHERE regexp_full_match(network, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}') AND geoname_id IS NOT NULL
), geo AS (
  SELECT prefix_len, ((o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4]) >> (32 - prefix_len)) AS prefix,
         max(l.country_name) AS country
  FROM _blocks b JOIN geo_locations l USING (geoname_id)
  WHERE prefix_len BETWEEN 1 AND 32 AND list_max(o) <= 255
  GROUP BY ALL
), _ips AS (
  SELECT DISTINCT ip, list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)) AS o FROM hits
  WHERE regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
), _cand AS (
  SELECT ip, n AS prefix_len, ((o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4]) >> (32 - n)) AS prefix
  FROM _ips, range(1, 33) r(n) WHERE list_max(o) <= 255
), ip_country AS (
  SELECT ip, arg_max(country, c.prefix_len) AS country FROM _cand c JOIN geo USING (prefix_len, prefix) GROUP BY ip
)"""

_SIGS = "['CHAR(45,120,49,50,45,81,45)', '1=1', 'drop', '%20order%20by%20%22as%20/', '%20%22x%22=%22x']"
_INJECTION_SQL = f"""
injections AS (
  SELECT s AS signature, ip, ts, datetime, request FROM hits, unnest({_SIGS}) u(s) WHERE contains(request, s)
)"""

INGEST_ACCESS_LOGS_SQL = f"WITH {HITS_SQL} SELECT * FROM hits"
INVALID_LOG_LINES_SQL = f"""WITH {HITS_SQL}
SELECT file, line FROM (SELECT file, line, count(*) AS n FROM access_log GROUP BY ALL) a
  LEFT JOIN (SELECT file, line, count(*) AS v FROM hits GROUP BY ALL) h USING (file, line), range(n) r(i)
WHERE h.v IS NULL"""
GREP_PARSE_LOGS_SQL = f"WITH {HITS_SQL} SELECT ip, datetime, request, agent, file, line FROM hits WHERE contains(line, 'CHAR')"
LOG_REGEX_TABLE_SQL = r"""
SELECT g.host AS host, g.identity AS identity, g.auth_user AS auth_user, g.rawdatetime AS rawdatetime, g.request AS request,
       g.status AS status, g.size AS size, g.referrer AS referrer, g.agent AS agent, file
FROM (SELECT file, CASE WHEN regexp_full_match(line, '(?s)([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*) "([^"]*)" "([^"]*)".*')
   THEN regexp_extract(line, '(?s)^([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*) "([^"]*)" "([^"]*)".*$',
     ['host','identity','auth_user','rawdatetime','request','status','size','referrer','agent']) END AS g FROM access_log)"""
REGISTER_LOG_VIEWS_SQL = f"WITH {HITS_SQL} SELECT ip, datetime, date, request, url, status, size, agent, os, is_bot FROM paged"
HITS_BY_DAY_SQL = f"WITH {HITS_SQL} SELECT date, count(*) AS hits FROM hits GROUP BY date ORDER BY date"
CONTENT_HITS_BY_DAY_SQL = f"""WITH {HITS_SQL}
SELECT date, count(*) FILTER (WHERE NOT contains(url, 'Special:')) AS hits FROM hits GROUP BY date ORDER BY date"""
HITS_BY_PAGE_SQL = f"WITH {HITS_SQL} SELECT page_title_first AS page, count(*) AS hits FROM paged GROUP BY 1"
TOP_PAGES_SQL = f"""WITH {HITS_SQL}
SELECT page_title_first AS page, count(*) AS hits FROM paged GROUP BY 1 ORDER BY hits DESC, page DESC NULLS LAST LIMIT 10"""
TOP_PAGES_IN_YEAR_SQL = f"""WITH {HITS_SQL}
SELECT page_leftmost AS page, count(*) AS hits FROM paged
WHERE year(date) = 2023 AND page_leftmost IS NOT NULL AND page_leftmost NOT IN ('', '-')
GROUP BY 1 ORDER BY hits DESC, page DESC LIMIT 20"""
LOG_FILE_BOUNDS_SQL = f"""WITH {HITS_SQL}
SELECT file, min({{'t': ts, 'd': datetime}}).d AS first_datetime, max({{'t': ts, 'd': datetime}}).d AS last_datetime
FROM hits GROUP BY file"""
HIT_PAGES_SQL = f"WITH {HITS_SQL} SELECT file, line, url, page_title_first, page_leftmost FROM paged"
PAGE_YEAR_HITS_SQL = f"""WITH {HITS_SQL}
SELECT file, line, datetime FROM paged WHERE page_title_first = 'Main_Page' AND year(date) = 2023"""
FIRST_PAGE_HITS_SQL = f"""WITH {HITS_SQL}
SELECT datetime, line FROM paged WHERE page_title_first = 'Main_Page' ORDER BY ts, line LIMIT 50"""
FIRST_HITS_SQL = f"WITH {HITS_SQL} SELECT datetime, line FROM hits ORDER BY ts, line LIMIT 50"
TOP_CLIENTS_SQL = f"WITH {HITS_SQL} SELECT ip, count(*) AS hits FROM hits GROUP BY ip ORDER BY hits DESC, ip DESC LIMIT 1000"
MONTHLY_BOT_TRAFFIC_SQL = f"""WITH {HITS_SQL}
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS hits, count(*) FILTER (WHERE is_bot) AS bot_hits,
       count(*) FILTER (WHERE NOT is_bot) AS nonbot_hits, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       CAST(coalesce(sum(size) FILTER (WHERE is_bot), 0) AS BIGINT) AS bot_bytes,
       CAST(coalesce(sum(size) FILTER (WHERE NOT is_bot), 0) AS BIGINT) AS nonbot_bytes
FROM paged GROUP BY 1 ORDER BY 1"""
CLASSIFY_AGENTS_SQL = f"WITH {HITS_SQL} SELECT file, line, agent, os, is_bot FROM paged"
HITS_BY_OS_SQL = f"WITH {HITS_SQL} SELECT os, count(*) AS hits FROM paged WHERE os <> '' GROUP BY os"
UNCLASSIFIED_BOT_AGENTS_SQL = f"""WITH {HITS_SQL}
SELECT agent FROM paged WHERE os = '' AND is_bot AND length(agent) > 15 ORDER BY agent LIMIT 5"""
UNCLASSIFIED_HUMAN_AGENTS_SQL = f"""WITH {HITS_SQL}
SELECT agent FROM paged WHERE os = '' AND NOT is_bot AND length(agent) > 15 ORDER BY agent LIMIT 5"""
INJECTION_HITS_SQL = f"WITH {HITS_SQL}, {_INJECTION_SQL} SELECT signature, ip, datetime, request FROM injections"
ATTACK_SUMMARY_SQL = f"""WITH {HITS_SQL}, {_INJECTION_SQL}
SELECT signature, ip, count(*) AS hits, min({{'t': ts, 'd': datetime}}).d AS first_datetime,
       max({{'t': ts, 'd': datetime}}).d AS last_datetime
FROM injections GROUP BY signature, ip"""
_ATTACKER_SQL = """
other AS (
  SELECT * FROM hits WHERE ip IN (SELECT ip FROM hits WHERE contains(request, 'CHAR(45,120,49,50,45,81,45)'))
    AND NOT contains(request, 'CHAR(45,120,49,50,45,81,45)')
)"""
ATTACKER_OTHER_REQUESTS_SQL = f"WITH {HITS_SQL}, {_ATTACKER_SQL} SELECT ip, request, count(*) AS hits FROM other GROUP BY ALL"
ATTACKER_REQUEST_LOG_SQL = f"WITH {HITS_SQL}, {_ATTACKER_SQL} SELECT ip, datetime, request FROM other"
ATTACKER_DISTINCT_REQUESTS_SQL = f"""WITH {HITS_SQL}, {_ATTACKER_SQL}
SELECT ip, count(DISTINCT request) AS requests FROM other GROUP BY ip"""
ATTACKS_BY_COUNTRY_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}, {_INJECTION_SQL}
SELECT signature, coalesce(c.country, 'n/a') AS country, count(*) AS hits, count(DISTINCT i.ip) AS clients
FROM injections i LEFT JOIN ip_country c USING (ip) GROUP BY ALL"""
GEO_BLOCK_TABLE_SQL = f"WITH {HITS_SQL}, {_GEO_SQL} SELECT CAST(prefix_len AS INTEGER) AS prefix_len, prefix, country FROM geo"
GEOLOCATE_CLIENT_IPS_SQL = f"WITH {HITS_SQL}, {_GEO_SQL} SELECT ip, country FROM ip_country"
GEOLOCATED_HITS_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT file, line, ip, coalesce(country, 'n/a') AS country FROM hits LEFT JOIN ip_country USING (ip)"""
HITS_BY_COUNTRY_SQL = f"WITH {HITS_SQL}, {_GEO_SQL} SELECT country, count(*) AS hits FROM hits JOIN ip_country USING (ip) GROUP BY 1"
TOP_COUNTRIES_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT country, count(*) AS hits FROM hits JOIN ip_country USING (ip) GROUP BY 1 ORDER BY hits DESC, country DESC LIMIT 10"""
PAGE_HITS_BY_COUNTRY_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT country, count(*) AS hits FROM paged JOIN ip_country USING (ip)
WHERE page_title_first = 'Main_Page' AND country <> '' GROUP BY 1 ORDER BY hits DESC, country DESC"""
FIRST_GEOLOCATED_PAGE_HITS_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT datetime, country, line FROM paged JOIN ip_country USING (ip)
WHERE page_title_first = 'Main_Page' AND country <> '' ORDER BY ts, country, line LIMIT 50"""
GEO_JOIN_AUDIT_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT (SELECT count(*) FROM hits) AS fact_rows, (SELECT count(*) FROM ip_country) AS dimension_rows,
       (SELECT count(*) FROM hits WHERE ip NOT IN (SELECT ip FROM ip_country)) AS unmatched_rows"""
BOT_HITS_BY_COUNTRY_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL}
SELECT country, count(*) AS hits, count(*) FILTER (WHERE is_bot) AS bot_hits FROM paged JOIN ip_country USING (ip) GROUP BY 1"""
TOP_CLIENTS_GEOLOCATED_SQL = f"""WITH {HITS_SQL}, {_GEO_SQL},
top AS (SELECT ip, count(*) AS hits FROM hits GROUP BY ip ORDER BY hits DESC, ip DESC LIMIT 1000)
SELECT ip, hits, country FROM top JOIN ip_country USING (ip)"""
SEARCH_TERMS_SQL = f"""WITH {HITS_SQL},
_param AS (SELECT ip, list_filter(string_split(substr(url, strpos(url, '?') + 1), '&'), lambda p: split_part(p, '=', 1) = 'search')[1] AS p
       FROM hits WHERE contains(url, '?') AND NOT contains(lower(coalesce(agent, '')), 'bot')),
_raw AS (SELECT ip, substr(p, 8) AS v FROM _param WHERE p IS NOT NULL),
_ok AS (SELECT ip, CASE WHEN regexp_full_match(v, '(?s)([^%]|%[0-9A-Fa-f]{{2}})*') THEN url_decode(replace(v, '+', ' ')) ELSE v END AS v FROM _raw),
_term AS (SELECT ip, trim(regexp_replace(lower(v), '[ \t\n\r\f\x0B]+', ' ', 'g')) AS term FROM _ok)
SELECT term, count(*) AS searches, count(DISTINCT ip) AS clients FROM _term WHERE term <> '' GROUP BY term"""
