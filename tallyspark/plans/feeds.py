"""Jobs over the small delimited feeds: rosters, enrollment, elements, numbers, articles, incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import articles
from tallyspark.operators import tabular as T
from tallyspark.session import store_counts, stored, table, work_dir


def roster_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster line as a Names or Schools record with its fields, or invalid."""
    return T.route_records(table(spark, folder, "roster_feed").select("file", "line"))


def route_roster_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The roster records, stored under ``out/records``, with line counts under ``out/counts``.

    Lines and invalid lines are counted during the write; the stored records are returned.
    """
    out = out or work_dir(spark, "roster_records")
    observed = Observation("roster_records")
    counted = roster_records(spark, folder).observe(
        observed, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("record_type") == "invalid").alias("invalid"))
    records = stored(counted, "roster_records", f"{out}/records")
    store_counts(spark, observed.get, f"{out}/counts")
    return records


def school_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school id: its name and state and the sorted names of its students."""
    return T.school_rosters(roster_records(spark, folder))


def roster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the roster feed: lines, records, invalid lines and students of unknown schools."""
    return T.roster_quality(roster_records(spark, folder))


def enrollment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed positional fields of the tab-separated enrollment lines."""
    return T.enrollment_table(table(spark, folder, "enrollment_lines"))


def enrollment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Students and schools per state."""
    return T.enrollment_by_state(enrollment_table(spark, folder))


def label_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations labelled with their element's name, ``n/a`` when unknown."""
    return T.label_observations(table(spark, folder, "element_feed").select("line"))


def labelled_values(spark: SparkSession, folder: str) -> DataFrame:
    """``label, value`` of the usable labelled-number lines."""
    return T.labelled_values(table(spark, folder, "number_lines").select("line"))


def sum_of_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of squared values per label."""
    return T.sum_of_squares(labelled_values(spark, folder))


def sum_of_odd_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of squared odd values per label; labels without odd values vanish."""
    return T.sum_of_odd_squares(labelled_values(spark, folder))


def sum_of_odd_squares_all_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of squared odd values per label, 0 for labels without odd values."""
    return T.sum_of_odd_squares(labelled_values(spark, folder), keep_empty=True)


def sorted_values_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's values in ascending order, with their exact sum."""
    return T.sorted_values_by_key(labelled_values(spark, folder))


def revisions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Article revisions per ``yyyy-MM``, in month order."""
    return T.revisions_by_month(table(spark, folder, "article_lines").select("line"))


def busiest_months(spark: SparkSession, folder: str) -> DataFrame:
    """All months ranked by article revisions."""
    return T.busiest_months(table(spark, folder, "article_lines").select("line"))


def article_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every article in its current state, from the log of all revisions."""
    return articles.article_snapshot(articles.article_revisions(table(spark, folder, "article_lines").select("line")))


def wiki_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The number of articles and their total length at the end of each month."""
    return articles.wiki_growth(articles.article_revisions(table(spark, folder, "article_lines").select("line"))).orderBy("month")


def incidents_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows per ZIP code, NULL left out."""
    return T.frequency_table(table(spark, folder, "incidents").select("zip_code"), "zip_code")


def incident_day_profile(spark: SparkSession, folder: str, year: int = 2007) -> DataFrame:
    """Incidents per day of year with the month label and month start of a plot."""
    return T.day_of_year_profile(table(spark, folder, "incidents").select("occurred_day_of_year"), year=year)


def incident_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per year by division and offense, with all subtotals and the year before."""
    return T.incident_year_report(table(spark, folder, "incidents"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables); tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

_ROSTER_SQL = r"""
_r AS (
  SELECT file, line,
         list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
                        lambda f: trim(replace(f, '"', ''))) AS f
  FROM roster_feed
), records AS (
  SELECT file, line,
         CASE WHEN f[1] IN ('Names', 'Schools') AND len(f) >= 4 THEN f[1] ELSE 'invalid' END AS record_type,
         CASE WHEN f[1] IN ('Names', 'Schools') AND len(f) >= 4 THEN f[2:4] ELSE CAST([] AS VARCHAR[]) END AS fields
  FROM _r
)"""
_NUMBERS_SQL = r"""
_n AS (SELECT string_split(line, ',') AS f FROM number_lines),
vals AS (SELECT f[1] AS label, CAST(trim(f[2]) AS BIGINT) AS value FROM _n
         WHERE len(f) = 2 AND regexp_full_match(trim(f[2]), '-?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL)"""
_ENROLL_SQL = r"""
_e AS (SELECT string_split(line, chr(9)) AS f FROM enrollment_lines),
enrollment AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS school_id,
         f[2] AS name, f[3] AS state,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS students
  FROM _e)"""

ROUTE_ROSTER_RECORDS_SQL = f"WITH {_ROSTER_SQL} SELECT * FROM records"
SCHOOL_ROSTERS_SQL = f"""WITH {_ROSTER_SQL},
_s AS (SELECT fields[1] AS school_id, max({{'n': fields[2], 's': fields[3]}}) AS m FROM records
       WHERE record_type = 'Schools' GROUP BY 1),
_n AS (SELECT fields[3] AS school_id, list_sort(list(fields[2])) AS students FROM records
       WHERE record_type = 'Names' GROUP BY 1)
SELECT coalesce(_s.school_id, _n.school_id) AS school_id, m.n AS school_name, m.s AS state,
       coalesce(students, CAST([] AS VARCHAR[])) AS students
FROM _s FULL OUTER JOIN _n ON _s.school_id = _n.school_id"""
ENROLLMENT_TABLE_SQL = f"WITH {_ENROLL_SQL} SELECT * FROM enrollment"
ENROLLMENT_BY_STATE_SQL = f"""WITH {_ENROLL_SQL}
SELECT state, CAST(sum(students) AS BIGINT) AS students, count(*) AS schools FROM enrollment
WHERE school_id IS NOT NULL AND students IS NOT NULL AND state IS NOT NULL GROUP BY state"""
LABEL_OBSERVATIONS_SQL = """
WITH _p AS (SELECT string_split(line, ', ') AS f FROM element_feed),
_names AS (SELECT f[1] AS element_id, max(f[2]) AS name FROM _p WHERE len(f) = 2 GROUP BY 1)
SELECT f[1] AS obs_id, f[2] AS element_id, coalesce(name, 'n/a') AS name, f[3] AS color
FROM _p LEFT JOIN _names ON f[2] = _names.element_id WHERE len(f) = 3"""
SUM_OF_SQUARES_SQL = f"""WITH {_NUMBERS_SQL}
SELECT label, CAST(sum(CAST(value AS HUGEINT) * value) AS DECIMAL(38,0)) AS total FROM vals GROUP BY label"""
SUM_OF_ODD_SQUARES_SQL = f"""WITH {_NUMBERS_SQL}
SELECT label, CAST(sum(CAST(value AS HUGEINT) * value) AS DECIMAL(38,0)) AS total FROM vals WHERE value % 2 <> 0 GROUP BY label"""
SUM_OF_ODD_SQUARES_ALL_LABELS_SQL = f"""WITH {_NUMBERS_SQL}
SELECT label, CAST(coalesce(sum(CAST(value AS HUGEINT) * value) FILTER (WHERE value % 2 <> 0), 0) AS DECIMAL(38,0)) AS total
FROM vals GROUP BY label"""
SORTED_VALUES_BY_KEY_SQL = f"""WITH {_NUMBERS_SQL}
SELECT label, list_sort(list(value)) AS sorted_values, CAST(sum(CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM vals GROUP BY label"""
REVISIONS_BY_MONTH_SQL = r"""
WITH _a AS (SELECT string_split(line, chr(9))[3] AS u FROM article_lines)
SELECT left(u, 7) AS month, count(*) AS revisions FROM _a WHERE regexp_matches(u, '^[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY 1 ORDER BY 1"""
BUSIEST_MONTHS_SQL = f"SELECT * FROM ({REVISIONS_BY_MONTH_SQL}) ORDER BY revisions DESC, month DESC"
INCIDENTS_BY_ZIP_SQL = "SELECT zip_code, count(*) AS n FROM incidents WHERE zip_code IS NOT NULL GROUP BY 1 ORDER BY 1"
INCIDENT_DAY_PROFILE_SQL = """
WITH _d AS (SELECT occurred_day_of_year AS day_of_year, count(*) AS n FROM incidents
            WHERE occurred_day_of_year IS NOT NULL GROUP BY 1),
_m AS (SELECT *, DATE '2007-01-01' + (least(day_of_year, 365) - 1) AS d FROM _d)
SELECT CAST(day_of_year AS INTEGER) AS day_of_year, n, strftime(d, '%b') AS month,
       CAST(dayofyear(date_trunc('month', d)) AS INTEGER) AS month_start_day FROM _m"""
ROSTER_QUALITY_SQL = f"""WITH {_ROSTER_SQL}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE record_type = 'Names') AS names,
       count(*) FILTER (WHERE record_type = 'Schools') AS schools, count(*) FILTER (WHERE record_type = 'invalid') AS invalid,
       count(*) FILTER (WHERE record_type = 'Names' AND fields[3] NOT IN (SELECT fields[1] FROM records WHERE record_type = 'Schools'))
         AS unknown_school
FROM records GROUP BY file"""
_REVISIONS_SQL = r"""
_l AS (SELECT string_split(line, chr(9)) AS f FROM article_lines),
_typed AS (SELECT TRY_CAST(f[1] AS BIGINT) AS page_id, f[2] AS title, try_strptime(f[3], '%Y-%m-%dT%H:%M:%SZ') AS updated,
                  TRY_CAST(f[4] AS BIGINT) AS revision_id, TRY_CAST(f[5] AS BIGINT) AS length FROM _l
           WHERE len(f) = 5 AND regexp_full_match(f[1] || f[4] || f[5], '[0-9]+') AND f[1] <> '' AND f[4] <> '' AND f[5] <> ''
             AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z') AND NOT starts_with(f[3], '0000')),
revisions AS (SELECT * FROM _typed WHERE page_id IS NOT NULL AND updated IS NOT NULL AND revision_id IS NOT NULL AND length IS NOT NULL)"""
ARTICLE_SNAPSHOT_SQL = f"""WITH {_REVISIONS_SQL},
_r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY updated DESC, revision_id DESC, length DESC, title DESC) AS i,
              min(updated) OVER (PARTITION BY page_id) AS created_at FROM revisions),
_n AS (SELECT page_id, count(DISTINCT revision_id) AS revisions FROM revisions GROUP BY page_id)
SELECT page_id, title, created_at, updated AS updated_at, revision_id, length, revisions FROM _r JOIN _n USING (page_id) WHERE i = 1"""
WIKI_GROWTH_SQL = f"""WITH {_REVISIONS_SQL},
_span AS (SELECT min(date_trunc('month', updated)) AS a, max(date_trunc('month', updated)) AS b FROM revisions),
_months AS (SELECT unnest(range(a, b + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM _span),
_first AS (SELECT page_id, min(updated) AS t FROM revisions GROUP BY page_id),
_now AS (SELECT m, page_id, arg_max(length, {{'u': updated, 'r': revision_id, 'l': length}}) AS length
         FROM _months JOIN revisions ON updated < m + INTERVAL 1 MONTH GROUP BY ALL),
_all AS (SELECT m, count(*) AS articles, sum(length) AS total FROM _now GROUP BY m),
_new AS (SELECT date_trunc('month', t) AS m, count(*) AS n FROM _first GROUP BY 1),
_rev AS (SELECT date_trunc('month', updated) AS m, count(DISTINCT page_id) AS n FROM revisions GROUP BY 1)
SELECT strftime(m, '%Y-%m') AS month, coalesce(_new.n, 0) AS new_articles, coalesce(_rev.n, 0) AS revised_articles, articles,
       CAST(total AS DECIMAL(38,0)) AS total_length
FROM _months LEFT JOIN _new USING (m) LEFT JOIN _rev USING (m) JOIN _all USING (m) ORDER BY month"""
INCIDENT_YEAR_REPORT_SQL = """
WITH _i AS (SELECT DISTINCT * FROM incidents),
_g AS (SELECT occurred_year, division, offense, grouping(division, offense) AS level, count(*) AS incidents FROM _i
       GROUP BY GROUPING SETS ((occurred_year), (occurred_year, division), (occurred_year, offense), (occurred_year, division, offense)))
SELECT a.occurred_year, a.division, a.offense, a.incidents,
       CASE WHEN a.occurred_year - 1 IN (SELECT occurred_year FROM _i WHERE occurred_year IS NOT NULL) THEN coalesce(b.incidents, 0) END AS previous
FROM _g a LEFT JOIN _g b ON b.occurred_year = a.occurred_year - 1 AND a.level = b.level
  AND a.division IS NOT DISTINCT FROM b.division AND a.offense IS NOT DISTINCT FROM b.offense"""
