"""Payroll jobs over a folder holding ``payroll_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import payroll as P
from tallyspark.session import store_counts, table, work_dir


def payroll_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payroll rows with their raw line."""
    return P.ingest_payroll(table(spark, folder, "payroll_lines"))


def load_payroll(lines: DataFrame, out: str) -> dict[str, int]:
    """Store payroll lines in one pass: typed rows under ``out/kind=data`` and malformed
    lines, with file and line number, under ``out/kind=malformed``.

    Headers and blank lines are skipped. Returns the rows written and the numbers of
    missing salaries and gross pays, observed during the write (no second pass).
    """
    observed = Observation("payroll_load")
    data = F.col("kind") == "data"
    rows = P.classify_payroll_lines(lines).where(F.col("kind").isin("data", "malformed")).observe(
        observed,
        F.count_if(data).alias("rows"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count_if(data & F.col("annual_salary").isNull()).alias("missing_salary"),
        F.count_if(data & F.col("gross_pay").isNull()).alias("missing_gross"),
    )
    rows.write.mode("overwrite").partitionBy("kind").parquet(out)
    return dict(observed.get)


def ingest_payroll(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed payroll rows of the quoted CSV lines; headers, blank and malformed lines left out.

    The rows are stored under ``out/lines`` (see ``load_payroll``), next to the malformed
    lines, and the counts under ``out/counts``; the stored rows are returned.
    """
    out = out or work_dir(spark, "payroll")
    store_counts(spark, load_payroll(table(spark, folder, "payroll_lines"), f"{out}/lines"), f"{out}/counts")
    rows = payroll_rows(spark, folder).drop("line")
    stored = spark.read.schema(rows.withColumn("kind", F.lit("data")).schema).parquet(f"{out}/lines")
    return stored.where(F.col("kind") == "data").select(*rows.columns)


def avg_salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Floored mean whole-dollar salary and headcount per job title."""
    return P.avg_salary_by_title(payroll_rows(spark, folder))


def salary_by_tenure(spark: SparkSession, folder: str, as_of: str = "2024-07-01") -> DataFrame:
    """Floored mean whole-dollar salary per completed year of service at ``as_of``."""
    return P.salary_by_tenure(payroll_rows(spark, folder), as_of)


def headcount_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll rows per agency."""
    return P.headcount_by_agency(payroll_rows(spark, folder))


def payroll_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of missing or unreadable salaries and gross pays."""
    return P.payroll_quality(payroll_rows(spark, folder))


def top_earners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k highest salaries and, separately, the k highest gross pays, with their lines."""
    return P.top_earners(payroll_rows(spark, folder), k)


def top_paying_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k job titles with the highest floored mean salary."""
    return P.top_paying_titles(payroll_rows(spark, folder), k)


def agency_pay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """What each agency paid per fiscal year, and the change from the year before."""
    return P.agency_pay_by_year(payroll_rows(spark, folder))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables); tests compare the jobs with it.
# ---------------------------------------------------------------------------------------

_PAYROLL_SQL = r"""
_f AS (
  SELECT file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
                        lambda f: trim(regexp_replace(trim(f), '(?s)^"(.*)"$', '\1'))) AS f
  FROM payroll_lines
), payroll AS (
  SELECT f[1] AS name, f[2] AS job_title, f[3] AS agency_id, f[4] AS agency,
         CASE WHEN regexp_full_match(f[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(f[5], '%m/%d/%Y') AS DATE) END AS hire_date,
         CASE WHEN regexp_full_match(f[6], '\$?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(ltrim(f[6], '$') AS DECIMAL(18,2)) END
           AS annual_salary,
         CASE WHEN regexp_full_match(f[7], '\$?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(ltrim(f[7], '$') AS DECIMAL(18,2)) END
           AS gross_pay,
         file, line_no, line
  FROM _f
  WHERE NOT regexp_full_match(line, '[ \t\r\n\f\x0B]*') AND len(f) = 7
    AND f <> ['Name', 'JobTitle', 'AgencyID', 'Agency', 'HireDate', 'AnnualSalary', 'GrossPay']
)"""

INGEST_PAYROLL_SQL = f"""WITH {_PAYROLL_SQL}
SELECT name, job_title, agency_id, agency, hire_date, annual_salary, gross_pay, file, line_no FROM payroll"""
AVG_SALARY_BY_TITLE_SQL = f"""WITH {_PAYROLL_SQL}
SELECT trim(job_title) AS job_title, CAST(floor(sum(CAST(trunc(annual_salary) AS BIGINT)) / count(*)) AS BIGINT) AS avg_salary,
       count(*) AS employees
FROM payroll WHERE annual_salary IS NOT NULL GROUP BY 1"""
SALARY_BY_TENURE_SQL = f"""WITH {_PAYROLL_SQL}
SELECT CAST(coalesce(floor(datediff('day', hire_date, DATE '2024-07-01') / 365), -1) AS INTEGER) AS years,
       CAST(floor(sum(CAST(trunc(annual_salary) AS BIGINT)) / count(*)) AS BIGINT) AS avg_salary, count(*) AS employees
FROM payroll WHERE annual_salary IS NOT NULL GROUP BY 1"""
HEADCOUNT_BY_AGENCY_SQL = f"WITH {_PAYROLL_SQL} SELECT trim(agency) AS agency, count(*) AS employees FROM payroll GROUP BY 1"
PAYROLL_QUALITY_SQL = f"""WITH {_PAYROLL_SQL}
SELECT count(*) FILTER (WHERE annual_salary IS NULL) AS missing_salary,
       count(*) FILTER (WHERE gross_pay IS NULL) AS missing_gross FROM payroll"""
TOP_EARNERS_SQL = f"""WITH {_PAYROLL_SQL},
_m AS (SELECT 'salary' AS metric, annual_salary AS amount, line FROM payroll WHERE annual_salary IS NOT NULL
       UNION ALL SELECT 'gross', gross_pay, line FROM payroll WHERE gross_pay IS NOT NULL),
_r AS (SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY amount DESC, line DESC) AS INTEGER) AS rank,
              amount, line FROM _m)
SELECT * FROM _r WHERE rank <= 10"""
TOP_PAYING_TITLES_SQL = f"""SELECT job_title, avg_salary FROM ({AVG_SALARY_BY_TITLE_SQL})
ORDER BY avg_salary DESC, job_title DESC LIMIT 10"""
AGENCY_PAY_BY_YEAR_SQL = f"""WITH {_PAYROLL_SQL},
_y AS (SELECT TRY_CAST(regexp_extract(file, '/fy([0-9]{{4}})', 1) AS INTEGER) AS fiscal_year, trim(agency) AS agency, count(*) AS employees,
              CAST(coalesce(sum(gross_pay), 0) AS DECIMAL(28,2)) AS gross_pay FROM payroll GROUP BY ALL)
SELECT a.*, CAST(a.gross_pay - b.gross_pay AS DECIMAL(28,2)) AS change
FROM _y a LEFT JOIN _y b ON a.agency = b.agency AND b.fiscal_year = a.fiscal_year - 1"""
