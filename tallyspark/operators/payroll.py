"""Payroll files: parsing quoted CSV lines and salary reports.

Means are computed as exact integer ``sum`` and ``count`` (both combined map-side) and
floor-divided once per group, so no floating point enters a salary figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.fields import csv_fields, money, strict_date_mdy, unquote
from tallyspark.operators.topk import top_by_count

# Column names of the payroll export, in file order; a row equal to them is a header.
PAYROLL_HEADER = ["Name", "JobTitle", "AgencyID", "Agency", "HireDate", "AnnualSalary", "GrossPay"]
PAYROLL_COLUMNS = ["name", "job_title", "agency_id", "agency", "hire_date", "annual_salary", "gross_pay"]


def _classified(lines: DataFrame) -> DataFrame:
    """Lines with their cleaned fields and a ``kind``: data, header, blank or malformed."""
    fields = csv_fields(F.col("line"))
    cleaned = [F.trim(unquote(F.trim(F.get(F.col("_f"), i)))) for i in range(len(PAYROLL_HEADER))]
    staged = lines.select("*", F.explode(F.array(fields)).alias("_f"))
    is_header = F.lit(True)
    for i, name in enumerate(PAYROLL_HEADER):
        is_header = is_header & (cleaned[i] == F.lit(name))
    kind = (
        F.when(F.col("line").rlike(r"^[ \t\r\n\f\x0B]*$"), F.lit("blank"))
        .when(F.size("_f") != len(PAYROLL_HEADER), F.lit("malformed"))
        .when(is_header, F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return staged.select("*", kind.alias("kind"), *[c.alias(f"_c{i}") for i, c in enumerate(cleaned)])


def classify_payroll_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind`` (data, header, blank, malformed) and, on data lines, the
    typed columns ``PAYROLL_COLUMNS`` (NULL on other lines)."""
    staged = _classified(lines)
    typed = {
        "name": F.col("_c0"), "job_title": F.col("_c1"), "agency_id": F.col("_c2"), "agency": F.col("_c3"),
        "hire_date": strict_date_mdy(F.col("_c4")), "annual_salary": money(F.col("_c5")),
        "gross_pay": money(F.col("_c6")),
    }
    is_data = F.col("kind") == "data"
    return staged.select(*lines.columns, "kind", *[F.when(is_data, c).alias(n) for n, c in typed.items()])


def ingest_payroll(lines: DataFrame) -> DataFrame:
    """Typed payroll rows from quoted CSV lines, headers and blank lines skipped.

    ``lines`` has ``line`` plus provenance columns ``file`` and ``line_no``. Amounts and
    hire dates that cannot be read are NULL; malformed lines (not 7 fields) are left out
    and listed by ``malformed_payroll_lines``.
    """
    staged = _classified(lines).where(F.col("kind") == "data")
    return staged.select(
        F.col("_c0").alias("name"),
        F.col("_c1").alias("job_title"),
        F.col("_c2").alias("agency_id"),
        F.col("_c3").alias("agency"),
        strict_date_mdy(F.col("_c4")).alias("hire_date"),
        money(F.col("_c5")).alias("annual_salary"),
        money(F.col("_c6")).alias("gross_pay"),
        "file", "line_no", "line",
    )


def malformed_payroll_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines without exactly 7 fields: ``file, line_no, line``."""
    return _classified(lines).where(F.col("kind") == "malformed").select("file", "line_no", "line")


def _floored_mean(df: DataFrame, key) -> DataFrame:
    dollars = F.col("annual_salary").cast("bigint")  # truncates the cents
    agg = df.where(F.col("annual_salary").isNotNull()).groupBy(key).agg(
        F.sum(dollars).alias("_total"), F.count(F.lit(1)).alias("employees")
    )
    floored = F.call_function("div", F.col("_total") - F.pmod(F.col("_total"), F.col("employees")), F.col("employees"))
    return agg.select(key, floored.cast("bigint").alias("avg_salary"), "employees")


def avg_salary_by_title(payroll: DataFrame) -> DataFrame:
    """Floored mean whole-dollar salary per trimmed title: ``job_title, avg_salary, employees``."""
    titled = payroll.withColumn("job_title", F.trim("job_title"))
    return _floored_mean(titled, "job_title")


def salary_by_tenure(payroll: DataFrame, as_of: str = "2024-07-01") -> DataFrame:
    """Floored mean salary per completed year of service at ``as_of``; no hire date is -1."""
    years = F.coalesce(
        F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("hire_date")) / F.lit(365)).cast("int"), F.lit(-1)
    )
    return _floored_mean(payroll.withColumn("years", years), "years")


def headcount_by_agency(payroll: DataFrame) -> DataFrame:
    """Payroll rows per trimmed agency: ``agency, employees``."""
    return payroll.groupBy(F.trim("agency").alias("agency")).agg(F.count(F.lit(1)).alias("employees"))


def payroll_quality(payroll: DataFrame) -> DataFrame:
    """One row: ``missing_salary``, ``missing_gross`` (0 when none)."""
    return payroll.agg(
        F.count_if(F.col("annual_salary").isNull()).alias("missing_salary"),
        F.count_if(F.col("gross_pay").isNull()).alias("missing_gross"),
    )


def top_earners(payroll: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` rows by annual salary and, separately, by gross pay: ``metric, rank, amount, line``.

    A ``row_number`` filter over a window partitioned by metric plans as a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most k rows per metric.
    """
    long = payroll.select(
        "line",
        F.explode(F.array(
            F.struct(F.lit("salary").alias("metric"), F.col("annual_salary").alias("amount")),
            F.struct(F.lit("gross").alias("metric"), F.col("gross_pay").alias("amount")),
        )).alias("_m"),
    ).select(F.col("_m.metric").alias("metric"), F.col("_m.amount").alias("amount"), "line")
    window = Window.partitionBy("metric").orderBy(F.col("amount").desc(), F.col("line").desc())
    return (
        long.where(F.col("amount").isNotNull())
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("metric", F.col("rank").cast("int").alias("rank"), "amount", "line")
    )


def top_paying_titles(payroll: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the highest floored mean salary: ``job_title, avg_salary``."""
    return top_by_count(avg_salary_by_title(payroll), "avg_salary", "job_title", k).select("job_title", "avg_salary")


def agency_pay_by_year(payroll: DataFrame) -> DataFrame:
    """What each agency paid per fiscal year: ``fiscal_year, agency, employees, gross_pay, change``.

    The fiscal year is named by the file, as in ``/fy2014``. ``change`` is the difference to the
    year before, NULL if the agency has no rows of that very year.
    """
    year = F.regexp_extract("file", "/fy([0-9]{4})", 1).try_cast("int")
    paid = payroll.groupBy(year.alias("fiscal_year"), F.trim("agency").alias("agency")).agg(
        F.count(F.lit(1)).alias("employees"), F.coalesce(F.sum("gross_pay"), F.lit(0)).cast("decimal(28,2)").alias("gross_pay"))
    before = Window.partitionBy("agency").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(before) == F.col("fiscal_year") - 1
    change = F.when(follows, F.col("gross_pay") - F.lag("gross_pay").over(before)).cast("decimal(28,2)")
    return paid.select("fiscal_year", "agency", "employees", "gross_pay", change.alias("change"))
