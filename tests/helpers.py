"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = [
    "access_log", "geo_blocks", "geo_locations", "corpus_lines", "payroll_lines", "roster_feed",
    "enrollment_lines", "article_lines", "incidents", "partial_counts", "number_lines", "element_feed",
    "site_log",
]


def norm(value):
    if isinstance(value, float):  # sums of floats depend on the order of rows
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(v) for v in r) for r in rel.fetchall()]


def multiset(rows):
    return sorted(rows, key=repr)
