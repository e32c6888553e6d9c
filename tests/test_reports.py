"""Jobs without reference SQL, checked against exact or brute-force versions."""

import os

from pyspark.sql import functions as F

from tallyspark.operators import traffic
from tallyspark.operators.traffic import utc_month
from tallyspark.plans import catalog, exports, weblog


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approx_distinct_clients_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r["month"]: r["clients"] for r in weblog.approx_distinct_clients_by_month(spark, folder).collect()}
    exact = {r["month"]: r["n"] for r in weblog.hits(spark, folder).groupBy(utc_month(F.col("ts")).alias("month"))
             .agg(F.countDistinct("ip").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_all_reports_run_writes_what_the_jobs_return(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    summary = {r["report"]: (r["path"], r["rows"]) for r in exports.log_reports_run(spark, folder, scratch).collect()}
    for name in ["hits_by_day", "top_pages", "monthly_bot_traffic", "hits_by_country", "top_clients", "hits_by_os"]:
        path, rows = summary[name]
        expected = getattr(weblog, name)(spark, folder)
        written = spark.read.parquet(path).select(*expected.columns)
        assert _rows(written) == _rows(expected), name
        assert rows == expected.count()
    assert summary["hits"][1] == weblog.hits(spark, folder).count()
    assert summary["quarantine"][1] == weblog.invalid_log_lines(spark, folder).count()


def test_log_views_are_replaced(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    hits = weblog.hits(spark, folder)
    catalog.register_log_views(spark, hits.limit(0))
    assert spark.table("logs").count() == 0
    catalog.register_log_views(spark, hits, cache=True)
    assert spark.table("logs").count() == hits.count()
    bots = spark.sql("SELECT count(*) AS n FROM bot_logs").first()["n"]
    assert bots == spark.table("logs").where("is_bot").count() > 0


def test_top_clients_lookup_file(spark, data_root, scratch):
    from tallyspark.sources.text import read_lines

    folder = os.path.join(data_root, "sf0.001")
    stored = weblog.top_clients_geolocated(spark, folder, out=scratch)
    lines = sorted(r["line"] for r in read_lines(spark, f"{scratch}/lookup").collect())
    assert lines == sorted(f"{r['ip']}\t{r['country']}" for r in stored.collect())


def test_hits_by_status_with_shares(spark):
    hits = spark.createDataFrame(
        [("2024-01-02", 200), ("2024-01-02", 200), ("2024-01-02", 404), ("2024-01-02", None), ("2024-01-03", 500)],
        "date string, status int")
    assert _rows(traffic.hits_by_status(hits)) == [
        ("2024-01-02", 200, 2, 0.5), ("2024-01-02", 404, 1, 0.25), ("2024-01-02", None, 1, 0.25), ("2024-01-03", 500, 1, 1.0)]


def test_top_referrers(spark, scratch):
    sent = [  # site, url and referrer made up for the test
        ("a.example", "/wiki/X", "http://Search.example:80/?q=1"), ("b.example", "/wiki/X", "HTTPS://me@search.example"),
        ("A.example", "/wiki/X", "http://a.example/wiki/Y"), ("b.example", "/wiki/X", "http://a.example/wiki/Y"),
        ("a.example", "/wiki/X", "http://[2001:db8::1]:8080/x@y"), ("a.example", "/wiki/Special:Search", "http://c.example/"),
        ("a.example", "/wiki/X", "ftp://d.example/"), ("a.example", "/wiki/X", "http://:80/"), ("a.example", "/wiki/X", "-"),
        (None, "/wiki/X", "http://www.e.example#top"),
    ]
    rows = [(site, "f", f'1.1.1.1 - - [02/Jan/2024:10:00:00 +0000] "GET {url} HTTP/1.1" 200 1 "{ref}" "x"') for site, url, ref in sent]
    spark.createDataFrame([*rows, ("a.example", "f", "")], "site string, file string, line string").write.parquet(f"{scratch}/site_log.parquet")
    assert [tuple(r) for r in weblog.top_referrers(spark, scratch).collect()] == [
        ("search.example", 2), ("www.e.example", 1), ("a.example", 1), ("[2001:db8::1]", 1)]
