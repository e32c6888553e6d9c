"""Signature rules, non-default parameters and invariants of the log reports."""

import os

from pyspark.sql import functions as F

from tallyspark.operators import forensics, logs, text, traffic
from tallyspark.plans import weblog

# Log lines made up for the test.
LINES = [
    '9.9.9.9 - - [01/Jan/2024:00:00:00 -0800] "GET /a?x=1=1 HTTP/1.1" 200 1 "-" "x"',
    '9.9.9.9 - - [01/Jan/2024:00:00:01 -0800] "GET /a?x=1%3D1 HTTP/1.1" 200 1 "-" "x"',
    '8.8.8.8 - - [01/Jan/2024:00:00:02 -0800] "GET /a?DROP&drop=1=1 HTTP/1.1" 200 1 "-" "x"',
    '7.7.7.7 - - [01/Jan/2024:00:00:03 -0800] "GET /a?q=%20%22x%22=%22x HTTP/1.1" 200 1 "-" "x"',
]


def _hits(spark):
    return logs.ingest_access_logs(spark.createDataFrame([("f", l) for l in LINES], "file string, line string"))


def test_signatures_are_literal_and_case_sensitive(spark):
    got = sorted((r["signature"], r["ip"]) for r in forensics.scan_signatures(_hits(spark)).collect())
    assert got == [("%20%22x%22=%22x", "7.7.7.7"), ("1=1", "8.8.8.8"), ("1=1", "9.9.9.9"), ("drop", "8.8.8.8")]
    kept = forensics.scan_signatures(_hits(spark), exclude_ips=["8.8.8.8"]).select("ip").distinct().collect()
    assert sorted(r["ip"] for r in kept) == ["7.7.7.7", "9.9.9.9"]
    only = forensics.scan_signatures(_hits(spark), signatures=["%3D"]).collect()
    assert [r["ip"] for r in only] == ["9.9.9.9"]


def test_non_default_parameters(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    hits = weblog.hits(spark, folder)
    with_unknown = {r["os"]: r["hits"] for r in traffic.hits_by_os(hits, include_unknown=True).collect()}
    assert "" in with_unknown and sum(with_unknown.values()) == hits.count()
    everything = {r["date"]: r["hits"] for r in traffic.content_hits_by_day(hits, exclude="\x00").collect()}
    assert everything == {r["date"]: r["hits"] for r in traffic.hits_by_day(hits).collect()}
    assert traffic.top_ips(hits, k=3).count() == 3
    assert traffic.first_hits(hits, page=None, k=7).count() == 7
    lines = weblog.access_lines(spark, folder)
    assert text.word_counts(lines, "delimited").where(F.col("word").contains(",")).count() == 0


def test_bot_split_adds_up_and_partitioning_does_not_matter(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = weblog.access_lines(spark, folder)
    one = traffic.bot_traffic_by_month(logs.ingest_access_logs(lines.coalesce(1)))
    many = traffic.bot_traffic_by_month(logs.ingest_access_logs(lines.repartition(13)))
    rows = one.collect()
    assert rows == many.collect()
    for r in rows:
        assert r["bot_hits"] + r["nonbot_hits"] == r["hits"]
        assert r["bot_bytes"] + r["nonbot_bytes"] == r["bytes"]
