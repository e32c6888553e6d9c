"""Parsing rules of combined-format access-log lines, page rules and agent labels."""

import datetime

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import logs, traffic

# Log lines below are made up for the test.
GOOD = '10.20.30.40 - mira [07/Nov/2021:23:58:06 -0330] "POST /wiki/Tide_tables?action=save HTTP/2.0" 302 918 "https://harbour.example/start" "TideReader/4.2 (test)"'
CASES = [
    ("good", GOOD, True),
    ("no referrer or agent", '5.6.7.8 - - [01/Jan/2023:00:00:00 -0800] "GET /a HTTP/1.0" 200 12', True),
    ("escaped quote", r'h - - [01/Jan/2023:00:00:00 -0800] "GET /wiki/Quote\"X HTTP/1.1" 200 5 "-" "a\"b"', True),
    ("one-word request", 'h - - [01/Jan/2023:00:00:00 -0800] "GET" 200 5 "-" "x"', True),
    ("dash request", 'h - - [01/Jan/2023:00:00:00 -0800] "-" - - "-" "x"', True),
    ("ipv6 host", '2001:db8::1 - - [01/Jan/2023:00:00:00 -0800] "GET / HTTP/1.1" 304 -', True),
    ("31 February", 'h - - [31/Feb/2023:00:00:00 -0800] "GET / HTTP/1.1" 200 1', False),
    ("second 60", 'h - - [01/Jan/2023:00:00:60 -0800] "GET / HTTP/1.1" 200 1', False),
    ("hour 24", 'h - - [01/Jan/2023:24:00:00 -0800] "GET / HTTP/1.1" 200 1', False),
    ("lower-case month", 'h - - [01/jan/2023:00:00:00 -0800] "GET / HTTP/1.1" 200 1', False),
    ("blank", "", False),
    ("garbage", "garbage 12 1.2.3.4 ", False),
    ("truncated", 'h - - [01/Jan/2023:00:00:00 -0800] "GET / HTT', False),
    ("nul inside", 'h - - [01/Jan/2023:00:00:00 -0800] "GET /\x00 HTTP/1.1" 200 1', True),
    ("nul garbage", "\x00".join(["x"] * 17), False),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(f"f{i}", line) for i, (_, line, _) in enumerate(CASES)], "file string, line string")


def test_validity_of_each_case(lines):
    got = {r["file"]: r["is_valid"] for r in logs.parse_access_logs(lines).collect()}
    assert got == {f"f{i}": ok for i, (_, _, ok) in enumerate(CASES)}


def test_fields_of_a_good_line(spark):
    df = spark.createDataFrame([("a.log", GOOD)], "file string, line string")
    row = logs.ingest_access_logs(df).first()
    assert row["ip"] == "10.20.30.40" and row["auth_user"] == "mira"
    assert row["datetime"] == "2021-11-07T23:58:06-03:30"
    assert row["date"] == datetime.date(2021, 11, 7)
    assert row["ts"] == datetime.datetime(2021, 11, 8, 3, 28, 6)
    assert (row["method"], row["url"], row["status"], row["size"]) == ("POST", "/wiki/Tide_tables?action=save", 302, 918)
    assert row["referrer"] == "https://harbour.example/start" and row["agent"] == "TideReader/4.2 (test)"


def test_missing_agent_and_short_requests(lines):
    rows = {r["file"]: r for r in logs.ingest_access_logs(lines).collect()}
    assert rows["f1"]["agent"] == "" and rows["f1"]["referrer"] == ""
    assert rows["f2"]["request"] == r"GET /wiki/Quote\"X HTTP/1.1" and rows["f2"]["agent"] == r"a\"b"
    assert rows["f3"]["method"] == "GET" and rows["f3"]["url"] == ""
    assert rows["f4"]["status"] is None and rows["f4"]["size"] is None


def test_on_error_modes(spark, lines):
    assert logs.ingest_access_logs(lines, "null").count() == len(CASES)
    assert logs.ingest_access_logs(lines, "drop").count() == sum(ok for _, _, ok in CASES)
    with pytest.raises(Exception):
        logs.ingest_access_logs(lines, "fail").collect()
    assert logs.invalid_log_lines(lines).count() == sum(not ok for _, _, ok in CASES)


def test_instant_does_not_depend_on_session_time_zone(spark):
    line = 'h - - [31/Dec/2023:20:00:00 -0800] "GET / HTTP/1.1" 200 7 "-" "x"'
    df = spark.createDataFrame([("a", line)], "file string, line string")
    months = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        months.append(traffic.bot_traffic_by_month(logs.ingest_access_logs(df)).first()["month"])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months == ["2024-01", "2024-01"]


def test_pattern_runs_once_per_line(spark, lines):
    hits = logs.ingest_access_logs(lines).where(F.col("status") == 200).where(F.col("date").isNotNull())
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1


def test_page_rules(spark):
    urls = [
        ("/wiki/Aindex.php?title=B", "B", "Aindex.php?title=B"),
        ("/index.php?title=X&action=edit", "X", "X"),
        ("/wiki/", "", ""),
        ("/wiki/-", "-", "-"),
        ("/wiki/File:A?oldid=3", "File:A?oldid=3", "File:A?oldid=3"),
        ("/static/a.css", None, None),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in urls], "url string")
    got = [(r["page_title_first"], r["page_leftmost"]) for r in logs.with_pages(df).collect()]
    assert got == [(a, b) for _, a, b in urls]


def test_agent_labels(spark):
    agents = [("Robot (Windows; like Mac)", "windows", True), ("ExampleSpider/1.0", "", False),
              ("Mozilla (Macintosh; Linux)", "mac", True), ("X11; LINUX", "linux", False), ("", "", False)]
    agents[2] = ("Mozilla (Macintosh; Linux) bot", "mac", True)
    df = spark.createDataFrame([(a,) for a, _, _ in agents], "agent string")
    got = [(r["os"], r["is_bot"]) for r in logs.classify_agents(df).collect()]
    assert got == [(o, b) for _, o, b in agents]


def test_file_bounds_order_by_instant_then_text(spark):
    # Made-up hits: equal instants logged with different offsets, and "+0000" against "-0000".
    stamps = [
        ("a", "01/Jan/2024:00:00:00 -0800"), ("a", "01/Jan/2024:01:00:00 -0700"), ("a", "01/Jan/2024:08:00:00 +0000"),
        ("a", "01/Jan/2024:08:00:00 -0000"), ("b", "31/Dec/1999:23:59:59 +1400"), ("b", "01/Jan/2000:00:00:00 -1200"),
        ("c", "29/Feb/2024:12:30:00 +0530"),
    ]
    rows = [(f, f'h - - [{s}] "GET / HTTP/1.1" 200 1') for f, s in stamps]
    hits = logs.ingest_access_logs(spark.createDataFrame(rows, "file string, line string"))
    expected = {}
    for r in hits.collect():
        lo, hi = expected.get(r["file"], ((r["ts"], r["datetime"]), (r["ts"], r["datetime"])))
        expected[r["file"]] = (min(lo, (r["ts"], r["datetime"])), max(hi, (r["ts"], r["datetime"])))
    got = {r["file"]: (r["first_datetime"], r["last_datetime"]) for r in traffic.file_time_bounds(hits).collect()}
    assert got == {f: (lo[1], hi[1]) for f, (lo, hi) in expected.items()}
    assert got["a"] == ("2024-01-01T00:00:00-08:00", "2024-01-01T08:00:00-00:00")


@pytest.mark.parametrize("use", [lambda h: h.count(), lambda h: h.groupBy("date").count().collect(), lambda h: traffic.hits_by_day(h).collect()])
def test_fail_mode_stops_whatever_columns_are_used(spark, use):
    bad = spark.createDataFrame([("a.log", "not a log line")], "file string, line string")
    with pytest.raises(Exception, match="invalid access-log line in a.log"):
        use(logs.ingest_access_logs(bad, on_error="fail"))
