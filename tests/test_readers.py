"""Visits, page steps, dead links, searches and site traffic on small logs made up for the tests."""

import datetime
import random

import pytest

from tallyspark.operators import logs, readers, traffic


def hits(spark, *rows):
    """Parsed hits of (site, ip, seconds after midnight UTC, url) and optional referrer, agent and status."""
    lines = []
    for site, ip, second, url, *more in rows:
        referrer, agent, status = [*more, *["-", "Mozilla", "200"][len(more):]]
        time = datetime.datetime(2024, 1, 2) + datetime.timedelta(seconds=second)
        tail = "" if agent is None else f' "{referrer}" "{agent}"'
        lines.append((site, "f", f'{ip} - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} 10{tail}'))
    frame = spark.createDataFrame(lines, "site string, file string, line string")
    return logs.parse_access_logs(frame, keep=("site",)).where("is_valid")


def at(second):
    return datetime.datetime(2024, 1, 2) + datetime.timedelta(seconds=second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_pause_of_exactly_the_timeout_continues_a_visit(spark):
    found = readers.visitor_sessions(hits(
        spark, ("a.org", "1.1.1.1", 5400, "/late"), ("A.org", "1.1.1.1", 10, "/b"), ("a.org", "1.1.1.1", 1810, "/y"), ("a.org", "1.1.1.1", 3611, "/new"),
        ("a.org", "1.1.1.1", 10, "/a"), ("a.org", "1.1.1.1", 1810, "/z"), ("a.org", "1.1.1.1", 20, "/c", "-", None), ("b.org", "1.1.1.1", 20, "/d")))
    assert rows(found) == sorted([
        ("a.org", "1.1.1.1", "Mozilla", at(10), at(1810), 4, "/a", "/z"), ("a.org", "1.1.1.1", "Mozilla", at(3611), at(5400), 2, "/new", "/late"),
        ("a.org", "1.1.1.1", "", at(20), at(20), 1, "/c", "/c"), ("b.org", "1.1.1.1", "Mozilla", at(20), at(20), 1, "/d", "/d")], key=repr)


@pytest.mark.parametrize("timeout", [1, 30])
def test_visits_of_a_very_busy_visitor(spark, timeout):
    draw, second, times = random.Random(3), 0, []
    for _ in range(3000):
        second += draw.choice([0, 1, 7, 59, 60, 61] if timeout == 1 else [0, 1, 1799, 1800, 1801, 5000])
        times.append(second)
    expected, begin = [], 0
    for i in range(1, len(times) + 1):
        if i == len(times) or times[i] - times[i - 1] > timeout * 60:
            expected.append((at(times[begin]), at(times[i - 1]), i - begin))
            begin = i
    sent = [("a.org", "1.1.1.1", t, "/x", "-", "bot") for t in times]
    draw.shuffle(sent)
    found = readers.visitor_sessions(hits(spark, *sent), timeout)
    assert rows(found.select("started_at", "ended_at", "hits")) == sorted(expected, key=repr)
    # Only time slots are put in order, not hits.
    slots = readers.numbered_slots(hits(spark, *sent), timeout).count()
    assert slots == len({t // (timeout * 60) for t in times}) < len(times)


def test_steps_between_pages(spark):
    found = readers.page_clickstream(hits(
        spark, ("A.org", "1", 1, "/wiki/X", "http://a.org/wiki/Y"), ("a.org", "2", 1, "/index.php?title=X&a=b", "HTTP://me@A.ORG:80/wiki/Y"),
        ("a.org", "1", 2, "/wiki/X", "http://a.org/"), ("a.org", "1", 2, "/wiki/X", "http://a.org/wiki/"), ("a.org", "1", 3, "/wiki/X", "http://b.org/wiki/Y"),
        ("a.org", "1", 4, "/wiki/X"), ("a.org", "1", 4, "/wiki/"), ("a.org", "1", 4, "/logo.png", "http://a.org/wiki/Y"), ("a.org", "1", 5, "/wiki/X", "http://a.org/wiki/X")))
    assert rows(found) == sorted([
        ("a.org", "internal", "Y", "X", 2), ("a.org", "internal", None, "X", 1), ("a.org", "internal", "", "X", 1), ("a.org", "external", None, "X", 1),
        ("a.org", "none", None, "X", 1), ("a.org", "internal", "X", "X", 1)], key=repr)


def test_links_to_missing_pages(spark):
    found = readers.broken_links(hits(
        spark, ("A.org", "1", 1, "/wiki/Gone", "http://a.org/wiki/Y", "x", "404"), ("a.org", "2", 9, "/wiki/Gone", "http://a.org/wiki/Y", "x", "404"),
        ("a.org", "2", 5, "/wiki/Gone", "http://A.org/wiki/Y", "x", "404"), ("a.org", "2", 5, "/wiki/gone", "http://b.org/404 ", "x", "200"),
        ("a.org", "2", 5, "/wiki/Gone", "http://b.org", "x", "404"), ("a.org", "2", 5, "/wiki/Gone", "-", "x", "404"), ("a.org", "2", 5, "/wiki/Gone", "http://b.org", "x", "-")))
    assert rows(found) == sorted([
        ("a.org", "/wiki/Gone", "http://a.org/wiki/Y", True, 2, at(9)), ("a.org", "/wiki/Gone", "http://A.org/wiki/Y", True, 1, at(5)),
        ("a.org", "/wiki/Gone", "http://b.org", False, 1, at(5))], key=repr)


@pytest.mark.parametrize(("query", "term"), [
    ("search=Main+Page", "main page"), ("a=1&search=%C3%89t%c3%a9%20%09x&search=no", "été x"), ("search=50%", "50%"), ("search=a+%FF", "a+%ff"),
    ("search=%EF%BF%BD", "�"), ("search=a=b?c", "a=b?c"), ("Search=x", None), ("search", None), ("search=+&search=y", None), ("research=x", None), ("x?&search=q", "q"),
])
def test_terms_searched_for(spark, query, term):
    url = f"/index.php?{query}"
    found = readers.search_terms(hits(spark, ("a", "1", 1, url), ("a", "1", 2, url), ("a", "2", 3, url, "-", None), ("a", "3", 4, url, "-", "GoogleBot")))
    assert rows(found) == ([(term, 3, 2)] if term else [])


def test_pages_read_in_the_same_visit(spark):
    visits = ["XYZ", "XY", "XY", "X", "Z"]
    sent = [("a.org", str(i), t, f"/wiki/{page}") for i, pages in enumerate(visits) for t, page in enumerate(pages + pages[0])]
    left_out = [("a.org", "7", 1, "/wiki/X", "-", "bot"), ("a.org", "7", 1, "/wiki/Z", "-", "bot"), ("a.org", "3", 1, "/wiki/Z", "-", "Mozilla", "404"), ("b.org", "1", 1, "/wiki/Z"),
                ("a.org", "3", 9000, "/wiki/W")]
    found = readers.related_pages(hits(spark, *sent, *left_out), k=1)
    assert rows(found) == [("a.org", "X", 1, "Y", 3, 0.75), ("a.org", "Y", 1, "X", 3, 0.75), ("a.org", "Z", 1, "Y", 1, 0.25)]
    assert readers.related_pages(hits(spark, *sent, *left_out)).count() == 6


def test_related_pages_of_incomplete_and_repeated_hits(spark):
    """Hits without an address or a time make one visitor or time slot, those without a site count nowhere; repeated hits count once."""
    sent = [("a.org", None, at(1), "X"), ("A.org", None, at(2), "Y"), ("a.org", "1", None, "X"), ("a.org", "1", None, "Z"), (None, "2", at(1), "X"), (None, "2", at(1), "Y"), ("a.org", "3", at(1), None)]
    rows_sent = [(site, ip, None, ts, page and f"/wiki/{page}", None) for site, ip, ts, page in sent * 2]
    found = readers.related_pages(spark.createDataFrame(rows_sent, "site string, ip string, agent string, ts timestamp, url string, status int"))
    assert rows(found) == [("a.org", "X", 1, "Y", 1, 0.5), ("a.org", "X", 2, "Z", 1, 0.5), ("a.org", "Y", 1, "X", 1, 0.5), ("a.org", "Z", 1, "X", 1, 0.5)]


def test_related_pages_are_ranked_from_stored_sets(spark):
    """What is read together is found once; readers and pairs of pages come from the table of page sets, not each from the log anew."""
    found = readers.related_pages(hits(spark, ("a.org", "1", 1, "/wiki/X"), ("a.org", "1", 2, "/wiki/Y")))
    plan = found._jdf.queryExecution().toString()
    assert "page_sets" in plan and "/wiki/" not in plan


def test_daily_traffic_of_sites(spark):
    found = traffic.site_traffic(hits(
        spark, ("A.org", "1", 1, "/x", "-", "x", "404"), ("a.org", "1", 2, "/x", "-", "x", "-"), ("a.org", "2", 3, "/x", "-", "x", "500"), ("a.org", "2", 90000, "/x"), ("b.org", "2", 1, "/x")))
    day = datetime.date(2024, 1, 2)
    assert rows(found) == [("a.org", day, 3, 2, 2, 30), ("a.org", day + datetime.timedelta(1), 1, 1, 0, 10), ("b.org", day, 1, 1, 0, 10)]


def test_unusual_days(spark):
    start, day = datetime.date(2024, 1, 1), datetime.timedelta(1)
    # The mean of 1 and 3 is 2 and their deviation 1: 5 and -1 are exactly three deviations off.
    daily = {0: 1, 1: 3, 2: 5, 3: 9, 5: 4, 6: 2, 7: 2, 8: 2, 9: 3}
    table = spark.createDataFrame([("a", start + i * day, n) for i, n in daily.items()], "site string, date date, hits bigint")
    found = traffic.traffic_anomalies(table, window=2, limit=3)
    assert [tuple(r) for r in found.orderBy("date").collect()] == [("a", start + 3 * day, 9, 4.0), ("a", start + 4 * day, 0, 7.0), ("a", start + 9 * day, 3, 2.0)]
    assert (start + 2 * day) not in {r["date"] for r in found.collect()}
    assert (start + 2 * day) in {r["date"] for r in traffic.traffic_anomalies(table, window=2, limit=2.9).collect()}
