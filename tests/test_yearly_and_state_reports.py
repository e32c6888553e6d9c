"""Article states, agency pay, roster checks, incident years and word weights on rows made up for the tests."""

import datetime
import math
from decimal import Decimal

from tallyspark.operators import articles, payroll, tabular, text


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


REVISIONS = [
    "7\tOld\t2001-01-31T23:59:59Z\t1\t10", "07\tNew\t2001-03-01T00:00:00Z\t3\t4", "7\tNewer\t2001-03-01T00:00:00Z\t3\t4", "7\tLower\t2001-03-01T00:00:00Z\t2\t99",
    "7\tOld\t2001-01-31T23:59:59Z\t1\t10", "8\t\t2001-02-10T00:00:00Z\t9\t5",
]
UNREADABLE = [
    "", "8\tA", "8\ta\tb\t2001-01-01T00:00:00Z\t1\t1", "8\tA\t2001-02-29T00:00:00Z\t1\t1", "8\tA\t0000-01-01T00:00:00Z\t1\t1", "8\tA\t2001-01\t1\t1",
    "8\tA\t2001-01-01T24:00:00Z\t1\t1", "8\tA\t2001-01-01T00:00:60Z\t1\t1", "+8\tA\t2001-01-01T00:00:00Z\t1\t1", "8\tA\t2001-01-01T00:00:00Z\t1\t9223372036854775808",
    "8\tA\t2001-01-01T00:00:00Z\t1\t1\r", None,
]


def test_current_state_of_articles(spark):
    found = articles.article_snapshot(articles.article_revisions(lines(spark, *REVISIONS, *UNREADABLE)))
    at = datetime.datetime
    assert rows(found) == [
        (7, "Newer", at(2001, 1, 31, 23, 59, 59), at(2001, 3, 1), 3, 4, 3), (8, "", at(2001, 2, 10), at(2001, 2, 10), 9, 5, 1)]


def test_growth_of_the_wiki(spark):
    later = "8\tA\t2001-05-01T00:00:00Z\t10\t50"
    found = articles.wiki_growth(articles.article_revisions(lines(spark, *REVISIONS, *UNREADABLE, later)))
    assert [tuple(r) for r in found.orderBy("month").collect()] == [
        ("2001-01", 1, 1, 1, 10), ("2001-02", 1, 1, 2, 15), ("2001-03", 0, 1, 2, 9), ("2001-04", 0, 0, 2, 9), ("2001-05", 0, 1, 2, 54)]
    assert articles.wiki_growth(articles.article_revisions(lines(spark, *UNREADABLE))).count() == 0


def test_pay_is_compared_with_the_year_before_only(spark):
    paid = [("/fy2012.csv", "A ", "5.00"), ("/fy2013.csv", "A", "7.25"), ("/fy2013.csv", "A", None), ("/fy2015.csv", "A", "1.00"), ("/fy2013.csv", "B", None),
            ("/fy20/fy2014", "B", "2.00"), ("/other", "A", "3.00")]
    table = spark.createDataFrame([(f, a, Decimal(g) if g else None) for f, a, g in paid], "file string, agency string, gross_pay decimal(18,2)")
    assert rows(payroll.agency_pay_by_year(table)) == sorted([
        (2012, "A", 1, Decimal("5.00"), None), (2013, "A", 2, Decimal("7.25"), Decimal("2.25")), (2015, "A", 1, Decimal("1.00"), None),
        (2013, "B", 1, Decimal("0.00"), None), (2014, "B", 1, Decimal("2.00"), Decimal("2.00")), (None, "A", 1, Decimal("3.00"), None)], key=repr)


def test_roster_checks_reach_across_files(spark):
    feed = [("a", "Schools,1,North,MD"), ("a", "Names,5,Ann, 2 "), ("a", "Names,6,Bo,3"), ("b", "Schools, 2 ,South,MD"), ("b", ""), ("b", 'Names,7,"open,1'), ("c", "x")]
    found = tabular.roster_quality(tabular.route_records(spark.createDataFrame(feed, "file string, line string")))
    assert rows(found) == [("a", 3, 2, 1, 0, 1), ("b", 3, 0, 1, 2, 0), ("c", 1, 0, 0, 1, 0)]


def test_incidents_of_a_year_and_the_year_before(spark):
    seen = [(1, 2014, "N", "theft"), (1, 2014, "N", "theft"), (2, 2014, "S", "theft"), (3, 2015, "N", "fraud"), (4, 2017, "N", "theft"), (5, None, "N", "theft")]
    table = spark.createDataFrame(seen, "id int, occurred_year int, division string, offense string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in tabular.incident_year_report(table).collect()}
    assert found == {
        (2014, None, None): (2, None), (2014, "N", None): (1, None), (2014, "S", None): (1, None), (2014, None, "theft"): (2, None),
        (2014, "N", "theft"): (1, None), (2014, "S", "theft"): (1, None), (2015, None, None): (1, 2), (2015, "N", None): (1, 1),
        (2015, None, "fraud"): (1, 0), (2015, "N", "fraud"): (1, 0), (2017, None, None): (1, None), (2017, "N", None): (1, None),
        (2017, None, "theft"): (1, None), (2017, "N", "theft"): (1, None), (None, None, None): (1, None), (None, "N", None): (1, None),
        (None, None, "theft"): (1, None), (None, "N", "theft"): (1, None)}


def test_weights_of_words(spark):
    corpus = spark.createDataFrame([("a", "The sea, the SEA!"), ("a", "2 --"), ("b", "the land"), ("c", "3 4"), ("c", None)], "file string, line string")
    found = {(r["file"], r["word"]): (r["n"], r["files"], r["weight"]) for r in text.distinctive_words(corpus).collect()}
    assert found == {("a", "the"): (2, 2, 0.0), ("a", "sea"): (2, 1, 0.5 * math.log(2)), ("b", "the"): (1, 2, 0.0), ("b", "land"): (1, 1, 0.5 * math.log(2))}


def test_pairs_that_stand_together(spark):
    corpus = lines(spark, *["New York is", "the new, 7 YORK"] * 10, *["a b c d e f g"] * 3, "york", "", None)
    found = {(r["first_word"], r["second_word"]): (r["n"], r["score"]) for r in text.collocations(corpus).collect()}
    # 20 of 58 pairs are new-york, and both words stand in no other pair at that place.
    n, total = 20, 58
    assert found["new", "york"][0] == n
    assert math.isclose(found["new", "york"][1], 2 * (n * math.log(total / n) + (total - n) * math.log(total / (total - n))))
    assert set(found) == {("new", "york"), ("york", "is"), ("the", "new")}
    assert text.collocations(lines(spark, "", None)).count() == 0


def test_neighbours_are_counted_once(spark):
    """The counts of pairs, words and all pairs come from one table of pairs, not each from the lines anew."""
    plan = text.collocations(lines(spark, *["New York", "new york is", None, ""] * 3))._jdf.queryExecution().toString()
    assert "word_pairs" in plan and "regexp_extract_all" not in plan
