"""Tokenizer modes, corpus totals and the small-feed rules on rows built here."""

from decimal import Decimal

from tallyspark.operators import payroll, tabular, text


def _lines(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_tokenizer_modes(spark):
    lines = _lines(spark, "The cat, the\tCat's  café 42", "", "\x0bword(s)*")
    words = lambda mode: sorted(r["word"] for r in text.tokenize(lines, mode).collect())
    assert words("whitespace") == ["42", "Cat's", "The", "café", "cat,", "the", "word(s)*"]
    assert words("ascii_alpha") == ["", "caf", "cat", "cats", "the", "the", "words"]
    assert words("delimited") == sorted(["The", "cat", "the\tCat's", "café", "42", "\x0bword", "s"])
    assert "" in words("unicode_alpha") and "café" in words("unicode_alpha")
    assert words("no_punct") == ["42", "caf", "cat", "cats", "the", "the", "words"]


def test_corpus_stats_counts_bytes_and_blank_lines(spark):
    row = text.corpus_stats(_lines(spark, "a b", "", "é\r")).first()
    assert (row["lines"], row["words"], row["chars"]) == (3, 3, 6)


def test_content_words_use_the_total_over_partitions(spark):
    lines = spark.createDataFrame([("apple the",)] * 3 + [("apple",)], "line string").repartition(4)
    got = {r["word"]: r["n"] for r in text.content_word_counts(lines).collect()}
    assert got == {"apple": 4}


def test_merge_counts_discards_non_integers(spark):
    lines = _lines(spark, " a\t3 ", "a\tx", "a\t3.0", "a\t-1", "b\t99999999999999999999", "nocount", "A\t+2")
    assert sorted((r["word"], r["total"]) for r in text.merge_counts(lines).collect()) == [("A", 2), ("a", 2)]


def test_payroll_parsing_and_means(spark):
    # Payroll rows made up for the test.
    rows = [
        (1, ' Name, JobTitle, AgencyID, Agency, HireDate, AnnualSalary, GrossPay'),
        (2, '"Doe,Jane A","CLERK ","A1","Parks, East","1/2/2003","$100.99","$5.00"'),
        (3, '"Roe,Ann B", "CLERK", "A1", "Parks, East", "02/30/2003", "$200.50", ""'),
        (4, '"Poe,Ed C","CLERK","A1","Parks","","","$1.00"'),
        (5, ''),
        (6, '"Short,Row","X"'),
    ]
    lines = spark.createDataFrame([("p.csv", n, line) for n, line in rows], "file string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in payroll.ingest_payroll(lines).collect()}
    assert sorted(parsed) == [2, 3, 4]
    assert parsed[2]["name"] == "Doe,Jane A" and parsed[2]["agency"] == "Parks, East"
    assert str(parsed[2]["hire_date"]) == "2003-01-02" and parsed[3]["hire_date"] is None
    assert parsed[2]["annual_salary"] == Decimal("100.99") and parsed[3]["gross_pay"] is None
    assert [r["line_no"] for r in payroll.malformed_payroll_lines(lines).collect()] == [6]
    means = {r["job_title"]: (r["avg_salary"], r["employees"]) for r in payroll.avg_salary_by_title(
        payroll.ingest_payroll(lines)).collect()}
    assert means == {"CLERK": (150, 2)}
    quality = payroll.payroll_quality(payroll.ingest_payroll(lines)).first()
    assert (quality["missing_salary"], quality["missing_gross"]) == (1, 1)


def test_number_rules(spark):
    lines = _lines(spark, "Alpha, 5", "Alpha, -3", "Delta, 4", "Delta,2", "Echo, x1", "Solo", "Big, 3037000500",
                   "Big, 3037000500", "a, 1, 2")
    values = tabular.labelled_values(lines)
    odd = {r["label"]: r["total"] for r in tabular.sum_of_odd_squares(values).collect()}
    assert odd == {"Alpha": Decimal(34)}
    everything = {r["label"]: r["total"] for r in tabular.sum_of_odd_squares(values, keep_empty=True).collect()}
    assert everything == {"Alpha": Decimal(34), "Delta": Decimal(0), "Big": Decimal(0)}
    squares = {r["label"]: r["total"] for r in tabular.sum_of_squares(values).collect()}
    assert squares["Big"] == Decimal(2 * 3037000500 ** 2)
    ordered = {r["label"]: (list(r["sorted_values"]), r["total"]) for r in tabular.sorted_values_by_key(values).collect()}
    assert ordered["Alpha"] == ([-3, 5], Decimal(2)) and ordered["Big"] == ([3037000500, 3037000500], Decimal(6074001000))


def test_school_rosters_keep_orphans_on_both_sides(spark):
    feed = spark.createDataFrame([("f", line) for line in [
        "Schools,1,North,CA", "Schools,1,Zeta,NV", "Schools,2,Empty,TX", "Names,10,Bo,1", "Names,11,Al,1",
        "Names,12,Cy,9", "names,13,X,1", "Schools,3", "",
    ]], "file string, line string")
    records = tabular.route_records(feed)
    assert records.where("record_type = 'invalid'").count() == 3
    got = {r["school_id"]: (r["school_name"], r["state"], list(r["students"])) for r in
           tabular.school_rosters(records).collect()}
    assert got == {"1": ("Zeta", "NV", ["Al", "Bo"]), "2": ("Empty", "TX", []), "9": (None, None, ["Cy"])}


def test_day_of_year_profile_labels(spark):
    df = spark.createDataFrame([(1,), (32,), (59,), (60,), (366,), (None,)], "occurred_day_of_year int")
    got = {r["day_of_year"]: (r["month"], r["month_start_day"]) for r in tabular.day_of_year_profile(df).collect()}
    assert got == {1: ("Jan", 1), 32: ("Feb", 32), 59: ("Feb", 32), 60: ("Mar", 60), 366: ("Dec", 335)}


def test_route_by_field_count_and_file(spark):
    feed = spark.createDataFrame([("names-1.txt", "7, Iron"), ("obs-1.txt", "1, 7, Red"), ("obs-1.txt", "x")],
                                 "file string, line string")
    by_count = {r["line"]: (r["record_type"], list(r["fields"])) for r in tabular.route_records(
        feed, by="field_count", routes={2: "name", 3: "observation"}, sep=", ").collect()}
    assert by_count == {"7, Iron": ("name", ["7", "Iron"]), "1, 7, Red": ("observation", ["1", "7", "Red"]),
                        "x": ("invalid", [])}
    by_file = [r["record_type"] for r in tabular.route_records(
        feed, by="file", routes={"names-": "name", "obs-": "observation"}, sep=", ").collect()]
    assert by_file == ["name", "observation", "observation"]


def test_regex_table_types(spark):
    from tallyspark.operators import logs

    lines = spark.createDataFrame([("f", 'h - - [x] "GET /" 200 12 "r" "a"'), ("f", "bad")], "file string, line string")
    rows = logs.regex_table(lines, types={"status": "int", "size": "bigint"}).collect()
    assert (rows[0]["status"], rows[0]["size"], rows[1]["status"]) == (200, 12, None)


def test_payroll_load_stores_rows_and_malformed_lines(spark, scratch):
    from tallyspark.plans.payroll import load_payroll

    # Payroll rows made up for the test.
    rows = [(1, "Name,JobTitle,AgencyID,Agency,HireDate,AnnualSalary,GrossPay"),
            (2, '"A,B","T","1","X","1/1/2001","$10.00",""'), (3, '"short"'), (4, "")]
    lines = spark.createDataFrame([("p.csv", n, line) for n, line in rows], "file string, line_no bigint, line string")
    counts = load_payroll(lines, f"{scratch}/payroll")
    assert counts == {"rows": 1, "malformed": 1, "missing_salary": 0, "missing_gross": 1}
    stored = spark.read.parquet(f"{scratch}/payroll")
    assert sorted((r["kind"], r["line_no"]) for r in stored.collect()) == [("data", 2), ("malformed", 3)]
