"""Restartable loads, the daily merge and the streaming jobs on small log files."""

import os
from concurrent.futures import ThreadPoolExecutor

from tallyspark.operators import logs, traffic
from tallyspark.plans import corpus, feeds, loads, payroll, weblog
from tallyspark.streaming import logs as streams

# Log lines made up for the test; b.log holds a late line dated before a.log's lines.
FILES = {
    "/a.log": [
        '1.1.1.1 - - [02/Jan/2024:10:00:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 10 "-" "bot"',
        '1.1.1.1 - - [02/Jan/2024:10:00:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 10 "-" "bot"',
        "garbage",
    ],
    "/b.log": [
        '2.2.2.2 - - [31/Dec/2023:23:00:00 -0800] "GET /x?q=1=1 HTTP/1.1" 200 - "-" "Mozilla (Windows)"',
        '2.2.2.2 - - [03/Jan/2024:01:00:00 -0800] "GET /y HTTP/1.1" 404 5',
    ],
}


def _write(root, names):
    for name in names:
        os.makedirs(root, exist_ok=True)
        with open(root + name, "w") as fh:
            fh.write("".join(line + "\n" for line in FILES[name]))
    return [root + n for n in names]


def _expected(spark):
    rows = [(name, line) for name, lines in FILES.items() for line in lines]
    return logs.ingest_access_logs(spark.createDataFrame(rows, "file string, line string"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_restartable_load_has_no_loss_or_duplicates(spark, scratch):
    src, table_root = f"{scratch}/in", f"{scratch}/hits"
    first = _write(src, ["/a.log"])
    loads.load_log_files(spark, first, table_root, src)
    second = _write(src, ["/b.log"])
    loads.stage_log_batch(spark, second, table_root, src)  # a run that stops before its commit
    assert loads.read_loaded_hits(spark, table_root).count() == 2
    loads.load_log_files(spark, second, table_root, src)
    assert loads.load_log_files(spark, first + second, table_root, src) is None
    cols = ["file", "line", "ts", "date", "size"]
    assert _rows(loads.read_loaded_hits(spark, table_root), cols) == _rows(_expected(spark), cols)
    assert loads.read_quarantine(spark, table_root).count() == 1


def test_one_pass_load_counts_and_tables(spark, scratch):
    rows = [(name, line) for name, lines in FILES.items() for line in lines]
    counts = loads.load_access_logs(spark, spark.createDataFrame(rows, "file string, line string"), f"{scratch}/t", by_date=True)
    assert counts == {"valid": 4, "invalid": 1}
    cols = ["file", "line", "ts", "date", "size"]
    assert _rows(loads.hits_table(spark, f"{scratch}/t"), cols) == _rows(_expected(spark), cols)
    assert [r["line"] for r in loads.quarantine_table(spark, f"{scratch}/t").collect()] == ["garbage"]
    assert sorted(os.listdir(f"{scratch}/t/is_valid=true")) == ["date=2023-12-31", "date=2024-01-02", "date=2024-01-03"]


def test_daily_merge_sums_late_dates_and_ignores_reruns(spark, scratch):
    src, store = f"{scratch}/in", f"{scratch}/store"
    loads.merge_daily_hits(spark, _write(src, ["/a.log"]), store, src)
    loads.merge_daily_hits(spark, _write(src, ["/b.log"]), store, src)
    assert loads.merge_daily_hits(spark, [src + "/b.log"], store, src) is None
    expected = traffic.hits_by_day(_expected(spark))
    assert _rows(loads.read_daily_hits(spark, store), ["date", "hits"]) == _rows(expected, ["date", "hits"])


def test_streams_survive_a_restart(spark, scratch):
    src, base = f"{scratch}/in", f"{scratch}/out"
    for name in ["/a.log", "/b.log"]:
        _write(src, [name])
        lines = streams.log_line_stream(spark, src, relative_to=src)
        for query in [
            streams.start_log_ingest(lines, f"{base}/hits", f"{base}/ck1"),
            streams.start_injection_alerts(lines, f"{base}/alerts", f"{base}/ck2"),
            streams.start_hits_by_day(lines, f"{base}/days", f"{base}/ck3"),
            streams.start_monthly_bot_traffic(lines, f"{base}/months", f"{base}/ck4"),
        ]:
            query.awaitTermination()
    expected = _expected(spark)
    cols = ["file", "line", "ts", "status"]
    assert _rows(streams.read_streamed_hits(spark, f"{base}/hits"), cols) == _rows(expected, cols)
    assert [r["line"] for r in streams.read_streamed_quarantine(spark, f"{base}/hits").collect()] == ["garbage"]
    assert spark.read.parquet(f"{base}/alerts").count() == 1
    assert _rows(streams.read_snapshot(spark, f"{base}/days"), ["date", "hits"]) == _rows(
        traffic.hits_by_day(expected), ["date", "hits"])
    months = traffic.bot_traffic_by_month(expected)
    assert _rows(streams.read_snapshot(spark, f"{base}/months"), months.columns) == _rows(months, months.columns)


def test_reading_loaded_hits_plans_one_scan_for_all_batches(spark, scratch):
    src, table_root = f"{scratch}/in", f"{scratch}/hits"
    for name in FILES:
        loads.load_log_files(spark, _write(src, [name]), table_root, src)
    plan = loads.read_loaded_hits(spark, table_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan
    assert sorted(r["file"] for r in loads.loaded_files(spark, table_root).collect()) == sorted(FILES)


def _tables(spark, scratch, **tables):
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_log_jobs_store_their_results(spark, scratch):
    rows = [(name, line) for name, lines in FILES.items() for line in lines]
    folder = _tables(spark, scratch, access_log=(rows, "file string, line string"))
    assert weblog.ingest_access_logs(spark, folder, f"{scratch}/hits").count() == 4
    assert spark.read.parquet(f"{scratch}/hits/counts").first().asDict() == {"valid": 4, "invalid": 1}
    assert [r["line"] for r in loads.quarantine_table(spark, f"{scratch}/hits/lines").collect()] == ["garbage"]
    weblog.hits_by_day(spark, folder, f"{scratch}/days")
    days = [(str(r["date"]), r["hits"]) for r in spark.read.parquet(f"{scratch}/days").collect()]
    assert days == [("2023-12-31", 1), ("2024-01-02", 2), ("2024-01-03", 1)]
    weblog.monthly_bot_traffic(spark, folder, f"{scratch}/months")
    months = [(r["month"], r["hits"], r["bot_bytes"]) for r in spark.read.parquet(f"{scratch}/months").collect()]
    assert months == [("2024-01", 4, 20)]


def test_a_log_without_lines_loads_as_an_empty_table(spark, scratch):
    folder = _tables(spark, scratch, access_log=([], "file string, line string"))
    assert weblog.ingest_access_logs(spark, folder).count() == 0


def test_other_jobs_store_their_results(spark, scratch):
    payroll_lines = [  # people and amounts made up for the test
        ("f", 1, '"Roe,Ann","CLERK ","A1","Parks","01/02/2010","$100.00",""'), ("f", 2, "one,two"), ("f", 3, ""),
    ]
    folder = _tables(
        spark, scratch, payroll_lines=(payroll_lines, "file string, line_no bigint, line string"),
        roster_feed=([("r", "Names,1,Ann,7"), ("r", "names,1"), ("r", "")], "file string, line string"),
        corpus_lines=([("c", 1, 'the "the" the'), ("c", 2, "")], "file string, line_no bigint, line string"))
    assert [r["job_title"] for r in payroll.ingest_payroll(spark, folder, f"{scratch}/pay").collect()] == ["CLERK"]
    assert spark.read.parquet(f"{scratch}/pay/counts").first().asDict() == {
        "rows": 1, "malformed": 1, "missing_salary": 0, "missing_gross": 1}
    malformed = spark.read.parquet(f"{scratch}/pay/lines").where("kind = 'malformed'")
    assert [(r["file"], r["line_no"]) for r in malformed.collect()] == [("f", 2)]
    assert feeds.route_roster_records(spark, folder, f"{scratch}/rosters").count() == 3
    assert spark.read.parquet(f"{scratch}/rosters/counts").first().asDict() == {"lines": 3, "invalid": 2}
    corpus.word_count(spark, folder, f"{scratch}/words")
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/words").collect()) == ['"the"\t1', "the\t2"]


def test_lines_are_dealt_out_when_asked(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert weblog.access_lines(spark, folder).rdd.getNumPartitions() < 5
    assert weblog.access_lines(spark, folder, partitions=5).rdd.getNumPartitions() == 5
    spark.conf.set("spark.tallyspark.input.partitions", "6")
    try:
        assert weblog.access_lines(spark, folder).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset("spark.tallyspark.input.partitions")


def test_a_load_writes_few_files_for_each_date(spark, data_root, scratch):
    lines = weblog.access_lines(spark, f"{data_root}/sf0.001", partitions=6)
    loads.load_access_logs(spark, lines, f"{scratch}/t", by_date=True)
    stored = loads.hits_table(spark, f"{scratch}/t")
    assert len(stored.inputFiles()) <= stored.select("date").distinct().count() + 1


def test_a_load_does_not_shuffle_the_log_by_default(spark, scratch):
    rows = [(f"/{i}.log", FILES["/b.log"][i % 2]) for i in range(40)]
    lines = spark.createDataFrame(rows, "file string, line string").repartition(4)
    lines.write.parquet(f"{scratch}/lines")
    loads.load_access_logs(spark, spark.read.parquet(f"{scratch}/lines"), f"{scratch}/t")
    stored = loads.hits_table(spark, f"{scratch}/t")
    # As many files as tasks that read lines: a shuffle by date would have made one for each date.
    assert len(stored.inputFiles()) == spark.read.parquet(f"{scratch}/lines").rdd.getNumPartitions()
    assert _rows(stored, ["file", "date"]) == _rows(logs.ingest_access_logs(lines), ["file", "date"])


def test_merges_at_the_same_time_lose_nothing(spark, scratch):
    src, store = f"{scratch}/in", f"{scratch}/store"
    files = _write(src, list(FILES))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda f: loads.merge_daily_hits(spark, [f], store, src), files))
    expected = traffic.hits_by_day(_expected(spark))
    assert _rows(loads.read_daily_hits(spark, store), ["date", "hits"]) == _rows(expected, ["date", "hits"])


def test_only_one_of_many_writers_creates_a_version(spark, scratch):
    def create(text):
        try:
            loads._create_once(spark, f"{scratch}/committed/1", text)
            return text
        except FileExistsError:
            return None

    with ThreadPoolExecutor(8) as pool:
        created = [text for text in pool.map(create, map(str, range(40))) if text]
    assert [r["value"] for r in spark.read.text(f"{scratch}/committed").collect()] == created
