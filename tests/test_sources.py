"""Text, TSV, keyed-JSON and CSV sources and sinks: round trips on small files."""

import gzip
import os

from pyspark.sql import functions as F

from tallyspark.sources.files import delimited_table, keyed_json_table, read_csv_table, write_csv_table, write_keyed_json, write_tsv
from tallyspark.sources.text import read_lines, read_lines_numbered


def test_read_lines_nested_gzip_and_carriage_returns(spark, scratch):
    os.makedirs(f"{scratch}/in/2023/01", exist_ok=True)
    with gzip.open(f"{scratch}/in/2023/01/a.log.gz", "wt") as fh:
        fh.write("one\ntwo\r\n\nfour\n")
    with open(f"{scratch}/in/b.log", "w") as fh:
        fh.write("x\n")
    rows = sorted((r["file"], r["line"]) for r in read_lines(spark, f"{scratch}/in", relative_to=f"{scratch}/in").collect())
    assert rows == [("/2023/01/a.log.gz", ""), ("/2023/01/a.log.gz", "four"), ("/2023/01/a.log.gz", "one"),
                    ("/2023/01/a.log.gz", "two\r"), ("/b.log", "x")]
    globbed = read_lines(spark, f"{scratch}/in/*/*/*.gz", recursive=False)
    assert globbed.count() == 4


def test_single_tsv_file_is_ordered_and_keeps_empty_text(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("", 5), (None, 1)], "word string, n bigint")
    out = f"{scratch}/tsv"
    write_tsv(df, out, single_file=True, order_by=[F.col("n").desc(), F.col("word").asc_nulls_last()])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    lines = [(r["line_no"], r["line"]) for r in read_lines_numbered(spark, out).collect()]
    assert lines == [(1, "\t5"), (2, "a\t2"), (3, "b\t2"), (4, "\t1")]
    write_tsv(df.limit(1), out, single_file=True)
    assert read_lines_numbered(spark, out).count() == 1


def test_keyed_json_round_trip(spark, scratch):
    df = spark.createDataFrame([("2024-01-02", 7), ('quote"d\ttab', 0)], "k string, v bigint")
    write_keyed_json(df, "k", "v", f"{scratch}/kj")
    back = keyed_json_table(read_lines(spark, f"{scratch}/kj"))
    assert sorted((r["key"], r["value"]) for r in back.collect()) == [("2024-01-02", 7), ('quote"d\ttab', 0)]


def test_delimited_table_positions(spark):
    lines = spark.createDataFrame([("1\ta\tCA\t10\textra",), ("2\t\tny",), ("x\tb\tTX\tn/a",)], "line string")
    got = delimited_table(lines, "\t", spark.createDataFrame([], "id bigint, name string, state string, n bigint").schema)
    assert [tuple(r) for r in got.collect()] == [(1, "a", "CA", 10), (2, "", "ny", None), (None, "b", "TX", None)]


def test_csv_with_header(spark, scratch):
    path = f"{scratch}/c.csv"
    with open(path, "w") as fh:
        fh.write("zip_code,day,when\n75201,3,2016-01-02 03:04:05\n,4,\n")
    df = read_csv_table(spark, path)
    assert df.columns == ["zip_code", "day", "when"]
    assert dict(df.dtypes) == {"zip_code": "int", "day": "int", "when": "timestamp"}
    assert df.where(F.col("zip_code").isNull()).count() == 1


def test_csv_tables_come_back_as_written(spark, scratch):
    texts = ["  lead and trail ", "line\nbreak", "carriage\r\nreturn", 'a "quoted", text', "back\\slash\\", '"', ",", "07", None, "null", "é\t#x"]
    stamps = ["2014-01-02 03:04:05.5", "2014-01-02 03:04:05", "2014-03-30 02:30:00.000001"]
    rows = [(i, t, stamps[i % 3]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, text string, at string").selectExpr("id", "text", "cast(at as timestamp_ntz) as at", "cast(at as timestamp) as instant")
    write_csv_table(table, f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t", {"id": "int", "at": "timestamp_ntz", "instant": "timestamp"}, multi_line=True)
    assert back.dtypes == table.dtypes and sorted(back.collect()) == sorted(table.collect())
    one_line = table.where("not contains(text, '\n')")
    write_csv_table(one_line, f"{scratch}/u")
    assert sorted(read_csv_table(spark, f"{scratch}/u", dict(table.dtypes)).collect()) == sorted(one_line.collect())
