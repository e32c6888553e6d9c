"""Values that end in a carriage return are not numbers, dates, amounts or networks; file names come back as written."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.fields import csv_fields, money, strict_date_mdy, strict_long
from tallyspark.operators.geo import build_geo_blocks
from tallyspark.plans.loads import _rename
from tallyspark.sources.text import read_lines


@pytest.mark.parametrize(("read", "text"), [(strict_long, "12"), (strict_date_mdy, "3/4/2020"), (money, "$5.25")])
def test_trailing_carriage_return_is_not_a_value(spark, read, text):
    rows = spark.createDataFrame([(text,), (text + "\r",), (text + "\n",)], "v string").select(read(F.col("v")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_network_with_carriage_return_is_left_out(spark):
    blocks = spark.createDataFrame([("1.2.3.0/24\r", 1), ("1.2.4.0/24", 1)], "network string, geoname_id int")
    places = spark.createDataFrame([(1, "Utopia")], "geoname_id int, country_name string")
    assert build_geo_blocks(blocks, places).count() == 1


def test_file_names_are_decoded(spark, scratch):
    import os

    root = os.path.join(scratch, "logs 100%")
    os.makedirs(root)
    with open(os.path.join(root, "a b+c%20.log"), "w") as out:
        out.write("x")
    assert read_lines(spark, scratch, relative_to=root).first()["file"] == "/a b+c%20.log"


def test_commit_to_an_existing_version_fails(spark, scratch):
    for name in ("one", "two"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    _rename(spark, f"{scratch}/one", f"{scratch}/committed/1")
    with pytest.raises(FileExistsError):
        _rename(spark, f"{scratch}/two", f"{scratch}/committed/1")


@pytest.mark.parametrize(("line", "fields"), [
    ('CARPENTER 6" PIPE,A1,x', ['CARPENTER 6" PIPE,A1,x']), ('a,b "c', ["a", 'b "c']), ('"a,b",c', ['"a,b"', "c"]), ('a,"', ["a", '"']), ("", [""]), ("a,,", ["a", "", ""]),
])
def test_no_text_is_lost_after_an_unclosed_quote(spark, line, fields):
    assert spark.createDataFrame([(line,)], "v string").select(csv_fields(F.col("v"))).first()[0] == fields
