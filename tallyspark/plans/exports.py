"""Jobs that write reports to files and read them back, and the all-reports run.

Outputs go to a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import geo, text, traffic
from tallyspark.plans import corpus, loads, weblog
from tallyspark.session import table, work_dir
from tallyspark.sources.files import keyed_json_table, write_keyed_json, write_tsv
from tallyspark.sources.text import read_lines, read_lines_numbered


def keyed_json_report_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write hits per day as ``JSON date<TAB>JSON hits`` lines, then load them back as ``key, value``."""
    out = out or work_dir(spark, "hits_by_day_json")
    report = traffic.hits_by_day(weblog.hits(spark, folder)).select(F.col("date").cast("string").alias("date"), "hits")
    write_keyed_json(report, "date", "hits", out)
    return keyed_json_table(read_lines(spark, out, recursive=False))


def word_counts_single_tsv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write word counts as one TSV file ordered by count descending, word ascending; read its lines back."""
    out = out or work_dir(spark, "word_counts_tsv")
    counts = text.word_counts(corpus.corpus_lines(spark, folder).select("line"), "whitespace")
    write_tsv(counts, out, single_file=True, order_by=[F.col("n").desc(), F.col("word").asc()])
    return read_lines_numbered(spark, out)


def log_reports_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the log once and write every traffic report to its own folder under ``out``.

    The raw lines are parsed in one pass into the stored hits table (partitioned by
    logged date, invalid lines quarantined beside it). Every report then reads that
    table, scanning only the columns it needs, so no report parses text again and a lost
    executor costs a re-read of stored parquet, not a re-parse. Returns one row per
    output: ``report, path, rows``.
    """
    out = out or work_dir(spark, "log_reports")
    counts = loads.load_access_logs(spark, weblog.access_lines(spark, folder), f"{out}/hits")
    hits = loads.hits_table(spark, f"{out}/hits")
    blocks = geo.build_geo_blocks(table(spark, folder, "geo_blocks"), table(spark, folder, "geo_locations"))
    reports = {
        "hits_by_day": traffic.hits_by_day(hits),
        "content_hits_by_day": traffic.content_hits_by_day(hits),
        "top_pages": traffic.top_pages(hits),
        "top_pages_in_year": traffic.top_pages_in_year(hits),
        "hits_by_os": traffic.hits_by_os(hits),
        "monthly_bot_traffic": traffic.bot_traffic_by_month(hits),
        "top_clients": traffic.top_ips(hits),
        "hits_by_country": geo.hits_by_country(hits, blocks),
        "top_countries": geo.top_countries(hits, blocks),
        "bot_hits_by_country": geo.bot_hits_by_country(hits, blocks),
    }
    written = [("hits", f"{out}/hits/is_valid=true", counts["valid"]),
               ("quarantine", f"{out}/hits/is_valid=false", counts["invalid"])]
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, path string, rows bigint")
