"""Loading log files into stored tables: one-shot loads, restartable batch loads and a
daily-hits table maintained by merging batches.

Atomic visibility without a table format: a batch is written in full to a staging
folder and becomes visible by one folder rename into ``committed/`` (atomic on HDFS and
other file systems with atomic renames). Readers only read committed folders, so a run
that stops half-way leaves an abandoned staging folder and nothing visible. Each
committed batch carries the list of files it loaded; a later run skips those files, so
reruns neither lose nor double rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.logs import HIT_COLUMNS, parse_access_logs
from tallyspark.operators.traffic import hits_by_day
from tallyspark.sources.text import read_lines


# ---------------------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem through the session's JVM)
# ---------------------------------------------------------------------------------------

def _path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _path(spark, src)
    _, jdst = _path(spark, dst)
    fs.mkdirs(jdst.getParent())
    if fs.exists(jdst):  # a rename would put the new folder inside the old one
        raise FileExistsError(dst)
    if not fs.rename(jsrc, jdst):
        raise RuntimeError(f"could not commit {src} as {dst}")


def _create_once(spark: SparkSession, path: str, text: str) -> None:
    """Make a file of one line appear under ``path``, whole and only if no other writer was first.

    The line is written to a file aside, which then takes the name in one step that fails if the
    name is taken: a rename, or a hard link on local file systems, whose renames replace files.
    """
    fs, target = _path(spark, path)
    _, aside = _path(spark, f"{path.rsplit('/', 2)[0]}/staging/{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(aside)
    out.write(text.encode())
    out.close()
    if fs.getScheme() == "file":
        try:
            os.link(aside.toUri().getPath(), target.toUri().getPath())
        except FileExistsError:
            raise FileExistsError(path) from None
    elif not fs.rename(aside, target):
        raise FileExistsError(path)


# ---------------------------------------------------------------------------------------
# One-shot load
# ---------------------------------------------------------------------------------------

def write_hits(parsed: DataFrame, out: str, mode: str = "overwrite", by_date: bool = False) -> dict[str, int]:
    """Store parsed lines in one pass: hits and, aside, invalid lines.

    ``parsed`` comes from ``parse_access_logs``. ``hits_table(out)`` is the typed hits table and
    ``quarantine_table(out)`` the invalid lines with their files. The text is parsed once
    and nothing is cached or shuffled; the valid and invalid counts are observed during the write.

    Log files hold few dates each, so readers that want some dates skip most row groups by their
    statistics. ``by_date`` makes a folder for each logged date instead, which needs all lines
    shuffled to their dates, lest every task write a file for every date.
    """
    observed = Observation("log_load")
    rows = parsed.select(*HIT_COLUMNS, "is_valid")
    if by_date:
        # Adaptive execution splits dates with very many hits. Counting follows the shuffle, so lost
        # shuffle files, whose tasks run again, do not count twice.
        rows = rows.hint("rebalance", "is_valid", "date")
    counted = rows.observe(observed, F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid"))
    counted.write.mode(mode).partitionBy("is_valid", *["date"] * by_date).parquet(out)
    counts = observed.get
    return {"valid": counts.get("valid", 0), "invalid": counts.get("invalid", 0)}


def _stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """All rows under ``out``; the schema is given, so a load without rows can be read too."""
    lines = spark.createDataFrame([], "file string, line string")
    return spark.read.schema(parse_access_logs(lines).select(*HIT_COLUMNS, "is_valid").schema).parquet(out)


def hits_table(spark: SparkSession, out: str) -> DataFrame:
    """The typed hits stored by ``write_hits``."""
    return _stored_rows(spark, out).where("is_valid").select(*HIT_COLUMNS)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Invalid lines stored by ``write_hits``: ``file, line``."""
    return _stored_rows(spark, out).where("not is_valid").select("file", "line")


def load_access_logs(spark: SparkSession, lines: DataFrame, out: str, by_date: bool = False) -> dict[str, int]:
    """Parse raw log lines (``file, line``) and store hits and quarantined lines under ``out``, as ``write_hits`` does."""
    return write_hits(parse_access_logs(lines), out, by_date=by_date)


# ---------------------------------------------------------------------------------------
# Restartable batch load
# ---------------------------------------------------------------------------------------

# Committed batches are partitions of one folder, ``committed/batch=<name>``, so a read plans
# one scan however many there are. Beside its hits and invalid lines, a batch holds one row
# for each file that it loaded, in which ``is_valid`` is NULL.

def _committed(spark: SparkSession, table_root: str) -> str:
    folder = f"{table_root}/committed"
    fs, jpath = _path(spark, folder)
    fs.mkdirs(jpath)
    return folder


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame:
    """Paths recorded by committed batches: ``file``."""
    return _stored_rows(spark, _committed(spark, table_root)).where("is_valid is null").select("file")


def read_loaded_hits(spark: SparkSession, table_root: str) -> DataFrame:
    """The hits table: every committed batch, columns as ``ingest_access_logs``."""
    return hits_table(spark, _committed(spark, table_root))


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Invalid lines of every committed batch: ``file, line``."""
    return quarantine_table(spark, _committed(spark, table_root))


def _not_in(spark: SparkSession, files: list[str], recorded: DataFrame, source_root: str | None) -> list[tuple[str, str]]:
    """``(path, recorded name)`` of those ``files`` that are not among the ``recorded`` ones.

    Only files of the present batch come back, never the list of all files ever loaded.
    """
    named = spark.createDataFrame([(f, _relative(f, source_root)) for f in files], "path string, file string")
    return [tuple(r) for r in named.join(recorded, "file", "left_anti").select("path", "file").collect()]


def stage_log_batch(spark: SparkSession, files: list[str], table_root: str, source_root: str | None = None) -> str | None:
    """Parse the not-yet-loaded files among ``files`` into a staging folder; returns it.

    ``files`` are full paths; ``source_root`` makes the recorded ``file`` column relative
    to it. Returns None when every file is already loaded.
    """
    todo = _not_in(spark, files, loaded_files(spark, table_root), source_root)
    if not todo:
        return None
    stage = f"{table_root}/staging/{uuid.uuid4().hex}"
    lines = read_lines(spark, [path for path, _ in todo], recursive=False, relative_to=source_root)
    write_hits(parse_access_logs(lines), stage, by_date=True)
    names = spark.createDataFrame([(name,) for _, name in todo], "file string").coalesce(1)
    names.selectExpr("file", "cast(null as boolean) as is_valid", "cast(null as date) as date").write.mode(
        "append").partitionBy("is_valid", "date").parquet(stage)
    return stage


def commit_batch(spark: SparkSession, stage: str, table_root: str) -> str:
    """Make a staged batch visible, all at once, by renaming it into ``committed/``."""
    name = stage.rstrip("/").rsplit("/", 1)[1]
    target = f"{table_root}/committed/batch={name}"
    _rename(spark, stage, target)
    return target


def load_log_files(spark: SparkSession, files: list[str], table_root: str, source_root: str | None = None) -> str | None:
    """Load one batch of log files into the hits table under ``table_root``.

    Files already loaded are skipped; the batch becomes visible atomically. Safe to rerun
    after a stop at any point.
    """
    stage = stage_log_batch(spark, files, table_root, source_root)
    return commit_batch(spark, stage, table_root) if stage else None


def _relative(path: str, root: str | None) -> str:
    if root is None:
        return path
    root = root.rstrip("/")
    return path[len(root):] if path.startswith(root) else path


# ---------------------------------------------------------------------------------------
# Daily hits kept current by merging batches
# ---------------------------------------------------------------------------------------

# Each merge writes the whole table and the list of files that it merged to a folder of its own. A
# version is a file ``committed/<number>`` that names the folder; of two merges that
# start from the same version only one can create the next.

def _versions(spark: SparkSession, store_root: str) -> list[tuple[str, str]]:
    """``(number, folder)`` of each committed version, in order."""
    fs, jpath = _path(spark, f"{store_root}/committed")
    if not fs.exists(jpath):
        return []
    commits = spark.read.text(f"{store_root}/committed").select("_metadata.file_name", "value")
    return sorted((r[0], f"{store_root}/versions/{r[1]}") for r in commits.collect())


def read_daily_hits(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest committed version of the stored daily-hits table: ``date, hits``."""
    return _daily_hits(spark, _versions(spark, store_root))


def _daily_hits(spark: SparkSession, versions: list[tuple[str, str]]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], "date date, hits bigint")
    return spark.read.parquet(f"{versions[-1][1]}/hits")


def merge_daily_hits(spark: SparkSession, files: list[str], store_root: str, source_root: str | None = None) -> str | None:
    """Merge the hits per logged date of not-yet-merged ``files`` into the stored table.

    Dates in the batch get old plus new counts, other dates are kept. The new version holds the
    table and the files merged; rerunning a batch finds its files recorded and changes nothing. If
    another merge commits the same version first, this one starts again from the new table.
    """
    while True:
        try:
            return _merge_once(spark, files, store_root, source_root)
        except FileExistsError:
            continue


def _merge_once(spark: SparkSession, files: list[str], store_root: str, source_root: str | None) -> str | None:
    versions = _versions(spark, store_root)
    if versions:
        recorded = spark.read.parquet(*[f"{folder}/files" for _, folder in versions])
    else:
        recorded = spark.createDataFrame([], "file string")
    todo = _not_in(spark, files, recorded, source_root)
    if not todo:
        return None
    lines = read_lines(spark, [path for path, _ in todo], recursive=False, relative_to=source_root)
    parsed = parse_access_logs(lines).where("is_valid")
    batch = hits_by_day(parsed).withColumnRenamed("hits", "_new")
    table = _daily_hits(spark, versions).join(batch, "date", "full").select(
        "date", (F.coalesce(F.col("hits"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))).alias("hits")
    )
    folder = uuid.uuid4().hex
    table.write.parquet(f"{store_root}/versions/{folder}/hits")
    spark.createDataFrame([(name,) for _, name in todo], "file string").coalesce(1).write.parquet(f"{store_root}/versions/{folder}/files")
    target = f"{store_root}/committed/{int(versions[-1][0]) + 1 if versions else 1:012d}"
    _create_once(spark, target, folder)
    return target
