"""Reading text files as lines, with the file each line came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def source_path() -> Column:
    """The path of the file a row was read from, as written: Spark reports it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(path: Column, root: str) -> Column:
    """``path`` below ``root``, whatever scheme prefix (``file:``, ``hdfs://host``) it carries."""
    bare = root.split("://", 1)[1] if "://" in root else root.removeprefix("file:")
    bare = "/" + bare.lstrip("/").rstrip("/")
    start = F.locate(bare, path)
    return F.when(start > 0, F.substr(path, start + F.lit(len(bare)))).otherwise(path)


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = True,
               relative_to: str | None = None, line_sep: str = "\n") -> DataFrame:
    """Lines of text files as ``file, line``.

    ``paths`` are files, folders or globs on any Hadoop file system; ``recursive`` walks
    nested folders. Files ending in ``.gz`` (or another Hadoop codec suffix) are
    decompressed. Lines are split on ``line_sep`` only, so a stray carriage return
    stays part of its line and empty lines are kept. ``file`` is the file's path, or
    its part below ``relative_to`` when given.
    """
    reader = spark.read.option("lineSep", line_sep)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(paths if isinstance(paths, list) else [paths])
    path = source_path()
    if relative_to is not None:
        path = relative_path(path, relative_to)
    return lines.select(path.alias("file"), F.col("value").alias("line"))


def read_lines_numbered(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of one text file in file order with 1-based ``line_no``: ``line_no, line``.

    Numbering is distributed: each input split counts its lines, a window over the
    (few) splits turns the counts into offsets, and every line adds its position within
    its split. No task ever holds the whole file.
    """
    raw = spark.read.option("lineSep", line_sep).text(path).select(
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = blocks.select(
        "_block", "_first",
        (F.sum("_n").over(Window.orderBy("_block")) - F.col("_n")).alias("_offset"),
    )
    numbered = raw.join(F.broadcast(offsets), "_block")
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    ).orderBy("line_no")
