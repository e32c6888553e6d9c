"""Structured Streaming jobs over log files arriving in a folder.

The source is the file stream source: new files under the folder (nested folders and
gzip included) are picked up once each, and progress is kept in the checkpoint, so a
restarted query resumes where it stopped. Aggregates keep their per-day or per-month
state in the checkpointed state store without a watermark: late lines, days older than
what was already seen, still update their own date or month. The state holds one row
per date or month, so it stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.forensics import DEFAULT_SIGNATURES, scan_signatures
from tallyspark.operators.logs import HIT_COLUMNS, ingest_access_logs, parse_access_logs
from tallyspark.operators.traffic import bot_traffic_by_month
from tallyspark.plans.loads import write_hits
from tallyspark.sources.text import relative_path, source_path


def log_line_stream(spark: SparkSession, source: str, relative_to: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file, line`` of the text files arriving under ``source``."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source)
    path = source_path()
    if relative_to is not None:
        path = relative_path(path, relative_to)
    return lines.select(path.alias("file"), F.col("value").alias("line"))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_log_ingest(lines: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None):
    """Append each micro-batch's typed hits and quarantined lines under ``out``.

    A micro-batch is parsed once and written in one pass (``write_hits``) into a folder
    named by its batch id, overwriting that folder: a batch replayed after a restart
    replaces its own earlier partial output, so rows are never doubled.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_hits(parse_access_logs(batch), f"{out}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_streamed_hits(spark: SparkSession, out: str) -> DataFrame:
    """The hits table written by ``start_log_ingest``."""
    # Partition discovery reads the flag back as text; the cast accepts either type.
    return spark.read.parquet(out).where(F.col("is_valid").cast("boolean")).select(*HIT_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The invalid lines written by ``start_log_ingest``: ``file, line``."""
    return spark.read.parquet(out).where(~F.col("is_valid").cast("boolean")).select("file", "line")


def start_injection_alerts(lines: DataFrame, alerts_path: str, checkpoint: str, signatures=None,
                           available_now: bool = True, interval: str | None = None):
    """Append one alert per (hit, signature) to a parquet table, exactly once.

    The file sink records committed files in its own log, so restarts neither lose nor
    duplicate alerts.
    """
    alerts = scan_signatures(ingest_access_logs(lines), signatures or DEFAULT_SIGNATURES)
    writer = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", alerts_path).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _start_snapshot_aggregate(aggregate: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool, interval: str | None):
    """Run a small keyed aggregate in complete mode, writing each version to its own folder.

    The aggregate holds one row per date or month, so a full snapshot per micro-batch is
    cheap; a replayed batch overwrites its own snapshot.
    """
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/version={batch_id:012d}")

    writer = (
        aggregate.writeStream.outputMode("complete").foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest complete snapshot written by a streaming aggregate."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted((s.getPath().getName() for s in fs.listStatus(fs_path) if s.getPath().getName().startswith("version=")), reverse=True)
    whole = next(v for v in versions if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/{v}/_SUCCESS")))
    return spark.read.parquet(f"{table_path}/{whole}")


def start_hits_by_day(lines: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True, interval: str | None = None):
    """Keep ``date, hits`` (logged local date) current as files arrive."""
    hits = ingest_access_logs(lines)
    aggregate = hits.groupBy("date").agg(F.count(F.lit(1)).alias("hits"))
    return _start_snapshot_aggregate(aggregate, table_path, checkpoint, available_now, interval)


def start_monthly_bot_traffic(lines: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None):
    """Keep the monthly bot and non-bot traffic table current as files arrive."""
    aggregate = bot_traffic_by_month(ingest_access_logs(lines))
    return _start_snapshot_aggregate(aggregate, table_path, checkpoint, available_now, interval)
