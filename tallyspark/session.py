"""Session helpers shared by the jobs: a tuned session builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for. AQE coalesces small shuffles, splits skewed join
# partitions (one client can send a tenth of all hits) and turns joins into broadcast
# joins when the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Session setting: how many tasks the raw log and corpus lines are dealt out to before parsing.
INPUT_PARTITIONS = "spark.tallyspark.input.partitions"


def build_session(master: str | None = None, app_name: str = "tallyspark", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs never
    fall back to a machine-local temporary folder: on a cluster that would lose data when
    an executor goes away.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tallyspark/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, out: str | None = None) -> DataFrame:
    """Write ``df`` to ``out`` (by default a new folder under the shared folder) and read it back.

    Cuts the lineage: what follows survives the loss of executors without recomputing,
    and is computed once however often it is used.
    """
    path = out or work_dir(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Write the row counts of a load as a table with one row and one column per count."""
    row = spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
    row.write.mode("overwrite").parquet(path)


def dealt_out(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The rows of ``df`` dealt out evenly to ``partitions`` tasks, by default to ``spark.tallyspark.input.partitions``.

    For inputs that Spark cannot split, such as single large row groups or gzip files, this
    shuffle costs less than parsing in few tasks. With neither given, ``df`` stays as it is.
    """
    wanted = partitions or int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    return df.repartition(wanted) if wanted else df


def table(spark: SparkSession, folder: str, name: str):
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
