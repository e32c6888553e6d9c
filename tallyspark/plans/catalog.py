"""Publishing parsed logs as named views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.logs import classify_agents

# Columns of the ``logs`` view.
LOG_VIEW_COLUMNS = ["ip", "datetime", "date", "request", "url", "status", "size", "agent", "os", "is_bot"]

# The cached rows behind each session's views, released when the views are replaced.
_CACHED: dict[tuple[SparkSession, str], DataFrame] = {}


def register_log_views(spark: SparkSession, hits: DataFrame, cache: bool = False,
                       name: str = "logs", bots_name: str = "bot_logs") -> DataFrame:
    """Register ``logs`` (every hit with its OS and bot flag) and ``bot_logs`` (bots only).

    Re-registering replaces both views. With ``cache`` the classified rows are kept in
    memory (spilling to disk), so repeated ad-hoc queries do not re-parse the raw log.
    Returns the DataFrame behind ``logs``.
    """
    logs = classify_agents(hits).select(*LOG_VIEW_COLUMNS)
    kept = _CACHED.pop((spark, name), None)
    if kept is not None:
        kept.unpersist()
    if cache:
        _CACHED[spark, name] = logs = logs.cache()
    logs.createOrReplaceTempView(name)
    logs.where(F.col("is_bot")).createOrReplaceTempView(bots_name)
    return logs
