"""Physical-plan properties of the jobs: JVM-only expressions, pruned scans, bounded top-k."""

import inspect
import os
import re

import pytest

from tallyspark.plans import corpus, feeds, payroll, sites, weblog

JOBS = [
    (module, name)
    for module in (weblog, sites, corpus, payroll, feeds)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation_and_pruned_log_scan(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for schema in re.findall(r"access_log\.parquet\].*?ReadSchema: (struct<[^>]*>)", plan):
        assert schema in ("struct<line:string>", "struct<file:string,line:string>")


def test_top_earners_limit_before_shuffle(spark, data_root):
    plan = _plan(payroll.top_earners(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_geolocation_aggregates_without_sorting(spark, data_root):
    plan = _plan(weblog.hits_by_country(spark, os.path.join(data_root, "sf0.001")))
    main = plan.split("BroadcastExchange")[0]
    assert "SortAggregate" not in main and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_country_reports_scan_the_log_once(spark, data_root):
    for job in (weblog.geolocated_hits, weblog.geo_join_audit, weblog.attacks_by_country):
        assert _plan(job(spark, os.path.join(data_root, "sf0.001"))).count("access_log.parquet") == 1


def test_located_hits_are_not_shuffled(spark, data_root):
    plan = _plan(weblog.geolocated_hits(spark, os.path.join(data_root, "sf0.001")))
    assert "SortMergeJoin" not in plan and "line#" not in "".join(
        line for line in plan.splitlines() if " Exchange " in line)
