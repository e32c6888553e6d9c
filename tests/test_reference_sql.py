"""Every job with reference SQL returns the same rows as that SQL, run by DuckDB.

Jobs in ``tallyspark.plans`` modules are paired with the module constant of the same
name in upper case plus ``_SQL``. Both run over the small table folder and over the
folder of odd rows (nulls, repeated rows and repeated keys).
"""

import os

import pytest

from helpers import duck, multiset, rows_of_spark, rows_of_sql
from tallyspark.plans import corpus, feeds, payroll, sites, weblog

MODULES = [weblog, sites, corpus, payroll, feeds]
PAIRS = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and name != "HITS_SQL"
]
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, module, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job = getattr(module, name)
    df = job(spark, path)
    columns, expected = rows_of_sql(duck(path), getattr(module, name.upper() + "_SQL"))
    assert df.columns == columns
    assert multiset(rows_of_spark(df)) == multiset(expected)
