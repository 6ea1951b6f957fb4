"""Every job that has a ``<NAME>_SQL`` constant beside it must equal that SQL.

Checked on the sf0.01 tables and on the odd tables (nulls, repeats, repeated
keys).  The SQL runs in DuckDB over the raw Parquet files.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import trendspark.jobs
from tests.conftest import assert_same_rows, data_dir, duck


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(trendspark.jobs.__path__):
        m = importlib.import_module(f"trendspark.jobs.{mod.name}")
        for name in dir(m):
            if name.endswith("_SQL"):
                fn = getattr(m, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, name), id=fn.__name__))
    return sorted(out, key=lambda p: p.id)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, job, sql, sf):
    con = duck(sf)
    assert_same_rows(job(spark, data_dir(sf)), con, sql)
