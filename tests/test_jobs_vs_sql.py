"""Every job with a DuckDB check query returns the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tidemark.plans as plans
from tests.oracle import assert_same, duck


def _jobs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"tidemark.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    found.append((info.name, name[:-4].lower()))
    return sorted(found)


JOBS = _jobs()


def test_most_jobs_have_check_queries():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS)
def test_job_matches_sql(spark, data_root, dataset, module, job):
    mod = importlib.import_module(f"tidemark.plans.{module}")
    data_dir = f"{data_root}/{dataset}"
    df = getattr(mod, job)(spark, data_dir)
    assert_same(df, duck(data_dir), getattr(mod, f"{job.upper()}_SQL"))
