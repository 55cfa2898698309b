"""Registry of the named jobs in :mod:`tidemark.plans`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from typing import Callable

import tidemark.plans as plans


def named_jobs() -> dict[str, Callable]:
    """Every public plan function taking ``(spark, data_dir, ...)``, by name."""
    jobs: dict[str, Callable] = {}
    for info in sorted(pkgutil.iter_modules(plans.__path__), key=lambda i: i.name):
        module = importlib.import_module(f"tidemark.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs
