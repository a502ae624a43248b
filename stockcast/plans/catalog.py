"""Look up a job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockcast.plans import (
    analytics_jobs,
    feature_jobs,
    forecast_jobs,
    ingest_jobs,
    inventory_jobs,
    ledger_jobs,
    model_jobs,
    run_jobs,
    store_jobs,
)

_MODULES = [
    ingest_jobs, store_jobs, feature_jobs, forecast_jobs, inventory_jobs, analytics_jobs, run_jobs, ledger_jobs,
    model_jobs,
]
_HELPERS = {"ingest_sales", "ingest_pos", "saved_features", "plan_and_record", "features"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules by name."""
    out = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                if name not in _HELPERS:
                    out[name] = fn
    return out


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job registered under ``name``."""
    return jobs()[name]
