"""Registry of jobs and reports by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "ledgersieve.plans.overview.audit",
    "ledgersieve.plans.overview.dashboard",
    "ledgersieve.plans.overview.rehearsal",
    "ledgersieve.plans.awards.loading",
    "ledgersieve.plans.awards.maintenance",
    "ledgersieve.plans.awards.screening",
    "ledgersieve.plans.ledger.books",
    "ledgersieve.plans.ledger.screening",
    "ledgersieve.plans.purchasing.match",
    "ledgersieve.plans.purchasing.screening",
    "ledgersieve.streaming.awards",
    "ledgersieve.streaming.ledger",
    "ledgersieve.streaming.purchasing",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules whose first parameters are ``spark, source``."""
    return {
        name: func
        for module_name in _JOB_MODULES
        for name, func in vars(import_module(module_name)).items()
        if inspect.isfunction(func)
        and func.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "source"]
    }
