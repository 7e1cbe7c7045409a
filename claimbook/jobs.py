"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimbook.plans import (
    archives,
    batches,
    checks,
    loads,
    lookups,
    market,
    models,
    portal,
    register,
    runs,
    statements,
    trends,
)
from claimbook.streaming import archives as archive_streams
from claimbook.streaming import expenses as expense_streams
from claimbook.streaming import warehouse as warehouse_streams

_BATCH_MODULES = (
    runs,
    portal,
    archives,
    statements,
    register,
    batches,
    loads,
    checks,
    market,
    trends,
    lookups,
    models,
)
_STREAMING_MODULES = (archive_streams, expense_streams, warehouse_streams)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the module whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, job in _discover_jobs(module).items()
}
