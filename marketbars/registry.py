"""Job registry that maps job names to the public functions of the `marketbars.plans` modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketbars.plans import (
    daily_series,
    dashboard,
    histories,
    linear,
    listings,
    market,
    messages,
    prices,
    quality,
    streams,
    trends,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    histories,
    daily_series,
    listings,
    messages,
    streams,
    prices,
    quality,
    trends,
    dashboard,
    market,
    linear,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
