"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from limbwise.plans import (
    archive,
    climatology,
    cross_sections,
    exchange,
    extracts,
    figures,
    learning,
    maintenance,
    mean_profiles,
    periods,
    profiles,
    stability,
    waves,
    windows,
)
from limbwise.streaming import replays

Job = Callable[..., DataFrame]

_MODULES = (
    archive,
    exchange,
    maintenance,
    extracts,
    cross_sections,
    mean_profiles,
    windows,
    periods,
    stability,
    waves,
    climatology,
    profiles,
    figures,
    learning,
    replays,
)


def all_jobs() -> dict[str, Job]:
    """Return the atmospheric profile jobs, keyed by name and ordered by topic."""
    return jobs_of(*_MODULES)


def jobs_of(*modules: ModuleType) -> dict[str, Job]:
    """Return the ``(spark, source)`` functions defined in these modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and inspect.getfullargspec(function).args == ["spark", "source"]
    }
