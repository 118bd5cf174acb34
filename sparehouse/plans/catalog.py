"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from sparehouse.plans import (
    checks,
    commercial,
    inventory,
    loading,
    predictions,
    routines,
    streams,
    suite,
    updates,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions whose required parameters are exactly ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


JOBS = discover_jobs(
    loading,
    checks,
    updates,
    routines,
    suite,
    commercial,
    inventory,
    predictions,
    streams,
)
