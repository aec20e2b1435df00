"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gapsmith.plans import (
    cleaning,
    deliveries,
    duplicates,
    imputation,
    labelled,
    missingness,
    modelling,
    profiling,
    publishing,
    rows,
    statistics,
    triage,
    validation,
)
from gapsmith.streaming import people as streams

Job = Callable[..., DataFrame]

_MODULES = (
    deliveries,
    profiling,
    cleaning,
    duplicates,
    rows,
    statistics,
    labelled,
    missingness,
    modelling,
    imputation,
    triage,
    publishing,
    validation,
    streams,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
