"""Catalogue of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.plans import (
    explaining,
    features,
    forecasting,
    ingestion,
    profiling,
    readings,
    registry,
    serving,
    streams,
    training,
)

MODULES = (
    ingestion,
    readings,
    features,
    profiling,
    serving,
    registry,
    forecasting,
    training,
    explaining,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
