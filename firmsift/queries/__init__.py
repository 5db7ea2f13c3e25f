"""Predefined queries: each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries use the default settings. Those that write output use a new folder in the shared scratch space.
To customize the settings or output path, call the job in `firmsift.plans` or `firmsift.streaming` directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmsift.queries import (
    companies,
    details,
    enrichment,
    exports,
    listings,
    lookups,
    probes,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        exports,
        listings,
        details,
        lookups,
        enrichment,
        companies,
        probes,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
