"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geoseason.plans import (
    assignment,
    density,
    features,
    fitting,
    ingest,
    learning,
    maintenance,
    profiles,
    sampling,
    tuning,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    features,
    assignment,
    fitting,
    sampling,
    tuning,
    profiles,
    density,
    learning,
    maintenance,
)

JOBS: dict[str, Job] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
