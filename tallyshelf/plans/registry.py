"""Registry of all built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyshelf.plans import (
    anomalies,
    forecasting,
    models,
    nightly,
    sales,
    streams,
    tables,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (tables, sales, forecasting, anomalies, nightly, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
