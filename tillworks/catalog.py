"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillworks.analytics import queries as analytics
from tillworks.clickstream import queries as clickstream
from tillworks.models import queries as models
from tillworks.plans import queries as plans
from tillworks.retail import queries as retail
from tillworks.streaming import queries as streaming
from tillworks.uploads import queries as uploads

Query = Callable[..., DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Find the public functions defined in ``module`` that are annotated to return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (retail, uploads, plans, clickstream, analytics, streaming, models)
    for name, query in _discover_queries(module).items()
}
