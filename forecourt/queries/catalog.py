"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    ads,
    crawl,
    dashboard,
    history,
    links,
    market,
    streams,
    texts,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (crawl, ads, history, texts, dashboard, links, market, streams)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
