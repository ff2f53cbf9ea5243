"""Query discovery for the CLI and for callers that run all named queries."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyfurrow.plans import (
    dashboard,
    estimates,
    fields,
    files,
    fleet,
    learning,
    live,
    missions,
    quality,
    zones,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    files,
    fleet,
    dashboard,
    quality,
    zones,
    missions,
    fields,
    estimates,
    learning,
    live,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def writes_output(query: Query) -> bool:
    """Return whether a query writes tables or files, based on its ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
