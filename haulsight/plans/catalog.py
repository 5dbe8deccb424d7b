"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import (
    basics,
    claims,
    dealers,
    documents,
    fleet,
    loading,
    models,
    quality,
    search,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    dealers,
    claims,
    fleet,
    loading,
    quality,
    documents,
    search,
    streams,
    models,
    basics,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}

SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
