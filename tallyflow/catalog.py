"""Look up queries over recorded tables, and their equivalent SQL, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "sales",
    "lineage",
    "monitoring",
    "edge",
    "stores",
    "voting",
    "delivery",
)


class Entry(NamedTuple):
    """A catalog entry for a public function in an area's `queries` module."""

    area: str
    run: Callable[..., DataFrame]

    @property
    def sql(self) -> str | None:
        """The equivalent SQL, or None if there is none. The SQL module is imported lazily."""
        sql_module = import_module(f"tallyflow.{self.area}.sql")
        return getattr(sql_module, self.run.__name__.upper(), None)

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, Entry]:
    entries = {}
    for area in AREAS:
        queries = import_module(f"tallyflow.{area}.queries")
        for name, function in inspect.getmembers(queries, inspect.isfunction):
            if function.__module__ == queries.__name__ and not name.startswith("_"):
                entries[name] = Entry(area, function)
    return entries
