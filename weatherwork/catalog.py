"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weatherwork.queries import (
    audits,
    climate,
    counties,
    daily,
    deliveries,
    estimates,
    labor,
    loads,
    nearby,
    reports,
    seasons,
    stations,
    streams,
    upserts,
)

TOPICS = (
    reports,
    deliveries,
    loads,
    upserts,
    streams,
    audits,
    daily,
    stations,
    seasons,
    climate,
    labor,
    counties,
    nearby,
    estimates,
)


@dataclass(frozen=True)
class Query:
    """A query over a data directory, with an optional DuckDB SQL equivalent."""

    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The query's description, taken from its docstring."""
        return inspect.getdoc(self.run)


def all_queries() -> dict[str, Query]:
    """Return a `Query` for each public function in the query modules, keyed by name."""
    return {
        name: Query(
            module.__name__.rpartition(".")[2],
            member,
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
