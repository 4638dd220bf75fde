"""Finds the queries by name, for the command line and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audience,
    building_blocks,
    connections,
    estimates,
    listening,
    maintenance,
    predictions,
    quality,
    reports,
    star_schema,
    streams,
    tables,
)

_MODULES = (
    tables,
    star_schema,
    reports,
    maintenance,
    quality,
    listening,
    audience,
    connections,
    estimates,
    streams,
    predictions,
    building_blocks,
)


@dataclass(frozen=True)
class Query:
    """A job over a dataset folder, and SQL that gives the same rows if there is any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes_own_files(self) -> bool:
        """Whether the job takes an ``output`` folder, because the way it arranges its files is part of its result."""
        return "output" in inspect.signature(self.run).parameters


def all_queries() -> dict[str, Query]:
    """Every public function of the query modules."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
