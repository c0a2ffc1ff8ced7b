"""Query registry, with reference SQL for queries that have an exact result."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ablens.queries import (
    cohorts,
    inference,
    jobs,
    kpis,
    models,
    profiling,
    segments,
    streams,
    trends,
)

TOPICS = (cohorts, profiling, kpis, segments, trends, inference, models, jobs, streams)

_SQL_DIR = resources.files("ablens.queries") / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL definition. Estimates and models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load the DuckDB statement that computes the query's expected result from the stored tables.

    Reference SQL is used to validate the query, so it is written for clarity rather than scale.
    """
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Wrap a statement so it can reference the views defined in ``sql/shared_views.sql``."""
    shared_views_sql = (_SQL_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_views_sql}SELECT * FROM (\n{statement})"
