"""Registry of queries and jobs by name, with equivalent SQL where available."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# Public functions in these modules that take (spark, input_dir) are registered as queries or jobs.
_MODULES = (
    "plans.preparation",
    "plans.students",
    "plans.college",
    "plans.staff",
    "plans.rooms",
    "plans.comparisons",
    "plans.sales",
    "plans.studies",
    "jobs.ingest",
    "jobs.imports",
    "jobs.audits",
    "jobs.compliance",
    "jobs.occupancy",
    "jobs.stars",
    "jobs.dashboards",
    "jobs.merges",
    "jobs.studies",
    "jobs.scoring",
    "streaming.timetable",
    "streaming.orders",
)
_SQL_FOLDERS = ("plans/sql", "jobs/sql", "streaming/sql")


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules` whose first parameters are `spark` and `input_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


@cache
def entry_points() -> dict[str, Query]:
    """Return all timetable, sales and model queries and jobs, keyed by name."""
    return discover_queries(*(import_module(f"slotstar.{path}") for path in _MODULES))


@cache
def queries() -> dict[str, Query]:
    """Return the entry points that require only `spark` and `input_dir`."""

    def count_required_parameters(query: Query) -> int:
        return sum(
            parameter.default is parameter.empty
            for parameter in inspect.signature(query).parameters.values()
        )

    return {
        name: query
        for name, query in entry_points().items()
        if count_required_parameters(query) == 2
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    files = (
        file
        for folder in _SQL_FOLDERS
        for file in resources.files("slotstar").joinpath(folder).iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_statements()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL statement's direct and transitive dependencies in topological order."""
    direct_deps = filter(
        has_sql, re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
    )
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in (*_resolve_dependencies(dep), dep)
        )
    )


def build_duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement equivalent to the query. Expects views named after the input tables."""
    ctes = (
        f"{step} AS (\n{_load_sql_statements()[step]})"
        for step in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
