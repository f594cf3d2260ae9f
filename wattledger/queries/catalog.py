"""Registry of the built-in queries and their reference SQL, keyed by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from wattledger.queries import (
    assets,
    finance,
    gold,
    late_data,
    logger_files,
    maintenance,
    operations,
    predictions,
    quality,
    silver,
)

_SQL_FOLDER = files("wattledger.queries") / "sql"


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    silver,
    gold,
    late_data,
    logger_files,
    quality,
    assets,
    operations,
    finance,
    maintenance,
    predictions,
)


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate and model-based queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_reference_sql(name: str) -> str:
    """Return a query's reference SQL as a single DuckDB statement that reads the archive's datasets as tables."""
    return resolve_sql_dependencies(_text(name))


def resolve_sql_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive `-- uses:` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _get_sql_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _text(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _get_sql_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_get_sql_dependencies(_text(name)), name)
        )
    )
