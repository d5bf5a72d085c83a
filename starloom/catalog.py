"""Discover the package's jobs and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from starloom import plans, streaming

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``(spark, tables_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                is_public = function.__module__ == info.name and not name.startswith(
                    "_"
                )
                if is_public and parameters[:2] == ["spark", "tables_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_expected_sql(name: str) -> str:
    """Load the named SQL file as a single DuckDB statement over the input tables."""
    return inline_sql_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))


def inline_sql_dependencies(statement: str) -> str:
    """Prepend the SQL files listed in ``-- uses: a, b`` directives to the statement as CTEs."""
    deps = [
        name.strip()
        for line in _USES_DIRECTIVE.findall(statement)
        for name in line.split(",")
    ]
    if not deps:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{load_expected_sql(name)}\n)" for name in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
