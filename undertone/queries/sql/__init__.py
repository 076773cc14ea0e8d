"""DuckDB SQL reference implementations of the queries, used to verify the Spark plans independently.

Each file contains one SELECT, is named after its result, and can reference other files by name as tables.
The directive ``-- Reads x in place of y.`` overrides a file throughout the statement, so the same scoring rules
can be applied to reviews, messages and documents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"-- Reads (\w+) in place of (\w+)\.")


def names() -> set[str]:
    """Return the names of all SQL files, including both queries and shared CTEs."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a complete SQL statement over the input tables, with the query's dependencies as CTEs."""
    sql_by_name = dict(_load_sql_files())
    for cte_name in _resolve_dependencies(name, sql_by_name):
        for replacement, original in _TABLE_OVERRIDE_PATTERN.findall(
            sql_by_name[cte_name]
        ):
            sql_by_name[original] = sql_by_name[replacement]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> list[str]:
    """Return the names of the query and its transitive dependencies in topological order."""
    graph, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in graph:
            graph[cte_name] = sorted(
                sql_by_name.keys()
                & _TABLE_REFERENCE_PATTERN.findall(sql_by_name[cte_name])
            )
            pending.extend(graph[cte_name])
    return list(TopologicalSorter(graph).static_order())


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
