"""Helpers for building column expressions over arrays within a single row."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    crc32,
    from_json,
    lit,
    size,
)
from pyspark.sql.types import DataType

# With this many shards, most are empty for a small table, so a lookup miss usually needs no key comparison.
_MIN_SHARDS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas, so a Python variable does not prevent recomputation.
    Aggregating an empty array binds the value to a lambda variable and, unlike ``transform``, does not copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value once. See :func:`let`."""
    if not values:
        return body()
    return let(values[0], lambda first: let_all(values[1:], partial(body, first)))


def if_else(
    condition: Column,
    then: Column | float | str,
    otherwise: Column | float | str | None = None,
) -> Column:
    """Build a SQL ``if`` expression. It is much faster than ``when`` inside lambdas, which run in interpreted mode."""
    return call_function("if", condition, lit(then), lit(otherwise))


def array_sum(values: Column, initial_value: float = 0.0) -> Column:
    """Sum an array from left to right. The result has the type of ``initial_value``."""
    return aggregate(values, lit(initial_value), lambda acc, x: acc + x)


def array_count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return size(F.filter(values, predicate))


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value)), data_type)


class Lookup:
    """A small string-keyed lookup table for column expressions, including lambdas, where joins are not possible.

    Spark scans map literals linearly, so the entries are sharded into many small maps by CRC32, which Python and
    Spark compute identically. This keeps the lookup cost independent of the table size.
    """

    def __init__(self, entries: Mapping[str, object], value_type: str):
        self._entries = entries
        self._value_type = value_type
        self._n_shards = max(_MIN_SHARDS, 1 << (len(entries) // 2).bit_length())

    def get(self, key: Column) -> Column:
        """Return the value for ``key``, or null if absent. The key is evaluated twice, so it should be cheap."""
        _, values = self._literals
        return F.get(values, self._value_number(key))

    def has(self, key: Column) -> Column:
        """Return whether the table contains ``key``; false for a null key."""
        return self._value_number(key).isNotNull()

    def _value_number(self, key: Column) -> Column:
        shards, _ = self._literals
        return F.get(shards, crc32(key).bitwiseAND(self._n_shards - 1).cast("int"))[key]

    @cached_property
    def _literals(self) -> tuple[Column, Column]:
        """Literals for the shards and the values they index. Values are deduplicated to keep each task's copy small."""
        shards: list[dict[str, int]] = [{} for _ in range(self._n_shards)]
        index_by_repr: dict[str, int] = {}
        values = []
        for key, value in self._entries.items():
            value_index = index_by_repr.setdefault(repr(value), len(values))
            if value_index == len(values):
                values.append(value)
            shards[zlib.crc32(key.encode()) % self._n_shards][key] = value_index
        return (
            nested_literal(
                [shard or None for shard in shards], "array<map<string, int>>"
            ),
            nested_literal(values, f"array<{self._value_type}>"),
        )
