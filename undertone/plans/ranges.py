"""Row numbers and running totals over a global ordering, without shuffling a table or skewed group into one task.

The sort key is split into ranges of roughly equal size. Window functions run on each range independently, and the
results are offset by the totals of the preceding ranges. Range boundaries are literals in the query plan, so partition
assignment is deterministic when a task is recomputed.
"""

from __future__ import annotations

import copy
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, min_by, struct, to_json
from pyspark.sql.types import ArrayType

from undertone.functions.expressions import nested_literal, if_else
from undertone.plans.reuse import with_computed_column
from undertone.plans.sizing import choose_num_partitions

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 20
# The sample is aggregated in a single task, so its size is capped at the cost of less balanced ranges. It exceeds
# the cap only when needed to provide one key per range.
_MIN_SAMPLES, _MAX_SAMPLES = 1_000, 2_000_000


class RangePartitioner:
    """Partition rows into contiguous sort key ranges using sampled boundaries.

    The input is scanned several times (key columns only), so checkpoint it first if it is expensive to compute.

    Args:
        order_by: Sort key columns, ascending with nulls first.
        within: Grouping columns that precede the sort key. Running totals reset for each group.
        n_ranges: Target number of ranges. Defaults to a value based on the row count and cluster size.
        range_size: Target number of rows per range. Overrides ``n_ranges``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        within: Sequence[str] = (),
        *,
        n_ranges: int | None = None,
        range_size: int | None = None,
    ):
        self._rows = rows
        self._order = order_by
        self._within = within
        self._group = struct(lit(0).alias("_all"), *within)
        self._key = struct(self._group.alias("group"), struct(*order_by).alias("place"))
        keys = rows.select(self._key.alias("key"))
        self._key_type = keys.schema["key"].dataType

        self.n_rows = rows.count()
        if range_size:
            n_ranges = math.ceil(self.n_rows / range_size)
        elif not n_ranges:
            n_ranges = choose_num_partitions(rows.sparkSession, self.n_rows)
        self._cuts = _sample_boundaries(keys, self.n_rows, min(n_ranges, self.n_rows))

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def assign(self, rows: DataFrame, name: str = RANGE_COLUMN) -> DataFrame:
        """Add each row's range ID, using a binary search over the boundaries with one projection per level."""
        range_id = lit(0)
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = nested_literal(
                self._cuts[(1 << level) - 1 :: 2 << level], ArrayType(self._key_type)
            )
            rows = rows.withColumn(
                name, range_id * 2 + if_else(get(pivots, range_id) <= self._key, 1, 0)
            )
            range_id = col(name)
        return with_computed_column(rows, name, range_id)

    def split(self) -> list[DataFrame]:
        """Return one DataFrame per range. Each rescans the input, so use this only with a few ranges."""
        rows = self.assign(self._rows)
        return [
            rows.filter(col(RANGE_COLUMN) == range_id).drop(RANGE_COLUMN)
            for range_id in range(len(self))
        ]

    def running_totals(self, **weights: Column) -> DataFrame:
        """Add a per-group running total for each integer weight, including the current row and its ties.

        Partition ``i`` of the result contains range ``i`` in sorted order, and ``RANGE_COLUMN`` holds the range ID.
        """
        rows = self.assign(self._rows)
        return self._totals(rows, weights, self._carried(rows, weights))

    def numbered(self, name: str) -> DataFrame:
        """Add a zero-based row number within each group. The sort key must be unique."""
        return (
            self.running_totals(**{name: lit(1)})
            .withColumn(name, col(name) - 1)
            .drop(RANGE_COLUMN)
        )

    def offsets(self, name: str, size: Column) -> DataFrame:
        """Add each row's start offset in its group (exclusive prefix sum of ``size``). Tied rows do not overlap."""
        tie_window = Window.partitionBy(
            RANGE_COLUMN, *self._within, *self._order
        ).orderBy(*self._order)
        tie_cumsum = F.sum(size).over(
            tie_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            self.running_totals(**{name: size})
            .withColumn(name, col(name) - tie_cumsum)
            .drop(RANGE_COLUMN)
        )

    def numbered_slice(self, name: str, start: int, stop: int) -> DataFrame:
        """Return the rows of :meth:`numbered` in ``[start, stop)``, shuffling only the ranges that contain them."""
        if self._within:
            raise ValueError(
                "A slice is taken from one order over all rows, not from groups"
            )
        rows = self.assign(self._rows)
        weights = {name: lit(1)}
        range_offsets = self._carried(rows, weights)
        first, last = (
            sum(offset[name] <= position for offset in range_offsets) - 1
            for position in (start, stop - 1)
        )
        numbered = self._totals(
            rows.filter(col(RANGE_COLUMN).between(first, last)), weights, range_offsets
        )
        return (
            numbered.withColumn(name, col(name) - 1)
            .drop(RANGE_COLUMN)
            .filter(col(name).between(start, stop - 1))
        )

    def aligned(self, page_size: int) -> tuple[RangePartitioner, Column]:
        """Advance each boundary to the next page start so that no page spans two ranges. Only keys are shuffled.

        Returns:
            The aligned partitioner, and an expression that gives, for each row it assigns, the number of rows from
            the same group in preceding ranges.
        """
        page_starts = self.running_totals(_count=lit(1)).filter(
            f"{RANGE_COLUMN} > 0 AND (_count - 1) % {page_size} = 0"
        )
        first_pages = page_starts.groupBy(RANGE_COLUMN).agg(
            to_json(F.min(self._key)), min_by("_count", self._key) - 1
        )
        range_starts = sorted(first_pages.collect())
        partitioner = copy.copy(self)
        partitioner._cuts = [json.loads(key) for _, key, _ in range_starts]
        offset = get(
            nested_literal(
                [0, *(position for _, _, position in range_starts)], "array<bigint>"
            ),
            RANGE_COLUMN,
        )
        return partitioner, if_else(
            partitioner._is_in_group_of_cut(col(RANGE_COLUMN) - 1), offset, 0
        )

    def _is_in_group_of_cut(self, boundary_index: Column) -> Column:
        groups = nested_literal(
            [boundary["group"] for boundary in self._cuts],
            ArrayType(self._key_type["group"].dataType),
        )
        return self._group == get(groups, boundary_index)

    def _carried(
        self, rows: DataFrame, weights: Mapping[str, Column]
    ) -> list[dict[str, int]]:
        """Return each range's offsets: the weight totals of its first group across all preceding ranges."""
        boundary_groups = rows.filter(
            self._is_in_group_of_cut(col(RANGE_COLUMN))
        ).groupBy(RANGE_COLUMN)
        sums = boundary_groups.agg(
            *(F.sum(weight).alias(name) for name, weight in weights.items())
        ).collect()
        sums_by_range = {row[RANGE_COLUMN]: row.asDict() for row in sums}
        zeros = dict.fromkeys(weights, 0)
        range_offsets, previous_group = [zeros], None
        for range_id, boundary in enumerate(self._cuts):
            offset = range_offsets[-1] if boundary["group"] == previous_group else zeros
            range_offsets.append(
                {
                    name: offset[name] + sums_by_range.get(range_id, zeros)[name]
                    for name in weights
                }
            )
            previous_group = boundary["group"]
        return range_offsets

    def _totals(
        self,
        rows: DataFrame,
        weights: Mapping[str, Column],
        range_offsets: list[dict[str, int]],
    ) -> DataFrame:
        window = Window.partitionBy(RANGE_COLUMN, *self._within).orderBy(*self._order)
        continues_group = self._is_in_group_of_cut(col(RANGE_COLUMN) - 1)
        totals = {}
        for name, weight in weights.items():
            offset = get(
                nested_literal(
                    [entry[name] for entry in range_offsets], "array<bigint>"
                ),
                RANGE_COLUMN,
            )
            totals[name] = F.sum(weight).over(window) + if_else(
                continues_group, offset, 0
            )
        return rows.repartitionById(len(self), RANGE_COLUMN).withColumns(totals)


def _sample_boundaries(keys: DataFrame, n_rows: int, n_ranges: int) -> list[dict]:
    if n_ranges < 2:
        return []
    fraction = min(
        1.0,
        max(_MIN_SAMPLES, min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES), n_ranges)
        / n_rows,
    )
    sample = keys.sample(fraction, seed=0).selectExpr(
        "sort_array(collect_list(key)) AS keys"
    )
    boundaries_sql = f"transform(sequence(1, {n_ranges - 1}), place -> get(keys, int(place / {n_ranges} * size(keys))))"
    return json.loads(sample.select(to_json(expr(boundaries_sql))).collect()[0][0])
