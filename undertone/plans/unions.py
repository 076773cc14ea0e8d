"""Union the results of applying one operator to multiple tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, prepending a column that identifies each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )
