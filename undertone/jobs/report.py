"""Summary metrics returned by scoring jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from undertone.functions.statistics import pearson


class ScoringReport(NamedTuple):
    """The number of scored reviews and the Pearson correlation of polarity and rating (None if undefined)."""

    n_scored: int
    pearson: float | None

    @classmethod
    def of(cls, scored: DataFrame) -> ScoringReport:
        """Build a report from a DataFrame with ``polarity`` and ``overall`` columns."""
        return cls(
            *scored.agg(count("*"), pearson("polarity").alias("pearson")).first()
        )
