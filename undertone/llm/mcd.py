"""Minimum covariance determinant estimates for any number of groups at once, in SQL alone.

A concentration step (Rousseeuw and Van Driessen, 1999) re-estimates a group from the share of its rows that lie
closest to the last estimate. Here a step is one aggregation: rows are summed by thin rings of equal distance, and the
innermost rings are added up until they hold that share. No group is ever sorted or gathered, and the estimates stay
in a table.

Every covariance gets the identity added, as in the regularised estimator of Boudt et al. (2020), so the vectors should
be scaled such that a difference of 1 hardly matters. A statistic that is constant in most rows then does no harm.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log1p

from undertone.plans.reuse import release, stage
from undertone.plans.skew import lookup_join

# Rings are 3 % of the squared distance wide, so a group has a few hundred at most.
_BINS_PER_LOG_UNIT = 32
_GROUPS_PER_TASK = 2_000
_REWEIGHTING_QUANTILE = 0.975
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function of the squared distance of a normal vector with that many dimensions."""
    half = value / 2
    below = math.erf(math.sqrt(half)) if degrees % 2 else 1.0
    powers = (step / 2 for step in range(degrees % 2, degrees, 2))
    return below - math.exp(-half) * sum(
        half**power / math.gamma(power + 1) for power in powers
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The inverse of :func:`chi_square_cdf`, to six decimals."""
    return (
        bisect_left(
            range(10**9),
            share,
            key=lambda millionths: chi_square_cdf(millionths / 1e6, degrees),
        )
        / 1e6
    )


def with_squared_distance(rows: DataFrame, dimensions: int) -> DataFrame:
    """Adds the Mahalanobis ``squared_distance`` between the columns ``vector`` and ``model``, or null without either.

    The gaps are columns of their own. Repeated in every term, they would make the generated method too large for the
    JVM to compile.
    """
    gaps = {
        f"gap{i}": expr(f"get(vector, {i}) - get(model.center, {i})")
        for i in range(dimensions)
    }

    def upper_row(i: int) -> str:
        cells = (
            (1 if i == j else 2, i * dimensions + j, j) for j in range(i, dimensions)
        )
        return " + ".join(
            f"{times} * get(model.precision, {at}) * gap{j}" for times, at, j in cells
        )

    total = expr(" + ".join(f"gap{i} * ({upper_row(i)})" for i in range(dimensions)))
    return rows.withColumns(gaps).withColumn("squared_distance", total).drop(*gaps)


@dataclass(frozen=True)
class McdEstimator:
    """The estimator's settings.

    Attributes:
        support: the share of a group that its estimate rests on. It withstands outliers up to the remaining share.
        tolerance: steps end when none lowers the logarithm of a determinant by more, or after ``max_steps``.
    """

    dimensions: int
    support: float = 0.7
    tolerance: float = 0.02
    max_steps: int = 20

    def fit(self, rows: DataFrame, frequency: str | None = None) -> DataFrame:
        """Fits stored rows of ``group`` and ``vector`` from two starts, and reweights the one of lower determinant.

        Args:
            frequency: a column of positive integers, the observations that each row stands for. By default one.

        Returns:
            ``group`` and ``model``: ``center``, ``precision`` (the inverse covariance, row by row) and ``log_det``.
        """
        rows = rows.select(
            "group",
            "vector",
            (col(frequency) if frequency else lit(1)).alias("frequency"),
        )
        n_tasks = rows.select("group").distinct().count() // _GROUPS_PER_TASK + 1

        def stored(estimates: DataFrame) -> DataFrame:
            # Coalescing would make the few writing tasks merge the partial sums of all others as well.
            return stage(estimates.repartition(n_tasks))

        models = stored(self._starts(rows))
        for step in range(self.max_steps):
            superseded = models
            models = stored(self._concentrate(rows, models))
            release(superseded)
            if (
                step
                and models.filter(
                    col("previous") - col("model.log_det") > self.tolerance
                ).isEmpty()
            ):
                break
        lowest = models.groupBy("group").agg(
            expr("min(struct(model.log_det, start, model)) AS best")
        )
        reweighted = self._reweight(
            rows, lowest.select("group", "best.start", "best.model")
        )
        fitted = stored(reweighted.select("group", "model"))
        release(models)
        return fitted

    def _starts(self, rows: DataFrame) -> DataFrame:
        """Uncorrelated estimates from the quartiles, and from the mean and the variance."""
        axes = range(self.dimensions)
        summaries = rows.groupBy("group").agg(
            *(
                expr(
                    f"percentile(vector[{i}], array(0.25, 0.5, 0.75), frequency) AS quartiles{i}"
                )
                for i in axes
            ),
            *(
                expr(f"sum(frequency * vector[{i}]) / sum(frequency) AS mean{i}")
                for i in axes
            ),
            *(
                expr(
                    f"sum(frequency * vector[{i}] * vector[{i}]) / sum(frequency) AS square{i}"
                )
                for i in axes
            ),
        )
        starts = summaries.selectExpr(
            "*", "explode(array('quartiles', 'moments')) AS start"
        )
        center = [f"if(start = 'quartiles', quartiles{i}[1], mean{i})" for i in axes]
        spreads = [
            f"pow((quartiles{i}[2] - quartiles{i}[0]) / {_NORMAL_IQR}, 2)" for i in axes
        ]
        variances = [
            f"if(start = 'quartiles', {spreads[i]}, square{i} - mean{i} * mean{i})"
            for i in axes
        ]
        covariance = {
            (i, j): variances[i] if i == j else "0D"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return starts.select("group", "start", self._model(center, covariance))

    def _concentrate(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        # The ring in which the share is reached counts in part.
        wanted = f"{self.support}D * sum(n) OVER (PARTITION BY group, start)"
        inside = "sum(n) OVER (PARTITION BY group, start ORDER BY ring) - n"
        return self._estimate(
            self._rings(rows, models),
            f"least(1D, ({wanted} - ({inside})) / n)",
            self.support,
        )

    def _reweight(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Estimates once more from all rows that are not far out, which is much more precise than the support alone."""
        last_ring = _BINS_PER_LOG_UNIT * math.log1p(
            chi_square_quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        )
        weight = f"double(ring <= greatest({last_ring}D, min(ring) OVER (PARTITION BY group, start)))"
        return self._estimate(self._rings(rows, models), weight, _REWEIGHTING_QUANTILE)

    @property
    def _moments(self) -> dict[str, str]:
        axes = range(self.dimensions)
        products = {
            f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return {f"m{i}": f"vector[{i}]" for i in axes} | products

    def _rings(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        measured = with_squared_distance(
            lookup_join(rows, models, "group", scatter_by="vector"), self.dimensions
        )
        ringed = measured.withColumn(
            "ring", floor(_BINS_PER_LOG_UNIT * log1p("squared_distance"))
        )
        return ringed.groupBy("group", "start", "ring").agg(
            F.sum("frequency").alias("n"),
            F.max("model.log_det").alias("previous"),
            *(
                expr(f"sum(frequency * {value}) AS {name}")
                for name, value in self._moments.items()
            ),
        )

    def _estimate(self, rings: DataFrame, weight: str, share: float) -> DataFrame:
        """The weighted mean and covariance, widened by what a normal distribution loses when cut down to the share."""
        weighted = rings.selectExpr("*", f"{weight} AS weight").filter("weight > 0")
        means = weighted.groupBy("group", "start", "previous").agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in self._moments
            )
        )
        axes = range(self.dimensions)
        factor = share / chi_square_cdf(
            chi_square_quantile(share, self.dimensions), self.dimensions + 2
        )
        cells = {
            (i, j): f"{factor}D * (m{i}_{j} - m{i} * m{j})"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return means.select(
            "group", "start", "previous", self._model([f"m{i}" for i in axes], cells)
        )

    def _model(
        self, center: list[str], covariance: dict[tuple[int, int], str]
    ) -> Column:
        """Sweeping every pivot turns a matrix into its negated inverse; the pivots multiply to its determinant."""
        size = self.dimensions
        cells = (
            f"{covariance[min(i, j), max(i, j)]} + {int(i == j)}"
            for i, j in product(range(size), repeat=2)
        )
        pivot = f"swept.cells[k * {size + 1}]"
        row = f"int(at div {size})"
        column = f"at % {size}"
        return expr(f"""
            aggregate(
              sequence(0, {size - 1}),
              struct(array({", ".join(cells)}) AS cells, 0D AS log_det),
              (swept, k) -> struct(
                transform(swept.cells, (cell, at) -> CASE
                  WHEN {row} = k AND {column} = k THEN -1 / cell
                  WHEN {row} = k OR {column} = k THEN cell / {pivot}
                  ELSE cell - swept.cells[{row} * {size} + k] * swept.cells[k * {size} + {column}] / {pivot}
                END) AS cells,
                swept.log_det + ln({pivot}) AS log_det),
              swept -> struct(
                array({", ".join(center)}) AS center,
                transform(swept.cells, cell -> -cell) AS precision,
                swept.log_det AS log_det))
            """).alias("model")
