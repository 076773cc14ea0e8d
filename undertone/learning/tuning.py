"""Tunes the scorer's parameters to improve the correlation between polarity and rating on a corpus."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, posexplode

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.statistics import pearson
from undertone.functions.valence import DEFAULT_WEIGHTS, Weights
from undertone.operators.correlation import filter_finite_ratings
from undertone.operators.experiments import extract_review_features, with_polarities
from undertone.plans.reuse import checkpoint

# Search range for each tuned parameter.
PARAM_RANGES = {
    "caps_boost": (0.0, 1.5),
    "modifier_step": (0.0, 0.6),
    "negation_factor": (-1.5, -0.1),
    "alpha": (1.0, 50.0),
}

# Correlations are compared at this precision, so that floating-point summation order does not affect the search.
_DECIMALS = 10


class TuningResult(NamedTuple):
    """The best weights found, with the correlation before and after tuning; both are None if it is undefined."""

    n_pairs: int
    weights: Weights
    pearson_default: float | None
    pearson_tuned: float | None


def tune_weights(
    reviews: DataFrame, dictionaries: Dictionaries, n_refinements: int = 2
) -> TuningResult:
    """Evaluate the defaults and all corners of the search space, then refine the best with decreasing step sizes.

    Text features are extracted once. Each pass then scores all reviews against a batch of candidates.
    """
    search = _WeightSearch(
        checkpoint(
            extract_review_features(
                filter_finite_ratings(reviews), dictionaries
            ).select("overall", "reading")
        )
    )
    corners = (
        replace(DEFAULT_WEIGHTS, **dict(zip(PARAM_RANGES, bounds)))
        for bounds in product(*PARAM_RANGES.values())
    )
    search.evaluate([DEFAULT_WEIGHTS, *corners])
    if search.tried.get(DEFAULT_WEIGHTS) is None:
        return TuningResult(search.n_pairs, DEFAULT_WEIGHTS, None, None)

    centre = search.best(search.tried)
    for refinement in range(1, n_refinements + 1):
        neighbours = {
            name: _get_neighbours(centre, name, share=3.0**-refinement)
            for name in PARAM_RANGES
        }
        search.evaluate(
            weights for candidates in neighbours.values() for weights in candidates
        )
        centre = replace(
            centre,
            **{
                name: getattr(search.best(candidates), name)
                for name, candidates in neighbours.items()
            },
        )
    search.evaluate([centre])
    best_weights = search.best(search.tried)
    return TuningResult(
        search.n_pairs,
        best_weights,
        search.tried[DEFAULT_WEIGHTS],
        search.tried[best_weights],
    )


class _WeightSearch:
    """Evaluates candidate weights and caches their correlations."""

    def __init__(self, review_features: DataFrame):
        self._readings = review_features
        self.tried: dict[Weights, float | None] = {}
        self.n_pairs = 0

    def evaluate(self, candidates: Iterable[Weights]) -> None:
        """Evaluate all new candidates in a single pass over the review features."""
        new_candidates = [
            weights
            for weights in dict.fromkeys(candidates)
            if weights not in self.tried
        ]
        if not new_candidates:
            return
        exploded_polarities = posexplode("polarities").alias("place", "polarity")
        scored = with_polarities(self._readings, new_candidates).select(
            "overall", exploded_polarities
        )
        correlations = scored.groupBy("place").agg(
            count("*").alias("n"), pearson("polarity").alias("pearson")
        )
        for row in sorted(correlations.collect()):
            self.n_pairs = row.n
            self.tried[new_candidates[row.place]] = row.pearson

    def best(self, candidates: Iterable[Weights]) -> Weights:
        """Return the candidate with the highest correlation, breaking ties by input order."""
        return max(
            candidates,
            key=lambda w: (
                -2 if self.tried[w] is None else round(self.tried[w], _DECIMALS)
            ),
        )


def _get_neighbours(centre: Weights, name: str, share: float) -> list[Weights]:
    """Return ``centre`` and two neighbours, with parameter ``name`` shifted down and up by ``share`` of its range."""
    low, high = PARAM_RANGES[name]
    shifted_values = (
        getattr(centre, name) + direction * share * (high - low)
        for direction in (-1, 1)
    )
    return [
        centre,
        *(
            replace(centre, **{name: round(min(max(value, low), high), 4)})
            for value in shifted_values
        ),
    ]
