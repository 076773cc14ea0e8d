"""Rule-based sentiment analytics for product reviews on Apache Spark."""

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.valence import Weights
from undertone.operators.scoring import score_reviews, score_texts, with_polarity
from undertone.sources.dictionaries import load_dictionaries

__all__ = [
    "Dictionaries",
    "Weights",
    "load_dictionaries",
    "score_reviews",
    "score_texts",
    "with_polarity",
]
