"""Scores a table of reviews and writes the scored reviews and each product's mean polarity."""

from __future__ import annotations

from undertone.functions.dictionaries import Dictionaries
from undertone.jobs.report import ScoringReport
from undertone.operators.products import product_scores
from undertone.operators.scoring import score_reviews
from undertone.plans.sizing import spread
from undertone.sources.layouts import PRODUCTS, PRODUCTS_SCORE, REVIEWS
from undertone.sources.stores import Store, fail_if_tables_exist

SCORE_REVIEWS = REVIEWS.named("score_reviews")


def run(source: Store, target: Store, dictionaries: Dictionaries) -> ScoringReport:
    """Create the ``score_reviews`` and ``products_score`` tables, the latter sorted by id.

    Each review is scored once; the means and the correlation are computed from three columns of the stored result.

    Raises:
        FileExistsError: if either table already exists. Raised before anything is written.
    """
    fail_if_tables_exist(target, SCORE_REVIEWS, PRODUCTS_SCORE)
    reviews = source.read(REVIEWS)
    products = source.read(PRODUCTS)
    target.create(SCORE_REVIEWS, score_reviews(spread(reviews), dictionaries))
    scored = target.read(SCORE_REVIEWS)
    target.create(PRODUCTS_SCORE, product_scores(scored, products).orderBy("id"))
    return ScoringReport.of(scored)
