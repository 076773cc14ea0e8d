"""Test that jobs that count, sample, fit or iterate handle empty input."""

import pytest

from undertone.queries.index import all_queries

EMPTY_RESULT_QUERIES = """
    table_sentiment_job document_sentiment_job batched_sentiment_job merge_product_averages database_round_trip
    sorted_review_export review_page reviews_nested_by_product document_field_census polarity_by_stars
    approx_frequent_phrases approx_length_quantiles lexicon_propagation learn_lexicon_from_ratings
    monotone_star_calibration predict_ratings_from_text product_sentiment_segments complaint_topics
    product_family_sentiment related_product_estimates reviewer_adjusted_scores stream_reviews_awaiting_products
""".split()

EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "corpus_profile_job": [("reviews", 0, None)],
    "stream_corpus_profile": [("reviews", 0, None)],
    "approx_distinct_reach": [("all", 0, 0, 0)],
    "rating_correlation": [(0, None, None, None, None)],
    "rank_correlation": [(0, None, None)],
    "sampled_rating_correlation": [(0, 0, None, None)],
    "correlation_interval": [(0, None, None, None)],
    "fit_title_body_weights": [(0, None, None, None, None, None)],
    "tune_rule_constants": [(0, 0.733, 0.293, -0.74, 15.0, None, None)],
    "star_confusion_matrix": [
        (actual, predicted, 0, None)
        for actual in range(1, 6)
        for predicted in range(1, 6)
    ],
}


@pytest.mark.parametrize("name", [*EMPTY_RESULT_QUERIES, *EXPECTED_ROWS_ON_EMPTY_INPUT])
def test_query_handles_empty_input(spark, empty_dir, name):
    assert sorted(
        all_queries()[name](spark, empty_dir).collect()
    ) == EXPECTED_ROWS_ON_EMPTY_INPUT.get(name, [])
