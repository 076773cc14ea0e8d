"""Test fitted models against reference solutions or by their accuracy on held-out reviews."""

import random
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pytest import approx

from tests import samples
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    collect_sql_rows,
)
from undertone import Weights, load_dictionaries, score_reviews
from undertone.learning import calibration, ratings, segments, tuning
from undertone.operators.correlation import rating_correlation, filter_finite_ratings
from undertone.operators.experiments import extract_review_features, with_polarities
from undertone.queries import evaluation, lexicon, products
from undertone.queries.corpus import Corpus
from undertone.sources.layouts import DICTIONARY_LINES, REVIEWS


def test_title_and_body_weights_match_least_squares_solution(spark, awkward_dir):
    rated = collect_sql_rows(awkward_dir, "rated_reviews")
    design = np.array([(1, row["body_score"], row["title_score"]) for row in rated])
    stars = np.array([row["overall"] for row in rated])
    solution = np.linalg.lstsq(design, stars)[0]
    rmses = [
        np.sqrt(np.mean((design @ weights - stars) ** 2))
        for weights in (solution, [3, 1, 1])
    ]
    fitted = evaluation.fit_title_body_weights(spark, awkward_dir).first()
    assert tuple(fitted) == approx((len(rated), *solution, *rmses))


@pytest.mark.parametrize("title_score", ["0.3d", "body_score / 3 + 0.1"])
def test_weights_are_null_for_constant_or_collinear_scores(spark, title_score):
    scored_df = spark.range(50).selectExpr(
        "sin(id) AS body_score",
        f"{title_score} AS title_score",
        "0d AS polarity",
        "id % 5 + 1d AS overall",
    )
    assert tuple(calibration.fit_title_body_weights(scored_df).first()) == (
        50,
        None,
        None,
        None,
        None,
        approx(2**0.5),
    )


def test_star_calibration_matches_isotonic_regression(spark, awkward_dir):
    stars = defaultdict(list)
    for row in collect_sql_rows(awkward_dir, "rated_reviews"):
        stars[int(np.floor(round(100 * row["polarity"], 6)))].append(row["overall"])
    bands = sorted(stars)
    totals, counts = (
        np.cumsum([0, *(aggregate(stars[band]) for band in bands)])
        for aggregate in (sum, len)
    )

    def fit_band(index: int) -> float:
        ends = slice(index + 1, None)
        means = (
            (totals[ends] - totals[start]) / (counts[ends] - counts[start])
            for start in range(index + 1)
        )
        return max(map(min, means))

    expected = [
        {
            "band": band,
            "n_reviews": len(stars[band]),
            "mean_rating": mean(stars[band]),
            "fitted_stars": fit_band(index),
        }
        for index, band in enumerate(bands)
    ]
    assert_same_rows(
        collect_rows(evaluation.monotone_star_calibration(spark, awkward_dir)), expected
    )


def test_tuned_constants_are_no_worse_than_defaults_or_search_space_corners(
    spark, data_root
):
    corpus = Corpus(spark, data_root / "sf0.001")
    [row] = collect_rows(evaluation.tune_rule_constants(spark, corpus.path))
    [baseline] = collect_sql_rows(corpus.path, "rating_correlation")
    assert (row["n_pairs"], row["pearson_default"]) == (
        baseline["n_pairs"],
        approx(baseline["pearson"]),
    )
    assert all(
        low <= row[name] <= high for name, (low, high) in tuning.PARAM_RANGES.items()
    )

    tuned_weights = Weights(**{name: row[name] for name in tuning.PARAM_RANGES})
    rescored_df = score_reviews(
        corpus.reviews, corpus.dictionaries, weights=tuned_weights
    )
    assert row["pearson_tuned"] == approx(
        rating_correlation(rescored_df).first().pearson
    )

    candidates = [
        Weights(),
        *(
            Weights(**dict(zip(tuning.PARAM_RANGES, corner)))
            for corner in product(*tuning.PARAM_RANGES.values())
        ),
    ]
    features_df = extract_review_features(
        filter_finite_ratings(corpus.reviews), corpus.dictionaries
    )
    observations = [
        [stars, *polarities]
        for stars, polarities in with_polarities(features_df, candidates)[
            "overall", "polarities"
        ].collect()
    ]
    assert (
        row["pearson_tuned"]
        >= np.corrcoef(np.array(observations).T)[0, 1:].max() - 1e-9
    )


def test_propagated_valences_match_ten_reference_iterations(
    spark, awkward_dir, dictionaries
):
    adjacency = defaultdict(list)
    for row in collect_sql_rows(awkward_dir, "scoring_tokens"):
        words = [token.lower() for token in row["tokens"]]
        for left, middle, right in zip(words, words[1:], words[2:]):
            is_eligible = (left + right).isalpha() and not {
                left,
                right,
            } & dictionaries.cue_words
            if middle in ("and", "but") and left != right and is_eligible:
                adjacency[left].append((right, 1 if middle == "and" else -1))
                adjacency[right].append((left, 1 if middle == "and" else -1))
    valences = dict(dictionaries.lexicon)
    for _ in range(10):
        updated = {
            word: 0.8
            * mean(sign * valences.get(neighbour, 0) for neighbour, sign in edges)
            for word, edges in adjacency.items()
        }
        valences = {**updated, **dictionaries.lexicon}
    expected = [
        {
            "word": word,
            "n_links": len(edges),
            "n_lexicon_links": sum(
                neighbour in dictionaries.lexicon for neighbour, _ in edges
            ),
            "valence": valences[word],
        }
        for word, edges in adjacency.items()
        if len(edges) >= 3 and word not in dictionaries.lexicon
    ]
    assert_same_rows(
        collect_rows(lexicon.lexicon_propagation(spark, awkward_dir)), expected
    )


def test_learned_lexicon_agrees_with_reference_and_round_trips(
    spark, sample_dir, dictionary_paths, tmp_path
):
    learned_df = lexicon.learn_lexicon_from_ratings(
        spark, sample_dir, target=str(tmp_path / "learned")
    )
    corpus = Corpus(spark, sample_dir)
    rated = collect_by_key(corpus.reviews.filter("overall BETWEEN 1 AND 5"), "id")
    review_words = {
        (row["id"], token.lower())
        for row in collect_sql_rows(sample_dir, "scoring_tokens")
        for token in row["tokens"]
    }
    counts = Counter(
        word
        for review_id, word in review_words
        if review_id in rated and word.isalpha()
    )
    frequent_words = {
        word: n
        for word, n in counts.items()
        if n >= 20 and word not in corpus.dictionaries.cue_words
    }
    assert collect_by_key(learned_df, "word", "n_reviews") == frequent_words

    valences = collect_by_key(learned_df, "word", "valence")
    reference = corpus.dictionaries.lexicon
    sign_matches = [
        valence * reference[word] > 0
        for word, valence in valences.items()
        if abs(reference.get(word, 0)) >= 1.5
    ]
    assert len(sign_matches) >= 30 and mean(sign_matches) >= 0.9
    assert all(-4 <= valence <= 4 for valence in valences.values())

    assert (
        load_dictionaries(
            spark, **{**dictionary_paths, "lexicon": tmp_path / "learned"}
        ).lexicon
        == valences
    )


def test_rating_model_beats_mean_baseline_and_predicts_after_reload(
    spark, sample_dir, tmp_path
):
    reviews_df = Corpus(spark, sample_dir).reviews
    training = ratings.train_rating_model(reviews_df)
    rows = list(collect_by_key(training.predictions, "id").values())
    assert len(rows) == reviews_df.count() and all(
        1 <= row["predicted"] <= 5 for row in rows
    )
    labels, predictions = np.array(
        [(row["label"], row["predicted"]) for row in rows if row["label"] is not None]
    ).T
    assert training.rmse == approx(np.sqrt(np.mean((labels - predictions) ** 2)))
    assert training.rmse <= 0.85 * labels.std()

    training.model.save(spark, tmp_path / "model")
    texts = [("Superb", "It is great."), ("Awful", "It is not great."), ("", None)]
    unseen_df = spark.createDataFrame(texts, "title string, reviewtext string")
    predicted = collect_by_key(
        ratings.RatingModel.load(spark, tmp_path / "model").predict(unseen_df),
        "title",
        "predicted",
    )
    assert predicted["Awful"] < predicted[""] < predicted["Superb"]


def test_rating_predictions_have_no_label_leakage(spark):
    review_df = spark.sql("VALUES (1L, 'lid', 'good', 5d)").toDF(
        "id", "title", "reviewtext", "overall"
    )
    assert collect_rows(ratings.train_rating_model(review_df).predictions) == [
        {"id": 1, "label": 5.0, "predicted": 3.0}
    ]


def test_segments_are_compact_stable_and_ordered_by_stars(
    spark, sample_dir, sample_scores
):
    reviews_by_asin = defaultdict(list)
    for row in sample_scores:
        if row["asin"] is not None and 1 <= (row["overall"] or 0) <= 5:
            reviews_by_asin[row["asin"]].append((row["polarity"], row["overall"]))
    actual = collect_by_key(
        products.product_sentiment_segments(spark, sample_dir), "asin"
    )
    assert actual.keys() == {
        asin for asin, pairs in reviews_by_asin.items() if len(pairs) >= 5
    }
    points = np.array(
        [[row[name] for name in segments.FEATURE_COLUMNS] for row in actual.values()]
    )
    columns = (np.array(reviews_by_asin[asin]).T for asin in actual)
    expected = [
        (scores.mean(), scores.std(), (stars.mean() - 3) / 2)
        for scores, stars in columns
    ]
    assert points == approx(np.array(expected))

    labels = np.array([row["segment"] for row in actual.values()])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_segmentation_handles_fewer_distinct_points_than_segments(spark):
    scored_df = spark.range(30).selectExpr(
        "string(id % 6) AS asin", "0.5d AS polarity", "5d - id % 2 AS overall"
    )
    assert collect_by_key(segments.product_segments(scored_df), "asin", "segment") == {
        str(n): 1 - n % 2 for n in range(6)
    }


def test_recurring_topics_are_detected_in_large_vocabulary(spark, tmp_path):
    rare_terms = [
        "q" + "".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=3)
    ]
    texts = [
        (f"P{i % 50}", f"The {word} is bad.") for i, word in enumerate(rare_terms * 2)
    ]
    texts += [(f"G{i % 2}", "The gasket is bad.") for i in range(500)]
    texts += [("T", f"The thermostat {word} is bad.") for word in rare_terms[:400]]
    texts += [("V", "The tv is bad."), ("V", "電池 is bad."), ("V", "It is bad.")]
    rows = [
        samples.make_review(i, text, asin=asin) for i, (asin, text) in enumerate(texts)
    ]
    actual = collect_rows(
        products.complaint_topics(
            spark, samples.write_tables(tmp_path, {"reviews": rows})
        )
    )

    def get_topics(asin: str) -> list[tuple]:
        return sorted(
            (row["topic_terms"], row["n_sentences"])
            for row in actual
            if row["asin"] == asin
        )

    assert len({row["topic"] for row in actual}) == len(rare_terms) + 5 > 5_000
    assert (get_topics("G0"), get_topics("T")) == (
        [(["gasket"], 250)],
        [(["thermostat"], 400)],
    )
    assert get_topics("V") == [([], 1), (["tv"], 1), (["電池"], 1)]
    assert {
        row["asin"]
        for row in actual
        if row["topic"] in (0, 1) and row["recurrence"] > 10
    } == {"G0", "G1", "T"}
    assert [row["example"] for row in actual if row["topic"] == -1] == ["It is bad."]


def test_topics_separate_synthetic_complaints_by_category(spark, tmp_path):
    rng = random.Random(3)
    parts = {
        "kettle": ["lid", "spout", "handle", "filter"],
        "radio": ["battery", "cable", "dial", "speaker"],
    }
    rows = []
    for i in range(600):
        category = rng.choice(list(parts))
        text = "The {} and the {} are bad. The box is good.".format(
            *rng.sample(parts[category], 2)
        )
        rows.append(samples.make_review(i, text, asin=f"{category} {i % 20}"))
    actual = collect_rows(
        products.complaint_topics(
            spark, samples.write_tables(tmp_path, {"reviews": rows})
        )
    )

    assert sum(row["n_sentences"] for row in actual) == 600
    assert sum(row["share"] for row in actual) == approx(40)
    for row in actual:
        assert row["topic_terms"][0] in parts[row["asin"].split()[0]]
        assert row["mean_score"] < 0 and row["example"].endswith("bad.")


@pytest.mark.parametrize(
    "query",
    [
        lexicon.learn_lexicon_from_ratings,
        evaluation.predict_ratings_from_text,
        evaluation.tune_rule_constants,
        products.product_sentiment_segments,
    ],
)
def test_model_is_independent_of_partitioning(spark, data_root, tmp_path, query):
    original = Corpus(spark, data_root / "sf0.001")
    shuffled = Corpus(spark, tmp_path)
    shuffled.create(DICTIONARY_LINES, original.read(DICTIONARY_LINES))
    shuffled.create(
        REVIEWS,
        original.read(REVIEWS)
        .repartition(11, "title")
        .sortWithinPartitions("reviewtime"),
    )
    expected = collect_rows(query(spark, original.path))
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert expected
        assert_same_rows(
            collect_rows(query(spark, shuffled.path)), expected, tolerance=1e-6
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
