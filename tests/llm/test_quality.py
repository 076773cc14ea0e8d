"""Tests for text statistics (against plain Python), the MCD estimator (against NumPy) and quality filtering."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm import samples
from undertone.llm import quality
from undertone.llm.mcd import McdEstimator, chi_square_quantile
from undertone.llm.text_statistics import text_statistics
from undertone.plans.reuse import stage


def compute_base_statistics(doc_id: int | None, text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_base_statistics_match_reference_and_tiny_corpus_skips_outlier_detection(spark):
    rng, fragments = random.Random(4), ["a ", "b ", "a ", "b\n", "#\r\n", " \n"]
    rows = samples.make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=3 * n))) for n in range(60)
    ]
    quality_df = quality.assess_quality(samples.make_documents_df(spark, rows))
    expected = [compute_base_statistics(*row) for row in rows]
    assert_same_rows(collect_rows(quality_df.select(*expected[0])), expected)
    assert quality_df.filter("kept = base_failed OR distance IS NOT NULL").isEmpty()


def test_counts_characters_by_unicode_category(spark):
    def compute_expected_counts(text: str) -> dict:
        categories = [
            unicodedata.category(character)
            for character in re.sub(r"[\x20\x09-\x0D]", "", text)
        ]
        return {
            "n_capitals": categories.count("Lu"),
            "n_non_letters": sum(category[0] not in "LM" for category in categories),
        }

    edge_case_texts = [text or "" for text in samples.EDGE_CASE_TEXTS]
    texts_df = spark.createDataFrame(
        [(text,) for text in edge_case_texts], "text string"
    )
    counts_df = texts_df.select(text_statistics(texts_df.text).alias("all")).select(
        "all.n_capitals", "all.n_non_letters"
    )
    assert collect_rows(counts_df) == list(
        map(compute_expected_counts, edge_case_texts)
    )


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 7, 16.013)],
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 80, 0], [80, 100, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([5, -5, 2], covariance, 4_000)
    # These outliers are not extreme in either coordinate; they only violate the correlation.
    outliers = rng.normal([30, -30, 2], [1, 1, 0], (1_300, 3))
    rows = [("clean", x) for x in inliers.tolist()] + [
        ("mixed", x) for x in np.vstack([inliers, outliers]).tolist()
    ]
    vectors_df = stage(
        spark.createDataFrame(rows, "group string, vector array<double>")
    )
    models = collect_by_key(
        McdEstimator(3, tolerance=1e-3).fit(vectors_df), "group", "model"
    )

    for model in models.values():
        assert model["center"] == pytest.approx([5, -5, 2], abs=1)
        assert model["log_det"] == pytest.approx(
            -np.linalg.slogdet(np.reshape(model["precision"], (3, 3)))[1]
        )
    estimated_covariance = np.linalg.inv(
        np.reshape(models["clean"]["precision"], (3, 3))
    )
    assert estimated_covariance == pytest.approx(
        covariance + np.eye(3), rel=0.15, abs=1e-6
    )
    deviations = outliers - models["mixed"]["center"]
    assert (
        deviations @ np.reshape(models["mixed"]["precision"], (3, 3)) * deviations
    ).sum(axis=1).min() > 20


@pytest.mark.usefixtures("no_broadcast")
def test_filters_low_quality_documents_relative_to_their_group(spark):
    rng = random.Random(5)
    vocabulary = samples.generate_vocabulary(rng)
    to_all_caps = lambda text: text.upper().replace(" ", "!! ")
    to_table = lambda text: text.replace(" ", " | ")

    def generate_docs(
        n: int, lang: str | None, source: str | None, transform=str
    ) -> list[tuple]:
        return [
            (
                transform(samples.generate_text(rng, vocabulary, rng.randint(4, 20))),
                lang,
                source,
            )
            for _ in range(n)
        ]

    good_docs = [
        *generate_docs(150, "en", "web"),
        *generate_docs(110, "en", "tables", to_table),
        *generate_docs(200, "en", None),
    ]
    good_docs += [*generate_docs(5, "en", "small"), *generate_docs(3, None, None)]
    bad_docs = [
        *generate_docs(15, "en", "web", to_table),
        *generate_docs(10, "en", "web", to_all_caps),
        *generate_docs(2, None, None, to_all_caps),
    ]
    bad_docs += generate_docs(1, "en", "web", to_all_caps) * 400 + [
        (None, "en", "web"),
        ("too short", "en", "web"),
    ]
    # IDs overlap between the good and bad documents, and each set has one null ID.
    rows = [
        (doc_id or None, *row)
        for docs in (good_docs, bad_docs)
        for doc_id, row in enumerate(docs)
    ]
    filtered_df = quality.filter_by_quality(
        stage(samples.make_documents_df(spark, rows))
    )
    assert_same_rows(
        collect_rows(filtered_df),
        collect_rows(samples.make_documents_df(spark, rows[: len(good_docs)])),
    )


def test_frequency_weights_are_equivalent_to_repeated_rows(spark):
    rng = np.random.default_rng(1)
    weighted_points = [
        (x, 9 if x[0] > 0 else 1) for x in rng.normal(0, 10, (200, 2)).round().tolist()
    ]
    rows = [("counted", x, n) for x, n in weighted_points] + [
        ("repeated", x, 1) for x, n in weighted_points for _ in range(n)
    ]
    vectors_df = stage(
        spark.createDataFrame(rows, "group string, vector array<double>, n bigint")
    )
    models = collect_by_key(
        McdEstimator(2).fit(vectors_df, frequency="n"), "group", "model"
    )
    for name, value in models["repeated"].items():
        assert models["counted"][name] == pytest.approx(value)


def test_distinct_texts_with_equal_statistics_are_counted_separately(spark):
    rng = random.Random(7)
    vocabulary = samples.generate_vocabulary(rng)
    word_lists = [samples.generate_text(rng, vocabulary).split() for _ in range(10)]
    good_texts = [
        " ".join(rng.sample(words, len(words)))
        for words in word_lists
        for _ in range(100)
    ]

    # Synthetic corrupted texts are an eighth of the corpus, but vary enough to have most of the distinct statistics.
    def generate_corrupted_text() -> str:
        corruption_rate = rng.uniform(0.3, 1)
        words = samples.generate_text(rng, vocabulary).split()
        return " ".join(
            f"{word.upper()}#|" if rng.random() < corruption_rate else word
            for word in words
        )

    rows = list(
        enumerate([*good_texts, *(generate_corrupted_text() for _ in range(140))])
    )
    kept_by_id = collect_by_key(
        quality.assess_quality(stage(samples.make_documents_df(spark, rows))),
        "doc_id",
        "kept",
    )
    assert Counter(
        (doc_id < len(good_texts), is_kept) for doc_id, is_kept in kept_by_id.items()
    ) == {
        (True, True): 1_000,
        (False, False): 140,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert quality.assess_quality(no_docs).collect() == []
