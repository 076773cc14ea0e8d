"""Analytic queries on a few made-up rows whose results are worked out by hand."""

from datetime import date, datetime, timezone
from math import sqrt

import pytest

from tests import samples
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from undertone.queries import documents, evaluation, lexicon, products

# A review whose title and text are one of these words has that polarity.
WORD_BY_SCORE = {
    0.6: "super",
    0.2: "fine",
    0.0: "plain",
    -0.2: "poor",
    -0.6: "awful",
    None: None,
}


def valence(score: float) -> float:
    return score * sqrt(15 / (1 - score**2))


@pytest.fixture
def run(spark, tmp_path):
    entries = [
        ("lexicon", f"{word}\t{valence(score)}")
        for score, word in WORD_BY_SCORE.items()
        if word
    ]
    entries += [
        ("emoticons", ":)\t1"),
        ("modifiers", "very\t+"),
        ("slang", "ok;fine"),
        ("negators", "not"),
    ]
    lines = [
        {"line_no": no, "file_name": name, "line_text": line}
        for no, (name, line) in enumerate(entries)
    ]
    return lambda query, **tables: query(
        spark, samples.write_tables(tmp_path, {"dictionary_lines": lines, **tables})
    )


def reviews(columns: str, *rows: tuple) -> list[dict]:
    """Reviews from rows of a polarity and the named columns."""
    return [
        samples.make_review(
            number,
            WORD_BY_SCORE[score],
            title=WORD_BY_SCORE[score],
            **dict(zip(columns.split(), values)),
        )
        for number, (score, *values) in enumerate(rows)
    ]


def review_docs(fields: str, *rows: tuple) -> list[dict]:
    texts = (
        dict.fromkeys(("summary", "reviewText"), WORD_BY_SCORE[score])
        for score, *_ in rows
    )
    return samples.make_collection(
        [text | dict(zip(fields.split(), row[1:])) for text, row in zip(texts, rows)]
    )


def month_start_epoch(number: int) -> int:
    return int(datetime(2020, number, 1, tzinfo=timezone.utc).timestamp())


def assert_rows(result, *expected: tuple) -> None:
    assert_same_rows(
        collect_rows(result),
        [dict(zip(result.columns, row, strict=True)) for row in expected],
    )


def test_the_recent_mean_spans_calendar_months_and_weights_reviews(run):
    dated = [
        (0.6, month_start_epoch(1)),
        (0.2, month_start_epoch(2) - 1),
        (-0.2, month_start_epoch(3)),
        (-0.6, month_start_epoch(4)),
        (0.2, month_start_epoch(8)),
    ]
    rows = reviews(
        "reviewtime asin",
        *dated,
        (0.6, None),
        (None, month_start_epoch(5)),
        (0.6, month_start_epoch(1), None),
        (0.2, 0, "B"),
    )
    assert_rows(
        run(products.product_monthly_trend, reviews=rows),
        ("A", date(2020, 1, 1), 2, 0.4, 0.4, 0.4),
        ("A", date(2020, 3, 1), 1, -0.2, 0.2, 0.2),
        ("A", date(2020, 4, 1), 1, -0.6, -0.4, 0.0),
        ("A", date(2020, 8, 1), 1, 0.2, 0.2, 0.04),
        ("B", date(1970, 1, 1), 1, 0.2, 0.2, 0.2),
    )


def test_the_strongest_shift_wins_and_the_earliest_of_equals(run):
    tied = [
        (0.6, month_start_epoch(1), "A"),
        (0.0, month_start_epoch(3), "A"),
        (0.6, month_start_epoch(6), "A"),
    ] * 5
    late = [
        (0.6, month_start_epoch(1), "B"),
        (0.2, month_start_epoch(2), "B"),
        (-0.6, month_start_epoch(9), "B"),
    ] * 5
    few = (
        [(0.6, month_start_epoch(1), "C")] * 4
        + [(-0.6, month_start_epoch(2), "C")] * 9
        + [(0.6, None, "C")]
    )
    assert_rows(
        run(
            products.product_sentiment_shifts,
            reviews=reviews("reviewtime asin", *tied, *late, *few),
        ),
        ("A", date(2020, 3, 1), 5, 10, 0.6, 0.3),
        ("B", date(2020, 9, 1), 10, 5, 0.4, -0.6),
    )


def test_a_product_counts_once_in_each_category_above_it(run):
    paths = [
        ("A", [["Home", "Pans"], ["Home", "Pots"]]),
        ("A", [["Later"]]),
        ("B", [["Home"], ["Odd", 1], []]),
    ]
    catalogue = samples.make_collection(
        [
            {"asin": asin, "categories": some}
            for asin, some in [*paths, ("C", [["Toys"]])]
        ]
    )
    docs = review_docs(
        "asin", (0.6, "A"), (0.2, "A"), (-0.2, "B"), (None, "C"), (0.6, None)
    )
    assert_rows(
        run(documents.category_sentiment, review_docs=docs, product_docs=catalogue),
        (1, "Home", 2, 3, 0.2),
        (2, "Home > Pans", 1, 2, 0.4),
        (2, "Home > Pots", 1, 2, 0.4),
        (1, "Toys", 1, 0, None),
    )


def test_brands_are_averaged_by_review_and_by_product(run):
    brands = [
        ("A", " Acme"),
        ("C", "ACME "),
        ("B", "acme"),
        ("B", "Later"),
        ("D", "acme"),
        ("E", " "),
        ("F", None),
    ]
    catalogue = samples.make_collection(
        [{"asin": asin, "brand": brand} for asin, brand in brands]
    )
    docs = review_docs(
        "asin", *[(0.6, "A")] * 3, (-0.6, "B"), (-0.6, "C"), (0.2, "E"), (0.2, "F")
    )
    found = run(documents.brand_sentiment, review_docs=docs, product_docs=catalogue)
    assert_rows(found, ("acme", 3, 5, 0.12, -0.2, "B"))


def test_reviewers_are_compared_with_others_on_the_same_products(run):
    first = [
        (0.6, "U", "A", 5, "01 2, 2020"),
        (0.2, "U", "A", 9, "02 30, 2019"),
        (-0.2, "U", "B", 2, "03 4, 2020"),
    ]
    others = [
        (-0.6, "V", "A"),
        (0.2, "W", "A"),
        (0.2, "X", "C"),
        (0.6, None, "B"),
        (0.6, "X", None),
    ]
    docs = review_docs("reviewerID asin overall reviewTime", *first, *others)
    assert_rows(
        run(documents.reviewer_profiles, review_docs=docs),
        ("U", 3, 2, date(2020, 1, 2), date(2020, 3, 4), 3.5, 0.2, -0.2),
        ("V", 1, 1, None, None, None, -0.6, 1 / 3),
        ("W", 1, 1, None, None, None, 0.2, 0.2 / 3),
        ("X", 1, 1, None, None, None, 0.2, None),
    )


def test_tied_values_share_their_rank(run):
    rows = reviews(
        "overall",
        (0.6, 5.0),
        (0.2, 5.0),
        (0.2, 2.0),
        (-0.6, 1.0),
        (-0.6, None),
        (-0.6, 6.0),
    )
    # Centred, the ranks are (1.5, 0, 0, -1.5) and (1, 1, -0.5, -1.5). Three pairs are in order and one is tied.
    assert_rows(
        run(evaluation.rank_correlation, reviews=rows), (4, 3.75 / 4.5, 3.5 / 4)
    )


def test_quartiles_are_interpolated_within_whole_stars(run):
    rows = reviews(
        "overall",
        (-0.6, 4.0),
        (0.2, 4.9),
        (0.2, 4.0),
        (0.6, 4.5),
        (-0.2, 1.0),
        (0.6, 0.9),
        (0.6, None),
    )
    assert_rows(
        run(evaluation.polarity_by_stars, reviews=rows),
        (1, 1, -0.2, None, -0.2, -0.2, -0.2),
        (4, 4, 0.1, sqrt(0.76 / 3), 0.0, 0.2, 0.3),
    )


def test_each_rule_changes_only_the_review_that_uses_it(run):
    fine = valence(0.2)
    cases = {
        "no_slang": ("ok", fine, 0),
        "no_capitals": ("is FINE", fine + 0.733, fine),
        "no_modifiers": ("very fine", fine + 0.293, fine),
        "no_negation": ("not fine", fine * -0.74, fine),
        "no_contrast": ("but fine", fine * 1.5, fine),
        "no_punctuation": ("fine!", fine + 0.292, fine),
    }
    rows = [
        samples.make_review(number, text, title=text)
        for number, (text, _, _) in enumerate(cases.values())
    ]

    def mean_without(rule: str) -> float:
        totals = [off if name == rule else on for name, (_, on, off) in cases.items()]
        return sum(total / sqrt(total**2 + 15) for total in totals) / 6

    expected = [
        (name, int(name != "full"), mean_without(name), None)
        for name in ["full", *cases]
    ]
    assert_rows(
        run(evaluation.rule_ablation, reviews=[*rows, samples.make_review(9, None)]),
        *expected,
    )


def test_unlisted_words_lean_by_their_ratings(run):
    texts = [("Sturdy sturdy lid, fine", 5.0), ("not very rickety lid 7", 1.0)] * 10
    texts += [("rare", 5.0), ("rare", 1.0)] * 4 + [("sturdy", None), ("", 1.0)]
    rows = [
        samples.make_review(number, text, overall=stars)
        for number, (text, stars) in enumerate(texts)
    ]
    # The ratings have the mean 3 and the deviation 2, so ten reviews at either end give z = 3.16.
    expected = [
        ("sturdy", 10, 5.0, "positive"),
        ("rickety", 10, 1.0, "negative"),
        ("lid", 20, 3.0, "none"),
    ]
    assert_rows(run(lexicon.lexicon_gaps, reviews=rows), *expected)


def test_few_reviews_are_pulled_towards_the_typical_product(run):
    rows = reviews("asin", (0.6, "A"), *[(-0.2, "B")] * 5, (0.6, None), (None, "C"))
    assert_rows(
        run(products.shrunken_product_scores, reviews=rows),
        ("A", 1, 0.6, 1.6 / 6),
        ("B", 5, -0.2, 0.0),
    )


def test_stored_averages_are_audited(run):
    stored = {
        "right": 0.4000001,
        "outdated": 0.41,
        "missing": None,
        "unfounded": 0.0,
        "unreviewed": None,
    }
    rows = reviews(
        "asin",
        *((score, asin) for score in (0.6, 0.2) for asin in list(stored)[:3]),
        (None, "unfounded"),
    )
    catalogue = [
        {"id": asin, "polarityavg": average} for asin, average in stored.items()
    ]
    found = collect_by_key(
        run(products.stale_product_averages, reviews=rows, products=catalogue),
        "id",
        "problem",
    )
    assert found == {name: name for name in ("outdated", "missing", "unfounded")}


def test_each_helpful_vote_counts_as_one_more_review(run):
    docs = review_docs(
        "asin helpful",
        (0.6, "A", [3, 9]),
        (-0.6, "A", [-2, 0]),
        (0.2, "A", ["7", 7]),
        (0.0, "A"),
    )
    assert_rows(
        run(documents.helpfulness_weighted_scores, review_docs=docs),
        ("A", 4, 1, 0.05, 2 / 7),
    )
