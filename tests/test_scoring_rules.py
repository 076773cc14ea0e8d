"""Test the scoring rules against hand-calculated sentence totals."""

import math
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import samples
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    collect_sql_rows,
)
from undertone import Dictionaries, Weights, score_reviews, score_texts, with_polarity
from undertone.operators import sentences
from undertone.operators.scoring import score_with_emoticons
from undertone.queries import scoring as queries

ALL_CAPS_BOOSTER = 0.293 + 0.733

EXPECTED_TOTALS = {
    "Its handle feels good.": 1.9,
    "Our great, okay, or best kettle.": 3.1 + 0.9 + 3.2,
    "One really great, okay, or best kettle.": (3.1 + 0.293)
    + (0.9 + 0.293 * 0.95)
    + 3.2,
    "pours REALLY GREAT, okay": (3.1 + 0.733 + ALL_CAPS_BOOSTER)
    + (0.9 + ALL_CAPS_BOOSTER * 0.95),
    "very much a good lid": 1.9 + 0.293 * 0.9,
    "Its dial seems not great, okay, nor honest.": (3.1 + 0.9 + 2.3) * -0.74,
    "Mine doesn't smell horrible.": -2.5 * -0.74,
    "I cannot love it": 3.2 * -0.74,
    "Good spout but a never great seal.": 1.9 * 0.5 + 3.1 * -0.74 * 1.5,
    "Hinge WORTHLESS!": -1.9 - 0.733 - 0.292,
    "Tastes slightly bad!": -2.5 + 0.293 - 0.292,
    "Reception never got good.": 1.9 * -0.74,
    "Not even half good.": 1.9 * -0.74,
    "Not one bit of good.": 1.9,
    "Bought without much doubt: best toaster.": -1.5 * -0.74 + 3.2,
    # Modifiers and negation are applied sequentially, nearest first.
    "It isn't very good.": (1.9 + 0.293) * -0.74,
    "It is really not good.": 1.9 * -0.74 - 0.293 * 0.95,
    # "So" and "this" boost a word (twice after "never") and suppress a negator three tokens back.
    "Toast never tasted this good!": 1.9 * 1.25 + 0.292,
    "It was never so good.": (1.9 + 0.293) * 1.25 * 1.25,
    "this good": 1.9,
    # A negator that is also a sentiment word does not negate.
    "no good": -1.2 + 1.9,
    "Is it good?": 1.9,
    "Is it good??": 1.9 + 2 * 0.18,
    "Why is it so bad????": (-2.5 - 0.293) * 1.25 - 0.96,
    # The caps boost is skipped when every word is uppercase, and at most four exclamation marks count.
    "GREAT LID!!!!!": 3.1 + 4 * 0.292,
    "a PLAIN lid": -0.733,
    "good, worthless!!!": 0,
    # Emoticons are neutral, even if they are also sentiment words, and their punctuation is ignored.
    "Arrived :) on Monday :D too!": 0,
    "nice good (!?)": 1.9,
    "nice, but okay": 1.8 * 0.5 + 0.9 * 1.5,
    "good good but good": 1.9 * 0.5 * 2 + 1.9 * 1.5,
    "not , ; , ; , ; good": 1.9 * -0.74,
    # A multi-word dictionary entry never matches a token.
    "Brews kind of good tea.": 1.9,
    # A word listed as both a modifier and a sentiment word is a modifier only on an exact case match.
    "greatly": 0,
    "Greatly": 1.0,
    # Slang matching is case-sensitive, and the expansion is not tokenized again.
    "imho it is great": 2.3 + 3.1,
    "IMHO it is great": 3.1,
    "gr8": 0,
    "good bt bad": 1.9 * 0.5 - 2.5 * 1.5,
}


def normalize_score(total: float, alpha: float = 15) -> float:
    return total / math.sqrt(total * total + alpha)


def collect_text_scores(spark, texts, dictionaries, **options) -> dict:
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return collect_by_key(
        score_texts(texts_df, "text", dictionaries, **options), "text", "score"
    )


def reviews(spark, *pairs):
    rows = [(i, title, text, 0.5) for i, (title, text) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "id bigint, title string, reviewtext string, polarity double"
    )


@pytest.fixture(scope="module")
def scores(spark, dictionaries):
    return collect_text_scores(spark, EXPECTED_TOTALS, dictionaries)


@pytest.mark.parametrize("sentence", EXPECTED_TOTALS)
def test_sentence_score(scores, sentence):
    assert scores[sentence] == approx(
        normalize_score(EXPECTED_TOTALS[sentence]), abs=1e-9
    )


def test_polarity_averages_first_title_sentence_and_mean_body_score(
    spark, dictionaries
):
    [row] = collect_rows(
        score_reviews(
            reviews(spark, ("Okay. Bad box!", "The lid was good. It came.")),
            dictionaries,
        )
    )
    assert row["title_score"] == approx(normalize_score(0.9 + 0.292))
    assert row["body_score"] == approx(normalize_score(1.9) / 2)
    assert row["polarity"] == approx(0.257187, abs=1e-6)


def test_blank_text_clears_existing_polarity_and_neutral_text_scores_zero(
    spark, dictionaries
):
    reviews_df = reviews(
        spark, ("lid", "a lid"), (None, "good"), ("good", ""), ("good", " \t\x1f")
    )
    assert collect_by_key(
        with_polarity(reviews_df, dictionaries), "id", "polarity"
    ) == {0: 0, 1: None, 2: None, 3: None}
    assert collect_by_key(
        score_reviews(reviews_df, dictionaries), "id", "polarity"
    ) == {0: 0}


def test_emoticons_can_be_scored_but_get_no_caps_boost(spark, dictionaries):
    [row] = collect_rows(
        score_with_emoticons(reviews(spark, ("lid. :(", "it is not :D")), dictionaries)
    )
    assert (row["n_emoticons"], row["polarity"]) == (1, 0)
    assert row["emoticon_polarity"] == approx(normalize_score(2.3 * -0.74) / 2)


def test_custom_weights_override_defaults(spark, dictionaries):
    weights = Weights(
        caps_boost=1.0, modifier_step=0.5, negation_factor=-1.0, alpha=4.0
    )
    [score] = collect_text_scores(
        spark, ["not very GOOD"], dictionaries, weights=weights
    ).values()
    assert score == approx(normalize_score(-(1.9 + 1.0 + 0.5), alpha=4))


def test_scoring_requires_only_a_lexicon(spark):
    [score] = collect_text_scores(
        spark, ["it isn't good :)"], Dictionaries({"good": 2.0})
    ).values()
    assert score == approx(normalize_score(2.0 * -0.74))


def test_modifier_overrides_lexicon_only_on_exact_case_match(spark, dictionaries):
    scores = collect_text_scores(
        spark, ["Good", "good"], replace(dictionaries, modifiers={"Good": 1})
    )
    assert scores == {"Good": 0, "good": approx(normalize_score(1.9))}


def test_long_texts_are_scored_without_truncation(spark, dictionaries):
    fillers = [
        "a-" * 100_000 + "a",
        "1," * 100_000 + "1",
        "word " * 100_000,
        "(" * 100_000,
        " " * 100_000,
    ]
    scores = collect_text_scores(
        spark, [f"{filler} good" for filler in fillers], dictionaries
    )
    assert list(scores.values()) == approx([normalize_score(1.9)] * len(fillers))


def test_sentences_split_on_terminal_punctuation_before_whitespace(spark):
    expected = {
        'One. Two!\n"Three?" Four': ["One.", "Two!", '"Three?"', "Four"],
        "Ask Dr.\t\tWho, e.g. now": ["Ask Dr. Who, e.g. now"],
        "Well... maybe.Not\nyet": ["Well... maybe.Not\nyet"],
        "a. . b": ["a.", ". b"],
        " . b\x1fc ": [".", "bc"],
    }
    texts_df = spark.createDataFrame(
        [(text, text) for text in [*expected, "", " \n"]], "source string, text string"
    )
    expected_rows = [
        {"source": text, "sentence_no": i, "sentence": sentence}
        for text, parts in expected.items()
        for i, sentence in enumerate(parts)
    ]
    assert_same_rows(
        collect_rows(sentences.split_sentences(texts_df, "text")), expected_rows
    )


def test_tokenize_preserves_case_and_splits_clitics(spark):
    expected = {
        "It ISN'T Bob's": ["It", "IS", "N'T", "Bob", "'s"],
        "cannot scannot cannotn't": ["can", "not", "scannot", "can", "not", "n't"],
        "well-made w/o $3.50?!...": ["well-made", "w/o", "$", "3.50", "?!", "..."],
        "isn’t 👍🏽 𝒜n't": ["isn", "’", "t", "👍", "🏽", "𝒜", "n't"],
    }
    masked_df = spark.createDataFrame([(text,) for text in expected], "masked string")
    assert collect_by_key(sentences.tokenize(masked_df), "masked", "tokens") == expected


fragments = st.sampled_from([*samples.WORDS, *samples.SEPARATORS * 3]) | st.text(
    "aN'tT.!?,-/_1 é\"])", max_size=4
)
random_texts = st.lists(fragments, min_size=6, max_size=20).map("".join)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(texts=st.lists(random_texts, min_size=60, max_size=60))
def test_random_text_scores_match_sql(spark, tmp_path_factory, texts):
    rows = [
        samples.make_review(i, text, title=texts[i - 1].upper())
        for i, text in enumerate(texts)
    ]
    data_dir = samples.write_tables(
        tmp_path_factory.mktemp("random"), {"reviews": rows}
    )
    scored = collect_rows(queries.review_polarity(spark, data_dir))
    assert_same_rows(scored, collect_sql_rows(data_dir, "review_polarity"))
    assert all(row["polarity"] is None or -1 <= row["polarity"] <= 1 for row in scored)
