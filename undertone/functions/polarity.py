"""Row-level sentiment scoring for texts and reviews.

Each sentence goes through three steps. Each step yields a struct of the "!" and "?" counts plus its own output:

1. a *prepared* sentence has ``tokens``;
2. a *parsed* sentence has ``hits``, which depend on the lexicon;
3. a *weighted* sentence has ``n_hits`` and their ``net`` valence, the only field that depends on the weights.

A text is an array of sentences, and a review is an array of two texts: title and body. Regular scoring runs all steps
in one pass. Experiments reuse the output of one step and rerun only the remaining ones.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, get, size, struct, transform, try_divide

from undertone.functions import text, valence
from undertone.functions.dictionaries import Dictionaries
from undertone.functions.expressions import array_sum, if_else, let, let_all
from undertone.functions.hits import find_hits
from undertone.functions.valence import AnyWeights


class _PreparedSentence(NamedTuple):
    """A prepared sentence passed directly to the next step, avoiding an intermediate struct."""

    tokens: Column
    n_exclamations: Column
    n_questions: Column


Sentence = Column | _PreparedSentence
Step = Callable[[Sentence], Column]


def keep_tokens(sentence: Sentence) -> Column:
    """Return a prepared sentence as a struct, without further processing."""
    return _with_punctuation_counts(sentence, tokens=sentence.tokens)


def read(dictionaries: Dictionaries) -> Step:
    """Return a step that parses a prepared sentence into hits."""
    return lambda sentence: _with_punctuation_counts(
        sentence, hits=find_hits(sentence.tokens, dictionaries)
    )


def make_weighting_step(weights: AnyWeights) -> Step:
    """Return a step that applies the weights to a parsed sentence."""
    return lambda sentence: _build_weighted_sentence(sentence, sentence.hits, weights)


def make_parse_and_weight_step(dictionaries: Dictionaries, weights: AnyWeights) -> Step:
    """Return a step that combines parsing and weighting without an intermediate struct."""

    def parse_and_weight(sentence: Sentence) -> Column:
        return let(
            find_hits(sentence.tokens, dictionaries),
            lambda hits: _build_weighted_sentence(sentence, hits, weights),
        )

    return parse_and_weight


def prepare_text(
    content: Column, dictionaries: Dictionaries, next_step: Step = keep_tokens
) -> Column:
    """Split a text into sentences, prepare each one and pass it to ``next_step``."""

    def prepare(masked: Column) -> Column:
        punctuation_counts = text.count_character(masked, "!"), text.count_character(
            masked, "?"
        )
        return let(
            text.scoring_tokens(masked, dictionaries),
            lambda tokens: next_step(_PreparedSentence(tokens, *punctuation_counts)),
        )

    return transform(
        text.sentences(content),
        lambda sentence: let(text.mask_emoticons(sentence, dictionaries), prepare),
    )


def prepare_review(
    title: Column,
    body: Column,
    dictionaries: Dictionaries,
    next_step: Step = keep_tokens,
) -> Column:
    """Apply :func:`prepare_text` to a review's title and body."""
    return transform(
        array(title, body),
        lambda content: prepare_text(content, dictionaries, next_step),
    )


def apply_review_step(review: Column, step: Step) -> Column:
    """Apply a step to every sentence in a review."""
    return transform(review, lambda sentences: transform(sentences, step))


def sentence_score(sentence: Column, weights: AnyWeights) -> Column:
    """Return the score of a weighted sentence."""
    return _compute_score(
        sentence.net, sentence.n_exclamations, sentence.n_questions, weights
    )


def sentence_scores(weighted_text: Column, weights: AnyWeights) -> Column:
    """Return the score of each sentence in a text."""
    return transform(weighted_text, lambda sentence: sentence_score(sentence, weights))


def body_score(weighted_text: Column, weights: AnyWeights) -> Column:
    """Return the mean score of all sentences, including neutral ones, or null if there are no sentences."""
    return try_divide(
        array_sum(sentence_scores(weighted_text, weights)), size(weighted_text)
    )


def title_score(weighted_text: Column, weights: AnyWeights) -> Column:
    """Return the first sentence's score, amplified by the whole title's punctuation, or null if it has no sentences."""
    punctuation_counts = array_sum(weighted_text.n_exclamations, 0), array_sum(
        weighted_text.n_questions, 0
    )
    return _compute_score(get(weighted_text, 0).net, *punctuation_counts, weights)


def review_scores(weighted_review: Column, weights: AnyWeights) -> Column:
    """Return a struct of a review's ``title_score``, ``body_score`` and their mean, ``polarity``."""

    def combine(title: Column, body: Column) -> Column:
        return struct(
            title.alias("title_score"),
            body.alias("body_score"),
            ((title + body) / 2).alias("polarity"),
        )

    return let(
        weighted_review,
        lambda texts: let_all(
            [title_score(texts[0], weights), body_score(texts[1], weights)], combine
        ),
    )


def _compute_score(
    net: Column, n_exclamations: Column, n_questions: Column, weights: AnyWeights
) -> Column:
    total = valence.sentence_total(
        net, valence.amplifier(n_exclamations, n_questions), weights
    )
    return if_else(net == 0.0, 0.0, valence.normalize(total, weights))


def _build_weighted_sentence(
    sentence: Sentence, hits: Column, weights: AnyWeights
) -> Column:
    return _with_punctuation_counts(
        sentence, net=valence.net_valence(hits, weights), n_hits=size(hits)
    )


def _with_punctuation_counts(sentence: Sentence, **fields: Column) -> Column:
    fields.update(
        n_exclamations=sentence.n_exclamations, n_questions=sentence.n_questions
    )
    return struct(*(value.alias(name) for name, value in fields.items()))
