"""Test that a model trained only on document labels detects injected insults and locates their sentences."""

import math
import random

import pytest

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm import samples
from undertone.llm import toxicity
from undertone.llm.noisy_or import ToxicityScorer, ToxicityModel
from undertone.plans.reuse import stage

# Synthetic insults.
INSULTS = ["blorfhead", "BLORFING", "zwurk", "笨瓜"]
WORDS = samples.generate_vocabulary(random.Random(0))
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_document(doc_id: int) -> tuple[str, str | None]:
    """Return a document's text and its toxic sentence, if any. Every fifth document has one."""
    rng = random.Random(doc_id)
    sentences = [samples.sentence(rng, WORDS) for _ in range(rng.randint(1, 15))]
    if doc_id % 5:
        return " ".join(sentences), None
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = sentences[toxic_index].replace(
        " ", f" İ🙂 {rng.choice(INSULTS)}, ", 1
    )
    return " ".join(sentences), sentences[toxic_index]


@pytest.fixture(scope="module")
def docs(spark):
    return stage(
        samples.make_documents_df(
            spark, [(doc_id, make_document(doc_id)[0]) for doc_id in range(900)]
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 0), (10_000, 1)]
    return stage(
        spark.createDataFrame(
            [
                *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)),
                *edge_case_labels,
            ],
            LABELS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return toxicity.fit_model(docs, labels)


def test_classifies_unseen_documents_and_locates_toxic_sentences(docs, model):
    for doc_id, row in collect_by_key(
        toxicity.score_documents(docs.filter("doc_id >= 600"), model), "doc_id"
    ).items():
        text, toxic_sentence = make_document(doc_id)
        flagged_sentences = [
            text[span["start"] :][: span["length"]].strip() for span in row["sentences"]
        ]
        assert (row["predicted"], flagged_sentences) == (
            (1, [toxic_sentence]) if toxic_sentence else (0, [])
        )
    assert_same_rows(
        collect_rows(toxicity.drop_toxic(docs, model)),
        collect_rows(docs.filter("doc_id % 5 != 0")),
    )


def test_long_text_is_flagged_only_when_it_contains_an_insult(model):
    long_text = samples.generate_text(random.Random(8), WORDS, 20_000)
    scorer = ToxicityScorer(model)
    assert scorer(long_text)[0] < toxicity.THRESHOLD < scorer(f"{long_text}Zwurk")[0]


def test_combines_sentence_probabilities_with_noisy_or():
    score, spans = ToxicityScorer(ToxicityModel({" zwurk ": 1.0}, leak=0.1))(
        "Zwurk! Fine.\nzwurk, zwurk"
    )
    assert [span[:2] for span in spans] == [(0, 7), (13, 12)]
    assert score == pytest.approx(
        1 - 0.9 * math.prod(1 - probability for _, _, probability in spans)
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(docs, labels, model):
    bounded_config = toxicity.TrainingConfig(max_documents=300, max_bytes=100_000)
    first_model, second_model = (
        toxicity.fit_model(docs.repartition(n), labels, bounded_config) for n in (1, 5)
    )
    assert first_model == second_model != model


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(9)
    # Each synthetic insult appears in four documents. Including prefixes, they produce about 4,000 features.
    insults = ["".join(rng.choices("bcdfghjkmpqvwxyz", k=8)) for _ in range(600)]
    leading_words = [*insults * 4, *[""] * 9_600]
    rows = [
        (doc_id, f"{word} {samples.sentence(rng, WORDS)}")
        for doc_id, word in enumerate(leading_words)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(bool(word))) for doc_id, word in enumerate(leading_words)],
        LABELS_SCHEMA,
    )
    scorer = ToxicityScorer(
        toxicity.fit_model(samples.make_documents_df(spark, rows), labels)
    )
    assert sum(
        scorer(f"You {insult}.")[0] >= toxicity.THRESHOLD for insult in insults
    ) == len(insults)
    assert scorer(samples.generate_text(rng, WORDS, 100))[0] < toxicity.THRESHOLD


def test_scoring_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scored_rows = collect_rows(toxicity.score_documents(odd_docs, model))
    assert len(scored_rows) == len(samples.make_edge_case_rows()) and all(
        0 < row["score"] < toxicity.THRESHOLD for row in scored_rows
    )
    assert toxicity.score_documents(no_docs, model).collect() == []


def test_model_trained_without_labels_drops_no_documents(docs, labels):
    assert (
        toxicity.drop_toxic(docs, toxicity.fit_model(docs, labels.limit(0))).count()
        == docs.count()
    )


def test_preserves_sentence_offsets_in_mixed_script_text():
    sentences = [
        "İ😀 ZWÜRK.\u3000 ",
        "a.zwürk!?\n\n",
        "Zwürk。",
        "zwürk！ ",
        "\0zwürk\n ",
        "ZWÜRK",
    ]
    text = "".join(sentences)
    scorer = ToxicityScorer(ToxicityModel({" zwürk ": 1.0}, 0.01))
    assert [
        text[start : start + length] for start, length, _ in scorer(text)[1]
    ] == sentences
