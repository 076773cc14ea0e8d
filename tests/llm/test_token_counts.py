"""Compare token counts with the Hugging Face Tokenizers and SentencePiece unigram models."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm import samples
from undertone.llm.encoding import resolve_tokenizer_path
from undertone.llm.queries import PIECE_TOKENIZER
from undertone.llm.token_counts import ViterbiCounter, count_tokens, get_piece_scores

# Appending these bytes to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_TOKENIZER)


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback),
    ]
    return Unigram(
        [
            *((piece, min(scores.values())) for piece in reserved_pieces),
            *scores.items(),
        ],
        0,
        byte_fallback,
    )


def test_breaks_score_ties_by_longest_last_piece():
    scores = {"a": -1, "b": -1, "c": -1, "d": -1, "abc": -3, "cd": -2}
    # "abc d" ties with "a b cd" and has fewer pieces, but loses because its last piece starts later.
    assert ViterbiCounter(scores, byte_fallback=False).count("abcd") == 3
    assert len(build_reference_model(scores, False).tokenize("abcd")) == 3


@settings(max_examples=400, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("ab é", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    texts=st.lists(st.text("aab  é電", max_size=20), max_size=4),
    byte_fallback=st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_model(
    scores, texts, byte_fallback
):
    reference_model = build_reference_model(scores, byte_fallback)
    counts = ViterbiCounter(scores, byte_fallback=byte_fallback).count_all(texts)
    assert counts.tolist() == [len(reference_model.tokenize(text)) for text in texts]


def test_counts_full_text_of_every_row(odd_docs, model_path):
    processor = SentencePieceProcessor(model_file=str(model_path))
    reference_model = build_reference_model(
        get_piece_scores(processor), byte_fallback=True
    )
    normalized_rows = (
        (doc_id, processor.normalize(text or "").replace("▁", " "))
        for doc_id, text in samples.make_edge_case_rows()
    )
    expected = Counter(
        (doc_id, len(reference_model.tokenize(text)))
        for doc_id, text in normalized_rows
    )
    assert Counter(map(tuple, count_tokens(odd_docs, model_path).collect())) == expected


def test_sentence_token_counts_match_sentencepiece(model_path):
    processor = SentencePieceProcessor(
        model_proto=model_path.read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    counter = ViterbiCounter(get_piece_scores(processor), byte_fallback=True)
    rng = random.Random(2)
    words = samples.generate_vocabulary(rng)
    for text in (samples.sentence(rng, words) for _ in range(200)):
        assert counter.count(f" {text}") == len(processor.encode(text))


def test_empty_input_returns_no_counts(no_docs, model_path):
    assert count_tokens(no_docs, model_path).collect() == []
