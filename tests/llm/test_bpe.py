"""Tests for the BPE transducer, merge table and decoder, using the tokenizers library as the reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm import samples
from undertone.llm import bpe
from undertone.llm.merges import MergeTable
from undertone.llm.transducer import Transducer, compile_transducer
from undertone.llm.word_bpe import WordBpeTokenizer


@pytest.fixture(scope="module")
def rules(word_path):
    return WordBpeTokenizer(word_path)


def load(folder, lexicon: dict) -> Transducer:
    (folder / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(folder / "lexicon")


def test_merge_lookup_rarely_falls_back_to_binary_search(monkeypatch):
    pairs = [
        divmod(key, 1_000) for key in random.Random(0).sample(range(1_000_000), 6_000)
    ]
    merges = {pair: 1_000 + rank for rank, pair in enumerate(pairs[::2])}
    table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
    searched_keys = []
    searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: searched_keys.extend(keys) or searchsorted(array, keys),
    )
    merged = table.merge(pa.array(pairs, pa.list_(pa.int32())))
    assert merged.to_pylist() == [
        [merges[pair]] if pair in merges else list(pair) for pair in pairs
    ]
    assert 0 < len(set(searched_keys)) < len(pairs) / 10


def test_transducer_shares_common_suffixes(tmp_path):
    suffixes = {"": [], "ing": [8], "s": [9]}
    lexicon = {
        stem + suffix: [ord(stem), *ids]
        for stem in "abcde"
        for suffix, ids in suffixes.items()
    }
    # One arc per stem, four shared suffix arcs ("i", "n", "g", "s"), and end-of-word arcs from two states.
    assert load(tmp_path, lexicon).n_arcs == 5 + 4 + 2


@pytest.mark.parametrize("size", [0, 1, 300])
def test_transducer_lookup_matches_lexicon(tmp_path, size):
    rng = random.Random(size)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(2_000)}
    )
    lexicon = {
        word: rng.choices(range(3), k=rng.randint(0, 3))
        for word in rng.sample(words, size)
    }
    found_mask, ids = load(tmp_path, lexicon).look_up(pa.array(words))
    assert (
        dict(
            zip(
                pa.array(words).filter(found_mask).to_pylist(),
                ids.to_pylist(),
                strict=True,
            )
        )
        == lexicon
    )


@settings(max_examples=400, deadline=None)
@given(
    text=st.text(st.characters(codec="utf-8"))
    | st.text("aeiont!'s \n")
    | st.text("ahn", min_size=60, max_size=200)
)
def test_split_and_merge_match_reference(rules, word_tokenizer, text):
    ids = rules.merge(pa.array(rules.words(text), pa.string())).flatten().to_pylist()
    assert ids == word_tokenizer.encode(text).ids


def test_common_character_classes_match_reference(rules, word_tokenizer):
    texts = [
        f"a{character}b {character}{character} !{character}1"
        for character in map(chr, range(0x2100))
    ]
    ids = (
        rules.merge(pa.array([word for text in texts for word in rules.words(text)]))
        .flatten()
        .to_pylist()
    )
    assert ids == [
        token_id for text in texts for token_id in word_tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize("max_words", [0, 50, 100_000])
def test_encoding_is_independent_of_lexicon_size(
    odd_docs, word_path, word_tokenizer, max_words
):
    expected = [
        {"doc_id": doc_id, "ids": word_tokenizer.encode(text or "").ids}
        for doc_id, text in samples.make_edge_case_rows()
    ]
    expected = [
        {**row, "decoded": word_tokenizer.decode(row["ids"], skip_special_tokens=False)}
        for row in expected
    ]
    lexicon = bpe.build_lexicon(odd_docs, word_path, max_words=max_words)
    assert_same_rows(
        collect_rows(bpe.encode(odd_docs, word_path, lexicon, with_decoded=True)),
        expected,
    )


def test_count_words_aggregates_across_documents(odd_docs, word_path, rules):
    expected = Counter(
        word
        for _, text in samples.make_edge_case_rows()
        for word in rules.words(text or "")
    )
    assert collect_by_key(bpe.count_words(odd_docs, word_path), "word", "n") == expected


def test_decode_skips_null_and_out_of_range_ids(spark, word_path, word_tokenizer):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), word_path
    )
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {
        1: "",
        2: "",
        3: word_tokenizer.decode([320, 49407], False),
    }


def test_empty_input_returns_no_rows(no_docs, word_path):
    assert (
        bpe.encode(no_docs, word_path, bpe.build_lexicon(no_docs, word_path)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(byte_path):
    with pytest.raises(ValueError, match="word ends"):
        WordBpeTokenizer(byte_path)
