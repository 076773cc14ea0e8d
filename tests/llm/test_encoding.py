"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.samples import EDGE_CASE_TEXTS
from undertone.llm.encoding import ID_LIST_TYPE, CachingTokenizer
from undertone.llm.id_cache import IdCache
from undertone.llm.word_bpe import WordBpeTokenizer
from undertone.llm.words import WordCache, split_words
from undertone.llm.workers import slice_text_batches

TEXT_FRAGMENTS = [
    *" \n\t\r.,!?';\")*#$%&aZé7電\xa0\u2003\u3000\x85\x1f\u0301Σ",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def both(request):
    reference = request.getfixturevalue(request.param)
    return reference, CachingTokenizer(reference)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_cached_encoding_matches_full_text_encoding(both, texts):
    reference, caching_tokenizer = both
    assert caching_tokenizer.works_by_word
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        caching_tokenizer.encode(
            pa.array(["skipped", *texts], pa.string())[1:]
        ).to_pylist()
        == expected
    )


@pytest.fixture(scope="module")
def rules(word_path):
    return WordBpeTokenizer(word_path)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_fragments_yield_same_words_as_full_text(rules, texts):
    words = rules.words_of(rules.fragments(pa.array(texts, pa.string())).values)
    assert words.values.to_pylist() == [
        word for text in texts for word in rules.words(text)
    ]


def test_encoding_matches_reference_for_common_alphabets(both):
    reference, caching_tokenizer = both
    letters = [chr(code_point) for code_point in range(0x41, 0x530)]
    texts = [
        template.format(letter)
        for letter in letters
        for template in ("{0}", "The {0}{0}", "a{0} x{0}ing", "{0}\n")
    ]
    texts += ["ΟΔΟΣ Straße ДОМА İstanbul", "so" * 200, " " + "é" * 70]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert caching_tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_matches_added_token_inside_word(byte_path):
    reference = Tokenizer.from_file(str(byte_path))
    reference.add_special_tokens(["ount"])
    text = "the mountain counts"
    assert CachingTokenizer(reference).encode(pa.array([text])).to_pylist() == [
        reference.encode(text).ids
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text(byte_path):
    reference = Tokenizer.from_file(str(byte_path))
    reference.normalizer = normalizers.Strip()
    caching_tokenizer = CachingTokenizer(reference)
    assert not caching_tokenizer.works_by_word
    assert caching_tokenizer.encode(pa.array([" a b "])).to_pylist() == [
        reference.encode(" a b ").ids
    ]


@pytest.mark.parametrize("at_marks", [False, True])
def test_split_words_is_lossless(at_marks):
    words_per_text = split_words(
        pa.array(EDGE_CASE_TEXTS[1:]), at_marks=at_marks
    ).to_pylist()
    assert ["".join(words) for words in words_per_text] == EDGE_CASE_TEXTS[1:]


def test_full_word_cache_evicts_rare_words_and_stays_correct():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(map(len, words), pa.int32()),
        max_bytes=300,
    )
    for size in [*range(1, 60), 30]:
        assert cache(pa.array(["common", "x" * size, "common"])).to_pylist() == [
            6,
            size,
            6,
        ]
    assert (misses.count("common"), misses.count("x" * 30)) == (1, 2)


@pytest.mark.parametrize("max_words", [5, 1000])
def test_id_cache_distinguishes_words_with_common_prefix(max_words):
    misses = []

    def encode_as_bytes(words):
        misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    cache = IdCache(encode_as_bytes, max_words)
    words = [
        "a" * size + suffix
        for size in range(20)
        for suffix in ("", "b", "\0", "\x0f", "\x10", "é")
    ]
    for batch in (words * 2, [], words[::-1], [""]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            list(word.encode()) for word in batch
        ]
    assert misses.count("aab") == (2 if max_words < len(words) else 1)


def test_batch_slicing_keeps_all_rows_and_bounds_text_size():
    sizes = [0, 3 << 20, 3 << 20, 9 << 20, 0, 1]
    slices = slice_text_batches(
        [pa.record_batch({"text": ["x" * size for size in sizes]})]
    )
    assert [len(batch) for batch in slices] == [3, 1, 2]
