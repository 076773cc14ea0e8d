"""Tests that packing into power-of-two chunks preserves every document's token IDs."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import samples
from undertone.llm import packing, queries
from undertone.plans.reuse import stage


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = packing.compute_power_of_two_chunks(
        np.array([1, 8, 21, 7]), max_length=8
    )
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


def test_buckets_store_each_token_once_with_unique_sequence_ids(
    odd_docs, word_path, word_tokenizer, tmp_path
):
    chunks_df = packing.chunk_documents(odd_docs, word_path, end_id=2, max_length=256)
    buckets_df = packing.write_buckets(chunks_df, str(tmp_path / "buckets"))
    expected = []
    for doc_id, text in samples.make_edge_case_rows():
        ids = [*word_tokenizer.encode(text or "").ids, 2]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            chunk_metadata = {
                "doc_id": doc_id,
                "start": start,
                "length": length,
                "doc_tokens": len(ids),
            }
            expected.append({**chunk_metadata, "ids": ids[start : start + length]})
            start += length
    actual = [
        {**row, "ids": np.frombuffer(row["ids"], "<u4").tolist()}
        for row in collect_rows(buckets_df)
    ]
    assert_same_rows(actual, expected)
    assert len(list((tmp_path / "buckets").glob("length=*"))) == 9

    sequences = collect_rows(packing.assign_sequence_ids(buckets_df, batch_tokens=512))
    assert len({row["sequence_id"] for row in sequences}) == len(expected)
    batch_sizes = Counter((row["length"], row["batch_no"]) for row in sequences)
    for (length, batch_no), size in batch_sizes.items():
        assert size * length == 512 or (
            size * length < 512 and (length, batch_no + 1) not in batch_sizes
        )
    assert_same_rows(
        collect_rows(
            packing.assign_sequence_ids(buckets_df.repartition(5), batch_tokens=512)
        ),
        sequences,
    )


def test_assign_sequence_ids_hashes_each_chunk_once_regardless_of_range_count(
    spark, capsys
):
    chunks_df = stage(
        spark.range(2_000).selectExpr(
            "id AS doc_id", "0L AS start", "1L AS length", "-id AS content"
        )
    )
    sequences_df = packing.assign_sequence_ids(chunks_df)
    sequences_df.explain("formatted")
    assert capsys.readouterr().out.count("xxhash64") == 1
    assert (
        sequences_df.filter("sequence_id = 64 * doc_id AND content = -doc_id").count()
        == 2_000
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert collect_rows(queries.pack_documents(no_docs)) == []


def test_max_length_must_be_power_of_two(no_docs, word_path):
    with pytest.raises(ValueError, match="power of two"):
        packing.chunk_documents(no_docs, word_path, end_id=2, max_length=3000)
