"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm import samples
from undertone.llm import queries, sql


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.archived_pages, "pages", sql.PAGE_RECORDS),
        (queries.best_matches, "embeddings", sql.BEST_MATCHES),
    ],
    ids=["archived_pages", "best_matches"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, table, statement):
    expected = (
        duckdb.read_parquet(f"{sample_dir}/{table}.parquet")
        .query(table, statement)
        .to_arrow_table()
    )
    assert_same_rows(collect_rows(query(spark, sample_dir)), expected.to_pylist())


def test_stored_token_checksums_match_reference(
    spark, small_dir, texts, byte_tokenizer
):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*byte_tokenizer.encode(text).ids, 2]
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(collect_rows(queries.stored_tokens(spark, small_dir)), expected)


def test_packed_chunk_checksums_match_reference(
    spark, small_dir, texts, word_tokenizer
):
    ids_by_doc = {
        doc_id: [*word_tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }
    chunks = collect_rows(queries.packed_sequences(spark, small_dir))
    assert sum(chunk["length"] for chunk in chunks) == sum(
        map(len, ids_by_doc.values())
    )
    for chunk in chunks:
        assert chunk["ids_crc32"] == crc32(
            ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )


def test_bpe_round_trip_digests_match_reference(
    spark, small_dir, texts, word_tokenizer
):
    actual = collect_by_key(queries.bpe_round_trip(spark, small_dir), "doc_id")
    for doc_id, text in texts.items():
        ids = word_tokenizer.encode(text).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            word_tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        assert list(actual[doc_id].values()) == [doc_id, len(ids), *digests]


def test_predicts_toxicity_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_packs_only_clean_deduplicated_documents(
    spark, tmp_path, word_tokenizer, is_empty
):
    rng = random.Random(10)
    vocabulary = samples.generate_vocabulary(rng)
    clean = (
        []
        if is_empty
        else [samples.generate_text(rng, vocabulary, 12) for _ in range(150)]
    )
    # "zwurk" is a made-up insult.
    toxic = [f"{samples.generate_text(rng, vocabulary)}You zwurk." for _ in clean[:40]]
    low_quality = [
        samples.generate_text(rng, vocabulary).replace(" ", "$$$ ") for _ in clean[:15]
    ]
    near_duplicates = [text.replace(" ", "  ") for text in clean[:30]]
    rows = list(enumerate([*clean, *toxic, *low_quality, *near_duplicates]))
    rows += [] if is_empty else [rows[0], (None, None), (900, "")]
    labels = [(doc_id, int(text in toxic)) for doc_id, text in rows[:180]]
    samples.make_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(word_tokenizer.encode(text)) + 1
        for doc_id, text in enumerate(clean)
    }
