"""BPE encoding and decoding, accelerated by a precomputed lexicon of frequent words.

Spark counts the words across all documents. The most frequent ones are encoded once and compiled into a transducer
that every worker memory-maps; BPE merges then run only for words missing from it. The lexicon affects performance
only, never the token ids.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, octet_length

from undertone.llm.rows import doc_id, select_id_and_text
from undertone.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from undertone.llm.word_bpe import WordBpeTokenizer
from undertone.llm.words import interleave, concat_lists_by_group
from undertone.llm.workers import (
    Batches,
    distribute_file,
    map_batches,
    slice_text_batches,
)
from undertone.plans.reuse import staged

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_ROWS_PER_DECODE = 1_000


def count_words(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each distinct ``word`` in the documents, as split by the tokenizer, with its exact count ``n``."""
    tokenizer_file = distribute_file(
        docs.sparkSession, Path(tokenizer_path).read_bytes()
    )

    def count_per_batch(batches: Batches) -> Batches:
        tokenizer = _load_worker_bpe(tokenizer_file)
        for batch in slice_text_batches(batches):
            fragments, counts = (
                tokenizer.fragments(batch["text"]).values.value_counts().flatten()
            )
            words = tokenizer.words_of(fragments)
            yield pa.record_batch(
                {"word": words.values, "n": counts.take(words.value_parent_indices())}
            )

    return (
        map_batches(select_id_and_text(docs), count_per_batch, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def build_lexicon(
    docs: DataFrame, tokenizer_path: str | Path, *, max_words: int = 100_000
) -> bytes:
    """Build a serialized transducer for the ``max_words`` most frequent words that occur more than once.

    Ties are broken lexicographically, and only the selected words are collected to the driver. The result can be
    saved and reused for other corpora with the same tokenizer.
    """
    tokenizer = WordBpeTokenizer(tokenizer_path)
    repeated = count_words(docs, tokenizer_path).filter(
        (col("n") > 1) & (octet_length("word") <= MAX_WORD_BYTES)
    )
    with staged(repeated) as counts:
        # Prefilter by a minimum count; otherwise every partition would send its own top words to the final sort task.
        histogram = counts.groupBy(floor(log2("n")).alias("level")).count().collect()
        cutoffs = (
            row.level
            for row in histogram
            if sum(n for level, n in histogram if level >= row.level) >= max_words
        )
        candidates = counts.filter(log2("n") >= max(cutoffs, default=0))
        top_words = candidates.orderBy(desc("n"), "word").limit(max_words).toArrow()
    words = top_words["word"].cast(pa.string()).combine_chunks()
    return compile_transducer(
        dict(zip(words.to_pylist(), tokenizer.merge(words).to_pylist()))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    lexicon: bytes,
    *,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row to ``doc_id`` and ``ids``, matching the ``tokenizers`` library with no special tokens added.

    Null or empty text produces no token ids. Document ids may be null or duplicated, other columns are ignored, and
    empty input returns no rows.

    Args:
        lexicon: the output of :func:`build_lexicon` for the same tokenizer.
        with_decoded: also return ``decoded`` as :func:`decode` does, which avoids a second Python worker per task.
    """
    spark = docs.sparkSession
    tokenizer_file = distribute_file(spark, Path(tokenizer_path).read_bytes())
    lexicon_file = distribute_file(spark, lexicon)

    def encode_texts(batches: Batches) -> Batches:
        tokenizer = _load_worker_bpe(tokenizer_file)
        transducer = Transducer(SparkFiles.get(lexicon_file))
        for batch in slice_text_batches(batches):
            fragments = tokenizer.fragments(batch["text"])
            dict_encoded = fragments.values.dictionary_encode()
            fragment_ids = _encode_words(
                tokenizer.words_of(dict_encoded.dictionary), tokenizer, transducer
            )
            ids = concat_lists_by_group(
                fragment_ids.take(dict_encoded.indices), fragments
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", tokenizer.decode(ids))
                if with_decoded
                else encoded
            )

    return map_batches(
        select_id_and_text(docs),
        encode_texts,
        f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``decoded``, matching ``tokenizers`` with special tokens kept.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped.
    """
    tokenizer_file = distribute_file(
        encoded.sparkSession, Path(tokenizer_path).read_bytes()
    )

    def decode_ids(batches: Batches) -> Batches:
        tokenizer = _load_worker_bpe(tokenizer_file)
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_DECODE):
                chunk = batch.slice(offset, _ROWS_PER_DECODE)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": tokenizer.decode(chunk["ids"]),
                    }
                )

    return map_batches(
        encoded.select(doc_id(), "ids"), decode_ids, "doc_id bigint, decoded string"
    )


def _encode_words(
    words: pa.ListArray, tokenizer: WordBpeTokenizer, transducer: Transducer
) -> pa.ListArray:
    """Encode each list of words by lexicon lookup, falling back to BPE merges for missing words."""
    dict_encoded = words.values.dictionary_encode()
    in_lexicon, lexicon_ids = transducer.look_up(dict_encoded.dictionary)
    word_ids = interleave(
        in_lexicon,
        lexicon_ids,
        tokenizer.merge(dict_encoded.dictionary.filter(~in_lexicon)),
    )
    return concat_lists_by_group(word_ids.take(dict_encoded.indices), words)


@lru_cache(maxsize=1)
def _load_worker_bpe(file_name: str) -> WordBpeTokenizer:
    return WordBpeTokenizer(SparkFiles.get(file_name))
