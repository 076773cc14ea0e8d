"""Count tokens under a unigram model (Kudo, 2018) without materialising tokens or a lattice.

An Aho-Corasick automaton finds the vocabulary matches, and a Viterbi pass tracks two values per position: the best
score and the token count of that path. The semantics match the unigram model in the ``tokenizers`` library: scores are
summed as doubles, and ties go to the path whose last piece starts earliest.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from undertone.llm.rows import select_id_and_text
from undertone.llm.words import WordCache, split_words
from undertone.llm.workers import (
    Batches,
    distribute_file,
    map_batches,
    slice_text_batches,
)

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, without a shuffle.

    Null or empty texts have zero tokens. Ids may be null or duplicated, other columns are ignored, and empty input
    produces an empty result.

    Args:
        model_path: path to a SentencePiece model, which supplies the pieces, their scores and the normalisation.
            Unigram segmentation is always used, so counts for a BPE model will not match that model's own output.
            SentencePiece sums scores as 32-bit floats, so rounding may make it choose a different path on long texts.
    """
    file_name = distribute_file(docs.sparkSession, Path(model_path).read_bytes())

    def count_batches(batches: Batches) -> Batches:
        processor, counter = _load_worker_model(file_name)
        for batch in slice_text_batches(batches):
            texts = [
                processor.normalize(text).replace(_SPACE_MARKER, " ")
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counter.count_all(texts)}
            )

    return map_batches(
        select_id_and_text(docs), count_batches, "doc_id bigint, n_tokens bigint"
    )


class ViterbiCounter:
    """Counts the tokens in the highest-scoring segmentation of normalised text.

    Args:
        scores: the log probability of each piece.
        byte_fallback: whether an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
            characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], *, byte_fallback: bool):
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If spaces only occur at the start of a piece, no piece spans a word boundary, so words can be counted alone.
        self._works_by_word = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._cache = WordCache(
            lambda words: pa.array(list(map(self.count, words)), pa.int32())
        )

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        if not self._works_by_word:
            return np.fromiter(map(self.count, texts), np.int64)
        words = split_words(pa.array(texts, pa.string()))
        prefix_sums = np.concatenate(
            [[0], np.cumsum(self._cache(words.values).to_numpy(), dtype=np.int64)]
        )
        return np.diff(prefix_sums[words.offsets.to_numpy()])

    def count(self, text: str) -> int:
        """Return the token count of one text.

        Both Viterbi tables are indexed by the position of a path's last character; index -1 is the empty path.
        """
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        if not self._characters.issuperset(text):
            return self._count_with_unknowns(text, best_scores, counts)
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties by earliest start.
        for end, (length, score) in self._matcher.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + 1
        return counts[len(text) - 1]

    def _count_with_unknowns(
        self, text: str, best_scores: list[float], counts: list[int]
    ) -> int:
        matches = self._matcher.iter(text)
        match = next(matches, None)
        prev_is_unknown = False
        for end, char in enumerate(text):
            while match and match[0] == end:
                length, score = match[1]
                if best_scores[end - length] + score > best_scores[end]:
                    best_scores[end], counts[end] = (
                        best_scores[end - length] + score,
                        counts[end - length] + 1,
                    )
                match = next(matches, None)
            is_unknown = (
                char not in self._characters
                and best_scores[end - 1] + self._unknown_score > best_scores[end]
            )
            if is_unknown:
                n_added = (
                    len(char.encode())
                    if self._byte_fallback
                    else int(not prev_is_unknown)
                )
                best_scores[end], counts[end] = (
                    best_scores[end - 1] + self._unknown_score,
                    counts[end - 1] + n_added,
                )
            prev_is_unknown = is_unknown
        return counts[len(text) - 1]


def get_piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each non-reserved piece, with whitespace markers replaced by plain spaces."""
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id).replace(
            _SPACE_MARKER, " "
        ): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }


@lru_cache(maxsize=1)
def _load_worker_model(file_name: str) -> tuple[SentencePieceProcessor, ViterbiCounter]:
    processor = SentencePieceProcessor(model_file=SparkFiles.get(file_name))
    byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    return processor, ViterbiCounter(
        get_piece_scores(processor), byte_fallback=byte_fallback
    )
