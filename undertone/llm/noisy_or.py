"""Multiple-instance toxicity model: a document is toxic if at least one of its sentences is.

The features ("cues") are words and word prefixes, which cover inflected forms, with non-negative weights. Weights are
summed per sentence and mapped to a probability by a logistic curve that starts at zero. The document score is the
noisy-OR (Viola, Platt and Zhang, 2005) of the sentence probabilities and a small leak probability. Benign sentences
therefore neither dilute a toxic sentence nor accumulate into a false positive, however many there are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import regex

# Log-odds intercept. When negative, cues in one sentence score higher than the same cues in separate sentences.
_BIAS = -1.0
_SHORTEST_STEM, _LONGEST_STEM = 4, 32

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_UNSPACED_BIGRAM_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]{2}"
)
_SENTENCE_END_PATTERN = regex.compile(r"[.!?]\s++|[。！？\n]\s*+")


class _NormalizationTable(dict):
    """Length-preserving translation table that lowercases word characters and maps everything else to a space."""

    def __missing__(self, code_point: int) -> int:
        self[code_point] = ord(
            chr(code_point).lower()[0] if _WORD_PATTERN.match(chr(code_point)) else " "
        )
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()
# The same table as an array indexed by code point; 0 marks entries that are not cached yet.
_NORMALIZED_CODE_POINTS = np.zeros(sys.maxunicode + 1, "<u4")


def _normalize_text(text: str) -> str:
    """Normalize text, using NumPy for non-ASCII input to avoid ``str.translate``'s per-character dict lookup."""
    if text.isascii():
        return text.translate(_NORMALIZATION_TABLE)
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    normalized = _NORMALIZED_CODE_POINTS.take(code_points)
    if not normalized.all():
        uncached = np.unique(code_points[normalized == 0]).tolist()
        _NORMALIZED_CODE_POINTS[uncached] = [
            _NORMALIZATION_TABLE[code_point] for code_point in uncached
        ]
        normalized = _NORMALIZED_CODE_POINTS.take(code_points)
    return str(normalized, "utf-32-le")


def extract_candidate_cues(text: str) -> set[str]:
    """Return words and prefixes, with spaces marking word boundaries, plus character bigrams for unspaced scripts."""
    words = [f" {word} " for word in set(_normalize_text(text).split())]
    stems = {
        word[:length]
        for word in words
        for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
    }
    return (
        stems
        if text.isascii()
        else stems.union(_UNSPACED_BIGRAM_PATTERN.findall(text, overlapped=True))
    )


class CueMatcher:
    """Aho-Corasick matcher for a fixed list of cues."""

    def __init__(self, cues: Sequence[str]):
        self._matcher = ahocorasick.Automaton()
        for cue_id, cue in enumerate(cues):
            self._matcher.add_word(cue, cue_id)
        self._matcher.make_automaton()

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cue index and sentence index of each match, and the sentence boundary offsets."""
        matches = (
            list(self._matcher.iter(f" {_normalize_text(text)} "))
            if len(self._matcher)
            else []
        )
        match_ends, cue_ids = np.array(matches, np.int32).reshape(-1, 2).T
        boundaries = (
            [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
            if matches
            else []
        )
        # Offsets refer to the padded text. A match may end on a space, but the preceding character is in the word.
        return (
            cue_ids,
            np.searchsorted(boundaries, match_ends - 2, side="right"),
            np.array([0, *boundaries, len(text)]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights and the ``leak`` probability, which is the score of a document with no cues."""

    weights: Mapping[str, float]
    leak: float


class ToxicityScorer:
    """Scores texts with a :class:`ToxicityModel`."""

    def __init__(self, model: ToxicityModel):
        self._finder = CueMatcher(list(model.weights))
        self._weights = np.array(list(model.weights.values()))
        self._leak = model.leak

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the document score and ``(start, length, score)`` for each sentence that contains a cue."""
        cue_ids, sentence_ids, bounds = self._finder.find(text)
        if not len(cue_ids):
            return self._leak, []
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        hazards = _hazard(np.bincount(inverse, self._weights[cue_ids]))
        spans = zip(
            bounds[matched_ids].tolist(),
            np.diff(bounds)[matched_ids].tolist(),
            (-np.expm1(-hazards)).tolist(),
        )
        return 1 - (1 - self._leak) * math.exp(-hazards.sum()), list(spans)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each sentence probability ``p``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, evidence + _BIAS) - np.logaddexp(0, _BIAS)


def fit_weights(
    occurrences: np.ndarray,
    labels: np.ndarray,
    l1: np.ndarray,
    l2: float,
    *,
    n_steps: int = 200,
    lr: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit cue weights by maximum likelihood with an elastic net penalty, using Adam and clipping weights at 0.

    Args:
        occurrences: array of shape ``(3, n)`` with the document index, sentence index within the document, and cue
            index of each occurrence.
        labels: whether each document is toxic.
        l1: L1 (lasso) penalty coefficient for each cue.
        l2: L2 (ridge) penalty coefficient, applied to half the squared weight.

    Returns:
        The cue weights and the leak probability.
    """
    doc_ids, sentence_positions, cue_ids = occurrences.astype(np.int64)
    sentence_keys, sentence_ids = np.unique(
        doc_ids << 32 | sentence_positions, return_inverse=True
    )
    sentence_doc_ids = sentence_keys >> 32
    weights = np.full(len(l1), 0.1)
    leak = (labels.sum() + 0.5) / (len(labels) + 10)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(n_steps):
        evidence = np.bincount(sentence_ids, weights[cue_ids], len(sentence_keys))
        hazards = leak + np.bincount(sentence_doc_ids, _hazard(evidence), len(labels))
        label_prob_ratio = labels / -np.expm1(-hazards)
        sentence_grads = (1 - label_prob_ratio)[sentence_doc_ids] / (
            1 + np.exp(-evidence - _BIAS)
        )
        gradient = (
            np.bincount(cue_ids, sentence_grads[sentence_ids], len(weights))
            + l1
            + l2 * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        weights = np.maximum(
            0, weights - lr * (1 - step / n_steps) * moment1 / (np.sqrt(moment2) + 1e-9)
        )
        # EM update for the leak, smoothed with a pseudocount of ten documents so it is defined for empty input.
        leak = (leak * label_prob_ratio.sum() + 0.5) / (len(labels) + 10)
    return weights, -math.expm1(-leak)
