"""Train a toxicity classifier on labelled documents, score full texts, and locate the toxic sentences.

No sentence-level labels are needed; :mod:`undertone.llm.noisy_or` describes the model that infers them. A document's
score depends only on its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    octet_length,
    xxhash64,
)

from undertone.llm.noisy_or import (
    CueMatcher,
    ToxicityScorer,
    ToxicityModel,
    extract_candidate_cues,
    fit_weights,
)
from undertone.llm.rows import doc_id, select_id_and_text, clean_text
from undertone.llm.workers import Batches, map_batches, ship_library, slice_text_batches
from undertone.plans.reuse import staged

THRESHOLD = 0.3

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: int, length: int, score: double>>"
)
_ARROW_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "score": pa.float64()}
)
_ARROW_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "sentences": pa.list_(_ARROW_SENTENCE_TYPE)}
)
# A cue's frequency in toxic documents must exceed this multiple of its frequency in non-toxic ones.
_MIN_LIFT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and regularisation settings for training.

    Attributes:
        max_documents: the maximum number of labelled documents, which are sampled by id hash.
        max_bytes: the maximum total text size of the sample. Documents are never truncated and all their informative
            cues are passed to the model, so this also limits the number of features.
        chance_strength: the G statistic that some words in a large vocabulary reach by chance. A cue's L1 penalty is 1
            at this value and is inversely proportional to the fourth power of its G statistic.
        ridge: the L2 penalty, which stops one insult from absorbing all the weight of those that co-occur with it.
    """

    max_documents: int = 20_000
    max_bytes: int = 128 << 20
    chance_strength: float = 8.0
    ridge: float = 1.0


def fit_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Labels with a null id or value are ignored, and conflicting labels resolve to 1. Duplicate texts under different ids
    count once. With no labelled documents, the model has no cues and rejects nothing.
    """
    with staged(
        _sample_training_data(select_id_and_text(docs), labels, config)
    ) as sample:
        cues, g_statistics = _select_features(sample)
        matches = (
            _extract_occurrences(sample, cues)
            .toArrow()
            .sort_by("place")
            .combine_chunks()
        )
    id_lists = [matches[name].combine_chunks() for name in ("sentences", "cues")]
    occurrences = np.stack(
        [id_lists[0].value_parent_indices(), *(column.flatten() for column in id_lists)]
    )
    l1_penalties = (config.chance_strength / g_statistics) ** 4
    weights, leak = fit_weights(
        occurrences, matches["toxic"].to_numpy(), l1_penalties, config.ridge
    )
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0}, leak
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and the toxic ``sentences`` for every row, without a shuffle.

    Each sentence has a 0-based ``start`` and a ``length`` in code points, plus its own ``score``. Sentences that reach
    the threshold are listed; if only the combined score reaches it, all contributing sentences are listed. Null or
    empty texts get the model's leak probability as their score. Ids may be null or duplicated, other columns are
    ignored, and empty input produces an empty result.
    """
    scored = docs.select(
        doc_id(),
        _prediction_column(docs.sparkSession, model, threshold).alias("verdict"),
    )
    predicted = (col("verdict.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.sentences"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model, threshold).score < threshold
    )


def _prediction_column(
    spark: SparkSession, model: ToxicityModel, threshold: float
) -> Column:
    def predict(scorer: ToxicityScorer, text: str) -> tuple[float, list]:
        score, spans = scorer(text)
        return score, (
            ([span for span in spans if span[-1] >= threshold] or spans)
            if score >= threshold
            else []
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(model)
        for texts in batches:
            yield pa.array(
                [predict(scorer, text.as_py()) for text in texts],
                _ARROW_PREDICTION_TYPE,
            )

    ship_library(spark)
    return toxicity(clean_text())


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample a bounded set of ids using labels and text sizes, and broadcast it to avoid shuffling the texts."""
    doc_labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    size = F.sum(octet_length("text") + 1).alias("size")
    text_hash = F.min(xxhash64("text")).alias("content")
    doc_stats = texts.groupBy("doc_id").agg(size, text_hash)
    labelled = doc_stats.filter(col("size") <= config.max_bytes).join(
        doc_labels, "doc_id"
    )
    deduplicated = labelled.groupBy("content", "toxic").agg(
        expr("min(struct(doc_id, size)) AS first")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled = (
        deduplicated.select("first.*", "toxic")
        .orderBy(*sort_keys)
        .limit(config.max_documents)
    )
    running_sizes = sampled.withColumn(
        "size", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    return texts.join(
        broadcast(running_sizes.filter(col("size") <= config.max_bytes).drop("size")),
        "doc_id",
    )


def _select_features(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the cues that recur in toxic documents and are much rarer in non-toxic ones, with their G statistics."""

    def count_cues(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            counters = (Counter(), Counter())
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counters[is_toxic].update(extract_candidate_cues(text))
            for is_toxic, counter in enumerate(counters):
                cues = pa.array(list(counter), pa.string())
                counts = np.fromiter(counter.values(), np.int64)
                yield pa.record_batch(
                    {"cue": cues, "n": counts, "hits": counts * is_toxic}
                )

    def log_lik(hits: str, n: str) -> str:
        return " + ".join(
            f"coalesce({count} * ln(try_divide({count}, {n})), 0)"
            for count in (hits, f"({n} - {hits})")
        )

    [(n_docs, n_toxic)] = sample.agg(F.count("*"), count_if("toxic")).collect()
    counts = (
        map_batches(sample, count_cues, "cue string, n bigint, hits bigint")
        .groupBy("cue")
        .sum("n", "hits")
    )
    lift_filter = (
        f"hits > 1 AND hits * {n_docs - n_toxic} > {_MIN_LIFT * n_toxic} * (n - hits)"
    )
    candidates = counts.toDF("cue", "n", "hits").filter(lift_filter)
    llr = f"{log_lik('hits', 'n')} + {log_lik(f'({n_toxic} - hits)', f'({n_docs} - n)')} - ({log_lik(n_toxic, n_docs)})"
    scored = candidates.selectExpr("cue", f"2 * ({llr}) AS strength").toArrow()
    ranked = scored.sort_by([("strength", "descending"), ("cue", "ascending")])
    return ranked["cue"].to_pylist(), ranked["strength"].to_numpy()


def _extract_occurrences(sample: DataFrame, cues: list[str]) -> DataFrame:
    """Return each document's label, with the sentence index and cue index of every cue occurrence."""

    def match_cues(batches: Batches) -> Batches:
        matcher = CueMatcher(cues)
        for batch in slice_text_batches(batches):
            cue_ids, sentence_ids, _ = zip(
                *map(matcher.find, batch["text"].to_pylist())
            )
            id_lists = [
                pa.array(map(np.ndarray.tolist, ids), pa.list_(pa.int32()))
                for ids in (sentence_ids, cue_ids)
            ]
            yield pa.record_batch(
                [batch["place"], batch["toxic"], *id_lists],
                ["place", "toxic", "sentences", "cues"],
            )

    keyed_sample = sample.select(
        xxhash64("doc_id", "text").alias("place"), "toxic", "text"
    )
    return map_batches(
        keyed_sample,
        match_cues,
        "place bigint, toxic boolean, sentences array<int>, cues array<int>",
    )
