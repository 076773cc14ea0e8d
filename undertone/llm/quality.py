"""Rejects documents whose statistics lie far from those that are usual for their language and source.

Two fixed rules come first. The counts of the other documents are turned into vectors, whose robust center and
covariance are estimated per group over the whole corpus; a document goes if its Mahalanobis distance is too large.
Everything runs in SQL, and only :func:`keep_good` ever moves a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    rint,
    sqrt,
    to_json,
    when,
)

from undertone.llm.mcd import McdEstimator, chi_square_quantile, with_squared_distance
from undertone.llm.rows import row_key, unique_column_name, clean_text
from undertone.llm.text_statistics import text_statistics
from undertone.plans.reuse import stage, stage_result, staged
from undertone.plans.skew import lookup_join

# Each statistic, and the difference in it that means nothing even where all documents agree. Square roots and
# logarithms give rare and common traits about the same noise.
_FEATURE_SPECS = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.02,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
# Vectors are rounded to this fraction of those differences. Their sums are then exact and their values few.
_STEPS = 32


@dataclass(frozen=True)
class QualityRules:
    """What counts as a good document.

    Attributes:
        min_words: fewer words fail the base rules.
        max_repeat_percent: so does a larger share of words in repeated windows.
        groups: the columns within which documents are compared. Null is a value like any other.
        min_group: the different texts that an estimate needs. A smaller group is judged with the last of ``groups``
            left out, and so on up to the whole corpus. If even that is smaller, only the base rules apply.
        support: the share of a group that is taken to be good; see :class:`~undertone.llm.mcd.Mcd`.
        tail: the share of normally distributed vectors that would be rejected. Real texts have heavier tails.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    groups: tuple[str, ...] = ("lang", "source")
    min_group: int = 100
    support: float = 0.7
    tail: float = 1e-6


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Returns, for every row, ``doc_id``, the text's statistics, ``base_failed``, ``kept`` and ``distance``.

    A null or empty text has no word and fails the base rules. ``distance`` is null where those fail or no group is
    large enough. Every different text of a group counts in its estimate. Exact copies count once, so a flood of them
    cannot become the norm, and they share their verdict. Ids may be null or repeat, other columns are ignored, and an
    empty table gives no row.
    """
    return _evaluate_rules(docs, rules).selectExpr("row.doc_id", "* EXCEPT (row)")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess` keeps, with all their columns."""
    name = unique_column_name(docs, "rejected")
    rejected = stage_result(
        lambda: _evaluate_rules(docs, rules)
        .filter("NOT kept")
        .select("row")
        .distinct()
        .toDF(name)
    )
    return docs.join(rejected, row_key(_group_keys(rules)) == col(name), "left_anti")


def _group_keys(rules: QualityRules) -> Column:
    """The names of a row's groups, from the narrowest to the whole corpus."""
    values = [col(name).cast("string") for name in rules.groups]
    return array(
        *(to_json(array(*values[:depth])) for depth in range(len(values), 0, -1)),
        lit("[]"),
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    groups = _group_keys(rules)
    statistics = inline(array(text_statistics(clean_text())))
    counts = stage(
        docs.select(row_key(groups).alias("row"), groups.alias("groups"), statistics)
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    vector = array(
        *(
            rint(expr(value) / unit * _STEPS) / _STEPS
            for value, unit in _FEATURE_SPECS.items()
        )
    )
    rows = counts.withColumns({"base_failed": failed, "vector": when(~failed, vector)})

    texts = (
        rows.filter("NOT base_failed")
        .select("groups", "vector", "row.content")
        .distinct()
    )
    with staged(
        texts.groupBy("groups", "vector").agg(count("*").alias("n_texts"))
    ) as vectors:
        models = _fit_group_models(vectors, rules)
    levels = range(len(rules.groups) + 1)
    for level in levels:
        keyed = rows.withColumn("group", col("groups")[level])
        named = models.toDF("group", f"model{level}")
        rows = lookup_join(keyed, named, "group", scatter_by="row", how="left")
    rows = rows.withColumn("model", coalesce(*(f"model{level}" for level in levels)))
    rows = with_squared_distance(rows, len(_FEATURE_SPECS)).withColumn(
        "distance", sqrt(F.abs("squared_distance"))
    )

    limit = chi_square_quantile(1 - rules.tail, len(_FEATURE_SPECS)) ** 0.5
    kept = ~col("base_failed") & coalesce(col("distance") <= limit, lit(True))
    return rows.select(
        *counts.drop("groups").columns, "base_failed", kept.alias("kept"), "distance"
    )


def _fit_group_models(vectors: DataFrame, rules: QualityRules) -> DataFrame:
    """Estimates every large group, and the wider groups that small ones fall back on."""
    narrowest = vectors.groupBy("groups").agg(F.sum("n_texts").alias("count"))
    sizes = narrowest.selectExpr("posexplode(groups) AS (level, group)", "count")
    is_wanted = f"sum(count) >= {rules.min_group} AND (min(level) = 0 OR min(count) < {rules.min_group})"
    wanted = (
        sizes.groupBy("group")
        .agg(expr(is_wanted).alias("wanted"))
        .filter("wanted")
        .select("group")
    )
    memberships = vectors.selectExpr("explode(groups) AS group", "vector", "n_texts")
    with staged(wanted) as names, staged(
        lookup_join(memberships, names, "group", scatter_by="vector")
    ) as members:
        return McdEstimator(len(_FEATURE_SPECS), rules.support).fit(
            members, frequency="n_texts"
        )
