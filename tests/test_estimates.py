"""Check that approximate queries stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from tests.compare import collect_by_key, collect_rows, collect_sql_rows
from undertone.operators import correlation
from undertone.queries import documents, evaluation, products
from undertone.queries.corpus import Corpus


@pytest.fixture(scope="module")
def pairs(sample_scores):
    return np.array(
        [
            (row["polarity"], row["overall"])
            for row in sample_scores
            if row["overall"] is not None
        ]
    )


def test_sampled_correlation_approximates_corpus_and_ignores_row_order(
    spark, sample_dir, pairs
):
    [row] = collect_rows(evaluation.sampled_rating_correlation(spark, sample_dir))
    n_sample = row["n_sample"]
    expected_size = len(pairs) / 100
    assert row["n_eligible"] == len(pairs)
    assert abs(n_sample - expected_size) <= 1 + 5 * math.sqrt(expected_size)
    assert row["mean_polarity"] == approx(
        pairs[:, 0].mean(), abs=5 * pairs[:, 0].std() / math.sqrt(n_sample)
    )
    assert row["pearson"] == approx(
        np.corrcoef(pairs.T)[0, 1], abs=4 / math.sqrt(n_sample)
    )

    corpus = Corpus(spark, sample_dir)
    [rerun] = collect_rows(
        correlation.sampled_correlation(
            corpus.reviews.repartition(3, "title"), corpus.dictionaries
        )
    )
    assert rerun == approx(row)


def test_confidence_interval_matches_numpy_bootstrap(spark, sample_dir, pairs):
    rng = np.random.default_rng(0)
    correlations = [
        np.corrcoef(rng.choice(pairs, len(pairs)).T)[0, 1] for _ in range(2_000)
    ]
    low, high = np.percentile(correlations, [2.5, 97.5])
    [row] = collect_rows(evaluation.correlation_interval(spark, sample_dir))
    assert (row["n_pairs"], row["pearson"]) == (
        len(pairs),
        approx(np.corrcoef(pairs.T)[0, 1]),
    )
    assert (row["ci_low"], row["ci_high"]) == approx((low, high), abs=(high - low) / 8)


def test_confidence_interval_is_null_with_too_few_pairs(spark):
    scored_df = spark.range(99).selectExpr(
        "id", "sin(id) AS polarity", "id % 5 + 1d AS overall"
    )
    [row] = collect_rows(correlation.correlation_interval(scored_df))
    assert row["pearson"] is not None and (row["ci_low"], row["ci_high"]) == (
        None,
        None,
    )


@pytest.mark.parametrize(
    "values",
    [
        "(0.1d, 5d)",
        "(0.1d, 4.7d), (0.2d, 4.7d), (0.3d, 4.7d)",
        "(0.1d, 1d), (0.1d, 2d), (0.9d, NULL), (0.8d, double('NaN'))",
    ],
)
def test_undefined_correlation_is_null(spark, values):
    scored_df = spark.sql(f"SELECT col1, col1, * FROM VALUES {values}")
    scored_df = scored_df.toDF("body_score", "title_score", "polarity", "overall")
    assert correlation.rating_correlation(scored_df).first()[1:] == (None,) * 4
    assert correlation.rank_correlation(scored_df).first().spearman is None


def test_length_quantiles_are_within_rank_error_bound(spark, sample_dir):
    measures = collect_sql_rows(sample_dir, "review_measures")
    estimates = collect_rows(documents.approx_length_quantiles(spark, sample_dir))
    assert len(estimates) == 20
    for row in estimates:
        values = np.array(
            [
                review[row["metric"]]
                for review in measures
                if review[row["metric"]] is not None
            ]
        )
        quantile = row["pct"] / 100
        assert row["n"] == len(values) and row["estimate"] in values
        assert (values < row["estimate"]).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row["estimate"]).sum() >= (quantile - 0.001) * len(values) - 1


def test_polarity_quantiles_are_within_rank_error_bound(
    spark, sample_dir, sample_scores
):
    polarities = defaultdict(list)
    for row in sample_scores:
        polarities[row["asin"]].append(row["polarity"])
    estimates = collect_by_key(
        products.approx_polarity_quantiles(spark, sample_dir), "asin"
    )
    assert estimates.keys() == polarities.keys() - {None}
    for asin, row in estimates.items():
        values = np.array(polarities[asin])
        assert row["n_reviews"] == len(values)
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert abs(values - row[name]).min() < 1e-8
            assert (values < row[name] - 1e-8).sum() <= (quantile + 0.01) * len(values)
            assert (values <= row[name] + 1e-8).sum() >= math.floor(
                (quantile - 0.01) * len(values)
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_period = defaultdict(list)
    for row in collect_sql_rows(data_dir, "conform_review_documents"):
        for period in (
            "all",
            str(row["reviewed_on"].year) if row["reviewed_on"] else "unknown",
        ):
            rows_by_period[period].append(row)
    assert collect_by_key(
        documents.approx_distinct_reach(spark, data_dir), "period"
    ) == {
        period: {
            "period": period,
            "n_reviews": len(rows),
            "n_reviewers": approx(
                len({row["reviewer_id"] for row in rows} - {None}), rel=0.05
            ),
            "n_products": approx(
                len({row["product_id"] for row in rows} - {None}), rel=0.05
            ),
        }
        for period, rows in rows_by_period.items()
    }
