"""Predicts star ratings from bag-of-words features, without using any dictionary."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    transform,
    when,
)

from undertone.functions.measures import MAX_STARS, MIN_STARS, is_valid_rating
from undertone.functions.statistics import clamp, uniform
from undertone.plans.reuse import checkpoint, checkpoint_with_metrics
from undertone.sources.files import HadoopFolder

DEFAULT_STARS = 3.0

_N_FEATURES = 1 << 16
_DECIMALS = 4

_WORD_PATTERN = r"[\pL\pN]+"
# Matches a negator and captures its scope of up to three words.
_NEGATION_PATTERN = rf"(?:(?<!\pL)(?:not|no|never|nor|without|cannot)|n['’]t)((?: +{_WORD_PATTERN}){{1,3}})"


class RatingModel:
    """An ensemble of ridge regressions on hashed word features, each trained with one fold held out."""

    def __init__(self, members: dict[int, LinearRegressionModel]):
        self.members = members

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted`` column: the ensemble's mean prediction, clamped to [1, 5]."""
        df = self.with_guesses(_with_features(reviews))
        predictions = [col(_prediction_column_name(fold)) for fold in self.members] or [
            lit(DEFAULT_STARS)
        ]
        return df.select(
            *reviews.columns,
            _clamp_to_stars(sum(predictions) / len(predictions)).alias("predicted"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        HadoopFolder(spark, path).make()
        for fold, member in self.members.items():
            member.save(f"{path}/fold={fold}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a model written by :meth:`save`."""
        folder = HadoopFolder(spark, path)
        if not folder.exists():
            raise FileNotFoundError(f"No model at {path}")
        folds = (int(name.removeprefix("fold=")) for name in folder.names())
        return cls(
            {fold: LinearRegressionModel.load(f"{path}/fold={fold}") for fold in folds}
        )

    def with_guesses(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per ensemble member. The input must have a ``features`` column."""
        for member in self.members.values():
            df = member.transform(df)
        return df


class TrainingResult(NamedTuple):
    """A trained model, each review's ``label`` and out-of-fold ``predicted`` rating, and the resulting RMSE."""

    model: RatingModel
    predictions: DataFrame
    rmse: float | None


def train_rating_model(
    reviews: DataFrame, n_folds: int = 2, ridge: float = 1.0, max_iterations: int = 20
) -> TrainingResult:
    """Fit one regression per fold on the rated reviews of the other folds, and compute out-of-fold predictions."""
    label, fold = col("label"), col("fold")
    labelled = reviews.withColumns(
        {
            "label": when(is_valid_rating(col("overall")), col("overall")),
            "fold": floor(uniform(col("id")) * n_folds),
        }
    )
    fold_sizes = dict(labelled.groupBy(fold).agg(count(label)).collect())
    featurized = checkpoint(
        _with_features(labelled).select("id", label, fold, "features")
    )
    members = {}
    for fold_id in range(n_folds):
        n_training = sum(fold_sizes.values()) - fold_sizes.get(fold_id, 0)
        if n_training:
            regression = LinearRegression(
                regParam=ridge / n_training,
                standardization=False,
                solver="l-bfgs",
                maxIter=max_iterations,
                predictionCol=_prediction_column_name(fold_id),
            )
            members[fold_id] = regression.fit(
                featurized.filter(label.isNotNull() & (fold != fold_id))
            )
    model = RatingModel(members)

    fold_predictions = (
        when(fold == fold_id, col(_prediction_column_name(fold_id)))
        for fold_id in members
    )
    oof_prediction = coalesce(*fold_predictions, lit(DEFAULT_STARS))
    predictions, metrics = checkpoint_with_metrics(
        model.with_guesses(featurized).select(
            "id", "label", _clamp_to_stars(oof_prediction).alias("predicted")
        ),
        rmse=sqrt(avg(F.pow(col("predicted") - label, 2))),
    )
    return TrainingResult(model, predictions, metrics["rmse"])


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add ``features``: an L2-normalized vector of hashed title and body words, with negated words as separate terms."""
    content = col("_content")
    plain = _words(regexp_replace(content, _NEGATION_PATTERN, " not "))
    negated = _words(
        concat_ws(" ", regexp_extract_all(content, lit(_NEGATION_PATTERN), 1))
    )
    df = reviews.withColumn("_content", lower(concat_ws("\n", "title", "reviewtext")))
    df = df.withColumn(
        "_words",
        concat(plain, transform(negated, lambda word: concat(lit("not "), word))),
    )
    hashed = HashingTF(
        inputCol="_words", outputCol="_present", numFeatures=_N_FEATURES, binary=True
    ).transform(df)
    return Normalizer(inputCol="_present", outputCol="features").transform(hashed)


def _words(content: Column) -> Column:
    return regexp_extract_all(content, lit(_WORD_PATTERN), 0)


def _prediction_column_name(fold: int) -> str:
    return f"_guess_{fold}"


def _clamp_to_stars(prediction: Column) -> Column:
    return F.round(clamp(prediction, MIN_STARS, MAX_STARS), _DECIMALS)
