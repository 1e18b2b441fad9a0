"""Linear models trained with Spark ML, saved as coefficients and scored as column expressions.

Training and scoring rows have a ``features`` struct of non-null numbers. Each training iteration
aggregates a small vector over the examples. Scoring is plain arithmetic that needs no UDF.
"""

import math
from dataclasses import asdict, dataclass, field, replace
from typing import Literal, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import MODELS, Warehouse

Link = Literal["logit", "log"]

# The ridge penalty is worth roughly this many examples, so regularization weakens with more data.
PRIOR_EXAMPLES = 10
TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts a probability (logit link) or a positive amount (log link)."""

    link: Link
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    ranges: dict[str, list[float]] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return a column expression that scores a row's features.

        Features are clipped to their training range to avoid extrapolating for outliers like bots.
        Rounding to six decimals hides floating-point noise from task completion order in training.
        """
        score = lit(self.intercept)
        for name, weight in self.weights.items():
            low, high = map(lit, self.ranges[name])
            score += weight * least(greatest(f"features.{name}", low), high)
        return F.round(1 / (1 + exp(-score)) if self.link == "logit" else exp(score), 6)

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save this model as the latest version of ``name``, keeping earlier versions."""
        model_dir = warehouse.root / MODELS / name
        model_dir.add_record(f"{len(model_dir.names()) + 1:06d}.json", asdict(self))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load the latest version of the model ``name``."""
        folder = warehouse.root / MODELS / name
        versions = folder.names()
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {folder.path}")
        return cls(**folder.read_record(versions[-1]))


def log1p_sum(value: Column, condition: Column) -> Column:
    """Return ln(1 + sum of ``value``) over rows matching ``condition``, or 0 if not positive."""
    return log1p(greatest(F.sum(when(condition, value)), lit(0)))


def fit_probability_model(train_df: DataFrame, label: Column) -> LinearModel:
    """Fit a logistic regression for the probability that ``label`` is true."""
    with Scratch(train_df.sparkSession) as scratch:
        labelled_df = scratch.stage(
            train_df.select("features", label.cast("double").alias("label"))
        )
        if model := _fit(labelled_df, LogisticRegression(tol=TOLERANCE), "logit"):
            return model
        positives, total = labelled_df.agg(
            count_if(col("label") == 1), count("*")
        ).first()
    return LinearModel("logit", math.log((positives + 0.5) / (total - positives + 0.5)))


def fit_amount_model(train_df: DataFrame, amount: Column) -> LinearModel:
    """Fit a log-linear regression on the rows where ``amount`` is positive.

    The target is log-transformed so that the largest amounts do not dominate the weights. The
    intercept is then calibrated so that predictions sum to the actual total of those rows.
    """
    positive_df = train_df.filter(amount > 0).select(
        "features", log(amount).alias("label")
    )
    with Scratch(train_df.sparkSession) as scratch:
        labelled_df = scratch.stage(positive_df)
        model = _fit(
            labelled_df, LinearRegression(solver="normal"), "log"
        ) or LinearModel("log")
        (correction,) = labelled_df.agg(
            F.sum(exp("label")) / F.sum(model.prediction())
        ).first()
    return replace(model, intercept=model.intercept + math.log(correction or 1))


def _fit(
    labelled_df: DataFrame, estimator: LogisticRegression | LinearRegression, link: Link
) -> LinearModel | None:
    """Fit a model, or return None if the label or every feature is constant, as in a new game."""
    train_df = labelled_df.select("label", "features.*")
    range_exprs = (array(F.min(name), F.max(name)) for name in train_df.columns)
    row_count, *ranges = train_df.agg(count("*"), *range_exprs).first()
    varying_ranges = {
        name: bounds
        for name, bounds in zip(train_df.columns, ranges)
        if bounds[0] != bounds[1]
    }
    if not varying_ranges.pop("label", None) or not varying_ranges:
        return None
    vectors_df = VectorAssembler(
        inputCols=list(varying_ranges), outputCol="features"
    ).transform(train_df)
    spark_model = estimator.setRegParam(PRIOR_EXAMPLES / row_count).fit(vectors_df)
    weights = dict(zip(varying_ranges, spark_model.coefficients.toArray().tolist()))
    return LinearModel(link, spark_model.intercept, weights, varying_ranges)
