"""Logistic regression persisted as a table of feature weights.

The table is easy to audit, and scoring is plain arithmetic that runs in Spark's generated code.
Examples have a `split` column, a boolean `label` and a `features` struct of numeric fields.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.models.splits import IS_TRAINING
from tellerworks.plans.frames import literal_rows
from tellerworks.plans.reuse import checkpoint
from tellerworks.sources.store import Store

_INTERCEPT = "(intercept)"
# Floating-point sums across partitions vary slightly between runs; rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 6


def build_features(expressions: Mapping[str, str]) -> Column:
    """Build the `features` struct from named SQL expressions of roughly unit scale. Nulls become 0."""
    fields = (
        f"zeroifnull(CAST({expression} AS double)) AS {name}"
        for name, expression in expressions.items()
    )
    return F.expr(f"struct({', '.join(fields)}) AS features")


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds, with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, reg_param: float = 0.02) -> "LogisticModel":
        """Fit on the TRAIN split, falling back to the smoothed base rate if a class is missing or no feature varies.

        Iteratively reweighted least squares needs only a few passes, each a fixed-size aggregation.
        """
        train_df = checkpoint(examples.where(IS_TRAINING).select("label", "features.*"))
        feature_names = train_df.columns[1:]
        n_positives, n_negatives, *variance_flags = train_df.selectExpr(
            "count_if(label)",
            "count_if(NOT label)",
            *(f"min({name}) < max({name})" for name in feature_names),
        ).first()
        selected_features = [
            name
            for name, has_variance in zip(feature_names, variance_flags, strict=True)
            if has_variance
        ]
        if not (n_positives and n_negatives and selected_features):
            return cls(math.log((n_positives + 1) / (n_negatives + 1)), {})

        assembled_df = train_df.select(
            F.col("label").cast("double"),
            array_to_vector(F.array(*selected_features)).alias("features"),
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, maxIter=10, tol=0.01
        ).fit(assembled_df)
        weights = (
            round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients
        )
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS),
            dict(zip(selected_features, weights, strict=True)),
        )

    def score(self, examples: DataFrame, output_col: str) -> DataFrame:
        """Add each example's predicted probability as `output_col` and drop `features`."""
        terms = [
            f"{self.intercept}D",
            *(
                f"{weight}D * features.{feature}"
                for feature, weight in self.weights.items()
            ),
        ]
        return examples.withColumn(
            output_col, F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        ).drop("features")

    def save(self, store: Store, name: str) -> None:
        """Save the model as the table `name`, overwriting any previous version."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        with store.commit():
            store.replace(
                name,
                literal_rows(
                    store.spark, rows, "feature string, weight double"
                ).coalesce(1),
            )

    @classmethod
    def load(cls, store: Store, name: str) -> "LogisticModel":
        """Load the model from the table `name`."""
        weights = dict(store.read(name).collect())
        return cls(weights.pop(_INTERCEPT), weights)
