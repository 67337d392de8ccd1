"""Fitted linear models, scored with native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import LABEL_COL
from staywise.functions import sql
from staywise.sources.storage import create_small_df

INTERCEPT = "intercept"
WEIGHTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model that uses hinge loss and returns the raw margin as its score."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    @classmethod
    def at(cls, features: Sequence[str], weights: np.ndarray) -> Self:
        """Build a model from a weight vector whose last element is the intercept."""
        return cls(tuple(features), tuple(weights[:-1].tolist()), float(weights[-1]))

    @classmethod
    def from_table(cls, weights_df: DataFrame, features: Sequence[str]) -> Self:
        """Load a saved model. Its terms must be exactly the intercept and the given features."""
        rows = weights_df.select("term", "coefficient").head(len(features) + 2)
        if sorted(term for term, _ in rows) != sorted([INTERCEPT, *features]):
            raise ValueError("the saved weights do not match the saved features")
        by_term = dict(rows)
        return cls(
            tuple(features),
            tuple(by_term[name] for name in features),
            by_term[INTERCEPT],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per term."""
        terms = [*zip(self.features, self.coefficients), (INTERCEPT, self.intercept)]
        return create_small_df(spark, terms, WEIGHTS_SCHEMA)

    def margin(self, inputs: str | None = None) -> Column:
        """Return the intercept plus the dot product of the coefficients and features."""
        products = (
            f"{sql.column(name, inputs)} * {sql.number(coefficient)}"
            for name, coefficient in zip(self.features, self.coefficients)
        )
        return F.expr(" + ".join([sql.number(self.intercept), *products]))

    def score(self, inputs: str | None = None) -> Column:
        """Return the margin, which ranks customers but is not a probability."""
        return self.margin(inputs)

    def objective(self, df: DataFrame, c: float) -> float:
        """Compute ``||coefficients||**2 / 2`` plus ``c`` times the unweighted loss over ``df``."""
        signed_margin_df = df.select(
            ((2 * F.col(LABEL_COL) - 1) * self.margin()).alias("agreement")
        )
        loss = signed_margin_df.agg(F.sum(self._loss(F.col("agreement")))).first()[0]
        return sum(coefficient**2 for coefficient in self.coefficients) / 2 + c * loss

    @staticmethod
    def _loss(signed_margin: Column) -> Column:
        return F.greatest(1 - signed_margin, F.lit(0.0))


class LogisticModel(LinearModel):
    """A linear model whose margin is the log-odds of staying."""

    def score(self, inputs: str | None = None) -> Column:
        """Return the probability that the customer stays."""
        return 1 / (1 + F.exp(-self.margin(inputs)))

    @staticmethod
    def _loss(signed_margin: Column) -> Column:
        return F.greatest(-signed_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(signed_margin))
        )


def margins(points: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute a batch's margins for several models.

    Each row of ``points`` holds one model's coefficients, with the intercept last. Terms are added
    one at a time because a matrix product may round identical rows differently.
    """
    terms = (
        np.outer(coefficients, values) for coefficients, values in zip(points.T, inputs)
    )
    return sum(terms, points[:, -1:])
