"""A logistic regression model and its preprocessing, scored as a single SQL expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import groupby, islice

from pyspark.sql import DataFrame

from churnkeel.functions.scores import sigmoid
from churnkeel.functions.sql import literal, total
from churnkeel.models.preprocessing import (
    FEATURES_COL,
    CategoricalStep,
    NumericStep,
    Preprocessing,
)
from churnkeel.plans.frames import with_columns
from churnkeel.schema import SCORE


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression model with ``weights`` in model matrix column order."""

    preprocessing: Preprocessing
    intercept: float
    weights: tuple[float, ...]

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a churn probability column to raw rows, looking up category weights instead of building a matrix."""
        dtypes = dict(df.dtypes)
        weights = iter(self.weights)
        terms = [
            f"{literal(next(weights))} * {step.scaled()}"
            for step in self.preprocessing.measures
        ]
        for step in self.preprocessing.codes:
            terms.append(
                f"get({literal([0.0, *islice(weights, len(step.categories))])}, {step.number(dtypes)})"
            )
        return with_columns(
            df, **{output_col: sigmoid(total([literal(self.intercept), *terms]))}
        )

    def score_matrix(self, matrix_df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a churn probability column to preprocessed rows."""
        products = f"zip_with({FEATURES_COL}, {literal(self.weights)}, (x, weight) -> x * weight)"
        return with_columns(
            matrix_df,
            **{
                output_col: sigmoid(
                    f"aggregate({products}, {literal(self.intercept)}, (a, b) -> a + b)"
                )
            },
        )

    def importances(self) -> list[float]:
        return [abs(weight) for weight in self.weights]

    def to_terms(self) -> dict:
        """Serialize the model to the registry format: ``intercept``, ``measure_terms`` and ``code_terms``."""
        weights = iter(self.weights)
        return {
            "intercept": self.intercept,
            "measure_terms": [
                {**asdict(step), "weight": next(weights)}
                for step in self.preprocessing.measures
            ],
            "code_terms": [
                {
                    "feature": step.feature,
                    "fill": step.fill,
                    "category": category,
                    "weight": next(weights),
                }
                for step in self.preprocessing.codes
                for category in step.categories
            ],
        }

    @classmethod
    def from_terms(cls, entry: Mapping) -> LinearModel:
        """Deserialize the output of :meth:`to_terms`. Matrix columns follow the stored term order."""
        numeric_steps = tuple(
            NumericStep(
                **{name: value for name, value in term.items() if name != "weight"}
            )
            for term in entry["measure_terms"]
        )
        categorical_steps = tuple(
            CategoricalStep(feature, fill, tuple(term["category"] for term in terms))
            for (feature, fill), terms in groupby(
                entry["code_terms"], lambda term: (term["feature"], term["fill"])
            )
        )
        weights = tuple(
            term["weight"] for term in [*entry["measure_terms"], *entry["code_terms"]]
        )
        return cls(
            Preprocessing(numeric_steps, categorical_steps), entry["intercept"], weights
        )
