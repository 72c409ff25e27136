"""Synthetic feature matrix for the gradient boosting tests."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from churnkeel.models.preprocessing import CategoricalStep, NumericStep, Preprocessing
from churnkeel.plans.frames import create_local_df

PREPROCESSING = Preprocessing(
    tuple(NumericStep(name, 0.0, -9.0, 9.0) for name in "xyz"),
    (CategoricalStep("kind", "a", tuple("abcd")),),
)


def make_feature_matrix(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate labeled rows with a continuous, a discrete, a constant and a one-hot encoded feature.

    Customer IDs include nulls and duplicates.
    """
    rng = np.random.default_rng(5)
    x = rng.normal(size=num_rows)
    y = rng.integers(-3, 4, num_rows)
    categories = rng.integers(4, size=num_rows)
    labels = rng.random(num_rows) < 1 / (1 + np.exp(-x * y / 2 - (categories == 2)))
    features = np.column_stack([x, y, np.zeros(num_rows), np.eye(4)[categories]])
    rows = (
        {"customer_id": i // 2 if i % 7 else None, "churn": int(label), "features": row}
        for i, (label, row) in enumerate(zip(labels, features.tolist()))
    )
    return create_local_df(
        spark,
        rows,
        {"customer_id": "bigint", "churn": "bigint", "features": "array<double>"},
    )
