"""Brute-force reference implementations of the numerical methods, in NumPy and pandas."""

import numpy as np
import pandas as pd

from churnkeel.schema import CUSTOMERS, Features


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    x = np.asarray(x, np.longdouble)
    power = np.longdouble(power)
    result, nonneg = np.empty_like(x), x >= 0
    result[nonneg] = (
        np.log1p(x[nonneg]) if power == 0 else ((x[nonneg] + 1) ** power - 1) / power
    )
    result[~nonneg] = (
        -np.log1p(-x[~nonneg])
        if power == 2
        else -((1 - x[~nonneg]) ** (2 - power) - 1) / (2 - power)
    )
    return result


def log_likelihood(x: np.ndarray, power: float) -> float:
    return (
        -len(x) / 2 * np.log(yeo_johnson(x, power).var())
        + (power - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()
    )


def best_power(x: np.ndarray) -> float:
    """Find the maximum-likelihood Yeo-Johnson power by hill climbing with an adaptive step size."""
    power, step = 1.0, 0.7
    while step > 1e-7:
        best = max(
            (power, power - step, power + step),
            key=lambda candidate: log_likelihood(x, candidate),
        )
        power, step = best, step / 4 if best == power else step * 1.3
    return power


def winsorize(column: pd.Series) -> np.ndarray:
    imputed = column.astype(float).fillna(column.median())
    return imputed.clip(imputed.quantile(0.01), imputed.quantile(0.99)).to_numpy()


def standardize(column: pd.Series) -> np.ndarray:
    clipped = winsorize(column)
    if clipped.min() == clipped.max():
        return np.zeros(len(clipped))
    transformed = yeo_johnson(clipped, best_power(clipped))
    return ((transformed - transformed.mean()) / transformed.std()).astype(float)


def format_value(name: str, value: object) -> str:
    return str(int(value)) if CUSTOMERS[name] == "bigint" else str(value)


def build_feature_matrix(pdf: pd.DataFrame, features: Features) -> pd.DataFrame:
    columns = {
        name: standardize(pdf[name])
        for name in features.measures
        if pdf[name].notna().any()
    }
    for name in features.codes:
        for value in pdf[name].dropna().unique():
            is_mode = value == pdf[name].mode().min()
            columns[f"{name}_{format_value(name, value)}"] = (pdf[name] == value) | (
                pdf[name].isna() & is_mode
            )
    return pd.DataFrame(columns, index=pdf.index).astype(float)


def ridge_probabilities(matrix: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.diag([0.0] + [1.0] * matrix.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (p - labels.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(
            (design_matrix.T * p * (1 - p)) @ design_matrix + penalty, gradient
        )
    return p


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def log_loss(labels: pd.Series, scores: pd.Series | float) -> float:
    return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()


def ks_distance(a: pd.Series, b: pd.Series) -> float:
    points = np.concatenate([a, b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (a, b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def is_approx_quantile(
    estimate: float, values: pd.Series, quantile: float, relative_error: float = 0.001
) -> bool:
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    n = len(values)
    return (
        n_below <= (quantile + relative_error) * n + 1
        and n_at_or_below >= (quantile - relative_error) * n - 1
    )
