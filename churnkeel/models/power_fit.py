"""Maximum-likelihood estimation of Yeo-Johnson powers for many numeric features in a single pass.

The likelihood depends on a value x only through s = sign(x) * ln(1 + |x|), and is smooth in s. Spark
aggregates each feature into narrow buckets of s with three moments each. Two weighted points per bucket
reproduce those moments (Gaussian quadrature), which gives the likelihood at any power to about nine
digits. The power can then be optimized without rescanning the data.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from churnkeel.functions.power import signed_log, signed_log_of
from churnkeel.functions.sql import literal
from churnkeel.plans.frames import aggregate, with_columns, project

# Buckets are evenly spaced in the logit of the min-max normalized value, so they narrow towards both ends,
# which dominate at extreme powers. These two constants give at most about 7,100 buckets per feature.
_BUCKETS_PER_LOGIT = 128
_BOUNDARY_EPSILON = 1e-12
_SEARCH_LIMIT = 1e12


@dataclass(frozen=True)
class LogSummary:
    """Weighted points approximating the signed-log distribution of a feature with at least two distinct values."""

    logs: np.ndarray
    weights: np.ndarray

    def _mean(self, values: np.ndarray) -> float:
        return float((self.weights * values).sum() / self.weights.sum())

    def _rates(self, power: float) -> np.ndarray:
        """Return each point's rate in the transform (e^(rate * s) - 1) / rate."""
        return np.where(self.logs >= 0, power, power - 2)

    def origin(self, power: float) -> float:
        """Return the point with the largest exponential if all points have the same sign, otherwise 0.

        Offsetting the logarithms by this origin only shifts and rescales the transform, and prevents
        an extreme power from overflowing or rounding all values to the same double.
        """
        rates = self._rates(power)
        return (
            float(self.logs[np.argmax(rates * self.logs)])
            if rates.min() == rates.max()
            else 0.0
        )

    def _log_variance(self, power: float) -> float:
        """Compute the log variance, factoring out the largest exponential to avoid overflow and cancellation."""
        rates = self._rates(power)
        origin = self.origin(power)
        exponents = rates * (self.logs - origin)
        max_exponent = max(float(exponents.max()), 0.0)
        scaled = (
            (self.logs - origin)
            * _expm1_ratio(-np.abs(exponents))
            * np.exp(np.maximum(exponents, 0) - max_exponent)
        )
        variance = self._mean((scaled - self._mean(scaled)) ** 2)
        return math.log(max(variance, math.ulp(0.0))) + 2 * (
            max_exponent + rates[0] * origin
        )

    def log_likelihood(self, power: float) -> float:
        return float(
            self.weights.sum()
            * ((power - 1) * self._mean(self.logs) - self._log_variance(power) / 2)
        )

    def best_power(self) -> float:
        return _maximize_concave(self.log_likelihood)

    def scale(self, power: float, origin: float = 0.0) -> tuple[float, float]:
        """Return the mean and population standard deviation of the values transformed relative to ``origin``."""
        with np.errstate(over="ignore", invalid="ignore"):
            values = (self.logs - origin) * _expm1_ratio(
                self._rates(power) * (self.logs - origin)
            )
            mean = self._mean(values)
            return mean, math.sqrt(self._mean((values - mean) ** 2))


def summarize_logs(
    long_df: DataFrame, ranges: Mapping[int, tuple[float, float]]
) -> dict[int, LogSummary]:
    """Summarize long-format data (``slot``, ``value``, ``n``) by slot, given each slot's minimum and maximum.

    Slots with no range or a constant value are omitted.
    """
    log_bounds = {slot: map(signed_log_of, bounds) for slot, bounds in ranges.items()}
    spans = {
        slot: (low, high - low)
        for slot, (low, high) in log_bounds.items()
        if low < high
    }
    if not spans:
        return {}
    starts, widths = zip(
        *(spans.get(slot, (None, None)) for slot in range(max(spans) + 1))
    )
    normalized_df = project(
        long_df,
        "slot",
        "n",
        negative="value < 0",
        place=f"({signed_log('value')} - get({literal(starts)}, slot)) / get({literal(widths)}, slot)",
    )
    epsilon = literal(_BOUNDARY_EPSILON)
    bucketed_df = with_columns(
        normalized_df,
        bucket=f"floor({_BUCKETS_PER_LOGIT} * ln(greatest(place, {epsilon}) / greatest(1 - place, {epsilon})))",
    )
    moments_df = aggregate(
        with_columns(
            bucketed_df, d=f"place - 1 / (1 + exp(-bucket / {_BUCKETS_PER_LOGIT}))"
        ),
        ["slot", "negative", "bucket"],
        n="sum(n)",
        d1="sum(n * d) / sum(n)",
        d2="sum(n * d * d) / sum(n)",
        d3="sum(n * d * d * d) / sum(n)",
    )
    moments_pdf = (
        moments_df.where("d1 IS NOT NULL")
        .toArrow()
        .to_pandas()
        .sort_values(["bucket", "negative"])
    )
    return {
        int(slot): _quadrature(group, *spans[slot])
        for slot, group in moments_pdf.groupby("slot")
    }


def _quadrature(buckets: pd.DataFrame, start: float, width: float) -> LogSummary:
    """Compute two weighted points per bucket that match its count, mean, variance and skewness."""
    bucket, n, d1, d2, d3 = (
        buckets[name].to_numpy(float) for name in ("bucket", "n", "d1", "d2", "d3")
    )
    mean = 1 / (1 + np.exp(-bucket / _BUCKETS_PER_LOGIT)) + d1
    has_variance = d2 - d1**2 > 1e-10 * d2
    variance = np.where(has_variance, d2 - d1**2, 1.0)
    skew_offset = np.where(
        has_variance, (d3 - 3 * d1 * d2 + 2 * d1**3) / (2 * variance), 0.0
    )
    radius = np.sqrt(skew_offset**2 + variance)
    points = np.concatenate(
        [
            mean + has_variance * (skew_offset - radius),
            mean + has_variance * (skew_offset + radius),
        ]
    )
    weights = np.concatenate(
        [n * (1 + skew_offset / radius) / 2, n * (1 - skew_offset / radius) / 2]
    )
    return LogSummary(start + width * np.clip(points, 0, 1), weights)


def _expm1_ratio(z: np.ndarray) -> np.ndarray:
    return np.divide(np.expm1(z), z, out=np.ones_like(z), where=z != 0)


def _maximize_concave(objective: Callable[[float], float]) -> float:
    """Expand a bracket until it contains the maximum, then locate it by golden-section search."""
    low, high = -2.0, 4.0
    while low > -_SEARCH_LIMIT and objective(low) > objective(low / 2):
        low *= 2
    while high < _SEARCH_LIMIT and objective(high) > objective(high / 2):
        high *= 2
    step_ratio = (3 - math.sqrt(5)) / 2
    best = low + step_ratio * (high - low)
    best_value = objective(best)
    while high - low > 1e-7 + 1e-12 * abs(best):
        probe = (
            best + step_ratio * (high - best)
            if high - best > best - low
            else best - step_ratio * (best - low)
        )
        value = objective(probe)
        if value > best_value:
            best, probe, best_value = probe, best, value
        low, high = (low, probe) if probe > best else (probe, high)
    return best
