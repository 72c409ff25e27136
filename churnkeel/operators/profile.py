"""Exact data-quality profiles: gaps, moments, quantiles, outliers, distinct values and modes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from churnkeel.functions.bins import IS_OUTLIER, tukey_fences
from churnkeel.functions.sql import ratio
from churnkeel.functions.values import present
from churnkeel.operators.frequencies import (
    BY_FREQUENCY,
    CATEGORY,
    HAS_VALUE,
    coverage,
    compute_modes,
    filter_features,
    value_counts,
)
from churnkeel.operators.quantiles import QUARTILES, quantiles
from churnkeel.plans.frames import aggregate, with_columns, create_local_df, project
from churnkeel.plans.joins import lookup_join
from churnkeel.plans.lineage import materialize
from churnkeel.plans.ordering import running_totals
from churnkeel.plans.reshape import (
    features_to_slots,
    melt,
    melt_measures,
    slots_to_features,
)
from churnkeel.schema import Features, Schema

SUMMARY_SCHEMA: Schema = {
    "feature": "string",
    "dtype": "string",
    "missing_count": "bigint",
    "missing_pct": "double",
    "n_unique": "bigint",
    **dict.fromkeys(("mean", "median", "std", "min", "max", "p1", "p99"), "double"),
    "outliers_count": "bigint",
    "top": "string",
}

_QUANTILES = {
    "p1": Fraction(1, 100),
    "q1": Fraction(1, 4),
    "median": Fraction(1, 2),
    "q3": Fraction(3, 4),
    "p99": Fraction(99, 100),
}


class Profile:
    """The profile of a table's features, per ``by`` group. The table is scanned once, on creation.

    Rows with a null group key are dropped. Pass ``counts`` to reuse an existing frequency table of
    exactly these features and groups and skip the scan.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        by: Sequence[str] = (),
        counts: DataFrame | None = None,
    ):
        self.features = features.within(df.columns)
        self.by = list(by)
        self._keys = [*by, "feature"]
        self._types = dict(df.dtypes)
        valid_df = df.dropna(subset=self.by) if by else df
        self._counts = materialize(
            value_counts(valid_df, self.features.names, by)
            if counts is None
            else counts
        )

    @property
    def counts(self) -> DataFrame:
        """The materialized frequency table that the profile is computed from."""
        return self._counts

    def statistics(self) -> DataFrame:
        """Return one row per group and feature. Numeric statistics are null for categorical features."""
        return coverage(self._counts, self.by).join(
            self._measure_statistics(), self._keys, "left"
        )

    def _measure_statistics(self) -> DataFrame:
        counts = filter_features(self._counts, self.features.measures)
        quantiles_df = project(
            quantiles(counts, self._keys, list(_QUANTILES.values())),
            *self._keys,
            **{name: f"quantiles[{i}]" for i, name in enumerate(_QUANTILES)},
        )
        joined = lookup_join(
            counts,
            with_columns(quantiles_df, **tukey_fences("q1", "q3")),
            self._keys,
            "left",
        )
        # Centre the moments on the median to preserve precision for large, nearly equal values.
        value_count = "sum(IF(value IS NULL, 0L, n))"
        deviation_sum = "sum(n * (value - median))"
        sum_squares = f"abs(sum(n * (value - median) * (value - median)) - {deviation_sum} * {ratio(deviation_sum, value_count)})"
        return aggregate(
            joined,
            self._keys,
            value_count=value_count,
            mean=f"max(median) + {ratio(deviation_sum, value_count)}",
            std=f"sqrt({ratio(sum_squares, f'{value_count} - 1')})",
            min="min(value)",
            max="max(value)",
            **{name: f"max({name})" for name in _QUANTILES},
            outliers_count=f"sum(IF({IS_OUTLIER}, n, 0L))",
        )

    def summary(self) -> DataFrame:
        """Return the quality report of an ungrouped profile: one row per feature, even for an empty table."""
        features_df = create_local_df(
            self._counts.sparkSession,
            (
                {
                    "feature": name,
                    "dtype": self._types[name],
                    "is_measure": name in self.features.measures,
                }
                for name in self.features.names
            ),
            {"feature": "string", "dtype": "string", "is_measure": "boolean"},
        )
        modes = compute_modes(filter_features(self._counts, self.features.codes))
        report = with_columns(
            features_df.join(self.statistics(), "feature", "left").join(
                modes, "feature", "left"
            ),
            missing_count="coalesce(missing_count, 0)",
            n_unique="coalesce(n_unique, 0)",
            outliers_count="IF(is_measure, coalesce(outliers_count, 0), NULL)",
        )
        return report.select(*SUMMARY_SCHEMA)

    def categories(self) -> DataFrame:
        """Return ``row_count``, ``share`` and ``frequency_rank`` for each value of each categorical feature."""
        counts = with_columns(
            filter_features(self._counts, self.features.codes).filter(HAS_VALUE),
            one="1L",
        )
        return project(
            running_totals(counts, self._keys, BY_FREQUENCY, ["n", "one"]),
            *self._keys,
            category=CATEGORY,
            row_count="n",
            share="n / n_total",
            frequency_rank="int(one_through)",
        )


def compute_outlier_bounds(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute ``low_fence`` and ``high_fence`` for each numeric column that has values, keyed by ``slot``."""
    quartiles = quantiles(
        materialize(value_counts(df, numeric_cols)), ["feature"], QUARTILES
    )
    return features_to_slots(
        project(quartiles, "feature", **tukey_fences("quantiles[0]", "quantiles[1]")),
        numeric_cols,
    )


def outliers(
    df: DataFrame, numeric_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return every value outside its column's Tukey fences, with the ``side`` and the ``fence`` it crosses."""
    values = lookup_join(
        melt_measures(df, numeric_cols, id_cols),
        compute_outlier_bounds(df, numeric_cols),
        ["slot"],
    )
    return project(
        slots_to_features(values.filter(IS_OUTLIER), numeric_cols),
        *id_cols,
        "feature",
        "value",
        side="IF(value < low_fence, 'low', 'high')",
        fence="IF(value < low_fence, low_fence, high_fence)",
    )


def compute_missing_rates(df: DataFrame) -> DataFrame:
    """Compute ``missing_pct``, the null or NaN fraction of each column (``feature``); null for empty input."""
    dtypes = df.dtypes
    missing_exprs = {
        f"gaps{i}": f"count_if({present(name, dtype)} IS NULL)"
        for i, (name, dtype) in enumerate(dtypes)
    }
    missing_counts = melt(
        aggregate(df, [], row_count="count(*)", **missing_exprs),
        list(missing_exprs),
        ["row_count"],
    )
    return project(
        slots_to_features(missing_counts, df.columns),
        "feature",
        missing_pct=ratio("value", "row_count"),
    )
