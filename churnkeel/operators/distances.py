"""Distribution distances for detecting drift between baseline and current data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal, ratio
from churnkeel.operators.frequencies import HAS_VALUE, filter_features, value_counts
from churnkeel.plans.frames import aggregate, create_local_df, project, union
from churnkeel.plans.joins import Lookup
from churnkeel.plans.lineage import materialize
from churnkeel.plans.ordering import running_totals
from churnkeel.schema import Features

DRIFT_DISTANCE = 0.1
MIN_DEVIATION = 0.001


class PairedCounts:
    """Baseline, current and combined frequency tables. Counts for ``columns`` are computed once, on construction.

    A union would coerce the values of a column whose type differs between the datasets. Such columns,
    and those missing from either dataset or not in ``columns``, are counted on demand from the source rows.
    """

    def __init__(self, baseline: DataFrame, current: DataFrame, columns: Sequence[str]):
        self._baseline, self._current = baseline, current
        matching_dtypes = dict(set(baseline.dtypes) & set(current.dtypes))
        self._counted = [name for name in columns if name in matching_dtypes]
        self._counts = materialize(
            _count_paired_frequencies(baseline, current, self._counted)
        )

    def of_baseline(self, columns: Sequence[str]) -> DataFrame:
        """Return the :func:`value_counts` of the baseline data."""
        return self._of_side(self._baseline, "b", columns)

    def of_current(self, columns: Sequence[str]) -> DataFrame:
        """Return the :func:`value_counts` of the current data."""
        return self._of_side(self._current, "c", columns)

    def of_both(self, columns: Sequence[str]) -> DataFrame:
        """Return the materialized table with each value's baseline count ``b`` and current count ``c``."""
        cached_df = filter_features(self._counts, columns)
        uncached_cols = self._uncounted(columns)
        return (
            union(
                [
                    cached_df,
                    materialize(
                        _count_paired_frequencies(
                            self._baseline, self._current, uncached_cols
                        )
                    ),
                ]
            )
            if uncached_cols
            else cached_df
        )

    def _of_side(
        self, df: DataFrame, count_col: str, columns: Sequence[str]
    ) -> DataFrame:
        counts_df = project(
            self._counts.filter(f"{count_col} > 0"),
            "feature",
            "value",
            "text",
            n=count_col,
        )
        cached_df = filter_features(counts_df, columns)
        uncached_cols = self._uncounted(columns)
        return (
            union([cached_df, value_counts(df, uncached_cols)])
            if uncached_cols
            else cached_df
        )

    def _uncounted(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name not in self._counted]


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    features: Features,
    threshold: float = DRIFT_DISTANCE,
    *,
    paired: PairedCounts | None = None,
) -> DataFrame:
    """Return one row per feature with both datasets' counts and missing rates, a ``distance`` and a ``drifted`` flag.

    Numeric features report the Kolmogorov-Smirnov statistic ``ks`` and use the Wasserstein distance,
    in baseline standard deviations. Categorical features use the Jensen-Shannon distance. These metrics are
    null if either dataset has no values. ``drifted_share`` is the fraction of features that drifted.

    Pass ``paired`` to reuse precomputed counts for the two DataFrames.
    """
    features = features.within(set(baseline.columns) & set(current.columns))
    if paired is None:
        counts_df = materialize(
            _count_paired_frequencies(baseline, current, features.names)
        )
    else:
        counts_df = paired.of_both(features.names)
    feature_stats = Lookup.of(
        aggregate(
            counts_df,
            ["feature"],
            baseline_rows="sum(b)",
            current_rows="sum(c)",
            baseline_values=f"sum(IF({HAS_VALUE}, b, 0L))",
            current_values=f"sum(IF({HAS_VALUE}, c, 0L))",
            center=ratio("sum(b * value)", f"sum(IF({HAS_VALUE}, b, 0L))"),
        )
    )
    comparable_stats = feature_stats.view(
        feature_stats.frame.filter("baseline_values > 0 AND current_values > 0")
    )
    numeric_df = filter_features(counts_df, features.measures).filter(HAS_VALUE)
    categorical_df = filter_features(counts_df, features.codes).filter(HAS_VALUE)
    distances_df = union(
        [
            _cdf_distances(
                comparable_stats.attach(numeric_df, ["feature"]), numeric_df
            ),
            _jensen_shannon(comparable_stats.attach(categorical_df, ["feature"])),
        ]
    )

    features_df = create_local_df(
        counts_df.sparkSession,
        ({"feature": name} for name in features.names),
        {"feature": "string"},
    )
    has_drifted = f"coalesce(distance >= {literal(threshold)}, false)"
    count_cols = ("baseline_rows", "current_rows", "baseline_values", "current_values")
    return project(
        features_df.join(feature_stats.frame, "feature", "left").join(
            distances_df, "feature", "left"
        ),
        "feature",
        **{name: f"coalesce({name}, 0)" for name in count_cols},
        baseline_missing=ratio("baseline_rows - baseline_values", "baseline_rows"),
        current_missing=ratio("current_rows - current_values", "current_rows"),
        ks="ks",
        distance="distance",
        drifted=has_drifted,
        # The unpartitioned window is safe because there is only one row per feature.
        drifted_share=f"avg(int({has_drifted})) OVER ()",
    )


def _count_paired_frequencies(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a combined frequency table with the baseline count ``b`` and the current count ``c``."""
    combined_df = union(
        project(df, *columns, _is_baseline=flag)
        for df, flag in ((baseline, "true"), (current, "false"))
    )
    return value_counts(
        combined_df, columns, b="count_if(_is_baseline)", c="count_if(NOT _is_baseline)"
    )


def _cdf_distances(counts_df: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and normalized Wasserstein distance from the two CDFs.

    The area between the CDFs uses summation by parts (each value times the change in the CDF gap at
    that value), which avoids looking up adjacent rows.
    """
    cumulative_df = running_totals(
        counts_df, ["feature"], ["value"], ["b", "c"], sample_from=sample_from
    )
    gap_before = "abs((b_through - b) / b_total - (c_through - c) / c_total)"
    gap_after = "abs(b_through / b_total - c_through / c_total)"
    stddev = "sqrt(sum(b * (value - center) * (value - center)) / sum(b))"
    area = f"abs(sum((value - center) * ({gap_before} - {gap_after})))"
    return aggregate(
        cumulative_df,
        ["feature"],
        ks=f"max({gap_after})",
        distance=f"{area} / greatest({stddev}, {literal(MIN_DEVIATION)})",
    )


def _jensen_shannon(counts_df: DataFrame) -> DataFrame:
    probabilities_df = project(
        counts_df, "feature", p="b / baseline_values", q="c / current_values"
    )
    divergence = "sum(IF(p > 0, p * ln(2 * p / (p + q)), 0) + IF(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"
    return aggregate(
        probabilities_df, ["feature"], distance=f"sqrt(greatest({divergence}, 0))"
    )
