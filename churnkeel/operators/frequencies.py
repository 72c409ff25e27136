"""Frequency tables: the row count for each distinct value of each column.

A single scan with map-side aggregation reduces a wide table to a much smaller one, in which even a
heavily skewed value takes a single row. Distinct counts, modes, exact quantiles, moments and
preprocessing parameters are all derived from it.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal, is_in
from churnkeel.functions.values import common_type, present, format_category
from churnkeel.plans.frames import aggregate, project, union
from churnkeel.plans.reshape import melt

HAS_VALUE = "(value IS NOT NULL OR text IS NOT NULL)"
CATEGORY = f"coalesce(text, {format_category('value', 'double')})"
# Sort by descending frequency, breaking ties by ascending numeric value, then by string code point order.
BY_FREQUENCY = ("-n", "value", "text")


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Return one row per group, ``feature`` and distinct value, with its row count ``n``.

    Numbers are stored in ``value`` and strings in ``text``; integers are stored in both so that those
    beyond 2^53 stay distinct. A feature's missing values are counted in one row where both are null.
    ``agg_exprs`` are aggregations over other columns of ``df`` to compute instead of ``n``.
    """
    dtypes = dict(df.dtypes)
    cols_by_type = defaultdict(list)
    for name in columns:
        cols_by_type[common_type(dtypes[name])].append(name)
    passthrough_cols = (
        [name for name in dtypes if name not in columns] if agg_exprs else group_cols
    )
    agg_exprs = agg_exprs or {"n": "count(*)"}

    def count_for_type(dtype: str, names: Sequence[str]) -> DataFrame:
        """Count values for all columns of one type together, without reading the other types' columns."""
        value_exprs = [f"{dtype}({present(name, dtypes[name])})" for name in names]
        return project(
            aggregate(
                melt(df, value_exprs, passthrough_cols),
                [*group_cols, "slot", "value"],
                **agg_exprs,
            ),
            *group_cols,
            *agg_exprs,
            feature=f"string({literal(names)}[slot])",
            value="double(NULL)" if dtype == "string" else "double(value)",
            text="string(NULL)" if dtype == "double" else "string(value)",
        )

    return union(
        count_for_type(dtype, names)
        for dtype, names in (cols_by_type or {"double": []}).items()
    )


def filter_features(counts_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter a per-feature table to the named features."""
    return counts_df.filter(is_in("feature", names))


def coverage(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``missing_count``, ``missing_pct`` and ``n_unique`` per group and feature."""
    missing_count = f"sum(IF({HAS_VALUE}, 0L, n))"
    return aggregate(
        counts_df,
        [*group_cols, "feature"],
        row_count="sum(n)",
        missing_count=missing_count,
        missing_pct=f"{missing_count} / sum(n)",
        n_unique=f"count_if({HAS_VALUE})",
    )


def compute_modes(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each feature's mode as a string in ``top``, omitting features whose values are all missing."""
    keys = [*group_cols, "feature"]
    modes_df = aggregate(
        counts_df.filter(HAS_VALUE),
        keys,
        best=f"min(struct({', '.join(BY_FREQUENCY)}))",
    )
    return project(
        project(modes_df, *keys, value="best.value", text="best.text"),
        *keys,
        top=CATEGORY,
    )
