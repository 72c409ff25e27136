"""Standalone preprocessing transforms, for use outside the full pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.power import yeo_johnson
from churnkeel.functions.sql import literal, total
from churnkeel.functions.values import number, present
from churnkeel.models.power_fit import summarize_logs
from churnkeel.models.preprocessing import fit_bounds
from churnkeel.operators.frequencies import compute_modes, filter_features, value_counts
from churnkeel.operators.moments import compute_moments
from churnkeel.plans.frames import with_columns, create_local_df
from churnkeel.plans.lineage import materialize
from churnkeel.plans.reshape import melt_measures
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import Features


def impute(df: DataFrame, train_df: DataFrame, features: Features) -> DataFrame:
    """Impute missing values with the training medians and modes, counting imputations per row in ``filled_count``.

    Numeric features are cast to double. If a feature has no training values, its missing values are returned as null.
    """
    counts_df = materialize(value_counts(train_df, features.names))
    steps, mode_rows = run_concurrently(
        df.sparkSession,
        lambda: fit_bounds(counts_df, features.measures),
        lambda: compute_modes(filter_features(counts_df, features.codes)).collect(),
    )
    dtypes = dict(df.dtypes)
    value_exprs = {name: number(name) for name in features.measures}
    value_exprs |= {name: present(name, dtypes[name]) for name in features.codes}
    fill_exprs = {step.feature: literal(step.fill) for step in steps}
    fill_exprs |= {
        row.feature: f"CAST({literal(row.top)} AS {dtypes[row.feature]})"
        for row in mode_rows
    }
    return with_columns(
        df,
        filled_count=total(f"int({value_exprs[name]} IS NULL)" for name in fill_exprs),
        **{
            name: f"coalesce({expr}, {fill_exprs.get(name, 'NULL')})"
            for name, expr in value_exprs.items()
        },
    )


def winsorize(
    df: DataFrame, train_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Impute with the training median, then clip to the 1% and 99% quantiles of the imputed training column."""
    steps = fit_bounds(materialize(value_counts(train_df, numeric_cols)), numeric_cols)
    return with_columns(
        df,
        **{name: number(name) for name in numeric_cols}
        | {step.feature: step.clipped() for step in steps},
    )


def standardize(
    df: DataFrame, train_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Scale by the training mean and population standard deviation (1 if constant); null without training values."""
    scaled_exprs = dict.fromkeys(numeric_cols, "double(NULL)")
    for row in (
        compute_moments(train_df, numeric_cols).filter("value_count > 0").collect()
    ):
        stddev = (row.squares / row.value_count) ** 0.5 if row.min < row.max else 1.0
        scaled_exprs[row.feature] = (
            f"({number(row.feature)} - {literal(row.mean)}) / {literal(stddev)}"
        )
    return with_columns(df, **scaled_exprs)


def fit_powers(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return the maximum-likelihood Yeo-Johnson ``power`` and its ``log_likelihood`` for each raw numeric feature.

    With fewer than two distinct values the power is 1 and the likelihood is null.
    """
    results = [
        {"feature": name, "value_count": 0, "power": 1.0} for name in numeric_cols
    ]
    ranges = {}
    for row in compute_moments(df, numeric_cols).filter("value_count > 0").collect():
        slot = numeric_cols.index(row.feature)
        results[slot]["value_count"], ranges[slot] = row.value_count, (row.min, row.max)
    for slot, summary in summarize_logs(
        with_columns(melt_measures(df, numeric_cols), n="1L"), ranges
    ).items():
        power = summary.best_power()
        results[slot].update(power=power, log_likelihood=summary.log_likelihood(power))
    schema = {
        "feature": "string",
        "value_count": "bigint",
        "power": "double",
        "log_likelihood": "double",
    }
    return create_local_df(df.sparkSession, results, schema)


def apply_powers(df: DataFrame, powers: Mapping[str, float]) -> DataFrame:
    """Apply the Yeo-Johnson transform to each column in ``powers``; missing values stay null."""
    return with_columns(
        df, **{name: yeo_johnson(number(name), power) for name, power in powers.items()}
    )
