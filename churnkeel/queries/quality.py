"""Data quality queries for the subscriber dataset and daily batches."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import array
from churnkeel.jobs import datasets
from churnkeel.jobs.quality import check_quality, compare_tables
from churnkeel.operators.dictionary import describe_columns
from churnkeel.operators.profile import Profile, outliers
from churnkeel.operators.roles import CATEGORICAL, NUMERICAL, infer_roles
from churnkeel.operators.sketches import approx_quantiles
from churnkeel.plans.frames import with_columns, create_local_df
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMERS,
    ID,
    NUMERIC_FEATURES,
    TARGET,
    Features,
)
from churnkeel.session import new_scratch_path
from churnkeel.settings import Policy
from churnkeel.sources.dictionary import read_dictionary
from churnkeel.sources.tables import load, read_table, table_path
from churnkeel.streaming import customers

_PROFILE_PERCENTS = (1, 25, 50, 75, 99)


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quality reports and return each feature's role, PSI against the baseline and missing counts."""
    dataset_path = table_path(data_dir, "subscribers")
    baseline_path = table_path(data_dir, "baseline")
    report = check_quality(
        spark, dataset_path, baseline_path, new_scratch_path(spark, "quality")
    ).filter("psi IS NOT NULL")
    return report.select(
        "feature", "role", "psi", "missing_count", "missing_pct", "n_unique"
    )


def own_table_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality job on a custom schema, comparing line items shipped from 1998 onward with earlier ones."""
    line_items = read_table(spark, table_path(data_dir, "lineitem"))
    baseline_filter = "coalesce(l_shipdate < TIMESTAMP_NTZ '1998-01-01', false)"
    policy = Policy(id_column="l_orderkey", label_column="l_returnflag")
    current = line_items.filter(f"NOT {baseline_filter}")
    output_path = new_scratch_path(spark, "quality")
    report = compare_tables(
        current, line_items.filter(baseline_filter), output_path, policy=policy
    )
    return report.selectExpr(
        "feature AS column_name",
        "role",
        "missing_count",
        "n_unique",
        "psi",
        "distance",
        "drifted",
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's role separately for the dataset, the baseline and the daily batches."""

    def infer_table_roles(table: str) -> list[dict]:
        roles = infer_roles(
            read_table(spark, table_path(data_dir, table)), list(CUSTOMERS)
        )
        return [
            {
                "table_name": table,
                "column_name": name,
                "n_unique": roles.n_unique[name],
                "role": role,
            }
            for name, role in roles.role.items()
        ]

    rows_per_table = run_concurrently(
        spark,
        *(
            partial(infer_table_roles, table)
            for table in ("subscribers", "baseline", "daily_batches")
        ),
    )
    schema = {
        "table_name": "string",
        "column_name": "string",
        "n_unique": "bigint",
        "role": "string",
    }
    roles_df = create_local_df(
        spark, (row for rows in rows_per_table for row in rows), schema
    )
    return with_columns(
        roles_df, is_feature=f"role IN ('{NUMERICAL}', '{CATEGORICAL}')"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feature and the target."""
    return Profile(
        load(spark, data_dir, "subscribers"),
        Features(NUMERIC_FEATURES, (*CATEGORICAL_FEATURES, TARGET)),
    ).summary()


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each value of the categorical features and the target."""
    return Profile(
        load(spark, data_dir, "subscribers"),
        Features(codes=(*CATEGORICAL_FEATURES, TARGET)),
    ).categories()


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's numeric feature values that fall outside the IQR fences."""
    return outliers(load(spark, data_dir, "subscribers"), NUMERIC_FEATURES, [ID])


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset column with its data dictionary description and missing value rate."""
    dictionary = read_dictionary(spark, table_path(data_dir, "data_dictionary"))
    return describe_columns(load(spark, data_dir, "subscribers"), dictionary)


def batch_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per batch to help detect dropped columns and unit changes."""
    profile = Profile(
        load(spark, data_dir, "daily_batches"), ALL_FEATURES, ["batch_date"]
    ).statistics()
    stat_columns = [
        "row_count",
        "missing_count",
        "missing_pct",
        "n_unique",
        "mean",
        "p1",
        "median",
        "p99",
    ]
    return with_columns(
        profile.select("batch_date", "feature", *stat_columns),
        missing_change="missing_pct - lag(missing_pct) OVER (PARTITION BY feature ORDER BY batch_date)",
    )


def profile_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature by area, including per-area quartiles and outlier counts."""
    profile = Profile(
        load(spark, data_dir, "subscribers"), Features(NUMERIC_FEATURES), ["area"]
    ).statistics()
    stat_columns = [
        "value_count",
        "missing_count",
        "mean",
        "std",
        "q1",
        "median",
        "q3",
        "outliers_count",
    ]
    return profile.select("area", "feature", *stat_columns)


def profile_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative profile as of each arrival date."""
    batches_path = table_path(data_dir, "daily_batches")
    output_path = new_scratch_path(spark, "running-profile")
    return datasets.update_profile(
        spark, batches_path, output_path, through=datetime.date.max
    )


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming quality counters per batch and numeric feature after all rows are processed."""
    batches_path = table_path(data_dir, "daily_batches")
    baseline_path = table_path(data_dir, "baseline")
    return customers.count_quality(
        spark, batches_path, baseline_path, new_scratch_path(spark, "live-quality")
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profile quantiles of each numeric feature in the daily batches, within a 0.1% rank error."""
    probabilities = [percent / 100 for percent in _PROFILE_PERCENTS]
    quantiles = approx_quantiles(
        load(spark, data_dir, "daily_batches"), NUMERIC_FEATURES, probabilities
    )
    explode_expr = f"inline(arrays_zip({array(map(str, _PROFILE_PERCENTS))}, quantiles)) AS (quantile_pct, estimate)"
    return quantiles.selectExpr("*", explode_expr).select(
        "feature", "quantile_pct", "value_count", "estimate"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column per week and overall, from stored daily sketches."""
    batches_path = table_path(data_dir, "daily_batches")
    return datasets.sketch_distinct_values(
        spark, batches_path, new_scratch_path(spark, "sketches")
    )
