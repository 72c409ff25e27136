"""The daily data-quality job."""

import json

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import ddl, quote
from churnkeel.functions.values import FRACTIONAL_TYPES
from churnkeel.jobs.datasets import snapshot_baseline
from churnkeel.jobs.logs import RunLog
from churnkeel.jobs.outputs import resolve_run_id, only_warn
from churnkeel.models.preprocessing import fit_from_counts
from churnkeel.operators.distances import PairedCounts, drift_report
from churnkeel.operators.frequencies import coverage, filter_features
from churnkeel.operators.profile import Profile
from churnkeel.operators.psi import DriftBaseline, exact_cuts
from churnkeel.operators.roles import candidate_columns, infer_roles
from churnkeel.plans.frames import with_columns, create_local_df, union
from churnkeel.plans.joins import materialize_summary
from churnkeel.plans.lineage import materialize
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import Features, Schema
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources import files, formats
from churnkeel.sources.store import VersionStore
from churnkeel.sources.tables import read_labelled_dataset

_PSI_SCHEMA: Schema = {"feature": "string", "role": "string", "psi": "double"}
_COLUMN_REPORT_SCHEMA: Schema = {
    **_PSI_SCHEMA,
    "missing_count": "bigint",
    "missing_pct": "double",
    "n_unique": "bigint",
    "distance": "double",
    "drifted": "boolean",
}


def check_quality(
    spark: SparkSession,
    dataset: str,
    baseline: str,
    output: str,
    run_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Profile a table of any schema, measure each feature's drift from the baseline, and publish the reports.

    The policy's label column is required; the ID column is optional. All other column roles are inferred
    from the baseline, which is created if it does not exist. Infinite values are treated as missing.
    The ``psi``, ``drift``, ``quality``, ``categories`` and ``columns`` CSV reports are published together under
    ``<output>/reports/quality/<run_id>``, once per run ID. Returns the ``columns`` report of per-column statistics.
    """
    current_df = read_labelled_dataset(spark, dataset, policy.label_column)
    return compare_tables(
        current_df,
        snapshot_baseline(spark, dataset, baseline, policy),
        output,
        run_id,
        policy,
    )


def compare_tables(
    current: DataFrame,
    baseline: DataFrame,
    output: str,
    run_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the checks described in :func:`check_quality` on two DataFrames."""
    spark = current.sparkSession
    run_id = resolve_run_id(run_id)
    report_store = VersionStore(spark, f"{output}/reports/quality/{run_id}")
    if not report_store.latest():
        with report_store.draft() as report_dir:
            _write_reports(
                _nullify_non_finite(current),
                _nullify_non_finite(baseline),
                report_dir,
                policy,
            )

    report_dir = report_store.latest()
    report_df = formats.create_reader(spark, "csv").load(
        f"{report_dir}/columns", schema=ddl(_COLUMN_REPORT_SCHEMA)
    )
    row_counts = json.loads(files.read_text(spark, f"{report_dir}/rows.json"))
    RunLog(spark, output).record(
        "quality",
        run_id,
        row_counts,
        {f"psi_{row.feature}": row.psi for row in report_df.collect()},
    )
    return report_df


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    float_cols = {
        name: quote(name)
        for name, sql_type in df.dtypes
        if sql_type in FRACTIONAL_TYPES
    }
    return with_columns(
        df,
        **{
            name: f"IF(abs({expr}) < double('inf'), {expr}, NULL)"
            for name, expr in float_cols.items()
        },
    )


def _write_reports(
    current: DataFrame, baseline: DataFrame, report_dir: str, policy: Policy
) -> None:
    """Write the quality and drift reports.

    Role inference, the reports and the trial preprocessing fit share one frequency table that covers
    both datasets and excludes the ID column.
    """
    spark = current.sparkSession
    role_kwargs = {"target": policy.label_column, "id_column": policy.id_column}
    paired_counts = PairedCounts(
        baseline,
        current,
        [name for name in baseline.columns if name != policy.id_column],
    )
    baseline_counts = materialize(
        paired_counts.of_baseline(candidate_columns(baseline, **role_kwargs))
    )
    roles = infer_roles(
        baseline, baseline.columns, counts=baseline_counts, **role_kwargs
    )
    features = roles.features.within(current.columns)
    profile_features = Features(
        features.measures, (*features.codes, policy.label_column)
    ).within(current.columns)
    profile = Profile(
        current,
        profile_features,
        counts=paired_counts.of_current(profile_features.names),
    )

    def write_csv(name: str, df: DataFrame) -> DataFrame:
        formats.create_writer(df, "csv").save(f"{report_dir}/{name}")
        return df

    def report_psi() -> DataFrame:
        bin_edges = exact_cuts(filter_features(baseline_counts, features.measures))
        psi_rows = (
            DriftBaseline(baseline, features, cuts=bin_edges, counts=baseline_counts)
            .psi(current, counts=profile.counts)
            .collect()
        )
        psi_rows.sort(key=lambda row: (-row.psi, row.feature))
        row_counts = {
            "baseline_rows": roles.row_count,
            "current_rows": psi_rows[0].row_count if psi_rows else current.count(),
        }
        files.write_text(spark, f"{report_dir}/rows.json", json.dumps(row_counts))
        return write_csv(
            "psi",
            create_local_df(
                spark,
                ({**row.asDict(), "role": roles.role[row.feature]} for row in psi_rows),
                _PSI_SCHEMA,
            ),
        )

    def report_profile() -> DataFrame:
        summary_df, _ = run_concurrently(
            spark,
            lambda: write_csv("quality", materialize_summary(profile.summary())),
            lambda: write_csv("categories", profile.categories()),
        )
        unprofiled_cols = [
            name for name in current.columns if name not in profile_features.names
        ]
        return union([summary_df, coverage(paired_counts.of_current(unprofiled_cols))])

    def try_preprocessing() -> None:
        with only_warn("the trial fit of the preprocessing on the baseline"):
            fit_from_counts(baseline_counts, roles.features)

    *metric_dfs, _ = run_concurrently(
        spark,
        report_psi,
        report_profile,
        lambda: write_csv(
            "drift",
            materialize_summary(
                drift_report(baseline, current, features, paired=paired_counts)
            ),
        ),
        try_preprocessing,
    )
    role_rows = (
        {"feature": name, "role": roles.role.get(name)} for name in current.columns
    )
    report_df = create_local_df(
        spark, role_rows, {"feature": "string", "role": "string"}
    )
    for metric_df in metric_dfs:
        report_df = report_df.join(metric_df.drop("role"), "feature", "left")
    write_csv(
        "columns",
        report_df.select(*_COLUMN_REPORT_SCHEMA).fillna(
            0, ["missing_count", "n_unique"]
        ),
    )
