"""Shared helpers for job output: run IDs, report publishing and best-effort steps."""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from churnkeel.operators import curves
from churnkeel.plans.frames import project
from churnkeel.plans.lineage import materialize
from churnkeel.plans.tasks import run_concurrently
from churnkeel.sources.store import PartitionedTable

logger = logging.getLogger(__name__)


def resolve_run_id(run_id: str | None) -> str:
    """Validate the run ID for use as a directory name, or generate one if it is None."""
    if run_id is None:
        return uuid.uuid4().hex[:12]
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,99}", run_id):
        raise ValueError(
            f"a run id may hold only letters, digits, '.', '_' and '-', not {run_id!r}"
        )
    return run_id


@contextmanager
def only_warn(step: str) -> Iterator[None]:
    """Run a best-effort step, logging any exception as a warning instead of failing the job."""
    try:
        yield
    except Exception:
        logger.warning("%s failed", step, exc_info=True)


def publish_rows(rows: DataFrame, root: str) -> PartitionedTable:
    """Write a DataFrame of any size as CSV partitioned by run, overwriting only the partitions in ``rows``."""
    table = PartitionedTable(rows.sparkSession, root)
    table.publish(rows)
    return table


def publish_summaries(
    rows: DataFrame, root: str, key: str = "run_id", prefix: str = "run"
) -> None:
    """Write small summaries as JSON partitioned by ``key``, overwriting only the partitions in ``rows``."""
    PartitionedTable(rows.sparkSession, root, "json", key, prefix).publish(
        rows, summary=True
    )


def compute_chart_points(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Compute the ROC, precision-recall, gains and calibration curves, keyed by chart name."""
    points_df, gains_df = run_concurrently(
        predictions_df.sparkSession,
        lambda: materialize(curves.threshold_points(predictions_df, group_cols)),
        lambda: curves.cumulative_gains(predictions_df, group_cols),
    )
    return {
        "roc": project(points_df, *group_cols, *curves.ROC_COLUMNS),
        "precision_recall": project(points_df, *group_cols, *curves.PR_COLUMNS),
        "gains": gains_df,
        "calibration": curves.calibration_curve(predictions_df, group_cols),
    }


def publish_charts(predictions_df: DataFrame, root: str) -> None:
    """Write the data for each standard chart as CSV, partitioned by ``run_id``."""
    charts = compute_chart_points(predictions_df, ["run_id"])
    run_concurrently(
        predictions_df.sparkSession,
        *(partial(publish_rows, charts[name], f"{root}/{name}") for name in charts),
    )
