"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from churnkeel.jobs import (
    datasets,
    ingest,
    monitoring,
    quality,
    retraining,
    scoring,
    training,
)
from churnkeel.session import build_session, scratch_scope
from churnkeel.settings import Policy
from churnkeel.streaming import customers, predictions
from churnkeel.streaming.runner import Pace

JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest-customers": ingest.ingest_customers,
    "ingest-predictions": ingest.ingest_predictions,
    "read-inferred": ingest.read_inferred,
    "snapshot-baseline": datasets.snapshot_baseline,
    "refresh-dataset": datasets.refresh,
    "update-profile": datasets.update_profile,
    "sketch-distinct-values": datasets.sketch_distinct_values,
    "check-quality": quality.check_quality,
    "fit-preprocessor": training.fit_preprocessor,
    "tune": training.tune,
    "train": training.train,
    "train-and-explain": training.train_and_explain,
    "promote": training.promote,
    "score-batches": scoring.score_batches,
    "score-files": scoring.score_files,
    "score-deliveries": scoring.score_deliveries,
    "process-batch": retraining.process_batch,
    "publish-predictions": scoring.publish_predictions,
    "decide-retraining": retraining.decide,
    "run-cycle": retraining.run_cycle,
    "monitor-weeks": monitoring.monitor_weeks,
    "monitor-deliveries": monitoring.monitor_deliveries,
    "report-segments": monitoring.report_segments,
    "log-run-metrics": monitoring.log_run_metrics,
    "log-segment-metrics": monitoring.log_segment_metrics,
    "log-scoring-runs": monitoring.log_scoring_runs,
    "stream-ingest": customers.ingest_files,
    "stream-scoring": customers.score_rows,
    "stream-drift": customers.monitor_drift,
    "stream-quality": customers.count_quality,
    "stream-performance": predictions.track_performance,
    "stream-segments": predictions.track_segments,
    "stream-latest-scores": predictions.track_latest_scores,
}

# Dataclass parameters whose fields are exposed as individual CLI options.
_OPTION_GROUPS = {"policy": Policy, "pace": Pace}
_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    datetime.date | None: datetime.date.fromisoformat,
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS.get(annotation, str),
        required=required,
        default=None if required else default,
        help=None if required or default is None else f"default: {default}",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnkeel", description="Run a job of the churn model's life cycle."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            if parameter.name in _OPTION_GROUPS:
                for field in fields(_OPTION_GROUPS[parameter.name]):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    def resolve_arg(name: str) -> object:
        config_cls = _OPTION_GROUPS.get(name)
        return (
            config_cls(
                **{field.name: options[field.name] for field in fields(config_cls)}
            )
            if config_cls
            else options[name]
        )

    job = JOBS[options["job"]]
    spark = build_session(f"churnkeel {options['job']}")
    with scratch_scope(spark):
        result = job(
            spark,
            **{
                parameter.name: resolve_arg(parameter.name)
                for parameter in _get_job_parameters(job)
            },
        )
        if options["show"]:
            result.show(options["show"])
