"""A stream that arrives shuffled and in pieces, and is stopped twice, ends like one that ran in one go."""

import random
from pathlib import Path

import pytest

from churnkeel.queries import (
    deliveries_sql,
    drift_sql,
    evaluation_sql,
    quality_sql,
    runs_sql,
    scoring_sql,
    segments_sql,
)
from churnkeel.schema import TABLES
from churnkeel.sources import files
from churnkeel.sources.tables import table_path
from churnkeel.streaming import customers, predictions
from churnkeel.streaming.runner import Pace
from tests import awkward
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql,
    stop_before_commit,
    write_files,
)

STREAM_CASES = [
    (
        customers.score_rows,
        ["daily_batches", "model_versions"],
        scoring_sql.STREAM_BATCH_SCORING,
    ),
    (
        customers.monitor_drift,
        ["daily_batches", "baseline"],
        drift_sql.STREAM_PSI_MONITOR,
    ),
    (
        customers.count_quality,
        ["daily_batches", "baseline"],
        quality_sql.STREAM_QUALITY_COUNTERS,
    ),
    (
        predictions.track_performance,
        ["predictions"],
        evaluation_sql.STREAM_DAILY_PERFORMANCE,
    ),
    (predictions.track_segments, ["predictions"], segments_sql.STREAM_SEGMENT_REPORT),
    (
        predictions.track_latest_scores,
        ["predictions"],
        runs_sql.STREAM_LATEST_SCORE_UPSERT,
    ),
]


def crash_after_commit(monkeypatch, run) -> None:
    """Stop once the table has a micro-batch but Spark's checkpoint does not, so that it is replayed."""
    write_text = files.write_text

    def write_and_stop(*arguments) -> None:
        write_text(*arguments)
        raise Stopped("stopped after a commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after"
    ):
        patch.setattr(files, "write_text", write_and_stop)
        run()


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_a_stream_resumes_without_losing_or_repeating_rows(
    spark, odd, tmp_path, output, monkeypatch, job, tables, sql
):
    streamed, *others = tables
    rows = awkward.tables()[streamed]
    random.Random(1).shuffle(rows)

    def deliver(piece: int) -> None:
        awkward.write_table(
            tmp_path / "arrivals" / f"{piece}.parquet", rows[piece::3], TABLES[streamed]
        )

    def run():
        inputs = [
            str(tmp_path / "arrivals"),
            *(table_path(odd, name) for name in others),
        ]
        return job(spark, *inputs, output, pace=Pace(files_per_batch=1))

    deliver(0)
    crash_after_commit(monkeypatch, run)
    deliver(1)
    with stop_before_commit():
        run()
    deliver(2)
    columns, expected = run_sql(sql, odd)
    assert_same_rows(run().select(columns), expected)


def test_landing_files_are_loaded_once(spark, odd, tmp_path, output, monkeypatch):
    contents: dict[str, list[str]] = {}
    for line in awkward.tables()["export_lines"]:
        contents.setdefault(line["file_name"], []).append(line["line_text"])
    landing = write_files(tmp_path / "landing", {"full.csv": contents.pop("full.csv")})
    crash_after_commit(
        monkeypatch, lambda: customers.ingest_files(spark, landing, output)
    )
    write_files(Path(landing), contents)
    counts = customers.ingest_files(spark, landing, output, Pace(files_per_batch=3))
    assert_same_rows(counts, run_sql(deliveries_sql.STREAM_CSV_INGEST, odd)[1])
