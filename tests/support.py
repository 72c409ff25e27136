"""Test helpers for comparing results, reading sample tables without Spark, and simulating job crashes."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from churnkeel.schema import TABLES
from churnkeel.sources import files


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    # Parquet statistics ignore NaN, so statistics propagation would make DuckDB assume a column has no NaNs.
    with duckdb.connect(
        config={"disabled_optimizers": "statistics_propagation"}
    ) as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    datasets = [
        [
            tuple(row)
            for row in (data.collect() if isinstance(data, DataFrame) else data)
        ]
        for data in (actual, expected)
    ]
    approx_cols = {
        i
        for rows in datasets
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: tuple) -> tuple[str, str]:
        rounded = [
            f"{value + 0.0:.6g}"
            for i, value in enumerate(row)
            if i in approx_cols and isinstance(value, float | int)
        ]
        return repr(
            [value for i, value in enumerate(row) if i not in approx_cols]
        ), repr(rounded)

    actual_rows, expected_rows = (sorted(rows, key=sort_key) for rows in datasets)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not is_close(*pair)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ; (actual, expected): {mismatches[0]}"


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_before_commit(output: str = "", after: int = 0) -> Iterator[None]:
    """Simulate a crash between writing data and committing to ``output``, once ``after`` matching commits succeed."""
    write_text = files.write_text
    allowed_commits = iter(range(after))

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if f"{output}/_commits/" in path and next(allowed_commits, None) is None:
            raise Stopped("stopped before a commit")
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", write_or_crash), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def write_files(
    directory: Path, contents: Mapping[str, Sequence[str]], line_end: str = "\n"
) -> str:
    for name, lines in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)
