"""Test that generated code for wide expressions can be JIT-compiled, even in a caller-provided SparkSession."""

import pytest
from pyspark.sql import DataFrameWriter
from churnkeel.queries import scoring
from tests.support import Stopped

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def capture_method_limit_on_write(column, query, spark, data_dir, monkeypatch) -> int:
    """Return the hugeMethodLimit in effect when the query first writes the column. The JIT limit is 8,000 bytes."""
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)

    def intercept_write(writer, *args, **kwargs):
        if column in writer._df.columns:
            raise Stopped(int(session.conf.get(HUGE_METHOD_LIMIT_KEY)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", intercept_write)
    with pytest.raises(Stopped) as exc_info:
        query(session, data_dir)
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    return exc_info.value.args[0]


def test_backtest_scoring_caps_method_size_at_jit_limit(spark, odd, monkeypatch):
    assert (
        capture_method_limit_on_write(
            "model_version", scoring.model_version_backtest, spark, odd, monkeypatch
        )
        <= 8000
    )
