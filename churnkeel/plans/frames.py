"""DataFrame helpers for building plans from SQL expressions and collecting results with a size limit."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnkeel.functions.sql import ddl, quote, quote_all
from churnkeel.schema import Schema


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quote(name)}" for name, expr in expressions.items()]


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named SQL expressions."""
    return df.selectExpr(*quote_all(kept), *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns with the named SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(
    df: DataFrame, group_cols: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the named SQL aggregates."""
    return df.groupBy(*quote_all(group_cols)).agg(
        *map(F.expr, _alias_expressions(agg_exprs))
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small single-partition DataFrame (e.g. fitted parameters) that needs no Python worker to read."""
    spark_schema = StructType.fromDDL(ddl(schema))
    table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
