"""Unpivot wide tables to long format (one row per value), so that one aggregation covers all columns.

The source column is identified by a small integer index, ``slot``, which is cheap to hash and shuffle.
Column names are restored after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.sql import array, literal, quote_all
from churnkeel.functions.values import number
from churnkeel.plans.frames import with_columns


def melt(
    df: DataFrame, value_exprs: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions in ``value_exprs`` into ``slot`` and ``value``, keeping ``id_cols``."""
    return df.selectExpr(
        *quote_all(id_cols), f"posexplode({array(value_exprs)}) AS (slot, value)"
    )


def melt_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format; ``value`` is a double and is null where missing."""
    array_expr = f"CAST({array(map(number, measures))} AS array<double>)"
    return df.selectExpr(
        *quote_all(id_cols), f"posexplode({array_expr}) AS (slot, value)"
    )


def slots_to_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the ``slot`` index with a ``feature`` column holding the source column name."""
    return with_columns(
        df, feature=f"string({literal(list(feature_names))}[slot])"
    ).drop("slot")


def features_to_slots(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace ``feature`` with its ``slot`` index, for joining per-feature parameters to long-format data."""
    names_expr = f"CAST({literal(list(feature_names))} AS array<string>)"
    return with_columns(
        df, slot=f"int(array_position({names_expr}, feature)) - 1"
    ).drop("feature")
