"""Check that every query expressible in SQL returns the same result as its DuckDB reference query."""

import importlib
import pkgutil

import pytest

from churnkeel import queries
from tests.support import assert_same_rows, run_sql


def collect_query_cases() -> list:
    cases = []
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            continue
        query_module = importlib.import_module(module.name)
        sql_module = importlib.import_module(f"{module.name}_sql")
        for name, sql in vars(sql_module).items():
            if name.isupper() and callable(getattr(query_module, name.lower(), None)):
                cases.append(
                    pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )
                )
    return cases


@pytest.mark.parametrize(("query", "sql"), collect_query_cases())
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    columns, expected = run_sql(sql, data_dir)
    result = query(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
