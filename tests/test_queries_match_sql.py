"""Every query with a DuckDB SQL equivalent returns the same columns and rows as that SQL."""

import importlib
import pkgutil

import pyarrow as pa
import pytest

from chesslake import queries
from tests.helpers import assert_same_rows, run_sql


def _discover_sql_queries():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"{queries.__name__}.{name}")
        statements = vars(importlib.import_module(f"{module.__name__}_sql"))
        for query_name, query in vars(module).items():
            is_defined_in_module = getattr(query, "__module__", None) == module.__name__
            if is_defined_in_module and query_name.upper() in statements:
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


def _get_column_base_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


@pytest.mark.parametrize(("query", "statement"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_base_types(actual) == _get_column_base_types(expected)
    assert_same_rows(actual, expected)
