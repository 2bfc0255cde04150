"""Every query that has a DuckDB statement beside its code must agree with it,
on the smallest scale and on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

import txwatch
from tests.oracle import assert_same, duckdb_result
from txwatch.plans import queries, streams

SQL_FILES = sorted(Path(txwatch.__file__).parent.rglob("*.sql"))
JSON_COLUMNS = {"write_alarms": ("value",), "write_message_alarms": ("value",)}


def query_function(name: str):
    for module in (queries, streams):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, tables, sql_file, scale):
    name = sql_file.stem
    folder = tables[scale]
    expected = duckdb_result(sql_file.read_text(), folder)
    got = query_function(name)(spark, folder)
    assert_same(got, expected, json_cols=JSON_COLUMNS.get(name, ()))
