"""The command-line runner lists queries and stores a query's result."""

from __future__ import annotations

from txwatch.__main__ import main, named_queries


def test_every_listed_query_is_callable():
    names = named_queries()
    assert "detect_all" in names and "monitor_dashboard" in names
    assert all(callable(fn) for fn in names.values())


def test_runs_a_query_into_a_folder(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    assert main(["amount_threshold", tables["sf0.001"], "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() > 0 and stored.columns[-1] == "anomaly"
