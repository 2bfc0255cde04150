"""Physical-plan checks: the batch queries stay in the JVM, push their
filters into the scan and use the exchanges they are designed for."""

from __future__ import annotations

import re

import pytest

from txwatch.plans import queries

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|RoundRobinPartitioning\(\d+\))", plan)


BATCH = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(queries, name).__module__ == queries.__name__
    and not name.startswith(("write_", "backfill", "load_"))
]


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans_have_no_python(spark, tables, name):
    plan = physical_plan(getattr(queries, name)(spark, tables["sf0.001"]))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", ["detect_all", "location_changes", "moving_average_spikes", "limit_breaches"])
def test_card_rules_use_one_exchange(spark, tables, name):
    plan = physical_plan(getattr(queries, name)(spark, tables["sf0.01"]))
    found = exchanges(plan)
    assert len(found) == 1 and found[0].startswith("hashpartitioning(card_id"), found


def test_threshold_filter_reaches_the_scan(spark, tables):
    plan = physical_plan(queries.amount_threshold(spark, tables["sf0.01"]))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(transaction_value,100\.0\)", plan), plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = physical_plan(queries.approx_active_cards(spark, tables["sf0.01"]))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["card_id", "event_time", "transaction_value"]


@pytest.mark.parametrize("name", ["alarm_topic_reconciliation", "alarm_latency"])
def test_topics_meet_by_shuffle(spark, tables, name):
    plan = physical_plan(getattr(queries, name)(spark, tables["sf0.001"]))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_only_charges_inside_a_block_are_shuffled(spark, tables):
    plan = physical_plan(queries.simulate_card_blocking(spark, tables["sf0.001"]))
    sides = plan.split("Exchange hashpartitioning(seq")[1:]
    assert len(sides) == 2 and all("BroadcastHashJoin" in side.split("Exchange")[0] for side in sides), plan


def test_card_rules_share_their_windows(spark, tables):
    """One window serves position, mean and place; only possible alarms reach the last one."""
    plan = physical_plan(queries.detect_all(spark, tables["sf0.001"]))
    windows = re.findall(r"(Filter|Project|Window|Sort|SortAggregate|Exchange)[ (]", plan[: plan.index("Exchange")])
    assert windows.count("Window") == 3 and windows.count("Sort") == 2, plan
    last = plan.split(" Window [")[1]
    assert "first_limit" in last and "Filter" in last, plan
