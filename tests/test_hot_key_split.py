"""Splitting hot keys into parts must not change any result.

With a tiny part size every busy card (and the global order) is cut into
many parts, so windows, lags and block statistics cross part boundaries;
the results must equal the unsplit plan exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.rows import amounts, tx_rows
from txwatch import schemas
from txwatch.operators import blocks, patterns, rules
from txwatch.operators import sequence as S
from txwatch.sources.tables import card_events, rule_input

SMALL_PARTS = 400

CASES = {
    "limit_breaches": lambda ev, pr: rules.limit_breaches(ev, part_rows=pr),
    "window_breach_counts": lambda ev, pr: rules.window_breach_counts(ev, part_rows=pr),
    "moving_average": lambda ev, pr: rules.moving_average(ev, part_rows=pr),
    "location_changes": lambda ev, pr: rules.location_changes(ev, part_rows=pr),
    "card_sequence_alarms": lambda ev, pr: rules.card_sequence_alarms(ev, part_rows=pr),
    "block_stats_global": lambda ev, pr: blocks.block_running_stats(ev, part_rows=pr),
    "block_stats_by_card": lambda ev, pr: blocks.block_running_stats(ev, by="card_id", part_rows=pr),
    "lookalike": lambda ev, pr: patterns.small_then_large(ev, gap=1, part_rows=pr),
    "isolated_spikes": lambda ev, pr: patterns.isolated_spikes(ev, part_rows=pr),
    "limit_changes": lambda ev, pr: patterns.limit_changes(ev, part_rows=pr),
    "late_arrivals": lambda ev, pr: patterns.late_arrivals(ev, part_rows=pr),
}


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_equals_unsplit(spark, tables, case, scale):
    events = card_events(spark, tables[scale])
    whole = CASES[case](events, 10**12).toPandas()
    split = CASES[case](events, SMALL_PARTS)
    assert_same(split, whole)


def test_split_really_splits(spark, tables):
    rows = rule_input(card_events(spark, tables["sf0.01"]))
    split = S.plan_split(rows, "card_id", "seq", SMALL_PARTS)
    assert split.active and split.hot
    parts = S.partitioned(rows, "card_id", "seq", split).groupBy("card_id", S.PART).count()
    # Every part of a hot card stays near the part size, and the fleet card
    # is spread over several parts.
    biggest = parts.agg({"count": "max"}).first()[0]
    assert biggest <= 2 * SMALL_PARTS
    per_card = parts.groupBy("card_id").count().agg({"count": "max"}).first()[0]
    assert per_card > 3


def test_parts_follow_arrival_order(spark, tables):
    """Parts of a hot card are consecutive ranges of seq: every seq of part p
    is below every seq of part p + 1."""
    rows = rule_input(card_events(spark, tables["sf0.01"]))
    split = S.plan_split(rows, "card_id", "seq", SMALL_PARTS)
    parts = (
        S.partitioned(rows, "card_id", "seq", split)
        .filter(F.col(S.PART) > 0)
        .groupBy("card_id", S.PART)
        .agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
        .orderBy("card_id", S.PART)
        .collect()
    )
    assert parts
    for a, b in zip(parts, parts[1:]):
        if a["card_id"] == b["card_id"]:
            assert a["hi"] < b["lo"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detect_all_split_equals_unsplit(spark, tables, scale):
    events = card_events(spark, tables[scale])
    whole = rules.detect_all(events, part_rows=10**12).toPandas()
    assert_same(rules.detect_all(events, part_rows=SMALL_PARTS), whole)


def test_halo_spans_several_tiny_parts(spark):
    """Card B has a few rows spread through card A's arrival range, so its
    first parts hold one row each; the part after them needs a halo drawn
    from all of them. Checked against a direct pandas computation."""
    import datetime as dt

    import pandas as pd

    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1000):
        rows.append((i * 10, "A", "U", 1000.0, 1.0, 1.0, float(i % 7 + 1), "t", t0 + dt.timedelta(seconds=i)))
    for j, s in enumerate([1005, 3005, 5005, 7005]):
        rows.append((s, "B", "U", 1000.0, 2.0, 2.0, float(100 + j), "t", t0 + dt.timedelta(seconds=j)))
    for i in range(1000):
        rows.append((10_000 + i * 10, "B", "U", 1000.0, 2.0, 2.0, float(i % 11 + 1), "t", t0 + dt.timedelta(seconds=2000 + i)))
    df = spark.createDataFrame(rows, schemas.TRANSACTION)

    got = rules.moving_average(df, part_rows=100).toPandas().sort_values("seq").reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=list(schemas.TRANSACTION_COLUMNS)).sort_values(["card_id", "seq"])
    pdf["moving_avg"] = pdf.groupby("card_id")["transaction_value"].transform(lambda s: s.rolling(100, min_periods=1).mean())
    pdf["rows_held"] = pdf.groupby("card_id").cumcount().add(1).clip(upper=100)
    want = pdf.sort_values("seq").reset_index(drop=True)
    assert list(got["seq"]) == list(want["seq"])
    assert (got["rows_held"].to_numpy() == want["rows_held"].to_numpy()).all()
    assert ((got["moving_avg"] - want["moving_avg"]).abs() < 1e-9).all()
    split = S.plan_split(df, "card_id", "seq", 100)
    assert "B" in [h[0] for h in split.hot]


def test_parts_are_even_when_the_numbering_jumps(spark):
    """One card's rows 0 to 9,999 with a single far value: equal row counts, not widths."""
    seq = F.when(F.col("id") == 9_999, F.lit(10**12)).otherwise(F.col("id"))
    rows = spark.range(10_000).select(F.lit("A").alias("card_id"), seq.alias("seq"))
    for key in ("card_id", None):
        split = S.plan_split(rows, key, "seq", SMALL_PARTS)
        sizes = [r["count"] for r in S.with_parts(rows, key, "seq", split).groupBy(S.PART).count().collect()]
        assert len(sizes) == 25
        assert max(sizes) <= 2 * SMALL_PARTS


def test_a_global_order_is_always_split(spark):
    split = S.plan_split(spark.range(1000).withColumnRenamed("id", "seq"), None, "seq")
    assert split.max_hot_parts >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("rows", [1_000, 10_000])
def test_rows_of_a_task_stay_the_same_in_larger_tables(spark, rows):
    spark.conf.set(S.PART_ROWS_CONF, "100")
    try:
        events = amounts(spark, [1.0] * rows).withColumn("card_id", F.col("seq").cast("string"))
        split = S.plan_split(events, "card_id", "seq")
        sizes = S.partitioned(events, "card_id", "seq", split).groupBy(F.spark_partition_id()).count()
        assert not split.hot and sizes.agg(F.max("count")).first()[0] <= 100
    finally:
        spark.conf.unset(S.PART_ROWS_CONF)


@pytest.mark.parametrize("part_rows", [10**12, 50])
def test_rows_without_a_place_time_or_finite_amount(spark, part_rows):
    rows = [{"transaction_value": 1.0} for _ in range(120)]
    rows[20] = {"latitude": None}
    rows[70] = {"transaction_value": 400.0}
    rows[80] = {"transaction_value": float("inf")}
    events = tx_rows(spark, rows)
    found = rules.detect_all(events.union(events), part_rows=part_rows).select("seq", "anomaly").collect()
    assert sorted(map(tuple, found)) == [
        (21, schemas.LOCATION_CHANGE),
        (22, schemas.LOCATION_CHANGE),
        (71, schemas.AVERAGE_SPIKE),
    ]
    timeless = events.withColumn("event_time", F.when(F.col("seq") != 71, F.col("event_time")))
    found = rules.detect_all(timeless, part_rows=part_rows).select("seq").collect()
    assert sorted(r.seq for r in found) == [21, 22]
