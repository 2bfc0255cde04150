"""Boundary cases of the detection rules, on small hand-built tables."""

from __future__ import annotations

import math

from tests.rows import amounts, seqs, tx_rows
from txwatch import schemas
from txwatch.operators import blocks, patterns, rules


def test_threshold_is_strict(spark):
    df = amounts(spark, [100.0, 100.01, float("nan"), None])
    out = rules.amount_threshold(df)
    assert seqs(out) == [2]
    assert out.first()["anomaly"] == "Transaction bigger than  100"


def test_limit_breach_needs_three(spark):
    assert seqs(rules.limit_breaches(amounts(spark, [1500, 1000, 2000, 3000]))) == [1, 3, 4]
    assert seqs(rules.limit_breaches(amounts(spark, [1500, 1000, 2000]))) == []


def test_limit_breach_windows_are_half_open(spark):
    df = tx_rows(spark, [dict(transaction_value=2000.0, sec=s) for s in (298, 299, 300)])
    assert seqs(rules.limit_breaches(df)) == []


def test_limit_breach_uses_first_rows_limit(spark):
    df = tx_rows(spark, [dict(card_limit=lim, transaction_value=2000.0) for lim in (1000.0, 10000.0, 10000.0)])
    assert seqs(rules.limit_breaches(df)) == [1, 2, 3]
    # The first arrival governs even when it arrives with a later event time.
    late_first = tx_rows(
        spark,
        [
            dict(seq=1, card_limit=10000.0, transaction_value=2000.0, sec=30),
            dict(seq=2, card_limit=1000.0, transaction_value=2000.0, sec=10),
            dict(seq=3, card_limit=1000.0, transaction_value=2000.0, sec=20),
            dict(seq=4, card_limit=1000.0, transaction_value=2000.0, sec=25),
        ],
    )
    assert seqs(rules.limit_breaches(late_first)) == []


def test_limit_breach_copies_count_once(spark):
    df = tx_rows(spark, [dict(seq=s, transaction_value=2000.0) for s in (1, 1, 2, 2)])
    assert seqs(rules.limit_breaches(df)) == []
    counts = rules.window_breach_counts(df).first()
    assert (counts["rows"], counts["breaches"]) == (2, 2)


def test_null_limit_never_breaches(spark):
    df = tx_rows(spark, [dict(card_limit=None, transaction_value=2000.0)] * 4)
    assert seqs(rules.limit_breaches(df)) == []
    assert rules.window_breach_counts(df).first()["breaches"] == 0


def test_moving_average_warm_up(spark):
    assert seqs(rules.moving_average_spikes(amounts(spark, [10.0] * 49 + [1000.0]))) == []
    assert seqs(rules.moving_average_spikes(amounts(spark, [10.0] * 50 + [1000.0]))) == [51]


def test_moving_average_exact_mean_does_not_fire(spark):
    assert seqs(rules.moving_average_spikes(amounts(spark, [24.0] * 50 + [75.0]))) == []


def test_moving_average_window_is_one_hundred_rows(spark):
    assert seqs(rules.moving_average_spikes(amounts(spark, [1e6] + [10.0] * 98 + [100.0]))) == []
    assert seqs(rules.moving_average_spikes(amounts(spark, [1e6] + [10.0] * 99 + [100.0]))) == [101]


def test_moving_average_skips_null_and_nan_amounts(spark):
    values = [10.0] * 50 + [None, float("nan"), 1000.0]
    assert seqs(rules.moving_average_spikes(amounts(spark, values))) == [53]


def test_location_changes_leave_and_return(spark):
    a, b = (1.0, 1.0), (2.0, 2.0)
    df = tx_rows(spark, [dict(latitude=p[0], longitude=p[1]) for p in (a, a, b, a)])
    assert seqs(rules.location_changes(df)) == [3, 4]


def test_location_zero_and_null_count_as_places(spark):
    df = tx_rows(spark, [dict(latitude=0.0, longitude=0.0), dict(latitude=1.0, longitude=1.0)])
    assert seqs(rules.location_changes(df)) == [2]
    nulls = tx_rows(
        spark,
        [
            dict(latitude=None, longitude=None),
            dict(latitude=None, longitude=None),
            dict(latitude=1.0, longitude=None),
        ],
    )
    assert seqs(rules.location_changes(nulls)) == [3]


def test_location_is_per_card(spark):
    df = tx_rows(
        spark,
        [
            dict(card_id="A", latitude=1.0, longitude=1.0),
            dict(card_id="B", latitude=5.0, longitude=5.0),
            dict(card_id="A", latitude=1.0, longitude=1.0),
            dict(card_id="B", latitude=5.0, longitude=5.0),
        ],
    )
    assert seqs(rules.location_changes(df)) == []


def test_card_ids_are_exact(spark):
    df = tx_rows(
        spark,
        [
            dict(card_id="ABC", latitude=1.0),
            dict(card_id="abc", latitude=2.0),
            dict(card_id="ABC ", latitude=3.0),
            dict(card_id=None, latitude=4.0),
        ],
    )
    assert seqs(rules.location_changes(df)) == []


def test_zscore_blocks(spark):
    assert seqs(blocks.zscore_outliers(amounts(spark, [10.0] * 10 + [1000.0]))) == [11]
    assert seqs(blocks.zscore_outliers(amounts(spark, [1000.0] * 10 + [10.0]))) == [11]
    assert seqs(blocks.zscore_outliers(amounts(spark, [10.0] * 9 + [1000.0]))) == []
    assert seqs(blocks.zscore_outliers(amounts(spark, [10.0] * 30 + [1000.0]))) == []


def test_zscore_global_blocks_mix_cards(spark):
    rows = [dict(card_id=f"C{i % 3}", transaction_value=10.0) for i in range(10)]
    rows.append(dict(card_id="C9", transaction_value=1000.0))
    out = blocks.zscore_outliers(tx_rows(spark, rows))
    assert seqs(out) == [11]
    stats = blocks.block_running_stats(tx_rows(spark, rows)).filter("seq = 11").first()
    assert math.isclose(abs(1000.0 - stats["running_mean"]) / stats["running_std"], math.sqrt(10))


def test_detect_all_keeps_one_row_per_rule(spark):
    rows = [dict(transaction_value=10.0) for _ in range(50)]
    rows.append(dict(transaction_value=5000.0, latitude=9.0))
    out = rules.detect_all(tx_rows(spark, rows))
    labels = sorted(r["anomaly"] for r in out.filter("seq = 51").collect())
    assert labels == sorted([schemas.AVERAGE_SPIKE, schemas.LOCATION_CHANGE])


def test_patterns(spark):
    n, s, large, x = 50.0, 0.05, 7000.0, 50000.0
    assert seqs(patterns.small_then_large(amounts(spark, [n, n, n, s, large, n]), gap=0)) == [5]
    assert seqs(patterns.small_then_large(amounts(spark, [n, n, s, n, large, n]), gap=1)) == [5]
    assert seqs(patterns.isolated_spikes(amounts(spark, [n, n, x, n]))) == [3]
    # A spike needs both neighbours.
    assert seqs(patterns.isolated_spikes(amounts(spark, [n, x]))) == []
    assert seqs(patterns.isolated_spikes(amounts(spark, [x, n]))) == []


def test_band_bounds(spark):
    df = amounts(spark, [0.99, 1.0, 300.0, 300.01, 10000.0, 10000.01, None, float("nan")])
    bands = [r["band"] for r in patterns.amount_band(df).orderBy("seq").collect()]
    assert bands == ["small", "normal", "normal", "large", "large", "very large", None, None]


def test_late_arrivals(spark):
    df = tx_rows(spark, [dict(sec=600), dict(sec=540), dict(sec=530), dict(sec=700)])
    out = patterns.late_arrivals(df).orderBy("seq").collect()
    assert [r["seq"] for r in out] == [3]
    assert out[0]["lateness_seconds"] == 10.0


def test_limit_changes(spark):
    df = tx_rows(spark, [dict(card_limit=v) for v in (1000.0, 1000.0, None, 5000.0, 5000.0, 1000.0)])
    out = patterns.limit_changes(df).orderBy("seq").collect()
    assert [(r["seq"], r["old_limit"], r["new_limit"]) for r in out] == [(4, 1000.0, 5000.0), (6, 5000.0, 1000.0)]
