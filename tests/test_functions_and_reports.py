"""Queries whose result is a law, an approximation or a format: checked
against brute force in Python over the test tables, and on odd rows."""

from __future__ import annotations

import bisect
import json
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import amounts, tx_rows
from txwatch.functions import columns as C
from txwatch.operators import monitor, reports
from txwatch.sources import messages, registry
from txwatch.sources.tables import bus_records, card_events, card_holders


def python_two_decimals(x):
    if x is None:
        return None
    return f"{x:.2f}"


def test_format_amount_matches_python(spark, tables):
    events = card_events(spark, tables["sf0.01"])
    rows = reports.format_amount(events).join(events.dropDuplicates(["seq"]), "seq").collect()
    for r in rows:
        assert r["amount_text"] == python_two_decimals(r["transaction_value"]), r
        assert r["limit_text"] == python_two_decimals(r["card_limit"]), r


def test_format_amount_edges(spark):
    df = amounts(spark, [0.125, 2.675, -1.5, 1234567.891, 0.005, float("nan"), None])
    got = [r[0] for r in df.orderBy("seq").select(C.format_amount("transaction_value")).collect()]
    assert got == ["0.12", "2.67", "-1.50", "1234567.89", "0.01", "nan", None]


def decimal_round(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def test_normalize_precision_law(spark, tables):
    out = reports.normalize_precision(card_events(spark, tables["odd"])).collect()
    for r in out:
        v = r["transaction_value"]
        if v is not None and v == v:
            assert v == decimal_round(v, 2)
        for c in ("latitude", "longitude"):
            if r[c] is not None:
                assert r[c] == decimal_round(r[c], 6)


def test_normalize_precision_removes_noise(spark):
    df = tx_rows(spark, [dict(transaction_value=12.5 + 1e-9, latitude=52.123456 - 1e-9)])
    r = reports.normalize_precision(df).first()
    assert (r["transaction_value"], r["latitude"]) == (12.5, 52.123456)


def test_iso_timestamp_round_trip(spark, tables):
    for r in reports.iso_timestamp(card_events(spark, tables["sf0.01"])).collect():
        assert r["text_back"] == r["timestamp"]


def test_iso_timestamp_whole_seconds(spark):
    df = tx_rows(spark, [dict(timestamp="2026-03-02T01:00:03"), dict(timestamp="2026-03-02T01:00:03.000100")])
    got = [r["text_back"] for r in reports.iso_timestamp(df).orderBy("seq").collect()]
    assert got == ["2026-03-02T01:00:03", "2026-03-02T01:00:03.000100"]


def test_amount_quantiles_rank_bound(spark, tables):
    events = card_events(spark, tables["sf0.01"]).dropDuplicates(["seq"])
    values = {}
    for r in events.select("transaction_value").collect():
        v = r[0]
        if v is not None and v == v:
            band = "small" if v < 1 else "normal" if v <= 300 else "large" if v <= 10000 else "very large"
            values.setdefault(band, []).append(v)
    out = {r["band"]: r for r in reports.amount_quantiles(events).collect()}
    assert set(out) == set(values)
    for band, vs in values.items():
        vs.sort()
        n = len(vs)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = out[band][name]
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (band, name)


def test_approx_active_cards_within_five_percent(spark, tables):
    events = card_events(spark, tables["sf0.01"])
    exact = {
        r["hour"]: r["n"]
        for r in events.filter(F.col("card_id").isNotNull() & C.usable_amount("transaction_value"))
        .groupBy(C.utc_hour("event_time").alias("hour"))
        .agg(F.countDistinct("card_id").alias("n"))
        .collect()
    }
    got = {r["hour"]: r["active_cards"] for r in reports.approx_active_cards(events).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n, (hour, got[hour], n)


def test_registry_rejects_repeated_keys(spark, tmp_path):
    # Made-up registry rows for the test.
    users = spark.createDataFrame(
        [("U1", [("C1", 1000)], 1.0, 2.0), ("U2", [("C1", 5000)], 3.0, 4.0)], registry.schemas.REGISTRY
    )
    with pytest.raises(registry.RegistryError):
        registry.check_keys(users)
    twice = spark.createDataFrame(
        [("U1", [("C1", 1000)], 1.0, 2.0), ("U1", [("C2", 5000)], 3.0, 4.0)], registry.schemas.REGISTRY
    )
    with pytest.raises(registry.RegistryError):
        registry.check_keys(twice)


def test_registry_round_trip(spark, tables, tmp_path):
    users = card_holders(spark, tables["sf0.01"])
    cards = registry.flatten_registry(users)
    out = str(tmp_path / "registry")
    registry.write_registry(cards, out, fmt="json")
    back = registry.read_registry(spark, out, fmt="json")
    expected = {
        r["user_id"]: (sorted(tuple(c) for c in r["cards"]), r["latitude"], r["longitude"])
        for r in users.collect()
        if r["cards"]
    }
    got = {r["user_id"]: ([tuple(c) for c in r["cards"]], r["latitude"], r["longitude"]) for r in back.collect()}
    assert got == expected


def test_invalid_limits_are_reported(spark):
    users = spark.createDataFrame(
        [("U1", [("C1", 1000), ("C2", None), ("C3", 7000)], 1.0, 2.0)], registry.schemas.REGISTRY
    )
    bad = sorted(r["card_id"] for r in registry.invalid_limits(registry.flatten_registry(users)).collect())
    assert bad == ["C2", "C3"]


def bus(spark, values, topic="Transactions"):
    import datetime as dt

    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, dt.datetime(2024, 1, 1, 0, 0, i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, messages.schemas.BUS_RECORD)


def test_decoding_numbers_and_junk(spark):
    values = [
        json.dumps({"card_id": "C1", "transaction_value": 12.5}),
        json.dumps({"card_id": "C1", "transaction_value": "12.50"}),
        json.dumps({"card_id": "C1", "transaction_value": " 12.5"}),
        json.dumps({"card_id": "C1", "transaction_value": True}),
        json.dumps({"card_id": "C1", "transaction_value": {"x": 1}}),
        json.dumps({"card_id": "C1"}),
        '{"card_id": "C1", "transaction_value": 3',
        "ping",
        "[1, 2]",
        None,
    ]
    b = bus(spark, values)
    got = {r["offset"]: r["amount"] for r in messages.as_amount(b).collect()}
    assert got == {0: 12.5, 1: 12.5, 2: None, 3: None, 4: None, 5: None}
    reasons = {r["offset"]: r["reason"] for r in messages.quarantine_malformed(b).collect()}
    assert reasons == {2: "no_amount", 3: "no_amount", 4: "no_amount", 5: "no_amount", 6: "not_json", 7: "not_json", 8: "not_json", 9: "null_value"}
    corrupt = {r["offset"]: r["corrupt"] for r in messages.parse_transactions(b).collect()}
    assert corrupt[7] == "ping" and corrupt[0] is None and 9 not in corrupt


def test_route_topic_shapes(spark):
    values = [
        json.dumps({"card_id": "C1", "anomaly": "location change"}),
        json.dumps({"user_id": "U1", "card_id": "C1", "message": "Transaction bigger than  100"}),
        json.dumps({"card_id": "C1"}),
    ]
    got = {r["offset"]: (r["label"], r["shape"]) for r in messages.route_topic(bus(spark, values, "Alarm")).collect()}
    assert got == {0: ("location change", "typed"), 1: ("Transaction bigger than  100", "message"), 2: (None, None)}


def test_histogram_edges(spark):
    def hist(values):
        df = spark.createDataFrame([(v,) for v in values], "transaction_value double")
        return [(r["bin"], r["count"]) for r in monitor.histogram(df, "transaction_value").orderBy("bin").collect()]

    assert [c for _, c in hist([0.0, 1.0, 5.0, 9.0, 10.0])] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]
    same = spark.createDataFrame([(5.0,), (5.0,)], "transaction_value double")
    rows = monitor.histogram(same, "transaction_value").orderBy("bin").collect()
    assert (rows[0]["lower"], rows[-1]["upper"]) == (4.5, 5.5) and rows[5]["count"] == 2
    empty = spark.createDataFrame([(None,), (float("nan"),)], "transaction_value double")
    rows = monitor.histogram(empty, "transaction_value").orderBy("bin").collect()
    assert (rows[0]["lower"], rows[-1]["upper"]) == (0.0, 1.0) and all(r["count"] == 0 for r in rows)


def test_recent_activity_formats_latest(spark, tables):
    feed = monitor.activity_feed(bus_records(spark, tables["sf0.01"]))
    latest = monitor.latest_messages(feed).orderBy(F.col("rank").desc()).collect()
    recent = monitor.recent_activity(feed).orderBy("position").collect()
    assert [r["position"] for r in recent] == list(range(1, len(latest) + 1))
    for lat, rec in zip(latest, recent):
        assert rec["card_id"] == lat["card_id"]
        assert rec["amount"] == python_two_decimals(lat["transaction_value"])
        assert rec["label"] == (lat["label"] or "N/A")
        assert rec["is_alarm"] == (lat["label"] is not None)


def test_fraud_percentage_without_transactions(spark):
    feed = spark.createDataFrame([], "topic string, label string")
    assert monitor.fraud_percentage(feed).first()[0] == 0.0
    feed = spark.createDataFrame(
        [("Transactions", None), ("Transactions", None), ("Alarm", "x"), ("Alarm", "x"), ("Alarm", "y")],
        "topic string, label string",
    )
    assert monitor.fraud_percentage(feed).first()[0] == 150.0


def test_parse_fail_fast(spark):
    # Made-up messages for the test: one undecodable.
    b = bus(spark, [json.dumps({"card_id": "C1", "transaction_value": 5}), "ping"])
    assert messages.parse_transactions(b).count() == 2
    with pytest.raises(Exception, match="undecodable message at partition 0 offset 1"):
        messages.parse_transactions(b, on_error="fail").collect()


def test_payload_time_source(spark):
    b = bus(spark, [json.dumps({"card_id": "C1", "transaction_value": 5, "timestamp": "2026-03-02T01:00:03.5"})])
    r = messages.read_transactions(b, time_source="payload").first()
    import datetime as dt

    assert r["event_time"] == dt.datetime(2026, 3, 2, 0, 0, 3, 500000)


def test_feed_from_two_topics_equals_feed_from_capture(spark, tables):
    from tests.oracle import assert_same

    capture = bus_records(spark, tables["sf0.001"])
    tx = capture.filter(F.col("topic") == "Transactions")
    al = capture.filter(F.col("topic") == "Alarm")
    assert_same(monitor.merge_feed(tx, al), monitor.activity_feed(capture).toPandas())
