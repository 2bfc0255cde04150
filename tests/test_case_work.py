"""Alarm cases, missed breaches, the alarm audit, and outputs that a rerun replaces.

All messages and transactions here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.rows import T0, seqs, tx_rows
from txwatch import schemas
from txwatch.operators import cases, rules
from txwatch.plans import queries
from txwatch.session import JOBS_DIR_CONF
from txwatch.sources import sinks, versions
from txwatch.sources.tables import card_events

CARDS = "user_id string, home_latitude double, home_longitude double, card_id string, available_limit long"


def test_pause_of_five_minutes_ends_no_case(spark):
    # Seconds of the alarms: a pause of exactly 300 s, then one of 301 s, across slot borders.
    times = [(1, 10), (2, 299), (3, 599), (4, 900), (5, 1201), (6, 1201)]
    alarms = tx_rows(spark, [{"seq": s, "sec": t, "transaction_value": 10.0 * s} for s, t in times])
    alarms = rules.tag_alarm(alarms, "b").unionByName(rules.tag_alarm(alarms.filter("seq = 2"), "a"))
    cards = spark.createDataFrame([("U2", None, None, "C1", 1), ("U1", None, None, "C1", 1)], CARDS)
    got = [tuple(r) for r in cases.alarm_cases(alarms, cards).orderBy("case_start").collect()]
    def at(s):
        return T0 + dt.timedelta(seconds=s)

    assert got == [
        ("C1", at(10), at(599), 4, 3, 60.0, ["a", "b"], "U1"),
        ("C1", at(900), at(900), 1, 1, 40.0, ["b"], "U1"),
        ("C1", at(1201), at(1201), 2, 2, 110.0, ["b"], "U1"),
    ]
    assert cases.alarm_cases(alarms, cards.limit(0)).filter("owner_id is null").count() == 3


def test_missed_breaches(spark):
    over = {"card_limit": 5.0}
    rows = [
        {"sec": 1, **over}, {"sec": 2, **over}, {"sec": 400, "transaction_value": 1.0},
        {"sec": 3, **over},  # late, and the third breach of the window
        {"sec": 401, **over}, {"sec": 402, **over}, {"sec": 403, **over},
        {"sec": 900, "card_id": None},  # moves the watermark all the same
        {"sec": 404, **over}, {"sec": 905, **over},
    ]
    events = tx_rows(spark, rows)
    for part_rows in (None, 2):
        got = {(r["seq"], r["late"]) for r in cases.missed_breaches(events, part_rows=part_rows).collect()}
        assert got == {(1, False), (2, False), (4, True)}  # the limit of 400 s on is that of its first row
    assert cases.missed_breaches(events.limit(0)).count() == 0


def test_live_and_missed_breaches_make_all(spark, tables):
    events = card_events(spark, tables["sf0.001"])
    missed = cases.missed_breaches(events, part_rows=500)
    every = seqs(rules.limit_breaches(events))
    assert 0 < missed.count() < len(every)
    assert set(seqs(missed)) <= set(every)
    assert sorted(seqs(cases.missed_breaches(events))) == sorted(seqs(missed))


def bus(spark, messages):
    time = dt.datetime(2026, 3, 2)
    rows = [(None, json.dumps(m).encode(), topic, 0, i, time, 0) for i, (topic, m) in enumerate(messages)]
    return spark.createDataFrame(rows, schemas.BUS_RECORD)


def test_audit_compares_nulls_and_repeats(spark):
    big = schemas.AMOUNT_OVER_THRESHOLD
    sent = [
        ("Transactions", {"card_id": "A", "timestamp": "t1", "transaction_value": 200}),
        ("Transactions", {"card_id": "A", "timestamp": "t1", "transaction_value": "200.0"}),
        ("Transactions", {"card_id": None, "transaction_value": 300}),
        ("Transactions", {"card_id": "B", "timestamp": "t2", "transaction_value": 400}),
        ("Alarm", {"card_id": "A", "timestamp": "t1", "transaction_value": 200, "message": big}),
        ("Alarm", {"transaction_value": 300, "anomaly": big}),
        ("Alarm", {"transaction_value": 300, "anomaly": big}),
        ("Alarm", {"card_id": "b", "timestamp": "t2", "transaction_value": 400, "anomaly": big}),
        ("Alarm", {"card_id": "B", "timestamp": "t2", "transaction_value": 400, "anomaly": 7}),
    ]
    got = {tuple(r)[1:] for r in cases.audit_alarms(bus(spark, sent)).collect()}
    assert got == {
        ("A", "t1", 200.0, "both"), (None, None, 300.0, "both"),
        ("B", "t2", 400.0, "missing"), ("b", "t2", 400.0, "unexpected"),
    }


def test_messages_are_published_once(spark, tmp_path):
    folder = str(tmp_path / "alarms")
    first = spark.createDataFrame([("x",), ("x",), ("y",)], "value string")
    for messages in (first, first, first.unionByName(first.limit(1)), first.limit(0)):
        sinks.publish_once(messages, folder)
    assert sorted(r[0] for r in spark.read.text(folder).collect()) == ["x", "x", "x", "y"]


def test_failed_run_leaves_the_earlier_table(spark, tmp_path):
    root = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versions.current_table(spark, root)
    versions.replace_table(spark.range(3), root)
    with pytest.raises(Exception, match="stop here"):
        versions.replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('stop here'), id) id"), root)
    assert versions.current_table(spark, root).count() == 3
    versions.replace_table(spark.range(0), root)
    assert versions.current_table(spark, root).count() == 0


def test_rerun_leaves_one_output(spark, tables, tmp_path):
    spark.conf.set(JOBS_DIR_CONF, str(tmp_path))
    try:
        for _ in range(2):
            alarms = queries.write_alarms(spark, tables["odd"]).count()
            rows = queries.backfill_detect_all(spark, tables["odd"]).count()
            missed = queries.recover_missed_breaches(spark, tables["sf0.001"]).count()
    finally:
        spark.conf.unset(JOBS_DIR_CONF)
    assert spark.read.text(f"{tmp_path}/alarms/messages").count() == alarms > 0
    assert spark.read.text(f"{tmp_path}/missed-breaches/messages").count() == missed > 0
    assert versions.current_table(spark, f"{tmp_path}/backfill-alarms").count() == rows == alarms
