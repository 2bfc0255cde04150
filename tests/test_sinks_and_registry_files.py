"""Alarm folders and registry files written and read back."""

from __future__ import annotations

import json

from tests.rows import tx_rows
from txwatch import schemas
from txwatch.sources import registry, sinks


def test_typed_alarm_folder_has_exactly_the_alarm_keys(spark, tmp_path):
    from pyspark.sql import functions as F

    alarms = tx_rows(spark, [dict(transaction_value=150.0, latitude=None)]).withColumn(
        "anomaly", F.lit(schemas.LIMIT_BREACH)
    )
    out = str(tmp_path / "alarms")
    sinks.write_alarms(alarms, sinks.MessageSink(path=out))
    sinks.write_alarms(alarms, sinks.MessageSink(path=out))
    lines = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    assert len(lines) == 1
    assert list(lines[0]) == list(schemas.TYPED_ALARM_FIELDS)
    assert lines[0]["latitude"] is None and lines[0]["anomaly"] == schemas.LIMIT_BREACH


def test_message_alarm_folder_puts_user_first(spark, tmp_path):
    from pyspark.sql import functions as F

    alarms = tx_rows(spark, [dict(transaction_value=150.0)]).withColumn("anomaly", F.lit(schemas.AMOUNT_OVER_THRESHOLD))
    out = str(tmp_path / "messages")
    sinks.write_message_alarms(alarms, sinks.MessageSink(path=out))
    line = json.loads(spark.read.text(out).first()[0])
    assert list(line) == list(schemas.MESSAGE_ALARM_FIELDS)
    assert line["message"] == "Transaction bigger than  100"


def test_registry_from_one_json_array(spark, tmp_path):
    # Made-up registry users for the test.
    users = [
        {"user_id": "U0000001", "cards": [{"card_id": "C000000002", "available_limit": 1000}], "latitude": 52.229676, "longitude": 21.012229},
        {"user_id": "U0000002", "cards": [], "latitude": None, "longitude": None},
    ]
    path = tmp_path / "users.json"
    path.write_text(json.dumps(users, indent=2))
    got = registry.read_registry(spark, str(path), fmt="json-array")
    rows = {r["user_id"]: r for r in got.collect()}
    assert set(rows) == {"U0000001", "U0000002"}
    assert [tuple(c) for c in rows["U0000001"]["cards"]] == [("C000000002", 1000)]
    flat = registry.flatten_registry(got).collect()
    assert [(r["card_id"], r["user_id"], r["home_latitude"]) for r in flat] == [("C000000002", "U0000001", 52.229676)]
