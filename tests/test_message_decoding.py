"""Which message values count as one JSON object. The values are made up for the test."""

import datetime as dt

import pytest

from txwatch import schemas
from txwatch.functions.columns import format_wall_time, parse_wall_time
from txwatch.sources import messages

CASES = [
    (b'{"card_id": "A"}', True), (b'{"card_id": "A"}\n', True), (b' \t{"card_id": "A"} ', True), (b"{}", True),
    (b'{"card_id": "A"} junk}', False), (b'{"card_id": "A"}{"card_id": "B"}', False), (b'{"a": 1},{"a": 2}', False),
    (b"{'card_id': 'A'}", False), (b'{"card_id": "\xff"}', False), (b'[{"card_id": "A"}]', False), (b"5", False),
    (b'{"card_id": "A"', False), (b"", False), (None, False),
]


def test_decodes_exactly_one_object(spark):
    time = dt.datetime(2026, 3, 2)
    rows = [(None, v, "Transactions", 0, i, time, 0) for i, (v, _) in enumerate(CASES)]
    got = messages.decode(spark.createDataFrame(rows, schemas.BUS_RECORD)).select("offset", "decoded").collect()
    assert dict(got) == {i: ok for i, (_, ok) in enumerate(CASES)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_time_ignores_session_zone(spark, zone):
    texts = ["2026-03-08T02:30:00", "2026-03-08T02:30:00.120000", "2026-11-01T01:30:00.000001"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(format_wall_time(parse_wall_time("t"))).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_strings_are_labels(spark):
    labels = ['"x"', "5", "true", '{"a": "x"}', '["x"]', "null", '""', '"5"']
    values = [f'{{"card_id": "A", "{field}": {label}}}' for field in ("anomaly", "message") for label in labels]
    values += ['{"anomaly": 5, "message": "y"}', '{"card_id": "A"}']
    time = dt.datetime(2026, 3, 2)
    bus = spark.createDataFrame([(None, v.encode(), "Alarm", 0, i, time, 0) for i, v in enumerate(values)], schemas.BUS_RECORD)
    rows = messages.route_topic(bus).orderBy("offset").collect()
    text = ["x", None, None, None, None, None, "", "5"]
    assert [r["label"] for r in rows] == [*text, *text, "y", None]
    assert [r["shape"] for r in rows] == ["typed"] * 8 + ["message"] * 8 + ["typed", None]
    assert messages.typed_alarms_as_messages(bus).count() == 3
