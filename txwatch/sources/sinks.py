"""Alarm wire formats and writers.

Typed alarms are JSON objects with the transaction's fields and `anomaly`;
message alarms put `user_id` first and the label under `message`. Nulls are
written as JSON null, numbers as JSON numbers. A sink is a message topic
(Spark's Kafka writer) or a folder of JSON lines. `publish_once` adds to a folder only
what it lacks, so a rerun never duplicates messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C


@dataclass
class MessageSink:
    """Where alarm messages go: `fmt="kafka"` with writer options (servers,
    topic), or a folder `path` of JSON lines."""

    path: str | None = None
    fmt: str = "text"
    options: dict = field(default_factory=dict)


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """Typed alarms serialised for the alarm topic: seq, anomaly, value (JSON)."""
    return alarms.select("seq", "anomaly", C.encode_json(*schemas.TYPED_ALARM_FIELDS).alias("value"))


def message_alarm_messages(alarms: DataFrame, label_col: str = "anomaly") -> DataFrame:
    """Alarms serialised in the message shape: user_id first, label under `message`."""
    fields = [F.col(c) for c in schemas.WIRE_FIELDS] + [F.col(label_col).alias("message")]
    return alarms.select("seq", C.encode_json(*fields).alias("value"))


def write_messages(messages: DataFrame, sink: MessageSink) -> None:
    """Write the `value` column (and `key` when present) to the sink."""
    if sink.fmt == "kafka":
        cols = [c for c in ("key", "value") if c in messages.columns]
        messages.select(*cols).write.format("kafka").options(**sink.options).save()
        return
    messages.select("value").write.mode("overwrite").options(**sink.options).text(sink.path)


def publish_once(messages: DataFrame, path: str) -> None:
    """Append to a folder of JSON lines those `messages` that it does not hold yet.

    Equal messages count: what stands there n times is left out n times. A rerun, also one
    after a failure half-way, therefore publishes nothing a second time."""
    values = messages.select("value")
    try:
        values = values.exceptAll(values.sparkSession.read.schema("value string").text(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    values.write.mode("append").text(path)


def write_table(df: DataFrame, path: str, partition_by: list | None = None) -> DataFrame:
    """Write a result table, replacing any earlier run, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_alarms(alarms: DataFrame, sink: MessageSink) -> None:
    """Publish typed alarms (transaction fields plus `anomaly`) as JSON messages."""
    write_messages(alarm_messages(alarms), sink)


def write_message_alarms(alarms: DataFrame, sink: MessageSink, label_col: str = "anomaly") -> None:
    """Publish alarms in the message shape (user_id first, label under `message`)."""
    write_messages(message_alarm_messages(alarms, label_col), sink)
