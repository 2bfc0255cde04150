"""Decoding the message topics: raw capture in, typed rows out.

A message counts as decoded when its value is UTF-8 text of one JSON object.
Fields are read as text with a declared schema (never inferred) and numbers
are coerced afterwards, so an amount sent as `12.5` or `"12.50"` gives the
same double while free text, booleans and nested objects give null. Unknown
extra fields are ignored and ids are kept exactly as sent.

The same functions serve a batch capture (a Parquet table in the shape of
Spark's Kafka source) and a streaming read of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch import schemas
from txwatch.functions import columns as C

# The message time of the capture, renamed so it cannot clash with the
# payload's own `timestamp` field.
MESSAGE_TIME = "message_time"


def value_text(col: str = "value") -> Column:
    """A binary message value as UTF-8 text; null stays null."""
    return F.col(col).cast("string")


def parse_object(text: Column) -> Column:
    """An array holding the message fields of `text` as a struct, or an empty array when
    `text` is not exactly one JSON object in valid UTF-8, with white space around it.

    The text is parsed once, as the only element of a JSON array: whatever follows the
    object then breaks the array or adds a second element. The parser gives null for
    broken arrays."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(wrapped, T.ArrayType(schemas.WIRE_TEXT), {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    braced = text.rlike(r"(?s)^\s*\{.*\}\s*$")
    return F.when((F.size(parsed) == 1) & braced & F.is_valid_utf8(text), parsed).otherwise(F.array())


def label_text(field: Column) -> Column:
    """A label field's text; null when the field is missing or not a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def decode(bus: DataFrame) -> DataFrame:
    """Decode message values.

    Returns topic, partition, offset, `message_time`, `text` (the value as
    text), `decoded`, the seven transaction fields (numbers coerced, all null
    when not decoded), the alarm fields `anomaly` and `message` where they are
    strings, and `has_anomaly` / `has_message` (whether those keys are present).

    The parsed struct comes out of a generator (`explode_outer`), so later
    filters on decoded fields stay above the parse instead of being pushed
    onto the raw text, where they would parse it a second time."""
    out = bus.select(
        "topic", "partition", "offset", F.col("timestamp").alias(MESSAGE_TIME), value_text().alias("text")
    )
    out = out.select("*", F.explode_outer(parse_object(F.col("text"))).alias("_msg"))
    fields = []
    for name in schemas.WIRE_FIELDS:
        raw = F.col(f"_msg.{name}")
        fields.append((C.as_amount(raw) if name in schemas.NUMERIC_WIRE_FIELDS else raw).alias(name))
    return out.select(
        "topic",
        "partition",
        "offset",
        MESSAGE_TIME,
        "text",
        F.col("_msg").isNotNull().alias("decoded"),
        *fields,
        label_text(F.col("_msg.anomaly")).alias("anomaly"),
        label_text(F.col("_msg.message")).alias("message"),
        F.col("_msg.anomaly").isNotNull().alias("has_anomaly"),
        F.col("_msg.message").isNotNull().alias("has_message"),
    )


def topic(bus: DataFrame, name: str) -> DataFrame:
    return bus.filter(F.col("topic") == name)


def read_raw_messages(bus: DataFrame, name: str = schemas.TRANSACTIONS_TOPIC) -> DataFrame:
    """Messages of one topic as undecoded text, nothing parsed or dropped."""
    return topic(bus, name).select(
        "partition", "offset", F.col("timestamp").alias("event_time"), value_text().alias("value")
    )


def replay_topics(
    bus: DataFrame, topics: tuple[str, ...] = (schemas.TRANSACTIONS_TOPIC, schemas.ALARM_TOPIC)
) -> DataFrame:
    """Every message of the given topics, tagged with its topic, key and value as text."""
    return bus.filter(F.col("topic").isin(list(topics))).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        value_text("key").alias("key"),
        value_text().alias("value"),
    )


def parse_transactions(bus: DataFrame, on_error: str = "keep") -> DataFrame:
    """Transaction messages decoded into typed fields.

    With `on_error="keep"` the text of a message that does not decode is
    kept in `corrupt` and its fields are null; with `on_error="fail"` the
    job stops at the first such message (the error names its position)."""
    d = decode(topic(bus, schemas.TRANSACTIONS_TOPIC).filter(F.col("value").isNotNull()))
    corrupt = F.when(~F.col("decoded"), F.col("text"))
    if on_error == "fail":
        where = F.format_string("undecodable message at partition %d offset %d", "partition", "offset")
        corrupt = F.when(~F.col("decoded"), F.raise_error(where).cast("string"))
    elif on_error != "keep":
        raise ValueError("on_error must be 'keep' or 'fail'")
    return d.select("partition", "offset", *schemas.TRANSACTION_COLUMNS[1:8], corrupt.alias("corrupt"))


def event_time(time_source: str = "record", payload_zone: str = "+01:00") -> Column:
    """Event time of a decoded message: the message (record) time, or the
    payload's zone-less wall-clock text read in `payload_zone`."""
    if time_source == "record":
        return F.col(MESSAGE_TIME)
    if time_source == "payload":
        return F.to_utc_timestamp(C.parse_wall_time("timestamp").cast("timestamp"), payload_zone)
    raise ValueError("time_source must be 'record' or 'payload'")


def typed_transactions(decoded: DataFrame, time_source: str = "record", payload_zone: str = "+01:00") -> DataFrame:
    """Decoded transaction rows with arrival order (`seq`, the offset) and event
    time (by default the message time); the payload timestamp stays text."""
    return decoded.filter("decoded").select(
        "partition",
        "offset",
        *schemas.TRANSACTION_COLUMNS[1:8],
        F.col("offset").alias("seq"),
        event_time(time_source, payload_zone).alias("event_time"),
    )


def read_transactions(bus: DataFrame, time_source: str = "record", payload_zone: str = "+01:00") -> DataFrame:
    """The transaction topic as typed rows; undecodable messages are left out."""
    return typed_transactions(decode(topic(bus, schemas.TRANSACTIONS_TOPIC)), time_source, payload_zone)


def quarantine_reason() -> Column:
    """Why a decoded-or-not transaction message cannot be used, or null."""
    return (
        F.when(F.col("text").isNull(), F.lit("null_value"))
        .when(~F.col("decoded"), F.lit("not_json"))
        .when(F.col("transaction_value").isNull(), F.lit("no_amount"))
    )


def quarantine_malformed(bus: DataFrame) -> DataFrame:
    """Transaction messages that cannot be used, with the reason, for review."""
    d = decode(topic(bus, schemas.TRANSACTIONS_TOPIC))
    return (
        d.withColumn("reason", quarantine_reason())
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.col("text").alias("value"), "reason")
    )


def as_amount(bus: DataFrame) -> DataFrame:
    """The amount of each decodable transaction message, coerced to double."""
    d = decode(topic(bus, schemas.TRANSACTIONS_TOPIC)).filter("decoded")
    return d.select("partition", "offset", F.col("transaction_value").alias("amount"))


def route_topic(bus: DataFrame, name: str = schemas.ALARM_TOPIC) -> DataFrame:
    """Decoded alarm messages in either shape: typed (`anomaly`) or message."""
    d = decode(topic(bus, name)).filter("decoded")
    shape = F.when(F.col("has_anomaly"), F.lit("typed")).when(F.col("has_message"), F.lit("message"))
    return d.select(
        "partition",
        "offset",
        *schemas.TRANSACTION_COLUMNS[1:8],
        C.alarm_label("anomaly", "message", None).alias("label"),
        shape.alias("shape"),
    )


def to_message_alarm(alarms: DataFrame) -> DataFrame:
    """Typed alarms in the message shape: user_id first, the label under `message`."""
    return alarms.select(*schemas.WIRE_FIELDS, F.col("anomaly").alias("message"))


def typed_alarms_as_messages(bus: DataFrame) -> DataFrame:
    """Typed alarm messages of the alarm topic converted to the message shape."""
    d = decode(topic(bus, schemas.ALARM_TOPIC)).filter(F.col("decoded") & F.col("anomaly").isNotNull())
    return d.select(
        "partition",
        "offset",
        *schemas.TRANSACTION_COLUMNS[1:8],
        F.col("anomaly").alias("message"),
    )


def alarm_label(bus: DataFrame) -> DataFrame:
    """Every decodable message with its label, or 'N/A' for a plain transaction."""
    d = decode(bus).filter("decoded")
    return d.select("topic", "partition", "offset", C.alarm_label("anomaly", "message").alias("label"))


def duplicate_deliveries(bus: DataFrame, name: str = schemas.TRANSACTIONS_TOPIC) -> DataFrame:
    """Messages whose value bytes equal those of an earlier offset in the same
    partition, with the first such offset.

    Grouping is on a SHA-256 digest and the byte length of the value, so the
    shuffle carries 40 bytes per message instead of the value itself."""
    msgs = topic(bus, name).filter(F.col("value").isNotNull())
    keyed = msgs.select(
        "partition", "offset", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len")
    )
    firsts = keyed.groupBy("partition", "_digest", "_len").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_copies")
    )
    repeated = firsts.filter(F.col("_copies") > 1)
    return (
        keyed.join(repeated, ["partition", "_digest", "_len"], "inner")
        .filter(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset")
    )


def alarm_topic_reconciliation(bus: DataFrame) -> DataFrame:
    """For each decoded alarm message: does a decoded transaction message with
    the same card, payload time text and amount exist? Nulls never match.

    Both sides grow with the topics, so they always meet by shuffle: size estimates are too
    low after decoding and would send every transaction to the driver."""
    d = decode(bus).filter("decoded")
    keys = ["card_id", "timestamp", "transaction_value"]
    tx = (
        d.filter(F.col("topic") == schemas.TRANSACTIONS_TOPIC)
        .select(*keys)
        .dropna(subset=keys)
        .filter(~F.isnan("transaction_value"))
        .dropDuplicates(keys)
        .withColumn("matched", F.lit(True))
    )
    alarms = d.filter(F.col("topic") == schemas.ALARM_TOPIC).select(
        "partition", "offset", C.alarm_label("anomaly", "message", None).alias("label"), *keys
    )
    return alarms.join(tx.hint("merge"), keys, "left").select(
        "partition", "offset", "label", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def alarm_latency(bus: DataFrame) -> DataFrame:
    """How long after its transaction each alarm was published.

    An alarm message matches the transaction messages with the same card,
    payload time text and amount (as in `alarm_topic_reconciliation`); the
    latency runs from the earliest matching transaction message to the alarm
    message, in seconds. Unmatched alarms give no row. The transaction side
    is reduced to one row per key before the join."""
    d = decode(bus).filter("decoded")
    keys = ["card_id", "timestamp", "transaction_value"]
    tx = (
        d.filter(F.col("topic") == schemas.TRANSACTIONS_TOPIC)
        .dropna(subset=keys)
        .filter(~F.isnan("transaction_value"))
        .groupBy(*keys)
        .agg(F.min(MESSAGE_TIME).alias("transaction_time"))
    )
    alarms = d.filter(F.col("topic") == schemas.ALARM_TOPIC).select(
        "partition", "offset", MESSAGE_TIME, C.alarm_label("anomaly", "message", None).alias("label"), *keys
    )
    seconds = (F.unix_micros(MESSAGE_TIME) - F.unix_micros("transaction_time")) / F.lit(1e6)
    return alarms.join(tx.hint("merge"), keys, "inner").select("partition", "offset", "label", seconds.alias("latency_seconds"))
