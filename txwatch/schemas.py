"""Record shapes, rule labels and rule defaults shared by batch and streaming code."""

from __future__ import annotations

from pyspark.sql import types as T

# Alarm labels written into the `anomaly` (typed alarm) or `message` field.
# They are matched by downstream consumers, so the text must stay exact,
# including the two spaces in the threshold label.
LIMIT_BREACH = "Limit breach detected"
AVERAGE_SPIKE = "Much different from average"
LOCATION_CHANGE = "location change"
AMOUNT_OVER_THRESHOLD = "Transaction bigger than  100"
ZSCORE_OUTLIER = "Anomalous transaction detected"

# Topic names of the message bus.
TRANSACTIONS_TOPIC = "Transactions"
ALARM_TOPIC = "Alarm"

# Rule defaults.
BREACH_WINDOW = "5 minutes"
BREACH_MIN_COUNT = 3
AVERAGE_SIZE = 100
AVERAGE_FACTOR = 3.0
AVERAGE_MIN_ROWS = 51
BLOCK_SIZE = 30
ZSCORE_K = 3.0
THRESHOLD = 100.0
WATERMARK_DELAY = "1 minute"

# Amount bands: small below 1, normal up to 300, large up to 10000, very large above.
BAND_EDGES = (1.0, 300.0, 10000.0)
BAND_NAMES = ("small", "normal", "large", "very large")
# Card limits that the registry may carry.
VALID_LIMITS = (1000, 5000, 10000)

# The seven fields of a transaction message, in the order the producer writes them.
WIRE_FIELDS = (
    "user_id",
    "card_id",
    "card_limit",
    "latitude",
    "longitude",
    "transaction_value",
    "timestamp",
)
NUMERIC_WIRE_FIELDS = ("card_limit", "latitude", "longitude", "transaction_value")

# Typed alarm field order, as the detectors write it.
TYPED_ALARM_FIELDS = (
    "card_id",
    "user_id",
    "card_limit",
    "latitude",
    "longitude",
    "transaction_value",
    "timestamp",
    "anomaly",
)
# Message alarm field order: user_id first and the label under `message`.
MESSAGE_ALARM_FIELDS = WIRE_FIELDS + ("message",)

# A landed transaction, one row per delivered message.
TRANSACTION = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("card_limit", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_time", T.TimestampType(), False),
    ]
)
TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION.fields)
ALARM_COLUMNS = TRANSACTION_COLUMNS + ("anomaly",)

CARD = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("available_limit", T.LongType()),
    ]
)
# The nested card registry: one row per user with the user's cards.
REGISTRY = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("cards", T.ArrayType(CARD), False),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
# The registry flattened to one row per card.
FLAT_CARD = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("available_limit", T.LongType()),
        T.StructField("home_latitude", T.DoubleType()),
        T.StructField("home_longitude", T.DoubleType()),
    ]
)

# Raw capture of a message topic, in the shape of Spark's Kafka source.
BUS_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), False),
    ]
)

# Message fields as decoded text; numbers are cast afterwards so that a
# number and a numeric string give the same double. Labels keep their JSON type,
# since only strings count as labels.
WIRE_TEXT = T.StructType(
    [T.StructField(name, T.StringType()) for name in WIRE_FIELDS]
    + [T.StructField("anomaly", T.VariantType()), T.StructField("message", T.VariantType())]
)
