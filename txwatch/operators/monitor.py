"""Monitoring figures over both topics: the activity feed and the dashboard.

The feed is every decodable message of the transaction and alarm topics. Its
order is (message time, partition, transactions before alarms, offset), which
makes "the latest messages" well defined even when two topics interleave.

Counts, label counts and histograms are aggregates with map-side partial
aggregation; the latest messages are a top-k (`TakeOrderedAndProject`), so no
step gathers the feed in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.sources import messages as M

FEED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "event_time",
    "card_id",
    "user_id",
    "card_limit",
    "transaction_value",
    "timestamp",
    "label",
)


def feed_order(ascending: bool = True) -> list:
    rank = F.when(F.col("topic") == schemas.TRANSACTIONS_TOPIC, F.lit(0)).otherwise(F.lit(1))
    cols = [F.col("event_time"), F.col("partition"), rank, F.col("offset")]
    return [c.asc() if ascending else c.desc() for c in cols]


def activity_feed(bus: DataFrame) -> DataFrame:
    """Both topics merged into one feed, each message tagged with its topic
    and its alarm label (anomaly, else message, else null)."""
    d = M.decode(bus.filter(F.col("topic").isin(schemas.TRANSACTIONS_TOPIC, schemas.ALARM_TOPIC)))
    d = d.filter("decoded")
    return d.select(
        "topic",
        "partition",
        "offset",
        F.col(M.MESSAGE_TIME).alias("event_time"),
        "card_id",
        "user_id",
        "card_limit",
        "transaction_value",
        "timestamp",
        C.alarm_label("anomaly", "message", None).alias("label"),
    )


def merge_feed(transactions: DataFrame, alarms: DataFrame) -> DataFrame:
    """The activity feed from the two topics read separately (for example two
    streams): each side is decoded and tagged with its topic, then the bag
    union keeps every message of both."""
    tx = activity_feed(transactions.withColumn("topic", F.lit(schemas.TRANSACTIONS_TOPIC)))
    al = activity_feed(alarms.withColumn("topic", F.lit(schemas.ALARM_TOPIC)))
    return tx.unionByName(al, allowMissingColumns=True)


def activity_counts(feed: DataFrame) -> DataFrame:
    """Transaction messages (flagged or not) and alarm messages."""
    return feed.agg(
        F.count_if(F.col("topic") == schemas.TRANSACTIONS_TOPIC).cast("long").alias("transactions"),
        F.count_if(F.col("topic") == schemas.ALARM_TOPIC).cast("long").alias("alarms"),
    )


def percentage(alarms, transactions):
    """Alarms per 100 transactions; 0 without transactions. It counts alarm
    messages, not flagged transactions, so it can exceed 100."""
    t = F.col(transactions) if isinstance(transactions, str) else transactions
    a = F.col(alarms) if isinstance(alarms, str) else alarms
    return F.when(t > 0, a.cast("double") / t * F.lit(100.0)).otherwise(F.lit(0.0))


def fraud_percentage(feed: DataFrame) -> DataFrame:
    return activity_counts(feed).select(percentage("alarms", "transactions").alias("fraud_percentage"))


def alarms_by_type(feed: DataFrame) -> DataFrame:
    """Alarm messages per label; a missing label is its own group."""
    return (
        feed.filter(F.col("topic") == schemas.ALARM_TOPIC)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("alarms"))
    )


def latest_messages(feed: DataFrame, n: int = 5) -> DataFrame:
    """The last `n` feed messages, rank 1 for the most recent."""
    top = feed.orderBy(*feed_order(ascending=False)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*feed_order(ascending=False))))
    return ranked.select(*FEED_COLUMNS, F.col("rank").cast("int").alias("rank"))


def recent_activity(feed: DataFrame, n: int = 5) -> DataFrame:
    """The last `n` feed messages oldest first, formatted as the dashboard's
    table: two-decimal amount and limit, label or 'N/A', and an alarm flag."""
    latest = latest_messages(feed, n)
    label = F.coalesce(F.col("label"), F.lit("N/A"))
    oldest_first = Window.orderBy(F.col("rank").desc())
    return latest.select(
        F.row_number().over(oldest_first).cast("int").alias("position"),
        "card_id",
        "user_id",
        C.format_amount("transaction_value").alias("amount"),
        C.format_amount("card_limit").alias("card_limit"),
        "timestamp",
        label.alias("label"),
        (label != "N/A").alias("is_alarm"),
    )


def histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of `column` over [min, max] of its usable values.

    The last bin includes the maximum; equal min and max widen the span by
    0.5 on each side; no values give the span [0, 1] and empty bins. The
    span is one small aggregate (two numbers) run first; the bin counts are
    a second aggregate with map-side partial counts. Unusable values (null,
    NaN) are masked inside the aggregates rather than filtered, so the
    optimizer has no filter to push below the decoding."""
    v = F.col(column).cast("double")
    usable = F.when(C.usable_amount(v), v)
    span = values.agg(F.min(usable).alias("lo"), F.max(usable).alias("hi")).first()
    lo, hi = span["lo"], span["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = hi - lo
    raw_bin = F.floor(F.lit(float(bins)) * (usable - F.lit(lo)) / F.lit(width)) + 1
    # least() skips nulls, so masked values must stay null explicitly.
    bucket = F.when(usable.isNotNull(), F.least(raw_bin, F.lit(bins)))
    counts = (
        values.select(bucket.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    frame = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width) / F.lit(float(bins))).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("upper"),
    )
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def amount_histogram(feed: DataFrame, bins: int = 10, last_n: int | None = 5) -> DataFrame:
    """Histogram of amounts in the `last_n` latest feed messages (None: all)."""
    source = latest_messages(feed, last_n) if last_n else feed
    return histogram(source, "transaction_value", bins)


def limit_histogram(feed: DataFrame, bins: int = 10, last_n: int | None = 5) -> DataFrame:
    """Histogram of card limits in the `last_n` latest feed messages (None: all),
    one value per message."""
    source = latest_messages(feed, last_n) if last_n else feed
    return histogram(source, "card_limit", bins)


def monitor_totals(feed: DataFrame) -> DataFrame:
    """Transactions, alarms and their percentage, in one row."""
    counts = activity_counts(feed)
    return counts.select("transactions", "alarms", percentage("alarms", "transactions").alias("fraud_percentage"))
