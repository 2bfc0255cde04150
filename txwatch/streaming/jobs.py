"""Streaming jobs: sources, sinks and the long-running detectors and monitors.

Every job takes a streaming DataFrame of the topics (Spark's Kafka source,
or a folder of captured records read as a file stream), an output folder and
a checkpoint folder. File sinks and idempotent `foreachBatch` writers keyed
by batch id give exactly-once output, so a stopped job restarted on the same
checkpoint neither loses nor repeats rows.

`trigger` is passed to `DataStreamWriter.trigger`: `{"processingTime": "1
second"}` keeps a monitor current, `{"availableNow": True}` drains what is
there and stops (backfills and tests).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators import monitor
from txwatch.sources import messages as M
from txwatch.streaming import detectors as D

DRAIN = {"availableNow": True}
EVERY_SECOND = {"processingTime": "1 second"}

# Keep named jobs running once they are up to date.
FOLLOW_CONF = "txwatch.jobs.follow"

# Columns of an alarm decoded from a topic message: its position, then fields.
MESSAGE_COLUMNS = ("partition", "offset", *schemas.TRANSACTION_COLUMNS[1:8])


# --- sources ------------------------------------------------------------------


def stream_path(path: str) -> str:
    """The file stream source lists folders; a dataset stored as one file
    (named `*.parquet`) is matched through a glob instead."""
    return f"{path}*" if path.endswith(".parquet") else path


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict | None = None,
    topics: Sequence[str] = (schemas.TRANSACTIONS_TOPIC, schemas.ALARM_TOPIC),
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The message topics as a stream from the earliest offset.

    With `kafka_options` (for example `{"kafka.bootstrap.servers": ...}`)
    the topics are read from the broker; otherwise `path` is a folder of
    captured records in the Kafka source's schema."""
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        # Split a few large topic partitions into more tasks for decoding.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        reader = reader.options(**kafka_options).option("subscribe", ",".join(topics))
        return reader.load()
    reader = spark.readStream.schema(schemas.BUS_RECORD)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path)).filter(F.col("topic").isin(list(topics)))


def table_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A landed table folder read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def decoded_transactions(bus: DataFrame) -> DataFrame:
    """Decodable transaction messages with their position and message time."""
    d = M.decode(M.topic(bus, schemas.TRANSACTIONS_TOPIC)).filter("decoded")
    return d.select(*MESSAGE_COLUMNS, F.col(M.MESSAGE_TIME).alias("event_time"))


# --- sinks ------------------------------------------------------------------------


@dataclass
class StreamOutput:
    """Where a job writes: an output folder and its checkpoint folder."""

    path: str
    checkpoint: str


def to_files(
    df: DataFrame,
    out: StreamOutput,
    trigger: dict | None = None,
    partition_by: Sequence[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly-once file sink)."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", out.checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DRAIN)).start(out.path)


def to_kafka(df: DataFrame, options: dict, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the `value` (and `key`) columns of a stream to a topic."""
    cols = [c for c in ("key", "value") if c in df.columns]
    writer = df.select(*cols).writeStream.format("kafka").options(**options)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


def write_alarm_stream(
    alarms: DataFrame,
    checkpoint: str,
    path: str | None = None,
    kafka_options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of alarms that carries a JSON `value`: to a topic with
    `kafka_options` (servers and topic), else as JSON lines in `path`."""
    alarms = alarms.filter(F.col("value").isNotNull())
    if kafka_options is not None:
        return to_kafka(alarms, kafka_options, checkpoint, trigger)
    writer = alarms.select("value").writeStream.format("text").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**(trigger or DRAIN)).start(path)


def each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.outputMode(output_mode).trigger(**(trigger or DRAIN)).start()


def keep_current(*starts: Callable[[], StreamingQuery]) -> None:
    """Start queries one after another, each once the one before has taken all there is, so
    that a query may read what an earlier one writes.

    With the setting `txwatch.jobs.follow` they then run until someone stops them, each on
    its own trigger. Otherwise they stop once all are up to date; their checkpoints let a
    later run go on from there."""
    queries = []
    for start in starts:
        queries.append(start())
        queries[-1].processAllAvailable()
    if SparkSession.active().conf.get(FOLLOW_CONF, "false") == "true":
        while not any(q.awaitTermination(1) for q in queries):
            pass
    for q in queries:
        q.stop()


def finish(*queries: StreamingQuery) -> None:
    """Wait for drained queries to stop, and raise what any of them raised."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- detectors ----------------------------------------------------------------------


def typed_alarm_json(alarms: DataFrame) -> DataFrame:
    """Typed alarms with their JSON message; rows without a label have none."""
    value = F.when(F.col("anomaly").isNotNull(), C.encode_json(*schemas.TYPED_ALARM_FIELDS))
    return alarms.withColumn("value", value)


def message_alarm_json(alarms: DataFrame) -> DataFrame:
    return alarms.withColumn("value", C.encode_json(*schemas.MESSAGE_ALARM_FIELDS))


def detect_anomalies(bus: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """The main detector on the transaction topic: limit breaches, spikes and
    location changes per card in (partition, offset) order, as typed alarms."""
    tx = decoded_transactions(bus)
    alarms = D.detect_all_stream(tx, columns=columns, order=("partition", "offset"), dedup=False)
    return typed_alarm_json(alarms)


def alarm_records(bus: DataFrame) -> DataFrame:
    """The main detector's alarms as records of the alarm topic.

    A record carries its transaction's message time. Its offset follows from that of the
    transaction and the rule, so a restarted detector writes each record with the same one;
    a broker gives offsets of its own."""
    alarms = detect_anomalies(bus, (*MESSAGE_COLUMNS, "event_time"))
    labels = F.array(*[F.lit(x) for x in (schemas.LIMIT_BREACH, schemas.AVERAGE_SPIKE, schemas.LOCATION_CHANGE)])
    return alarms.select(
        F.col("card_id").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(schemas.ALARM_TOPIC).alias("topic"),
        "partition",
        (F.col("offset") * 3 + F.array_position(labels, F.col("anomaly")) - 1).alias("offset"),
        F.col("event_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def threshold_alarms(bus: DataFrame, threshold: float = schemas.THRESHOLD) -> DataFrame:
    """Message alarms for every decoded transaction message above `threshold`."""
    tx = decoded_transactions(bus)
    hits = tx.filter(F.col("transaction_value") > F.lit(threshold))
    return message_alarm_json(
        hits.select(*MESSAGE_COLUMNS, F.lit(schemas.AMOUNT_OVER_THRESHOLD).alias("message"))
    )


def quarantine(bus: DataFrame) -> DataFrame:
    """Transaction messages that cannot be used, with the reason."""
    d = M.decode(M.topic(bus, schemas.TRANSACTIONS_TOPIC)).withColumn("reason", M.quarantine_reason())
    return d.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("text").alias("value"), "reason"
    )


def undecodable(bus: DataFrame) -> DataFrame:
    """Transaction messages that are not JSON objects (null values included)."""
    d = M.decode(M.topic(bus, schemas.TRANSACTIONS_TOPIC)).filter(~F.col("decoded"))
    return d.select("partition", "offset", F.col("text").alias("value"))


def landed_transactions(bus: DataFrame) -> DataFrame:
    """Typed transaction rows for the landed table, with the UTC event date
    used to partition it."""
    d = M.decode(M.topic(bus, schemas.TRANSACTIONS_TOPIC))
    typed = M.typed_transactions(d)
    return typed.withColumn("event_date", C.utc_day("event_time"))


# --- monitors -------------------------------------------------------------------


def label_counts(feed: DataFrame) -> DataFrame:
    """Messages per (topic, label): a streaming aggregate for complete mode."""
    return feed.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("messages"))


def totals_from_counts(counts: DataFrame) -> DataFrame:
    """Transactions, alarms and alarm percentage from the per-label counts."""
    sums = counts.agg(
        F.coalesce(F.sum(F.when(F.col("topic") == schemas.TRANSACTIONS_TOPIC, F.col("messages"))), F.lit(0))
        .cast("long")
        .alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("topic") == schemas.ALARM_TOPIC, F.col("messages"))), F.lit(0))
        .cast("long")
        .alias("alarms"),
    )
    return sums.withColumn("fraud_percentage", monitor.percentage("alarms", "transactions"))


def write_counts(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for complete-mode label counts: the counts table,
    the per-label alarm table and the totals table, each replaced per batch."""

    def handler(counts: DataFrame, batch_id: int) -> None:
        counts = counts.select("topic", "label", "messages").persist()
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
        alarms = counts.filter(F.col("topic") == schemas.ALARM_TOPIC).select(
            "label", F.col("messages").alias("alarms")
        )
        alarms.write.mode("overwrite").parquet(f"{out_dir}/alarms_by_type")
        totals_from_counts(counts).write.mode("overwrite").parquet(f"{out_dir}/totals")
        counts.unpersist()

    return handler


def write_latest(out_dir: str, n: int = 5) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer keeping the `n` latest feed messages.

    Each batch stores a snapshot under `batch_id=<id>`: the top `n` of the
    batch and the newest earlier snapshot, without repeats, so replaying a
    batch after a restart writes the same snapshot again. The recent-activity
    table and both histograms are derived from the snapshot."""
    root = f"{out_dir}/snapshots"

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        top = batch.orderBy(*monitor.feed_order(ascending=False)).limit(n).select(*monitor.FEED_COLUMNS)
        previous = _previous_snapshot(spark, root, batch_id)
        merged = top if previous is None else top.unionByName(previous.select(*monitor.FEED_COLUMNS))
        merged = merged.dropDuplicates(["topic", "partition", "offset"])
        latest = monitor.latest_messages(merged, n)
        latest.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        snapshot = spark.read.parquet(f"{root}/batch_id={batch_id}")
        monitor.recent_activity(snapshot.drop("rank"), n).write.mode("overwrite").parquet(
            f"{out_dir}/recent_activity"
        )
        monitor.amount_histogram(snapshot, last_n=None).write.mode("overwrite").parquet(
            f"{out_dir}/amount_histogram"
        )
        monitor.limit_histogram(snapshot, last_n=None).write.mode("overwrite").parquet(
            f"{out_dir}/limit_histogram"
        )
        snapshot.write.mode("overwrite").parquet(f"{out_dir}/latest_messages")

    return handler


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The snapshot of the batch before `batch_id`. Batch ids of executed
    batches are consecutive, so that is usually `batch_id - 1`; only when it
    is missing (the first batch) are all stored snapshots listed."""
    if batch_id > 0:
        try:
            prev = spark.read.parquet(f"{root}/batch_id={batch_id - 1}")
            prev.schema
            return prev
        except Exception as err:
            if not _missing(err):
                raise
    try:
        earlier = spark.read.parquet(root).filter(F.col("batch_id") < batch_id)
        newest = earlier.agg(F.max("batch_id")).first()[0]
    except Exception as err:
        if not _missing(err):
            raise
        return None
    return None if newest is None else earlier.filter(F.col("batch_id") == newest)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current latest-messages table of a monitor's output folder."""
    return spark.read.parquet(f"{out_dir}/latest_messages")


def monitor_feed(bus: DataFrame) -> DataFrame:
    """The activity feed of a topic stream."""
    return monitor.activity_feed(bus)


def monitor_starts(
    bus: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, n: int = 5
) -> list[Callable[[], StreamingQuery]]:
    """The two queries of the dashboard job, ready to start: complete-mode label counts
    with totals and alarm percentage, and the latest-messages snapshot with the
    recent-activity table and histograms, each refreshed per trigger."""
    feed = monitor_feed(bus)
    counts, latest = write_counts(out_dir), write_latest(out_dir, n)
    return [
        lambda: each_batch(label_counts(feed), counts, f"{checkpoint_dir}/counts", trigger, output_mode="complete"),
        lambda: each_batch(feed, latest, f"{checkpoint_dir}/latest", trigger),
    ]


def start_monitor(
    bus: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, n: int = 5
) -> list[StreamingQuery]:
    """Start the dashboard job."""
    return [start() for start in monitor_starts(bus, out_dir, checkpoint_dir, trigger, n)]


def alarm_rates(counts: DataFrame) -> DataFrame:
    """Per published label: its alarms, all transactions, and alarms per 100 transactions."""
    transactions = totals_from_counts(counts).select("transactions")
    alarms = counts.filter(F.col("topic") == schemas.ALARM_TOPIC).join(F.broadcast(transactions))  # one row
    return alarms.select(
        F.col("label").alias("anomaly"),
        F.col("messages").alias("alarms"),
        "transactions",
        monitor.percentage("messages", "transactions").alias("alarm_percentage"),
    )


def detect_and_monitor(
    bus: DataFrame, out_dir: str, monitored: DataFrame | None = None, trigger: dict | None = None
) -> DataFrame:
    """Detect anomalies on the transaction topic, publish them to an alarm folder, and keep
    the dashboard tables current from the transactions and the published alarms.

    Three queries run side by side with checkpoints below `out_dir`: detector, counts and
    latest messages. The monitors read the alarm folder as a stream and see only what the
    detector has committed, so after a stop at any point no alarm is lost, published twice
    or counted twice. `monitored` is the transaction topic as the monitors see it, by default
    `bus` itself. Returns `alarm_rates` of the current counts."""
    spark = bus.sparkSession
    trigger = trigger or EVERY_SECOND
    folder = f"{out_dir}/alarm-topic"

    figures, checkpoints = f"{out_dir}/figures", f"{out_dir}/checkpoints"

    def monitors(which: int) -> StreamingQuery:
        feed = (bus if monitored is None else monitored).unionByName(topic_stream(spark, folder))
        return monitor_starts(feed, figures, checkpoints, trigger)[which]()

    keep_current(
        lambda: to_files(alarm_records(bus), StreamOutput(folder, f"{checkpoints}/detector"), trigger),
        lambda: monitors(0),
        lambda: monitors(1),
    )
    return alarm_rates(spark.read.parquet(f"{figures}/counts"))


def start_label_counts(
    bus: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-topic, per-label message counts kept current in complete mode."""
    return each_batch(
        label_counts(monitor_feed(bus)), write_counts(out_dir), checkpoint_dir, trigger, output_mode="complete"
    )


def start_alarm_label_counts(
    bus: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Alarm messages per label from the alarm topic, as the label dashboard shows."""
    alarms = M.decode(M.topic(bus, schemas.ALARM_TOPIC)).filter("decoded")
    counts = alarms.groupBy(C.alarm_label("anomaly", "message", None).alias("label")).agg(
        F.count(F.lit(1)).alias("alarms")
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return each_batch(counts, handler, checkpoint_dir, trigger, output_mode="complete")
