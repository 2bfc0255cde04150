"""Named streaming jobs over a folder of captured topic records.

Each function reads `bus_records` below `tables_dir` as a stream from the
earliest offset, takes all there is into output folders with a checkpoint beside them
and returns the job's main result table read back as a batch DataFrame. With
`txwatch.jobs.dir` set, a later run takes only the records that came since. Jobs
look for new records each second; with `txwatch.jobs.follow` they keep running.
Alarm jobs also publish each alarm as one JSON message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txwatch import schemas
from txwatch.session import job_path
from txwatch.sources.tables import table_path
from txwatch.streaming import blocks as B
from txwatch.streaming import jobs as J

ALARM_COLUMNS = (*J.MESSAGE_COLUMNS, "anomaly")
MESSAGE_ALARM_COLUMNS = (*J.MESSAGE_COLUMNS, "message")


def _bus(spark: SparkSession, tables_dir: str, topics=(schemas.TRANSACTIONS_TOPIC, schemas.ALARM_TOPIC)) -> DataFrame:
    return J.topic_stream(spark, table_path(tables_dir, "bus_records"), topics=topics)


def _output(spark: SparkSession, name: str) -> J.StreamOutput:
    root = job_path(spark, name)
    return J.StreamOutput(path=f"{root}/out", checkpoint=f"{root}/checkpoint")


def publisher(spark: SparkSession, table: str, out: J.StreamOutput, trigger: dict | None = None) -> StreamingQuery:
    """Start passing on the alarms that a job adds to its `table` as JSON messages, one a line."""
    alarms = spark.readStream.schema("value string").parquet(table)
    return J.write_alarm_stream(alarms, f"{out.checkpoint}-messages", path=f"{out.path}-messages", trigger=trigger)


def publish(spark: SparkSession, table: str, out: J.StreamOutput) -> None:
    """Pass on the alarms that stand in a job's `table` now."""
    J.finish(publisher(spark, table, out))


def detect_anomalies_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main streaming detector, publishing typed alarms."""
    out = _output(spark, "detect-anomalies")
    alarms = J.detect_anomalies(_bus(spark, tables_dir, (schemas.TRANSACTIONS_TOPIC,)))
    J.keep_current(
        lambda: J.to_files(alarms, out, J.EVERY_SECOND), lambda: publisher(spark, out.path, out, J.EVERY_SECOND)
    )
    return spark.read.parquet(out.path).select(*ALARM_COLUMNS)


def threshold_alarm_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold message alarms; undecodable messages go to a quarantine folder."""
    bus = _bus(spark, tables_dir, (schemas.TRANSACTIONS_TOPIC,))
    alarms, bad = _output(spark, "threshold-alarms"), _output(spark, "threshold-quarantine")
    J.keep_current(
        lambda: J.to_files(J.threshold_alarms(bus), alarms, J.EVERY_SECOND),
        lambda: J.to_files(J.undecodable(bus), bad, J.EVERY_SECOND),
        lambda: publisher(spark, alarms.path, alarms, J.EVERY_SECOND),
    )
    return spark.read.parquet(alarms.path).select(*MESSAGE_ALARM_COLUMNS)


def zscore_alarm_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block z-score message alarms per topic partition in offset order, with
    blocks carried across micro-batches by batch operators."""
    out = _output(spark, "zscore-alarms")
    tx = J.decoded_transactions(_bus(spark, tables_dir, (schemas.TRANSACTIONS_TOPIC,)))
    J.finish(B.start_block_zscore(tx, "partition", "offset", J.MESSAGE_COLUMNS, out.path, out.checkpoint))
    publish(spark, f"{out.path}/alarms", out)
    return spark.read.parquet(f"{out.path}/alarms").select(*MESSAGE_ALARM_COLUMNS)


def land_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction table partitioned by event date, plus a quarantine table."""
    bus = _bus(spark, tables_dir, (schemas.TRANSACTIONS_TOPIC,))
    typed, bad = _output(spark, "landed"), _output(spark, "landed-quarantine")
    J.keep_current(
        lambda: J.to_files(J.landed_transactions(bus), typed, J.EVERY_SECOND, partition_by=["event_date"]),
        lambda: J.to_files(J.undecodable(bus), bad, J.EVERY_SECOND),
    )
    cols = ("partition", "offset", *schemas.TRANSACTION_COLUMNS[1:8], "seq", "event_time")
    return spark.read.parquet(typed.path).select(*cols)


def monitor_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard job; returns the totals row (the other tables sit beside it)."""
    root = job_path(spark, "monitor")
    bus = _bus(spark, tables_dir)
    J.keep_current(*J.monitor_starts(bus, f"{root}/out", f"{root}/checkpoint", J.EVERY_SECOND))
    return spark.read.parquet(f"{root}/out/totals")


def fraud_type_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm counts per label, kept current from the alarm topic."""
    root = job_path(spark, "fraud-types")
    bus = _bus(spark, tables_dir, (schemas.ALARM_TOPIC,))
    J.keep_current(lambda: J.start_alarm_label_counts(bus, f"{root}/out", f"{root}/checkpoint", J.EVERY_SECOND))
    return spark.read.parquet(f"{root}/out").select("label", "alarms")


def stream_monitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and label, kept current in complete mode."""
    root = job_path(spark, "monitor-counts")
    bus = _bus(spark, tables_dir)
    J.keep_current(lambda: J.start_label_counts(bus, f"{root}/out", f"{root}/checkpoint", J.EVERY_SECOND))
    return spark.read.parquet(f"{root}/out/counts")


def stream_latest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest feed messages, kept current as a snapshot per batch."""
    root = job_path(spark, "latest")
    feed = J.monitor_feed(_bus(spark, tables_dir))
    latest = J.write_latest(f"{root}/out")
    J.keep_current(lambda: J.each_batch(feed, latest, f"{root}/checkpoint", J.EVERY_SECOND))
    snap = J.latest_snapshot(spark, f"{root}/out")
    return snap.select(*J.monitor.FEED_COLUMNS, F.col("rank").cast("int").alias("rank"))
