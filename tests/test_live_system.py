"""Detector and monitors as one job: stops and failures change no figure, and monitors go on."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.plans import streams
from txwatch.session import JOBS_DIR_CONF
from txwatch.sources.tables import bus_records
from txwatch.streaming import jobs


def run(spark, folder, out):
    bus = jobs.topic_stream(spark, folder, topics=(schemas.TRANSACTIONS_TOPIC,))
    return sorted(map(tuple, jobs.detect_and_monitor(bus, out).collect()))


@pytest.fixture(scope="module")
def parts(spark, tables):
    """The transaction topic in three ranges of offsets, with message times that never fall
    behind the watermark, and a last message that closes every window."""
    bus = bus_records(spark, tables["odd"]).filter("topic = 'Transactions'").dropDuplicates(["partition", "offset"])
    bus = bus.withColumn("timestamp", F.timestamp_seconds(F.lit(1_800_000_000) + F.col("offset")))
    last = bus.agg(F.max("offset")).first()[0]
    end = bus.filter(f"offset = {last}").withColumn("timestamp", F.expr("timestamp + interval 1 day"))
    edges = [0, last // 3, 2 * last // 3, last]
    ranges = [bus.filter(f"offset >= {a} and offset < {b}") for a, b in zip(edges, edges[1:])]
    return [*ranges, end]


def test_stops_and_failures_change_no_figure(spark, parts, tmp_path, monkeypatch):
    whole, pieces = str(tmp_path / "whole"), str(tmp_path / "pieces")
    for part in parts:
        part.write.mode("append").parquet(whole)
    expected = run(spark, whole, str(tmp_path / "once"))
    assert len(expected) >= 2

    def broken(out_dir, n=5):
        def handler(batch, batch_id):
            raise RuntimeError("stopped half-way")

        return handler

    out = str(tmp_path / "often")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(pieces)
        if i % 2:
            # The detector has published its alarms; a monitor fails before it counts them.
            name = "write_counts" if i == 1 else "write_latest"
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped half-way"):
                patch.setattr(jobs, name, broken)
                run(spark, pieces, out)
            for query in spark.streams.active:
                query.stop()
        got = run(spark, pieces, out)
    assert got == expected
    published = spark.read.parquet(f"{out}/alarm-topic")
    assert published.count() == published.select("partition", "offset").distinct().count() == sum(r[1] for r in got)
    latest = spark.read.parquet(f"{out}/figures/recent_activity")
    assert latest.count() == 5


def test_monitor_keeps_running_and_refreshes(spark, parts, tmp_path):
    folder = str(tmp_path / "bus_records.parquet")
    parts[0].write.parquet(folder)
    spark.conf.set(JOBS_DIR_CONF, str(tmp_path / "jobs"))
    spark.conf.set(jobs.FOLLOW_CONF, "true")
    counts = str(tmp_path / "jobs" / "monitor-counts" / "out" / "totals")
    job = threading.Thread(target=streams.stream_monitor_counts, args=(spark, str(tmp_path)), daemon=True)
    try:
        job.start()

        def wait_for(n):
            for _ in range(300):
                try:
                    if spark.read.parquet(counts).first()["transactions"] == n:
                        return True
                except Exception:
                    pass  # not written yet, or being replaced
                time.sleep(0.2)
            return False

        decodable = [jobs.M.read_transactions(p).count() for p in parts[:2]]
        assert wait_for(decodable[0])
        parts[1].write.mode("append").parquet(folder)
        assert wait_for(sum(decodable))
        assert job.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(60)
        spark.conf.unset(JOBS_DIR_CONF)
        spark.conf.unset(jobs.FOLLOW_CONF)
    assert not job.is_alive()
