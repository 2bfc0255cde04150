"""Named streaming jobs with a fixed folder go on where the last run stopped."""

from __future__ import annotations

import json

import pytest

from txwatch import schemas
from txwatch.plans import streams
from txwatch.session import JOBS_DIR_CONF
from txwatch.sources.tables import bus_records


@pytest.fixture
def jobs_dir(spark, tmp_path):
    spark.conf.set(JOBS_DIR_CONF, str(tmp_path / "jobs"))
    yield tmp_path / "jobs"
    spark.conf.unset(JOBS_DIR_CONF)


def test_second_run_takes_only_new_records(spark, tables, tmp_path, jobs_dir):
    bus = bus_records(spark, tables["odd"]).dropDuplicates(["topic", "partition", "offset"])
    middle = bus.filter("topic = 'Transactions'").agg({"offset": "avg"}).first()[0]
    folder = str(tmp_path / "bus_records.parquet")
    jobs = (streams.land_transactions, streams.threshold_alarm_stream, streams.zscore_alarm_stream, streams.monitor_dashboard)
    for part in (bus.filter(f"offset < {middle}"), bus.filter(f"offset >= {middle}")):
        part.write.mode("append").parquet(folder)
        results = [job(spark, str(tmp_path)).collect() for job in jobs]
    again = [job(spark, str(tmp_path)).collect() for job in jobs]
    spark.conf.unset(JOBS_DIR_CONF)
    for job, resumed, repeated in zip(jobs, results, again, strict=True):
        once = sorted(map(repr, job(spark, str(tmp_path)).collect()))
        assert once
        assert sorted(map(repr, resumed)) == once, job.__name__
        assert sorted(map(repr, repeated)) == once, job.__name__

    lines = [r.value for r in spark.read.text(f"{jobs_dir}/threshold-alarms/out-messages").collect()]
    assert len(lines) == len(results[1])
    assert {tuple(sorted(json.loads(line))) for line in lines} == {tuple(sorted(schemas.MESSAGE_ALARM_FIELDS))}
