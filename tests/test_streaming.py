"""Streaming rules equal their batch form across micro-batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.rows import amounts, seqs, tx_rows
from txwatch import schemas
from txwatch.operators import monitor, rules
from txwatch.sources.tables import bus_records, card_events
from txwatch.streaming import blocks as B
from txwatch.streaming import detectors as D
from txwatch.streaming import jobs as J

CHUNKS = 4


def stage_in_seq_order(events, chunks=CHUNKS):
    """Cut a transaction table into seq ranges; appended one after another,
    a file stream reads them back in seq order."""
    bounds = events.agg(F.percentile_approx("seq", [i / chunks for i in range(1, chunks)], 10_000)).first()[0]
    edges = [None, *sorted(set(bounds)), None]
    ranges = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = events
        if lo is not None:
            part = part.filter(F.col("seq") >= lo)
        if hi is not None:
            part = part.filter(F.col("seq") < hi)
        ranges.append(part)
    return ranges


def run_replay(spark, ranges, folder, build, out, stop_after=None):
    """Append ranges to the replay folder and drain the stream, optionally
    stopping after `stop_after` ranges and restarting on the same checkpoint."""
    cut = len(ranges) if stop_after is None else stop_after
    for part in ranges[:cut]:
        part.write.mode("append").parquet(folder)
    stream = J.table_stream(spark, folder, schemas.TRANSACTION, files_per_trigger=1)
    J.finish(J.to_files(build(stream), out))
    if stop_after is not None:
        for part in ranges[cut:]:
            part.write.mode("append").parquet(folder)
        stream = J.table_stream(spark, folder, schemas.TRANSACTION, files_per_trigger=1)
        J.finish(J.to_files(build(stream), out))
    return spark.read.parquet(out.path)


@pytest.mark.parametrize(
    "rule,batch",
    [
        ("average", rules.moving_average_spikes),
        ("location", rules.location_changes),
    ],
)
def test_card_rules_survive_restart(spark, tables, tmp_path, rule, batch):
    events = card_events(spark, tables["odd"])
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = run_replay(
        spark,
        stage_in_seq_order(events),
        str(tmp_path / "replay"),
        lambda s: D.card_rules(s, rules=(rule,)),
        out,
        stop_after=2,
    )
    assert_same(got.select(*schemas.ALARM_COLUMNS), batch(events).toPandas())


def test_endless_amount_counts_in_the_trailing_mean(spark, tmp_path):
    events = amounts(spark, [50] * 60 + [float("inf")] + [50] * 20 + [5000] + [50] * 90 + [5000])
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    ranges = [events.filter("seq <= 70").coalesce(1), events.filter("seq > 70").coalesce(1)]
    got = run_replay(spark, ranges, str(tmp_path / "replay"), lambda s: D.card_rules(s, rules=("average",)), out)
    assert seqs(got) == seqs(rules.moving_average_spikes(events)) == [173]


def test_alarms_keep_whole_rows(spark, tmp_path):
    odd = {"user_id": 'U "1"\n\\é', "timestamp": None, "card_limit": float("inf"), "sec": 7.000001}
    events = tx_rows(spark, [{}, dict(odd, latitude=0.1 + 0.2), dict(odd, latitude=None, card_limit=float("nan"))]).coalesce(1)
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = run_replay(spark, [events], str(tmp_path / "replay"), lambda s: D.card_rules(s, rules=("location",)), out)
    assert_same(got.select(*schemas.ALARM_COLUMNS), rules.location_changes(events).toPandas())
    assert {str(r["event_time"]) for r in got.collect()} == {"2024-01-01 00:00:07.000001"}


def test_state_functions_get_only_the_columns_they_read(spark, tables, monkeypatch):
    events = J.table_stream(spark, f"{tables['sf0.001']}/card_events.parquet", schemas.TRANSACTION)
    grouped = type(events.groupBy("card_id"))
    given, apply = [], grouped.applyInPandasWithState
    monkeypatch.setattr(grouped, "applyInPandasWithState", lambda g, *a: given.append(g._df.columns) or apply(g, *a))
    D.card_rules(events, rules=("average",))
    D.block_zscore(events, "card_id")
    assert given == [["card_id", "seq", "transaction_value", D.PACKED]] * 2


def test_zscore_by_card_survives_restart(spark, tables, tmp_path):
    from txwatch.operators import blocks

    events = card_events(spark, tables["odd"])
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = run_replay(
        spark, stage_in_seq_order(events), str(tmp_path / "replay"), lambda s: D.block_zscore(s, "card_id"), out, 1
    )
    assert_same(got.select(*schemas.ALARM_COLUMNS), blocks.zscore_outliers(events, by="card_id").toPandas())


@pytest.mark.parametrize("rule", ["both", "blocks"])
def test_cards_share_calls_and_keep_apart(spark, tables, tmp_path, monkeypatch, rule):
    from txwatch.operators import blocks

    monkeypatch.setattr(D, "GROUPS", 3)
    events = card_events(spark, tables["odd"])
    assert events.select("card_id").distinct().count() > 3
    for i, part in enumerate(stage_in_seq_order(events, 2)):
        part.coalesce(1).write.parquet(str(tmp_path / "replay" / f"part={i}"))
    stream = J.table_stream(spark, str(tmp_path / "replay"), schemas.TRANSACTION)
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query = J.to_files(D.card_rules(stream) if rule == "both" else D.block_zscore(stream, "card_id"), out)
    J.finish(query)
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    wanted = rules.card_sequence_alarms(events) if rule == "both" else blocks.zscore_outliers(events, by="card_id")
    assert_same(spark.read.parquet(out.path).select(*schemas.ALARM_COLUMNS), wanted.toPandas())


def test_windowed_limit_breaches_close_on_watermark(spark, tmp_path):
    """Lateness: a row behind the watermark but in an open window still
    counts; after the window closes it is dropped."""
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)

    def row(seq, card, sec, value):
        return (seq, card, "U", 1000.0, 1.0, 1.0, value, "t", t0 + dt.timedelta(seconds=sec))

    files = [
        [row(1, "a", 10, 2000.0), row(2, "a", 290, 2000.0)],
        [row(3, "a", 20, 2000.0)],
        [row(4, "b", 361, 1.0)],
        [row(5, "a", 30, 2000.0)],
    ]
    folder = str(tmp_path / "in")
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    seen = []
    for rows in files:
        spark.createDataFrame(rows, schemas.TRANSACTION).write.mode("append").parquet(folder)
        stream = J.table_stream(spark, folder, schemas.TRANSACTION, files_per_trigger=1)
        J.finish(J.to_files(D.windowed_limit_breaches(stream), out))
        seen.append(sorted(r["seq"] for r in spark.read.parquet(out.path).collect()) if _has_files(out.path) else [])
    assert seen[0] == [] and seen[1] == []
    assert seen[2] == [1, 2, 3]
    assert seen[3] == [1, 2, 3]


def _has_files(path):
    import os

    return os.path.isdir(path) and any(n.endswith(".parquet") for n in os.listdir(path))


def test_threshold_stream_equals_batch_and_restarts(spark, tables, tmp_path):
    bus = bus_records(spark, tables["sf0.001"]).filter(F.col("topic") == "Transactions")
    folder = str(tmp_path / "bus")
    cut = bus.agg(F.percentile_approx("offset", 0.5)).first()[0]
    bus.filter(F.col("offset") < cut).write.parquet(folder)
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    J.finish(J.to_files(J.threshold_alarms(J.topic_stream(spark, folder)), out))
    bus.filter(F.col("offset") >= cut).write.mode("append").parquet(folder)
    J.finish(J.to_files(J.threshold_alarms(J.topic_stream(spark, folder)), out))
    got = spark.read.parquet(out.path)
    keys = [(r["partition"], r["offset"]) for r in got.collect()]
    assert len(keys) == len(set(keys))
    from txwatch.sources import messages

    decoded = messages.read_transactions(bus)
    expected = decoded.filter(F.col("transaction_value") > 100).count()
    assert len(keys) == expected


def test_monitor_snapshot_equals_batch(spark, tables, tmp_path):
    bus = bus_records(spark, tables["sf0.001"])
    folder = str(tmp_path / "bus")
    bus.repartition(3, "offset").write.parquet(folder)
    out, ck = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    J.finish(*J.start_monitor(J.topic_stream(spark, folder, files_per_trigger=1), out, ck))
    feed = monitor.activity_feed(bus)
    assert_same(J.latest_snapshot(spark, out), monitor.latest_messages(feed).toPandas())
    assert_same(spark.read.parquet(f"{out}/totals"), monitor.monitor_totals(feed).toPandas())


def test_alarm_stream_writes_json_lines(spark, tables, tmp_path):
    import json

    bus = J.topic_stream(spark, f"{tables['sf0.001']}/bus_records.parquet", topics=("Transactions",))
    q = J.write_alarm_stream(J.threshold_alarms(bus), str(tmp_path / "ck"), path=str(tmp_path / "out"))
    J.finish(q)
    lines = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert lines and all(list(d)[0] == "user_id" and d["message"] == "Transaction bigger than  100" for d in lines)
    batch = bus_records(spark, tables["sf0.001"])
    from txwatch.sources import messages

    assert len(lines) == messages.read_transactions(batch).filter(F.col("transaction_value") > 100).count()


def test_constant_limit_buffering_gives_same_breaches(spark, tables, tmp_path):
    """With limits constant inside each window, buffering only the rows above
    their own limit finds the same breaches."""
    events = card_events(spark, tables["sf0.001"]).withColumn("card_limit", F.lit(1000.0))
    ranges = stage_in_seq_order(events)
    full = run_replay(
        spark, ranges, str(tmp_path / "a"), D.windowed_limit_breaches,
        J.StreamOutput(str(tmp_path / "oa"), str(tmp_path / "ca")),
    )
    small = run_replay(
        spark, ranges, str(tmp_path / "b"), lambda s: D.windowed_limit_breaches(s, constant_limits=True),
        J.StreamOutput(str(tmp_path / "ob"), str(tmp_path / "cb")),
    )
    assert full.count() > 0
    assert_same(small, full.toPandas())


def test_card_block_zscore_with_batch_operators(spark, tables, tmp_path):
    """The batch-operator form keyed by card, with redelivered copies, a stop
    and a restart, equals the per-card batch rule."""
    from txwatch.operators import blocks

    events = card_events(spark, tables["odd"])
    ranges = stage_in_seq_order(events)
    folder = str(tmp_path / "replay")
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))

    def run():
        stream = J.table_stream(spark, folder, schemas.TRANSACTION, files_per_trigger=1)
        J.finish(
            B.start_block_zscore(
                stream, "card_id", "seq", schemas.TRANSACTION_COLUMNS, out.path, out.checkpoint,
                label_col="anomaly", dedup=True,
            )
        )

    for part in ranges[:2]:
        part.write.mode("append").parquet(folder)
    run()
    for part in ranges[2:]:
        part.write.mode("append").parquet(folder)
    run()
    got = spark.read.parquet(f"{out.path}/alarms").select(*schemas.ALARM_COLUMNS)
    assert_same(got, blocks.zscore_outliers(events, by="card_id").toPandas())


def test_stream_static_registry_join(spark, tables, tmp_path):
    from txwatch.operators import enrich
    from txwatch.sources import registry

    folder = tables["sf0.001"]
    cards = registry.flatten_registry(registry.read_registry(spark, f"{folder}/card_holders.parquet"))
    stream = J.table_stream(spark, f"{folder}/card_events.parquet", schemas.TRANSACTION)
    out = J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    J.finish(J.to_files(enrich.attach_registry(stream, cards), out))
    got = spark.read.parquet(out.path).select(*schemas.TRANSACTION_COLUMNS, *enrich.REGISTRY_COLUMNS).distinct()
    want = enrich.enrich_transactions(card_events(spark, folder), cards)
    assert_same(got, want.toPandas())
