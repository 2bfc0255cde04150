"""Work for investigators and operators that starts from the alarms of the card rules.

* alarm_cases: one card's alarms that follow one another closely, as one case.
* missed_breaches: limit breaches that live detection could not see, because
  transactions arrived after their window had closed.
* audit_alarms: expected alarms against those that were really published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.operators import blocks, patterns, rules
from txwatch.operators import sequence as S
from txwatch.session import scratch_path
from txwatch.sources import messages as M
from txwatch.sources.sinks import write_table
from txwatch.sources.tables import rule_input, unique_transactions

ALARM_KEY = ("label", "card_id", "timestamp", "transaction_value")


def alarm_cases(alarms: DataFrame, cards: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Gather each card's alarms into cases: an alarm more than `gap_seconds` after the
    card's previous one, in event time, starts a new case.

    `alarms` has one row per transaction and label, `cards` is the flat registry. Alarms
    of one card in the same slot of `gap_seconds` always belong together, so they are
    added up first. What is put in order per card is then one row per slot in which
    it had alarms, however many alarms those were."""
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    per_transaction = alarms.groupBy("card_id", "seq").agg(
        F.first("event_time").alias("event_time"),
        F.first("transaction_value").alias("amount"),
        F.count(F.lit(1)).alias("alarms"),
        F.sort_array(F.collect_set("anomaly")).alias("labels"),
    )
    slots = per_transaction.groupBy("card_id", slot).agg(
        F.min("event_time").alias("case_start"),
        F.max("event_time").alias("case_end"),
        F.sum("alarms").alias("alarms"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount"),
        F.flatten(F.collect_set("labels")).alias("labels"),
    )
    in_time = Window.partitionBy("card_id").orderBy("slot")
    pause = F.unix_micros("case_start") - F.unix_micros(F.lag("case_end").over(in_time))
    slots = slots.withColumn("_new", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    slots = slots.withColumn("_case", F.sum("_new").over(in_time))
    cases = slots.groupBy("card_id", "_case").agg(
        F.min("case_start").alias("case_start"),
        F.max("case_end").alias("case_end"),
        F.sum("alarms").alias("alarms"),
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels"),
    )
    owners = cards.groupBy("card_id").agg(F.min("user_id").alias("owner_id"))
    return cases.drop("_case").join(owners, "card_id", "left")


def missed_breaches(
    events: DataFrame,
    window: str = schemas.BREACH_WINDOW,
    min_count: int = schemas.BREACH_MIN_COUNT,
    delay_seconds: int = 60,
    part_rows: int | None = None,
) -> DataFrame:
    """Limit breaches over all transactions that a live detector did not report.

    Live, a transaction is dropped when the end of its window is at or before the
    watermark at its arrival. `late` tells whether the alarm's own transaction was dropped,
    or the window only reached `min_count` breaches with the dropped ones.

    The watermark never falls, so within a window every arrival after the first late one
    is late too, and the window's limit is the same live. Only windows with late
    arrivals are looked at; they are put together from aggregates, so a window with very
    many rows is no burden for one task."""
    place = ["card_id", "window_start"]
    spans = F.window("event_time", window)
    marked = patterns.watermarks(events, delay_seconds, part_rows).filter(F.col("card_id").isNotNull())
    marked = marked.select("seq", "card_id", spans.start.alias("window_start"), (spans.end <= F.col("watermark")).alias("late"))
    closed = marked.filter("late").groupBy(*place).agg(F.min("seq").alias("_late_from"))
    closed = write_table(closed, scratch_path(events.sparkSession, "closed-windows"))

    rows = unique_transactions(rule_input(events)).withColumn("window_start", spans.start)
    rows = rows.join(S.broadcast_if_small(closed), place)
    rows = write_table(rows, scratch_path(events.sparkSession, "reopened-windows"))
    limits = rows.groupBy(*place).agg(F.min_by("card_limit", "seq").alias("_limit"))
    over = rows.join(S.broadcast_if_small(limits), place).filter(F.col("transaction_value") > F.col("_limit"))
    over = over.withColumn("late", F.col("seq") >= F.col("_late_from"))
    counts = over.groupBy(*place).agg(F.count(F.lit(1)).alias("_all"), F.count_if(~F.col("late")).alias("_live"))
    counts = counts.filter((F.col("_all") >= min_count) & (F.col("_all") > F.col("_live")))
    missed = over.join(S.broadcast_if_small(counts), place).filter(F.col("late") | (F.col("_live") < min_count))
    return missed.select(*schemas.TRANSACTION_COLUMNS, F.lit(schemas.LIMIT_BREACH).alias("anomaly"), "late")


def expected_alarms(transactions: DataFrame, part_rows: int | None = None) -> DataFrame:
    """What all five rules raise on decoded transaction messages (partition, offset, fields
    and event_time): the card rules per card in (partition, offset) order, the threshold
    per message, and the block z-score per partition."""
    seq = F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")
    rows = transactions.withColumn("seq", seq)
    tx = rows.select(*schemas.TRANSACTION_COLUMNS)
    alarms = rules.detect_all(tx, part_rows).unionByName(rules.amount_threshold(tx))
    return alarms.unionByName(blocks.partition_outliers(rows, "partition", part_rows=part_rows))


def audit_alarms(bus: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Expected alarms against the labelled messages of the alarm topic.

    An alarm is its label, card, time text and amount, null equal to null; repeats are one
    alarm. `status`: `both`, `missing` (not published) or `unexpected` (no rule raises
    it). Both sides meet in one aggregate, which compares nulls like values."""
    decoded = M.decode(bus).filter("decoded")
    columns = ["partition", "offset", *schemas.TRANSACTION_COLUMNS[1:8], F.col(M.MESSAGE_TIME).alias("event_time")]
    transactions = decoded.filter(F.col("topic") == schemas.TRANSACTIONS_TOPIC).select(*columns)
    transactions = write_table(transactions, scratch_path(bus.sparkSession, "audited-transactions"))
    expected = expected_alarms(transactions, part_rows).withColumnRenamed("anomaly", "label")
    published = decoded.filter(F.col("topic") == schemas.ALARM_TOPIC)
    published = published.withColumn("label", F.coalesce("anomaly", "message")).filter(F.col("label").isNotNull())
    both = expected.select(*ALARM_KEY, F.lit(True).alias("raised")).unionByName(
        published.select(*ALARM_KEY, F.lit(False).alias("raised"))
    )
    sides = both.groupBy(*ALARM_KEY).agg(F.bool_or("raised").alias("raised"), F.bool_and("raised").alias("only_raised"))
    status = F.when(F.col("only_raised"), "missing").when(F.col("raised"), "both").otherwise("unexpected")
    return sides.select(*ALARM_KEY, status.alias("status"))
