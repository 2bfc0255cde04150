"""Work on the whole landed history: a clean transaction table, repairs of the registry
from it, and what blocking cards after an alarm would have refused."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators.sequence import broadcast_if_small
from txwatch.session import scratch_path
from txwatch.sources.sinks import write_table
from txwatch.sources.tables import rule_input, unique_transactions

CARD_ID = r"\A[A-Z0-9]{10}\z"
OUTER_SPACE = r"(?U)\A\s+|\s+\z"


def clean_id(c: Column | str) -> Column:
    """An id without outer white space of any kind, its letters a-z as capitals."""
    return F.translate(F.regexp_replace(c, OUTER_SPACE, ""), string.ascii_lowercase, string.ascii_uppercase)


def unusable_reason(events: DataFrame) -> Column:
    """Why the card rules cannot use a transaction; null when they can."""
    known = F.coalesce(clean_id(events["card_id"]).rlike(CARD_ID), F.lit(False))
    return F.when(~known, "card id is missing or malformed").when(
        ~C.usable_amount(events["transaction_value"]), "amount is missing"
    )


def quarantined(events: DataFrame) -> DataFrame:
    """The transactions that `clean_history` leaves out, as they came, with the reason."""
    rows = events.withColumn("reason", unusable_reason(events)).filter("reason is not null")
    return unique_transactions(rows)


def clean_history(events: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per usable transaction with clean ids, rounded amounts and places, the
    registry's user where the transaction names none, and its UTC date.

    `cards` is the flat registry; of several users with one card the smallest id counts.
    Cleaning the result again changes nothing."""
    rows = unique_transactions(events.filter(unusable_reason(events).isNull()))
    rows = rows.withColumn("card_id", clean_id("card_id"))
    owners = cards.groupBy("card_id").agg(F.min("user_id").alias("_owner"))
    rows = rows.join(broadcast_if_small(owners), "card_id", "left")
    cleaned = {
        "user_id": clean_id(F.coalesce("user_id", "_owner")),
        "latitude": C.normalize_precision("latitude", 6),
        "longitude": C.normalize_precision("longitude", 6),
        "transaction_value": C.normalize_precision("transaction_value", 2),
        "event_date": C.utc_day("event_time"),
    }
    return rows.withColumns(cleaned).select(*schemas.TRANSACTION_COLUMNS, "event_date")


def _finite(*places: str) -> Column:
    known = F.lit(True)
    for place in places:
        known = known & F.coalesce(F.abs(place) < float("inf"), F.lit(False))
    return known


def repair_registry(history: DataFrame, users: DataFrame) -> DataFrame:
    """The nested registry with what the clean `history` tells about gaps in it.

    A card that no user holds goes to the user of its latest transaction that names one. A
    missing limit becomes the latest one that a transaction of the card carried. A user
    without a home gets the place where their cards were charged most often, of equally
    frequent places the latest. All else stays. History is added up per card before it meets the registry."""
    latest = history.groupBy("card_id").agg(
        F.max(F.when(F.col("user_id").isNotNull(), F.struct("seq", "user_id")))["user_id"].alias("user_id"),
        F.max(F.when(_finite("card_limit"), F.struct("seq", "card_limit")))["card_limit"].alias("_limit"),
    )
    latest = write_table(latest, scratch_path(history.sparkSession, "latest-of-cards"))
    held = users.select("user_id", F.inline("cards"))
    added = latest.filter("user_id is not null").join(held.select("card_id"), "card_id", "left_anti")
    held = held.unionByName(added.select("user_id", "card_id", F.lit(None).cast("long").alias("available_limit")))
    limit = F.coalesce("available_limit", F.round("_limit").try_cast("long"))
    held = held.join(latest.select("card_id", "_limit"), "card_id", "left").withColumn("available_limit", limit)
    held = write_table(held.drop("_limit"), scratch_path(history.sparkSession, "repaired-cards"))
    nested = held.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("card_id", "available_limit"))).alias("_cards")
    )

    settled = users.filter(_finite("latitude", "longitude")).select("user_id")
    homeless = held.select("user_id", "card_id").join(settled, "user_id", "left_anti")
    places = history.filter(_finite("latitude", "longitude")).groupBy("card_id", "latitude", "longitude")
    places = places.agg(F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_last"))
    places = places.join(broadcast_if_small(homeless), "card_id").groupBy("user_id", "latitude", "longitude")
    places = places.agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"))
    homes = places.groupBy("user_id").agg(F.max(F.struct("_n", "_last", "latitude", "longitude")).alias("_home"))

    rows = users.join(nested, "user_id", "full").join(homes, "user_id", "left")
    kind = schemas.REGISTRY["cards"].dataType
    return rows.select(
        "user_id",
        F.coalesce("_cards", F.array()).cast(kind).alias("cards"),
        *[F.when(F.col("_home").isNull(), F.col(c)).otherwise(F.col("_home")[c]).alias(c) for c in ("latitude", "longitude")],
    )


def card_blocks(alarms: DataFrame, micros: int) -> DataFrame:
    """card_id and start of each block of `micros` that alarms (card_id, raised) set off. An
    alarm during a block neither prolongs it nor starts another.

    Each task walks through its cards' alarms in time order and holds no more than one
    batch of them, so a card may have any number."""

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        card, until = None, 0
        for batch in batches:
            names, raised = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            codes = names.indices.to_numpy()
            edges = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1), len(codes)]
            cards, starts = [], []
            for first, last in zip(edges, edges[1:], strict=False):
                if first == last:
                    continue
                name, at = names[first].as_py(), first
                if name == card:
                    at += np.searchsorted(raised[first:last], until)
                card = name
                while at < last:
                    cards.append(name)
                    starts.append(raised[at])
                    until = raised[at] + micros
                    at += np.searchsorted(raised[at:last], until)
            yield pa.RecordBatch.from_arrays([pa.array(cards, pa.string()), pa.array(starts, pa.int64())], ["card_id", "start"])

    in_time = alarms.select("card_id", "raised").repartition("card_id").sortWithinPartitions("card_id", "raised")
    return in_time.mapInArrow(walk, "card_id string, start long")


def simulate_card_blocking(events: DataFrame, alarms: DataFrame, block_minutes: int = 60) -> DataFrame:
    """Blocks that would have followed the `alarms` of the card rules, with the charges that
    each would have refused and how many of those raised an alarm themselves.

    An alarm is raised at its transaction's event time, a limit breach one minute after its
    5-minute window ends. Charges strictly inside a block are refused. Charges and blocks
    meet by card and slot of time, so a busy card's charges spread over many tasks."""
    micros = block_minutes * 60_000_000
    spark = events.sparkSession
    at = F.unix_micros("event_time")
    window_end = F.unix_micros(F.window("event_time", schemas.BREACH_WINDOW).end)
    alarms = alarms.withColumn("_closed", window_end + 60_000_000)
    raised = F.when(F.col("anomaly") == schemas.LIMIT_BREACH, F.col("_closed")).otherwise(at)
    alarms = alarms.select("seq", "card_id", at.alias("at"), raised.alias("raised"))
    alarms = write_table(alarms, scratch_path(spark, "raised-alarms"))
    blocks = write_table(card_blocks(alarms, micros), scratch_path(spark, "card-blocks"))

    def slot(c):
        return F.floor(F.col(c) / F.lit(micros))

    spans = broadcast_if_small(blocks.withColumn("slot", F.explode(F.array(slot("start"), slot("start") + 1))))
    inside = (F.col("at") > F.col("start")) & (F.col("at") < F.col("start") + micros)

    def refused(rows, *columns):
        """The rows inside a block, with its start. Copies are dropped last, so that no other rows are shuffled."""
        hits = rows.withColumn("slot", slot("at")).join(spans, ["card_id", "slot"]).filter(inside)
        return unique_transactions(hits, ["card_id", "at", *columns], ["start"])

    none = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    charges = refused(rule_input(events).withColumn("at", at), "transaction_value").select(
        "card_id", "start", one.alias("refused"), F.col("transaction_value").alias("amount"), none.alias("suspicious")
    )
    suspicious = refused(alarms).select("card_id", "start", none.alias("refused"), F.lit(0.0).alias("amount"), one.alias("suspicious"))
    figures = ["refused", "amount", "suspicious"]
    empty = blocks.select("card_id", "start", none.alias("refused"), F.lit(0.0).alias("amount"), none.alias("suspicious"))
    sums = charges.unionByName(suspicious).unionByName(empty).groupBy("card_id", "start")
    return sums.agg(*[F.sum(c).alias(c) for c in figures]).select(
        "card_id",
        F.timestamp_micros("start").alias("blocked_from"),
        F.timestamp_micros(F.col("start") + micros).alias("blocked_until"),
        "refused",
        F.col("amount").alias("refused_amount"),
        F.col("suspicious").alias("refused_suspicious"),
    )
