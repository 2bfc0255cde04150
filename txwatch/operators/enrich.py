"""Transactions joined with the card registry.

The registry's flat form has one row per card. It is broadcast only after a
count shows it fits (`sequence.broadcast_if_small`); a registry beyond that
is joined by shuffle, where AQE splits the partitions of a hot card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators import rules
from txwatch.operators.sequence import broadcast_if_small
from txwatch.sources.tables import rule_input, transaction_counts, unique_transactions

REGISTRY_COLUMNS = ("owner_id", "registry_limit", "home_latitude", "home_longitude")


def registry_side(cards: DataFrame) -> DataFrame:
    """Flat cards renamed for joining onto transactions."""
    return cards.select(
        "card_id",
        F.col("user_id").alias("owner_id"),
        F.col("available_limit").alias("registry_limit"),
        "home_latitude",
        "home_longitude",
    )


def _attach(rows: DataFrame, cards: DataFrame, how: str) -> DataFrame:
    side = broadcast_if_small(registry_side(cards))
    return rows.join(side, "card_id", how)


def attach_registry(rows: DataFrame, cards: DataFrame) -> DataFrame:
    """Attach owner, registry limit and home to each row, keeping rows of
    unknown cards with nulls. Works on a stream (a stream-static join with
    the registry broadcast when small) as well as on a table."""
    return _attach(rows, cards, "left")


def enrich_transactions(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Each transaction with its registry owner, current limit and home;
    unknown cards (and null card ids) keep nulls."""
    out = _attach(unique_transactions(events), cards, "left")
    return out.select(*schemas.TRANSACTION_COLUMNS, *REGISTRY_COLUMNS)


def away_from_home(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions of registry cards made somewhere other than the owner's home."""
    out = _attach(unique_transactions(events), cards, "inner")
    away = ~C.same_place("latitude", "longitude", "home_latitude", "home_longitude")
    return out.filter(away).select(*schemas.TRANSACTION_COLUMNS, "home_latitude", "home_longitude")


def away_from_home_by_distance(events: DataFrame, cards: DataFrame, tolerance_km: float = 0.001) -> DataFrame:
    """Transactions away from home with the great-circle distance, without those at most
    `tolerance_km` away, whose coordinates differ by rounding or float noise alone.

    The distance is null, and the row stays, when a coordinate is missing or not finite."""
    places = ("latitude", "longitude", "home_latitude", "home_longitude")
    finite = F.lit(True)
    for place in places:
        finite = finite & F.coalesce(F.abs(place) < float("inf"), F.lit(False))
    distance = F.when(finite, C.great_circle_km(*places))
    out = away_from_home(events, cards).withColumn("distance_km", distance)
    return out.filter(F.col("distance_km").isNull() | (F.col("distance_km") > tolerance_km))


def unknown_cards(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Card ids seen in transactions but absent from the registry, with their activity."""
    rows = events.filter(F.col("card_id").isNotNull()).select("card_id", "seq", "event_time")
    side = broadcast_if_small(cards.select("card_id"))
    unknown = rows.join(side, "card_id", "left_anti")
    return unknown.groupBy("card_id").agg(
        F.count_distinct("seq").alias("transactions"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def enriched_alarms(alarms: DataFrame, cards: DataFrame) -> DataFrame:
    """Alarms with the card owner's registry record attached, for case review."""
    out = _attach(alarms, cards, "left")
    return out.select(*schemas.ALARM_COLUMNS, *REGISTRY_COLUMNS)


def user_alarm_summary(events: DataFrame, users: DataFrame, cards: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per registry user: cards held, transactions on those cards and alarms
    raised on them. Counts are aggregated per card before the joins."""
    tx = transaction_counts(rule_input(events), "card_id")
    al = alarms.groupBy("card_id").agg(F.count(F.lit(1)).alias("alarms"))
    per_card = cards.select("card_id", "user_id").join(tx, "card_id", "left").join(al, "card_id", "left")
    per_user = per_card.groupBy("user_id").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("alarms"), F.lit(0)).cast("long").alias("alarms"),
    )
    return (
        users.select("user_id", F.size("cards").cast("long").alias("cards"))
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            "cards",
            F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
            F.coalesce(F.col("alarms"), F.lit(0)).cast("long").alias("alarms"),
        )
    )


def detect_and_enrich(events: DataFrame, cards: DataFrame, part_rows: int | None = None) -> DataFrame:
    """The main-job alarms of a transaction table, each with its owner's record."""
    return enriched_alarms(rules.detect_all(events, part_rows), cards)
