"""The card registry: nested users with their cards, and its flat form.

The registry is read with a declared schema and validated: a user id or a
card id that occurs twice makes every lookup ambiguous, so reading fails.
The flat form (one row per card, keyed by card_id) is what joins use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas

log = logging.getLogger(__name__)


class RegistryError(ValueError):
    """The registry breaks a key rule (a repeated user id or card id)."""


def read_registry(spark: SparkSession, path: str, fmt: str = "parquet", validate: bool = True) -> DataFrame:
    """Scan the nested registry with its declared schema (no inference).

    `fmt` is "parquet", or "json" for JSON Lines; a single JSON array file
    is read with `multiLine`. With `validate`, repeated keys raise."""
    reader = spark.read.schema(schemas.REGISTRY)
    if fmt == "json":
        users = reader.json(path)
    elif fmt == "json-array":
        users = reader.option("multiLine", True).json(path)
    else:
        users = reader.format(fmt).load(path)
    if validate:
        check_keys(users)
    return users


def key_problems(users: DataFrame) -> dict:
    """Counts of user ids and card ids that occur more than once (one job)."""
    user_dups = users.groupBy("user_id").count().filter("count > 1").select(F.lit("user_id").alias("k"))
    card_dups = (
        flatten_registry(users)
        .groupBy("card_id")
        .count()
        .filter("count > 1")
        .select(F.lit("card_id").alias("k"))
    )
    rows = user_dups.unionByName(card_dups).groupBy("k").count().collect()
    return {r["k"]: r["count"] for r in rows}


def check_keys(users: DataFrame) -> None:
    problems = key_problems(users)
    if problems:
        detail = ", ".join(f"{n} repeated {k} values" for k, n in sorted(problems.items()))
        raise RegistryError(f"card registry has {detail}")


def flatten_registry(users: DataFrame) -> DataFrame:
    """One row per card with its owner, limit and home location; users with
    an empty card list give no row."""
    return users.select(
        "user_id",
        F.col("latitude").alias("home_latitude"),
        F.col("longitude").alias("home_longitude"),
        F.inline("cards"),
    ).select(*[f.name for f in schemas.FLAT_CARD.fields])


def invalid_limits(cards: DataFrame) -> DataFrame:
    """Flat cards whose limit is null or not one of the registry's limits."""
    ok = F.col("available_limit").isin(list(schemas.VALID_LIMITS))
    return cards.filter(F.col("available_limit").isNull() | ~ok)


def nest_registry(cards: DataFrame) -> DataFrame:
    """Nest flat cards back under their users, each list sorted by card id.

    A user's card list is small by the registry's nature (a few cards each),
    so collecting it per user is bounded."""
    card = F.struct(F.col("card_id"), F.col("available_limit"))
    return cards.groupBy("user_id").agg(
        F.sort_array(F.collect_list(card)).cast(schemas.REGISTRY["cards"].dataType).alias("cards"),
        F.first("home_latitude", ignorenulls=True).alias("latitude"),
        F.first("home_longitude", ignorenulls=True).alias("longitude"),
    )


def write_registry(cards: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store flat cards in the nested registry shape (Parquet or JSON Lines);
    a rerun replaces the output. Returns the nested rows."""
    nested = nest_registry(cards)
    nested.write.mode("overwrite").format(fmt).save(path)
    return nested


def card_count(users: DataFrame) -> DataFrame:
    """Users in the registry and the total number of cards they hold."""
    return users.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(F.size("cards")), F.lit(0)).cast("long").alias("cards"),
    )


def load_registry(
    users: DataFrame, out_path: str | None = None, report_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate the registry, flatten it and (with `out_path`) store the flat
    card table keyed by card_id; cards whose limit is null or not a known
    limit are stored at `report_path` for review and logged. Returns the flat
    cards and the suspect cards."""
    check_keys(users)
    cards = flatten_registry(users)
    if out_path:
        cards.write.mode("overwrite").parquet(out_path)
        cards = users.sparkSession.read.schema(schemas.FLAT_CARD).parquet(out_path)
    suspect = invalid_limits(cards)
    if report_path:
        suspect.write.mode("overwrite").parquet(report_path)
        suspect = users.sparkSession.read.schema(schemas.FLAT_CARD).parquet(report_path)
        count = suspect.count()
        if count:
            log.warning("card registry: %d cards with a null or unknown limit, listed at %s", count, report_path)
    return cards, suspect
