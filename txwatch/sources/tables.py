"""Readers for the landed tables, with declared schemas and no inference.

Each table is one Parquet dataset below a folder; the folder is an argument.
Only the columns a query selects are read, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def card_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions: one row per delivered transaction; copies share `seq`."""
    return spark.read.schema(schemas.TRANSACTION).parquet(table_path(tables_dir, "card_events"))


def card_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested card registry, one row per user."""
    return spark.read.schema(schemas.REGISTRY).parquet(table_path(tables_dir, "card_holders"))


def bus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A raw capture of the message topics in the shape of Spark's Kafka source."""
    return spark.read.schema(schemas.BUS_RECORD).parquet(table_path(tables_dir, "bus_records"))


def unique_transactions(events: DataFrame, columns: list | None = None, implied: list | None = None) -> DataFrame:
    """One row per transaction. Rows that share `seq` are whole-row copies of
    one delivery, so a distinct over the selected columns drops them with a
    hash aggregate (no sort) and partial aggregation before the shuffle.
    Naming the needed `columns` (with `seq`) prunes the scan and narrows the
    shuffle to them. `implied` columns follow from those, so they are carried
    along without being compared."""
    if implied:
        return events.groupBy(*dict.fromkeys(["seq", *columns])).agg(*[F.first(c).alias(c) for c in implied])
    if columns is not None:
        events = events.select(*dict.fromkeys(["seq", *columns]))
    return events.distinct()


def transaction_counts(events: DataFrame, *keys) -> DataFrame:
    """Transactions per group: distinct `seq` values, so copies count once.
    Only the keys and `seq` are shuffled."""
    return events.groupBy(*keys).agg(F.count_distinct("seq").alias("transactions"))


def rule_input(events: DataFrame) -> DataFrame:
    """Rows the card rules can use: a card id and an amount that is neither
    null nor NaN. Copies are kept here and dropped by the ordered operators,
    which partition by card anyway."""
    return events.filter(F.col("card_id").isNotNull() & C.usable_amount("transaction_value"))
