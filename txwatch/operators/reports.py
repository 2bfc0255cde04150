"""Reports over the transaction history and its alarms.

Per-card and per-day summaries are aggregates with map-side partial
aggregation, so a hot card or a busy day only adds partial counts to the
shuffle. Alarms come from `rules.detect_all` and are counted per card before
any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.sources.tables import rule_input, transaction_counts, unique_transactions

RULE_LABELS = {
    "limit_alarms": schemas.LIMIT_BREACH,
    "average_alarms": schemas.AVERAGE_SPIKE,
    "location_alarms": schemas.LOCATION_CHANGE,
}


def card_alarm_summary(events: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per card: its transactions and the alarms of each main-job rule."""
    tx = transaction_counts(rule_input(events), "card_id")
    al = alarms.groupBy("card_id").agg(
        *[F.count_if(F.col("anomaly") == label).alias(name) for name, label in RULE_LABELS.items()]
    )
    out = tx.join(al, "card_id", "left")
    counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in RULE_LABELS]
    out = out.select("card_id", F.col("transactions").cast("long").alias("transactions"), *counts)
    return out.withColumn("alarms", sum((F.col(n) for n in RULE_LABELS), F.lit(0)).cast("long"))


def daily_alarm_rates(events: DataFrame, alarms: DataFrame) -> DataFrame:
    """Per UTC day of event time: transactions, alarms and alarms per 100 transactions."""
    tx = transaction_counts(rule_input(events), C.utc_day("event_time").alias("day"))
    al = alarms.groupBy(C.utc_day("event_time").alias("day")).agg(F.count(F.lit(1)).alias("alarms"))
    out = tx.join(al, "day", "left").select(
        "day",
        F.col("transactions").cast("long").alias("transactions"),
        F.coalesce(F.col("alarms"), F.lit(0)).cast("long").alias("alarms"),
    )
    return out.withColumn(
        "alarm_percentage", F.col("alarms").cast("double") / F.col("transactions") * F.lit(100.0)
    )


def flagged_transactions(alarms: DataFrame) -> DataFrame:
    """Distinct alarmed transactions with their labels sorted ascending
    (at most one per rule, so the list is bounded)."""
    return alarms.groupBy("seq").agg(
        F.first("card_id").alias("card_id"),
        F.first("transaction_value").alias("transaction_value"),
        F.first("event_time").alias("event_time"),
        F.sort_array(F.collect_set("anomaly")).alias("labels"),
    )


def card_activity_profile(events: DataFrame) -> DataFrame:
    """Per card: transactions, amount total/mean/max, first and last event time
    and the number of distinct places (a pair with a null is one value)."""
    rows = unique_transactions(
        rule_input(events), ["card_id", "transaction_value", "event_time", "latitude", "longitude"]
    )
    return rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_value").alias("total_amount"),
        F.avg("transaction_value").alias("mean_amount"),
        F.max("transaction_value").alias("max_amount"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("places"),
    )


def amount_band_mix(events: DataFrame) -> DataFrame:
    """Per UTC day and amount band: transactions and their total amount."""
    rows = unique_transactions(
        events.filter(C.usable_amount("transaction_value")), ["event_time", "transaction_value"]
    )
    return rows.groupBy(
        C.utc_day("event_time").alias("day"), C.amount_band("transaction_value").alias("band")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("transaction_value").alias("total_amount"))


def top_cards_by_volume(events: DataFrame, n: int = 10) -> DataFrame:
    """The `n` busiest cards and their share of all transactions; ties go to
    the smaller card id. The total is a scalar subquery over per-card counts."""
    counts = transaction_counts(rule_input(events), "card_id")
    total = counts.select(F.sum("transactions")).scalar()
    order = [F.col("transactions").desc(), F.col("card_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "card_id",
        F.col("transactions").cast("long").alias("transactions"),
        (F.col("transactions") / total).alias("share"),
    )


def approx_active_cards(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per UTC hour (HyperLogLog++; `rsd` is the
    relative standard deviation), mergeable across partitions."""
    rows = rule_input(events)
    return rows.groupBy(C.utc_hour("event_time").alias("hour")).agg(
        F.approx_count_distinct("card_id", rsd).cast("long").alias("active_cards")
    )


def amount_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per amount band."""
    rows = unique_transactions(events.filter(C.usable_amount("transaction_value")), ["transaction_value"])
    q = F.percentile_approx("transaction_value", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(C.amount_band("transaction_value").alias("band")).agg(q.alias("q"))
    return out.select("band", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def iso_timestamp(events: DataFrame) -> DataFrame:
    """The payload's zone-less time text read as a local date-time and written back."""
    rows = unique_transactions(events.filter(F.col("timestamp").isNotNull()), ["timestamp"])
    wall = C.parse_wall_time("timestamp")
    return rows.select("seq", "timestamp", wall.alias("wall_time")).withColumn(
        "text_back", C.format_wall_time("wall_time")
    )


def format_amount(events: DataFrame) -> DataFrame:
    """Amounts and limits as two-decimal text, as the dashboard shows them."""
    return unique_transactions(events, ["transaction_value", "card_limit"]).select(
        "seq",
        C.format_amount("transaction_value").alias("amount_text"),
        C.format_amount("card_limit").alias("limit_text"),
    )


def normalize_precision(events: DataFrame, amount_digits: int = 2, coordinate_digits: int = 6) -> DataFrame:
    """Amounts rounded to cents and coordinates to six decimals, half to even."""
    rows = unique_transactions(events)
    return rows.select(
        *[
            C.normalize_precision(c, amount_digits).alias(c)
            if c == "transaction_value"
            else C.normalize_precision(c, coordinate_digits).alias(c)
            if c in ("latitude", "longitude")
            else F.col(c)
            for c in schemas.TRANSACTION_COLUMNS
        ]
    )


def card_velocity(events: DataFrame) -> DataFrame:
    """Per card and UTC hour of event time: the card's transactions in that
    hour, the median of its hourly counts over the hours it was active, and
    their ratio. A burst far above a card's own rhythm can stay under every
    single-transaction rule.

    Both steps are aggregates: hourly counts per card (map-side partial
    counts, so a busy card adds partial counts, not rows, to the shuffle),
    then an exact median per card over its active hours, which are bounded
    by the time span rather than the row count."""
    hourly = transaction_counts(rule_input(events), "card_id", C.utc_hour("event_time").alias("hour"))
    medians = hourly.groupBy("card_id").agg(F.median("transactions").alias("card_median"))
    return hourly.join(medians, "card_id").select(
        "card_id",
        "hour",
        "transactions",
        "card_median",
        (F.col("transactions") / F.col("card_median")).alias("ratio"),
    )
