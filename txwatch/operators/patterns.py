"""Charge patterns on a card's sequence, limit changes and late arrivals.

Amount bands: small below 1, normal from 1 to 300, large up to 10000 and very
large above. Fraud rings probe a card with a tiny charge before a large one,
sometimes hiding a normal charge in between; a single very large charge
between normal ones is the other pattern. All patterns look at most two rows
back, so they run on `sequence.ordered_by_key` with a halo of two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions import columns as C
from txwatch.operators import sequence as S
from txwatch.sources.tables import rule_input, unique_transactions

PATTERN_COLUMNS = ("seq", "card_id", "user_id", "transaction_value", "event_time")


def amount_band(events: DataFrame) -> DataFrame:
    """Each transaction's amount band (null for a null or NaN amount)."""
    return unique_transactions(events, ["card_id", "transaction_value"]).select(
        "seq", "card_id", "transaction_value", C.amount_band("transaction_value").alias("band")
    )


def _with_history(rows: DataFrame, window) -> DataFrame:
    row = F.struct(*[F.col(c) for c in PATTERN_COLUMNS], C.amount_band("transaction_value").alias("band"))
    return (
        rows.withColumn("_this", row)
        .withColumn("_prev1", F.lag(row, 1).over(window))
        .withColumn("_prev2", F.lag(row, 2).over(window))
    )


def _card_history(events: DataFrame, part_rows: int | None) -> DataFrame:
    return S.ordered_by_key(
        rule_input(events), "card_id", "seq", lambda rows, w, p: _with_history(rows, w), lookback=2, part_rows=part_rows
    )


def _report(df: DataFrame, row: str, prior: str) -> DataFrame:
    return df.select(*[F.col(f"{row}.{c}").alias(c) for c in PATTERN_COLUMNS], F.col(f"{prior}.seq").alias("prior_seq"))


def small_then_large(events: DataFrame, gap: int = 0, part_rows: int | None = None) -> DataFrame:
    """A large charge right after a small test charge (`gap=0`), or with one
    normal charge between them (`gap=1`). `prior_seq` is the small charge."""
    h = _card_history(events, part_rows)
    large = F.col("_this.band") == "large"
    if gap == 0:
        hits = h.filter(large & (F.col("_prev1.band") == "small"))
        return _report(hits, "_this", "_prev1")
    if gap == 1:
        hits = h.filter(large & (F.col("_prev1.band") == "normal") & (F.col("_prev2.band") == "small"))
        return _report(hits, "_this", "_prev2")
    raise ValueError("gap must be 0 or 1")


def isolated_spikes(events: DataFrame, part_rows: int | None = None) -> DataFrame:
    """A very large charge whose previous and next charges exist and are normal.

    Evaluated at the next row, so the rule only looks back: the row two back
    is normal, the row one back very large and this row normal."""
    h = _card_history(events, part_rows)
    hits = h.filter(
        (F.col("_this.band") == "normal")
        & (F.col("_prev1.band") == "very large")
        & (F.col("_prev2.band") == "normal")
    )
    return _report(hits, "_prev1", "_prev2")


def limit_changes(events: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Where a card's carried limit differs from its previous transaction's."""
    rows = events.filter(F.col("card_id").isNotNull() & F.col("card_limit").isNotNull())

    def compute(r, w, p):
        return r.withColumn("old_limit", F.lag("card_limit", 1).over(w))

    out = S.ordered_by_key(rows, "card_id", "seq", compute, lookback=1, part_rows=part_rows)
    return out.filter(F.col("old_limit") != F.col("card_limit")).select(
        "seq", "card_id", "old_limit", F.col("card_limit").alias("new_limit")
    )


def watermarks(events: DataFrame, delay_seconds: int = 60, part_rows: int | None = None) -> DataFrame:
    """seq, card_id, event_time and the watermark of each transaction at its arrival: the
    greatest event time among earlier arrivals minus `delay_seconds`, null for the first.

    The running maximum over arrival order is computed per range of `seq`
    and carried across ranges by a prefix maximum over one row per range."""
    rows = events.select("seq", "card_id", "event_time")
    split = S.plan_split(rows, None, "seq", part_rows)
    rows = S.partitioned(rows, None, "seq", split)
    pcols = S.partition_columns(None, split)
    spec = Window.partitionBy(*pcols) if pcols else Window
    before = spec.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_seen", F.max("event_time").over(before))
    if split.active:
        rows = S.stable(rows, pcols, split)
        parts = rows.groupBy(S.PART).agg(F.max("event_time").alias("_part_max"))
        earlier = Window.orderBy(S.PART).rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select(S.PART, F.max("_part_max").over(earlier).alias("_carried"))
        rows = rows.join(S.broadcast_rows(parts, split.max_hot_parts), S.PART, "left").withColumn(
            "_seen", F.greatest("_seen", "_carried")
        )
    watermark = F.col("_seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.select("seq", "card_id", "event_time", watermark.alias("watermark"))


def late_arrivals(events: DataFrame, delay_seconds: int = 60, part_rows: int | None = None) -> DataFrame:
    """Transactions whose event time is behind the watermark at their arrival."""
    late = watermarks(events, delay_seconds, part_rows).filter(F.col("event_time") < F.col("watermark"))
    lateness = (F.unix_micros("watermark") - F.unix_micros("event_time")) / F.lit(1e6)
    return late.select("seq", "card_id", "event_time", "watermark", lateness.alias("lateness_seconds"))
