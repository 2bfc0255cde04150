"""The detection rules on a transaction table (batch form).

Each rule takes landed transactions (`card_events` shape) and returns typed
alarms: the transaction's columns plus `anomaly`, the rule's label.

* amount_threshold: amount strictly above a constant.
* over_limit / tag_alarm: a single amount strictly above its own carried limit.
* limit_breaches: at least three amounts above the window's limit in one card's
  5-minute event-time window; the window's limit is that of its first arrival.
* moving_average_spikes: an amount above three times the card's trailing mean
  of its last 100 amounts, once the card has more than 50.
* location_changes: coordinates differ from the card's previous transaction.
* detect_all: the bag union of the last three.

The order-sensitive rules run on `sequence.ordered_by_key`, so a hot card is
split across tasks by ranges of arrival order. The limit rule groups by card
and 5-minute window; one exchange serves its copy removal and both window
aggregates. The windows of hot cards, which may be huge, are put together from
partial aggregates of those ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators import sequence as S
from txwatch.sources.tables import rule_input, unique_transactions


def _alarm(df: DataFrame, label: str | None = None) -> DataFrame:
    cols = [F.col(c) for c in schemas.TRANSACTION_COLUMNS]
    anomaly = F.lit(label) if label is not None else F.col("anomaly")
    return df.select(*cols, anomaly.cast("string").alias("anomaly"))


def tag_alarm(tx: DataFrame, label: str) -> DataFrame:
    """Mark rows as alarms with `label`, keeping every other column."""
    return tx.withColumn("anomaly", F.lit(label))


def amount_threshold(
    events: DataFrame, threshold: float = schemas.THRESHOLD, label: str = schemas.AMOUNT_OVER_THRESHOLD
) -> DataFrame:
    """One alarm per transaction whose amount is strictly above `threshold`.

    The filter runs before copies are dropped (copies are whole-row equal),
    so only the alarms are shuffled and the predicate reaches the scan."""
    amount = F.col("transaction_value")
    hits = events.filter(C.usable_amount(amount) & (amount > F.lit(threshold)))
    return _alarm(unique_transactions(hits), label)


def over_limit(events: DataFrame) -> DataFrame:
    """Transactions whose single amount is strictly above the limit they carry."""
    amount = F.col("transaction_value")
    hits = events.filter(C.usable_amount(amount) & (amount > F.col("card_limit")))
    return unique_transactions(hits).select(*schemas.TRANSACTION_COLUMNS)


def over_limit_alarms(events: DataFrame, label: str = schemas.LIMIT_BREACH) -> DataFrame:
    """Over-limit transactions tagged as alarms with `label`."""
    return tag_alarm(over_limit(events), label)


# --- limit breaches -------------------------------------------------------


def _with_window(df: DataFrame, window: str) -> DataFrame:
    w = F.window("event_time", window)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def _flag_breaches(rows: DataFrame, size: int, window: str) -> DataFrame:
    """Rows (at most `size`) of each (card, window) with the window's governing limit (that of
    its lowest-seq row, breaching or not), a breach flag and the window's
    breach count.

    One exchange on (card, window start) serves the copy removal and both
    window aggregates."""
    rows = _with_window(rows, window)
    keys = ["card_id", "window_start"]
    rows = S.spread(rows, size, *keys).dropDuplicates([*keys, "seq"])
    group = Window.partitionBy(*keys)
    rows = rows.withColumn("first_limit", F.min_by("card_limit", "seq").over(group))
    rows = rows.withColumn(
        "breach", F.coalesce(F.col("transaction_value") > F.col("first_limit"), F.lit(False))
    )
    return rows.withColumn("breaches", F.count_if("breach").over(group))


def _hot_cards_apart(rows: DataFrame, part_rows: int | None) -> tuple[DataFrame, int, DataFrame | None]:
    """The rows of ordinary cards, the number of all rows, and the staged parts of hot cards
    if there are any."""
    split = S.plan_split(rows, "card_id", "seq", part_rows)
    if not split.hot:
        return rows, split.rows, None
    cold, hot = S.separate(rows, "card_id", split)
    return cold, split.rows, S.stage(hot, "card_id", "seq", split)


def window_breach_counts(
    events: DataFrame, window: str = schemas.BREACH_WINDOW, part_rows: int | None = None
) -> DataFrame:
    """Per card and window: its governing limit, its rows and how many exceed the limit."""
    rows, size, parts = _hot_cards_apart(rule_input(events), part_rows)
    counts = _flag_breaches(rows, size, window).groupBy("card_id", "window_start", "window_end").agg(
        F.first("first_limit").alias("first_limit"),
        F.count(F.lit(1)).alias("rows"),
        F.first("breaches").cast("long").alias("breaches"),
    )
    if parts is None:
        return counts
    windows, _, breaches = _split_windows(parts, window)
    hot = windows.join(breaches, ["card_id", "window_start"], "left")
    return counts.unionByName(hot.withColumn("breaches", F.coalesce("breaches", F.lit(0).cast("long"))))


def limit_breaches(
    events: DataFrame,
    window: str = schemas.BREACH_WINDOW,
    min_count: int = schemas.BREACH_MIN_COUNT,
    part_rows: int | None = None,
) -> DataFrame:
    """Every over-limit row of a card window that holds at least `min_count` of them."""
    rows, size, parts = _hot_cards_apart(rule_input(events), part_rows)
    flagged = _flag_breaches(rows, size, window)
    hits = flagged.filter(F.col("breach") & (F.col("breaches") >= min_count))
    alarms = _alarm(hits, schemas.LIMIT_BREACH)
    return alarms if parts is None else alarms.unionByName(_split_limit_breaches(parts, window, min_count))


# --- per-card sequence rules ------------------------------------------------


def _rows_held(size: int) -> Column:
    """How many amounts the trailing mean of a row holds."""
    return F.least(F.col(S.POS), F.lit(size)).cast("int")


def _average(window: WindowSpec, size: int) -> Column:
    """The trailing mean of the last `size` amounts. Its frame is added up anew for each row,
    so it only sums; the row's position tells how many amounts that were."""
    return F.sum("transaction_value").over(window.rowsBetween(-(size - 1), 0)) / _rows_held(size)


def _spike(size: int, factor: float, min_rows: int) -> Column:
    return (_rows_held(size) >= min_rows) & (F.col("transaction_value") > F.lit(factor) * F.col("moving_avg"))


def _moved(window: WindowSpec) -> Column:
    before = [F.lag(c).over(window) for c in ("latitude", "longitude")]
    return (F.col(S.POS) > 1) & ~C.same_place(*before, F.col("latitude"), F.col("longitude"))


def moving_average(events: DataFrame, size: int = schemas.AVERAGE_SIZE, part_rows: int | None = None) -> DataFrame:
    """Per transaction: the card's trailing mean over its last `size` amounts,
    this one included, and how many rows that mean holds."""
    out = S.ordered_by_key(
        rule_input(events),
        "card_id",
        "seq",
        lambda rows, w, p: rows.withColumn("moving_avg", _average(w, size)),
        lookback=size - 1,
        part_rows=part_rows,
    )
    return out.select("seq", "card_id", "transaction_value", "moving_avg", _rows_held(size).alias("rows_held"))


def moving_average_spikes(
    events: DataFrame,
    size: int = schemas.AVERAGE_SIZE,
    factor: float = schemas.AVERAGE_FACTOR,
    min_rows: int = schemas.AVERAGE_MIN_ROWS,
    part_rows: int | None = None,
) -> DataFrame:
    """Amounts above `factor` times the trailing mean once `min_rows` are held."""
    out = S.ordered_by_key(
        rule_input(events),
        "card_id",
        "seq",
        lambda rows, w, p: rows.withColumn("moving_avg", _average(w, size)),
        lookback=size - 1,
        part_rows=part_rows,
    )
    return _alarm(out.filter(_spike(size, factor, min_rows)), schemas.AVERAGE_SPIKE)


def location_changes(events: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Transactions whose coordinates differ exactly from the card's previous one."""
    out = S.ordered_by_key(
        rule_input(events),
        "card_id",
        "seq",
        lambda rows, w, p: rows.withColumn("moved", _moved(w)),
        lookback=1,
        part_rows=part_rows,
    )
    return _alarm(out.filter("moved"), schemas.LOCATION_CHANGE)


def card_sequence_alarms(
    events: DataFrame,
    size: int = schemas.AVERAGE_SIZE,
    factor: float = schemas.AVERAGE_FACTOR,
    min_rows: int = schemas.AVERAGE_MIN_ROWS,
    part_rows: int | None = None,
    split: S.Split | None = None,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Moving-average spikes and location changes from one pass over each card:
    one exchange, one sort and one window serve both rules. `split` and `staged` are
    those of `sequence.ordered_by_key`."""

    def both(rows, w, p):
        return rows.withColumns({"moving_avg": _average(w, size), "moved": _moved(w)})

    out = S.ordered_by_key(
        rule_input(events), "card_id", "seq", both, lookback=size - 1, part_rows=part_rows, split=split, staged=staged
    )
    spike = _spike(size, factor, min_rows)
    labels = F.array_compact(
        F.array(
            F.when(spike, F.lit(schemas.AVERAGE_SPIKE)),
            F.when(F.col("moved"), F.lit(schemas.LOCATION_CHANGE)),
        )
    )
    fired = out.filter(spike | F.col("moved")).withColumn("anomaly", F.explode(labels))
    return _alarm(fired)


def detect_all(
    events: DataFrame,
    part_rows: int | None = None,
    window: str = schemas.BREACH_WINDOW,
    min_count: int = schemas.BREACH_MIN_COUNT,
) -> DataFrame:
    """Bag union of limit breaches, moving-average spikes and location changes;
    a transaction appears once per rule that fires on it.

    All three rules run on one exchange by card. The limit windows are
    grouped inside each card's partition, which is exact for every card kept
    in one part; the windows of split (hot) cards may straddle parts and are
    put together from partial aggregates."""
    rows = rule_input(events)
    split = S.plan_split(rows, "card_id", "seq", part_rows)
    if not split.hot:
        return _one_pass(rows, split, window, min_count)
    cold, hot = S.separate(rows, "card_id", split)
    parts = S.stage(hot, "card_id", "seq", split)
    # Like the windows of the other cards, those of hot cards leave out rows without a time.
    sequence_alarms = card_sequence_alarms(hot, split=split, staged=parts).filter(F.col("event_time").isNotNull())
    return (
        _one_pass(cold, S.Split(rows=split.rows), window, min_count)
        .unionByName(sequence_alarms)
        .unionByName(_split_limit_breaches(parts, window, min_count))
    )


def _one_pass(rows: DataFrame, split: S.Split, window: str, min_count: int) -> DataFrame:
    """Alarms of the three rules from one pass over each card, none of which is split.

    Only rows that may raise an alarm are left when the breaches of a window are counted."""

    def all_three(r, w, pcols):
        r = r.withColumns({"moving_avg": _average(w, schemas.AVERAGE_SIZE), "moved": _moved(w)})
        r = _with_window(r, window)
        first_limit = F.min_by("card_limit", "seq").over(Window.partitionBy(*pcols, "window_start"))
        return r.withColumn("first_limit", first_limit)

    out = S.ordered_by_key(rows, "card_id", "seq", all_three, lookback=schemas.AVERAGE_SIZE - 1, split=split)
    spike = _spike(schemas.AVERAGE_SIZE, schemas.AVERAGE_FACTOR, schemas.AVERAGE_MIN_ROWS)
    breach = F.coalesce(F.col("transaction_value") > F.col("first_limit"), F.lit(False))
    out = out.withColumns({"spike": spike, "breach": breach}).filter("breach or spike or moved")
    breaches = F.count_if("breach").over(Window.partitionBy("card_id", "window_start"))
    out = out.withColumn("limit_hit", F.col("breach") & (breaches >= min_count))
    labels = F.array_compact(
        F.array(
            F.when(F.col("limit_hit"), F.lit(schemas.LIMIT_BREACH)),
            F.when(F.col("spike"), F.lit(schemas.AVERAGE_SPIKE)),
            F.when(F.col("moved"), F.lit(schemas.LOCATION_CHANGE)),
        )
    )
    return _alarm(out.filter("limit_hit or spike or moved").withColumn("anomaly", F.explode(labels)))


def _split_windows(rows: DataFrame, window: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Windows of split cards from their staged rows, whose (card, window) groups may
    straddle parts: each window's limit and row count, the rows above the limit, and
    their number per window.

    Each step aggregates per (card, window, part) inside the staged partitioning
    first, so only one small row per part and window is shuffled."""
    keys = ["card_id", "window_start"]
    rows = _with_window(rows, window)
    partial = rows.groupBy(*keys, "window_end", S.PART).agg(
        F.min_by(F.struct("seq", "card_limit"), "seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    windows = partial.groupBy(*keys, "window_end").agg(F.min("_first").alias("_first"), F.sum("_n").alias("rows"))
    windows = windows.select(*keys, "window_end", F.col("_first.card_limit").alias("first_limit"), "rows")
    limits = S.broadcast_if_small(windows.select(*keys, "first_limit"))
    over = rows.join(limits, keys).filter(F.col("transaction_value") > F.col("first_limit"))
    per_part = over.groupBy(*keys, S.PART).agg(F.count(F.lit(1)).alias("_n"))
    return windows, over, per_part.groupBy(*keys).agg(F.sum("_n").alias("breaches"))


def _split_limit_breaches(rows: DataFrame, window: str, min_count: int) -> DataFrame:
    """Limit breaches of split cards from their staged rows."""
    _, over, breaches = _split_windows(rows, window)
    qualified = breaches.filter(F.col("breaches") >= min_count).select("card_id", "window_start")
    hits = over.join(S.broadcast_if_small(qualified), ["card_id", "window_start"], "left_semi")
    return _alarm(hits, schemas.LIMIT_BREACH)
