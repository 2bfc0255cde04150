"""The detection rules on a stream.

* Limit breaches: a 5-minute tumbling window per card under a watermark; each
  window is decided once, when the watermark passes its end, and emitted in
  append mode. A row that arrives after its window closed is dropped.
* Moving-average spikes and location changes: a record per card
  (`applyInPandasWithState`, no timeout) holding the last 99 amounts and the
  last coordinates. One stateful function evaluates both rules, since a query
  may carry only one such operator.
* Block z-score: a record per key holding the running count, mean and sum of
  squared deviations of the current block of 30, reset after the block's
  30th row; a batch's rows get expanding block statistics merged with the
  carried ones (Chan's parallel update).

A batch may hold very many cards with few rows each, and each call of a state function
costs as much for one card as for thousands. So cards are spread over `GROUPS` groups by
their hash, and a call judges all cards of a group at once on NumPy arrays. Its rows
arrive in chunks in no particular order, so they are concatenated and sorted by card and
the order columns. A rule is given only the columns that it reads, with the whole row packed
into one text beside them; the rows that it returns are unpacked afterwards.

With `dedup`, redelivered copies are skipped. So are rows that arrive in a later
micro-batch than a newer row of their key, since the rules have moved on; with
`keep_skipped` these come out with a null label, so that none disappears without a record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txwatch import schemas
from txwatch.functions import columns as C

# The state of a group of keys: the keys, and one record of fixed size for each.
GROUP_STATE = T.StructType([T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("records", T.BinaryType())])

# Groups that keys are spread over. A stream keeps to the number that it began with.
GROUPS = 1024

# Order values kept per key, to tell a redelivered copy from a row that arrives late.
# A copy of an older row counts as late.
REMEMBERED = 99

# A whole row as one JSON text, with its key on a second line. Timestamps keep their microseconds, whatever the session's zone.
PACKED = "_row"
PACKED_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def stream_watermark(tx: DataFrame, delay: str = schemas.WATERMARK_DELAY, column: str = "event_time") -> DataFrame:
    """Event time with bounded disorder: the watermark trails the largest
    event time seen by `delay`. A zone-less timestamp is cast first, since
    watermarks need TIMESTAMP. No lateness is allowed beyond the delay: rows
    for a window that has closed are dropped."""
    if dict(tx.dtypes).get(column) == "timestamp_ntz":
        tx = tx.withColumn(column, F.col(column).cast("timestamp"))
    return tx.withWatermark(column, delay)


def _by_key(
    rows: DataFrame, key: str, reads: Sequence[str], columns: Sequence[str], label: str, step: Callable
) -> DataFrame:
    """Run a state function over the rows of each group of `key` values. It is given the group in
    place of the key, the columns it `reads` and the packed row, and returns packed rows with a
    label; these come out as `columns` and `label`."""
    whole = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in columns])
    packed = F.concat(F.to_json(F.struct(*columns), PACKED_FORMAT), F.lit("\n"), F.col(key)).alias(PACKED)
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias(key)
    labelled = (
        rows.select(group, *[c for c in dict.fromkeys(reads) if c != key], packed)
        .groupBy(key)
        .applyInPandasWithState(
            step, f"{PACKED} string, {label} string", GROUP_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )
    row = F.substring_index(PACKED, "\n", 1)
    return labelled.select(F.from_json(row, whole, PACKED_FORMAT).alias(PACKED), label).select(f"{PACKED}.*", label)


def _labelled(label_col: str):
    """A function that returns the packed rows at some positions with a label."""

    def labelled(pdf, at, label):
        import pandas

        return pandas.DataFrame({PACKED: pdf[PACKED].to_numpy()[at], label_col: label})

    return labelled


def _push():
    """A function that adds values, sorted by key, to the last ones `held` of each key. It returns
    one array with each key's held values before its new ones, and the positions of the new ones."""

    def push(held, key, values):
        import numpy as np

        n = held.shape[1]
        keys, first, counts = np.unique(key, return_index=True, return_counts=True)
        begin = first + n * np.arange(len(keys))
        new = np.arange(len(key)) + n * np.repeat(np.arange(1, len(keys) + 1), counts)
        line = np.empty(len(key) + n * len(keys), held.dtype)
        line[begin[:, None] + np.arange(n)] = held[keys]
        line[new] = values
        held[keys] = line[(begin + counts)[:, None] + np.arange(n)]
        return line, new

    return push


def _arrivals(order: list, fields: list, dedup: bool):
    """A function that returns a group's rows, the positions of those to judge by key and
    arrival order with the number of each one's key, the positions of rows that arrive after
    a newer row of their key, the keys, and their records with `fields`, zero for a new key.

    State functions below are built only from values and nested functions,
    so they travel to the Python workers by value and need no import of
    this package there."""
    remembered, push = REMEMBERED, _push()
    fields = [*fields, *([("last_order", "i8"), ("orders", "i8", (remembered,))] if dedup else [])]

    def arrivals(pdfs, state):
        import numpy as np
        import pandas

        pdf = pandas.concat(list(pdfs), ignore_index=True)
        known, stored = state.get if state.exists else ([], b"")
        number, keys = pandas.factorize(np.array([*known, *(row[row.index("\n") + 1:] for row in pdf[PACKED])], dtype=object))
        records = np.zeros(len(keys), fields)
        records[: len(known)] = np.frombuffer(stored, fields)
        number = number[len(known):]
        at = np.lexsort([*[pdf[c].to_numpy() for c in reversed(order)], number])
        if not dedup:
            return pdf, at, number[at], at[:0], keys, records
        for field in ("last_order", "orders"):
            records[field][len(known):] = np.iinfo("i8").min
        rows = pandas.DataFrame({"key": number[at], "order": pdf[order[-1]].to_numpy()[at]})
        first = ~rows.duplicated().to_numpy()
        at, rows = at[first], rows[first]
        of, orders = rows["key"].to_numpy(), rows["order"].to_numpy()
        seen = orders <= records["last_order"][of]
        late = seen.copy()
        if seen.any():
            past = np.unique(of[seen])
            copies = pandas.MultiIndex.from_arrays([np.repeat(past, remembered), records["orders"][past].ravel()])
            late[seen] = ~pandas.MultiIndex.from_frame(rows[seen]).isin(copies)
        push(records["orders"], of[late | ~seen], orders[late | ~seen])
        np.maximum.at(records["last_order"], of[~seen], orders[~seen])
        return pdf, at[~seen], of[~seen], at[late], keys, records

    return arrivals


def card_rules(
    tx: DataFrame,
    order: Sequence[str] = ("seq",),
    columns: Sequence[str] = schemas.TRANSACTION_COLUMNS,
    rules: Sequence[str] = ("average", "location"),
    size: int = schemas.AVERAGE_SIZE,
    factor: float = schemas.AVERAGE_FACTOR,
    min_rows: int = schemas.AVERAGE_MIN_ROWS,
    dedup: bool = True,
    keep_skipped: bool = False,
) -> DataFrame:
    """Moving-average spikes and/or location changes per card on a stream.

    `tx` must carry `card_id`, `transaction_value`, `latitude`, `longitude`
    and the `order` columns; rows without a card or a usable amount are
    skipped. Output: `columns` plus `anomaly`, one row per firing rule.
    With `dedup`, the last order column must be a unique arrival number
    and a row at or below the card's last one is skipped; `keep_skipped`
    returns those that are no copies, with a null `anomaly`."""
    rows = tx.filter(F.col("card_id").isNotNull() & C.usable_amount("transaction_value"))
    want_average = "average" in rules
    want_location = "location" in rules
    reads = [*order, *(["transaction_value"] if want_average else []), *(["latitude", "longitude"] if want_location else [])]
    fields = [("seen", "i8")]
    fields += [("amounts", "f8", (size - 1,))] if want_average else []
    fields += [("latitude", "f8"), ("longitude", "f8")] if want_location else []
    arrivals, labelled, push = _arrivals(list(order), fields, dedup), _labelled("anomaly"), _push()
    spike_label, move_label = schemas.AVERAGE_SPIKE, schemas.LOCATION_CHANGE

    def step(group, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import numpy as np

        pdf, at, card, late, names, records = arrivals(pdfs, state)
        if keep_skipped and len(late):
            yield labelled(pdf, late, None)
        cards, first, counts = np.unique(card, return_index=True, return_counts=True)

        def moves(column):
            """Whether each value differs from the card's one before it; a missing one equals another."""
            now = pdf[column].to_numpy(dtype="float64")[at]
            previous = np.roll(now, 1)
            previous[first] = records[column][cards]
            records[column][cards] = now[first + counts - 1]
            return (now != previous) & ~(np.isnan(now) & np.isnan(previous))

        if want_average and len(at):
            values = pdf["transaction_value"].to_numpy(dtype="float64")[at]
            nth = np.arange(1, len(at) + 1) - np.repeat(first, counts)
            held = np.minimum(records["seen"][card] + nth, size)
            # The amounts held before this batch have zeros in front where there are fewer.
            history, new = push(records["amounts"], card, values)
            sums = np.lib.stride_tricks.sliding_window_view(history, size).sum(axis=1)
            spike = (held >= min_rows) & (values > factor * (sums[new - size + 1] / held))
            if spike.any():
                yield labelled(pdf, at[spike], spike_label)
        if want_location:
            moved = moves("latitude") | moves("longitude")
            moved[first] &= records["seen"][cards] > 0
            if moved.any():
                yield labelled(pdf, at[moved], move_label)
        records["seen"][cards] += counts
        state.update((names.tolist(), records.tobytes()))

    return _by_key(rows, "card_id", reads, columns, "anomaly", step)


def block_zscore(
    tx: DataFrame,
    key: str,
    order: Sequence[str] = ("seq",),
    columns: Sequence[str] = schemas.TRANSACTION_COLUMNS,
    label_col: str = "anomaly",
    block: int = schemas.BLOCK_SIZE,
    k: float = schemas.ZSCORE_K,
    dedup: bool = True,
    keep_skipped: bool = False,
) -> DataFrame:
    """Block z-score outliers on a stream, keyed by `key` (a card, or a topic
    partition for arrival order per partition). Blocks of `block` rows carry
    across micro-batches; a block's statistics are dropped after its last row.
    `dedup` and `keep_skipped` are those of `card_rules`."""
    rows = tx.filter(F.col(key).isNotNull() & C.usable_amount("transaction_value"))
    min_row = int(k * k) + 1
    fields = [("n", "i8"), ("mean", "f8"), ("m2", "f8")]
    arrivals, labelled = _arrivals(list(order), fields, dedup), _labelled(label_col)
    label = schemas.ZSCORE_OUTLIER

    def step(group, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import numpy as np

        pdf, at, of, late, names, records = arrivals(pdfs, state)
        if keep_skipped and len(late):
            yield labelled(pdf, late, None)
        x = pdf["transaction_value"].to_numpy(dtype="float64")[at]
        keys, first, counts = np.unique(of, return_index=True, return_counts=True)
        n, begin = records["n"][of], np.repeat(first, counts)
        # Position of each row in its key's blocks: the carried rows come first.
        pos = n + np.arange(1, len(x) + 1) - begin
        blk = (pos - 1) // block
        start = begin + np.maximum(blk * block - n, 0)
        blocks = (records["n"][keys] + counts - 1) // block + 1
        cell = np.repeat(np.cumsum(blocks) - blocks, counts) * block + pos - 1

        def running(values):
            """Running sums within each block."""
            cells = np.zeros(blocks.sum() * block)
            cells[cell] = values
            return cells.reshape(-1, block).cumsum(axis=1).ravel()[cell]

        # Distances from the block's first row here keep the sums of squares exact enough.
        c = np.arange(len(x)) - start + 1
        away = x - x[start]
        total = running(away)
        a = x[start] + total / c
        v = np.maximum(running(away * away) - total * total / c, 0.0) / c
        # Rows of the continuing block merge the carried figures (Chan's update).
        n0 = np.where(blk == 0, n, 0)
        m0 = np.where(blk == 0, records["mean"][of], 0.0)
        q0 = np.where(blk == 0, records["m2"][of], 0.0)
        held = n0 + c
        run_mean = (n0 * m0 + c * a) / held
        run_m2 = q0 + c * v + (a - m0) ** 2 * n0 * c / held
        std = np.sqrt(np.maximum(run_m2, 0.0) / held)
        row = (pos - 1) % block + 1
        flags = (row > min_row) & (std > 0) & (np.abs(x - run_mean) > k * std)
        last = first + counts - 1
        for field, values in (("n", row), ("mean", run_mean), ("m2", run_m2)):
            records[field][keys] = np.where(row[last] == block, 0, values[last])
        state.update((names.tolist(), records.tobytes()))
        if flags.any():
            yield labelled(pdf, at[flags], label)

    return _by_key(rows, key, [*order, "transaction_value"], columns, label_col, step)


def windowed_limit_breaches(
    tx: DataFrame,
    columns: Sequence[str] = schemas.TRANSACTION_COLUMNS,
    order: str = "seq",
    window: str = schemas.BREACH_WINDOW,
    delay: str = schemas.WATERMARK_DELAY,
    min_count: int = schemas.BREACH_MIN_COUNT,
    dedup: bool = True,
    constant_limits: bool = False,
) -> DataFrame:
    """Limit breaches on a stream: per card and tumbling window, emitted once
    when the watermark passes the window's end (append mode).

    The governing limit (that of the lowest `order` row) is an aggregate over
    every row. The window buffers its candidate rows as one array in state;
    copies collapse when `dedup` is on. By default every row is a candidate.
    With `constant_limits`, a promise that a card's limit does not change
    inside a window, only rows above their own limit are buffered, which
    keeps the state of a busy card's window to its breaching rows."""
    rows = tx.filter(F.col("card_id").isNotNull() & C.usable_amount("transaction_value"))
    rows = stream_watermark(rows, delay)
    record = F.struct(*[F.col(c) for c in dict.fromkeys([order, *columns])])
    if constant_limits:
        record = F.when(F.col("transaction_value") > F.col("card_limit"), record)
    collect = F.collect_set(record) if dedup else F.collect_list(record)
    grouped = rows.groupBy("card_id", F.window("event_time", window).alias("w")).agg(
        collect.alias("rows"), F.min_by("card_limit", order).alias("first_limit")
    )
    breaches = grouped.withColumn(
        "hits", F.filter("rows", lambda r: r["transaction_value"] > F.col("first_limit"))
    ).filter(F.size("hits") >= min_count)
    out = breaches.select(F.inline("hits"))
    return out.select(*columns, F.lit(schemas.LIMIT_BREACH).alias("anomaly"))


def detect_all_stream(
    tx: DataFrame,
    columns: Sequence[str] = schemas.TRANSACTION_COLUMNS,
    order: Sequence[str] = ("seq",),
    dedup: bool = True,
    window: str = schemas.BREACH_WINDOW,
    delay: str = schemas.WATERMARK_DELAY,
    keep_skipped: bool = False,
) -> DataFrame:
    """One source, three rules, one alarm stream: the windowed limit rule
    unioned with the stateful average and location rules."""
    limits = windowed_limit_breaches(tx, columns, list(order)[-1], window, delay, dedup=dedup)
    keyed = card_rules(tx, order, columns, dedup=dedup, keep_skipped=keep_skipped)
    return limits.unionByName(keyed)
