"""Order-sensitive computations per key that stay balanced when one key is huge.

The main-job rules look at a card's transactions in arrival order: the
previous row, the last 100 rows, the position in the card's history. The plain
Spark form is a window partitioned by card, which sends every row of a card to
one task. A fleet card can hold a large share of all rows, so that task would
hold a large share of the whole job.

This module splits such keys. Keys with more than `part_rows` rows are *hot*;
their rows are cut into about count / `part_rows` parts at quantiles of the
order column, so parts have similar row counts however the numbering jumps.
Cold keys stay on the plain window; only the rows of hot keys are staged. Every
(key, part) group is small enough for one task, and one hash exchange on
(key, part) serves every window a rule needs.

Windows that reach back across a part boundary need the last rows of the
previous parts: the *halo*. A rule declares how far back it looks; the first
`lookback` rows of each later part of a hot key are recomputed from those rows
plus a halo copied from the parts before it, and replace the values the main
pass computed without it. Positions within the key (1, 2, ...) come from a
prefix sum over the per-part counts of hot keys.

The hot keys (at most total rows / `part_rows` of them, with the ends of their
parts) form a small table that is broadcast to attach each row's part; the
per-part table of hot keys is bounded the same way. A global order, without a
key, is always cut into at least as many parts as the session has task slots.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch.session import scratch_path

PART_ROWS_CONF = "txwatch.sequence.partRows"
DEFAULT_PART_ROWS = 500_000
# Largest row count of a side that is broadcast without further checks.
BROADCAST_ROWS_CONF = "txwatch.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

PART = "_part"
RN = "_rn"
POS = "_pos"
HALO = "_halo"
HOT = "_hot"
INTERNAL = (PART, RN, POS, HALO, HOT, "_offset", "_n", "_next")


def part_rows_setting(spark, part_rows: int | None = None) -> int:
    if part_rows:
        return int(part_rows)
    return int(spark.conf.get(PART_ROWS_CONF, str(DEFAULT_PART_ROWS)))


@dataclass
class Split:
    """How `rows` rows are cut into parts.

    `hot` lists the hot keys as (key, ends): `ends` are the last order values of
    all parts but the last. With `whole`, every row belongs to one key (a global
    order) that is cut at `ends`."""

    hot: list = field(default_factory=list)
    whole: bool = False
    ends: list = field(default_factory=list)
    rows: int = 0

    @property
    def active(self) -> bool:
        return self.whole or bool(self.hot)

    @property
    def max_hot_parts(self) -> int:
        """Upper bound on the number of (hot key, part) groups."""
        if self.whole:
            return len(self.ends) + 1
        return sum(len(ends) + 1 for _, ends in self.hot)


def _part_of(order: Column, ends: Column, most: int) -> Column:
    """1 + how many of the sorted `ends`, at most `most`, lie below `order`, by
    binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])

    def advance(found: Column, step: Column) -> Column:
        return F.when(F.get(ends, found + step - 1) < order, found + step).otherwise(found)

    return (F.reduce(steps, F.lit(0), advance) + 1).cast("long")


def _quantiles(order: str, parts: int) -> Column:
    """The order values that end `parts` parts of about equal row counts, but the last."""
    shares = [i / parts for i in range(1, parts)]
    return F.percentile_approx(order, shares, max(10_000, 20 * parts))


def plan_split(
    df: DataFrame, key: str | None, order: str, part_rows: int | None = None
) -> Split:
    """Decide the split for `df` from a row count and, for the rows to be cut,
    quantiles of `order`. At most total / part_rows keys are hot.

    A global order gets one part per task slot or more, unless `part_rows` is
    given."""
    spark = df.sparkSession
    slots = 1 if part_rows or key else max(2, spark.sparkContext.defaultParallelism)
    part_rows = part_rows_setting(spark, part_rows)
    total = df.count()
    if key is None:
        parts = max(math.ceil(total / part_rows), slots)
        if parts == 1 or total == 0:
            return Split(rows=total)
        return Split(whole=True, ends=df.agg(_quantiles(order, parts)).first()[0], rows=total)
    if total <= part_rows:
        return Split(rows=total)
    sizes = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    sizes = [(r[key], math.ceil(r["_n"] / part_rows)) for r in sizes.filter(F.col("_n") > part_rows).collect()]
    if not sizes:
        return Split(rows=total)
    # One fine grid of quantiles serves all hot keys; each takes those nearest to its own.
    grid = 4 * max(parts for _, parts in sizes)
    key_type = df.schema[key].dataType.simpleString()
    hot = broadcast_rows(spark.createDataFrame(sizes, f"`{key}` {key_type}, _parts int"), len(sizes))
    ends = df.join(hot, key).groupBy(key, "_parts").agg(_quantiles(order, grid).alias("_grid"))
    nearest = F.transform(
        F.sequence(F.lit(1), F.col("_parts") - 1),
        lambda i: F.get("_grid", F.round(i * grid / F.col("_parts")).cast("int") - 1),
    )
    return Split(hot=[(r[key], r["_ends"]) for r in ends.select(key, nearest.alias("_ends")).collect()], rows=total)


def spread(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Hash-partition `df`, which has at most `rows` rows, on `cols`. The number of partitions
    grows with the rows, so a task sorts about as many of them in a table of any size."""
    parts = math.ceil(rows / part_rows_setting(df.sparkSession))
    if parts <= 1:
        return df.repartition(*cols)
    return df.repartition(max(2 * parts, df.sparkSession.sparkContext.defaultParallelism), *cols)


def broadcast_rows(df: DataFrame, rows: int) -> DataFrame:
    """Mark `df`, known to have `rows` rows, for broadcast if that is within the limit."""
    max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    return F.broadcast(df) if rows <= max_rows else df


def hot_table(df: DataFrame, key: str, split: Split) -> DataFrame:
    """The hot keys of `df` with the ends of their parts, as a small table (at
    most total rows / part_rows keys and ends)."""
    key_type = df.schema[key].dataType.simpleString()
    table = df.sparkSession.createDataFrame(split.hot, f"`{key}` {key_type}, _ends array<long>")
    return broadcast_rows(table, split.max_hot_parts)


def separate(df: DataFrame, key: str, split: Split) -> tuple[DataFrame, DataFrame]:
    """The rows of cold keys (null keys included) and those of hot keys."""
    hot = hot_table(df, key, split).select(key)
    cold, rest = df.join(hot, key, "left_anti"), df.join(hot, key, "left_semi")
    return cold.select(*df.columns), rest.select(*df.columns)


def with_parts(df: DataFrame, key: str | None, order: str, split: Split) -> DataFrame:
    """Attach `_part`: 0 for a cold key, 1.. for the parts of a hot key, and
    `_hot` (whether the row's key is split)."""
    if split.whole or key is None:
        # One literal, not one per part, so the plan has as many nodes for any number of parts.
        ends = F.split(F.lit(",".join(map(str, split.ends))), ",").cast("array<long>")
        return df.withColumn(PART, _part_of(F.col(order), ends, len(split.ends))).withColumn(HOT, F.lit(True))
    joined = df.join(hot_table(df, key, split), key, "left")
    most = max(len(ends) for _, ends in split.hot)
    part = F.when(F.col("_ends").isNull(), F.lit(0).cast("long")).otherwise(
        _part_of(F.col(order), F.col("_ends"), most)
    )
    return joined.withColumn(PART, part).withColumn(HOT, F.col("_ends").isNotNull()).drop("_ends")


def partition_count(df: DataFrame, split: Split) -> int:
    """Partitions of staged rows: the session's number, or two per part if that is more,
    so that few parts share one, up to the number of buckets that Spark allows a table."""
    most = int(df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * split.max_hot_parts))


def partition_columns(key: str | None, split: Split) -> list:
    """The columns one (key, part) group is partitioned on: the key, plus
    the part when keys are split. Empty for a small global order."""
    cols = [key] if key else []
    if split.active:
        cols.append(PART)
    return cols


def partitioned(
    df: DataFrame,
    key: str | None,
    order: str,
    split: Split,
    dedup: bool = True,
) -> DataFrame:
    """Add `_part` when keys are split, hash-partition on the partition
    columns and drop copies that share the order value. Later windows on
    these columns (and finer ones) reuse this one exchange; the dedup's sort
    also serves their ordering."""
    out = with_parts(df, key, order, split) if split.active else df
    cols = partition_columns(key, split)
    if not cols:
        out = out.repartition(1)
    elif split.active:
        # A fixed count keeps the hash partitioning through the checkpoint
        # (AQE leaves explicit counts alone).
        out = out.repartition(partition_count(df, split), *cols)
    else:
        out = spread(out, split.rows, *cols)
    if dedup:
        out = out.dropDuplicates([*cols, order])
    return out


def stable(df: DataFrame, cols: list, split: Split) -> DataFrame:
    """Write `df` as a table bucketed on `cols` below the session's shared
    checkpoint folder and read it back. This cuts the lineage (a lost executor
    re-reads the table instead of recomputing the shuffle), and the bucketed
    scan reports its hash partitioning, so windows and aggregates on `cols`
    run without another exchange."""
    spark = df.sparkSession
    name = f"txwatch_parts_{uuid.uuid4().hex[:12]}"
    path = scratch_path(spark, "sequence-parts")
    df.write.format("parquet").bucketBy(partition_count(df, split), *cols).option("path", path).saveAsTable(name)
    return spark.table(name)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast `df` when a count proves it small; otherwise leave the join
    to a shuffle (and AQE, which may still broadcast it at run time)."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    return F.broadcast(df) if df.count() <= max_rows else df


Compute = Callable[[DataFrame, WindowSpec, list], DataFrame]


def stage(
    df: DataFrame,
    key: str | None,
    order: str,
    split: Split,
    dedup: bool = True,
) -> DataFrame:
    """Partition `df` for `split`, drop copies and number each part's rows in
    `order` (`_rn`). With hot keys the result is written once as a table
    bucketed on the partition columns below the shared checkpoint folder:
    the main pass, the per-part counts, the head rows and the halo all read
    it, and the bucketed scan keeps the hash partitioning, so none of them
    shuffles or rescans the input again."""
    rows = partitioned(df, key, order, split, dedup)
    pcols = partition_columns(key, split)
    window = (Window.partitionBy(*pcols) if pcols else Window).orderBy(order)
    rows = rows.withColumn(RN, F.row_number().over(window))
    return stable(rows, pcols, split) if split.active else rows


def ordered_by_key(
    df: DataFrame,
    key: str | None,
    order: str,
    compute: Compute,
    lookback: int = 0,
    part_rows: int | None = None,
    dedup: bool = True,
    split: Split | None = None,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Run `compute` over each key's rows in `order`, with hot keys split.

    `compute(rows, window, partition_cols)` receives the rows with `_pos`
    (1-based position within the key, after dropping copies), a window
    partitioned by `partition_cols` and ordered by `order`, and must return
    the rows with added columns, without dropping any. Frames may reach at
    most `lookback` rows back; extra partition columns may be appended to
    `partition_cols` when the finer groups never straddle more than
    `lookback` rows across a part boundary.

    `staged` is the output of `stage` for the same input and split, when the
    caller reuses it for other work.

    Returns the computed rows without the internal columns except `_pos`.
    """
    if split is None:
        split = plan_split(df, key, order, part_rows)
    if staged is None and split.hot:
        cold, hot = separate(df, key, split)
        staged = stage(hot, key, order, split, dedup)
        return ordered_by_key(cold, key, order, compute, lookback, dedup=dedup, split=Split(rows=split.rows)).unionByName(
            ordered_by_key(hot, key, order, compute, lookback, dedup=dedup, split=split, staged=staged)
        )
    if staged is None:
        staged = stage(df, key, order, split, dedup)
    rows = staged
    pcols = partition_columns(key, split)
    window = (Window.partitionBy(*pcols) if pcols else Window).orderBy(order)

    def finish(out: DataFrame) -> DataFrame:
        out = out.drop(*[c for c in INTERNAL if c != POS])
        first = [c for c in df.columns if c in out.columns]
        return out.select(*first, *[c for c in out.columns if c not in first])

    if not split.active:
        return finish(compute(rows.withColumn(POS, F.col(RN).cast("long")), window, list(pcols)))

    kcols = [key] if key else []
    hot = F.col(HOT)
    # One row per part of a hot key: its size, the rows before it in the key,
    # and the parts that follow it (a halo row may feed several small ones).
    parts = rows.filter(hot).groupBy(*pcols).agg(F.count(F.lit(1)).alias("_n"))
    by_key = (Window.partitionBy(*kcols) if kcols else Window).orderBy(PART)
    parts = parts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if lookback > 0:
        parts = parts.withColumn(
            "_next",
            F.collect_list(F.struct(F.col(PART).alias("p"), F.col("_offset").alias("o"))).over(
                by_key.rowsBetween(1, lookback)
            ),
        )
    parts = broadcast_rows(parts, split.max_hot_parts)
    rows = rows.join(parts, pcols, "left").withColumn(
        POS, (F.col(RN) + F.coalesce(F.col("_offset"), F.lit(0))).cast("long")
    )
    main = compute(rows, window, list(pcols))
    if lookback <= 0:
        return finish(main)

    needs_fix = hot & (F.col("_offset") > 0) & (F.col(RN) <= lookback)
    head = rows.filter(needs_fix).withColumn(HALO, F.lit(False))
    # The last `lookback` rows of each hot part, copied into every following
    # part whose first row lies at most `lookback` positions after them.
    tail = rows.filter(hot & (F.col(RN) > F.col("_n") - lookback))
    halo = (
        tail.withColumn(
            "_target",
            F.explode(F.filter("_next", lambda p: p["o"] - F.lit(lookback) < F.col(POS))),
        )
        .withColumn(PART, F.col("_target.p"))
        .drop("_target")
        .withColumn(HALO, F.lit(True))
    )
    fix_input = head.unionByName(halo)
    fixed = compute(fix_input, window, list(pcols)).filter(~F.col(HALO)).drop(HALO)
    kept = main.filter(~needs_fix)
    return finish(kept.unionByName(fixed))
